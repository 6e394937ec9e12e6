"""Business reports over decoded extracts of the latest cycle of a feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators import decode as D
from ..operators import records as R
from ..operators.lake import CDC_OPERATION, CDC_TIMESTAMP, restore_cycles
from ..session import output_root
from ..sources.cycles import read_cycles, write_cycles
from .binary_feed import build_feed_tables, feed_changes, feed_root, keyed_records, store_changes, table_keys
from .context import LakeContext, by_layout_version


def cycle_records(ctx: LakeContext, feed: str, rec_types: list[str]) -> DataFrame:
    """Routed records of the distinct files of all cycles of a feed."""
    cfg = ctx.feeds[feed]
    routed = ctx.routed(name_prefix=f"{cfg.company}_{cfg.feed}_")
    return routed.where(F.col("cycle_date").isNotNull() & F.col("rec_type").isin(rec_types))


def latest_cycle_records(ctx: LakeContext, feed: str, rec_types: list[str]) -> DataFrame:
    """Routed records of the distinct files of a feed's greatest cycle date."""
    cycles = ctx.cycle_dates(feed)
    latest = cycles[-1] if cycles else None
    cfg = ctx.feeds[feed]
    prefix = f"{cfg.company}_{cfg.feed}_{latest}"
    routed = ctx.routed(name_prefix=prefix)
    return routed.where((F.col("feed") == feed) & (F.col("cycle_date") == F.lit(latest)) & F.col("rec_type").isin(rec_types))


def kept_masters(ctx: LakeContext, feed: str, rec_type: str, records=latest_cycle_records) -> DataFrame:
    """Master records of a feed's latest cycle, or of what ``records`` gives, kept by duplicate
    resolution (payload kept)."""
    recs = records(ctx, feed, [rec_type]).where(F.col("is_master"))
    masters = recs.withColumn(
        "mrid", R.master_key_expr(F.col("payload"), F.col("feed"), F.col("company"), ctx.feed_keys)
    )
    resolved = R.resolve_duplicate_masters(masters, ctx.table("feed_registry"))
    return resolved.where(F.col("kept"))


def policy_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies and annual premium by status in the latest policy master cycle."""
    ctx = LakeContext(spark, data_dir)
    pm = kept_masters(ctx, "POLMAST", "PM01")
    dec = by_layout_version(ctx, pm, "POLMAST", lambda sub, lays: D.decode_records(sub, lays["PM01"]), rec_types=["PM01"])
    return dec.groupBy("POL_STATUS").agg(
        F.count(F.lit(1)).alias("policies"),
        F.sum("ANNUAL_PREM").cast("decimal(20,2)").alias("total_premium"),
        F.count_if(F.col("ANNUAL_PREM").isNull()).alias("null_premiums"),
    )


def claim_lines_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed and adjusted amounts of claim lines by service code, latest claim cycle.

    The adjustments are exploded with their enclosing line's fields on each row, so lines
    and adjustments aggregate in one pass without a join.
    """
    ctx = LakeContext(spark, data_dir)
    cm = kept_masters(ctx, "CLMHIST", "CM01")
    adj = by_layout_version(
        ctx, cm, "CLMHIST",
        lambda sub, lays: D.explode_occurs(sub, lays["CM01"], "_1_1", with_ancestors=True),
        rec_types=["CM01"],
    )
    first = F.col("subIndex_2") == 1
    return adj.groupBy("SVC_CODE").agg(
        F.count_if(first).alias("lines"),
        F.sum(F.when(first, F.col("BILLED_AMT"))).cast("decimal(20,2)").alias("billed"),
        F.sum("ADJ_AMT").cast("decimal(20,2)").alias("adjusted"),
    )


def payments_by_method_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment counts and amounts by method and payment month, latest payment cycle."""
    ctx = LakeContext(spark, data_dir)
    py = latest_cycle_records(ctx, "PAYHIST", ["PY01"])
    dec = by_layout_version(ctx, py, "PAYHIST", lambda sub, lays: D.decode_records(sub, lays["PY01"]), rec_types=["PY01"])
    return dec.groupBy("PAY_METHOD", F.substring("PAY_DATE", 1, 6).alias("pay_month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("PAY_AMT").cast("decimal(20,2)").alias("total_paid"),
    )


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims of the latest claim cycle whose policy reference is blank or matches no
    policy of the latest policy cycle (an anti-join on the nine-character number)."""
    ctx = LakeContext(spark, data_dir)
    cm = kept_masters(ctx, "CLMHIST", "CM01")
    claims = by_layout_version(ctx, cm, "CLMHIST", lambda sub, lays: D.decode_records(sub, lays["CM01"]), rec_types=["CM01"])
    pm = kept_masters(ctx, "POLMAST", "PM01")
    policies = by_layout_version(ctx, pm, "POLMAST", lambda sub, lays: D.decode_records(sub, lays["PM01"]), rec_types=["PM01"])
    policies = policies.select(F.col("POLICY_NO").alias("POLICY_REF")).where(F.col("POLICY_REF").isNotNull()).distinct()
    claims = claims.select("CLAIM_NO", "POLICY_REF")
    blank = F.coalesce(F.col("POLICY_REF").rlike("^ +$"), F.lit(False))
    blanks = claims.where(blank).withColumn("reason", F.lit("blank"))
    unknown = (
        claims.where(~blank)
        .join(policies, "POLICY_REF", "left_anti")
        .withColumn("reason", F.lit("unknown"))
    )
    return blanks.unionByName(unknown).select("CLAIM_NO", "POLICY_REF", "reason")


def claims_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual premium against claims paid for each insurance plan, latest policy and claim cycles.

    Claims are summed by policy before the join, so a policy's premium counts once.
    """
    ctx = LakeContext(spark, data_dir)
    policies = by_layout_version(ctx, kept_masters(ctx, "POLMAST", "PM01"), "POLMAST",
                                 lambda sub, lays: D.decode_records(sub, lays["PM01"]), rec_types=["PM01"])
    claims = by_layout_version(ctx, kept_masters(ctx, "CLMHIST", "CM01"), "CLMHIST",
                               lambda sub, lays: D.decode_records(sub, lays["CM01"]), rec_types=["CM01"])
    per_policy = claims.groupBy(F.col("POLICY_REF").alias("POLICY_NO")).agg(
        F.count(F.lit(1)).alias("claims"), F.sum("TOTAL_PAID").alias("paid"))
    return policies.join(per_policy, "POLICY_NO", "left").groupBy("PLAN_CODE").agg(
        F.count(F.lit(1)).alias("policies"),
        F.sum("ANNUAL_PREM").cast("decimal(20,2)").alias("premium"),
        F.coalesce(F.sum("claims"), F.lit(0)).cast("long").alias("claims"),
        F.sum("paid").cast("decimal(20,2)").alias("paid"),
    )


def policy_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each policy's history: one row per run of cycles in which nothing of it changed.

    A policy that is missing from a cycle and comes back starts a new version. The rows with
    ``valid_from <= c <= valid_to`` are the policies of cycle ``c``.
    """
    ctx = LakeContext(spark, data_dir)
    cycles = ctx.cycle_dates("POLMAST")
    latest = ctx.layouts(ctx.latest_version(ctx.feeds["POLMAST"].copybook_name))["PM01"]
    names = [f.column for f in latest.fields_at("")]
    watched = names[names.index("PLAN_CODE"): names.index("RIDER_CNT") + 1]
    policies = by_layout_version(
        ctx, kept_masters(ctx, "POLMAST", "PM01", cycle_records), "POLMAST",
        lambda sub, lays: D.decode_records(sub, lays["PM01"], keep=["cycle_date"]), rec_types=["PM01"])
    number = F.array_position(F.array(*[F.lit(c) for c in cycles]).cast("array<string>"), F.col("cycle_date"))
    states = policies.select("POLICY_NO", "cycle_date", number.alias("n"), F.struct(*watched).alias("state"))
    order = Window.partitionBy("POLICY_NO").orderBy("n")
    starts = ~(F.lag("n").over(order).eqNullSafe(F.col("n") - 1) & F.lag("state").over(order).eqNullSafe(F.col("state")))
    numbered = states.withColumn("starts", starts.cast("int")).withColumn("version", F.sum("starts").over(order))
    return numbered.groupBy("POLICY_NO", "version").agg(
        F.min("cycle_date").alias("valid_from"), F.max("cycle_date").alias("valid_to"), F.first("state").alias("state"),
    ).select("POLICY_NO", "valid_from", "valid_to", (F.col("valid_to") == F.lit(cycles[-1] if cycles else None)).alias("is_current"),
             "state.POL_STATUS", "state.ANNUAL_PREM")


def premium_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each plan's annual premium moved from one policy cycle to the next.

    Each policy meets itself in the cycle before. If it changed its plan, it was removed from one and
    added to the other. For every plan and cycle, opening + added - removed + changed = closing.
    """
    ctx = LakeContext(spark, data_dir)
    cycles = ctx.cycle_dates("POLMAST")
    policies = by_layout_version(ctx, kept_masters(ctx, "POLMAST", "PM01", cycle_records), "POLMAST",
                                 lambda sub, lays: D.decode_records(sub, lays["PM01"], keep=["cycle_date"]), rec_types=["PM01"])
    following = F.create_map(*[F.lit(c) for pair in zip(cycles, cycles[1:], strict=False) for c in pair]) if len(cycles) > 1 else F.lit(None).cast("map<string,string>")
    state = F.struct("PLAN_CODE", F.coalesce("ANNUAL_PREM", F.lit(0)).cast("decimal(20,2)").alias("premium"))
    sides = policies.select("POLICY_NO", "cycle_date", state.alias("state")).select("POLICY_NO", "state", F.explode(F.array(
        F.struct(F.col("cycle_date").alias("cycle"), F.lit(True).alias("now")), F.struct(F.try_element_at(following, "cycle_date").alias("cycle"), F.lit(False).alias("now")))).alias("side"))
    sides = sides.where(F.col("side.cycle") > F.lit(cycles[0] if cycles else None))
    met = sides.groupBy("side.cycle", "POLICY_NO").agg(F.max(F.when(F.col("side.now"), F.col("state"))).alias("now"), F.max(F.when(~F.col("side.now"), F.col("state"))).alias("before"))
    nothing = F.lit(0).cast("decimal(20,2)")

    def entry(plan: Column, **amounts: Column) -> Column:
        return F.struct(plan.alias("PLAN_CODE"), *[amounts.get(c, nothing).alias(c) for c in MOVEMENTS])

    now, before = F.col("now.premium"), F.col("before.premium")
    stayed = F.col("now").isNotNull() & F.col("before").isNotNull() & F.col("now.PLAN_CODE").eqNullSafe(F.col("before.PLAN_CODE"))
    came = F.when(F.col("now").isNotNull(), entry(F.col("now.PLAN_CODE"), added=now, closing=now))
    went = F.when(F.col("before").isNotNull(), entry(F.col("before.PLAN_CODE"), removed=before, opening=before))
    changed = (now - before).cast("decimal(20,2)")
    moved = F.when(stayed, F.array(entry(F.col("now.PLAN_CODE"), opening=before, changed=changed, closing=now))).otherwise(F.array_compact(F.array(came, went)))
    return met.select(F.col("cycle").alias("cycle_date"), F.explode(moved).alias("m")).groupBy("cycle_date", "m.PLAN_CODE").agg(
        *[F.sum(f"m.{c}").cast("decimal(20,2)").alias(c) for c in MOVEMENTS])


MOVEMENTS = ["opening", "added", "removed", "changed", "closing"]


def restore_policy_cycles(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The policies of every past cycle, rebuilt from the first cycle's tables and the changes since.

    The store under ``out_root`` (a new folder under the checkpoint folder when omitted) holds the first cycle
    whole and of each later one only what changed. Rows are as in ``assemble_policies``, with ``cycle_date``.
    """
    ctx = LakeContext(spark, data_dir)
    cycles = ctx.cycle_dates("POLMAST")
    base = feed_root(out_root or output_root(spark, "policy-store"), ctx.feeds["POLMAST"])
    built = build_feed_tables(ctx, "POLMAST")
    for name in built.decoded:
        write_cycles(built.tables[name].where(F.col("CycleDate") == cycles[0]), f"{base}/base/base_{name}", "CycleDate", cycles[:1])
    for pair in zip(cycles, cycles[1:], strict=False):
        store_changes(spark, feed_changes(ctx, "POLMAST", built, list(pair)), base, pair[1])

    def restored(name: str) -> DataFrame:
        schema = built.tables[name].schema
        changes = StructType([*schema.fields, StructField(CDC_OPERATION, StringType()), StructField(CDC_TIMESTAMP, StringType())])
        return restore_cycles(read_cycles(spark, f"{base}/base/base_{name}", schema), read_cycles(spark, f"{base}/delta/delta_{name}", changes),
                              table_keys(built.tables[name]), cycles, "cycle_date")

    master = ["cycle_date", "MRID", "MRUniqueSequence"]
    parts = restored("polmast_pm01").select(*master, F.struct("POLICY_NO", "POL_STATUS").alias("policy"))
    for table, name, place, columns in (
            ("polmast_pm01_1", "rider", "subIndex_1", ["RIDER_CODE", F.col("RIDER_AMT").cast("decimal(10,2)").alias("RIDER_AMT")]),
            ("polmast_pb01", "beneficiary", "SeqNum", ["BENE_NAME", F.col("SHARE_PCT").cast("decimal(5,2)").alias("SHARE_PCT")]),
            ("polmast_pn01", "note", "SeqNum", ["NOTE_TEXT"])):
        rows = restored(table).where(F.col("MRID").isNotNull())
        parts = parts.unionByName(rows.select(*master, F.struct(F.col(place).cast("long").alias("place"), F.struct(*columns).alias("entry")).alias(name)), allowMissingColumns=True)
    entries = {plural: F.transform(F.array_sort(F.collect_list(name)), lambda e: e["entry"]) for name, plural in (("rider", "riders"), ("beneficiary", "beneficiaries"), ("note", "notes"))}
    nested = parts.groupBy(*master).agg(F.max("policy").alias("policy"), *[value.alias(name) for name, value in entries.items()]).where("policy is not null")
    return nested.select("cycle_date", "policy.POLICY_NO", "policy.POL_STATUS", "riders", "beneficiaries", F.col("notes.NOTE_TEXT").alias("notes"))


def assemble_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each policy of the latest cycle as one nested row with its riders, beneficiaries and notes.

    Trailers belong to the master before them in their file. The parts of a policy, at most some
    hundreds, meet in one aggregation; a list without entries is empty.
    """
    ctx = LakeContext(spark, data_dir)
    records, _ = keyed_records(ctx, "POLMAST", ctx.cycle_dates("POLMAST")[-1:])
    master = ["file_id", "MRRecNum"]

    def part(rec_type: str, build) -> DataFrame:
        rows = records.where(F.col("kept") & F.col("MRRecNum").isNotNull() & (F.col("rec_type") == rec_type))
        return by_layout_version(ctx, rows, "POLMAST", lambda sub, lays: build(sub, lays[rec_type]), rec_types=[rec_type])

    def fields(name: str, *columns: str):
        def build(sub: DataFrame, layout: D.RecordLayout) -> DataFrame:
            values = [D.decode_field(F.col("payload"), layout.find(c))[0].alias(D.column_name(c)) for c in columns]
            return sub.select(*master, F.struct(F.col("rec_num").alias("place"), *values).alias(name))

        return build

    def riders(sub: DataFrame, layout: D.RecordLayout) -> DataFrame:
        return D.explode_occurs(sub, layout, "_1", keep=master).select(
            *master, F.struct(F.col("subIndex_1").alias("place"), "RIDER_CODE", F.col("RIDER_AMT").cast("decimal(10,2)").alias("RIDER_AMT")).alias("rider"))

    parts = part("PM01", fields("policy", "POLICY-NO", "POL-STATUS"))
    for other in (part("PM01", riders), part("PB01", fields("beneficiary", "BENE-NAME", "SHARE-PCT")), part("PN01", fields("note", "NOTE-TEXT"))):
        parts = parts.unionByName(other, allowMissingColumns=True)

    def entries(name: str, value) -> Column:
        return F.transform(F.array_sort(F.collect_list(name)), value)

    nested = parts.groupBy(*master).agg(
        F.max("policy").alias("policy"),
        entries("rider", lambda r: F.struct(r["RIDER_CODE"].alias("RIDER_CODE"), r["RIDER_AMT"].alias("RIDER_AMT"))).alias("riders"),
        entries("beneficiary", lambda b: F.struct(b["BENE_NAME"].alias("BENE_NAME"), b["SHARE_PCT"].cast("decimal(5,2)").alias("SHARE_PCT"))).alias("beneficiaries"),
        entries("note", lambda n: n["NOTE_TEXT"]).alias("notes"))
    return nested.where("policy is not null").select("policy.POLICY_NO", "policy.POL_STATUS", "riders", "beneficiaries", "notes")
