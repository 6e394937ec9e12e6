"""Jobs over text and delimited feed lines (``feed_lines``): fixed-width rate tables cut by
copybook, bank drafts and address changes parsed from quoted CSV, cycle-date stamping,
current tables and cycle-partitioned history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feeds as T
from ..operators.decode import RecordLayout
from ..session import cut_lineage, output_root
from ..sources.cycles import list_markers, read_cycles, write_cycles
from .context import FeedConfig, LakeContext, by_layout_version

EIGHT_DIGITS = r"([0-9]{8})"


def _feed_lines(ctx: LakeContext, company: str, feed: str) -> DataFrame:
    lines = ctx.table("feed_lines")
    return lines.where(F.col("file_name").startswith(f"{company}_{feed}_"))


def _first_eight_digits(col: str = "file_name"):
    d = F.regexp_extract(col, EIGHT_DIGITS, 1)
    return F.when(d != "", d)


# ----------------------------------------------------------------------------- fixed width

def _rec_type_field(layouts: dict[str, RecordLayout]):
    for lay in layouts.values():
        spec = lay.find("REC-TYPE")
        if spec is not None:
            return spec
    return None


def realigned_text_lines(ctx: LakeContext, feed: str) -> DataFrame:
    """Lines of one text feed realigned by its registry settings, with cycle_date; lines
    empty or all spaces after realignment are flagged ``blank``."""
    cfg = ctx.feeds[feed]
    lines = _feed_lines(ctx, cfg.company, cfg.feed)
    text = T.realign(F.col("line"), cfg.remove_leading_chars, cfg.add_leading_spaces)
    return lines.select(
        "line_id", "file_name", "line_no", "line",
        text.alias("text"),
        _first_eight_digits().alias("cycle_date"),
        F.lit(cfg.feed).alias("feed"),
    ).withColumn("blank", F.trim(F.col("text")) == "")


def _typed_text_lines(ctx: LakeContext, feed: str) -> DataFrame:
    """Realigned lines with trailer_id and known (a record type of the copybook)."""
    df = realigned_text_lines(ctx, feed)

    def build(sub: DataFrame, layouts: dict[str, RecordLayout]) -> DataFrame:
        spec = _rec_type_field(layouts)
        tid = F.substring("text", spec.offset + 1, spec.length) if spec is not None else F.lit(None).cast("string")
        return sub.withColumns({"trailer_id": tid, "known": F.coalesce(tid.isin(list(layouts)), F.lit(False))})

    return by_layout_version(ctx, df, feed, build)


def read_fixed_text(spark: SparkSession, data_dir: str, feed: str = "RATETBL", rec_type: str = "RD") -> DataFrame:
    """Detail lines of a fixed-width feed cut into typed display fields."""
    ctx = LakeContext(spark, data_dir)
    df = _typed_text_lines(ctx, feed).where(~F.col("blank") & (F.col("trailer_id") == rec_type))

    def build(sub: DataFrame, layouts: dict[str, RecordLayout]) -> DataFrame:
        lay = layouts[rec_type]
        out = T.cut_fixed_text(sub, lay, "text", keep=["line_id", "file_name", "line_no"])
        return out.drop(*[c for c in out.columns if c == "REC_TYPE"])

    return by_layout_version(ctx, df, feed, build, rec_types=[rec_type])


def rate_summary_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate lines per plan code and effective date with their rate range. Partial
    aggregation absorbs the hot plan code before the shuffle."""
    rates = read_fixed_text(spark, data_dir, "RATETBL", "RD")
    return rates.groupBy("PLAN_CODE", "EFF_DATE").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("RATE").alias("min_rate"),
        F.max("RATE").alias("max_rate"),
        F.count_if(F.col("RATE").isNull()).alias("null_rates"),
    )


def _text_feeds(ctx: LakeContext) -> list[str]:
    return [f.feed for f in ctx.feeds.values() if f.kind == "text" and f.copybook_name]


def classified_text_lines(ctx: LakeContext, only: list[str] | None = None) -> DataFrame:
    """All text feed lines (or those of the ``only`` feeds) with their destination table
    ('<feed>_<id>' or '<feed>_reject') and quarantine reason (blank, unknown_type,
    bad_number) if any."""
    parts = []
    for feed in only or _text_feeds(ctx):
        df = _typed_text_lines(ctx, feed)

        def build(sub: DataFrame, layouts: dict[str, RecordLayout]) -> DataFrame:
            bad = F.lit(False)
            for rt, lay in layouts.items():
                bad = F.when(F.col("trailer_id") == rt, T.bad_number(F.col("text"), lay)).otherwise(bad)
            return sub.withColumn("_bad", bad)

        df = by_layout_version(ctx, df, feed, build)
        lower = feed.lower()
        df = df.withColumns(
            {
                "table_name": F.when(F.col("known"), F.concat(F.lit(lower + "_"), F.lower("trailer_id"))).otherwise(
                    F.lit(lower + "_reject")
                ),
                "reason": F.when(F.col("blank"), F.lit("blank"))
                .when(~F.col("known"), F.lit("unknown_type"))
                .when(F.col("_bad"), F.lit("bad_number")),
            }
        ).drop("_bad")
        parts.append(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_feed_lines(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Text feed lines that cannot be loaded, with the reason, written to a reject table
    under ``out_root`` (a new folder under the checkpoint folder when omitted)."""
    ctx = LakeContext(spark, data_dir)
    q = classified_text_lines(ctx).where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")
    root = out_root or output_root(spark, "quarantine")
    q.write.mode("overwrite").parquet(f"{root}/quarantine/feed_lines")
    return spark.read.schema(q.schema).parquet(f"{root}/quarantine/feed_lines")


def load_text_feed(spark: SparkSession, data_dir: str, out_root: str | None = None, cycle_date: str | None = None,
                   feed: str | None = None) -> DataFrame:
    """Cut every fixed-width text feed into one typed table per trailer id and cycle.

    Writes ``history/hist_<table>``, where a cycle that is loaded again replaces itself, and registers
    the newest cycle of each table as its current table. Every cycle is cut by the copybook
    version in force for it; lines with unknown trailer ids go to ``<feed>_reject``.
    Returns rows per (feed, cycle_date, table_name).
    """
    ctx = LakeContext(spark, data_dir)
    root = out_root or output_root(spark, "text-feeds")
    only = [feed] if feed else None
    classified = classified_text_lines(ctx, only).where(~F.col("blank"))
    if cycle_date is not None:
        classified = classified.where(F.col("cycle_date") == cycle_date)
    # one pass over the feed lines; every table is cut from this materialised copy
    table_name = F.concat(F.lower("feed"), F.lit("_"), F.when(F.col("known"), F.lower("trailer_id")).otherwise(F.lit("reject")))
    classified = cut_lineage(classified.withColumn("table_name", table_name))
    counts = classified.groupBy("feed", "cycle_date", "table_name").agg(F.count(F.lit(1)).alias("rows"))
    landed = {r["table_name"] for r in counts.select("table_name").distinct().collect()}
    written = []
    for feed in only or _text_feeds(ctx):
        cfg = ctx.feeds[feed]
        versions = [ctx.layouts(int(v["copybook_id"])) for v in ctx.copybook_versions if v["copybook_name"] == cfg.copybook_name]
        for rec_type in [*sorted({rt for layouts in versions for rt in layouts}), None]:
            table = f"{feed.lower()}_{rec_type.lower() if rec_type else 'reject'}"
            if table not in landed:
                continue

            def cut(sub: DataFrame, layouts: dict[str, RecordLayout], rec_type: str | None = rec_type) -> DataFrame:
                if rec_type not in layouts:
                    return sub.select("line_id", "file_name", "line_no", "line", "cycle_date")
                return T.cut_fixed_text(sub, layouts[rec_type], "text", keep=["line_id", "file_name", "line_no", "cycle_date"])

            rows = classified.where(F.col("table_name") == table)
            rows = by_layout_version(ctx, rows, feed, cut, rec_types=[rec_type]) if rec_type else cut(rows, {})
            write_cycles(rows.withColumn("CycleDate", F.coalesce("cycle_date", F.lit(UNDATED))), f"{root}/history/hist_{table}", "CycleDate")
            register_current(spark, cfg, root, table)
            written.append(table)
    return counts.where(F.col("table_name").isin(written)) if written else counts.limit(0)


#: Stands for the cycle of rows whose file has no date. It is never the current one.
UNDATED = "undated"


def register_current(spark: SparkSession, cfg: FeedConfig, root: str, table: str) -> None:
    """Point ``curr_<table>`` of database ``dl_<system>_<feed>`` at the newest cycle in the table's
    history, whichever cycle was loaded last. The history keeps the data, so a load that stops
    before this leaves the current table as it was."""
    history = f"{root}/history/hist_{table}"
    folders = {c: m["folder"] for c, m in list_markers(spark, f"{history}/_cycles").items() if m["folder"] and c != UNDATED}
    if not folders:
        return
    db = f"dl_{cfg.system}_{cfg.feed}".lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/_catalog/{db}.db'")
    spark.sql(f"DROP TABLE IF EXISTS {db}.curr_{table}")
    spark.sql(f"CREATE TABLE {db}.curr_{table} USING parquet LOCATION '{history}/{folders[max(folders)]}'")


# ----------------------------------------------------------------------------- delimited

def stamp_cycle_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycle date of each delimited data file: its control file wins, else the name."""
    ctx = LakeContext(spark, data_dir)
    files = ctx.table("feed_lines").select("file_name").where(F.col("file_name").endswith(".csv")).distinct()
    return T.stamp_cycle_date(files, ctx.table("cycle_controls"))


def parsed_delimited(ctx: LakeContext, feed: str) -> DataFrame:
    """Non-empty lines of one delimited feed parsed in copybook field order and stamped with
    their file's cycle date."""
    cfg = ctx.feeds[feed]
    lines = _feed_lines(ctx, cfg.company, cfg.feed).where(F.col("line") != "")
    files = lines.select("file_name").distinct()
    stamps = T.stamp_cycle_date(files, ctx.table("cycle_controls")).select("file_name", "cycle_date")
    df = lines.join(stamps, "file_name", "left")

    def build(sub: DataFrame, layouts: dict[str, RecordLayout]) -> DataFrame:
        lay = next(iter(layouts.values()))
        fields = [f for f in lay.fields_at("")]
        return T.typed_delimited(sub, fields, "line", keep=["line_id", "file_name", "cycle_date"])

    return by_layout_version(ctx, df, feed, build)


def read_delimited_feed(spark: SparkSession, data_dir: str, feed: str = "BANKDRF") -> DataFrame:
    """Bank draft lines parsed in copybook field order, surplus fields kept as UnKnown."""
    return parsed_delimited(LakeContext(spark, data_dir), feed)


def draft_totals_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank draft counts and amounts by cycle date and status."""
    drafts = read_delimited_feed(spark, data_dir, "BANKDRF")
    return drafts.groupBy("cycle_date", "DRAFT_STATUS").agg(
        F.count(F.lit(1)).alias("drafts"),
        F.sum("DRAFT_AMT").cast("decimal(20,2)").alias("total_amount"),
    )


def append_history(df: DataFrame, history_path: str, cycle_col: str = "cycle_date", cycles: list[str] | None = None) -> DataFrame:
    """Put the rows with a cycle date into history, compressed and partitioned by CycleDate.
    Each cycle present, or named in ``cycles``, replaces what history held of it. Returns the
    rows that have no cycle date, which are reported rather than appended."""
    write_cycles(df.where(F.col(cycle_col).isNotNull()).withColumn("CycleDate", F.col(cycle_col)), history_path, "CycleDate", cycles)
    return df.where(F.col(cycle_col).isNull())


def history_cycle_counts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> tuple[DataFrame, str]:
    root = out_root or output_root(spark, "drafts")
    path = f"{root}/history/hist_bankdrf"
    drafts = read_delimited_feed(spark, data_dir, "BANKDRF")
    undated = append_history(drafts, path)
    undated.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{root}/undated/bankdrf")
    return read_cycles(spark, path, drafts.withColumn("CycleDate", F.col("cycle_date")).schema), root


def append_history_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Add every cycle of the bank draft feed to history and report rows per cycle. Files whose
    rows have no cycle date are listed in ``undated/bankdrf`` under ``out_root``."""
    hist, _ = history_cycle_counts(spark, data_dir, out_root)
    return hist.groupBy(F.col("CycleDate").alias("cycle_date")).agg(F.count(F.lit(1)).alias("rows"))


def month_end_snapshot(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The last loaded cycle of each month from the bank draft history, written as the
    end-of-month table."""
    hist, root = history_cycle_counts(spark, data_dir, out_root)
    cycles = hist.groupBy("CycleDate").agg(F.count(F.lit(1)).alias("rows"))
    month_end = cycles.groupBy(F.substring("CycleDate", 1, 6).alias("month")).agg(
        F.max(F.struct("CycleDate", "rows")).alias("_m")
    ).select("month", F.col("_m.CycleDate").alias("cycle_date"), F.col("_m.rows").alias("rows"))
    eom = hist.join(F.broadcast(month_end.select(F.col("cycle_date").alias("CycleDate"))), "CycleDate", "left_semi")
    eom.write.mode("overwrite").partitionBy("CycleDate").parquet(f"{root}/eom/eom_bankdrf")
    return month_end


def load_delimited_feed(spark: SparkSession, data_dir: str, out_root: str | None = None, cycle_date: str | None = None,
                        feed: str | None = None) -> DataFrame:
    """Read every delimited feed in copybook order, stamp cycle dates and put each cycle into history;
    the newest cycle there is the current table. Files without a date are listed in ``undated``.
    Returns rows per (feed, cycle_date), with a null date for those files."""
    ctx = LakeContext(spark, data_dir)
    root = out_root or output_root(spark, "delimited")
    counts = []
    for cfg in ctx.feeds.values():
        if cfg.kind != "delimited" or not cfg.copybook_name or (feed and cfg.feed != feed):
            continue
        parsed = parsed_delimited(ctx, cfg.feed)
        if cycle_date is not None:
            parsed = parsed.where(F.col("cycle_date") == cycle_date)
            if parsed.isEmpty():  # no file that day: all tables stay
                continue
        name = cfg.feed.lower()
        parsed = cut_lineage(parsed)
        undated = append_history(parsed, f"{root}/history/hist_{name}")
        undated.select("file_name").distinct().write.mode("overwrite").parquet(f"{root}/undated/{name}")
        register_current(spark, cfg, root, name)
        counts.append(
            parsed.groupBy("cycle_date").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(cfg.feed).alias("feed"), "cycle_date", "rows"
            )
        )
    if not counts:
        return spark.createDataFrame([], "feed string, cycle_date string, rows bigint")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _address_order():
    return F.struct(
        F.col("CHG_DATE").isNotNull(), F.col("CHG_DATE"), F.col("CHG_ID").isNotNull(), F.col("CHG_ID"), F.col("line_id")
    )


ADDRESS_COLUMNS = ["POLICY_NO", "CHG_ID", "ADDR_LINE", "CITY", "STATE", "ZIP", "CHG_DATE"]


def merge_addresses(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge address changes into a current-address table: per policy the change with the
    greatest CHG_DATE (null lowest), then CHG_ID, then line_id wins. The merge is a max per
    key, so merging files one at a time in any order gives the same table."""
    rows = changes.where(F.col("POLICY_NO").isNotNull()).select(*ADDRESS_COLUMNS, "line_id")
    if current is not None:
        rows = rows.unionByName(current.select(*ADDRESS_COLUMNS, "line_id"))
    best = rows.groupBy("POLICY_NO").agg(
        F.max(F.struct(_address_order().alias("o"), F.struct(*ADDRESS_COLUMNS, "line_id").alias("v"))).alias("_w")
    )
    return best.select("_w.v.*")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def current_addresses(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The newest version of the address table under ``out_root``, or None before the first."""
    versions = f"{out_root}/current/curr_policy_address_versions"
    if not _exists(spark, versions):
        return None
    newest = spark.read.parquet(versions).orderBy(F.col("number").desc()).first()
    return spark.read.parquet(newest["path"])


def upsert_policy_addresses(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge all address change lines into the current-address table under ``out_root``
    (latest change per policy wins) and return the merged table.

    Each merge writes a new version of the table and then names it in the list of versions, so
    readers see one row per policy, and a merge that stops midway changes nothing.
    """
    root = out_root or output_root(spark, "addresses")
    versions = f"{root}/current/curr_policy_address_versions"
    changes = parsed_delimited(LakeContext(spark, data_dir), "ADDRCHG")
    number = spark.read.parquet(versions).count() + 1 if _exists(spark, versions) else 1
    path = f"{root}/current/curr_policy_address/{uuid.uuid4().hex[:12]}"
    merge_addresses(current_addresses(spark, root), changes).write.parquet(path)
    spark.range(1).select(F.lit(number).alias("number"), F.lit(path).alias("path")).write.mode("append").parquet(versions)
    return spark.read.parquet(path).select(*ADDRESS_COLUMNS)
