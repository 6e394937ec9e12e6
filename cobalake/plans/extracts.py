"""Jobs over landed binary extracts: framing, profiling, routing, keys and decoding.

Each function takes ``(spark, data_dir)`` and returns the DataFrame the job reports. The
record type, field offsets and key parts come from the copybook catalog and the feed
registry, never from constants in the job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from ..functions import numeric as N
from ..functions.dates import yymmdd_to_date
from ..functions.ebcdic import ebcdic_text
from ..functions.masking import mask_letters_digits, overwrite_ebcdic, permute_digits, salted_digest
from ..operators import decode as D
from ..operators import profile as P
from ..operators import records as R
from ..session import output_root
from ..sources import rdw
from .context import LakeContext, by_layout_version


# ----------------------------------------------------------------------------- framing

def read_rdw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed extract (re-landed copies included) framed into RDW records."""
    ctx = LakeContext(spark, data_dir)
    return rdw.read_rdw_records(ctx.extract_files(distinct=False))


def framing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose framing stops before their last byte, with the offset and reason."""
    ctx = LakeContext(spark, data_dir)
    return rdw.framing_report(rdw.walk_extracts(ctx.extract_files(distinct=False), payloads=False)).where(~F.col("complete"))


def extract_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extract against its header's declared record count, and whether framing consumed
    every byte. Header: first record of type HD01; the count is its last field."""
    ctx = LakeContext(spark, data_dir)
    files = ctx.extract_files(distinct=False)
    walked = rdw.walk_extracts(files)
    report = rdw.framing_report(walked)
    first = R.with_record_type(walked.where(F.col("rec_num") == 1))
    count_text = ebcdic_text(F.substring("payload", 34, 9))
    declared = F.when(
        (F.col("rec_type") == "HD01") & F.coalesce(count_text.rlike("^[0-9]{9}$"), F.lit(False)),
        count_text.try_cast("long"),
    )
    first = first.select("file_id", declared.alias("declared"))
    out = report.join(first, "file_id", "left").select(
        "file_id",
        "file_name",
        "declared",
        F.greatest(F.col("records") - 1, F.lit(0)).cast("long").alias("counted"),
        "complete",
        F.coalesce(F.col("declared") == F.greatest(F.col("records") - 1, F.lit(0)), F.lit(False)).alias("matches"),
    )
    root = output_root(spark, "extract-check")
    out.write.mode("overwrite").parquet(f"{root}/extract_check")
    checked = spark.read.schema(out.schema).parquet(f"{root}/extract_check")
    # files that fail the check are set aside for review
    checked.where(~F.col("complete") | ~F.col("matches")).write.mode("overwrite").parquet(f"{root}/quarantine")
    return checked


def relanded_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names landed more than once, and whether every copy is byte-identical.

    Repeated names are found first; only their files are read, and compared by length and
    SHA-256, so no content is shuffled.
    """
    files = LakeContext(spark, data_dir).table("extract_files")
    repeated = files.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("file_name")
    digest = F.concat_ws(":", F.octet_length("content"), F.sha2("content", 256))
    landed = files.join(F.broadcast(repeated), "file_name", "left_semi").select("file_name", "landed_at", digest.alias("digest"))
    g = landed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.min("digest") == F.max("digest")).alias("same_content"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return g.where(F.col("copies") > 1)


def extract_cycle_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and cycle: distinct files, landed copies, landing window and lateness (a file
    of the cycle landed after the first landing of a later cycle of the same feed)."""
    files = LakeContext(spark, data_dir).table("extract_files").select("file_name", "landed_at")
    files = files.select(
        R.name_feed(F.col("file_name")).alias("feed"),
        R.name_cycle_date(F.col("file_name")).alias("cycle_date"),
        "file_name",
        "landed_at",
    )
    g = files.groupBy("feed", "cycle_date").agg(
        F.countDistinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("copies"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    later = Window.partitionBy("feed").orderBy(F.col("cycle_date").asc_nulls_first()).rowsBetween(1, Window.unboundedFollowing)
    next_first = F.min("first_landed").over(later)
    return g.withColumn("late", F.coalesce(F.col("last_landed") > next_first, F.lit(False)))


# ----------------------------------------------------------------------------- profiling

def record_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file and record type: first offset, records, and the file's record count."""
    return P.record_type_census(read_rdw_records(spark, data_dir))


def expand_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each byte value occurs at each payload position, per record type."""
    return P.expand_bytes(read_rdw_records(spark, data_dir))


def heavy_record_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record types whose count in a cycle exceeds the feed's separation threshold."""
    ctx = LakeContext(spark, data_dir)
    return P.heavy_record_types(ctx.framed(), ctx.table("feed_registry"))


# ----------------------------------------------------------------------------- routing & keys

def split_record_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every framed record routed to its record type's table, or to 'reject'."""
    ctx = LakeContext(spark, data_dir)
    return R.split_record_types(ctx.framed(distinct=False), ctx.table("feed_registry"))


#: Bytes that the raw capture keeps of a record.
RAW_MAX_BYTES = 1000


def capture_raw_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of unregistered types kept as lower-case hex of payload bytes 13 onward."""
    ctx = LakeContext(spark, data_dir)
    routed = ctx.routed(distinct=False)
    rejected = routed.where(~F.col("listed"))
    return rejected.select(
        "file_id",
        "rec_num",
        "rec_type",
        D.unknown_bytes(F.col("payload"), F.lit(13), max_bytes=RAW_MAX_BYTES, empty_as_null=False).alias("UnKnown"),
    )


def _masters(ctx: LakeContext, routed: DataFrame) -> DataFrame:
    return routed.where(F.col("is_master")).select(
        "file_id", "rec_num", "file_name", "company", "feed", "cycle_date",
        R.master_key_expr(F.col("payload"), F.col("feed"), F.col("company"), ctx.feed_keys).alias("mrid"),
    )


def build_master_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master key (MRID) of every master record of the distinct extract files."""
    ctx = LakeContext(spark, data_dir)
    return R.build_master_key(ctx.routed(), ctx.feed_keys)


def attach_preface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that follows a master, with its master's key and position counters."""
    return R.preface_columns(LakeContext(spark, data_dir).keyed())


def attach_special_preface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header records (HD01) with a preface of their own: the full-width header key."""
    ctx = LakeContext(spark, data_dir)
    widths = {f.feed: f.mrid_length for f in ctx.feeds.values() if f.mrid_length}
    return R.attach_special_preface(ctx.routed(), "HD01", 9, widths)


def resolve_duplicate_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masters numbered within (feed, cycle, key), with the kept flag."""
    ctx = LakeContext(spark, data_dir)
    masters = _masters(ctx, ctx.routed())
    out = R.resolve_duplicate_masters(masters, ctx.table("feed_registry"))
    return out.select("file_id", "rec_num", "feed", "cycle_date", "mrid", "mr_unique_sequence", "kept")


def approx_distinct_masters(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct master keys per feed and cycle (HyperLogLog++, mergeable partials)."""
    ctx = LakeContext(spark, data_dir)
    masters = _masters(ctx, ctx.routed())
    return masters.groupBy("feed", "cycle_date").agg(
        F.approx_count_distinct("mrid", rsd).cast("double").alias("distinct_masters_est")
    )


# ----------------------------------------------------------------------------- decoding

def _typed(ctx: LakeContext, rec_types: list[str], distinct: bool = False) -> DataFrame:
    routed = R.with_record_type(R.with_file_parts(ctx.framed(distinct=distinct)))
    return routed.where(F.col("rec_type").isin(rec_types))


def _decode_subset(df: DataFrame, layout: D.RecordLayout, names: list[str], keep: list[str]) -> DataFrame:
    cols = [F.col(c) for c in keep]
    pairs = []
    for spec in layout.fields_at(""):
        if spec.column in names:
            value, valid = D.decode_field(F.col("payload"), spec)
            cols.append(value.alias(spec.column))
            pairs.append((spec.column, valid))
    cols.append(D.errors_array(pairs).alias("_decode_errors"))
    return df.select(*cols)


def decode_records(spark: SparkSession, data_dir: str, feed: str = "POLMAST", rec_type: str = "PM01") -> DataFrame:
    """Records of one type decoded by their copybook layout, invalid values null and named."""
    ctx = LakeContext(spark, data_dir)
    df = _typed(ctx, [rec_type])
    return by_layout_version(ctx, df, feed, lambda sub, lays: D.decode_records(sub, lays[rec_type]), rec_types=[rec_type])


def decode_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Note records (PN01) with their EBCDIC text fields converted to Unicode."""
    ctx = LakeContext(spark, data_dir)
    df = _typed(ctx, ["PN01"])
    names = ["POLICY_NO", "NOTE_DATE", "NOTE_TEXT"]
    out = by_layout_version(ctx, df, "POLMAST", lambda sub, lays: _decode_subset(sub, lays["PN01"], names, ["file_id", "rec_num"]), rec_types=["PN01"])
    return out.select("file_id", "rec_num", *names)


def decode_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed-decimal fields of policy masters: FACE_AMT, ANNUAL_PREM and RIDER_CNT."""
    ctx = LakeContext(spark, data_dir)
    df = _typed(ctx, ["PM01"])
    names = ["FACE_AMT", "ANNUAL_PREM", "RIDER_CNT"]
    return by_layout_version(ctx, df, "POLMAST", lambda sub, lays: _decode_subset(sub, lays["PM01"], names, ["file_id", "rec_num"]), rec_types=["PM01"])


def decode_zoned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoned display numerics: PAY_AMT of payments (signed) and SHARE_PCT of beneficiaries."""
    ctx = LakeContext(spark, data_dir)
    pay = _typed(ctx, ["PY01"])
    bene = _typed(ctx, ["PB01"])
    keep = ["file_id", "rec_num", "rec_type"]
    a = by_layout_version(ctx, pay, "PAYHIST", lambda sub, lays: _decode_subset(sub, lays["PY01"], ["PAY_AMT"], keep), rec_types=["PY01"])
    b = by_layout_version(ctx, bene, "POLMAST", lambda sub, lays: _decode_subset(sub, lays["PB01"], ["SHARE_PCT"], keep), rec_types=["PB01"])
    out = a.unionByName(b, allowMissingColumns=True)
    return out.select("file_id", "rec_num", "rec_type", "PAY_AMT", "SHARE_PCT", "_decode_errors")


def decode_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Big-endian binary fields: AGENT_NO of policy masters (signed), BATCH_NO of payments."""
    ctx = LakeContext(spark, data_dir)
    keep = ["file_id", "rec_num", "rec_type"]
    a = by_layout_version(ctx, _typed(ctx, ["PM01"]), "POLMAST", lambda sub, lays: _decode_subset(sub, lays["PM01"], ["AGENT_NO"], keep), rec_types=["PM01"])
    b = by_layout_version(ctx, _typed(ctx, ["PY01"]), "PAYHIST", lambda sub, lays: _decode_subset(sub, lays["PY01"], ["BATCH_NO"], keep), rec_types=["PY01"])
    out = a.unionByName(b, allowMissingColumns=True)
    return out.select("file_id", "rec_num", "rec_type", F.col("AGENT_NO").cast("long"), F.col("BATCH_NO").cast("long"))


def decode_legacy_dates(dates: DataFrame, text_col: str, pivot: int = 50) -> DataFrame:
    """Add ``<text_col>`` decoded as a YYMMDD date with century ``pivot`` as column 'issue_date'."""
    return dates.withColumn("issue_date", yymmdd_to_date(F.col(text_col), pivot))


def decode_leading_sign(amounts: DataFrame) -> DataFrame:
    """Payment amounts that carry their sign on the first digit: ``file_id, rec_num, PAY_AMT`` from
    the nine bytes in ``amount``. A value that is no such number, or has another length, is null."""
    value, _ = N.decode_zoned(F.col("amount"), 0, 9, 2, signed=True, sign_first=True)
    return amounts.select("file_id", "rec_num", F.when(F.octet_length("amount") == 9, value).alias("PAY_AMT"))


def mask_tables(spark: SparkSession, data_dir: str, salt: str = "") -> DataFrame:
    """Masked twins of decoded policy records of masked feeds: salted SHA-256 of the policy
    number (joinable) and letter/digit masking of the insured name."""
    ctx = LakeContext(spark, data_dir)
    masked_feeds = [f.feed for f in ctx.feeds.values() if f.masked and f.kind == "binary"]
    df = _typed(ctx, ["PM01"]).where(F.col("feed").isin(masked_feeds))
    dec = by_layout_version(ctx, df, "POLMAST", lambda sub, lays: D.decode_records(sub, lays["PM01"]), rec_types=["PM01"])
    masked = dec.select(
        "file_id",
        "rec_num",
        salted_digest(F.col("POLICY_NO"), salt).alias("POLICY_NO"),
        mask_letters_digits(F.col("INSURED_NAME")).alias("INSURED_NAME"),
        "POL_STATUS",
        "ANNUAL_PREM",
    )
    root = output_root(spark, "masked")
    masked.write.mode("overwrite").parquet(f"{root}/masked_polmast_pm01")
    return spark.read.schema(masked.schema).parquet(f"{root}/masked_polmast_pm01")


#: Fields of each record type that hold its own key, its policy's number and a person's name.
TWIN_FIELDS = {
    "PM01": ("POLICY-NO", "POLICY-NO", "INSURED-NAME"),
    "PB01": ("POLICY-NO", "POLICY-NO", "BENE-NAME"),
    "CM01": ("CLAIM-NO", "POLICY-REF", None),
}


def publish_masked_twins(spark: SparkSession, data_dir: str, salt: str = "", rec_types: tuple[str, ...] = ("PM01", "PB01", "CM01"),
                         out_root: str | None = None) -> DataFrame:
    """Masked twins of the listed record types of masked feeds, for use outside production.

    Keys become salted digests, so claims still join to their policies; letters and digits of
    names are masked. The twins are written under ``out_root`` (a new folder under the checkpoint
    folder when omitted), apart from the unmasked tables, one folder per table.
    """
    ctx = LakeContext(spark, data_dir)
    records = R.with_record_type(R.with_file_parts(ctx.framed()))
    twins = spark.createDataFrame([], "file_id bigint, rec_num bigint, table_name string, record_key string, policy_key string, person_name string")
    for cfg in ctx.feeds.values():
        for rec_type in sorted(set(rec_types) & set(cfg.listed_types) & set(TWIN_FIELDS)) if cfg.masked and cfg.kind == "binary" else []:
            def twin(sub: DataFrame, layouts: dict, rec_type: str = rec_type, table: str = f"{cfg.feed}_{rec_type}".lower()) -> DataFrame:
                key, policy, person = (
                    D.decode_field(F.col("payload"), layouts[rec_type].find(name))[0] if name else F.lit(None).cast("string")
                    for name in TWIN_FIELDS[rec_type])
                return sub.select("file_id", "rec_num", F.lit(table).alias("table_name"), salted_digest(key, salt).alias("record_key"),
                                  salted_digest(policy, salt).alias("policy_key"), mask_letters_digits(person).alias("person_name"))

            rows = records.where((F.col("company") == cfg.company) & (F.col("feed") == cfg.feed) & (F.col("rec_type") == rec_type))
            twins = twins.unionByName(by_layout_version(ctx, rows, cfg.feed, twin, rec_types=[rec_type]))
    path = f"{out_root or output_root(spark, 'masked')}/masked/{uuid.uuid4().hex[:12]}"
    twins.write.partitionBy("table_name").parquet(path)
    return spark.read.schema(twins.schema).parquet(path).select(*twins.columns)


def publish_masked_records(spark: SparkSession, data_dir: str, secret: str = "", out_root: str | None = None) -> DataFrame:
    """Policy masters of masked feeds as records in their own layout, for test systems that read extracts.

    Policy numbers get other digits, one-to-one, and names lose their letters and digits; all other bytes
    stay, so each record still decodes by its copybook. The records are written under ``out_root`` (a new
    folder under the checkpoint folder when omitted); returned with fields decoded from the masked bytes.
    A field that the record is too short for stays as it is.
    Set ``secret`` for data that leaves production: without one, anybody can restore the numbers.
    """
    ctx = LakeContext(spark, data_dir)
    feeds = [f.feed for f in ctx.feeds.values() if f.masked and f.kind == "binary"]

    def mask(sub: DataFrame, layouts: dict) -> DataFrame:
        for name, change in (("POLICY-NO", lambda text: permute_digits(text, secret)), ("INSURED-NAME", mask_letters_digits)):
            field = layouts["PM01"].find(name)
            raw = F.substring("payload", field.offset + 1, field.length)
            sub = sub.withColumn("field_text", D.decode_field(F.col("payload"), field)[0])
            written = F.overlay("payload", overwrite_ebcdic(raw, change(F.col("field_text"))), field.offset + 1)
            sub = sub.withColumn("payload", F.when(F.col("field_text").isNotNull(), written).otherwise(F.col("payload")))
        return D.decode_records(sub, layouts["PM01"], keep=["file_id", "rec_num", "payload"])

    masked = by_layout_version(ctx, _typed(ctx, ["PM01"]).where(F.col("feed").isin(feeds)), "POLMAST", mask, rec_types=["PM01"]).select(
        "file_id", "rec_num", "payload", "POLICY_NO", "INSURED_NAME", "POL_STATUS", "ANNUAL_PREM")
    path = f"{out_root or output_root(spark, 'masked')}/records/{uuid.uuid4().hex[:12]}"
    masked.write.parquet(path)
    return spark.read.schema(masked.schema).parquet(path)


# ----------------------------------------------------------------------------- OCCURS

def _children(ctx: LakeContext, feed: str, rec_type: str, path: str, with_ancestors: bool = False) -> DataFrame:
    df = _typed(ctx, [rec_type], distinct=True)
    return by_layout_version(
        ctx, df, feed, lambda sub, lays: D.explode_occurs(sub, lays[rec_type], path, with_ancestors=with_ancestors),
        rec_types=[rec_type],
    )


def explode_occurs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed repeating group: the 12 monthly amounts of each payment record."""
    out = _children(LakeContext(spark, data_dir), "PAYHIST", "PY01", "_1")
    return out.select("file_id", "rec_num", "subIndex_1", "MONTH_AMT")


def explode_occurs_depending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variable repeating group: riders of each policy master, count from RIDER_CNT."""
    out = _children(LakeContext(spark, data_dir), "POLMAST", "PM01", "_1")
    return out.select("file_id", "rec_num", "subIndex_1", "RIDER_CODE", "RIDER_AMT")


def explode_nested_occurs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeating group nested in a variable one: adjustments of each claim line."""
    out = _children(LakeContext(spark, data_dir), "CLMHIST", "CM01", "_1_1")
    return out.select("file_id", "rec_num", "subIndex_1", "subIndex_2", "ADJ_CODE", "ADJ_AMT")


def decode_moving_fields(records: DataFrame, layout: D.RecordLayout) -> DataFrame:
    """Records whose fields move with the counts before them, one row each, with nested lists.

    ``records`` has ``file_id, rec_num, payload``; what cannot be decoded is null.
    """
    nested = D.decode_nested(records, layout)
    columns = [name for name in nested.columns if name not in ("UnKnown", "_decode_errors")]
    return nested.select(*[_without_errors(F.col(name), nested.schema[name].dataType).alias(name) for name in columns])


def _without_errors(value: Column, kind: DataType) -> Column:
    """An array of structs without their ``_decode_errors``, at every depth."""
    if not isinstance(kind, ArrayType) or not isinstance(kind.elementType, StructType):
        return value
    fields = [f for f in kind.elementType.fields if f.name != "_decode_errors"]
    return F.transform(value, lambda x: F.struct(*[_without_errors(x[f.name], f.dataType).alias(f.name) for f in fields]))


# ----------------------------------------------------------------------------- renderings

NOTE_RENDERING = {"POLICY_NO": "quotedtext", "NOTE_TEXT": "specialtext"}
POLICY_DERIVATIONS = [
    ("ISSUE_DT", ("ISSUE_DATE",), "try_to_date(ISSUE_DATE, 'yyyyMMdd')"),
    ("PREMIUM_RATE", ("FACE_AMT", "ANNUAL_PREM"),
     "CASE WHEN FACE_AMT > 0 THEN CAST(ANNUAL_PREM * 1000 / FACE_AMT AS DECIMAL(12,4)) END"),
]


def render_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Note records rendered for text outputs: the policy number quoted, control characters
    of the note text replaced, and the note text also cut to its used length (a field
    widened by another field)."""
    from ..operators.render import render_text_variants as render

    notes = decode_text(spark, data_dir)
    notes = notes.withColumn("NOTE_LEN", F.length(F.rtrim("NOTE_TEXT")))
    notes = notes.withColumn("NOTE_USED", F.col("NOTE_TEXT"))
    return render(notes, NOTE_RENDERING, widen={"NOTE_USED": "NOTE_LEN"})


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy masters with derived columns placed after their source fields: the issue date
    as a date and the annual premium per 1000 of face amount."""
    from ..operators.render import Derivation
    from ..operators.render import derive_columns as derive

    dec = decode_records(spark, data_dir)
    return derive(dec, [Derivation(n, s, e) for n, s, e in POLICY_DERIVATIONS])
