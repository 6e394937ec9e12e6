"""Record structuring of framed binary extracts.

* file names ``<CO>_<FEED>_<yyyymmdd>-<hhmmss>-<chunk>.bin`` give company, feed and cycle date;
* the record type is payload bytes 9-12 in code page 500;
* ``split_record_types`` routes records to their type's table or to a reject table;
* ``build_master_key`` builds the master key (MRID) of master records from registered parts;
* ``attach_preface`` gives every record its master's key and position counters;
* ``resolve_duplicate_masters`` numbers masters that repeat a key within a cycle.

Masters are carried forward by the framing walk, which passes a file in order. Where keys are
numbered across files, one key may hold a large share of all records; they are then numbered in
fixed-size chunks of record numbers, and the counts of earlier chunks are added.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ebcdic import ebcdic_text

DEFAULT_CHUNK_RECORDS = 1_000_000

_NAME_RE = r"^([^_]*)_([^_]*)_"


def name_company(file_name: Column) -> Column:
    return F.regexp_extract(file_name, _NAME_RE, 1)


def name_feed(file_name: Column) -> Column:
    return F.regexp_extract(file_name, _NAME_RE, 2)


def name_cycle_date(file_name: Column) -> Column:
    """The eight digits right after the second '_' of a file name (null if absent)."""
    d = F.regexp_extract(file_name, r"^[^_]*_[^_]*_([0-9]{8})", 1)
    return F.when(d != "", d)


def with_file_parts(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "company": name_company(F.col("file_name")),
            "feed": name_feed(F.col("file_name")),
            "cycle_date": name_cycle_date(F.col("file_name")),
        }
    )


def distinct_extract_files(extract_files: DataFrame) -> DataFrame:
    """Keep one row per file_name: the lowest file_id (a re-landed copy is read once).

    Surplus copies are found by name alone and taken out by a broadcast of their ids, one number
    for each re-landed file of up to gigabytes, so file content is never shuffled.
    """
    names = extract_files.select("file_name", "file_id")
    repeated = names.groupBy("file_name").agg(F.min("file_id").alias("first_id"), F.max("file_id").alias("last_id")).where("first_id < last_id")
    surplus = names.join(repeated, "file_name").where("file_id > first_id").select("file_id")
    return extract_files.join(F.broadcast(surplus), "file_id", "left_anti")


def record_type(payload: Column) -> Column:
    """Payload bytes 9-12 in cp500, as is; null when the payload is shorter than 13 bytes."""
    return F.when(F.octet_length(payload) >= 13, ebcdic_text(F.substring(payload, 10, 4)))


def with_record_type(records: DataFrame) -> DataFrame:
    return records.withColumn("rec_type", record_type(F.col("payload")))


def registry_record_types(feed_registry: DataFrame) -> DataFrame:
    """One row per registered (company, feed, rec_type) with its master flag and threshold."""
    return feed_registry.select(
        "company", "feed", "separate_non_unique", "max_rec_count_for_separation",
        F.explode("record_types").alias("rt"),
    ).select(
        "company", "feed", "separate_non_unique", "max_rec_count_for_separation",
        F.col("rt.rec_type").alias("rec_type"),
        F.coalesce(F.col("rt.is_master"), F.lit(False)).alias("is_master"),
        F.col("rt.separation_rec_count").alias("separation_rec_count"),
    )


def route_records(records: DataFrame, feed_registry: DataFrame) -> DataFrame:
    """Add company, feed, cycle_date, rec_type, listed (type registered for the file's feed)
    and is_master. The registry is configuration of bounded size and is broadcast."""
    typed = with_record_type(with_file_parts(records))
    types = registry_record_types(feed_registry).select(
        "company", "feed", "rec_type", F.lit(True).alias("listed"), "is_master"
    )
    out = typed.join(F.broadcast(types), ["company", "feed", "rec_type"], "left")
    return out.withColumns(
        {
            "listed": F.coalesce("listed", F.lit(False)),
            "is_master": F.coalesce("is_master", F.lit(False)),
        }
    )


def split_record_types(records: DataFrame, feed_registry: DataFrame) -> DataFrame:
    """file_id, rec_num, feed, rec_type, routed_to (the type if registered, else 'reject')."""
    routed = route_records(records, feed_registry)
    return routed.select(
        "file_id",
        "rec_num",
        "feed",
        "rec_type",
        F.when(F.col("listed"), F.col("rec_type")).otherwise(F.lit("reject")).alias("routed_to"),
    )


# ----------------------------------------------------------------------------- master keys

@dataclass(frozen=True)
class KeyPart:
    """One registered part of a master key."""

    field: str | None
    length: int
    conversion: str
    value: str | None = None
    offset: int | None = None


@dataclass
class FeedKey:
    company: str
    feed: str
    mrid_length: int
    parts: list[KeyPart] = field(default_factory=list)


def key_part_expr(payload: Column, part: KeyPart) -> Column:
    conv = (part.conversion or "text").lower()
    if conv == "constant":
        return F.lit(part.value or "")
    if part.offset is None:
        return F.lit(None).cast("string")
    raw = F.substring(payload, part.offset + 1, part.length)
    if conv in ("hex", "packed", "comp-3", "binary"):
        return F.hex(raw)
    return ebcdic_text(raw)


def master_key_expr(payload: Column, feed_col: Column, company_col: Column, keys: list[FeedKey]) -> Column:
    """MRID: key parts concatenated in registry order, right-padded with spaces to the feed's
    key width (never cut)."""
    expr = F.lit(None).cast("string")
    for k in keys:
        parts = [key_part_expr(payload, p) for p in k.parts]
        key = F.concat(*parts) if parts else F.lit("")
        padded = F.when(F.length(key) >= k.mrid_length, key).otherwise(F.rpad(key, k.mrid_length, " "))
        expr = F.when((feed_col == k.feed) & (company_col == k.company), padded).otherwise(expr)
    return expr


def build_master_key(routed: DataFrame, keys: list[FeedKey]) -> DataFrame:
    """One row per master record: file_id, rec_num, feed, mrid."""
    masters = routed.where(F.col("is_master"))
    return masters.select(
        "file_id", "rec_num", "feed",
        master_key_expr(F.col("payload"), F.col("feed"), F.col("company"), keys).alias("mrid"),
    )


# ----------------------------------------------------------------------------- preface

def attach_preface(numbered: DataFrame, keys: list[FeedKey]) -> DataFrame:
    """Give every record its master's key: adds ``MRID`` to routed records of ``walk_extracts``, whose
    ``master_head`` holds the key parts. Records before the first master of their file have none."""
    key = master_key_expr(F.col("master_head"), F.col("feed"), F.col("company"), keys)
    return numbered.withColumn("MRID", F.when(F.col("MRRecNum").isNotNull(), key)).drop("master_head")


def preface_columns(df: DataFrame) -> DataFrame:
    """The preface view of ``attach_preface`` output (records with a master only)."""
    return df.where(F.col("MRRecNum").isNotNull()).select(
        "file_id",
        "rec_num",
        F.col("cycle_date").alias("CycleDate"),
        F.col("rec_type").alias("RecType"),
        "MRID",
        F.col("MRRecNum").cast("long").alias("MRRecNum"),
        F.col("rec_num").alias("RecNum"),
        "SeqNum",
        F.col("start_byte").alias("StartBytePos"),
    )


def attach_special_preface(routed: DataFrame, header_type: str, header_key_bytes: int, widths: dict[str, int]) -> DataFrame:
    """Header records have no master: they get a preface of their own whose MRID is the
    header's first ``header_key_bytes`` bytes, right-padded to the feed's key width."""
    width = F.lit(None).cast("int")
    for feed, w in widths.items():
        width = F.when(F.col("feed") == feed, F.lit(w)).otherwise(width)
    key = ebcdic_text(F.substring("payload", 1, header_key_bytes))
    mrid = F.when(width.isNull() | (F.length(key) >= width), key).otherwise(F.rpad(key, width, " "))
    hdr = routed.where(F.col("rec_type") == header_type)
    return hdr.select(
        "file_id",
        "rec_num",
        F.col("cycle_date").alias("CycleDate"),
        F.col("rec_type").alias("RecType"),
        mrid.alias("MRID"),
        F.col("rec_num").alias("MRRecNum"),
        F.col("rec_num").alias("RecNum"),
        F.lit(1).cast("long").alias("SeqNum"),
        F.col("start_byte").alias("StartBytePos"),
    )


def number_in_file_order(df: DataFrame, keys: list[str], name: str, chunk_records: int = DEFAULT_CHUNK_RECORDS) -> DataFrame:
    """Add ``name``: 1, 2, ... for the rows of equal ``keys`` (nulls are equal), by (file_name, rec_num).

    One key may hold a large share of all rows, so this is not one window per key: rows are
    ranked within (key, file, chunk of record numbers), and the count of the same key in earlier
    files and chunks is added from a small aggregate.
    """
    df = df.withColumn("_chunk", F.floor((F.col("rec_num") - 1) / F.lit(chunk_records)).cast("long"))
    cols = [*keys, "file_name", "_chunk"]
    df = df.withColumn("_local", F.row_number().over(Window.partitionBy(*cols).orderBy("rec_num")))
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("file_name", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(*[F.col(c).alias(f"_g_{c}") for c in cols], F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_prior"))
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    return df.join(groups, same).withColumn(name, (F.col("_local") + F.col("_prior")).cast("int")).drop(
        *[f"_g_{c}" for c in cols], "_chunk", "_local", "_prior")


def resolve_duplicate_masters(masters: DataFrame, feed_registry: DataFrame,
                              chunk_records: int = DEFAULT_CHUNK_RECORDS) -> DataFrame:
    """Number masters sharing (feed, cycle_date, mrid) by (file_name, rec_num).

    Input: master rows with file_id, rec_num, file_name, company, feed, cycle_date, mrid.
    Output adds mr_unique_sequence and kept (all kept unless the feed separates repeats, in
    which case only the first).
    """
    sep = feed_registry.select("company", "feed", F.coalesce("separate_non_unique", F.lit(False)).alias("_sep"))
    df = number_in_file_order(masters, ["feed", "cycle_date", "mrid"], "mr_unique_sequence", chunk_records)
    df = df.join(F.broadcast(sep), ["company", "feed"], "left")
    return df.withColumn("kept", ~F.coalesce("_sep", F.lit(False)) | (F.col("mr_unique_sequence") == 1)).drop("_sep")
