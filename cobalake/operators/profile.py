"""Profiling aggregations over framed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ebcdic import ebcdic_text
from . import records as R


def record_type_census(records: DataFrame) -> DataFrame:
    """One row per (file_id, rec_type): first_offset, records and file_records.

    The per-file total is a window over the aggregated rows (files x types), not over records.
    """
    typed = R.with_record_type(records)
    g = typed.groupBy("file_id", "rec_type").agg(
        F.min("start_byte").alias("first_offset"),
        F.count(F.lit(1)).alias("records"),
    )
    return g.withColumn("file_records", F.sum("records").over(Window.partitionBy("file_id")).cast("long"))


def expand_bytes(records: DataFrame) -> DataFrame:
    """Byte-value frequencies per (rec_type, 1-based payload position).

    Each payload byte is one observation. Partial aggregation happens before the shuffle, so
    the shuffled data is bounded by types x positions x 256, whatever the record count.
    """
    typed = R.with_record_type(records).where(F.octet_length("payload") > 0)
    positions = F.sequence(F.lit(1), F.octet_length("payload"))
    exploded = typed.select("rec_type", "payload", F.explode(positions).alias("position"))
    bytes_at = exploded.select("rec_type", "position", F.substring("payload", F.col("position"), F.lit(1)).alias("b"))
    g = bytes_at.groupBy("rec_type", "position", "b").agg(F.count(F.lit(1)).alias("records"))
    # hex and cp500 text only for the aggregated rows (types x positions x 256 at most)
    return g.select(
        "rec_type", F.col("position").cast("int").alias("position"), F.lower(F.hex("b")).alias("byte_hex"),
        ebcdic_text(F.col("b")).alias("char"), "records",
    )


def heavy_record_types(records: DataFrame, feed_registry: DataFrame) -> DataFrame:
    """Counts per (feed, cycle_date, rec_type) against the type's separation threshold (or
    the feed's). Types without a threshold or not registered are left out."""
    typed = R.with_record_type(R.with_file_parts(records))
    counts = typed.groupBy("company", "feed", "cycle_date", "rec_type").agg(F.count(F.lit(1)).alias("records"))
    types = R.registry_record_types(feed_registry).select(
        "company", "feed", "rec_type",
        F.coalesce("separation_rec_count", "max_rec_count_for_separation").alias("threshold"),
    ).where(F.col("threshold").isNotNull())
    out = counts.join(F.broadcast(types), ["company", "feed", "rec_type"])
    return out.select(
        "feed", "cycle_date", "rec_type", "records", "threshold",
        (F.col("records") > F.col("threshold")).alias("heavy"),
    )
