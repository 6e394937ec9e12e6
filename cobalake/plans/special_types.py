"""Feeds whose record types need settings of their own: special characters in type names, master
keys cut from the record itself, opaque bodies, and a database under another name."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ebcdic import ebcdic_text
from ..operators import records as R
from ..session import output_root

#: How characters that cannot stand in a table name are written.
TABLE_CHARACTERS = {"@": "atr", "$": "dlr"}


@dataclass(frozen=True)
class SpecialTypes:
    """``own_keys`` maps a record type to the first byte and the length of its own key; of the
    types in ``opaque`` only the two-byte identifier at the start is described."""

    database: str
    own_keys: dict[str, tuple[int, int]] = field(default_factory=dict)
    opaque: tuple[str, ...] = ()


def load_special_types(keyed: DataFrame, keys: list[R.FeedKey], settings: SpecialTypes, out_root: str | None = None) -> DataFrame:
    """Write one table per record type of a feed and register them as current tables.

    ``keyed`` has routed records with the key of their master (``attach_preface``). Records carry the key of the nearest master
    before them in their file, those with a key of their own that one, opaque ones none. Returns
    ``file_id, rec_num, database, table_name, MRID, SCBTRIDENT`` of every record. The tables
    are written under ``out_root`` (a new folder under the checkpoint folder when omitted); they
    also hold the payload.
    """
    spark = keyed.sparkSession
    widths = {(k.company, k.feed): k.mrid_length for k in keys}
    mrid, name, opaque = F.col("MRID"), F.lower("rec_type"), F.col("rec_type").isin(*settings.opaque)
    for rec_type, (first, length) in settings.own_keys.items():
        own = ebcdic_text(F.substring("payload", first + 1, length))
        for (company, feed), width in widths.items():
            padded = F.when(F.length(own) >= width, own).otherwise(F.rpad(own, width, " "))
            mrid = F.when((F.col("rec_type") == rec_type) & (F.col("company") == company) & (F.col("feed") == feed), padded).otherwise(mrid)
    for character, written in TABLE_CHARACTERS.items():
        name = F.replace(name, F.lit(character), F.lit(written))
    rows = keyed.select(
        "file_id", "rec_num", F.lit(settings.database).alias("database"), F.concat_ws("_", F.lit("curr"), F.lower("feed"), name).alias("table_name"),
        F.when(~opaque, mrid).alias("MRID"), F.when(opaque, ebcdic_text(F.substring("payload", 1, 2))).alias("SCBTRIDENT"), "payload")
    path = f"{out_root or output_root(spark, 'special-types')}/{settings.database}/{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy("table_name").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {settings.database} LOCATION '{path}/_catalog'")
    for row in stored.select("table_name").distinct().collect():  # one per record type
        table = f"{settings.database}.{row['table_name']}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}/table_name={row['table_name']}'")
    return stored.select("file_id", "rec_num", "database", "table_name", "MRID", "SCBTRIDENT")
