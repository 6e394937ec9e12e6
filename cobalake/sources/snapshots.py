"""Snapshots of a table, one per cycle, stored in buckets by key so that cycles are compared in place.

Rows with one key lie in the same bucket in every cycle. A comparison of two cycles reads each bucket
of both in one task and sends no rows over the network; only writing a cycle shuffles it, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lake import capture_changes

#: The bucketed column: the key columns as one value, which is not null even where they are.
ROW_KEY = "row_key"


def store_snapshots(table: DataFrame, name: str, path: str, keys: list[str], cycle_column: str, buckets: int | None = None) -> None:
    """Add the cycles in ``table`` to the bucketed catalog table ``name``, which is made under ``path`` if new.

    ``buckets`` (by default the session's number of shuffle partitions) counts when the table is made; every
    later cycle is added with the same number. A cycle that the table holds already is refused.
    """
    spark = table.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spark.catalog.tableExists(name):
        new = table.select(cycle_column).distinct()
        again = spark.table(name).select(cycle_column).distinct().join(new, cycle_column).first()
        if again:
            raise ValueError(f"{name} holds cycle {again[0]} already")
    (table.withColumn(ROW_KEY, F.struct(*keys)).repartition(buckets, ROW_KEY)
     .write.mode("append").format("parquet").option("path", path)
     .partitionBy(cycle_column).bucketBy(buckets, ROW_KEY).sortBy(ROW_KEY).saveAsTable(name))


def changes_between(spark: SparkSession, name: str, cycle_column: str, previous: str, current: str, ignored: list[str]) -> DataFrame:
    """What ``capture_changes`` finds between two cycles of a bucketed table, without a shuffle."""
    before, now = (spark.table(name).where(F.col(cycle_column) == cycle) for cycle in (previous, current))
    return capture_changes(now, before, [ROW_KEY], [*ignored, cycle_column], current, null_keys=False).drop(ROW_KEY)
