"""Helpers shared by the corpus jobs: staged tables, row numbers, size-checked broadcasts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobalake.session import output_root, read_table

#: Rows of two or three numbers that may be copied to every executor (about 100 MB there).
BROADCAST_ROWS = 2_000_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame, name: str = "staged") -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    What follows reads files instead of computing ``df`` again, also after an executor is lost.
    """
    path = f"{output_root(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unmarked, so that
    Spark joins it by a shuffle. ``df`` must be a narrow stored table: its rows are counted."""
    return F.broadcast(df) if df.count() <= max_rows else df


#: Rows of one file that a row number leaves room for, as a power of two.
FILE_ROW_BITS = 36


def numbered(docs: DataFrame, name: str = "row") -> DataFrame:
    """``docs`` with a number for every row that is the same each time the table is scanned.

    It is made of the row's file and its place in that file, so it does not depend on how Spark
    cuts files into partitions, which follows the cores at hand. ``docs`` should be a
    table read from Parquet files, with columns chosen or rows filtered; anything that does not
    come from files is stored first. Rows that a generator or a join repeated share a number:
    store such a table before.
    """
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"]).schema  # noticed when the plan is analysed
    except AnalysisException:
        docs = stored(docs)
    meta = docs.metadataColumn("_metadata")
    paths = sorted(r[0] for r in docs.select(meta["file_path"]).distinct().collect())  # Spark's driver lists them too
    files = docs.sparkSession.createDataFrame(list(enumerate(paths)), "number long, path string")
    number, path, place = (free_name(docs, c) for c in ("file_number", "file_path", "file_place"))
    placed = docs.withColumns({path: meta["file_path"], place: meta["row_index"]})
    return (placed.join(F.broadcast(files.toDF(number, path)), path)
            .withColumn(name, F.shiftleft(number, FILE_ROW_BITS) + F.col(place)).drop(number, path, place))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
