"""Load audit jobs over the store listing (``landed_files``) and the audit settings
(``scan_roots``), plus the landing/archive folder comparison."""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit as A
from ..operators import lake as K
from ..session import output_root, read_table
from ..sources.cycles import read_cycles, write_cycles


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, "scan_roots")


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects under each scan root that qualify for the audit."""
    return A.list_files(*_inputs(spark, data_dir))


def parse_load_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company, feed, trailer id, run date and time, and chunk of each audited file."""
    parsed = A.parse_load_names(list_files(spark, data_dir))
    return parsed.select(
        "path", "company", "feed", "trailer_id", "run_date", "run_time", "chunk_flag", "chunk_index", "load_key"
    )


def load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every audited file with its size and its load's total size."""
    totals = A.load_totals(A.parse_load_names(list_files(spark, data_dir)))
    return totals.select("path", "load_key", "file_size", "total_size")


def _verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = A.load_totals(A.parse_load_names(list_files(spark, data_dir)))
    return A.load_verdicts(totals)


def flag_partial_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads whose total fell more than 10 percent below the series' last accepted load."""
    return _verdicts(spark, data_dir).select(
        "load_key", "company", "feed", "trailer_id", "total_size", "base_size", "size_diff_pct", "partial"
    )


def flag_duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads repeating the run date of the series' last accepted load."""
    return _verdicts(spark, data_dir).select("load_key", "duplicate")


def flag_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audited files whose run date is strictly before their feed's cutoff."""
    landed, roots = _inputs(spark, data_dir)
    parsed = A.parse_load_names(A.list_files(landed, roots))
    return A.flag_cutoff(parsed, roots).select("path", "include_flag")


def _audited(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.audit(*_inputs(spark, data_dir))


def classify_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every audited file classified as Duplicate, Partial or EOD."""
    return _audited(spark, data_dir).select("path", "load_key", "load_class")


def find_missing_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a series (company, feed, trailer id) has no accepted load.

    A series is expected on every load day from its first one on, also after it stopped; load
    days are the run dates of all series. ``status`` tells a partial load from none at all, and
    ``extract_landed`` whether the raw extract of that day had arrived.
    """
    series = ["company", "feed", "trailer_id"]
    audited = _audited(spark, data_dir).select(*series, "run_date", "load_class").where("run_date is not null")
    by_day = audited.groupBy(*series, "run_date").agg(
        F.max(F.col("load_class") == "EOD").alias("accepted"), F.max(F.col("load_class") == "Partial").alias("partial"))
    days = audited.agg(F.array_sort(F.collect_set("run_date")).alias("days"))  # one value per business day
    first = audited.groupBy(*series).agg(F.min("run_date").alias("first_day"))
    expected = first.select(*series, "first_day", F.explode(days.scalar()).alias("run_date")).where("run_date >= first_day").drop("first_day")
    name = F.element_at(F.split("path", "/"), -1)
    extracts = (read_table(spark, data_dir, "landed_files").where(F.col("path").startswith("landing/"))
                .select(F.regexp_extract(name, r"^(.+_[0-9]+)-", 1).alias("extract")).distinct().withColumn("landed", F.lit(True)))
    missing = expected.join(by_day, [*series, "run_date"], "left").where(~F.coalesce("accepted", F.lit(False)))
    missing = missing.withColumn("extract", F.concat_ws("_", "company", "feed", F.col("run_date").cast("string")))
    return missing.join(extracts, "extract", "left").select(
        *series, "run_date", F.when(F.col("partial"), "partial").otherwise("missing").alias("status"),
        F.coalesce("landed", F.lit(False)).alias("extract_landed"))


def partial_files_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partial files of each feed, in run order."""
    a = _audited(spark, data_dir).where(F.col("load_class") == "Partial")
    return a.groupBy("company", "feed").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("run_date", "run_time", "load_key", "chunk_index", "file_name"))),
            lambda x: x["file_name"],
        ).alias("partial_files")
    )


def group_eod_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the accepted files in run order with chunks of a load nested together."""
    return A.group_eod_files(_audited(spark, data_dir))


def select_reprocess_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted files of series marked for reprocessing, renamed to their raw extension."""
    landed, roots = _inputs(spark, data_dir)
    return A.select_reprocess_files(A.audit(landed, roots), roots)


def load_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of input, EOD, duplicate and partial files per series, per feed and overall."""
    return A.load_control_totals(_audited(spark, data_dir))


INVENTORY_COLUMNS = [
    "path", "company", "feed", "tab_file", "trailer_id", "chunk_flag", "chunk_index", "file_size",
    "total_size", "size_diff_pct", "partial_load", "include_flag", "duplicate_flag", "load_class",
]


def audit_inventory(audited: DataFrame) -> DataFrame:
    return audited.select(
        "path", "company", "feed", F.col("file_name").alias("tab_file"), "trailer_id", "chunk_flag",
        "chunk_index", "file_size", "total_size", "size_diff_pct",
        F.col("partial").alias("partial_load"), "include_flag",
        F.col("duplicate").alias("duplicate_flag"), "load_class",
    )


def run_load_audit(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, str]:
    """Run the audit and write its outputs under ``out_root``.

    * ``inventory/``: the load inventory, tab-separated with a header, one folder per feed;
    * ``eod_lists/``: JSON lines, one per series, with its accepted files;
    * ``reprocess/``: the files to re-run from their raw extracts;
    * ``control_totals/`` and ``partial_files/``.

    The audit is materialised once (written inventory) and every report is read from it.
    Returns the written folders; the control totals are also printed.
    """
    landed, roots = _inputs(spark, data_dir)
    audited = A.audit(landed, roots)
    inv_path = f"{out_root}/inventory_full"
    audited.write.mode("overwrite").parquet(inv_path)
    audited = spark.read.parquet(inv_path)
    paths = {
        "inventory": f"{out_root}/inventory",
        "eod_lists": f"{out_root}/eod_lists",
        "reprocess": f"{out_root}/reprocess",
        "control_totals": f"{out_root}/control_totals",
        "partial_files": f"{out_root}/partial_files",
    }
    audit_inventory(audited).write.mode("overwrite").partitionBy("feed").option("sep", "\t").option(
        "header", True
    ).csv(paths["inventory"])
    A.group_eod_files(audited).write.mode("overwrite").partitionBy("feed").json(paths["eod_lists"])
    A.select_reprocess_files(audited, roots).write.mode("overwrite").option("header", True).csv(paths["reprocess"])
    totals = A.load_control_totals(audited)
    totals.write.mode("overwrite").parquet(paths["control_totals"])
    audited.where(F.col("load_class") == "Partial").select("company", "feed", "path").write.mode(
        "overwrite"
    ).partitionBy("feed").parquet(paths["partial_files"])
    for row in spark.read.parquet(paths["control_totals"]).where(F.col("level") != "series").collect():
        print(json.dumps({k: row[k] for k in row.asDict()}, default=str))
    paths["inventory_full"] = inv_path
    return paths


def audit_loads(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Audit every landed load of every scanned feed, write the audit's outputs and return
    the inventory (read back from what was written)."""
    root = out_root or output_root(spark, "load-audit")
    paths = run_load_audit(spark, data_dir, root)
    return audit_inventory(spark.read.parquet(paths["inventory_full"]))


def _tree(landed: DataFrame, prefix: str) -> DataFrame:
    return landed.where(F.col("path").startswith(prefix)).select(
        F.element_at(F.split("path", "/"), -1).alias("base_name")
    )


def diff_file_sets(spark: SparkSession, data_dir: str, left_prefix: str = "landing/", right_prefix: str = "archive/") -> DataFrame:
    """Base names found in only one of the landing and archive trees."""
    landed = read_table(spark, data_dir, "landed_files")
    return A.diff_file_sets(_tree(landed, left_prefix), _tree(landed, right_prefix))


def file_set_counts(spark: SparkSession, data_dir: str, left_prefix: str = "landing/", right_prefix: str = "archive/") -> DataFrame:
    """Total and distinct base-name counts of the landing and archive trees."""
    landed = read_table(spark, data_dir, "landed_files")
    return A.file_set_counts(_tree(landed, left_prefix), _tree(landed, right_prefix))


def backfill_eod(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Build end-of-day history from the lake files the load audit accepted.

    The accepted (EOD) file names are matched to lake data files by base name; each matched
    file is read with its table's ordered column list (its header line) and appended to
    that table's history partitioned by the load's run date. Returns rows per
    (table_name, cycle_date).
    """
    landed, roots = _inputs(spark, data_dir)
    accepted = A.audit(landed, roots).where(F.col("load_class") == "EOD").select(
        "file_name", F.col("run_date").cast("string").alias("cycle_date")
    )
    lines = K.with_location(read_table(spark, data_dir, "lake_lines")).where(F.col("folder").isNotNull())
    lines = lines.withColumn("file_name", F.element_at(F.split("path", "/"), -1))
    matched = lines.join(accepted, "file_name")
    root = out_root or output_root(spark, "eod-history")
    counts = []
    for r in matched.select("folder").distinct().collect():
        folder = r["folder"]
        table = K.read_lake_table(matched.drop("cycle_date", "file_name"), folder, "current").unionByName(
            K.read_lake_table(matched.drop("cycle_date", "file_name"), folder, "previous"), allowMissingColumns=True)
        dates = matched.where(F.col("folder") == folder).select("path", "cycle_date").distinct()
        rows = table.join(dates, "path").withColumnRenamed("cycle_date", "EODCycleDate")
        name = "eod_" + folder.lower().replace("-", "_")
        path = f"{root}/history/{name}"
        write_cycles(rows, path, "EODCycleDate")
        back = read_cycles(spark, path, rows.schema)
        counts.append(back.groupBy(F.col("EODCycleDate").alias("cycle_date")).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "cycle_date", "rows"))
    if not counts:
        return spark.createDataFrame([], "table_name string, cycle_date string, rows bigint")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def eod_history_by_table(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """End-of-day history from the lines of accepted load files; rows per lake table and cycle.

    Files name their columns in their first line and may differ in them: the history has every
    column, in order of first appearance, null where a file lacks it. It is written under
    ``out_root`` (a new folder under the checkpoint folder when omitted), partitioned by cycle date
    and sorted by table, since a table has few rows a day: thousands of tables with a folder each
    would be mostly tiny files. A cycle that is loaded again is replaced.
    """
    table = F.lower(F.concat_ws("_", F.lit("eod"), "feed", "trailer_id")).alias("table_name")
    accepted = _audited(spark, data_dir).where("load_class = 'EOD'").select("path", table).distinct()
    lines = read_table(spark, data_dir, "load_lines")
    headers = lines.where("line_no = 1").groupBy("path").agg(F.split(F.min("line"), "\t", -1).alias("names"))
    columns: dict[str, None] = {}
    for row in headers.select("names").distinct().orderBy(F.size("names"), "names").collect():  # one row per file format
        columns.update(dict.fromkeys(row["names"]))
    body = lines.where("line_no != 1").select("path", F.split("line", "\t", -1).alias("cells")).join(accepted.join(headers, "path"), "path")

    def value(name: str) -> Column:
        cell = F.get("cells", (F.array_position("names", name) - 1).cast("int"))
        return F.when(cell != K.NULL_TOKEN, cell)

    rows = body.select("table_name", value("CycleDate").alias("eod_cycle"), *[value(name).alias(name) for name in columns])
    path = f"{out_root or output_root(spark, 'eod-history')}/history/eod"
    write_cycles(rows.hint("rebalance", F.col("eod_cycle")).sortWithinPartitions("eod_cycle", "table_name"), path, "eod_cycle")
    return read_cycles(spark, path, rows.schema).groupBy("table_name", F.col("CycleDate").alias("cycle_date")).agg(F.count(F.lit(1)).alias("rows"))


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("json", "os")]
