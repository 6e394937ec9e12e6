"""Jobs over lake tables stored as tab-separated text lines (``lake_lines``): reading a
generation, reconciling current against previous, change capture, casts, delta tables and
the assignment of data files to tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lake as K
from ..session import output_root, read_table
from ..sources.cycles import read_cycles, write_cycles

DEFAULT_FOLDER = "agtmast-AM01"
PREFACE_IGNORED = ["CycleDate", "RecType", "MRRecNum", "RecNum", "StartBytePos"]
AGENT_KEYS = ["MRID_AGENT_NO", "MRID_FILLER", "SeqNum"]
AGENT_CASTS = {
    "MRRecNum": "bigint",
    "RecNum": "bigint",
    "SeqNum": "bigint",
    "StartBytePos": "bigint",
    "APPT_CNT": "bigint",
    "YTD_COMMISSION": "decimal(12,2)",
}


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_lines")


def read_lake_table(spark: SparkSession, data_dir: str, folder: str = DEFAULT_FOLDER, generation: str = "current") -> DataFrame:
    """One lake table generation as string columns named by its header line."""
    return K.read_lake_table(_lines(spark, data_dir), folder, generation)


def _values(df: DataFrame) -> DataFrame:
    return df.drop("path", "line_no")


def table_diff(spark: SparkSession, data_dir: str, folder: str = DEFAULT_FOLDER) -> DataFrame:
    """Distinct rows of current missing from previous and the reverse (all columns)."""
    lines = _lines(spark, data_dir)
    cur = _values(K.read_lake_table(lines, folder, "current"))
    prev = _values(K.read_lake_table(lines, folder, "previous"))
    return K.table_diff(cur, prev)


def reconcile_tables(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Compare every lake table's current generation with its previous one.

    All tables are compared in one job: each line becomes (folder, its value tuple padded
    to the header width; surplus values count too), rows are grouped by (folder, tuple) with a generation tag, and
    per-folder counts follow. A table missing a generation, or whose generations' headers
    differ in column count, is 'Failed' with null counts; the others are unaffected.
    The report is written under ``out_root`` when given.
    """
    lines = K.with_location(_lines(spark, data_dir)).where(F.col("folder").isNotNull())
    headers = lines.where(F.col("line_no") == 1).groupBy("folder", "generation").agg(
        F.min(F.size(F.split("line", "\t", -1))).alias("width"),
        F.max(F.size(F.split("line", "\t", -1))).alias("max_width"),
    )
    status = headers.groupBy("folder").agg(
        F.max(F.when(F.col("generation") == "current", F.col("width"))).alias("cw"),
        F.max(F.when(F.col("generation") == "previous", F.col("width"))).alias("pw"),
        F.max(F.when(F.col("generation") == "current", F.col("max_width"))).alias("cmw"),
        F.max(F.when(F.col("generation") == "previous", F.col("max_width"))).alias("pmw"),
    )
    ok = (
        F.col("cw").isNotNull() & F.col("pw").isNotNull()
        & (F.col("cw") == F.col("pw")) & (F.col("cw") == F.col("cmw")) & (F.col("pw") == F.col("pmw"))
    )
    status = status.withColumn("ok", ok)
    body = lines.where(F.col("line_no") != 1).join(
        F.broadcast(status.where("ok").select("folder", "cw")), "folder"
    )
    vals = K.split_values(F.col("line"), F.col("cw"))
    tuples = body.select("folder", vals.alias("row"), (F.col("generation") == "current").alias("is_cur"))
    g = tuples.groupBy("folder", "row").agg(
        F.max(F.col("is_cur").cast("int")).alias("c"), F.max((~F.col("is_cur")).cast("int")).alias("p")
    )
    counts = g.groupBy("folder").agg(
        F.count_if((F.col("c") == 1) & (F.col("p") == 0)).alias("curr_vs_prev"),
        F.count_if((F.col("p") == 1) & (F.col("c") == 0)).alias("prev_vs_curr"),
    )
    rep = status.join(counts, "folder", "left")
    table = F.regexp_replace(F.col("folder"), "-", "_")
    out = rep.select(
        F.concat(F.lit("curr_"), table).alias("curr_table"),
        F.concat(F.lit("prev_"), table).alias("prev_table"),
        F.when(F.col("ok"), F.coalesce("curr_vs_prev", F.lit(0))).cast("long").alias("curr_vs_prev"),
        F.when(F.col("ok"), F.coalesce("prev_vs_curr", F.lit(0))).cast("long").alias("prev_vs_curr"),
        F.when(~F.col("ok"), F.lit("Failed"))
        .when((F.coalesce("curr_vs_prev", F.lit(0)) == 0) & (F.coalesce("prev_vs_curr", F.lit(0)) == 0), F.lit("Matching"))
        .otherwise(F.lit("Not-Matching"))
        .alias("status"),
    )
    root = out_root or output_root(spark, "reconciliation")
    out.write.mode("overwrite").parquet(f"{root}/reconciliation")
    back = spark.read.schema(out.schema).parquet(f"{root}/reconciliation")
    back.write.mode("overwrite").option("sep", "\t").option("header", True).csv(f"{root}/reconciliation_report")
    return back


def capture_changes(spark: SparkSession, data_dir: str, folder: str = DEFAULT_FOLDER, as_of: str = "20260331") -> DataFrame:
    """Keyed change capture (I/U/D) for one lake table between previous and current."""
    lines = _lines(spark, data_dir)
    cur = _values(K.read_lake_table(lines, folder, "current"))
    prev = _values(K.read_lake_table(lines, folder, "previous"))
    keys = [c for c in cur.columns if c.startswith("MRID")] + ["SeqNum"] + [c for c in cur.columns if c.startswith("subIndex_")]
    return K.capture_changes(cur, prev, keys, PREFACE_IGNORED, as_of)


def cast_columns(spark: SparkSession, data_dir: str, folder: str = DEFAULT_FOLDER) -> DataFrame:
    """Both generations of the agent master with counters and amounts cast to their types."""
    lines = _lines(spark, data_dir)
    both = K.read_lake_table(lines, folder, "current").unionByName(K.read_lake_table(lines, folder, "previous"))
    cast = K.cast_text_columns(both, AGENT_CASTS)
    return cast.select("path", "line_no", *AGENT_CASTS.keys())


def lake_folders(lines: DataFrame) -> list[tuple[str, list[str]]]:
    """Folders present in both generations (a table list: configuration-sized)."""
    loc = K.with_location(lines).where(F.col("folder").isNotNull())
    rows = loc.groupBy("folder").agg(F.collect_set("generation").alias("g")).collect()
    return sorted((r["folder"], sorted(r["g"])) for r in rows)


def capture_lake_changes(spark: SparkSession, data_dir: str, as_of: str = "20260331", out_root: str | None = None) -> DataFrame:
    """Inserted, updated and deleted row counts for every lake table present in both
    generations; the delta of each table is written under ``out_root`` (a new folder
    under the checkpoint folder when omitted) and counted from what was written."""
    lines = _lines(spark, data_dir)
    out_root = out_root or output_root(spark, "lake-deltas")
    parts = []
    for folder, gens in lake_folders(lines):
        if gens != ["current", "previous"]:
            continue
        cur = _values(K.read_lake_table(lines, folder, "current"))
        prev = _values(K.read_lake_table(lines, folder, "previous"))
        keys = [c for c in cur.columns if c.startswith("MRID")] + ["SeqNum"] + [c for c in cur.columns if c == "subIndex_1"]
        delta = K.capture_changes(cur, prev, keys, PREFACE_IGNORED, as_of)
        name = folder.lower().replace("-", "_")
        path = f"{out_root}/delta/delta_{name}"
        write_cycles(delta, path, K.CDC_TIMESTAMP, [as_of])
        delta = read_cycles(spark, path, delta.schema).where(F.col(K.CDC_TIMESTAMP) == as_of)
        parts.append(
            delta.groupBy(K.CDC_OPERATION).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.col(K.CDC_OPERATION).alias("operation"), "rows"
            )
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, operation string, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_delta(spark: SparkSession, data_dir: str, as_of: str = "20260331", out_root: str | None = None,
                key_only: bool = True) -> DataFrame:
    """Store the agent master's change capture as table delta_agtmast_am01 (the table's
    columns, then the two change columns), replacing only the cycle ``as_of`` on rerun.
    Returns the stored rows read back: their key and change columns, or every column."""
    root = out_root or output_root(spark, "lake")
    delta = capture_changes(spark, data_dir, DEFAULT_FOLDER, as_of)
    path = f"{root}/delta/delta_agtmast_am01"
    write_cycles(delta, path, K.CDC_TIMESTAMP, [as_of])
    back = read_cycles(spark, path, delta.schema).where(F.col(K.CDC_TIMESTAMP) == as_of)
    if key_only:
        return back.select(*AGENT_KEYS, K.CDC_OPERATION, K.CDC_TIMESTAMP)
    return back.select(*delta.columns)


def resolve_table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lake data file assigned to its table and generation, with whether its name
    follows the table's pattern '<COMPANY>_<FEED>_<type>[_<child>...]_*.tab'."""
    paths = _lines(spark, data_dir).select("path").distinct()
    loc = K.with_location(paths)
    name = F.element_at(F.split("path", "/"), -1)
    folder = F.col("folder")
    feed_part = F.regexp_extract(folder, r"^([^-]*)", 1)
    type_part = F.regexp_replace(F.regexp_extract(folder, r"^[^-]*-(.*)$", 1), "-", "_")
    company = F.regexp_extract(name, r"^([^_]*)_", 1)
    expected = F.concat(company, F.lit("_"), F.upper(feed_part), F.lit("_"), type_part, F.lit("_"))
    matched = name.startswith(expected) & name.endswith(".tab") & (type_part != "") & (company != "")
    return loc.select(
        "path",
        "generation",
        F.regexp_replace(F.lower(folder), "-", "_").alias("table_name"),
        F.coalesce(matched, F.lit(False)).alias("matched"),
    )
