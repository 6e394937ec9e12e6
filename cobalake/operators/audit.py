"""Load audit: which landed split outputs are partial, duplicate or accepted end-of-day input.

A *series* is (company, feed, trailer_id); its loads are ordered by run date, run time and
load key. Whether a load is partial depends on the last accepted (non-partial) load before
it, so the verdicts are a recurrence, not a ``lag``. Each series holds about one load per
business day: the loads of a series (not its files) are folded in order with Spark's
``aggregate`` higher-order function, which keeps the whole audit inside the JVM. The size of
a fold is bounded by the number of days audited, never by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import mdy_slash_to_date, yyyymmdd_to_date

SERIES = ["company", "feed", "trailer_id"]


def _ancestor_prefixes(path: Column) -> Column:
    """All folder prefixes of a path, each ending in '/' ('a/', 'a/b/', ...)."""
    parts = F.split(path, "/")
    n = F.size(parts)
    return F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda k: F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/")),
    )


def list_files(landed_files: DataFrame, scan_roots: DataFrame) -> DataFrame:
    """Store objects that qualify for the audit under each scan root.

    A path qualifies for a root when it starts with the root's prefix (a folder ending in
    '/'), its base name ends in 'tab' and its parent folder is named exactly 'processed'.
    The prefix test is an equi-join of each path's folder prefixes with the roots (a few
    prefixes per path), so no path is compared with every root.
    """
    parts = F.split("path", "/")
    files = landed_files.select(
        "path",
        "size_bytes",
        F.element_at(parts, -1).alias("file_name"),
        F.when(F.size(parts) >= 2, F.element_at(parts, -2)).alias("_parent"),
    ).where(F.col("file_name").endswith("tab") & (F.col("_parent") == "processed"))
    files = files.withColumn("prefix", F.explode(_ancestor_prefixes(F.col("path"))))
    roots = scan_roots.select("root_id", "prefix")
    return files.join(F.broadcast(roots), "prefix").select("root_id", "path", "file_name", "size_bytes")


def parse_load_names(listed: DataFrame) -> DataFrame:
    """Split each file name into company, feed, trailer id, run date and time, and chunk.

    stem = name without its last extension. A stem with exactly two '-' is a chunk: its index
    follows the last '-' and the load key is the stem before it. The load key's '_' fields
    are company, feed, the trailer id (which may contain '_') and '<run_date>-<run_time>'.
    """
    stem = F.regexp_replace("file_name", r"\.[^.]*$", "")
    hyphens = F.length(stem) - F.length(F.regexp_replace(stem, "-", ""))
    chunked = hyphens == 2
    load_key = F.when(chunked, F.regexp_replace(stem, r"-[^-]*$", "")).otherwise(stem)
    df = listed.withColumns(
        {
            "chunk_flag": F.when(chunked, F.lit("Y")).otherwise(F.lit("N")),
            "chunk_index": F.when(chunked, F.regexp_extract(stem, r"-([^-]*)$", 1).try_cast("int")).otherwise(F.lit(0)),
            "load_key": load_key,
        }
    )
    key_parts = r"^([^_]*)_([^_]*)_(.*)_([^_]*)$"
    last = F.regexp_extract("load_key", key_parts, 4)
    return df.withColumns(
        {
            "company": F.regexp_extract("load_key", key_parts, 1),
            "feed": F.regexp_extract("load_key", key_parts, 2),
            "trailer_id": F.regexp_extract("load_key", key_parts, 3),
            "run_date": F.regexp_extract(last, r"^([0-9]+)-", 1).try_cast("int"),
            "run_time": F.regexp_extract(last, r"-(.*)$", 1),
        }
    )


def load_totals(parsed: DataFrame) -> DataFrame:
    """file_size and the load's total_size on every file row.

    Totals are a partial aggregation per load key joined back (AQE splits a skewed key in
    the join), rather than a window that would put every file of one load in one task.
    """
    totals = parsed.groupBy(F.col("load_key").alias("_lk")).agg(F.sum("size_bytes").cast("long").alias("total_size"))
    out = parsed.join(totals, F.col("load_key").eqNullSafe(F.col("_lk")), "left").drop("_lk")
    return out.withColumn("file_size", F.col("size_bytes"))


def _round_half_up_pct(num: Column, den: Column) -> Column:
    """num x 100 / den rounded half away from zero to 2 places, computed exactly."""
    n = (num * F.lit(10000)).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = F.floor((F.abs(n) * 2 + d) / (d * 2))
    signed = F.when(n < 0, -q).otherwise(q)
    return (signed.cast("decimal(38,0)") / F.lit(100)).cast("decimal(12,2)")


def load_verdicts(totals: DataFrame, threshold_pct: int = 10) -> DataFrame:
    """One row per load: base_size, size_diff_pct, partial and duplicate.

    The fold per series carries the base (total of the last non-partial load, 0 at first)
    and the run date of the last non-partial load. partial = base <> 0 and the drop below
    the base exceeds ``threshold_pct`` percent of the load's own total (exactly: total > 0
    and (100 + pct) x total < 100 x base); an accepted load, even an empty one, becomes the base.
    duplicate = the run date equals that of the last non-partial load before it.
    """
    loads = totals.groupBy(*SERIES, "load_key").agg(
        F.first("run_date").alias("run_date"),
        F.first("run_time").alias("run_time"),
        F.first("total_size").alias("total_size"),
    )
    per_series = loads.groupBy(*SERIES).agg(
        F.array_sort(
            F.collect_list(F.struct("run_date", "run_time", "load_key", "total_size"))
        ).alias("loads")
    )
    acc0 = F.struct(
        F.lit(0).cast("long").alias("base"),
        F.lit(None).cast("int").alias("last_ok"),
        F.array().cast(
            "array<struct<load_key:string,total_size:bigint,base_size:bigint,partial:boolean,duplicate:boolean>>"
        ).alias("out"),
    )

    def step(acc, x):
        total = x["total_size"]
        base = acc["base"]
        partial = (base != 0) & (total > 0) & (F.lit(100 + threshold_pct) * total < F.lit(100) * base)
        dup = F.coalesce(x["run_date"] == acc["last_ok"], F.lit(False))
        row = F.struct(
            x["load_key"].alias("load_key"),
            total.alias("total_size"),
            base.alias("base_size"),
            partial.alias("partial"),
            dup.alias("duplicate"),
        )
        return F.struct(
            F.when(partial, base).otherwise(total).alias("base"),
            F.when(partial, acc["last_ok"]).otherwise(x["run_date"]).alias("last_ok"),
            F.concat(acc["out"], F.array(row)).alias("out"),
        )

    folded = per_series.select(*SERIES, F.aggregate("loads", acc0, step)["out"].alias("out"))
    out = folded.select(*SERIES, F.inline("out"))
    pct = F.when(
        F.col("total_size") == 0, F.lit(0).cast("decimal(12,2)")
    ).otherwise(_round_half_up_pct(F.col("total_size") - F.col("base_size"), F.col("total_size")))
    return out.withColumn("size_diff_pct", pct)


def flag_cutoff(parsed: DataFrame, scan_roots: DataFrame) -> DataFrame:
    """include_flag = run date strictly before the cutoff (M/D/YYYY) of the file's root."""
    roots = scan_roots.select("root_id", mdy_slash_to_date(F.col("cutoff")).alias("_cutoff"))
    run = yyyymmdd_to_date(F.col("run_date").cast("string"))
    df = parsed.join(F.broadcast(roots), "root_id", "left")
    return df.withColumn("include_flag", F.coalesce(run < F.col("_cutoff"), F.lit(False))).drop("_cutoff")


def load_class(duplicate: Column, partial: Column) -> Column:
    return F.when(duplicate, F.lit("Duplicate")).when(partial, F.lit("Partial")).otherwise(F.lit("EOD"))


def audit(landed_files: DataFrame, scan_roots: DataFrame, threshold_pct: int = 10) -> DataFrame:
    """Full audit: one row per listed file with all flags and its load class."""
    return audit_parsed(parse_load_names(list_files(landed_files, scan_roots)), scan_roots, threshold_pct)


def audit_parsed(parsed: DataFrame, scan_roots: DataFrame, threshold_pct: int = 10) -> DataFrame:
    """The audit of files whose names are parsed. It reads them several times."""
    parsed = load_totals(parsed)
    verdicts = load_verdicts(parsed, threshold_pct).select(
        "load_key", "base_size", "size_diff_pct", "partial", "duplicate"
    )
    df = flag_cutoff(parsed, scan_roots).join(verdicts, "load_key", "left")
    return df.withColumn("load_class", load_class(F.col("duplicate"), F.col("partial")))


def group_eod_files(audited: DataFrame) -> DataFrame:
    """Per series: the accepted files, one inner list per load in run order, chunks in order."""
    eod = audited.where(F.col("load_class") == "EOD")
    loads = eod.groupBy(*SERIES, "load_key").agg(
        F.first("run_date").alias("run_date"),
        F.first("run_time").alias("run_time"),
        F.array_sort(F.collect_list(F.struct("chunk_index", "file_name"))).alias("_files"),
    )
    loads = loads.withColumn("_names", F.transform("_files", lambda f: f["file_name"]))
    series = loads.groupBy(*SERIES).agg(
        F.array_sort(F.collect_list(F.struct("run_date", "run_time", "load_key", "_names"))).alias("_loads")
    )
    return series.select(*SERIES, F.transform("_loads", lambda x: x["_names"]).alias("eod_files"))


def select_reprocess_files(audited: DataFrame, scan_roots: DataFrame) -> DataFrame:
    """Accepted files of series listed for reprocessing under their root, renamed to .bin."""
    roots = scan_roots.select("root_id", "reprocess_types")
    df = audited.where(F.col("load_class") == "EOD").join(F.broadcast(roots), "root_id")
    df = df.where(F.coalesce(F.array_contains("reprocess_types", F.col("trailer_id")), F.lit(False)))
    return df.select("path", F.regexp_replace("file_name", r"\.tab$", ".bin").alias("reprocess_file"))


def load_control_totals(audited: DataFrame) -> DataFrame:
    """File counts by class at series, feed and overall level (a rollup without the
    company-only level)."""
    counts = [
        F.count(F.lit(1)).alias("input_files"),
        F.count_if(F.col("load_class") == "EOD").alias("eod_files"),
        F.count_if(F.col("load_class") == "Duplicate").alias("duplicate_files"),
        F.count_if(F.col("load_class") == "Partial").alias("partial_files"),
    ]
    g = audited.rollup("company", "feed", "trailer_id").agg(*counts, F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "series").when(F.col("_gid") == 1, "feed").when(F.col("_gid") == 7, "all")
    g = g.withColumn("level", level).where(F.col("level").isNotNull())
    return g.select("level", "company", "feed", "trailer_id", "input_files", "eod_files", "duplicate_files", "partial_files")


def diff_file_sets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Base names present in exactly one of two trees ('left' or 'right'), in one aggregation."""
    tagged = left.select(F.col("base_name"), F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        right.select(F.col("base_name"), F.lit(0).alias("l"), F.lit(1).alias("r"))
    )
    g = tagged.groupBy("base_name").agg(F.max("l").alias("l"), F.max("r").alias("r"))
    return g.where(F.col("l") != F.col("r")).select(
        "base_name", F.when(F.col("l") == 1, F.lit("left")).otherwise(F.lit("right")).alias("side")
    )


def file_set_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Total and distinct base-name counts per tree."""
    def counts(df: DataFrame, side: str) -> DataFrame:
        return df.agg(
            F.lit(side).alias("side"),
            F.count(F.lit(1)).alias("total_names"),
            F.countDistinct("base_name").alias("distinct_names"),
        )

    return counts(left, "left").unionByName(counts(right, "right"))
