"""Incremental versions of the load audit, the binary feed load and the bank draft totals.

Each job reads a landing folder as a Structured Streaming file source (one file per
trigger, oldest first), and handles every micro-batch in ``foreachBatch`` with writes that
are idempotent per batch id: a batch's output goes to its own ``batch=<id>`` partition or
replaces exactly the partitions it recomputes. With the query's checkpoint location this
makes a restart neither skip nor repeat input.

* ``audit_stream``: new store objects are appended to an accumulated listing; the audit of
  every series the batch touches is recomputed from that series' full listing and
  replaces the series' verdicts, so a late load is placed by run date and time and the
  verdicts after it change. Series share a fixed number of buckets, since there may be many
  thousands of them with a few loads each, and a folder for each would be mostly tiny files.
* ``extract_load_stream``: new extract files, minus file names already loaded, are
  accumulated; at the end of the run each cycle they belong to is loaded from all its files and
  published, so a late file updates its own cycle and a re-landed name counts once.
* ``draft_stream``: per-batch partial sums per (file, status) and the arriving control
  records are kept; totals are stamped with each file's cycle date when read, so a control
  that arrives after its lines moves them to its date.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import audit as A
from ..operators import feeds as T
from ..operators.records import name_cycle_date, name_feed
from ..session import cut_lineage


def _run(stream_df: DataFrame, handler, checkpoint: str) -> None:
    q = (
        stream_df.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _source(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one before its first batch is written."""
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


# ----------------------------------------------------------------------------- load audit

AUDIT_OUT = ["path", "company", "feed", "trailer_id", "partial", "duplicate", "load_class"]
AUDIT_BUCKETS = 32


def _with_bucket(named: DataFrame) -> DataFrame:
    """Add ``bucket``, which all objects of a series have in common, to parsed names."""
    return named.withColumn("bucket", F.pmod(F.hash(*A.SERIES), F.lit(AUDIT_BUCKETS)))


def audit_stream(spark: SparkSession, landing: str, landed_schema: StructType, scan_roots: DataFrame,
                 state: str, checkpoint: str) -> DataFrame:
    """Audit store objects as they land in ``landing``; returns the verdicts table."""
    listing = f"{state}/listing"
    verdicts = f"{state}/verdicts"
    stored = StructType([landed_schema[c] for c in ("path", "size_bytes", "modified_at")]).add("batch", "long").add("bucket", "integer")

    def handle(batch: DataFrame, batch_id: int) -> None:
        named = A.parse_load_names(batch.withColumn("file_name", F.element_at(F.split("path", "/"), -1)))
        new = _with_bucket(named).withColumn("batch", F.lit(batch_id)).select(*stored.names)
        new.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", "bucket").parquet(listing)
        everything = spark.read.schema(stored).parquet(listing)
        touched = A.parse_load_names(A.list_files(everything.where(F.col("batch") == batch_id), scan_roots))
        buckets = [r["bucket"] for r in _with_bucket(touched).select("bucket").distinct().collect()]
        if not buckets:
            return
        # audit only the buckets this batch touched, from their full listing so far
        listed = A.list_files(everything.where(F.col("bucket").isin(buckets)), scan_roots)
        affected = _with_bucket(A.audit_parsed(cut_lineage(A.parse_load_names(listed)), scan_roots).select(*AUDIT_OUT))
        (
            affected.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket").parquet(verdicts)
        )

    _run(_source(spark, landing, landed_schema), handle, checkpoint)
    return spark.read.parquet(verdicts)


# ----------------------------------------------------------------------------- extract loads

#: Feeds that are loaded at the same time.
LOADED_FEEDS = 4


def extract_load_stream(spark: SparkSession, landing: str, files_schema: StructType, state: str, checkpoint: str,
                        load_cycle) -> DataFrame:
    """Load the extract files that have landed since the last run.

    Batches store the files whose names are new under ``state/files``. When all that has landed is stored,
    ``load_cycle(files_df, feed, cycle)`` loads each cycle that got files, once, from all its files so far;
    feeds are loaded at the same time. A cycle counts as loaded only after its load, so a run that
    stopped is made up for by the next one.
    """
    files = f"{state}/files"
    loaded = f"{state}/loaded"
    parts = ["batch", "feed", "cycle"]
    stored = StructType([*files_schema.fields]).add("batch", "long").add("feed", "string").add("cycle", "string")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # a batch that is run again after a stop may have stored its files already: they are not known yet
        known = _read_or_empty(spark, files, stored).where(F.col("batch") != batch_id).select("file_name").distinct()
        names = batch.select("file_name", "file_id").join(known, "file_name", "left_anti")
        # within the batch too, a name counts once (lowest file_id)
        first = names.groupBy("file_name").agg(F.min("file_id").alias("file_id"))
        fresh = batch.join(F.broadcast(first.select("file_id")), "file_id", "left_semi").select(*files_schema.names)
        fresh = fresh.withColumns({"batch": F.lit(batch_id), "feed": name_feed(F.col("file_name")), "cycle": name_cycle_date(F.col("file_name"))})
        fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(files)

    _run(_source(spark, landing, files_schema), handle, checkpoint)
    everything = _read_or_empty(spark, files, stored)
    done = _read_or_empty(spark, loaded, StructType([stored[c] for c in parts]))
    waiting: dict[str, dict[str, list[tuple]]] = {}
    noting = Lock()
    for r in everything.select(*parts).where("cycle is not null").distinct().join(done, parts, "left_anti").orderBy("cycle").collect():
        waiting.setdefault(r["feed"], {}).setdefault(r["cycle"], []).append(tuple(r))

    def load(feed: str) -> None:
        for cycle, batches in waiting[feed].items():
            own = everything.where((F.col("feed") == feed) & (F.col("cycle") == cycle)).select(*files_schema.names)
            load_cycle(own, feed, cycle)
            with noting:  # appends to one folder must not overlap
                spark.createDataFrame(batches, done.schema).coalesce(1).write.mode("append").parquet(loaded)

    with ThreadPoolExecutor(LOADED_FEEDS) as pool:
        list(pool.map(load, waiting))
    return everything.select(*files_schema.names)


# ----------------------------------------------------------------------------- bank drafts

PARTIAL_SCHEMA = "file_name string, DRAFT_STATUS string, drafts bigint, amount decimal(30,2), amounts bigint, batch long"


def draft_stream(spark: SparkSession, lines_landing: str, lines_schema: StructType, controls_landing: str,
                 controls_schema: StructType, fields, state: str, checkpoint: str) -> DataFrame:
    """Bank draft totals by (cycle_date, DRAFT_STATUS) from lines and control files that
    arrive in any order. ``fields`` is the copybook field list of the draft records."""
    partials = f"{state}/partials"
    controls = f"{state}/controls"

    def handle_lines(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("file_name").startswith("VNT_BANKDRF_") & (F.col("line") != ""))
        parsed = T.typed_delimited(lines, fields, "line", keep=["file_name"])
        agg = parsed.groupBy("file_name", "DRAFT_STATUS").agg(
            F.count(F.lit(1)).alias("drafts"),
            F.sum("DRAFT_AMT").cast("decimal(30,2)").alias("amount"),
            F.count("DRAFT_AMT").alias("amounts"),
        )
        agg.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(partials)

    def handle_controls(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(controls)

    _run(_source(spark, lines_landing, lines_schema), handle_lines, f"{checkpoint}/lines")
    _run(_source(spark, controls_landing, controls_schema), handle_controls, f"{checkpoint}/controls")
    return draft_totals(spark, partials, controls, controls_schema)


def draft_totals(spark: SparkSession, partials: str, controls: str, controls_schema: StructType) -> DataFrame:
    """Totals from the accumulated partial sums, each file stamped with its cycle date."""
    p = spark.read.schema(PARTIAL_SCHEMA).parquet(partials)
    ctl = _read_or_empty(spark, controls, controls_schema)
    files = p.select("file_name").distinct()
    stamps = T.stamp_cycle_date(files, ctl).select("file_name", "cycle_date")
    j = p.join(stamps, "file_name", "left")
    return j.groupBy("cycle_date", "DRAFT_STATUS").agg(
        F.sum("drafts").alias("drafts"),
        F.when(F.sum("amounts") > 0, F.sum("amount")).cast("decimal(20,2)").alias("total_amount"),
    )
