"""Physical plans: decoding stays in the JVM, masters are carried without a shuffle, history reads
prune partitions, and chunked numbering does not depend on the chunk size."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cobalake.operators import records as R
from cobalake.plans import extracts, feeds
from cobalake.sources.cycles import read_cycles


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoding_has_no_python_evaluation(spark, data_root):
    plan = _plan(extracts.decode_records(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # the only Python step is the framing of extracts
    assert plan.count("MapInArrow") == 1


def test_records_get_their_masters_without_windows_or_shuffles(spark, data_root):
    plan = _plan(extracts.attach_preface(spark, os.path.join(data_root, "sf0.001")))
    keyed = plan[:plan.index("MapInArrow")]  # what stands above the framing walk
    assert "Window" not in keyed and "Exchange hashpartitioning" not in keyed and "SortMergeJoin" not in keyed


def test_history_reads_prune_cycles(spark, data_root, scratch):
    drafts = feeds.read_delimited_feed(spark, os.path.join(data_root, "sf0.001"))
    path = os.path.join(scratch, "hist")
    feeds.append_history(drafts, path)
    one = read_cycles(spark, path, drafts.withColumn("CycleDate", F.col("cycle_date")).schema).where(
        F.col("CycleDate") == "20260108")
    plan = _plan(one)
    assert "PartitionFilters: [isnotnull(CycleDate" in plan and "20260108" in plan


def test_duplicate_numbering_does_not_depend_on_chunks(spark):
    # made-up masters: one key repeated across files and many records, plus unique keys
    rows = [(f"F{f}", r, "CO", "FEED", "20260101", "HOT" if r % 3 else f"K{f}{r}") for f in range(3) for r in range(1, 40)]
    masters = spark.createDataFrame(rows, "file_name string, rec_num long, company string, feed string, cycle_date string, mrid string")
    masters = masters.withColumn("file_id", F.lit(1))
    registry = spark.createDataFrame([("CO", "FEED", True)], "company string, feed string, separate_non_unique boolean")

    def run(chunk):
        out = R.resolve_duplicate_masters(masters, registry, chunk_records=chunk)
        return {(r.file_name, r.rec_num): (r.mr_unique_sequence, r.kept) for r in out.collect()}

    big, small = run(1_000_000), run(4)
    assert big == small
    hot = sorted((k, v[0]) for k, v in big.items() if k[1] % 3)
    assert [v for _, v in hot] == list(range(1, len(hot) + 1))
    assert sum(1 for v in big.values() if v[1]) == 1 + sum(1 for f in range(3) for r in range(1, 40) if r % 3 == 0)
