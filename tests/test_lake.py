"""Table comparison and keyed change capture on snapshots built in the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cobalake.operators import lake as K
from cobalake.plans import lake_tables


def _t(spark, rows):
    return spark.createDataFrame(rows, "k int, v string")


@pytest.mark.parametrize(
    "cur,prev,want",
    [
        ([(1, "a"), (1, "a")], [(1, "a")], (0, 0)),
        ([(1, None)], [(1, None)], (0, 0)),
        ([(1, "a"), (2, "b"), (2, "b")], [(1, "x")], (2, 1)),
        ([(1, "")], [(1, None)], (1, 1)),
    ],
)
def test_table_diff_cases(spark, cur, prev, want):
    r = K.table_diff(_t(spark, cur), _t(spark, prev)).first()
    assert (r.curr_vs_prev, r.prev_vs_curr) == want


SCHEMA = "MRID string, SeqNum string, RecNum string, amount string"


def test_capture_changes_cases(spark):
    prev = spark.createDataFrame([("A", "1", "1", "10.00"), ("B", "1", "2", None), ("C", "1", "3", "3.00")], SCHEMA)
    cur = spark.createDataFrame([("A", "1", "7", "10.00"), ("B", "1", "8", "5.00"), ("D", "1", "9", "4.00")], SCHEMA)
    out = K.capture_changes(cur, prev, ["MRID", "SeqNum"], ["RecNum"], "20240101")
    got = {(r.MRID, r.datalake_operation, r.RecNum, r.datalake_timestamp) for r in out.collect()}
    assert got == {("B", "U", "8", "20240101"), ("C", "D", "3", "20240101"), ("D", "I", "9", "20240101")}
    assert out.columns[-2:] == ["datalake_operation", "datalake_timestamp"]


def test_conflicting_keys_fail(spark):
    prev = spark.createDataFrame([("A", "1", "1", "1")], SCHEMA)
    cur = spark.createDataFrame([("A", "1", "1", "1"), ("A", "1", "2", "2"), ("A", "1", "1", "1")], SCHEMA)
    with pytest.raises(Exception):
        K.capture_changes(cur, prev, ["MRID", "SeqNum"], [], "x").collect()


def test_delta_applied_to_previous_gives_current(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(os.path.join(data_dir, "lake_lines.parquet"))
    cur = K.read_lake_table(lines, "agtmast-AM01", "current").drop("path", "line_no").distinct()
    prev = K.read_lake_table(lines, "agtmast-AM01", "previous").drop("path", "line_no").distinct()
    keys = ["MRID_AGENT_NO", "MRID_FILLER", "SeqNum"]
    ignored = lake_tables.PREFACE_IGNORED
    delta = K.capture_changes(cur, prev, keys, ignored, "20260331")
    applied = K.apply_changes(prev, delta, keys)
    compared = [c for c in cur.columns if c not in ignored]
    assert applied.select(*compared).exceptAll(cur.select(*compared)).count() == 0
    assert cur.select(*compared).exceptAll(applied.select(*compared)).count() == 0


def test_cast_rules(spark):
    df = spark.createDataFrame([("12", "1.5"), (" 1", "1.555"), ("", "-2"), ("+7", "x"), (None, "3.")], "a string, b string")
    got = [tuple(r) for r in K.cast_text_columns(df, {"a": "bigint", "b": "decimal(12,2)"}).collect()]
    assert [g[0] for g in got] == [12, None, None, 7, None]
    assert [str(g[1]) if g[1] is not None else None for g in got] == ["1.50", None, "-2.00", None, None]


def test_reconcile_reports_every_table(spark, data_root):
    out = lake_tables.reconcile_tables(spark, os.path.join(data_root, "sf0.001"))
    rows = {r.curr_table: r for r in out.collect()}
    assert set(rows) == {"curr_agtmast_AM01", "curr_agtmast_AL01", "curr_agtmast_AM01_1"}
    for r in rows.values():
        assert r.status == ("Matching" if r.curr_vs_prev == r.prev_vs_curr == 0 else "Not-Matching")


def test_reconcile_marks_missing_generation_failed(spark):
    # made-up lake lines: one table has no previous generation
    rows = [
        ("lake/s/f/current/f-A/x.tab", 1, "k\tv"), ("lake/s/f/current/f-A/x.tab", 2, "1\ta"),
        ("lake/s/f/previous/f-A/x.tab", 1, "k\tv"), ("lake/s/f/previous/f-A/x.tab", 2, "1\ta"),
        ("lake/s/f/current/f-B/y.tab", 1, "k\tv"), ("lake/s/f/current/f-B/y.tab", 2, "1\tb"),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no int, line string")
    import tempfile

    folder = tempfile.mkdtemp(prefix="cobalake-test-lake-")
    lines.withColumn("line_id", F.monotonically_increasing_id()).write.parquet(f"{folder}/lake_lines.parquet")
    got = {r.curr_table: (r.status, r.curr_vs_prev) for r in lake_tables.reconcile_tables(spark, folder).collect()}
    assert got == {"curr_f_A": ("Matching", 0), "curr_f_B": ("Failed", None)}


def test_delta_round_trip_and_rerun(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    full = lake_tables.capture_changes(spark, d)
    first = lake_tables.write_delta(spark, d, out_root=scratch, key_only=False)
    again = lake_tables.write_delta(spark, d, out_root=scratch, key_only=False)
    assert first.columns == full.columns and first.columns[-2:] == ["datalake_operation", "datalake_timestamp"]
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
