"""Bucketed snapshots: their comparison equals plain change capture and shuffles nothing."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from cobalake.operators.lake import CDC_OPERATION, capture_changes
from cobalake.plans import binary_feed
from cobalake.plans.context import LakeContext
from cobalake.sources.snapshots import changes_between, store_snapshots


def test_cycles_are_compared_in_place(spark, scratch):
    rows = [("A", "1", "x", "c1"), (None, "1", "y", "c1"), ("B", None, "z", "c1"), ("E", "1", None, "c1"),
            ("A", "1", "new", "c2"), (None, "1", "y", "c2"), ("C", "1", "n", "c2"), ("C", "1", "n", "c2"), ("E", "1", None, "c2")]
    table = spark.createDataFrame(rows, "key1 string, key2 string, value string, cycle string")
    name = f"snapshots_{uuid.uuid4().hex}"
    for cycle in ("c1", "c2"):
        store_snapshots(table.where(F.col("cycle") == cycle), name, f"{scratch}/table", ["key1", "key2"], "cycle", buckets=4)
    with pytest.raises(ValueError, match="c2"):
        store_snapshots(table.where("cycle = 'c2'"), name, f"{scratch}/table", ["key1", "key2"], "cycle")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = changes_between(spark, name, "cycle", "c1", "c2", [])
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
        want = capture_changes(table.where("cycle = 'c2'"), table.where("cycle = 'c1'"), ["key1", "key2"], ["cycle"], "c2")
        assert found.columns == want.columns and sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
        assert sorted(r[CDC_OPERATION] for r in want.collect()) == ["D", "I", "U"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_change_volume_adds_up(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = binary_feed.change_volume_by_cycle(spark, data_dir).collect()
    ctx = LakeContext(spark, data_dir)
    cycles = ctx.cycle_dates("POLMAST")
    assert {r.cycle_date for r in rows} == set(cycles[1:]) and len({(r.table_name, r.cycle_date) for r in rows}) == len(rows)
    assert all(r.previous_rows + r.inserted - r.deleted == r.rows for r in rows)
    latest = {r.table_name: (r.inserted, r.updated, r.deleted) for r in rows if r.cycle_date == cycles[-1]}
    for name, delta in binary_feed.feed_changes(ctx, "POLMAST").items():
        found = [r[0] for r in delta.select(CDC_OPERATION).collect()]
        assert latest[name] == tuple(found.count(op) for op in "IUD")
