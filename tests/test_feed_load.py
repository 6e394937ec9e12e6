"""Binary feed load: every framed record lands in exactly one table, deltas reproduce the
current cycle, and an interrupted or repeated run publishes the same tables."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cobalake.operators import lake as K
from cobalake.plans import binary_feed as B
from cobalake.plans.context import LakeContext

from . import brute


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_every_record_lands_once(spark, data_dir):
    ctx = LakeContext(spark, data_dir)
    framed = Counter()
    for r in brute.distinct_files(brute.extract_rows(data_dir)):
        co, feed = r["file_name"].split("_")[:2]
        cycle = r["file_name"].split("_")[2][:8]
        framed[(feed, cycle)] += sum(1 for _ in brute.frame(r["content"]))
    for feed in ("POLMAST", "CLMHIST", "PAYHIST"):
        if feed not in ctx.feeds or not ctx.cycle_dates(feed):
            continue
        ft = B.build_feed_tables(ctx, feed)
        counts = B._table_counts(ft, ctx.cycle_dates(feed))
        for cycle, tables in counts.items():
            total = sum(n for t, n in tables.items() if t not in ft.children)
            assert total == framed[(feed, cycle)], (feed, cycle)


def test_delta_reproduces_current_cycle(spark, data_root):
    ctx = LakeContext(spark, os.path.join(data_root, "sf0.001"))
    cycles = ctx.cycle_dates("POLMAST")[-2:]
    ft = B.build_feed_tables(ctx, "POLMAST", cycles)
    for name, delta in B.feed_changes(ctx, "POLMAST", ft).items():
        df = ft.tables[name]
        keys = B.table_keys(df)
        compared = [c for c in df.columns if c not in B.CDC_IGNORED]
        prev = df.where(F.col("CycleDate") == cycles[0]).select(*compared)
        cur = df.where(F.col("CycleDate") == cycles[1]).select(*compared)
        applied = K.apply_changes(prev, delta.select(*compared, K.CDC_OPERATION), keys).select(*compared)
        assert applied.exceptAll(cur).count() == 0, name
        assert cur.exceptAll(applied).count() == 0, name


def test_interrupted_and_repeated_runs(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    ctx = LakeContext(spark, d)
    def strip(ms):
        return sorted((m["cycle_date"], sorted(m["tables"].items())) for m in ms)

    clean = B.publish_feed(spark, ctx, "POLMAST", os.path.join(scratch, "clean"))
    root = os.path.join(scratch, "resumed")
    assert B.publish_feed(spark, ctx, "POLMAST", root, stop_after_tables=2) == []
    first = min(clean, key=lambda m: m["cycle_date"])
    partly = B.publish_feed(spark, ctx, "POLMAST", root, stop_after_tables=sum(n > 0 for n in first["tables"].values()) + 1)
    assert strip(partly) == strip([first])  # the finished cycle stays
    resumed = B.publish_feed(spark, ctx, "POLMAST", root)
    again = B.publish_feed(spark, ctx, "POLMAST", root)
    assert strip(clean) == strip(resumed) == strip(again)
    assert [m["run_id"] for m in resumed] == [m["run_id"] for m in again] and resumed[0]["run_id"] == partly[0]["run_id"]
    current = spark.table("dl_policy_polmast.curr_polmast_pm01").count()
    last = max(clean, key=lambda m: m["cycle_date"])
    assert current == last["tables"]["polmast_pm01"]
    folder = f"{root}/raw/policy/polmast/{resumed[-1]['generation']}/polmast-pm01"
    assert all(re.fullmatch(rf"HRL_POLMAST_PM01_{last['cycle_date']}-[0-9]{{6}}(-[0-9]+)?\.tab", n) for n in os.listdir(folder) if n[0] not in "._")


def test_decode_error_summary_counts_errors(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    summary = {(r.cycle_date, r.table_name, r.field): (r.error_rows, r.table_rows)
               for r in B.decode_error_summary(spark, d).collect()}
    ctx = LakeContext(spark, d)
    ft = B.build_feed_tables(ctx, "POLMAST")
    pm = ft.tables["polmast_pm01"]
    for r in pm.select("CycleDate", F.explode("_decode_errors").alias("f")).groupBy("CycleDate", "f").count().collect():
        total = pm.where(F.col("CycleDate") == r.CycleDate).count()
        assert summary[(r.CycleDate, "polmast_pm01", r.f)] == (r["count"], total)
    assert all(e <= t for e, t in summary.values())
