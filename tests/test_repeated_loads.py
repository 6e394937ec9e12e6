"""Loads that are repeated, stopped or meet a day without files. All lines and records are made up."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cobalake.operators import audit as A
from cobalake.operators import decode as D
from cobalake.operators import feeds as T
from cobalake.plans import binary_feed as B
from cobalake.plans import feeds, loads, reports
from cobalake.plans.context import LakeContext
from cobalake.sources import rdw
from cobalake.streaming import jobs


@pytest.fixture()
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def two_cycles(spark, data_root, tmp_path_factory) -> str:
    """The feed tables with a made-up later cycle, whose rate lines have a copybook version of their own."""
    source, folder = f"{data_root}/sf0.001", str(tmp_path_factory.mktemp("tables"))
    for name in ("feed_registry", "cycle_controls"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    lines = spark.read.parquet(f"{source}/feed_lines.parquet").where("file_name like '%_RATETBL_%' or file_name like '%_BANKDRF_2%'")
    later = lines.where("line_no < 50").withColumn("file_name", F.regexp_replace("file_name", "_2026[0-9]{4}", "_20270101"))
    lines.unionByName(later).write.parquet(f"{folder}/feed_lines.parquet")
    books = spark.read.parquet(f"{source}/copybooks.parquet")
    newer = books.where("copybook_name like '%RATETBL%'").withColumns({
        "copybook_id": F.col("copybook_id") + 1000, "version": F.col("version") + 100, "loaded_at": F.lit("2026-12-01").cast("timestamp"),
        "source_text": F.regexp_replace("source_text", "PLAN-CODE ", "PLAN-NAME ")})
    books.unionByName(newer).write.parquet(f"{folder}/copybooks.parquet")
    return folder


@pytest.mark.parametrize(("load", "table"), [(feeds.load_text_feed, "dl_rates_ratetbl.curr_ratetbl_rd"), (feeds.load_delimited_feed, "dl_billing_bankdrf.curr_bankdrf")])
def test_current_table_holds_the_newest_cycle(spark, two_cycles, scratch, load, table):
    """Also after an older cycle was loaded again, a day without files, and a stopped load."""
    def current() -> tuple[int, list[str]]:
        rows = spark.table(table)
        return rows.count(), [r[0] for r in rows.select("cycle_date").distinct().collect()]

    feed = table.split("_")[2].partition(".")[0].upper()
    loaded = load(spark, two_cycles, scratch, feed=feed)
    loaded = loaded.where("table_name = 'ratetbl_rd'") if "table_name" in loaded.columns else loaded
    cycles = {r["cycle_date"]: r["rows"] for r in loaded.collect() if r["cycle_date"]}
    newest = max(cycles)
    assert newest == "20270101" and len(cycles) > 1 and current() == (cycles[newest], [newest])
    for day in (min(cycles), "19990101"):
        assert (load(spark, two_cycles, scratch, day, feed=feed).count() > 0) == (day in cycles)
        assert current() == (cycles[newest], [newest])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr("cobalake.sources.cycles.write_text", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        load(spark, two_cycles, scratch, newest, feed=feed)
    assert current() == (cycles[newest], [newest])


def test_each_text_cycle_is_cut_by_its_own_layout(spark, two_cycles, scratch):
    feeds.load_text_feed(spark, two_cycles, scratch, feed="RATETBL")
    rows = spark.read.option("mergeSchema", "true").option("basePath", scratch).parquet(f"{scratch}/history/hist_ratetbl_rd/run=*")
    assert {(r["cycle_date"] == "20270101", r["PLAN_CODE"] is None, r["PLAN_NAME"] is None) for r in rows.collect()} == {(False, False, True), (True, True, False)}


def test_addresses_have_one_row_per_policy_after_two_merges(spark, data_dir, scratch):
    first = feeds.upsert_policy_addresses(spark, data_dir, scratch).count()
    assert feeds.upsert_policy_addresses(spark, data_dir, scratch).count() == first
    stored = feeds.current_addresses(spark, scratch)
    assert stored.count() == stored.select("POLICY_NO").distinct().count() == first


def test_csv_fields_with_empty_starts_and_long_quotes(spark):
    lines = [",A,B", ",,", "", '"x","' + "long, " * 20_000 + '",9', '"' + 'say ""hi"" ' * 2_000 + '",1', 'a,"",b']
    got = spark.createDataFrame([(k, x) for k, x in enumerate(lines)], "k int, line string").select("k", T.csv_fields(F.col("line")).alias("f")).collect()
    for row in got:
        want = next(csv.reader([lines[row["k"]]])) or [""]
        assert [f or "" for f in row["f"]] == want


def test_long_unknown_bytes_are_kept_whole(spark):
    payload = bytes(range(250)) * 20
    row = spark.createDataFrame([(payload,)], "payload binary").select(D.unknown_bytes(F.col("payload"), F.lit(0)).alias("x")).first()
    assert bytes.fromhex(row["x"]) == payload


def test_records_without_a_type_are_numbered_on(spark):
    def record(payload: bytes) -> bytes:
        return (len(payload) + 4).to_bytes(2, "big") + b"\0\0" + payload

    def typed(kind: str, key: str) -> bytes:
        return record(f"{key:<9}{kind}".encode("cp500"))

    content = typed("TT01", "early") + b"".join(typed("MM01", key) + record(b"short") + typed("TT01", "") + record(b"x" * n) for n, key in enumerate(("one", "two")))
    files = spark.createDataFrame([(1, "C_F_1", content), (2, "C_G_1", content), (3, "C_F_2", None), (4, "C_F_3", b"")], "file_id long, file_name string, content binary")
    walked = rdw.walk_extracts(files, {"C_F_": {"MM01".encode("cp500")}}, 3).orderBy("file_id", "rec_num").collect()
    found = [(r["MRRecNum"], r["SeqNum"], r["master_head"] and bytes(r["master_head"]).decode("cp500")) for r in walked if r["file_id"] == 1 and r["stop"] is None]
    assert found == [(None, None, None), (2, 1, "one"), (2, 1, "one"), (2, 1, "one"), (2, 2, "one"), (6, 1, "two"), (6, 1, "two"), (6, 1, "two"), (6, 2, "two")]
    assert {r["MRRecNum"] for r in walked if r["file_id"] == 2} == {None}
    assert [(r["file_id"], r["SeqNum"], r["rec_len"], r["stop"]) for r in walked if r["stop"]] == [(1, 9, len(content), "complete"), (2, 9, len(content), "complete"), (4, 0, 0, "complete")]


def test_stream_that_stopped_after_storing_a_batch_loads_its_cycle(spark, scratch):
    rows = [(1, "HRL_POLMAST_20260327-010101-1.bin", b"x")]
    files = spark.createDataFrame(rows, "file_id long, file_name string, content binary")
    files.write.parquet(f"{scratch}/landing")
    loaded: list[tuple[str, str]] = []

    def stop(*_: object) -> None:
        raise RuntimeError("stopped")

    def load(everything, feed: str, cycle: str) -> None:
        loaded.append((feed, cycle, everything.count()))

    with pytest.raises(Exception, match="stopped"):
        jobs.extract_load_stream(spark, f"{scratch}/landing", files.schema, f"{scratch}/state", f"{scratch}/checkpoint", stop)
    assert jobs.extract_load_stream(spark, f"{scratch}/landing", files.schema, f"{scratch}/state", f"{scratch}/checkpoint", load).count() == 1
    assert loaded == [("POLMAST", "20260327", 1)]


def test_late_file_loads_its_cycle_again(spark, data_dir, scratch):
    ctx = LakeContext(spark, data_dir)
    cycle = ctx.cycle_dates("PAYHIST")[-1]
    first = B.publish_feed(spark, ctx, "PAYHIST", scratch, cycles=[cycle])
    assert B.publish_feed(spark, ctx, "PAYHIST", scratch, cycles=[cycle]) == first
    late = f"{scratch}/tables"
    for name in ("feed_registry", "copybooks"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").write.parquet(f"{late}/{name}.parquet")
    files = spark.read.parquet(f"{data_dir}/extract_files.parquet")
    copy = files.where(F.col("file_name").contains(f"PAYHIST_{cycle}")).limit(1).withColumns(
        {"file_id": F.lit(10**9), "file_name": F.lit(f"HRL_PAYHIST_{cycle}-235959-99.bin")})
    files.unionByName(copy).write.parquet(f"{late}/extract_files.parquet")
    again = B.publish_feed(spark, LakeContext(spark, late), "PAYHIST", scratch, cycles=[cycle])
    assert sum(again[-1]["tables"].values()) > sum(first[-1]["tables"].values())


def test_missing_loads_equal_a_plain_count(spark, data_dir):
    audited = A.audit(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("landed_files", "scan_roots"))).collect()
    landed = [r["path"].split("/")[-1] for r in spark.read.parquet(f"{data_dir}/landed_files.parquet").collect() if r["path"].startswith("landing/")]
    days, series = {r["run_date"] for r in audited}, {}
    for r in audited:
        series.setdefault((r["company"], r["feed"], r["trailer_id"]), {}).setdefault(r["run_date"], set()).add(r["load_class"])
    want = {(*s, d, "partial" if "Partial" in got.get(d, ()) else "missing", any(n.startswith(f"{s[0]}_{s[1]}_{d}-") for n in landed))
            for s, got in series.items() for d in days if d >= min(got) and "EOD" not in got.get(d, ())}
    assert {tuple(r) for r in loads.find_missing_loads(spark, data_dir).collect()} == want


def test_premium_counts_once_per_policy(spark, data_dir):
    plans, status = reports.claims_by_plan(spark, data_dir).collect(), reports.policy_status_summary(spark, data_dir).collect()
    assert sum(r["policies"] for r in plans) == sum(r["policies"] for r in status)
    assert sum(r["premium"] or 0 for r in plans) == sum(r["total_premium"] or 0 for r in status)
    assert sum(r["claims"] for r in plans) > 0


def test_extracts_of_one_scan_task_are_framed_by_many(spark):
    record = b"\0\5\0\0x"
    files = spark.createDataFrame([(k, f"C_F_{k}", record * 3) for k in range(64)], "file_id long, file_name string, content binary").coalesce(1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for framed in (rdw.read_rdw_records(files), rdw.walk_extracts(files).where("stop is null")):
            tasks = framed.groupBy(F.spark_partition_id()).count().collect()
            assert len(tasks) > 4 and sum(r["count"] for r in tasks) == 64 * 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_many_series_share_few_folders_of_verdicts(spark, scratch):
    roots = spark.createDataFrame([(1, "lake/f/processed/", "1/1/2099")], "root_id long, prefix string, cutoff string")
    landed = spark.range(300).selectExpr("concat('lake/f/processed/C_F_T', id % 100, '_2026010', 1 + id div 100, '-010101.tab') AS path", "100 + id AS size_bytes",
                                         "timestamp'2026-01-01' + make_interval(0, 0, 0, cast(id div 100 AS int)) AS modified_at")
    landed.repartition(3, "modified_at").write.parquet(f"{scratch}/landing")
    found = jobs.audit_stream(spark, f"{scratch}/landing", landed.schema, roots, f"{scratch}/state", f"{scratch}/checkpoint")
    columns = ["path", "partial", "duplicate", "load_class"]
    assert sorted(found.select(columns).collect()) == sorted(A.audit(landed, roots).select(columns).collect())
    assert len([f for f in os.listdir(f"{scratch}/state/verdicts") if "=" in f]) <= jobs.AUDIT_BUCKETS


def test_a_cycle_that_lands_in_several_batches_is_loaded_once_a_run(spark, scratch):
    def land(k: int) -> None:
        row = (k, f"HRL_POLMAST_20260327-010101-{k // 2}.bin", b"x")
        spark.createDataFrame([row], files).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")

    files = StructType.fromDDL("file_id long, file_name string, content binary")
    loaded: list[int] = []
    for first in (0, 4):
        for k in range(first, first + 4):
            land(k)
        jobs.extract_load_stream(spark, f"{scratch}/landing", files, f"{scratch}/state", f"{scratch}/checkpoint", lambda own, feed, cycle: loaded.append(own.count()))
    assert loaded == [2, 4]
