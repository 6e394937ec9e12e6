"""Binary extract jobs against brute-force Python over the smallest and the odd tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cobalake.operators import records as R
from cobalake.plans import extracts, reports
from cobalake.plans.context import LakeContext

from . import brute

SCALES = ["sf0.001", "odd"]


@pytest.fixture(params=SCALES)
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_framing_matches_brute_force(spark, data_dir):
    want = Counter()
    for r in brute.extract_rows(data_dir):
        for n, start, length, payload in brute.frame(r["content"]):
            want[(r["file_id"], n, start, length, payload)] += 1
    got = Counter(
        (r.file_id, r.rec_num, r.start_byte, r.rec_len, bytes(r.payload))
        for r in extracts.read_rdw_records(spark, data_dir).collect()
    )
    assert got == want


def test_split_record_types(spark, data_dir):
    listed = {}
    ctx = LakeContext(spark, data_dir)
    for cfg in ctx.feeds.values():
        listed[(cfg.company, cfg.feed)] = set(cfg.listed_types)
    want = {}
    for r in brute.extract_rows(data_dir):
        co, feed = r["file_name"].split("_")[:2]
        for n, _, _, payload in brute.frame(r["content"]):
            t = brute.rec_type(payload)
            want[(r["file_id"], n)] = t if t in listed.get((co, feed), set()) else "reject"
    got = {(r.file_id, r.rec_num): r.routed_to for r in extracts.split_record_types(spark, data_dir).collect()}
    assert got == want


def test_decode_records_matches_brute_force(spark, data_dir):
    want = {}
    for r in brute.extract_rows(data_dir):
        for n, _, _, p in brute.frame(r["content"]):
            if brute.rec_type(p) != "PM01":
                continue
            cnt = brute.packed(p[75:77], 0) if len(p) >= 77 else None
            want[(r["file_id"], n)] = (
                p[0:9].decode("cp500") if len(p) >= 9 else None,
                p[39:69].decode("cp500") if len(p) >= 69 else None,
                brute.packed(p[28:34], 2) if len(p) >= 34 else None,
                brute.packed(p[34:39], 2) if len(p) >= 39 else None,
                int.from_bytes(p[71:75], "big", signed=True) if len(p) >= 75 else None,
                int(cnt) if cnt is not None else None,
            )
    got = {
        (r.file_id, r.rec_num): (r.POLICY_NO, r.INSURED_NAME, r.FACE_AMT, r.ANNUAL_PREM, r.AGENT_NO, r.RIDER_CNT)
        for r in extracts.decode_records(spark, data_dir).collect()
    }
    assert got == want


def test_decode_errors_name_invalid_fields(spark, data_dir):
    df = extracts.decode_packed(spark, data_dir)
    bad = df.where(F.size("_decode_errors") > 0).collect()
    for r in bad:
        for name in r["_decode_errors"]:
            assert r[name] is None
    for r in df.where(F.size("_decode_errors") == 0).limit(50).collect():
        assert r.FACE_AMT is not None and r.ANNUAL_PREM is not None and r.RIDER_CNT is not None


def test_zoned_matches_brute_force(spark, data_dir):
    want = {}
    for r in brute.extract_rows(data_dir):
        for n, _, _, p in brute.frame(r["content"]):
            t = brute.rec_type(p)
            if t == "PY01":
                want[(r["file_id"], n)] = (brute.zoned(p[21:30], 2, True) if len(p) >= 30 else None, None)
            elif t == "PB01":
                want[(r["file_id"], n)] = (None, brute.zoned(p[45:50], 2, False) if len(p) >= 50 else None)
    got = {(r.file_id, r.rec_num): (r.PAY_AMT, r.SHARE_PCT) for r in extracts.decode_zoned(spark, data_dir).collect()}
    assert got == want


def _brute_key(payload: bytes, parts, width) -> str:
    # key fields of the registered feeds start at payload byte 0
    key = "".join(p["value"] if p["conversion"] == "constant" else payload[0:p["length"]].decode("cp500")
                  for p in (parts or []))
    return key.ljust(width or 0)


def _brute_preface(data_dir: str, masters: dict[tuple[str, str], set], cfgs: dict):
    out = {}
    for r in brute.distinct_files(brute.extract_rows(data_dir)):
        co, feed = r["file_name"].split("_")[:2]
        master = None
        seq = Counter()
        for n, _, _, p in brute.frame(r["content"]):
            t = brute.rec_type(p)
            if t in masters.get((co, feed), set()):
                cfg = cfgs[feed]
                master = (n, _brute_key(p, cfg.mrid_fields, cfg.mrid_length))
                seq = Counter()
            if master is None:
                continue
            seq[t] += 1
            out[(r["file_id"], n)] = (master[1], master[0], seq[t])
    return out


def test_attach_preface_matches_brute_force(spark, data_dir):
    ctx = LakeContext(spark, data_dir)
    masters = {(c.company, c.feed): set(c.master_types) for c in ctx.feeds.values()}
    want = _brute_preface(data_dir, masters, ctx.feeds)
    got = {
        (r.file_id, r.rec_num): (r.MRID, r.MRRecNum, r.SeqNum)
        for r in extracts.attach_preface(spark, data_dir).collect()
    }
    assert got == want


def test_occurs_laws(spark, data_dir):
    py, cm_lines = 0, 0
    for r in brute.distinct_files(brute.extract_rows(data_dir)):
        for _, _, _, p in brute.frame(r["content"]):
            t = brute.rec_type(p)
            if t == "PY01":
                py += 1
            elif t == "CM01":
                n = brute.packed(p[37:39], 0) if len(p) >= 39 else None
                n = min(int(n), 20) if n is not None else 0
                # lines past the payload end are not emitted
                n = min(n, max(0, (len(p) - 39) // 22))
                cm_lines += n
    assert extracts.explode_occurs(spark, data_dir).count() == 12 * py
    assert extracts.explode_nested_occurs(spark, data_dir).count() == 2 * cm_lines


def test_duplicate_masters(spark, data_dir):
    df = extracts.resolve_duplicate_masters(spark, data_dir)
    g = df.groupBy("feed", "cycle_date", "mrid").agg(F.count(F.lit(1)).alias("n"), F.max("mr_unique_sequence").alias("m"))
    assert g.where(F.col("n") != F.col("m")).count() == 0
    sep = {r.feed: r.separate_non_unique for r in LakeContext(spark, data_dir).table("feed_registry").collect()}
    for r in df.where(F.col("mr_unique_sequence") > 1).collect():
        assert r.kept == (not sep[r.feed])


def test_policy_status_summary_adds_up(spark, data_dir):
    s = reports.policy_status_summary(spark, data_dir).agg(F.sum("policies")).first()[0] or 0
    ctx = LakeContext(spark, data_dir)
    cycles = ctx.cycle_dates("POLMAST")
    kept = reports.kept_masters(ctx, "POLMAST", "PM01").count()
    assert s == kept
    if cycles:
        masters = extracts.resolve_duplicate_masters(spark, data_dir).where(
            (F.col("feed") == "POLMAST") & (F.col("cycle_date") == cycles[-1]) & F.col("kept"))
        assert masters.count() == kept


def test_mask_keeps_lengths_and_joins(spark, data_dir):
    masked = extracts.mask_tables(spark, data_dir, salt="s")
    plain = extracts.decode_records(spark, data_dir)
    j = masked.alias("m").join(plain.alias("p"), ["file_id", "rec_num"])
    assert j.where(F.length("m.INSURED_NAME") != F.length("p.INSURED_NAME")).count() == 0
    groups = j.groupBy("p.POLICY_NO").agg(F.countDistinct("m.POLICY_NO").alias("n"))
    assert groups.where(F.col("n") != 1).count() == 0


def test_master_key_expression_pads_and_keeps_case(spark):
    # made-up master record: key bytes 'ab1' in cp500, a constant part, width 8
    payload = "ab1".encode("cp500") + b"\x40" * 10
    df = spark.createDataFrame([(payload, "F", "C")], "payload binary, feed string, company string")
    key = R.FeedKey("C", "F", 8, [R.KeyPart("K", 3, "text", None, 0), R.KeyPart(None, 2, "constant", "XY")])
    got = df.select(R.master_key_expr(F.col("payload"), F.col("feed"), F.col("company"), [key])).first()[0]
    assert got == "ab1XY   "


def test_expand_bytes_matches_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    want = Counter()
    for r in brute.extract_rows(data_dir):
        for _, _, _, p in brute.frame(r["content"]):
            t = brute.rec_type(p)
            for i, b in enumerate(p, start=1):
                want[(t, i, f"{b:02x}", bytes([b]).decode("cp500"))] += 1
    got = {(r.rec_type, r.position, r.byte_hex, r.char): r.records for r in extracts.expand_bytes(spark, data_dir).collect()}
    assert got == dict(want)
