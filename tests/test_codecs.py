"""Golden bytes for every storage format, and the framing of a hand-built extract."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cobalake.functions import numeric as N
from cobalake.functions.dates import yymmdd_to_date
from cobalake.functions.ebcdic import ebcdic_text
from cobalake.operators import profile as P
from cobalake.sources import rdw


def _one(spark, hexstr: str, expr_fn):
    df = spark.createDataFrame([(bytes.fromhex(hexstr),)], "b binary")
    value, valid = expr_fn(F.col("b"))
    r = df.select(value.alias("v"), valid.alias("ok")).first()
    return r["v"], r["ok"]


def test_text_cp500(spark):
    df = spark.createDataFrame(
        [(bytes.fromhex("C8C5D3D3D6"),), (bytes.fromhex("4A4F5A"),), (bytes.fromhex("C100C2"),)], "b binary"
    )
    got = [r[0] for r in df.select(ebcdic_text(F.col("b"))).collect()]
    assert got == ["HELLO", "[!]", "A\x00B"]
    assert len(got[2]) == 3


def test_text_round_trip_all_bytes(spark):
    every = bytes(range(256))
    df = spark.createDataFrame([(every,)], "b binary")
    text = df.select(ebcdic_text(F.col("b"))).first()[0]
    assert text == every.decode("cp500")
    assert text.encode("cp500") == every


def test_zoned(spark):
    assert _one(spark, "F0F4F2", lambda c: N.decode_zoned(c, 0, 3, 0)) == (42, True)
    assert _one(spark, "F1F2D3", lambda c: N.decode_zoned(c, 0, 3, 2, signed=True)) == (Decimal("-1.23"), True)
    assert _one(spark, "F1F2C3", lambda c: N.decode_zoned(c, 0, 3, 2, signed=True)) == (Decimal("1.23"), True)
    # spaces and a sign on an unsigned field are invalid
    assert _one(spark, "404040", lambda c: N.decode_zoned(c, 0, 3, 0)) == (None, False)
    assert _one(spark, "F1F2D3", lambda c: N.decode_zoned(c, 0, 3, 0)) == (None, False)


def test_packed(spark):
    assert _one(spark, "0012345C", lambda c: N.decode_packed(c, 0, 4, 2)) == (Decimal("123.45"), True)
    assert _one(spark, "0012345D", lambda c: N.decode_packed(c, 0, 4, 2)) == (Decimal("-123.45"), True)
    assert _one(spark, "0012345B", lambda c: N.decode_packed(c, 0, 4, 2)) == (Decimal("-123.45"), True)
    assert _one(spark, "042F", lambda c: N.decode_packed(c, 0, 2, 0)) == (42, True)
    for bad in ("40404040", "00000000", "0012345A"):
        assert _one(spark, bad, lambda c: N.decode_packed(c, 0, 4, 2)) == (None, False)
    # a field cut short by the end of the record is invalid
    assert _one(spark, "0012", lambda c: N.decode_packed(c, 0, 4, 2)) == (None, False)


def test_binary(spark):
    assert _one(spark, "FFFE", lambda c: N.decode_binary(c, 0, 2, signed=True)) == (-2, True)
    assert _one(spark, "FFFE", lambda c: N.decode_binary(c, 0, 2, signed=False)) == (65534, True)
    assert _one(spark, "FFFFFFFF", lambda c: N.decode_binary(c, 0, 4, signed=True)) == (-1, True)
    assert _one(spark, "7FFFFFFF", lambda c: N.decode_binary(c, 0, 4, signed=True)) == (2147483647, True)
    assert _one(spark, "FFFFFFFFFFFFFFFF", lambda c: N.decode_binary(c, 0, 8, signed=False)) == (
        Decimal("18446744073709551615"), True)


def test_display_digits(spark):
    df = spark.createDataFrame([("715014499",), ("000000001",), ("12 4",), (None,)], "t string")
    v, ok = N.display_digits(F.col("t"), 9, 4)
    got = [r[0] for r in df.select(v).collect()]
    assert got == [Decimal("71501.4499"), Decimal("0.0001"), None, None]


def test_two_digit_years(spark):
    df = spark.createDataFrame([("491231",), ("500101",), ("000000",), ("      ",), ("990229",)], "t string")
    got = [r[0] for r in df.select(yymmdd_to_date(F.col("t"), 50)).collect()]
    assert [str(g) if g else None for g in got] == ["2049-12-31", "1950-01-01", None, None, None]


FRAMED = bytes.fromhex(
    "00110000" "F0F0F0F0F0F0F0F0F1" "D6C8F0F1"
    "00110000" "F0F0F0F0F0F0F0F0F1" "D3C9F0F1"
    "00110000" "F0F0F0F0F0F0F0F0F1" "D3C9F0F1"
)


def test_framing_and_census(spark):
    # made-up extract: three 17-byte records, then a zero descriptor and junk bytes
    files = spark.createDataFrame(
        [(1, "X_Y_20240101-000000-0000.bin", FRAMED), (2, "X_Y_20240101-000000-0001.bin", FRAMED + bytes(4) + b"junk")],
        "file_id long, file_name string, content binary",
    )
    recs = rdw.read_rdw_records(files)
    rows = sorted((r.file_id, r.rec_num, r.start_byte, r.rec_len) for r in recs.collect())
    assert rows == [(f, n, 17 * (n - 1), 17) for f in (1, 2) for n in (1, 2, 3)]
    census = {(r.file_id, r.rec_type): (r.first_offset, r.records, r.file_records) for r in P.record_type_census(recs).collect()}
    assert census[(1, "OH01")] == (0, 1, 3)
    assert census[(1, "LI01")] == (17, 2, 3)
    assert census[(2, "LI01")] == (17, 2, 3)
    report = {r.file_id: (r.complete, r.stop_reason, r.stop_offset) for r in rdw.framing_report(rdw.walk_extracts(files)).collect()}
    assert report[1] == (True, None, 51)
    assert report[2] == (False, "bad_length", 51)


def test_truncated_and_short_tails(spark):
    # made-up extracts: a length beyond the end, and a tail shorter than a descriptor
    truncated = FRAMED[:17] + bytes.fromhex("00400000") + b"abc"
    short = FRAMED[:17] + b"\x00\x11"
    files = spark.createDataFrame([(1, "A_B_1.bin", truncated), (2, "A_B_2.bin", short), (3, "A_B_3.bin", b"")],
                                  "file_id long, file_name string, content binary")
    recs = rdw.read_rdw_records(files)
    assert recs.count() == 2
    report = {r.file_id: r.stop_reason for r in rdw.framing_report(rdw.walk_extracts(files)).collect()}
    assert report == {1: "truncated", 2: "short_tail", 3: None}


def test_fixed_length_framing(spark):
    files = spark.createDataFrame([(1, "F", b"abcdefghij")], "file_id long, file_name string, content binary")
    got = [(r.rec_num, r.start_byte, bytes(r.payload)) for r in rdw.read_fixed_records(files, 4).orderBy("rec_num").collect()]
    assert got == [(1, 0, b"abcd"), (2, 4, b"efgh")]


def test_legacy_date_family(spark):
    from cobalake.functions import dates as DT

    row = spark.createDataFrame(
        [("03/15/26", "99", "1260315", "226074", "226", "202603", "20261", "02/30/26", "1261332", "226366")],
        "a string, b string, c string, d string, e string, f string, g string, h string, i string, j string",
    )
    r = row.select(
        DT.slashed_mmddyy_to_date(F.col("a")).cast("string"), DT.yy_to_year(F.col("b")),
        DT.yyymmdd_to_date(F.col("c")).cast("string"), DT.yyyddd_to_date(F.col("d")).cast("string"),
        DT.yyy_to_year(F.col("e")), DT.year_month_text(F.col("f")), DT.year_quarter_text(F.col("g")),
        DT.slashed_mmddyy_to_date(F.col("h")), DT.yyymmdd_to_date(F.col("i")), DT.yyyddd_to_date(F.col("j")),
    ).first()
    assert tuple(r) == ("2026-03-15", 1999, "2026-03-15", "2026-03-15", 2026, "2026-03", "2026-Q1", None, None, None)
