"""Delimited and fixed-width feed parsing, cycle stamping and history laws."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from decimal import Decimal

from pyspark.sql import functions as F

from cobalake.operators import feeds as T
from cobalake.operators.decode import FieldSpec
from cobalake.plans import feeds
from cobalake.sources.cycles import read_cycles

FIELDS = [
    FieldSpec("DRAFT-ID", 0, 10, "numeric", 10, 0), FieldSpec("ACCOUNT-NO", 0, 9, "text"),
    FieldSpec("HOLDER-NAME", 0, 40, "text"), FieldSpec("ROUTING-NO", 0, 9, "numeric", 9, 0),
    FieldSpec("DRAFT-AMT", 0, 9, "numeric", 9, 2, True), FieldSpec("DRAFT-DATE", 0, 8, "numeric", 8, 0),
    FieldSpec("DRAFT-STATUS", 0, 1, "text"),
]

# made-up draft lines covering quoting, empty, missing and surplus fields
LINES = [
    '0000100001,"P1","Belmar, Belka",838724053,4435.43,20260108,"C"',
    '0000100002,"P2","Say ""hi""",340309790,-3.5,20260108,"R"',
    '0000100003,"P3","  padded  ",N/A,,2026-01-08,"V"',
    '0000100004,"P4","Short"',
    '0000100005,"P5","Extra",1,2.00,20260108,"C",x,"y,z"',
    '0000100006,,"",1,2,3,""',
]


def test_csv_fields_match_python_csv(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", T.csv_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(LINES):
        want = next(csv.reader(io.StringIO(line)))
        assert [g if g is not None else "" for g in got[i]] == want, line


def test_typed_delimited(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "i int, line string")
    rows = {r.i: r for r in T.typed_delimited(df, FIELDS, "line", keep=["i"]).collect()}
    assert rows[0].HOLDER_NAME == "Belmar, Belka" and rows[0].DRAFT_AMT == Decimal("4435.43")
    assert rows[1].HOLDER_NAME == 'Say "hi"' and rows[1].DRAFT_AMT == Decimal("-3.50")
    assert rows[2].HOLDER_NAME == "  padded  " and rows[2].ROUTING_NO is None and rows[2].DRAFT_AMT is None
    assert rows[2].DRAFT_DATE is None and rows[0].DRAFT_ID == 100001
    assert rows[3].ROUTING_NO is None and rows[3].DRAFT_STATUS is None and rows[3].UnKnown is None
    assert rows[4].UnKnown == "x,y,z"
    assert rows[5].ACCOUNT_NO is None and rows[5].HOLDER_NAME == "" and rows[5].DRAFT_STATUS == ""


def test_stamp_rules(spark):
    files = spark.createDataFrame([("A_20260105-1.csv",), ("A_RESEND.csv",), ("B_20260106.csv",), ("C.csv",)], "file_name string")
    t = dt.datetime(2026, 1, 1)
    controls = spark.createDataFrame(
        [("A_RESEND.csv", "20260102", t), ("A_RESEND.csv", "20260103", t), ("B_20260106.csv", "20260230", t),
         ("A_20260105-1.csv", "20260104", t), ("A_20260105-1.csv", "20260109", t.replace(day=2))],
        "data_file string, cycle_date string, written_at timestamp",
    )
    got = {r.file_name: (r.cycle_date, r.source) for r in T.stamp_cycle_date(files, controls).collect()}
    assert got == {
        "A_20260105-1.csv": ("20260109", "control"),
        "A_RESEND.csv": ("20260103", "control"),
        "B_20260106.csv": ("20260106", "name"),
        "C.csv": (None, None),
    }


def test_history_does_not_depend_on_order_or_repeats(spark, scratch):
    df = spark.createDataFrame([(1, "20260101"), (2, "20260101"), (3, "20260102"), (4, None)], "id int, cycle_date string")
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    feeds.append_history(df, a)
    for c in ["20260102", "20260101", "20260102"]:
        feeds.append_history(df.where(F.col("cycle_date") == c), b)
    schema = df.withColumn("CycleDate", F.col("cycle_date")).schema
    ra = read_cycles(spark, a, schema).groupBy("CycleDate").count().collect()
    rb = read_cycles(spark, b, schema).groupBy("CycleDate").count().collect()
    assert sorted(map(tuple, ra)) == sorted(map(tuple, rb)) == [("20260101", 2), ("20260102", 1)]


def test_address_merge_is_order_free(spark):
    rows = [("P1", 1, "a", "c", "s", "z", 20260101, 10), ("P1", 2, "b", "c", "s", "z", 20260101, 11),
            ("P1", 9, "old", "c", "s", "z", None, 12), ("P2", 3, "x", "c", "s", "z", 20260102, 13)]
    df = spark.createDataFrame(rows, "POLICY_NO string, CHG_ID long, ADDR_LINE string, CITY string, STATE string, ZIP string, CHG_DATE long, line_id long")
    one = feeds.merge_addresses(None, df)
    step = feeds.merge_addresses(feeds.merge_addresses(None, df.where("line_id >= 12")), df.where("line_id < 12"))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, step.collect()))
    assert {r.POLICY_NO: r.ADDR_LINE for r in one.collect()} == {"P1": "b", "P2": "x"}


def test_text_feed_lines_are_all_accounted(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    from cobalake.plans.context import LakeContext

    ctx = LakeContext(spark, data_dir)
    classified = feeds.classified_text_lines(ctx)
    lines = spark.read.parquet(os.path.join(data_dir, "feed_lines.parquet"))
    text_prefixes = [f"{f.company}_{f.feed}_" for f in ctx.feeds.values() if f.kind == "text"]
    expected = lines.where(F.expr(" OR ".join(f"startswith(file_name, '{p}')" for p in text_prefixes))).count()
    assert classified.count() == expected
    assert classified.where(F.col("reason").isNull() & ~F.col("known")).count() == 0
