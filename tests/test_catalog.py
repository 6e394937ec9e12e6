"""Copybook parsing, layout resolution and lint rules on copybooks written in the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cobalake.operators import catalog as C


def _line(code: str, seq: int) -> str:
    # sequence area, indicator column, code to column 72, identification area
    return f"{seq:06d}" + code.ljust(66)[:66] + "TESTCOPY"


SAMPLE = [
    "* ONE ORDER WITH ITS LINES",
    " 01  ORDER-REC.",
    "     02  TRLROH01-ORDER.",
    "         05  ORDER-KEY        PIC 9(9).",
    "         05  REC-ID           PIC X(4).",
    "         05  CUST-KEY         PIC S9(9) COMP.",
    "         05  ORDER-STATUS     PIC X.",
    "             88  IS-OPEN      VALUE 'O'.",
    "         05  TOTAL-PRICE      PIC S9(9)V99 COMP-3.",
    "         05  ORDER-DATE       PIC 9(8).",
    "         05  ORDER-DATE-R REDEFINES ORDER-DATE.",
    "             10  ORDER-YEAR   PIC 9(4).",
    "             10  ORDER-MMDD   PIC 9(4).",
    "         05  LINE-CNT         PIC 9(3) COMP-3.",
    "         05  ORDER-LINES OCCURS 0 TO 30 TIMES",
    "             DEPENDING ON LINE-CNT.",
    "             10  PART-KEY     PIC 9(9) COMP.",
    "             10  QUANTITY     PIC S9(3)V99.",
]


def _corpus(spark, texts: dict[int, list[str]]):
    rows = [
        (cid, f"CO_BOOK{cid}", 1, "\n".join(_line(c, (i + 1) * 100) for i, c in enumerate(lines)), dt.datetime(2024, 1, 1))
        for cid, lines in texts.items()
    ]
    copybooks = spark.createDataFrame(rows, "copybook_id long, copybook_name string, version int, source_text string, loaded_at timestamp")
    registry = spark.createDataFrame(
        [(cid, "CO", f"BOOK{cid}", "sys", "binary", f"CO_BOOK{cid}", 12, True, [], []) for cid in texts],
        "feed_id long, company string, feed string, system string, kind string, copybook_name string, mrid_length int, "
        "separate_non_unique boolean, record_types array<struct<rec_type:string,is_master:boolean,separation_rec_count:bigint>>, "
        "mrid_fields array<struct<field:string,length:int,conversion:string,value:string>>",
    )
    stmts = C.copybook_statements(copybooks)
    fields = C.field_catalog(stmts, copybooks, registry)
    return copybooks, registry, stmts, fields


def test_statements(spark):
    _, _, stmts, _ = _corpus(spark, {1: SAMPLE})
    texts = [r.text for r in stmts.where("copybook_id = 1").orderBy("stmt_no").collect()]
    assert texts[0] == "01 ORDER-REC"
    assert "05 ORDER-LINES OCCURS 0 TO 30 TIMES DEPENDING ON LINE-CNT" in texts
    assert not any(t.startswith("88") for t in texts)
    assert len(texts) == 15


def test_sample_layout(spark):
    _, _, _, fields = _corpus(spark, {1: SAMPLE})
    lay = {r.name: r for r in C.resolve_layouts(fields).collect()}
    desc = {r.name: r for r in fields.collect()}
    want = {
        "ORDER-KEY": (0, 9, "text", 0), "REC-ID": (9, 4, "text", 0), "CUST-KEY": (13, 4, "sbinary", 0),
        "ORDER-STATUS": (17, 1, "text", 0), "TOTAL-PRICE": (18, 6, "scomp3", 0), "ORDER-DATE": (24, 8, "text", 0),
        "LINE-CNT": (32, 2, "ucomp3", 0), "PART-KEY": (34, 4, "ubinary", 1), "QUANTITY": (38, 5, "numeric", 1),
    }
    for name, (offset, nbytes, tag, depth) in want.items():
        assert (lay[name].offset, lay[name].bytes, desc[name].tag, lay[name].depth) == (offset, nbytes, tag, depth), name
    assert lay["ORDER-YEAR"].redefined and lay["ORDER-MMDD"].offset == 28
    assert desc["ORDER-LINES"].occurs == 30 and desc["ORDER-LINES"].depending_on == "LINE-CNT"
    assert desc["QUANTITY"].signed and desc["QUANTITY"].scale == 2
    counted = C.field_count_rollup(C.layout_fields(fields), _corpus(spark, {1: SAMPLE})[0])
    assert {(r.rec_type, r.fields) for r in counted.collect() if r.rec_type} == {("OH01", 9)}


def test_picture_repeats_are_all_counted(spark):
    lines = [" 01  R.", "     02  TRLRAA01-X.", "         05  A PIC X(2)X(3).", "         05  B PIC 9(3)99.",
             "         05  C PIC S9(5)V9(2) COMP-3."]
    _, _, _, fields = _corpus(spark, {1: lines})
    got = {r.name: (r.bytes, r.digits, r.scale) for r in fields.collect() if r.name in "ABC"}
    assert got == {"A": (5, None, None), "B": (5, 5, 0), "C": (4, 7, 2)}


BROKEN = {
    "two_pictures": "         05  F PIC X(2) PIC X(3).",
    "occurs_without_times": "         05  G OCCURS 3.",
    "depending_without_occurs": "         05  H PIC 9(2) DEPENDING ON X.",
    "usage_on_group": "         05  K COMP-3.",
    "scale_on_alphanumeric": "         05  L PIC X(3)V99.",
}


@pytest.mark.parametrize("rule", sorted(BROKEN))
def test_each_rule_is_reported(spark, rule):
    lines = SAMPLE[:5] + [BROKEN[rule]] + SAMPLE[5:]
    copybooks, registry, stmts, fields = _corpus(spark, {1: lines, 2: SAMPLE})
    findings = C.lint_layouts(stmts, fields, C.layout_fields(fields), copybooks, registry)
    rules = {(r.copybook_id, r.rule) for r in findings.where(F.col("severity") == "error").collect()}
    assert (1, rule) in rules
    assert not any(cid == 2 for cid, _ in rules)


def test_duplicate_name_and_record_name(spark):
    lines = SAMPLE + ["         05  REC-ID           PIC X(4).", " 01  OTHER.", "     02  NOT-A-RECORD.", "         05  Z PIC X."]
    copybooks, registry, stmts, fields = _corpus(spark, {1: lines})
    findings = C.lint_layouts(stmts, fields, C.layout_fields(fields), copybooks, registry)
    rules = {r.rule for r in findings.collect()}
    assert {"duplicate_name", "record_name_not_trlr"} <= rules
