"""Fields behind variable groups, against plain Python; the layout and all records are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cobalake.operators import decode as D
from cobalake.plans.context import LakeContext

COPYBOOK = """
       01  ORDER-REC.
           02  TRLROR01-ORDER.
               05  ORDER-NO           PIC X(3).
               05  TAG-CNT            PIC 9.
               05  TAGS OCCURS 0 TO 4 TIMES
                       DEPENDING ON TAG-CNT PIC X(2).
               05  PART-CNT           PIC 9.
               05  PARTS OCCURS 1 TO 5 TIMES
                       DEPENDING ON PART-CNT.
                   10  PART-NO            PIC X(2).
                   10  SIZE-CNT           PIC 9.
                   10  SIZES OCCURS 0 TO 3 TIMES
                           DEPENDING ON SIZE-CNT.
                       15  SIZE-VAL           PIC X(3).
                       15  PAIRS OCCURS 2 TIMES PIC X.
                   10  PART-NOTE          PIC X(2).
               05  TOTAL.
                   10  TOTAL-TXT          PIC X(4).
                   10  TOTAL-NUM REDEFINES TOTAL-TXT PIC 9(4).
"""


@pytest.fixture(scope="module")
def layout(spark, data_root):
    books = spark.createDataFrame([(9, "ORDERS", 1, COPYBOOK, dt.datetime(2026, 1, 1))],
                                  "copybook_id bigint, copybook_name string, version int, source_text string, loaded_at timestamp")
    return LakeContext(spark, f"{data_root}/sf0.001", overrides={"copybooks": books}).layouts(9)["OR01"]


def _read(text: str) -> dict:
    """The record that ``text`` spells out, read from front to back; counts beyond the maximum are cut to it."""
    at = 0

    def take(n: int) -> str | None:
        nonlocal at
        part, at = text[at : at + n], at + n
        return part if len(part) == n else None

    count = lambda most: min(int(d), most) if (d := take(1)) and d.isdigit() else 0
    out = {"ORDER_NO": take(3), "tags": [take(2) for _ in range(count(4))], "parts": []}
    out["tags"] = [t for t in out["tags"] if t is not None]
    for _ in range(count(5)):
        part = (take(2), [(take(3), (take(1), take(1))) for _ in range(count(3))], take(2))
        if at <= len(text):
            out["parts"].append(part)
    out["TOTAL_TXT"] = take(4)
    out["rest"] = text[at:] or None
    return out


def test_fields_are_found_behind_variable_groups(spark, layout):
    r = random.Random(6)
    texts = ["ab", "abc1xy0TTTT", "abc?1p10TTTT"]
    for _ in range(300):
        tags = ["".join(r.choices("xyz", k=2)) for _ in range(r.randint(0, 4))]
        parts = []
        for _ in range(r.randint(0, 5)):
            sizes = [f"{r.randint(0, 999):03}{r.choice('ab')}{r.choice('cd')}" for _ in range(r.randint(0, 3))]
            parts.append(f"p{r.randint(0, 9)}{len(sizes)}{''.join(sizes)}n{r.randint(0, 9)}")
        text = f"{r.randint(100, 999)}{len(tags)}{''.join(tags)}{len(parts)}{''.join(parts)}{r.randint(1000, 9999)}" + r.choice(["", "", "more"])
        texts.append(text if r.random() < 0.8 else text[: r.randint(0, len(text))])
    records = spark.createDataFrame([(1, k, t.encode("cp500")) for k, t in enumerate(texts)], "file_id long, rec_num long, payload binary")
    assert layout.moves()
    for row in D.decode_nested(records, layout).collect():
        found = {"ORDER_NO": row["ORDER_NO"], "tags": [x["TAGS"] for x in row["tags"]], "TOTAL_TXT": row["TOTAL_TXT"],
                 "parts": [(p["PART_NO"], [(s["SIZE_VAL"], tuple(x["PAIRS"] for x in s["pairs"])) for s in p["sizes"]], p["PART_NOTE"]) for p in row["parts"]],
                 "rest": bytes.fromhex(row["UnKnown"]).decode("cp500") if row["UnKnown"] else None}
        assert found == _read(texts[row["rec_num"]]), texts[row["rec_num"]]
    # the tables of the feed load agree
    top = {r["rec_num"]: r for r in D.decode_records(records, layout).collect()}
    want = [_read(t) for t in texts]
    assert [top[k]["TOTAL_TXT"] for k in range(len(texts))] == [w["TOTAL_TXT"] for w in want] and "parts" not in top[0].asDict()
    sizes = sorted((r["rec_num"], r["subIndex_1"], r["subIndex_2"], r["PART_NO"], r["SIZE_VAL"]) for r in D.explode_occurs(records, layout, "_2_1", with_ancestors=True).collect())
    assert sizes == [(k, i, j, p[0], s[0]) for k, w in enumerate(want) for i, p in enumerate(w["parts"], 1) for j, s in enumerate(p[1], 1)]
