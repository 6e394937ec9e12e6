"""Policy histories, nested policies, masked twins and end-of-day history against plain Python."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cobalake.operators import catalog
from cobalake.plans import extracts, loads, reports
from cobalake.sources.cycles import read_cycles, write_cycles

from . import brute


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _text(payload: bytes, first: int, last: int) -> str:
    return payload[first : last + 1].decode("cp500")


def _policies(data_dir: str) -> dict[str, dict[str, dict]]:
    """By cycle and policy number, the first master with that number and its trailers."""
    cycles: dict[str, dict[str, dict]] = defaultdict(dict)
    for f in sorted(brute.distinct_files(brute.extract_rows(data_dir)), key=lambda r: r["file_name"]):
        if not f["file_name"].startswith("HRL_POLMAST_"):
            continue
        held = cycles[f["file_name"].split("_")[2][:8]]
        current = None
        for _, _, _, p in brute.frame(f["content"]):
            kind = brute.rec_type(p)
            if kind == "PM01":
                current = {"master": p, "PB01": [], "PN01": []}
                held.setdefault(_text(p, 0, 8), current)
            elif current and kind in current:
                current[kind].append(p)
    return cycles


def test_policy_versions_cover_each_cycle(spark, data_dir):
    cycles = _policies(data_dir)
    order = sorted(cycles)
    want = set()
    for number in {n for held in cycles.values() for n in held}:
        open_version = None
        for c in [*order, None]:
            p = cycles[c][number]["master"] if c and number in cycles[c] else None
            if open_version and (p is None or p[13:77] != open_version[2]):
                want.add((number, *open_version[:2], open_version[1] == order[-1]))
                open_version = None
            if p is not None:
                open_version = (open_version[0] if open_version else c, c, p[13:77])
    got = [(r.POLICY_NO, r.valid_from, r.valid_to, r.is_current) for r in reports.policy_versions(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_assembled_policies_hold_all_their_parts(spark, data_dir):
    cycles = _policies(data_dir)
    latest = cycles[max(cycles)]
    got = {r.POLICY_NO: r for r in reports.assemble_policies(spark, data_dir).collect()}
    assert set(got) == set(latest)
    for number, parts in latest.items():
        row = got[number]
        assert [(b.BENE_NAME, b.SHARE_PCT) for b in row.beneficiaries] == [(_text(p, 13, 42), brute.zoned(p[45:50], 2, False)) for p in parts["PB01"]]
        assert len(row.notes) == len(parts["PN01"])
        for text, p in zip(row.notes, parts["PN01"], strict=True):
            assert text is None or text in p.decode("cp500")
        count = brute.packed(parts["master"][75:77], 0)
        assert len(row.riders) <= (count or 0)


def test_masked_twins_join_like_their_policies(spark, data_dir):
    want = {}
    for f in brute.distinct_files(brute.extract_rows(data_dir)):
        feed = f["file_name"].split("_")[1].lower()
        for n, _, _, p in brute.frame(f["content"]):
            kind = brute.rec_type(p)
            if (feed, kind) in {("polmast", "PM01"), ("polmast", "PB01"), ("clmhist", "CM01")}:
                keys = [_text(p, 0, 8), _text(p, 13, 21) if kind == "CM01" else _text(p, 0, 8)]
                name = {"PM01": (39, 68), "PB01": (13, 42)}.get(kind)
                want[f["file_id"], n] = (f"{feed}_{kind.lower()}", *[hashlib.sha256(f"s{k}".encode()).hexdigest() for k in keys],
                                         len(_text(p, *name)) if name else None)
    got = {(r.file_id, r.rec_num): (r.table_name, r.record_key, r.policy_key, None if r.person_name is None else len(r.person_name))
           for r in extracts.publish_masked_twins(spark, data_dir, salt="s").collect()}
    assert got == want


def test_end_of_day_history_counts_the_lines_of_accepted_files(spark, data_dir):
    accepted = {r.path: r for r in loads._audited(spark, data_dir).where("load_class = 'EOD'").collect()}
    want = Counter()
    lines = pq.read_table(f"{data_dir}/load_lines.parquet").to_pylist()
    headers = {r["path"]: r["line"].split("\t") for r in lines if r["line_no"] == 1}
    for r in lines:
        if r["line_no"] != 1 and r["path"] in accepted:
            a = accepted[r["path"]]
            cycle = r["line"].split("\t")[headers[r["path"]].index("CycleDate")]
            want[f"eod_{a.feed}_{a.trailer_id}".lower(), None if cycle == "\\N" else cycle] += 1
    assert {(r.table_name, r.cycle_date): r.rows for r in loads.eod_history_by_table(spark, data_dir).collect()} == dict(want)


def test_a_cycle_is_replaced_also_by_nothing(spark, scratch):
    rows = spark.createDataFrame([(1, "20260101"), (2, "20260102")], "id int, cycle string")
    write_cycles(rows, scratch, "cycle")
    write_cycles(rows.where("id = 1").limit(0), scratch, "cycle", ["20260101"])
    assert [tuple(r) for r in read_cycles(spark, scratch, rows.schema).collect()] == [(2, "20260102")]
    assert read_cycles(spark, f"{scratch}/none", rows.schema).count() == 0


def test_text_layout_findings(spark):
    # a made-up copybook that breaks every rule
    lines = ["01 REC.", "02 TRLRAA-ONE.", "05 A PIC S9(5) COMP-3.", "05 B PIC X(4).", "05 C REDEFINES B.", "10 D PIC 9(4) COMP.", "10 E PIC X OCCURS 4 TIMES.",
             "05 F PIC X OCCURS 3 TIMES.", "88 G VALUE 'PIC'.", "88 H PIC X VALUE 'Y'.", "02 TRLRAA-TWO.", "05 I PIC 9(3) COMP OCCURS 2 TIMES."]
    books = spark.createDataFrame([(1, "\n".join(" " * 7 + line for line in lines))], "copybook_id long, source_text string")
    got = sorted((r.rule, r.item_name) for r in catalog.check_text_layouts(books).collect())
    assert got == [("condition picture", "H"), ("not display", "A"), ("not display", "I"), ("occurs", "F"), ("occurs", "I"), ("repeated type", "AA")]


def test_premium_movement_explains_every_plan(spark, data_dir):
    cycles = _policies(data_dir)
    order = sorted(cycles)
    want: dict[tuple, list] = defaultdict(lambda: [0] * 5)
    held = {c: {n: (_text(p["master"], 13, 18), brute.packed(p["master"][34:39], 2) or 0) for n, p in cycles[c].items()} for c in order}
    for before, now in zip(order, order[1:], strict=False):
        for n in held[before].keys() | held[now].keys():
            old, new = held[before].get(n), held[now].get(n)
            if old:
                want[now, old[0]][0] += old[1]
            if new:
                want[now, new[0]][4] += new[1]
            if old and new and old[0] == new[0]:
                want[now, new[0]][3] += new[1] - old[1]
            else:
                for k, side in ((2, old), (1, new)):
                    if side:
                        want[now, side[0]][k] += side[1]
    found = {(r["cycle_date"], r["PLAN_CODE"]): [r[c] for c in reports.MOVEMENTS] for r in reports.premium_movement(spark, data_dir).collect()}
    assert found == want and all(o + a - r + c == e for o, a, r, c, e in found.values())


def test_every_cycle_is_restored_from_base_and_changes(spark, data_dir):
    cycles = _policies(data_dir)
    rows = reports.restore_policy_cycles(spark, data_dir).collect()
    found = {(r["cycle_date"], r["POLICY_NO"]): (r["POL_STATUS"], [b["BENE_NAME"] for b in r["beneficiaries"]], len(r["notes"])) for r in rows}
    layout = {(c, n): ([_text(t, 13, 42) for t in p["PB01"]], len(p["PN01"])) for c, held in cycles.items() for n, p in held.items()}
    assert len(found) == len(rows) and {k: v[1:] for k, v in found.items()} == layout
    latest = [r.asDict(recursive=True) for r in rows if r["cycle_date"] == max(cycles)]
    key = lambda r: r["POLICY_NO"]
    assert sorted(({k: v for k, v in r.items() if k != "cycle_date"} for r in latest), key=key) == sorted((r.asDict(recursive=True) for r in reports.assemble_policies(spark, data_dir).collect()), key=key)
