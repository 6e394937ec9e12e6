"""The load audit on a worked series built in the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cobalake.operators import audit as A

PREFIX = "lake/sys/co00/processed/"

# suffix, size, expected (total, base, size_diff, partial, duplicate, class)
SERIES = [
    ("20240101-010000", 1000, (1000, 0, "100.00", False, False, "EOD")),
    ("20240102-010000-1", 600, (1000, 1000, "0.00", False, False, "EOD")),
    ("20240102-010000-2", 400, (1000, 1000, "0.00", False, False, "EOD")),
    ("20240102-020000", 990, (990, 1000, "-1.01", False, True, "Duplicate")),
    ("20240103-010000", 800, (800, 990, "-23.75", True, False, "Partial")),
    ("20240103-020000", 850, (850, 990, "-16.47", True, False, "Partial")),
    ("20240103-030000", 900, (900, 990, "-10.00", False, False, "EOD")),
    ("20240104-010000", 0, (0, 900, "0.00", False, False, "EOD")),
    ("20240105-010000", 10, (10, 0, "100.00", False, False, "EOD")),
]


def _landed(spark, extra=()):
    t = dt.datetime(2024, 2, 1)
    rows = [(f"{PREFIX}CO_FEED_01_{s}.tab", size, t) for s, size, _ in SERIES]
    # a second series whose type holds '_' and a folder and names the audit must skip
    rows += [
        (f"{PREFIX}CO_FEED_01_1_20240101-010000.tab", 50, t),
        (f"{PREFIX}CO_FEED_01_1_20240102-010000.tab", 40, t),
        (f"{PREFIX}rejected/CO_FEED_01_20240106-010000.tab", 5, t),
        (f"{PREFIX}CO_FEED_01_20240106-010000.tab.tmp", 5, t),
        (f"{PREFIX}CO_FEED_01_20240106-010000.TAB", 5, t),
        (f"{PREFIX}_SUCCESS", 0, t),
        ("lake/other/processed/CO_FEED_01_20240106-010000.tab", 5, t),
    ]
    rows += list(extra)
    # shuffled listing order: verdicts must not depend on it
    rows = rows[::-1]
    landed = spark.createDataFrame(rows, "path string, size_bytes long, modified_at timestamp")
    roots = spark.createDataFrame(
        [(1, PREFIX, "CO", "FEED", "1/4/2024", ["01_1"])],
        "root_id long, prefix string, company string, feed string, cutoff string, reprocess_types array<string>",
    )
    return landed, roots


def test_worked_series(spark):
    landed, roots = _landed(spark)
    audited = {r.file_name: r for r in A.audit(landed, roots).collect()}
    assert len(audited) == len(SERIES) + 2
    for suffix, size, (total, base, diff, partial, dup, cls) in SERIES:
        r = audited[f"CO_FEED_01_{suffix}.tab"]
        assert (r.total_size, r.base_size, r.size_diff_pct, r.partial, r.duplicate, r.load_class) == (
            total, base, Decimal(diff), partial, dup, cls), suffix
        assert r.trailer_id == "01"
    chunk = audited["CO_FEED_01_20240102-010000-2.tab"]
    assert (chunk.chunk_flag, chunk.chunk_index, chunk.load_key) == ("Y", 2, "CO_FEED_01_20240102-010000")
    under = audited["CO_FEED_01_1_20240102-010000.tab"]
    assert (under.trailer_id, under.size_diff_pct, under.partial) == ("01_1", Decimal("-25.00"), True)
    # cutoff 1/4/2024: strictly before
    assert audited["CO_FEED_01_20240103-030000.tab"].include_flag is True
    assert audited["CO_FEED_01_20240104-010000.tab"].include_flag is False


def test_reports(spark):
    landed, roots = _landed(spark)
    audited = A.audit(landed, roots)
    totals = {(r.level, r.trailer_id): r for r in A.load_control_totals(audited).collect()}
    s = totals[("series", "01")]
    assert (s.input_files, s.eod_files, s.duplicate_files, s.partial_files) == (9, 6, 1, 2)
    allrow = totals[("all", None)]
    assert allrow.input_files == allrow.eod_files + allrow.duplicate_files + allrow.partial_files == 11
    eod = {r.trailer_id: r.eod_files for r in A.group_eod_files(audited).collect()}
    assert eod["01"][1] == ["CO_FEED_01_20240102-010000-1.tab", "CO_FEED_01_20240102-010000-2.tab"]
    assert eod["01"][0] == ["CO_FEED_01_20240101-010000.tab"]
    assert len(eod["01"]) == 5
    rep = {r.reprocess_file for r in A.select_reprocess_files(audited, roots).collect()}
    assert rep == {"CO_FEED_01_1_20240101-010000.bin"}


def test_late_listing_is_placed_by_run_date(spark):
    # a load listed days late but run between two others changes the verdicts after it
    late = (f"{PREFIX}CO_FEED_01_20240102-015000.tab", 100, dt.datetime(2024, 3, 1))
    landed, roots = _landed(spark, [late])
    audited = {r.file_name: r for r in A.audit(landed, roots).collect()}
    assert audited["CO_FEED_01_20240102-015000.tab"].partial is True
    assert audited["CO_FEED_01_20240102-020000.tab"].duplicate is True
