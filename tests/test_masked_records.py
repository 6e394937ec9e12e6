"""Masking that keeps the width and type of fields."""

from __future__ import annotations

import os
from cobalake.plans import extracts

from . import brute


def test_masked_records_still_decode(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    was = {(f["file_id"], n): p for f in brute.distinct_files(brute.extract_rows(data_dir)) if f["file_name"].startswith("HRL_POLMAST_")
           for n, _, _, p in brute.frame(f["content"]) if brute.rec_type(p) == "PM01"}
    rows = {(r.file_id, r.rec_num): r for r in extracts.publish_masked_records(spark, data_dir, "s").collect()}
    assert set(rows) == set(was)
    numbers = {}
    for key, row in rows.items():
        old, new = was[key], bytes(row.payload)
        assert len(old) == len(new) and old[9:39] == new[9:39] and old[69:] == new[69:]
        assert new[:9].decode("cp500") == row.POLICY_NO and row.ANNUAL_PREM == brute.packed(old[34:39], 2)
        assert not set(row.INSURED_NAME) & set("ABCabc0123456789")
        numbers.setdefault(old[:9], set()).add(new[:9])
    assert all(len(n) == 1 for n in numbers.values()) and len(set.union(*numbers.values())) == len(numbers)
    assert sum(n != {old} for old, n in numbers.items()) > 0.9 * len(numbers)
