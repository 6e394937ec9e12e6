"""Straightforward single-process versions of framing, keys and decoding, used only to
check the Spark jobs on small tables."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq


def frame(content: bytes):
    pos, n = 0, 0
    while len(content) - pos >= 4:
        length = int.from_bytes(content[pos:pos + 2], "big", signed=True)
        if length < 4 or length > len(content) - pos:
            return
        n += 1
        yield n, pos, length, content[pos + 4:pos + length]
        pos += length


def rec_type(payload: bytes):
    return payload[9:13].decode("cp500") if len(payload) >= 13 else None


def packed(b: bytes, scale: int):
    h = b.hex().upper()
    if not b or not all(c.isdigit() for c in h[:-1]) or h[-1] not in "BCDF":
        return None
    v = Decimal(int(h[:-1])) * (Decimal(1).scaleb(-scale))
    return -v if h[-1] in "BD" else v


def zoned(b: bytes, scale: int, signed: bool):
    if not b:
        return None
    digits = []
    for i, x in enumerate(b):
        zone, d = x >> 4, x & 15
        last = i == len(b) - 1
        ok_zone = zone == 0xF or (last and signed and zone in (0xC, 0xD))
        if not ok_zone or d > 9:
            return None
        digits.append(str(d))
    v = Decimal(int("".join(digits))) * Decimal(1).scaleb(-scale)
    return -v if signed and (b[-1] >> 4) == 0xD else v


def extract_rows(data_dir: str):
    t = pq.read_table(f"{data_dir}/extract_files.parquet").to_pylist()
    return sorted(t, key=lambda r: r["file_id"])


def distinct_files(rows):
    best = {}
    for r in rows:
        if r["file_name"] not in best or r["file_id"] < best[r["file_name"]]["file_id"]:
            best[r["file_name"]] = r
    return sorted(best.values(), key=lambda r: r["file_id"])
