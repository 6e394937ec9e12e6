"""Extracts and folders read from disk; all bytes are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from cobalake.sources import files as S
from cobalake.sources.rdw import read_rdw_records


@pytest.fixture(scope="module")
def contents() -> dict[str, bytes]:
    """Extracts with records of all lengths, payloads that look like descriptors, and broken ends."""
    r = random.Random(2)
    record = lambda payload: (len(payload) + 4).to_bytes(2, "big") + b"\0\0" + payload
    body = b"".join(record(r.choice([b"\0\5\0\0", b"", r.randbytes(r.randint(1, 300)), r.randbytes(32_000)])) for _ in range(400))
    return {"whole": body, "empty": b"", "tail": body + b"\0\7", "junk": body + b"\0\0\0\0" + body, "cut": body[:-1] + b"", "one": record(b"x")}


@pytest.mark.parametrize("range_bytes", [1, 1000, 64 << 20])
def test_ranges_give_the_records_of_the_table_reader(spark, contents, scratch, range_bytes, monkeypatch):
    monkeypatch.setattr(S, "BATCH_RECORDS", 7)
    for name, data in contents.items():
        with open(f"{scratch}/{name}", "wb") as sink:
            sink.write(data)
    table = spark.createDataFrame([(k, name, data) for k, (name, data) in enumerate(contents.items())], "file_id long, file_name string, content binary")
    columns = ["rec_num", "start_byte", "rec_len", "payload"]
    want = sorted((r["file_name"], *(r[c] for c in columns)) for r in read_rdw_records(table).collect())
    paths = spark.createDataFrame([(f"{scratch}/{name}",) for name in contents], "path string")
    found = sorted((os.path.basename(r["path"]), *(r[c] for c in columns)) for r in S.read_extract_files(paths, range_bytes).collect())
    assert found == want and len({r[0] for r in found}) == 5


def test_small_buffers_lose_no_record(contents):
    data = contents["cut"]
    read = lambda at, size: data[at : at + size]
    assert [(at, bytes(r)) for at, r in S.walk_records(read, 0, len(data), 5)] == [(at, bytes(r)) for at, r in S.walk_records(read, 0, len(data))]


def test_written_extracts_read_back(spark, scratch):
    rows = [(name, k, f"{name}{k}".encode()) for name in ("b.bin", "a.bin") for k in range(50)]
    records = spark.createDataFrame(rows, "file_name string, rec_num long, payload binary").repartition(5)
    written = S.write_extract_files(records, f"{scratch}/out", ["rec_num"])
    assert {r["path"]: r["bytes"] for r in written.collect()} == {f"{scratch}/out/{n}": os.path.getsize(f"{scratch}/out/{n}") for n in os.listdir(f"{scratch}/out")}
    found = S.read_extract_files(written, 100).collect()
    assert sorted((os.path.basename(r["path"]), r["rec_num"] - 1, bytes(r["payload"])) for r in found) == sorted(rows)


def test_a_deep_tree_is_listed_with_its_sizes(spark, scratch, monkeypatch):
    monkeypatch.setattr(S, "LISTED_FOLDERS", 2)
    want: dict[str, list[int]] = {}
    root = f"{scratch}/top"
    for path, size in {"a/b/c/d/e/f": 5, "a/b/_SUCCESS": 0, "a/.hidden": 3, "a b/ü#1%20": 7, "z": 0, "many/1/x": 1, "many/2/x": 1, "many/3/x": 1}.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "wb") as sink:
            sink.write(b"x" * size)
        parts = f"top/{path}".split("/")[:-1]
        for n in range(1, len(parts) + 1):
            sums = want.setdefault("/".join(parts[:n]), [0, 0, 0])
            sums[:] = [sums[0] + 1, sums[1] + (size == 0), sums[2] + size]
    os.makedirs(f"{root}/empty/folder")
    want |= {"top/empty": [0, 0, 0], "top/empty/folder": [0, 0, 0]}
    usage = S.folder_usage(S.list_store(spark, f"{root}/"), f"{root}/")
    assert {r["folder"]: [r["files"], r["empty_files"], r["bytes"]] for r in usage.collect()} == want


def test_a_file_is_put_in_order_by_several_tasks(spark, scratch, monkeypatch):
    pieces, stored = [], S._stored

    def spy(df, name):
        out = stored(df, name)
        pieces.extend(out.collect() if name == "written-pieces" else [])
        return out

    monkeypatch.setattr(S, "_stored", spy)
    records = spark.range(0, 4000, 1, 3).selectExpr("'one.bin' AS file_name", "(id * 7) % 4000 AS at", "cast(lpad((id * 7) % 4000, 4, '0') AS binary) AS payload")
    row = S.write_extract_files(records, f"{scratch}/out", ["at"]).first()
    with open(row["path"], "rb") as source:
        assert source.read() == b"".join(b"\0\x08\0\0%04d" % k for k in range(4000))
    assert row["bytes"] == 32_000 and len(pieces) > 1 and max(p["bytes"] for p in pieces) < 16_000
