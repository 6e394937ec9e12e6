"""Framing of binary extracts.

Variable-length extracts are a chain of records, each a four-byte record descriptor word
(RDW: a big-endian signed 16-bit length that counts the RDW itself, then two ignored bytes)
followed by its payload. Each boundary depends on the previous one, so a file is walked by
one task. Files are dealt over tasks first: a scan may put thousands of them in one, since a row
group of Parquet is not split, and all later steps would run on the partitions it leaves. The walk
itself runs in a ``mapInArrow`` worker that emits bounded Arrow batches.

Framing stops, emitting nothing more, where fewer than four bytes remain, the length is
below 4, or it exceeds the bytes left. ``framing_report`` says where and why.

``walk_extracts`` also numbers the records under their masters. A record belongs to the nearest
master before it, so the walk, which sees a file in order anyway, only has to remember the
current master and one counter for each record type.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

RECORD_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("rec_num", LongType()),
        StructField("start_byte", LongType()),
        StructField("rec_len", IntegerType()),
        StructField("payload", BinaryType()),
    ]
)

_ARROW_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("rec_num", pa.int64()),
        ("start_byte", pa.int64()),
        ("rec_len", pa.int32()),
        ("payload", pa.binary()),
    ]
)

# Records per emitted Arrow batch: keeps worker memory bounded for very large files.
_BATCH_RECORDS = 32768


def _walk_rdw(content: bytes) -> Iterator[tuple[int, int]]:
    """Yield (start, length) of each framed record."""
    size = len(content)
    pos = 0
    while size - pos >= 4:
        length = int.from_bytes(content[pos:pos + 2], "big", signed=True)
        if length < 4 or length > size - pos:
            return
        yield pos, length
        pos += length


def _walk_fixed(content: bytes, record_length: int) -> Iterator[tuple[int, int]]:
    size = len(content)
    pos = 0
    while size - pos >= record_length:
        yield pos, record_length
        pos += record_length


def _frame_batches(batches: Iterator[pa.RecordBatch], fixed_length: int | None) -> Iterator[pa.RecordBatch]:
    cols: dict[str, list] = {k: [] for k in _ARROW_SCHEMA.names}

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays(
            [pa.array(cols[k], type=_ARROW_SCHEMA.field(k).type) for k in _ARROW_SCHEMA.names],
            schema=_ARROW_SCHEMA,
        )
        for v in cols.values():
            v.clear()
        return out

    for batch in batches:
        ids = batch.column("file_id").to_pylist()
        names = batch.column("file_name").to_pylist()
        contents = batch.column("content")
        for i, file_id in enumerate(ids):
            content = contents[i].as_py()
            if content is None:
                continue
            view = memoryview(content)
            header = 0 if fixed_length else 4
            walker = _walk_fixed(content, fixed_length) if fixed_length else _walk_rdw(content)
            for rec_num, (start, length) in enumerate(walker, start=1):
                cols["file_id"].append(file_id)
                cols["file_name"].append(names[i])
                cols["rec_num"].append(rec_num)
                cols["start_byte"].append(start)
                cols["rec_len"].append(length)
                cols["payload"].append(bytes(view[start + header:start + length]))
                if len(cols["rec_num"]) >= _BATCH_RECORDS:
                    yield flush()
    if cols["rec_num"]:
        yield flush()


def _dealt(files: DataFrame) -> DataFrame:
    return files.select("file_id", "file_name", "content").repartitionByRange("file_id")


def read_rdw_records(extract_files: DataFrame) -> DataFrame:
    """Frame every row of ``extract_files`` (file_id, file_name, content) into RDW records.

    Output: file_id, file_name, rec_num (1-based), start_byte (offset of the RDW), rec_len
    (the RDW length, descriptor included), payload (the record without its RDW).
    """
    return _dealt(extract_files).mapInArrow(lambda it: _frame_batches(it, None), RECORD_SCHEMA)


def read_fixed_records(files: DataFrame, record_length: int) -> DataFrame:
    """Frame byte strings without descriptor words into records of one layout length.

    ``files`` has file_id, file_name, content. A tail shorter than ``record_length`` is not a
    record. Output has the same columns as ``read_rdw_records``; rec_len is the layout length.
    """
    if record_length <= 0:
        raise ValueError("record_length must be positive")
    return _dealt(files).mapInArrow(lambda it: _frame_batches(it, record_length), RECORD_SCHEMA)


WALK_SCHEMA = StructType([*RECORD_SCHEMA.fields, StructField("MRRecNum", LongType()), StructField("SeqNum", LongType()),
                          StructField("master_head", BinaryType()), StructField("stop", StringType())])


def _stop_reason(left: bytes) -> str:
    """Why no record follows, from the bytes behind the last one."""
    if not left:
        return "complete"
    if len(left) < 4:
        return "short_tail"
    return "bad_length" if int.from_bytes(left[:2], "big", signed=True) < 4 else "truncated"


def walk_extracts(extract_files: DataFrame, masters: dict[str, set[bytes]] | None = None, head_bytes: int = 0, payloads: bool = True) -> DataFrame:
    """Records as in ``read_rdw_records``, numbered under their masters, and one row for each file's end.

    ``masters`` maps the start of a file name to the record types (bytes 9-12 as they are) that are
    masters in such files. ``MRRecNum`` is the number of the nearest master at or before the record,
    ``SeqNum`` its place among the records of that master and its type, ``master_head``
    the master's first ``head_bytes`` bytes; all are null before the first master. The end row of a file has
    ``stop``: 'complete' or the reason of ``framing_report``, the number of records in ``SeqNum``, the
    offset in ``start_byte`` and the file's size in ``rec_len``; all other rows have a null ``stop``.
    """
    masters = masters or {}
    names = WALK_SCHEMA.names
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.string()]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names)
            rows.clear()
            return out

        for batch in batches:
            for file_id, name, value in zip(*(batch.column(k) for k in range(3)), strict=True):
                file_id, name, content = file_id.as_py(), name.as_py(), value.as_py()
                if content is None:
                    continue
                own = next((found for start, found in masters.items() if name.startswith(start)), frozenset())
                number, end, master, head, counts = 0, 0, None, None, {}
                for number, (at, length) in enumerate(_walk_rdw(content), start=1):
                    end = at + length
                    kind = content[at + 13:min(end, at + 17)]
                    if kind in own:
                        master, head, counts = number, content[at + 4:min(end, at + 4 + head_bytes)], {}
                    place = None
                    if master is not None:
                        kind = kind if length >= 17 else b""  # short payloads have no type and count on together
                        place = counts[kind] = counts.get(kind, 0) + 1
                    rows.append((file_id, name, number, at, length, content[at + 4:end] if payloads else None, master, place, head, None))
                    if len(rows) >= _BATCH_RECORDS:
                        yield flush()
                rows.append((file_id, name, None, end, len(content), None, None, number, None, _stop_reason(content[end:end + 4])))
        if rows:
            yield flush()

    return _dealt(extract_files).mapInArrow(walk, WALK_SCHEMA)


def framing_report(walked: DataFrame) -> DataFrame:
    """From ``walk_extracts``, one row per file: its size, records framed, where framing stopped, and why if early.

    ``stop_reason`` is null when framing consumed every byte, else 'short_tail' (fewer than
    four bytes left), 'bad_length' (descriptor length below 4) or 'truncated' (length beyond
    the end of the file).
    """
    return walked.where(F.col("stop").isNotNull()).select(
        "file_id", "file_name", F.col("rec_len").cast("long").alias("file_bytes"), F.col("SeqNum").alias("records"), F.col("start_byte").alias("stop_offset"),
        (F.col("stop") == "complete").alias("complete"), F.when(F.col("stop") != "complete", F.col("stop")).alias("stop_reason"))
