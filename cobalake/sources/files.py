"""Extract files and folders read straight from the store, by the tasks that need them.

A table holds a file as one value, which ends at two gigabytes. Here extracts stay files. Record
boundaries depend on one another, so one task per file first walks the lengths and notes where ranges of
about ``range_bytes`` begin, always at a record. All ranges are then read at once. Folders are listed
level by level, each one by a task of its own, so that large trees do not wait for the driver.

Paths may be plain or URIs of any store that ``pyarrow.fs`` knows; all executors must reach them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_root

RANGE_BYTES = 64 << 20
#: Bytes that a task reads and records that it hands on at a time.
BUFFER_BYTES = 8 << 20
BATCH_RECORDS = 32_768
#: Records that one task puts in order when extracts are written.
PIECE_BYTES = 64 << 20
LISTED_FOLDERS = 64


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = f"{output_root(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ----------------------------------------------------------------------------- large extracts

def walk_records(read: Callable[[int, int], bytes], start: int, end: int, buffer_bytes: int = BUFFER_BYTES) -> Iterator[tuple[int, memoryview]]:
    """Offset and bytes, descriptor included, of each record from ``start`` on; a record may lie
    across buffers. Ends where ``rdw.read_rdw_records`` would. ``read`` gives bytes from an offset on."""
    at, held, first = start, memoryview(b""), start
    while end - at >= 4:
        if first + len(held) - at < 4:
            held, first = memoryview(read(at, min(max(4, buffer_bytes), end - at))), at
        length = int.from_bytes(held[at - first:at - first + 2], "big", signed=True)
        if length < 4 or length > end - at:
            return
        if first + len(held) - at < length:
            held, first = memoryview(read(at, min(max(length, buffer_bytes), end - at))), at
        yield at, held[at - first:at - first + length]
        at += length


def _reader(source: pa.NativeFile) -> Callable[[int, int], bytes]:
    def read(at: int, size: int) -> bytes:
        source.seek(at)
        return source.read(size)

    return read


def index_ranges(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``path, start, end, first_record`` for each range of the extracts in ``files`` (``path``): one
    task per file walks its records and starts a range where the one before has ``range_bytes``."""
    if range_bytes <= 0:
        raise ValueError("range_bytes must be positive")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, place = file_system(path)
            bounds, end, number = [], 0, 0
            with system.open_input_file(place) as source:
                for number, (at, record) in enumerate(walk_records(_reader(source), 0, source.size()), start=1):
                    if not bounds or at - bounds[-1][0] >= range_bytes:
                        bounds.append((at, number))
                    end = at + len(record)
            starts = [b[0] for b in bounds]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(bounds), pa.string()), pa.array(starts, pa.int64()), pa.array([*starts[1:], end][:len(bounds)], pa.int64()),
                 pa.array([b[1] for b in bounds], pa.int64())], ["path", "start", "end", "first_record"])

    each = files.select("path").repartition(max(1, files.count()), "path")
    return each.mapInArrow(index, "path string, start long, end long, first_record long")


def read_ranges(ranges: DataFrame) -> DataFrame:
    """``path, rec_num, start_byte, rec_len, payload`` of all records in the given ranges."""
    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(path: str, first: int, records: list[tuple[int, bytes]]) -> pa.RecordBatch:
            n = len(records)
            return pa.RecordBatch.from_arrays(
                [pa.array([path] * n, pa.string()), pa.array(range(first, first + n), pa.int64()), pa.array([at for at, _ in records], pa.int64()),
                 pa.array([len(r) + 4 for _, r in records], pa.int32()), pa.array([r for _, r in records], pa.binary())],
                ["path", "rec_num", "start_byte", "rec_len", "payload"])

        for part in (row for batch in batches for row in batch.to_pylist()):
            system, place = file_system(part["path"])
            records, number, size = [], part["first_record"], 0
            with system.open_input_file(place) as source:
                for at, record in walk_records(_reader(source), part["start"], part["end"]):
                    records.append((at, bytes(record[4:])))
                    size += len(record)
                    if len(records) == BATCH_RECORDS or size > BUFFER_BYTES:
                        yield batch_of(part["path"], number, records)
                        records, number, size = [], number + len(records), 0
            yield batch_of(part["path"], number, records)

    return ranges.mapInArrow(frame, "path string, rec_num long, start_byte long, rec_len int, payload binary")


def read_extract_files(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the extracts in ``files`` (``path``), whatever their size. The rows are the same
    for every ``range_bytes``; the index of the ranges is stored, so that no file is walked again."""
    ranges = _stored(index_ranges(files, range_bytes), "extract-ranges")
    return read_ranges(ranges.repartition(max(1, ranges.count()), "path", "start"))


def write_extract_files(records: DataFrame, folder: str, order: list[str]) -> DataFrame:
    """Write ``records`` (``file_name``, ``payload``) as extracts with record descriptors, one file for
    each name, in the order of the columns ``order``. Returns ``path`` and ``bytes`` of each file.

    Records are put in order in pieces of about ``PIECE_BYTES``, however large a file gets; one task per file
    then copies its pieces together. Files get their names when they are complete, so a task that is run
    again does no harm. ``folder`` must be new or hold no such names.
    """
    pieces = f"{output_root(records.sparkSession, 'extract-pieces')}/pieces"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(pieces)
        system.create_dir(root, recursive=True)
        place = TaskContext.get().partitionId()
        name, sink, part, size = None, None, "", 0

        def finished() -> pa.RecordBatch:
            sink.close()
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([place]), pa.array([part]), pa.array([size], pa.int64())], ["file_name", "place", "part", "bytes"])

        for batch in batches:
            for own, payload in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own != name:
                    if sink:
                        yield finished()
                    name, part, size = own, uuid.uuid4().hex, 0
                    sink = system.open_output_stream(f"{root}/{part}")
                sink.write((len(payload) + 4).to_bytes(2, "big") + b"\0\0" + payload)
                size += len(payload) + 4
        if sink:
            yield finished()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (system, root), (source_system, source_root) = file_system(folder), file_system(pieces)
        system.create_dir(root, recursive=True)
        for file in (row for batch in batches for row in batch.to_pylist()):
            part = f"{root}/.{uuid.uuid4().hex}"
            with system.open_output_stream(part) as sink:
                for piece in file["parts"]:
                    with source_system.open_input_stream(f"{source_root}/{piece['part']}") as source:
                        while block := source.read(BUFFER_BYTES):
                            sink.write(block)
            system.move(part, f"{root}/{file['file_name']}")
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{file['file_name']}"]), pa.array([file["bytes"]], pa.int64())], ["path", "bytes"])

    total = records.agg(F.sum(F.octet_length("payload") + F.lit(4).cast("long"))).first()[0] or 0
    count = max(-(-total // PIECE_BYTES), int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = records.repartitionByRange(count, "file_name", *order).sortWithinPartitions("file_name", *order)
    written = _stored(ordered.select("file_name", "payload").mapInArrow(write, "file_name string, place long, part string, bytes long"), "written-pieces")
    files = written.groupBy("file_name").agg(F.array_sort(F.collect_list(F.struct("place", "part"))).alias("parts"), F.sum("bytes").alias("bytes"))
    out = _stored(files.repartition(max(1, written.select("file_name").distinct().count()), "file_name").mapInArrow(join, "path string, bytes long"), "written-extracts")
    system, root = file_system(pieces)
    if system.get_file_info(root).type == fs.FileType.Directory:
        system.delete_dir(root)
    return out


# ----------------------------------------------------------------------------- folders

def list_store(spark: SparkSession, root: str) -> DataFrame:
    """``path, size, is_folder`` of everything below the folder ``root``, empty and hidden files
    included. Each round lists the folders that the one before found."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, place = file_system(folder)
            found = system.get_file_info(fs.FileSelector(place))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{folder}/{f.base_name}" for f in found], pa.string()), pa.array([f.size or 0 for f in found], pa.int64()),
                 pa.array([f.type == fs.FileType.Directory for f in found], pa.bool_())], ["path", "size", "is_folder"])

    schema = "path string, size long, is_folder boolean"
    levels = spark.createDataFrame([], schema)
    folders, count = spark.createDataFrame([(root.rstrip("/"),)], "path string"), 1
    while count:
        spread = folders.repartition(-(-count // LISTED_FOLDERS), "path")
        level = _stored(spread.mapInArrow(listed, schema), "store-level")
        levels = levels.unionByName(level)
        folders = level.where("is_folder").select("path")
        count = folders.count()
    return levels


def folder_usage(entries: DataFrame, root: str) -> DataFrame:
    """``folder, files, empty_files, bytes`` of every folder in ``list_store`` output, with what lies in
    its subfolders. Folders are named from the last part of ``root`` on; ``root`` itself is included."""
    root = root.rstrip("/")
    name = root.rpartition("/")[2]
    parts = F.split(F.concat(F.lit(name), F.substring("path", F.lit(len(root) + 1), F.length("path"))), "/")
    above = F.when(F.col("is_folder"), F.size(parts)).otherwise(F.size(parts) - 1)
    folders = F.transform(F.sequence(F.lit(1), above), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    is_file = (~F.col("is_folder")).cast("long")
    rows = entries.select(F.explode(folders).alias("folder"), is_file.alias("file"), F.when(F.col("is_folder"), 0).otherwise(F.col("size")).alias("size"))
    rows = rows.unionByName(entries.sparkSession.createDataFrame([(name, 0, 0)], "folder string, file long, size long"))
    return rows.groupBy("folder").agg(F.sum("file").alias("files"), F.sum(F.when((F.col("file") == 1) & (F.col("size") == 0), 1).otherwise(0)).alias("empty_files"),
                                      F.sum("size").alias("bytes"))
