"""Remove passages that repeat from document to document.

A window is 50 consecutive words. A word goes if a window over it also occurs in a document with
a smaller id. Nearly all windows of a corpus occur once, so a count-min sketch finds out first which
may repeat: each task counts its windows in a sparse sketch, the sketches are merged, and only
windows whose merged count is two or more are grouped exactly. The sketch never
counts too low, so no repeated window is lost.

Neighbouring windows share most of their words. A window is therefore counted by its anchor, the
least hash among its shorter runs of words, which stays the same over many windows and is met
wherever the window is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobalake.llm import wordhash
from cobalake.llm.common import bounded_broadcast, documents, free_name, numbered, stored

WINDOW_WORDS = 50
ANCHOR_WORDS = 25
SKETCH_ROWS = 2
TILES = 64
CELLS_PER_ANCHOR = 8
#: Bound of one sketch row, in cells of one bit. A fuller sketch lets more windows through.
MAX_CELLS = 1 << 30
ANCHORS_PER_PART = 1 << 22


def _sliding_least(values: np.ndarray, length: int) -> np.ndarray:
    """The least of each ``length`` neighbouring values."""
    span = 1
    while 2 * span <= length:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = length - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _anchors(words: wordhash.Words, hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The anchor of each window of ``size`` words that begins at ``at``."""
    if not len(at):
        return np.zeros(0, np.uint64)
    short = min(ANCHOR_WORDS, size)
    return wordhash.mix(_sliding_least(words.runs(short, hashes, 11), size - short + 1)[at], 12)


def _cells(anchors: np.ndarray) -> list[np.ndarray]:
    """A 32-bit cell in each row of the sketch."""
    return [(anchors >> np.uint64(32)).astype(np.uint32), anchors.astype(np.uint32)]


def repeated_cells(docs: DataFrame, text_column: str, size: int, max_cells: int = MAX_CELLS) -> list[np.ndarray]:
    """The merged sketch: for each row, bits of the cells that were counted twice or more."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts(anchors: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            for row, cells in enumerate(_cells(np.concatenate(anchors))):
                cells.sort()
                bounds = np.searchsorted(cells, np.arange(TILES + 1, dtype=np.uint64) << np.uint64(26))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row * TILES + k for k in range(TILES)], pa.int32()), pa.array(np.diff(bounds).astype(np.int64)),
                     pa.array([cells[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())],
                    ["tile", "n", "cells"])

        held: list[np.ndarray] = []
        for batch in batches:
            texts = batch.column(0)
            for low, high in wordhash.slices(texts):
                words = wordhash.split_words(texts.slice(low, high - low))
                at = words.inside(size)
                anchors = _anchors(words, words.hashes(), at, size)
                owner = words.text_of_word()[at]
                new = np.ones(len(anchors), bool)  # an anchor counts where it first holds, once for the windows that share it
                new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
                held.append(anchors[new])
            if sum(map(len, held)) > ANCHORS_PER_PART:
                yield from parts(held)
                held = []
        if held:
            yield from parts(held)

    partial = stored(docs.select(text_column).mapInArrow(sketch, "tile int, n long, cells binary"), "window-sketch")
    anchors = (partial.agg(F.sum("n")).first()[0] or 0) // SKETCH_ROWS
    bits = min(max(20, int(anchors * CELLS_PER_ANCHOR).bit_length()), int(max_cells).bit_length() - 1)
    tile_cells = (1 << bits) // TILES

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for tile, raw in (row for batch in batches for row in zip(*(batch.column(k).to_pylist() for k in range(2)), strict=True)):
            once, twice = seen.setdefault(tile, (np.zeros(tile_cells, bool), np.zeros(tile_cells, bool)))
            cells = (np.frombuffer(raw, np.uint32) >> np.uint32(32 - bits)) % tile_cells
            twice[cells[1:][cells[1:] == cells[:-1]]] = True
            twice[cells[once[cells]]] = True
            once[cells] = True
        for tile, (_, twice) in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array([tile], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["tile", "bits"])

    merged = partial.select("tile", "cells").repartition(SKETCH_ROWS * TILES, "tile").mapInArrow(merge, "tile int, bits binary")
    sketch_bits = np.zeros((SKETCH_ROWS * TILES, tile_cells // 8), np.uint8)
    for row in merged.collect():  # max_cells / 8 bytes a sketch row at most
        sketch_bits[row["tile"]] = np.frombuffer(row["bits"], np.uint8)
    return list(sketch_bits.reshape(SKETCH_ROWS, -1))


def _maybe_repeated(anchors: np.ndarray, sketch: list[np.ndarray]) -> np.ndarray:
    found = np.ones(len(anchors), bool)
    for cells, row in zip(_cells(anchors), sketch, strict=True):
        cell = cells >> np.uint32(32 - (8 * len(row)).bit_length() + 1)
        found &= (row[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
    return found


def repeated_spans(docs: DataFrame, size: int = WINDOW_WORDS, max_cells: int = MAX_CELLS) -> DataFrame:
    """From ``row, id, text``: ``row`` and ``starts``: the first words of the windows of a document that also occur
    in one with a smaller id. Whole copies of such a document have ``starts`` null."""
    digests = stored(docs.select("row", "id", F.md5("text").alias("digest")).where("id is not null and digest is not null"), "text-digests")
    groups = digests.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id")
    groups = stored(groups, "repeated-texts")  # a stored side lets Spark split hot texts in the join
    copies = stored(digests.join(groups, "digest").where("id > first_id").select("row"), "text-copies")
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, "text", size, max_cells))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(2))
            texts = batch.column(2)
            for low, high in wordhash.slices(texts):
                words = wordhash.split_words(texts.slice(low, high - low))
                at, hashes = words.inside(size), words.hashes()
                at = at[_maybe_repeated(_anchors(words, hashes, at, size), sketch.value)]
                owner = words.text_of_word()[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.runs(size, hashes, 1)[at].view(np.int64)), pa.array(words.runs(size, hashes, 2)[at].astype(np.uint32).view(np.int32)),
                     pa.array(ids[low:high][owner]), pa.array(rows[low:high][owner]), pa.array((at - words.first[owner]).astype(np.int32))],
                    ["hash", "check", "id", "row", "start"])

    originals = docs.where("id is not null").join(bounded_broadcast(copies), "row", "left_anti").select("row", F.col("id").cast("long"), "text")
    found = stored(originals.select("row", "id", "text").mapInArrow(windows, "hash long, check int, id long, row long, start int"), "windows")
    first = found.groupBy("hash", "check").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    first = stored(first.select("hash", "check", "first_id"), "first-windows")  # a stored side lets Spark split hot windows in the join
    later = found.join(first, ["hash", "check"]).where("id > first_id")
    spans = later.groupBy("row").agg(F.sort_array(F.collect_list("start")).alias("starts"))  # as many as the document has words
    return spans.unionByName(copies.withColumn("starts", F.lit(None).cast("array<int>")))


def _without_spans(text: Column, repeated: Column, starts: Column, size: int) -> Column:
    def remove(texts: pa.Array, flags: pa.Array, spans: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for text, flag, span in zip(texts, flags, spans, strict=True):
            words = (text.as_py() or "").encode().split()  # at ASCII white space
            counts.append(len(words))
            if flag.as_py():
                gone = np.zeros(len(words) + 1, np.int64)
                begins = span.values.to_numpy() if span.is_valid else np.arange(max(0, len(words) - size + 1))
                np.add.at(gone, begins, 1)
                np.add.at(gone, begins + size, -1)
                words = [words[k] for k in np.flatnonzero(gone.cumsum()[:-1] == 0)]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])

    return F.arrow_udf(remove, "n_words long, n_removed long, kept string")(text, repeated, starts)


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text",
                             max_cells: int = MAX_CELLS) -> DataFrame:
    """All documents with ``n_words``, ``n_removed`` and ``kept_text``.

    Ids must be integers. The kept words are joined by single spaces;
    windows are judged on the texts as they came in. Null texts count as empty. Rows without an
    id are kept whole and do not make others go; rows that share an id do not repeat each other.
    Columns with one of the added names are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    row, starts, flag, out = (free_name(docs, c) for c in ("span_row", "span_starts", "span_flag", "span_out"))
    rows = numbered(docs, row)
    spans = stored(repeated_spans(rows.select(F.col(row).alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text")), size, max_cells), "spans")
    spans = bounded_broadcast(spans.select(F.col("row").alias(row), F.col("starts").alias(starts), F.lit(True).alias(flag)), 200_000)
    joined = rows.join(spans, row, "left")
    return (joined.withColumn(out, _without_spans(F.col(text_column), F.coalesce(F.col(flag), F.lit(False)), F.col(starts), size))
            .withColumns({"n_words": F.col(out)["n_words"], "n_removed": F.col(out)["n_removed"], "kept_text": F.col(out)["kept"]})
            .drop(row, starts, flag, out))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts before and after, and a digest of the kept text, of every document."""
    cleaned = remove_repeated_passages(documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
