"""Find test items of a benchmark in training documents, also where they were edited.

Short word sequences (n-grams) of the test items, the seeds, are looked up in all documents. Where
a seed joins a document and an item, the passage around it is aligned with the item by
the Smith-Waterman algorithm over words, which tolerates changed, added and missing words.
Seeds count however common they are, as a copied item can stand in many documents. Where a common
phrase is all that joins the two, the passage lacks most words of the item, which bounds the
score; alignments that cannot reach the least score are left out.

Benchmarks are small beside a corpus: their n-grams are copied to all tasks, and documents are
not shuffled. A benchmark too large for that is worked off in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobalake.llm import wordhash
from cobalake.llm.common import documents, free_name
from cobalake.session import read_table

SEED_WORDS = 4
MATCH, OTHER = 2, -1
#: Least alignment score of a copy, as a share of the score of the unchanged item.
MIN_SCORE = 0.5
#: Characters of test items that are copied to all tasks at a time.
BLOCK_CHARS = 16_000_000
_LOOKUP_BITS = 22
#: Pairs of a seed in a document and one in an item that are held at a time.
_PAIRS = 1_000_000

FOUND = "array<struct<item_id:bigint,score:double,first_word:bigint,last_word:bigint,passage:string>>"


def _split(texts: pa.Array) -> wordhash.Words:
    """Words in lower case, without punctuation."""
    return wordhash.split_words(pc.utf8_lower(texts), wordhash.WHITE_SPACE | wordhash.PUNCTUATION)


@dataclass
class Seeds:
    """The n-grams of a block of test items, and where they occur in them."""

    ids: list[int | None]
    items: list[np.ndarray]  # the word hashes of each item
    grams: np.ndarray  # sorted, one entry per occurrence
    item: np.ndarray
    place: np.ndarray
    lookup: np.ndarray  # whether any n-gram ends in these bits

    @classmethod
    def of(cls, ids: list[int | None], texts: list[str | None]) -> Seeds:
        words = _split(pa.array(texts, pa.string()))
        hashes = words.hashes()
        grams, at = words.windows(SEED_WORDS, hashes)
        order = np.argsort(grams, kind="stable")
        item = words.text_of_word()[at]
        items = [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        lookup = np.zeros(1 << _LOOKUP_BITS, bool)
        lookup[grams >> np.uint64(64 - _LOOKUP_BITS)] = True
        return cls(ids, items, grams[order], item[order], (at - words.first[item])[order], lookup)

    def find(self, words: wordhash.Words, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The seeds in a slice of documents, part by part: their first words there, and their entries here."""
        grams = words.runs(SEED_WORDS, hashes)
        at = np.flatnonzero(self.lookup[grams >> np.uint64(64 - _LOOKUP_BITS)])
        text = np.searchsorted(words.first, at, side="right") - 1
        at = at[at + SEED_WORDS <= words.first[text + 1]]
        low, high = np.searchsorted(self.grams, grams[at]), np.searchsorted(self.grams, grams[at], side="right")
        at, low, count = at[high > low], low[high > low], (high - low)[high > low]
        parts = np.flatnonzero(np.diff(np.cumsum(count) // _PAIRS)) + 1
        for a, low, count in zip(np.split(at, parts), np.split(low, parts), np.split(count, parts), strict=True):
            yield np.repeat(a, count), np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())


def score_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """A score that no alignment of the two exceeds: words of the item that the passage lacks never match."""
    known = np.sort(passage)
    has = known[np.minimum(np.searchsorted(known, item), len(known) - 1)] == item
    sums = np.concatenate([[0], np.cumsum(np.where(has, MATCH, OTHER))])
    return int((sums - np.minimum.accumulate(sums)).max())


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """The best local alignment of two word sequences: score, and its first and last word in the passage.

    A row of the score table is computed at once: gaps within the row are a running maximum.
    """
    steps = np.arange(len(passage) + 1)
    above, above_start = np.zeros(len(passage) + 1, np.int64), steps.copy()
    best = (0, 0, 0)
    for word in item:
        diagonal = above[:-1] + np.where(passage == word, MATCH, OTHER)
        down = above[1:] + OTHER
        score = np.concatenate([[0], np.maximum(np.maximum(diagonal, down), 0)])
        start = np.concatenate([[0], np.where(diagonal >= down, above_start[:-1], above_start[1:])])
        start = np.where(score > 0, start, steps)
        lifted = score - OTHER * steps
        running = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == running, steps, 0))
        above, above_start = running + OTHER * steps, start[source]
        end = int(np.argmax(above))
        if above[end] > best[0]:
            best = (int(above[end]), int(above_start[end]), end - 1)
    return best


def _matches(seeds: Seeds, texts: pa.Array, min_score: float) -> Iterator[list[dict]]:
    """For each text the test items found in it, the best alignment of each."""
    for low, high in wordhash.slices(texts):
        words = _split(texts.slice(low, high - low))
        hashes = words.hashes()
        found: list[dict[int, dict]] = [{} for _ in range(high - low)]
        for at, entry in seeds.find(words, hashes):
            text, item = np.searchsorted(words.first, at, side="right") - 1, seeds.item[entry]
            begin = at - seeds.place[entry]  # where the item would begin
            reach = -1
            previous = (-1, -1)
            for k in np.lexsort((begin, item, text)):
                t, i, expected = int(text[k]), int(item[k]), int(begin[k])
                size = len(seeds.items[i])
                slack = size // 2 + 2
                if (t, i) == previous and expected + size + slack <= reach:
                    continue  # within the passage looked at last
                previous = (t, i)
                a, reach = max(int(words.first[t]), expected - slack), expected + size + 2 * slack
                passage = hashes[a : min(int(words.first[t + 1]), reach)]
                least = max(min_score, found[t].get(i, {"score": 0})["score"])
                if score_bound(seeds.items[i], passage) / (MATCH * size) < least:
                    continue
                score, start, end = align(seeds.items[i], passage)
                share = score / (MATCH * size)
                if share >= min_score and share > found[t].get(i, {"score": 0})["score"]:
                    b = a + end
                    a += start
                    found[t][i] = {"item_id": seeds.ids[i], "score": share, "first_word": a - int(words.first[t]), "last_word": b - int(words.first[t]),
                                   "passage": words.data[words.starts[a] : words.ends[b]].tobytes().decode()}
        yield from (list(x.values()) for x in found)


def _seeds(items: DataFrame) -> Iterator[Seeds]:
    """The seeds of the test items, block by block."""
    items = items.where("text is not null")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").distinct().collect()
        yield Seeds.of([r["item_id"] for r in rows], [r["text"] for r in rows])


def _found_items(text: Column, seeds: Seeds, min_score: float) -> Column:
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int64()),
                                   ("last_word", pa.int64()), ("passage", pa.string())]))
        for texts in batches:
            yield pa.array(list(_matches(seeds, texts, min_score)), kind)

    return F.arrow_udf(find, FOUND)(text)


def contaminated_passages(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and test item found in it: the ids, the alignment score (1 for an unchanged item),
    the first and last word of the passage, and the passage in lower case.

    ``items`` has ``item_id`` and ``text``. Items of fewer than four words, which ordinary text
    contains by chance, and null texts are never found, nor are copies without four unchanged
    words in a row. Repeated items and documents give a row each.
    """
    parts = None
    for seeds in _seeds(items):
        found = docs.select(F.col(id_column), F.explode(_found_items(F.col(text_column), seeds, min_score)).alias("found")).select(id_column, "found.*")
        parts = found if parts is None else parts.unionByName(found)
    return parts


def drop_contaminated(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, text_column: str = "text") -> DataFrame:
    """The documents in which no test item was found, with all their columns."""
    found = free_name(docs, "found_items")
    clean = docs
    for seeds in _seeds(items):
        clean = clean.withColumn(found, _found_items(F.col(text_column), seeds, min_score)).where(F.size(found) == 0).drop(found)
    return clean


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark, with the passages."""
    return contaminated_passages(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
