"""Group the spelling variants of words: rare forms one edit away from a far more frequent word.

Two words are a single edit apart if their common prefix and common suffix together reach the
longer length less one. Words are laid out as matrices of padded code points, and blocks of
them are compared tile by tile: prefix and suffix lengths of all pairs of a tile come
from a few array operations.

One of the two is at least half of that length, so only words that share their first or their last
half have to meet. A block holds such words; where very many share a half, they are dealt into several
blocks, and every two of them make a tile.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobalake.llm.common import bounded_broadcast, stored

MIN_LETTERS = 6
MIN_COUNT = 5
#: How many times as frequent as a variant its form must be.
MIN_RATIO = 5
BLOCK_WORDS = 1024
#: Letters of ASCII and Latin-1, as UTF-8, after ASCII letters were lower-cased.
WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
COUNTED_WORDS = 500_000


def word_counts(docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of all words with enough letters and occurrences in the whole corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(seen: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in seen], pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(WORD.findall((text.as_py() or "").encode().lower()))  # bytes: only A to Z change
                if len(seen) > COUNTED_WORDS:
                    yield counted(seen)
                    seen = Counter()
        yield counted(seen)

    partial = docs.select(text_column).mapInArrow(count, "word string, n long")
    return partial.where(F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def single_edits(left: list[str], right: list[str]) -> np.ndarray:
    """Which words of ``left`` differ from which of ``right`` by one inserted, deleted or replaced code point."""
    def padded(words: list[str], reverse: bool, filler: int) -> np.ndarray:
        out = np.full((len(words), width), filler, np.uint32)
        for k, word in enumerate(words):
            out[k, : len(word)] = np.frombuffer((word[::-1] if reverse else word).encode("utf-32-le"), np.uint32)
        return out

    sizes = [np.array([len(w) for w in words]) for words in (left, right)]
    width = max(s.max() for s in sizes)
    shared = np.zeros((len(left), len(right)), np.int32)
    for reverse in (False, True):
        a, b = padded(left, reverse, 0x110000), padded(right, reverse, 0x110001)  # fillers equal nothing
        same = np.ones(shared.shape, bool)
        for k in range(width):
            same &= a[:, k, None] == b[None, :, k]
            if not same.any():
                break
            shared += same
    longer, shorter = np.maximum(*np.ix_(*sizes)), np.minimum(*np.ix_(*sizes))
    return (shared >= longer - 1) & (shared < 2 * longer) & (longer - shorter <= 1)


def near_words(words: DataFrame) -> DataFrame:
    """From distinct ``word, n``: ``word``, the number of its near words ``n_near``, and ``best``, the
    most frequent of them (of equal ones the first by code point) with its negated count."""
    def compare(table: pa.Table) -> pa.Table:
        texts, counts, longer, side = table["word"].to_pylist(), table["n"].to_numpy(), table["longer"][0].as_py(), table["side"][0].as_py()
        block, size = table["block"].to_numpy(), np.array([len(w) for w in texts])
        low, high = block.min(), block.max()
        full = np.flatnonzero(size == longer)
        found: list[tuple[int, int]] = []
        half = longer // 2  # of the longer length less one, rounded up
        for at in range(0, len(full), BLOCK_WORDS):
            for start in range(0, len(texts), BLOCK_WORDS):
                rows, others = full[at : at + BLOCK_WORDS], np.arange(start, min(len(texts), start + BLOCK_WORDS))
                near = single_edits([texts[k] for k in rows], [texts[k] for k in others])
                near &= (size[others] < longer) | (rows[:, None] < others)  # words of equal length once
                if low != high:
                    near &= block[rows][:, None] != block[others]  # those of one block have a tile of their own
                found.extend((int(rows[i]), int(others[j])) for i, j in zip(*np.nonzero(near), strict=True)
                             if side == 0 or texts[rows[i]][:half] != texts[others[j]][:half])  # those with a common first half are found by it
        pairs = np.array(found + [(b, a) for a, b in found], np.int64).reshape(-1, 2)
        return pa.table({"word": pa.array([texts[a] for a in pairs[:, 0]], pa.string()), "near": pa.array([texts[b] for b in pairs[:, 1]], pa.string()),
                         "near_n": counts[pairs[:, 1]]})

    letters = F.length("word")
    keyed = words.withColumn("longer", F.explode(F.array(letters, letters + 1))).withColumn("side", F.explode(F.array(F.lit(0), F.lit(1))))
    half = F.expr("longer div 2")
    keyed = keyed.withColumn("half", F.when(F.col("side") == 0, F.substring("word", F.lit(1), half)).otherwise(F.expr("right(word, longer div 2)")))
    keys = ["longer", "side", "half"]
    crowds = keyed.groupBy(*keys).agg(F.ceil(F.count("*") / (4 * BLOCK_WORDS)).cast("int").alias("blocks")).where("blocks > 1")
    dealt = keyed.join(bounded_broadcast(stored(crowds, "crowded-halves")), keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    pairs = tiles.select(*keys, "low", "high", "word", "n", "block").groupBy(*keys, "low", "high").applyInArrow(compare, "word string, near string, near_n long")
    return pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("best"))


def spelling_variants(docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      min_ratio: int = MIN_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the corpus.

    Words are runs of letters of ASCII and Latin-1, with A to Z lower-cased, that have ``min_letters`` and
    occur ``min_count`` times or more; null texts have none, and repeated rows count
    again. ``form`` is the most frequent word one edit away if it is at least ``min_ratio`` times as
    frequent, else null; ``root`` is where following forms ends, the word itself if it has none.
    """
    words = stored(word_counts(docs, text_column, min_letters, min_count), "words")
    near = stored(near_words(words), "near-words")
    form_n = -F.col("best.less")
    has_form = form_n >= min_ratio * F.col("n")
    judged = stored(words.join(near, "word", "left").select(
        "word", F.when(has_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, form_n).alias("form_n")), "forms")
    roots = stored(judged.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:  # each turn doubles the steps taken; counts grow along them, so that they end
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

