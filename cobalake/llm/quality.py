"""Quality rules: rule statistics of every document and an isolation forest over them.

Every document gets the counts that hand-written quality rules use (words, symbols, repeated
lines, repeated word runs, ...). Two base rules reject documents that are too short or mostly
repeated. The rest is judged by an isolation forest: random splits over the rule statistics,
where unusual documents end in short paths. The forest is grown on a bounded sample of good
documents; the score from which a document is rejected is calibrated on all labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobalake.llm import wordhash
from cobalake.llm.common import documents, free_name, stored
from cobalake.session import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TREES = 100
SAMPLE_PER_TREE = 1024
#: Good labelled documents on which the forest is grown, at most.
MAX_SAMPLE = 25_000
SCORE_BINS = 1000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks"]
STATS_TYPE = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"

_BYTES = np.arange(256)
_CODE_POINT = (_BYTES & 0xC0) != 0x80
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_MARK = wordhash.PUNCTUATION & ~wordhash.WHITE_SPACE & (_BYTES > 32) & ~np.isin(_BYTES, list(b".,"))
_BLANKS = " \t\n\x0b\x0c\r"


def _repeat_words(words: wordhash.Words) -> np.ndarray:
    """Words of each text that lie in a three-word window found twice or more in that text."""
    windows, at = words.windows(3, words.hashes())
    texts = words.text_of_word()
    keys = (texts[at].astype(np.uint64) << np.uint64(48)) | (windows >> np.uint64(16))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(texts) + 2, bool)
    for k in range(3):
        covered[at[repeated] + k] = True
    return np.bincount(texts[covered[: len(texts)]], minlength=len(words.first) - 1)


def _line_counts(text: str | None) -> tuple[int, int]:
    lines = [line for line in (text or "").split("\n") if line.strip(_BLANKS)]
    return len(lines), len(lines) - len(set(lines))


def count_statistics(texts: pa.Array) -> pa.StructArray:
    """The rule counts of every text; a null text counts as empty."""
    parts: list[np.ndarray] = []
    for low, high in wordhash.slices(texts):
        part = texts.slice(low, high - low)
        words = wordhash.split_words(part)
        _, bounds = wordhash.text_bytes(part.fill_null(""))

        def total(table: np.ndarray, data: np.ndarray = words.data, bounds: np.ndarray = bounds) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
            return sums[bounds[1:]] - sums[bounds[:-1]]

        lines = np.array([_line_counts(t) for t in part.to_pylist()], dtype=np.int64).reshape(-1, 2)
        parts.append(np.stack([
            words.counts, total(_CODE_POINT & ~wordhash.WHITE_SPACE), total(_SYMBOL), lines[:, 1],
            _repeat_words(words), lines[:, 0], total(_MARK)], axis=1))
    table = np.concatenate(parts) if parts else np.zeros((0, len(COUNTS)), np.int64)
    return pa.StructArray.from_arrays([pa.array(table[:, k].astype(np.int64)) for k in range(len(COUNTS))], COUNTS)


def rule_statistics(text: Column) -> Column:
    """A struct of the rule counts of a text column."""
    def count(texts: pa.Array) -> pa.Array:
        return count_statistics(texts)

    return F.arrow_udf(count, STATS_TYPE)(text)


def breaks_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    """Too few words, or more than half of them in repeated three-word windows."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def features(counts: np.ndarray) -> np.ndarray:
    """Shares that do not depend on a document's length, from its counts in ``COUNTS`` order."""
    count = dict(zip(COUNTS, counts.astype(float).T, strict=True))
    words, chars = np.maximum(count["n_words"], 1), np.maximum(count["word_chars"], 1)
    return np.stack([
        np.log(chars / words),
        np.log1p(100 * count["n_symbols"] / chars),
        np.log1p(100 * count["n_symbols"] / words),
        np.log1p(100 * count["n_marks"] / chars),
        np.log1p(100 * count["n_marks"] / words),
        count["n_dup_lines"] / np.maximum(count["n_lines"], 1),
        count["n_repeat_words"] / words,
    ], axis=1)


@dataclass
class IsolationForest:
    """Trees of random splits; a row's score is 2 ** -(mean path length / expected length)."""

    feature: np.ndarray  # trees x nodes; -1 marks a leaf
    split: np.ndarray
    length: np.ndarray  # of the path that ends in this leaf
    expected: float

    @staticmethod
    def expected_length(n: np.ndarray | float) -> np.ndarray:
        """Mean path length of an unsuccessful search in a binary tree of n rows."""
        n = np.asarray(n, float)
        long = 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1)
        return np.where(n > 2, long, np.where(n == 2, 1.0, 0.0))

    @classmethod
    def grow(cls, rows: np.ndarray, trees: int = TREES, per_tree: int = SAMPLE_PER_TREE, seed: int = 0) -> IsolationForest:
        rng = np.random.default_rng(seed)
        size = min(per_tree, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
        nodes = 2 ** (depth + 1)
        feature, split, length = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
        for tree in range(trees):
            level = [(1, rng.choice(len(rows), size, replace=False))] if size else []
            for at in range(depth + 1):
                below = []
                for node, own in level:
                    low, high = rows[own].min(0), rows[own].max(0)
                    usable = np.flatnonzero(high > low)
                    if at == depth or not len(usable):
                        length[tree, node] = at + cls.expected_length(len(own))
                        continue
                    f = rng.choice(usable)
                    feature[tree, node], split[tree, node] = f, rng.uniform(low[f], high[f])
                    left = rows[own, f] < split[tree, node]
                    for child, part in ((2 * node, own[left]), (2 * node + 1, own[~left])):
                        if len(part):
                            below.append((child, part))
                        else:
                            length[tree, child] = at + 1
                level = below
        return cls(feature, split, length, float(max(cls.expected_length(size), 1e-9)))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; unusual rows score higher."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, split, length in zip(self.feature, self.split, self.length, strict=True):
            node = np.ones(len(rows), int)
            while (inner := feature[node] >= 0).any():
                right = rows[every, np.maximum(feature[node], 0)] >= split[node]
                node = np.where(inner, 2 * node + right, node)
            total += length[node]
        return 2.0 ** -(total / max(len(self.feature), 1) / self.expected)


def _score(forest: IsolationForest, stats: Column) -> Column:
    def score(rows: pa.Array) -> pa.Array:
        counts = np.stack([rows.field(c).to_numpy(zero_copy_only=False) for c in COUNTS], axis=1)
        return pa.array(forest.scores(features(counts)))

    return F.arrow_udf(score, "double")(stats)


@dataclass
class QualityModel:
    forest: IsolationForest
    threshold: float

    def keeps(self, stats: Column) -> Column:
        """Whether a document with these statistics passes the base rules and the forest."""
        return ~breaks_base_rules(stats["n_words"], stats["n_repeat_words"]) & (_score(self.forest, stats) < self.threshold)


def fit_quality_model(stats: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                      max_sample: int = MAX_SAMPLE) -> QualityModel:
    """Grow the forest on good documents and calibrate its threshold on all labelled ones.

    ``stats`` has the id and a ``stats`` struct per document; ``labels`` the id and ``quality``
    (1 good, 0 bad; other rows are ignored). Only labelled documents that pass the base rules
    count. The forest sees at most ``max_sample`` good ones, picked by the hash of their id. The
    threshold is the score that best parts the two: the share of bad documents above it, less
    the share of good ones, is largest. Without both kinds the forest rejects nothing.
    """
    passing = stats.where(~breaks_base_rules(F.col("stats.n_words"), F.col("stats.n_repeat_words")))
    known = labels.where("quality in (0, 1)").select(id_column, "quality").distinct()
    labelled = stored(passing.join(known, id_column).select("quality", "stats", F.xxhash64(id_column).alias("tag")), "labelled")
    sample = (labelled.where("quality = 1").orderBy("tag", *[F.col(f"stats.{c}") for c in COUNTS])
              .limit(max_sample).select("stats.*").toPandas())
    forest = IsolationForest.grow(features(sample[COUNTS].to_numpy(dtype=np.int64).reshape(-1, len(COUNTS))))
    score = F.floor(_score(forest, F.col("stats")) * SCORE_BINS).cast("int")
    counts = np.zeros((2, SCORE_BINS + 1))
    for row in labelled.groupBy("quality", score.alias("bin")).count().collect():
        counts[row["quality"], row["bin"]] += row["count"]
    if not counts.sum(axis=1).all():
        return QualityModel(forest, float("inf"))
    bad, good = (counts / counts.sum(axis=1, keepdims=True))[:, ::-1].cumsum(axis=1)[:, ::-1]
    return QualityModel(forest, int(np.argmax(bad - good)) / SCORE_BINS)


def judge_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, its rule counts, ``base_failed`` and ``kept``.

    Null texts and texts without words fail the base rules. Rows that share an id, and rows
    without one, are judged each by its own text. An empty table gives an empty result.
    """
    stats = stored(docs.select(F.col(id_column), rule_statistics(F.col(text_column)).alias("stats")), "quality")
    model = fit_quality_model(stats, labels, id_column)
    base = breaks_base_rules(F.col("stats.n_words"), F.col("stats.n_repeat_words"))
    return stats.select(id_column, "stats.*", base.alias("base_failed"), model.keeps(F.col("stats")).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that pass the base rules and the forest, with all their columns."""
    counts = free_name(docs, "rule_counts")
    stats = stored(docs.select(F.col(id_column), rule_statistics(F.col(text_column)).alias("stats")), "quality")
    model = fit_quality_model(stats, labels, id_column)
    judged = docs.withColumn(counts, rule_statistics(F.col(text_column)))
    return judged.where(model.keeps(F.col(counts))).drop(counts)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document, calibrated on the quality labels."""
    return judge_documents(documents(spark, data_dir), read_table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
