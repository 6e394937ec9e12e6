"""Shuffle documents uniformly into shards of exact sizes.

The input is taken in partitions, stretches of neighbouring rows of a file. How many rows of each
go to each piece of the output is drawn first, as a matrix whose rows sum to the partitions' sizes and whose columns sum to the pieces' exact sizes: the
counts that a uniform random permutation would give (multivariate hypergeometric). Rows are
then dealt at random within their partition by these counts, exchanged, and permuted again within
their piece. No task sees more than a partition or a piece, and no count has to be corrected.

The matrix is never held whole. Each task draws its own row by halving the list of partitions:
at every step the rows that fall to the left half are drawn from a generator seeded by the
place of the split, so all tasks agree on all splits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cobalake.llm.common import documents, free_name, numbered, stored

SHARDS = 40
#: Rows of an input partition, as a power of two.
PARTITION_BITS = 17
#: A shard is made of pieces of about this many rows, each permuted by one task.
PIECE_ROWS = 100_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken from ``good + bad`` are good ones.

    numpy's sampler ends at a billion rows. Beyond it the distribution function is inverted over
    the values within twelve standard deviations of the mean.
    """
    total = good + bad
    if not draws or not good:
        return 0
    if not bad or draws == total:
        return min(good, draws)
    if total < 1_000_000_000:
        return int(rng.hypergeometric(good, bad, draws))
    mean = draws * good / total
    spread = 12 * np.sqrt(mean * (bad / total) * ((total - draws) / (total - 1))) + 12
    low, high = int(max(0, draws - bad, mean - spread)), int(min(good, draws, mean + spread))
    k = np.arange(low, high, dtype=float)
    logs = np.concatenate([[0.0], np.cumsum(np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1))])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def split_counts(rng: np.random.Generator, sizes: np.ndarray, draws: int) -> np.ndarray:
    """How a random choice of ``draws`` rows is spread over groups of these sizes."""
    taken, rest = np.zeros(len(sizes), np.int64), int(sizes.sum())
    for k, size in enumerate(sizes.tolist()):
        if not draws:
            break
        rest -= size
        taken[k] = hypergeometric(rng, size, rest, draws)
        draws -= int(taken[k])
    return taken


def matrix_row(partition_sizes: np.ndarray, piece_sizes: np.ndarray, partition: int, seed: int) -> np.ndarray:
    """Rows that go from one partition to each piece; the same matrix for all partitions."""
    low, high, sizes = 0, len(partition_sizes), piece_sizes
    while high - low > 1:
        middle = (low + high) // 2
        left = split_counts(np.random.default_rng([seed, low, high]), sizes, int(partition_sizes[low:middle].sum()))
        low, high, sizes = (low, middle, left) if partition < middle else (middle, high, sizes - left)
    return sizes


def even_sizes(total: int, parts: int) -> np.ndarray:
    """Sizes that sum to ``total`` and differ by one at most, larger ones first."""
    return total // parts + (np.arange(parts) < total % parts).astype(np.int64)


def _deal(number: Column, partitions: np.ndarray, partition_sizes: np.ndarray, piece_sizes: np.ndarray, seed: int) -> Column:
    """The piece of each row, from its number: a random order of its partition's matrix row."""
    def deal(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current, order = -1, np.zeros(0, np.int32)
        for batch in batches:
            rows = batch.to_numpy()
            own, places = rows >> PARTITION_BITS, rows & ((1 << PARTITION_BITS) - 1)
            pieces = np.zeros(len(rows), np.int32)
            for partition in np.unique(own):
                if partition != current:
                    current, k = partition, int(np.searchsorted(partitions, partition))
                    counts = matrix_row(partition_sizes, piece_sizes, k, seed)
                    order = np.random.default_rng([seed, k]).permutation(np.repeat(np.arange(len(counts), dtype=np.int32), counts))
                pieces[own == partition] = order[places[own == partition]]
            yield pa.array(pieces)

    return F.arrow_udf(deal, "int")(number)


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = 0, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """All documents with ``shard`` (0 to ``shards`` - 1) and ``slot`` (their place in it, from 0).

    The order is uniformly random and the same for the same files, settings and seed. Shard sizes
    differ by one row at most. ``docs`` is scanned twice, first to count the rows of its
    partitions; rows are told apart as in ``numbered``. Nulls, equal rows
    and empty texts are rows like any other. An empty table gives an empty result. Columns
    named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    piece, number = free_name(docs, "piece"), free_name(docs, "number")
    rows = numbered(docs, number)
    place = F.col(number) % (1 << PARTITION_BITS)
    counted = sorted(rows.groupBy(F.shiftright(number, PARTITION_BITS)).agg(F.count("*"), F.max(place) + 1).collect())  # a row per partition
    if any(n != reach for _, n, reach in counted):  # a filter left gaps between the rows
        return shard_documents(stored(docs), shards, seed, piece_rows)
    partitions, partition_sizes = (np.array([r[k] for r in counted], np.int64) for k in (0, 1))
    total = int(partition_sizes.sum())
    pieces = max(1, -(-total // (shards * piece_rows)))  # of each shard
    shard_sizes = even_sizes(total, shards)
    piece_sizes = np.concatenate([even_sizes(int(n), pieces) for n in shard_sizes])
    dealt = (rows.withColumn(piece, _deal(F.col(number), partitions, partition_sizes, piece_sizes, seed))
             .repartitionById(shards * pieces, F.col(piece)))
    within = Window.partitionBy(piece).orderBy(F.xxhash64(F.col(number), F.lit(seed)), number)
    shard, k = F.floor(F.col(piece) / pieces).cast("int"), F.col(piece) % pieces
    shard_rows = F.lit(total // shards) + (shard < total % shards).cast("long")
    before = k * F.floor(shard_rows / pieces) + F.least(k, shard_rows % pieces)  # rows in the shard's earlier pieces
    return (dealt.withColumn("slot", (F.row_number().over(within) - 1 + before).cast("long"))
            .withColumn("shard", shard).drop(piece, number))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum. Shards hold equally many rows."""
    sharded = shard_documents(documents(spark, data_dir).select("doc_id", "text"))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return sharded.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
