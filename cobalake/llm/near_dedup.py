"""Near-duplicate documents by MinHash with tensored banding.

Documents are compared by their sets of word shingles and linked if these overlap by 80 percent
or more. Usual banding needs a fresh group of minhashes for every table. Here two
small collections of groups are computed, and each pair of a group from one and a group from the
other makes the key of a table: 2 x 7 groups give 49 tables.

Documents that share a key are candidates. They are put into clusters, and within a cluster
every link is confirmed on the full shingle sets. Exact copies are set aside first, so that a text
that occurs a million times is compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobalake.llm import wordhash
from cobalake.llm.common import bounded_broadcast, documents, free_name, numbered, stored
from cobalake.llm.components import connected_components, group_rows

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Groups in each of the two collections, and minhashes in each group. A pair at 80 percent is
#: missed with a probability of 0.2 percent, one at 90 percent with 0.002 percent.
GROUPS = 7
HASHES_PER_GROUP = 2
#: Documents and shingles that are compared at a time.
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 1 << 20


def shingle_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """From ``row, id, text``: ``row, id``, the size and two hashes of the shingle set, and its two collections of
    minhash groups, ``left`` and ``right``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2)
            for low, high in wordhash.slices(texts):
                words = wordhash.split_words(texts.slice(low, high - low), lower_ascii=True)
                shingles, bounds = wordhash.distinct_windows(words, shingle_words, words.hashes())
                sizes = np.diff(bounds)
                full, begins = sizes > 0, bounds[:-1][sizes > 0]

                def per_text(values: np.ndarray, how: np.ufunc, full: np.ndarray = full, begins: np.ndarray = begins) -> np.ndarray:
                    out = np.zeros(len(full), np.uint64)
                    if len(begins):
                        out[full] = how.reduceat(values, begins)
                    return out

                groups = np.zeros((len(sizes), 2 * GROUPS), np.uint64)
                for g in range(2 * GROUPS):
                    for k in range(HASHES_PER_GROUP):
                        least = per_text(wordhash.mix(shingles, 100 + g * HASHES_PER_GROUP + k), np.minimum)
                        groups[:, g] = wordhash.mix(groups[:, g] ^ least, k)
                signed = groups.view(np.int64)
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(part).ravel()), GROUPS).cast(pa.list_(pa.int64()))
                         for part in (signed[:, :GROUPS], signed[:, GROUPS:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), batch.column(1).slice(low, high - low), pa.array(sizes),
                     *(pa.array(per_text(wordhash.mix(shingles, seed), np.add).view(np.int64)) for seed in (1, 2)), *lists],
                    ["row", "id", "n_shingles", "set1", "set2", "left", "right"])

    return docs.select("row", "id", "text").mapInArrow(
        sign, "row long, id long, n_shingles long, set1 long, set2 long, left array<long>, right array<long>")


def _candidate_clusters(distinct_sets: DataFrame) -> DataFrame:
    """``row, cluster, n_shingles`` of all documents that share a table key with another one."""
    keys = (distinct_sets.select("row", F.posexplode("left").alias("i", "x"), "right")
            .select("row", "i", "x", F.posexplode("right").alias("j", "y")).select("row", F.xxhash64("i", "j", "x", "y").alias("key")))
    shared = keys.groupBy("key").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first < last").select("key", "first")
    shared = stored(shared, "shared-keys")  # a stored side lets Spark split hot keys in the join
    edges = keys.join(shared, "key").where("row > first").select(F.col("first").alias("a"), F.col("row").alias("b"))
    members = connected_components(edges)
    members = members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
    return members.select(F.col("node").alias("row"), F.col("component").alias("cluster")).join(distinct_sets.select("row", "n_shingles"), "row")


def _comparison_groups(members: DataFrame) -> DataFrame:
    """Adds ``groups``: where each document is compared, so that any two documents of a cluster
    that can be linked meet at least once.

    Small clusters are gathered, some hundred documents to a group. A large cluster is dealt into
    blocks by size class, and each pair of blocks makes a group. Sets that overlap by 80 percent
    differ in size by a quarter at most, so only blocks of the same or the next class meet.
    """
    size_class = F.floor(F.log("n_shingles") / math.log(100 / MIN_PERCENT) + 1e-9).cast("int")
    members = stored(members.withColumn("class", size_class), "members")
    classes = members.groupBy("cluster", "class").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("docs") / (BLOCK_DOCUMENTS / 2), F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    large = (classes.groupBy("cluster").agg(F.sum("docs").alias("docs"), F.sum("shingles").alias("shingles"),
                                            F.map_from_entries(F.collect_list(F.struct("class", blocks))).alias("blocks"))  # a few dozen classes
             .where((F.col("docs") > BLOCK_DOCUMENTS) | (F.col("shingles") > 2 * BLOCK_SHINGLES)).select("cluster", "blocks"))
    joined = members.join(bounded_broadcast(stored(large, "large-clusters")), "cluster", "left")
    bins = members.count() * 4 // BLOCK_DOCUMENTS + 1
    own = F.pmod(F.xxhash64("row"), F.element_at("blocks", F.col("class"))).cast("int")

    def met(step: int) -> F.Column:
        other = F.col("class") + step
        here, there = (lambda b: F.struct(F.col("class").alias("c"), own.alias("b"))), (lambda b: F.struct(other.alias("c"), b.alias("b")))
        count = F.coalesce(F.try_element_at("blocks", other), F.lit(0))
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), lambda b: F.xxhash64(
            "cluster", F.least(here(b), there(b)), F.greatest(here(b), there(b))))).otherwise(F.array().cast("array<bigint>"))

    paired = F.array_distinct(F.concat(met(-1), met(0), met(1)))
    return joined.withColumn("groups", F.when(F.col("blocks").isNull(), F.array(F.pmod(F.xxhash64("cluster"), F.lit(bins)))).otherwise(paired)).drop("blocks", "class")


def overlapping_sets(sets: list[np.ndarray], min_percent: int = MIN_PERCENT) -> np.ndarray:
    """For each set the first one that it is linked with, over any number of links."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    if n == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([0, 0 if 100 * both >= min_percent * (sizes.sum() - both) else 1])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = times[column] > 1
    renumbered = np.cumsum(times > 1) - 1
    column, owner = renumbered[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((n, n), np.float32)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        has = np.zeros((n, width), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    linked = 100 * common >= min_percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    first = np.arange(n)
    while True:
        lower = np.where(linked, first[None, :], n).min(axis=1)
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def _confirmed_links(docs: DataFrame, members: DataFrame, shingle_words: int) -> DataFrame:
    """Edges ``a, b`` that connect the same documents as all links within the clusters do."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(3)
            for low, high in wordhash.slices(texts):
                words = wordhash.split_words(texts.slice(low, high - low), lower_ascii=True)
                shingles, bounds = wordhash.distinct_windows(words, shingle_words, words.hashes())
                packed = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(low, high - low) for k in range(3)), pa.array(packed, pa.binary())],
                                                 ["row", "cluster", "groups", "shingles"])

    def link(table: pa.Table) -> pa.Table:
        rows, clusters = table["row"].to_numpy(), table["cluster"].to_numpy()
        packed = table["shingles"].combine_chunks()
        order = np.lexsort((rows, clusters))
        bounds = np.flatnonzero(np.concatenate([[True], np.diff(clusters[order]) != 0, [True]]))
        a, b = [], []
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            own = order[low:high]
            if len(own) > 1:
                first = overlapping_sets([np.frombuffer(packed[int(k)].as_buffer(), np.uint64) for k in own])
                later = first != np.arange(len(own))
                a.append(rows[own[first[later]]])
                b.append(rows[own[later]])
        return pa.table({name: pa.array(np.concatenate(x) if x else np.zeros(0, np.int64)) for name, x in (("a", a), ("b", b))})

    texts = docs.select("row", "text").join(bounded_broadcast(members), "row")
    sets = texts.select("row", "cluster", "groups", "text").mapInArrow(gather, "row long, cluster long, groups array<long>, shingles binary")
    return sets.withColumn("group", F.explode("groups")).drop("groups").groupBy("group").applyInArrow(link, "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``row, id, n_shingles, component_id, kept`` from numbered documents."""
    signed = stored(shingle_signatures(docs, shingle_words), "signatures")
    with_words = signed.where("n_shingles > 0")
    sets = with_words.groupBy("set1", "set2").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    repeated = stored(sets.where("first < last").select("set1", "set2", "first"), "repeated-sets")
    copies = stored(with_words.select("row", "set1", "set2").join(repeated, ["set1", "set2"]).where("row > first")
                    .select(F.col("first").alias("a"), F.col("row").alias("b")), "copies")
    distinct_sets = with_words.join(bounded_broadcast(copies.select(F.col("b").alias("row"))), "row", "left_anti")
    members = stored(_comparison_groups(_candidate_clusters(distinct_sets)), "candidates")
    links = _confirmed_links(docs, members.select("row", "cluster", "groups"), shingle_words)
    return group_rows(signed.select("row", "id", "n_shingles"), links.unionByName(copies))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``row, id, n_shingles, component_id, kept`` for every document.

    Ids must be integers; ``row`` numbers the rows of ``docs`` (see ``numbered``). A text with fewer words than a shingle
    has its whole word sequence as one shingle. Texts without words, and nulls, are linked with
    nothing. ``component_id`` is the smallest id that can be reached over links; ``kept`` marks
    one document of each component, the one with that id (the first such row if ids repeat; rows
    without an id come last).
    """
    return _grouped(numbered(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))), shingle_words)


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with all its columns. Which one, and what
    becomes of null texts, missing and repeated ids, is as in ``near_duplicate_groups``."""
    row = free_name(docs, "dedup_row")
    rows = numbered(docs, row)
    judged = _grouped(rows.select(F.col(row).alias("row"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")), shingle_words)
    dropped = stored(judged.where("not kept").select(F.col("row").alias(row)), "near-duplicates")
    return rows.join(bounded_broadcast(dropped), row, "left_anti").drop(row)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates over two-word shingles, for every document."""
    judged = near_duplicate_groups(documents(spark, data_dir), shingle_words=2)
    return judged.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")
