"""Near-duplicate vectors by an inverted multi-index.

Two codebooks, one for each half of a vector, span a grid of cells. Every vector lies in the cell of
its nearest two codewords. To find its neighbours it visits the nearest cells in order of their
distance, the sum over both halves. How many cells it takes to meet the target recall is measured
when the codebooks are fitted, on vectors moved by the largest distance that still counts as a link.

Vectors travel as balls: a centre in one byte a component, a radius, and the number of vectors inside.
Where two balls are surely near or surely apart, all their vectors are. Only the pairs between are
compared in full. Copies and near copies that a task finds in one place make one ball,
so a group of them costs in step with its size, though each is told how many links it has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobalake.llm.common import bounded_broadcast, numbered, stored
from cobalake.llm.components import group_rows, local_components
from cobalake.session import read_table

MIN_COSINE = 0.93
TARGET_RECALL = 0.99
#: Vectors from which the codebooks are fitted, about; the index holds all.
SAMPLE_VECTORS = 16_384
CELL_VECTORS = 16
MAX_CODEWORDS = 256
#: Vectors that a task looks at together for balls, and that one group compares with its visitors.
BATCH_VECTORS = 16_384
GROUP_VECTORS = 50_000
#: Room for rounding where angles decide.
SLACK = 1e-6


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square is too large or too small
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _distances(vectors: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distances, but for what is the same for all words."""
    return (words**2).sum(1) - 2 * vectors @ words.T


@dataclass
class MultiIndex:
    """Codebooks of both halves, and how many cells a vector visits."""

    books: tuple[np.ndarray, np.ndarray]
    visits: int = 1

    @property
    def size(self) -> int:
        return len(self.books[0])

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.books[0].shape[1]
        return vectors[:, :cut], vectors[:, cut:]

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cells that each vector visits, its own first.

        Of the cell of the a-th and b-th nearest codewords, a * b - 1 others are at least as near, so
        that only those with a * b up to the number of visits come into question.
        """
        ranked = [_distances(half, book) for half, book in zip(self.halves(vectors), self.books, strict=True)]
        order = [np.argsort(d, axis=1, kind="stable")[:, : self.visits] for d in ranked]
        a, b = np.nonzero(np.outer(*(np.arange(1, o.shape[1] + 1) for o in order)) <= self.visits)
        near = [np.take_along_axis(d, o, 1) for d, o in zip(ranked, order, strict=True)]
        first = np.argsort(near[0][:, a] + near[1][:, b], axis=1, kind="stable")[:, : self.visits]
        cells = order[0][:, a] * self.size + order[1][:, b]
        return np.take_along_axis(cells, first, 1)


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of ``size`` clusters, by Lloyd's iterations."""
    words = points[rng.choice(len(points), size, replace=False)].copy()
    for _ in range(10):
        nearest = _distances(points, words).argmin(1)
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=size)
        words[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return words


def fit_index(sample: np.ndarray, total: int, min_cosine: float = MIN_COSINE, recall: float = TARGET_RECALL) -> MultiIndex:
    """An index for ``total`` vectors from a sample of unit vectors."""
    rng = np.random.default_rng(0)
    first = [not (sample[max(0, k - 2048) : k] @ v >= min_cosine).any() for k, v in enumerate(sample)]  # copies must not draw codewords to them
    sample = sample[np.array(first, bool)]
    size = int(np.clip(math.isqrt(total // CELL_VECTORS), 1, min(MAX_CODEWORDS, len(sample))))
    cut = sample.shape[1] // 2
    index = MultiIndex((_codebook(sample[:, :cut], size, rng), _codebook(sample[:, cut:], size, rng)), 1)
    vectors = sample[:2048]
    aside = rng.normal(size=vectors.shape)
    aside -= (aside * vectors).sum(1, keepdims=True) * vectors
    moved = min_cosine * vectors + math.sqrt(1 - min_cosine**2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    here, there = ([_distances(half, book) for half, book in zip(index.halves(v), index.books, strict=True)] for v in (vectors, moved))

    def cells_before(own: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
        """Cells that a vector visits before it comes to the other's."""
        rows = np.arange(len(vectors))
        reach = sum(d[rows, o.argmin(1)] for d, o in zip(own, other, strict=True))
        return np.array([np.searchsorted(np.sort(b), r - a, side="left").sum() for a, b, r in zip(*own, reach, strict=True)])

    needed = np.minimum(cells_before(here, there), cells_before(there, here))  # a pair is found from either side
    index.visits = int(min(size * size, 1 + np.quantile(needed, recall, method="higher")))
    return index


def _balls(vectors: np.ndarray, keys: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The first vector of the ball of each vector, and the balls' centres at these places. Vectors
    of a ball share a key and are within ``reach`` of its centre."""
    head, centres = np.arange(len(vectors)), vectors.copy()
    order = np.argsort(keys, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        tries = 0
        while len(own) > 1 and tries < 8:  # what is left after a few large balls are single vectors
            near = own[vectors[own] @ vectors[own[0]] >= math.cos(2 * reach)]
            centre = _unit(vectors[near].sum(0, keepdims=True))[0]
            inside = near[_angles(vectors[near] @ centre) <= reach]
            if len(inside) > 1:
                head[inside], centres[inside[0]] = inside[0], centre
            else:
                inside, tries = own[:1], tries + 1
            own = np.setdiff1d(own, inside, assume_unique=True)
    return head, centres


def _index_vectors(vectors: DataFrame, index: MultiIndex, reach: float) -> DataFrame:
    """Each vector with its ball: ``head`` is the row of the ball's first vector, and only that row has
    ``code``, ``radius``, ``members`` and ``cells``."""
    width = sum(book.shape[1] for book in index.books)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, BATCH_VECTORS):
                part = batch.slice(low, BATCH_VECTORS)
                rows, lists = part.column(0).to_numpy(), part.column(2)
                sizes = lists.value_lengths().to_numpy()
                padded = np.zeros((len(rows), width))
                padded[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
                unit = _unit(padded)
                own = index.nearest_cells(unit)[:, 0]
                kinds = np.unique(np.stack([part.column(1).to_numpy(), sizes, own]), axis=1, return_inverse=True)[1].ravel()
                head, centres = _balls(unit, kinds, reach)
                heads = np.flatnonzero(head == np.arange(len(head)))
                codes = np.rint(centres[heads] * (127 / np.abs(centres[heads]).max(1, keepdims=True))).astype(np.int8)
                slot = np.searchsorted(heads, head)
                angles = _angles((unit * _unit(codes.astype(float))[slot]).sum(1))
                radius = np.zeros(len(heads))
                np.maximum.at(radius, slot, angles)
                is_head = np.zeros(len(head), bool)
                is_head[heads] = True
                place_of = pa.array(np.where(is_head, slot, 0), mask=~is_head)
                cells = index.nearest_cells(_unit(codes.astype(float)))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(k) for k in range(3)), pa.array(rows[head]), pa.array([c.tobytes() for c in codes], pa.binary()).take(place_of),
                     pa.array(radius).take(place_of), pa.array(np.bincount(slot, minlength=len(heads))).take(place_of),
                     pa.array(list(cells.astype(np.int32)), pa.list_(pa.int32())).take(place_of)],
                    ["row", "label", "vector", "head", "code", "radius", "members", "cells"])

    return vectors.select("row", "label", "vector").mapInArrow(
        place, f"row long, label long, vector {vectors.schema['vector'].dataType.simpleString()}, head long, code binary, radius double, members long, cells array<int>")


def _compare_balls(balls: DataFrame, index: MultiIndex, min_cosine: float) -> DataFrame:
    """What the balls' centres tell: ``a`` has ``links`` more vectors near it and is connected with
    ``b``; or, with ``links`` null, ``a`` and ``b`` have to be compared in full."""
    size, limit = index.size, math.acos(min_cosine)

    def compare(table: pa.Table) -> pa.Table:
        rows, members, radius, home = (table[c].to_numpy() for c in ("row", "members", "radius", "home"))
        units = _unit(np.stack([np.frombuffer(c, np.int8) for c in table["code"].to_pylist()]).astype(np.float32))
        visited, resident = table["visited"].combine_chunks(), table["resident"].to_numpy()
        visitor = np.repeat(np.arange(len(rows)), visited.value_lengths().to_numpy())
        cell = visited.flatten().to_numpy()
        order = np.argsort(cell, kind="stable")
        visitor, cell = visitor[order], cell[order]
        own = np.flatnonzero(resident)
        own = own[np.argsort(home[own], kind="stable")]
        all_cells = table["cells"].combine_chunks()
        first_cell = all_cells.offsets.to_numpy()
        all_cells = all_cells.values.to_numpy()
        links, near_a, near_b, open_a, open_b = np.zeros(len(rows), np.int64), [], [], [], []
        for c in np.unique(home[own]):
            here = own[np.searchsorted(home[own], c) : np.searchsorted(home[own], c, side="right")]
            guests = visitor[np.searchsorted(cell, c) : np.searchsorted(cell, c, side="right")]
            step = max(1, (1 << 22) // len(here))
            for low in range(0, len(guests), step):
                some = guests[low : low + step]
                cosines = units[some] @ units[here].T
                g, h = np.nonzero(cosines >= math.cos(min(math.pi, limit + radius[some].max() + radius[here].max() + 1e-3)))
                a, b = some[g], here[h]
                # each pair counts once: where both would find it, where the greater row lives
                other = rows[a] != rows[b]
                a, b, angle = a[other], b[other], _angles(np.einsum("ij,ij->i", units[a[other]].astype(float), units[b[other]].astype(float)))
                mutual = np.array([home[x] in all_cells[first_cell[y] : first_cell[y + 1]] for x, y in zip(a, b, strict=True)], bool)
                once = ~mutual | (rows[a] < rows[b])
                sure = once & (angle + radius[a] + radius[b] <= limit - SLACK)
                unsure = once & ~sure & (angle - radius[a] - radius[b] <= limit + SLACK)
                np.add.at(links, a[sure], members[b[sure]])
                np.add.at(links, b[sure], members[a[sure]])
                near_a.append(a[sure])
                near_b.append(b[sure])
                open_a.append(rows[a[unsure]])
                open_b.append(rows[b[unsure]])
        near_a, near_b, open_a, open_b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (near_a, near_b, open_a, open_b))
        linked = np.flatnonzero(links)
        root = local_components(len(rows), near_a, near_b)
        return pa.table({"a": np.concatenate([rows[linked], open_a]), "b": np.concatenate([rows[root[linked]], open_b]),
                         "links": pa.array(np.concatenate([links[linked], np.zeros(len(open_a), np.int64)]), mask=np.arange(len(linked) + len(open_a)) >= len(linked))})

    # a group is a band of cells; one with very many balls is dealt into parts, and its visitors come to each part
    bands = min(size, balls.count() // (size * GROUP_VECTORS) + 1)
    group = lambda c: F.floor(c / size) * bands + F.floor((c % size) * bands / size)
    homes = balls.withColumn("home", F.col("cells")[0]).withColumn("band", group(F.col("home")))
    kind = ["label", "dims", "band"]
    crowds = stored(homes.groupBy(*kind).agg(F.ceil(F.count("*") / GROUP_VECTORS).cast("int").alias("parts")).where("parts > 1"), "crowded-cells")
    bands_met = F.array_distinct(F.transform("cells", group))
    visits = (homes.withColumn("own", F.col("band")).withColumn("band", F.explode(bands_met))
              .withColumn("visited", F.filter("cells", lambda c: group(c) == F.col("band"))).join(bounded_broadcast(crowds), kind, "left"))
    visits = visits.withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    lives = (F.col("own") == F.col("band")) & (F.pmod(F.xxhash64("row"), F.col("parts")) == F.col("part"))
    table = visits.select(*kind, "part", "row", "members", "radius", "code", "home", "visited", lives.alias("resident"),
                          F.when(lives, F.col("cells")).otherwise(F.array().cast("array<int>")).alias("cells"))
    return table.groupBy(*kind, "part").applyInArrow(compare, "a long, b long, links long")


def _compare_members(pairs: DataFrame, indexed: DataFrame, min_cosine: float) -> DataFrame:
    """Full comparison of the vectors of pairs of balls, in double precision: ``a, b, links`` as above."""
    def compare(table: pa.Table) -> pa.Table:
        pair, side, rows = (table[c].to_numpy() for c in ("pair", "side", "row"))
        vectors = _unit(np.stack(table["vector"].to_numpy()).astype(float))
        order = np.lexsort((rows, side, pair))
        links, near_a, near_b = np.zeros(len(rows), np.int64), [], []
        for own in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1):
            cut = int(np.searchsorted(side[own], 1))
            step = max(1, (1 << 22) // max(1, len(own) - cut))
            for low in range(0, cut, step):
                left, right = own[low : min(cut, low + step)], own[cut:]
                g, h = np.nonzero(vectors[left] @ vectors[right].T >= min_cosine)
                np.add.at(links, left[g], 1)
                np.add.at(links, right[h], 1)
                near_a.append(left[g])
                near_b.append(right[h])
        root = local_components(len(rows), *(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (near_a, near_b)))
        linked = np.flatnonzero(links)
        return pa.table({"a": rows[linked], "b": rows[root[linked]], "links": links[linked]})

    sides = pairs.select(F.xxhash64("a", "b").alias("pair"), F.explode(F.array(*(F.struct(F.lit(k).alias("side"), F.col(c).alias("head")) for k, c in enumerate("ab")))).alias("s"))
    bins = pairs.count() // 4096 + 1
    members = sides.select("pair", "s.side", "s.head").join(indexed.select("head", "row", "vector"), "head")
    return members.withColumn("bin", F.pmod("pair", F.lit(bins))).groupBy("bin").applyInArrow(compare, "a long, b long, links long")


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = TARGET_RECALL,
                 id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """``row, id, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors are linked if their labels are equal and not null, they have the same length, and their
    cosine is ``min_cosine`` or more. Vectors that are null, empty or zero, or hold a null or a number
    that is not finite, are linked with nothing. ``n_links`` counts the other rows linked
    directly, repeated rows too. ``component_id`` is the smallest id reachable by links, ``kept`` marks
    one row of each component (see ``group_rows``). A link is missed with a probability of
    ``1 - recall`` at most, less the nearer the vectors are; none is made up.
    """
    kind = "array<float>" if vectors.schema[vector_column].dataType.simpleString() == "array<float>" else "array<double>"
    rows = numbered(vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast(kind).alias("vector"),
                                   F.col(label_column).cast("long").alias("label")))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    total, width = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    ids = stored(rows.select("row", "id"), "vector-ids")
    if not total:
        return ids.select("row", "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    share = min(1.0, SAMPLE_VECTORS / total)
    sample = usable.where(F.pmod(F.xxhash64("row"), F.lit(1 << 30)) < int(share * (1 << 30))).orderBy("row").select("vector").toPandas()["vector"]
    index = fit_index(_unit(np.stack([np.pad(np.asarray(v, float), (0, width - len(v))) for v in sample])), total, min_cosine, recall)

    indexed = stored(_index_vectors(usable, index, math.acos(min_cosine) / 2 - 0.02), "indexed-vectors")
    balls = indexed.where("members is not null").withColumn("dims", F.size("vector")).drop("vector", "head")
    found = stored(_compare_balls(balls, index, min_cosine), "compared-balls")
    checked = stored(_compare_members(found.where("links is null").select("a", "b"), indexed, min_cosine), "compared-vectors")
    of_balls = stored(found.where("links is not null").groupBy(F.col("a").alias("head")).agg(F.sum("links").alias("near_ball"))
                      .join(balls.select(F.col("row").alias("head"), "members"), "head", "full"), "ball-links")
    own = checked.groupBy(F.col("a").alias("row")).agg(F.sum("links").alias("near_row"))
    counted = (indexed.select("row", "head").join(bounded_broadcast(of_balls), "head", "left").join(bounded_broadcast(stored(own, "vector-links")), "row", "left")
               .select("row", (F.col("members") - 1 + F.coalesce("near_ball", F.lit(0)) + F.coalesce("near_row", F.lit(0))).alias("n_links")))
    edges = (indexed.select(F.col("row").alias("a"), F.col("head").alias("b"))
             .unionByName(found.where("links is not null").select("a", "b")).unionByName(checked.select("a", "b")))
    linked = stored(ids.join(counted, "row", "left").select("row", "id", F.coalesce("n_links", F.lit(0)).alias("n_links")), "linked-vectors")
    return group_rows(linked, edges)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors, for every row of ``embeddings``."""
    return near_vectors(read_table(spark, data_dir, "embeddings")).select(F.col("id").alias("vec_id"), "n_links", "component_id", "kept")
