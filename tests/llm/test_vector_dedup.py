"""Near-duplicate vectors against all pairs; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from cobalake.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<double>, label int, row string, members int"


def _rows() -> list[tuple]:
    """Single vectors, pairs at many cosines, a tight and a loose group, and odd rows."""
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    singles = unit(rng.normal(size=(600, 16)))
    aside = rng.normal(size=singles.shape)
    aside = unit(aside - (aside * singles).sum(1, keepdims=True) * singles)
    cosines = np.linspace(0.85, 1, 600)[:, None]
    moved = 3 * (cosines * singles + np.sqrt(1 - cosines**2) * aside)
    groups = [unit(singles[k] + spread * unit(rng.normal(size=(200, 16)))) for k, spread in ((0, 0.05), (1, 0.3))]
    vectors = [*singles, *moved, *groups[0], *groups[1], *singles[:20]]
    rows = [(k, [float(x) for x in v], k % 600 % 3 if k < 1200 else 0, "r", 1) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1e300] * 16, [1e-300] * 16, [1.0] * 8, [2.0] * 8]
    return rows + [(5000 + k, v, 0, None, None) for k, v in enumerate(odd)] + [(None, [1.0] * 16, 0, None, None), (6000, [1.0] * 16, None, None, None)]


def _linked(a: tuple, b: tuple) -> bool:
    if a[2] is None or a[2] != b[2] or not a[1] or not b[1] or len(a[1]) != len(b[1]) or None in a[1] + b[1]:
        return False
    x, y = np.array(a[1]), np.array(b[1])
    if not np.isfinite([x, y]).all() or not x.any() or not y.any():
        return False
    x, y = x / np.abs(x).max(), y / np.abs(y).max()
    return float(x @ y / np.linalg.norm(x) / np.linalg.norm(y)) >= 0.93


@pytest.fixture(scope="module")
def expected():
    rows = _rows()
    links = [[j for j in range(len(rows)) if j != i and rows[i][2] == rows[j][2] and _linked(rows[i], rows[j])] for i in range(len(rows))]
    component = [None] * len(rows)
    for start in range(len(rows)):
        todo, group = [start], set()
        while component[start] is None and todo:
            k = todo.pop()
            if k not in group:
                group.add(k)
                todo += links[k]
        for k in group:
            component[k] = min((rows[g][0] for g in group if rows[g][0] is not None), default=-1)
    return {r[0]: (len(own), c if c != -1 else None) for r, own, c in zip(rows, links, component, strict=True)}


@pytest.mark.parametrize("group_vectors", [50_000, 20])  # the second deals crowded cells into parts
def test_links_equal_all_pairs(spark, expected, monkeypatch, group_vectors):
    monkeypatch.setattr(vector_dedup, "GROUP_VECTORS", group_vectors)
    vectors = spark.createDataFrame(_rows(), SCHEMA).repartition(3)
    found = {r["id"]: r for r in vector_dedup.near_vectors(vectors).collect()}
    got = {k: (r["n_links"], r["component_id"]) for k, r in found.items()}
    assert set(got) == set(expected)
    missed = sum(expected[k][0] - got[k][0] for k in got)
    assert all(got[k][0] <= expected[k][0] for k in got) and missed <= 0.01 * sum(n for n, _ in expected.values())
    assert np.mean([got[k] == expected[k] for k in got]) > 0.98
    assert {k for k, r in found.items() if r["kept"]} == {k for k, r in found.items() if r["component_id"] == k}


def test_no_usable_vectors(spark):
    for rows in ([], [(1, None, 1, "", 1), (2, [0.0], 1, "", 1)]):
        found = vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
        assert sorted((r["id"], r["n_links"], r["component_id"], r["kept"]) for r in found) == [(r[0], 0, r[0], True) for r in rows]
