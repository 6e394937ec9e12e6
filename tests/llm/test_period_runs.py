"""Repeating stretches against a search of every lag; all texts are made up for the tests."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cobalake.llm import period_runs


def _runs(words: list) -> list[tuple[int, int, int]]:
    """Every stretch that no neighbour extends, by start, then period; only smallest periods."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length, own = end - start + period, words[start : end + period]
            smaller = any(own[p:] == own[:-p] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


turned = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=7), st.integers(1, 40)).map(lambda x: (x[0] * 40)[: x[1]])
texts = st.lists(turned, max_size=5).map(lambda parts: [w for part in parts for w in part])


@settings(max_examples=300, deadline=None)
@given(st.lists(texts, min_size=1, max_size=4))
def test_runs_equal_a_search_of_every_lag(lists):
    words = np.array([w for words in lists for w in words], np.int64)
    owner = np.array([k for k, words in enumerate(lists) for _ in words], np.int64)
    firsts = np.cumsum([0] + [len(words) for words in lists])
    want = [(start + first, length, period) for words, first in zip(lists, firsts, strict=False) for start, length, period in _runs(words)]
    assert list(zip(*(x.tolist() for x in period_runs.find_runs(words, owner)), strict=True)) == want


def test_documents_lose_the_repeats(spark):
    rows = {0: "so  it is\tis is is is is\nand then", 1: "a b a b a b a b a", 2: None, 3: "", 4: " \n", 5: "only once", 6: "la " * 50_000,
            7: "a a a a a", 8: "x a b c a b c a b c a b c a b c a b y"}
    docs = spark.createDataFrame([(k, t, 1) for k, t in [*rows.items(), (1, rows[1])]], "doc_id long, text string, runs int")
    found = {r["doc_id"]: r for r in period_runs.collapse_runs(docs).collect()}
    assert {k: r["collapsed_text"] for k, r in found.items()} == {
        0: "so it is and then", 1: "a b", 2: "", 3: "", 4: "", 5: "only once", 6: "la", 7: "a a a a a", 8: "x a b c y"}
    assert [tuple(r) for r in found[8]["runs"]] == [(1, 17, 3)] and found[2]["runs"] == [] and found[6]["n_words"] == 50_000
    digests = {r["doc_id"]: r for r in period_runs.run_digests(docs.drop("runs")).collect()}
    assert tuple(digests[8])[1:6] == (1, 1, 17, 3, 5666) and tuple(digests[5])[1:6] == (0, None, None, None, None)
    assert period_runs.collapse_runs(docs.limit(0)).count() == 0
