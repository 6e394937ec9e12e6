"""Spelling variants against plain Python; all words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cobalake.llm import spelling


def _is_edit(a: str, b: str) -> bool:
    """Whether one insertion, deletion or replacement turns ``a`` into ``b``."""
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    if len(longer) == len(shorter):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(longer[:k] + longer[k + 1 :] == shorter for k in range(len(longer)))


def _texts() -> list[str | None]:
    r = random.Random(3)
    stems = ["".join(r.choices("abé", k=r.randint(6, 8))) for _ in range(40)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "Straße", "straßen"]
    texts: list[str | None] = []
    for stem in stems:
        k = r.randrange(len(stem))
        texts += [f"{stem} {stem.upper()}, {stem}! " * r.choice([3, 40, 300]), f"{stem[:k]}{stem[k + 1 :]}1{stem[:k]}b{stem[k:]}-" * 7]
    return [*texts, None, "", "a b c", "x" * 30_000, "x" * 30_000]


def _expected(texts: list[str | None]) -> dict[str, tuple]:
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in words.items() if len(w) >= 6 and k >= 5}
    near = {w: sorted((v for v in n if _is_edit(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] for w, v in near.items() if v and n[v[0]] >= 5 * n[w]}
    out = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n[w], len(near[w]), n.get(form.get(w, "")))
    return out


@pytest.mark.parametrize("block_words", [1024, 3])  # the second deals the words of a half into blocks
def test_variants_equal_all_pairs(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    texts = _texts()
    docs = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    assert found == _expected(texts) and sum(v[0] is not None for v in found.values()) > 10
    assert any(v[0] and v[0] != v[1] for v in found.values())  # a form of a form


def test_no_documents(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
