"""The corpus operators against plain Python on small rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cobalake.llm import decontaminate, html_text, mixing, near_dedup, quality, sharding, substring_dedup, token_files, url_filter
from cobalake.llm.common import stored

SCHEMA = "doc_id long, text string, source string, row string, size string"
WORD = r"[^\x20\x09-\x0D]+"


def _prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghé", k=r.randint(2, 8))) for _ in range(n))


def _rows() -> list[tuple]:
    """Copies, edited copies, a shared passage, and odd rows, with clashing column names."""
    passage, long = _prose(1, 70), _prose(2, 300)
    texts = [long, long, long.replace(long.split()[9], "changed", 1), long.upper(), _prose(3, 90) + "\n" + passage, passage + " " + _prose(4, 90),
             _prose(5, 60) + "\t" + passage, "", None, " \n ", "one", "One", "two words", "x " * 120, _prose(6, 4000), "same line here\n" * 30]
    rows = [(k, text, f"s{k % 3}" if k % 5 else None, "r", "z") for k, text in enumerate(texts)]
    return rows + [(None, long, None, None, None), (3, _prose(7, 80), "s0", "r", "z")]


@pytest.fixture(scope="module")
def docs(spark):
    return stored(spark.createDataFrame(_rows(), SCHEMA).coalesce(3))


@pytest.fixture(scope="module")
def unique(spark):
    return stored(spark.createDataFrame(_rows()[:16], SCHEMA).repartition(3))


@pytest.fixture(scope="module")
def nothing(spark):
    return stored(spark.createDataFrame([], SCHEMA))


def test_rule_counts(unique):
    for row in unique.select("text", quality.rule_statistics(F.col("text")).alias("s")).collect():
        text, s = row["text"] or "", row["s"]
        words = re.findall(WORD, text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert (s["n_words"], s["word_chars"], s["n_repeat_words"], s["n_dup_lines"]) == (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def test_forest_keeps_prose_and_rejects_symbols(spark):
    good = [(k, _prose(k, 80)) for k in range(200)]
    bad = [(1000 + k, " ".join(w + "%$#" for w in _prose(k, 80).split())) for k in range(60)]
    docs = stored(spark.createDataFrame(good + bad, "doc_id long, text string"))
    labels = spark.createDataFrame([(k, int(k < 1000)) for k, _ in good[::2] + bad[::2]], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_documents(docs, labels).collect()}
    held_out = [k for k, _ in good[1::2] + bad[1::2]]
    assert np.mean([kept[k] == (k < 1000) for k in held_out]) > 0.97
    assert quality.keep_good_documents(docs, labels).count() == sum(kept.values())


def test_quality_without_labels_or_documents(docs, nothing):
    labels = docs.select("doc_id", F.lit(1).alias("quality")).limit(0)
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.where("text is null").count() == 0
    assert quality.keep_good_documents(nothing, labels).count() == 0


def test_near_duplicates_equal_all_pairs(unique, docs, nothing, monkeypatch):
    sets = {}
    for row in unique.collect():
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or ""))
        sets[row["doc_id"]] = set(zip(words, words[1:], strict=False)) or ({tuple(words)} if words else set())
    parent = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    for size in (1024, 2):  # the second deals each cluster into blocks
        monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", size)
        found = near_dedup.near_duplicate_groups(unique, 2).collect()
        assert {r["id"]: (r["component_id"], r["n_shingles"]) for r in found} == {k: (parent[k], len(s)) for k, s in sets.items()}
        assert {r["id"] for r in found if r["kept"]} == {k for k in sets if parent[k] == k}
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id is null").count() == 0  # it repeats document 0
    assert near_dedup.drop_near_duplicates(nothing).count() == 0


def test_repeated_passages_equal_brute_force(unique, docs, nothing):
    seen: dict[tuple, int] = {}
    want = {}
    for row in sorted(unique.collect(), key=lambda r: r["doc_id"]):
        words = re.findall(WORD, row["text"] or "")
        gone: set[int] = set()
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k : k + 50]), row["doc_id"]) < row["doc_id"]:
                gone.update(range(k, k + 50))
        want[row["doc_id"]] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    for cells in (1 << 30, 1 << 10):  # a sketch that is far too small loses nothing either
        found = substring_dedup.remove_repeated_passages(unique, max_cells=cells).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found} == want
    assert substring_dedup.remove_repeated_passages(docs).count() == docs.count()
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_benchmark_items_are_found_exact_and_edited(spark, docs, nothing):
    item = _prose(50, 40)
    words = item.split()
    edited = " ".join("new" if k % 9 == 4 else w for k, w in enumerate(words) if k != 20)
    rows = [(1, _prose(51, 200) + " " + item + " " + _prose(52, 50)), (2, _prose(53, 30) + "\n" + edited.upper()), (3, _prose(54, 300)), (4, None), (5, " ".join(words[:8]))]
    corpus = stored(spark.createDataFrame(rows, "doc_id long, text string"))
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "a b"), (None, "")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.contaminated_passages(corpus, items).collect()}
    assert set(found) == {1, 2} and found[1]["score"] == 1.0 and found[1]["first_word"] == 200 and found[1]["passage"] == item
    assert {r["doc_id"] for r in decontaminate.drop_contaminated(corpus, items).collect()} == {3, 4, 5}
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert decontaminate.contaminated_passages(nothing.select("doc_id", "text"), items).count() == 0


def test_edited_item_is_found_in_many_documents(spark):
    words = _prose(60, 40).split()
    edited = " ".join("new" if k in (3, 7, 11, 15, 19, 23) else w for k, w in enumerate(words))  # under half of its 4-grams are left
    corpus = spark.createDataFrame([(k, f"{_prose(100 + k, 60)} {edited} {_prose(200 + k, 20)}") for k in range(30)] + [(30, _prose(61, 90))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = decontaminate.contaminated_passages(corpus, items).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(30)) and {r["score"] for r in found} == {(2 * 34 - 6) / 80}
    assert [r["doc_id"] for r in decontaminate.drop_contaminated(corpus, items).collect()] == [30]


def test_a_lone_phrase_starts_no_alignment(monkeypatch):
    item = _prose(70, 40)
    phrase = " ".join(item.split()[10:15])
    seeds = decontaminate.Seeds.of([1], [item])
    monkeypatch.setattr(decontaminate, "align", lambda *_: pytest.fail("aligned"))
    texts = pa.array([f"{_prose(300 + k, 30)} {phrase} {_prose(400 + k, 30)}" for k in range(20)])
    assert list(decontaminate._matches(seeds, texts, 0.5)) == [[]] * 20


def test_alignment_equals_the_textbook_table():
    rng = np.random.default_rng(5)
    for _ in range(200):
        a, b = rng.integers(0, 4, rng.integers(1, 9)), rng.integers(0, 4, rng.integers(1, 14))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in np.ndindex(len(a), len(b)):
            table[i + 1, j + 1] = max(0, table[i, j] + (2 if a[i] == b[j] else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        score, first, last = decontaminate.align(a, b)
        assert score == table.max() <= decontaminate.score_bound(a, b)
        assert not score or decontaminate.align(a, b[first : last + 1])[0] == score


def test_mix_meets_its_targets(spark, docs, nothing):
    rows = [(k, "w " * (k % 7 + 1), "abc"[k % 3] if k % 10 else None) for k in range(6000)]
    plan = mixing.plan_mix(stored(spark.createDataFrame(rows, "doc_id long, text string, source string"))).toPandas()
    sources = plan.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"))
    taken = (plan["size"] * plan["copies"]).groupby(plan["source"], dropna=False).sum()
    assert abs(sources["target"].sum() - 1.5 * sources["size"].sum()) < 1e-6 * sources["size"].sum()
    assert (sources["target"] <= 2 * sources["size"] + 1e-6).all() and ((taken - sources["target"]).abs() < 0.05 * sources["target"]).all()
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == mixing.plan_mix(docs).agg(F.sum("copies")).first()[0]
    assert mixing.mix_documents(nothing).count() == 0


def test_shards_are_exact_and_repeatable(docs, nothing):
    for piece_rows in (100_000, 2):
        runs = [sharding.shard_documents(docs, 4, piece_rows=piece_rows).select("doc_id", "text", "shard", "slot").collect() for _ in range(2)]
        assert sorted(map(str, runs[0])) == sorted(map(str, runs[1]))
        slots = {s: sorted(r["slot"] for r in runs[0] if r["shard"] == s) for s in range(4)}
        assert all(found == list(range(len(found))) for found in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_documents(nothing).count() == 0


def test_results_do_not_follow_the_cores(spark):
    """Executors that come or go change how Spark cuts files into partitions between two scans."""
    rows = [(k, _prose(k % 700, 60 + k % 5), "s", "r", "z") for k in range(2000)]
    docs = stored(spark.createDataFrame(rows, SCHEMA).repartition(2))
    setting = "spark.sql.leafNodeDefaultParallelism"

    def run(build) -> list[str]:
        found = []
        for before, after in ((2, 2), (2, 13)):
            spark.conf.set(setting, before)
            result = build(docs)
            spark.conf.set(setting, after)
            found.append(sorted(map(str, result.collect())))
        assert found[0] == found[1]
        return found[0]

    try:
        assert len(run(near_dedup.drop_near_duplicates)) == 700
        assert len(run(lambda d: substring_dedup.remove_repeated_passages(d).select("doc_id", "n_removed"))) == 2000
        assert len(run(lambda d: sharding.shard_documents(d, 4, piece_rows=100).select("doc_id", "shard", "slot"))) == 2000
        assert len(run(lambda d: sharding.shard_documents(d.where("doc_id % 3 > 0"), 4).select("doc_id", "shard", "slot"))) == 1333
    finally:
        spark.conf.unset(setting)


def test_matrix_rows_sum_to_both_margins():
    parts, pieces = np.array([5, 0, 90, 33]), sharding.even_sizes(128, 7)
    rows = np.array([sharding.matrix_row(parts, pieces, k, 3) for k in range(4)])
    assert (rows.sum(axis=1) == parts).all() and (rows.sum(axis=0) == pieces).all() and (rows >= 0).all()


def test_token_files_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_files.TOKENIZER_FILE)
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(path)
    found = sorted(token_files.token_digests(docs, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((r["doc_id"] for r in docs.collect()), key=lambda k: (k is not None, k))
    start, want = 0, Counter()
    for row in docs.collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [1]
        want[row["doc_id"], len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    assert want == Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in found)
    for row in found:
        assert row["start"] == start
        start += row["n_tokens"]
    assert token_files.token_digests(nothing, path).count() == 0


def test_url_rules_and_list(spark):
    urls = ["http://Shop.Example.com/de/a?x=1", "https://example.net/en/b", "https://a.net/", "http://www.bad.org/x/?utm_source=q#t", "http://bad.org/y", None, "no address", "http://notexample.com/de/"]
    pages = spark.createDataFrame([(k, u, "mine") for k, u in enumerate(urls)], "page_id long, url string, block string")
    listed = spark.createDataFrame([("https://bad.org/x",), ("https://bad.org/x/",), (None,), ("?",)], "url string")
    for blocks in (1 << 20, 1):
        found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.filter_urls(pages, listed, ["example.net/en/"], ["net/", "example.com/de/"], max_blocks=blocks).collect()}
        assert found == {0: ("example.com/de/", "block"), 1: ("example.net/en/", "allow"), 2: ("net/", "block"), 3: (None, "block"), 4: (None, "allow"),
                         5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow")}


def test_main_text_of_pages():
    page = ("<html><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>Head &amp; line</h1>"
            "<p>First <b>part<br>here<p>Second</p><div class=ad>Buy</div><p>Last</article><section id=comments><p>I disagree</section><footer>&copy;")
    assert html_text.main_text(page) == "Head & line\nFirst part here\nSecond\nLast"
    assert html_text.main_text(None) == html_text.main_text("<p>") == html_text.main_text("<script>x") == ""
    plain = "<div><a>Home</a> <a>News</a></div><h1>Title</h1>" + "<p>A long enough paragraph of the article.</p>" * 9 + "<div><a>More</a></div><div>end</div>"
    assert html_text.main_text(plain).splitlines() == ["Title"] + ["A long enough paragraph of the article."] * 9


@pytest.mark.parametrize(("page", "text"), [
    ("<body><form id=aspnetForm><div class=menu>Home</div><article><h1>Head</h1><p>Text</article></form>", "Head\nText"),
    ("<body><form><div>" + "<p>Some long paragraph of the text. </p>" * 3 + "</div></form><form>Search</form>", "\n".join(["Some long paragraph of the text."] * 3)),
    ("<article><p>Text<form>Name <input></form><p>More</article>", "Text\nMore"),
    ("<article><div class='entry-header'><h1>Head</h1></div><p>Text</article><div class='site-header'>Site</div>", "Head\nText"),
    ("<article><p>First</article><p>between<article><p>The second, longer one</article>", "First\nThe second, longer one"),
    ("<article><p>As <math><mi>a</mi><mo>=</mo><mn>1</mn><annotation>a=1</annotation></math> holds</article>", "As a=1 holds"),
])
def test_no_part_of_an_article_is_lost(page, text):
    assert html_text.main_text(page) == text


def test_time_grows_in_step_with_unclosed_tags():
    def seconds(n: int) -> float:
        page = "<p>" + "<b>x" * n + "<div>y</i>" * n
        start = time.process_time()
        assert len(html_text.page_blocks(page)) == n + 1
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 16 * max(seconds(10_000), 0.01)


@pytest.mark.parametrize("sizes", [(500, 450, 0, 0, 0, 400, 300), (500, 0, 0, 9, 0, 0, 9, 0, 0, 400), (20, 22, 0, 0, 0, 21, 20), (200,), (0, 0, 0), (0, 150)])
def test_boxes_within_an_unmarked_article_do_not_end_it(sizes):
    texts = [_prose(k, 200)[:size].strip() for k, size in enumerate(sizes)]
    page = "<div><a href=/>Home</a></div>" + "".join(f"<div>{text}</div>" if text else "<div class=related>More to read</div>" for text in texts)
    assert html_text.main_text(page).splitlines() == [text for text in texts if text]
