"""URL filters: host and path rules, and a list of blocked URLs behind a Bloom filter.

A list of blocked URLs can be long, and nearly all pages are not on it. So the canonical URLs of
the list are put in a blocked Bloom filter: a small table of 256-bit blocks, where every URL sets
four bits of one block. The filter is copied to all executors and lets only possible hits
through to the exact join with the list, which removes the false ones. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobalake.llm.common import free_name

WORDS_PER_BLOCK = 4
BITS_PER_URL = 16
#: Bound of the filter that is copied to executors: 32 bytes of bits per block.
MAX_BLOCKS = 1 << 20

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that say where a visitor came from, not which page it is.
_TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*&?"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path of a URL, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One form for all addresses of a page: no scheme, ``www.``, port 80 or 443, tracking
    parameters, fragment or final slash. Null for a null URL or one without ``://``."""
    host = F.regexp_replace(url_host(url), r"^www\.|:(?:80|443)$", "")
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), _TRACKING, "")
    whole = F.concat(host, F.regexp_replace(url_path(url), "/+$", ""), F.regexp_replace(query, r"[?&]+$", ""))
    return F.when(url.contains("://"), whole)


def _rule_verdict(host: Column, path: Column, allow: Sequence[str], block: Sequence[str]) -> tuple[Column, Column]:
    """The longest rule that fits and what it says; both null where none fits."""
    rules = sorted([(r, "allow") for r in allow] + [(r, "block") for r in block], key=lambda x: (-len(x[0]), x))
    found = verdict = F.lit(None).cast("string")
    for rule, says in reversed(rules):
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + rest)
        found, verdict = F.when(fits, F.lit(rule)).otherwise(found), F.when(fits, F.lit(says)).otherwise(verdict)
    return found, verdict


def _bits(key: Column) -> list[Column]:
    """One bit of each word of a block, from different parts of a second hash of the key."""
    spread = F.xxhash64(key, F.lit(1))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(spread, 6 * k).bitwiseAND(63).cast("int"))
            for k in range(WORDS_PER_BLOCK)]


def bloom_filter(keys: DataFrame, column: str, max_blocks: int = MAX_BLOCKS) -> tuple[DataFrame, int]:
    """The blocked Bloom filter of a key column: rows ``block, word0..word3``, and how many
    blocks it is dealt over. A list too long for ``max_blocks`` only lets more false hits by."""
    wanted = keys.count() * BITS_PER_URL // (64 * WORDS_PER_BLOCK) + 1
    blocks = min(max_blocks, wanted)
    words = [F.bit_or(bit).alias(f"word{k}") for k, bit in enumerate(_bits(F.col(column)))]
    return keys.groupBy(F.pmod(F.xxhash64(column), F.lit(blocks)).alias("block")).agg(*words), blocks


def filter_urls(pages: DataFrame, blocked_urls: DataFrame, allow: Sequence[str] = (), block: Sequence[str] = (),
                url_column: str = "url", max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Judge every page by its URL.

    Adds ``host``, ``path``, ``rule`` (the longest fitting one, else null), ``listed`` (whether
    the URL is on the list) and ``verdict``, ``allow`` or ``block``: what the rule says, else
    whether the URL is listed. Rules look like ``example.com/de/`` and also fit subdomains.
    ``blocked_urls`` has a column ``url``; nulls and repeated URLs in it do no harm. Pages
    without a URL are allowed. Columns of ``pages`` with one of the added names are replaced.
    Pass only the columns you need: the exact join moves the rows of possible hits.
    """
    added = ["host", "path", "rule", "listed", "verdict"]
    pages = pages.drop(*[c for c in added if c != url_column])
    key, at = free_name(pages, "canonical"), free_name(pages, "block")
    listed = blocked_urls.select(canonical_url(F.col("url")).alias(key)).where(F.col(key).isNotNull()).distinct()
    bloom, blocks = bloom_filter(listed, key, max_blocks)
    words = [free_name(pages, f"word{k}") for k in range(WORDS_PER_BLOCK)]
    bloom = F.broadcast(bloom.toDF(at, *words))  # at most max_blocks rows
    probed = (pages.withColumn(key, canonical_url(F.col(url_column)))
              .withColumn(at, F.pmod(F.xxhash64(key), F.lit(blocks))).join(bloom, at, "left"))
    hit = reduce(lambda a, b: a & b, [F.col(word).bitwiseAND(bit) != 0 for word, bit in zip(words, _bits(F.col(key)), strict=True)])
    hit = F.coalesce(hit & F.col(key).isNotNull(), F.lit(False))
    possible, others = probed.where(hit).drop(at, *words), probed.where(~hit).drop(at, *words)
    found = listed.withColumn("listed", F.lit(True))
    judged = possible.join(found, key, "left").unionByName(others.withColumn("listed", F.lit(False)))
    judged = (judged.withColumn("listed", F.coalesce("listed", F.lit(False))).drop(key)
              .withColumn("host", url_host(F.col(url_column))).withColumn("path", url_path(F.col(url_column))))
    rule, verdict = _rule_verdict(F.col("host"), F.col("path"), allow, block)
    return (judged.withColumn("rule", rule)
            .withColumn("verdict", F.coalesce(verdict, F.when(F.col("listed"), "block").otherwise("allow"))))
