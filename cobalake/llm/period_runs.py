"""Find stretches of a text that repeat themselves, and keep one copy of what they repeat.

A run is a stretch of words in which every word comes again ``period`` words later, four times
around at least. All its words are therefore frequent within it. Words that occur too rarely to be
part of a run split the text; in the shorter segments more words are too rare, and so on until
nothing changes. Of ordinary text hardly anything is left.

The lags of the segments that survive are then scanned with phrases of doubling length. A phrase that
is as long as the period, or longer, comes again after exactly one period and not before. So a stretch
of neighbouring phrases with the same lag is a run, and the lag its smallest period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobalake.llm import wordhash
from cobalake.llm.common import free_name

MIN_WORDS = 6
MIN_TURNS = 4
RUN_TYPE = "array<struct<start:long,length:long,period:long>>"


def _rank(*keys: np.ndarray) -> np.ndarray:
    """A number for each combination of keys, from 0; equal ones share it."""
    out = np.unique(keys[0], return_inverse=True)[1]
    for key in keys[1:]:
        out = np.unique(out * (int(key.max(initial=0)) + 1) + key, return_inverse=True)[1]
    return out


def surviving_segments(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may be part of a run, and the segment of each.

    ``words`` and ``texts`` number the words and the texts they are in.
    """
    at, segment = np.arange(len(words)), texts
    while len(at):
        unit = _rank(words[at], segment)
        keep = np.bincount(unit)[unit] >= MIN_TURNS
        kept, was = at[keep], segment[keep]
        new = np.ones(len(kept), bool)
        new[1:] = (np.diff(kept) != 1) | (was[1:] != was[:-1])
        parts = np.cumsum(new) - 1
        long = np.bincount(parts, minlength=1)[parts] >= MIN_WORDS
        if keep.all() and long.all():
            return at, segment
        at, segment = kept[long], parts[long]
    return at, segment


def find_runs(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs, by start, then period."""
    at, segment = surviving_segments(words, texts)
    found = [np.zeros((3, 0), np.int64)]
    phrase, size = (_rank(words[at]), 1) if len(at) else (at, 1)
    starts = np.arange(len(at))  # places in ``at`` where a phrase of ``size`` words fits into its segment
    longest = np.bincount(segment).max(initial=0) if len(at) else 0
    while len(starts) and MIN_TURNS * (size // 2 + 1) <= longest:
        order = np.lexsort((starts, phrase, segment[starts]))
        same = (phrase[order][1:] == phrase[order][:-1]) & (segment[starts[order]][1:] == segment[starts[order]][:-1])
        if not same.any():  # longer phrases are not repeated either
            break
        lag = np.zeros(len(starts), np.int64)
        lag[order[:-1][same]] = (starts[order][1:] - starts[order][:-1])[same]
        lag[(2 * lag <= size) | (lag > size)] = 0
        edge = np.ones(len(starts) + 1, bool)
        edge[1:-1] = (lag[1:] != lag[:-1]) | (np.diff(starts) != 1) | (segment[starts[1:]] != segment[starts[:-1]])
        bounds = np.flatnonzero(edge)
        period = lag[bounds[:-1]]
        length = np.diff(bounds) - 1 + size + period
        run = (period > 0) & (length >= np.maximum(MIN_WORDS, MIN_TURNS * period))
        found.append(np.array([at[starts[bounds[:-1][run]]], length[run], period[run]]))
        # a phrase of twice the length is a pair of neighbouring phrases
        index = np.full(len(at) + size, -1)
        index[starts] = np.arange(len(starts))
        second = index[starts + size]
        fits = second >= 0
        fits[fits] = segment[starts[fits]] == segment[starts[second[fits]]]
        phrase, starts, size = _rank(phrase[fits], phrase[second[fits]]), starts[fits], 2 * size
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """All documents with ``n_words``, ``runs`` (start, length and period of each run, numbered in
    words from 0, by start, then period) and ``collapsed_text``, without the words of a run after
    its first period.

    Words are split at ASCII white space and compared as they are; kept ones are joined by single
    spaces. Null texts count as empty. Rows stand for themselves, so repeated rows give
    repeated results. Columns with one of the added names are replaced.
    """
    docs = docs.drop("n_words", "runs", "collapsed_text")
    out = free_name(docs, "run_out")

    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [_collapse_slice(batch.slice(low, high - low)) for low, high in wordhash.slices(batch)]
            yield pa.concat_arrays(parts) if parts else pa.array([], _RESULT)

    found = F.arrow_udf(collapse, f"n_words long, runs {RUN_TYPE}, collapsed_text string")(F.col(text_column))
    return docs.withColumn(out, found).withColumns({c: F.col(out)[c] for c in ("n_words", "runs", "collapsed_text")}).drop(out)


_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
_RESULT = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed_text", pa.string())])


def _collapse_slice(texts: pa.Array) -> pa.Array:
    words = wordhash.split_words(texts)
    start, length, period = find_runs(words.hashes(), words.text_of_word())
    owner = np.searchsorted(words.first, start, side="right") - 1
    gone = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(gone, start + period, 1)
    np.add.at(gone, start + length, -1)
    dropped = gone.cumsum()[:-1] > 0
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.first[owner], length, period)], fields=list(_RUN))
    kept = []
    for k, text in enumerate(texts):
        own = (text.as_py() or "").encode().split()  # at ASCII white space
        if bounds[k] < bounds[k + 1]:
            low = words.first[k]
            own = [own[i] for i in np.flatnonzero(~dropped[low : low + len(own)])]
        kept.append(b" ".join(own).decode())
    return pa.StructArray.from_arrays([pa.array(words.counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), runs),
                                       pa.array(kept, pa.string())], fields=list(_RESULT))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, the longest one (the first of equal ones), and digests
    of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), (-F.col("longest.size")).alias("length"),
        F.col("longest.period").alias("period"), F.expr("-longest.size * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
