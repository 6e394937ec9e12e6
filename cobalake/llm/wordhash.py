"""Vectorised word splitting and hashing of Arrow text columns.

Tasks get texts as Arrow batches. Here a batch is cut into slices of a few megabytes and all
texts of a slice are split and hashed together with numpy, so that no Python loop runs over
words and memory stays bounded whatever the length of the batch. A single text longer than a
slice makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Every ASCII character that is neither a letter nor a digit separates words too.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < size; the longest table so far is kept."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        factors = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        table = np.multiply.accumulate(factors)
        if len(table) <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table[:size]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit values, another one for each seed."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a slice of texts: hashes, byte bounds, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more entry than there are texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, from its bytes alone."""
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _power_table(_BASE, n), out=sums[1:])
        raw = (sums[self.ends] - sums[self.starts]) * _power_table(_BASE_INVERSE, n + 1)[self.starts]
        return mix(raw)

    def runs(self, size: int, hashes: np.ndarray, seed: int = 0) -> np.ndarray:
        """Hashes of all runs of ``size`` words of the slice, also of those across two texts."""
        n = len(hashes)
        if n < size:
            return np.zeros(0, np.uint64)
        if size <= 8:
            out = hashes[: n - size + 1].copy()
            for k in range(1, size):
                out = out * np.uint64(_BASE) + hashes[k : n - size + 1 + k]
        else:
            sums = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(mix(hashes, seed + 1) * _power_table(_BASE, n), out=sums[1:])
            out = (sums[size:] - sums[:-size]) * _power_table(_BASE_INVERSE, n)[: n - size + 1]
        return mix(out, seed)

    def inside(self, size: int) -> np.ndarray:
        """First words of the runs of ``size`` words that lie in one text."""
        n = max(0, len(self.starts) - size + 1)
        return np.flatnonzero(np.arange(n) <= np.repeat(self.first[1:] - size, self.counts)[:n])

    def windows(self, size: int, hashes: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words that lie in one text, and their first words."""
        at = self.inside(size)
        return self.runs(size, hashes, seed)[at], at


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array without nulls and the bounds of its texts."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower_ascii: bool = False) -> Words:
    """Split all texts of an array at the separator bytes; nulls count as empty texts."""
    data, bounds = text_bytes(texts.fill_null("") if texts.null_count else texts)
    if lower_ascii:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inner = ~separators[data]
    begins, stops = inner.copy(), inner.copy()
    begins[1:] &= ~inner[:-1]
    stops[:-1] &= ~inner[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inner[edges]
    stops[edges - 1] = inner[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` of text each, or of one longer text."""
    import pyarrow.compute as pc

    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    low, n = 0, len(texts)
    while low < n:
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        high = min(high, low + 60_000)
        yield low, high
        low = high


def distinct_windows(words: Words, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The set of ``size``-word shingles of every text as sorted 48-bit hashes, and its bounds.

    A text with fewer words has its whole word sequence as its one shingle; a text without
    words has none.
    """
    found, at = words.windows(size, hashes)
    texts = words.text_of_word()[at].astype(np.uint64)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = words.counts[short] > k
            whole[has] = mix(whole[has] * np.uint64(_BASE) + hashes[words.first[short[has]] + k], 3)
        found, texts = np.concatenate([found, whole]), np.concatenate([texts, short.astype(np.uint64)])
    keys = np.sort((texts << np.uint64(48)) | (found >> np.uint64(16)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    bounds = np.searchsorted(keys, np.arange(len(words.first), dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), bounds
