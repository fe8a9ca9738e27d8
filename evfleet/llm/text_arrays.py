"""Words of Arrow text columns as numpy arrays, without a Python object per word.

A batch is walked in slices of about one megabyte of text. Each slice gives the
start, end and 64-bit hash of every word, and for every text the range of its
words, so counting, shingling and scoring are array operations whose memory is
bounded by the slice (or by one text, where a text is longer than that).

A NULL text is read as an empty one. Word hashes are equal for equal bytes;
different words share a hash with a chance of about 2**-60 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words that end at white space.
PRINTED = ~_SPACE
#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RNG = np.random.default_rng(20240229)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_FACTORS = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            _POWERS[name] = np.multiply.accumulate(powers)
    return _POWERS["up"], _POWERS["down"]


@dataclass
class Words:
    """Words of the texts ``first`` to ``first + len(bounds) - 2`` of a batch.

    Text i of the slice owns the words ``bounds[i]:bounds[i + 1]``; ``starts``
    and ``ends`` index ``data``, and ``offsets`` delimits the texts in it.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first text, bytes, offsets) for runs of texts of about ``limit`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1
        hi = min(max(hi, lo + 1), n)
        yield lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def words_of(column: pa.Array, inside: np.ndarray = PRINTED, lower: bool = True) -> Iterator[Words]:
    """The words of every text: longest runs of bytes for which ``inside`` is true."""
    for first, data, offsets in text_slices(column):
        data = LOWER[data] if lower else data
        n = len(data)
        word = inside[data]
        begins, stops = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        stops[:-1] &= ~word[1:]
        edges = offsets[(offsets > 0) & (offsets < n)]
        begins[edges] = word[edges]
        stops[edges - 1] = word[edges - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        up, down = _powers(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        yield Words(first, data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, and the range of each text's runs.

    A text with fewer than ``k`` words, but at least one, has one run: all of it.
    """
    sizes = np.diff(words.bounds)
    counts = np.where(sizes >= k, sizes - k + 1, (sizes > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(bounds[-1]) - bounds[text] + words.bounds[text]
    padded = np.concatenate([words.hashes, np.zeros(k, np.uint64)])
    short = sizes[text] < k
    total = np.where(short, sizes[text], k).astype(np.uint64)
    for j in range(k):
        part = padded[at + j] * _WORD_FACTORS[j]
        part[short & (sizes[text] <= j)] = 0
        total += part
    return mix(total), bounds
