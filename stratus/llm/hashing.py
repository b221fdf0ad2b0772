"""Vectorised hashing of words and word sequences, over the bytes of Arrow text columns.

Words are maximal runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D.  A
word's 64-bit hash is a polynomial in its bytes, read off running sums, so no Python
string is made; sequences hash the same way over their words' hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is hashed alone.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64)
_LOWER = _BYTE.copy()
_LOWER[0x41:0x5B] = _BYTE[0x61:0x7B]
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        _powers = np.full(size, _BASE, np.uint64)
        _inverses = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        _powers[0] = _inverses[0] = 1
        np.cumprod(_powers, out=_powers)
        np.cumprod(_inverses, out=_inverses)
    return _powers[:n], _inverses[:n]


def _running(values: np.ndarray) -> np.ndarray:
    """Sums s such that run_hash(s, a, b) hashes values[a:b] wherever the run stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_tables(len(values))[0], out=sums[1:])
    return sums


def _run_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[start:end]``, wherever it stands."""
    return _run_hash(_running(values), starts, ends)


@dataclass
class Words:
    """The words of texts ``first`` to ``last`` of a column; text i holds words
    ``bounds[i - first]`` to ``bounds[i - first + 1]`` and the bytes of ``data`` between the
    same two ``cuts``."""

    first: int
    last: int
    data: np.ndarray
    cuts: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    byte_sums: np.ndarray

    def prefix_hashes(self, n: int) -> np.ndarray:
        """Hashes of the first ``n`` bytes of each word (shorter words: the whole word)."""
        return _run_hash(self.byte_sums, self.starts, np.minimum(self.starts + n, self.ends))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes between ``starts`` and ``ends``."""
        return _run_hash(self.byte_sums, starts, ends)

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i - self.first] : self.bounds[i - self.first + 1]]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a text column; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return offsets, np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def text_slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(first, last) of consecutive texts that hold ``most`` bytes or fewer, or one longer text."""
    first, texts = 0, len(offsets) - 1
    while first < texts:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(first + 1, last), texts)
        yield first, last
        first = last


def hashed_words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Hash the words of all ``texts``, some texts at a time; ``lower`` equates A-Z with a-z."""
    if not len(texts):
        return
    offsets, data = text_buffers(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        part = data[offsets[first] : offsets[last]]
        cuts = offsets[first : last + 1] - offsets[first]
        black = ~_SPACE[part]
        begins, stops = black.copy(), black.copy()
        inner = cuts[(cuts > 0) & (cuts < len(part))]
        joined = black[1:] & black[:-1]
        joined[inner - 1] = False
        begins[1:] &= ~joined
        stops[:-1] &= ~joined
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        sums = _running((_LOWER if lower else _BYTE)[part])
        yield Words(first, last, part, cuts, np.searchsorted(starts, cuts), _run_hash(sums, starts, ends), starts, ends, sums)
        first = last


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    starts = np.arange(len(words) - n + 1)
    return _run_hash(_running(words), starts, starts + n)
