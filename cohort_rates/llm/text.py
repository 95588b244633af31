"""Words of many texts at once, as 64-bit hashes in numpy arrays.

The texts of an Arrow batch lie in one run of UTF-8 bytes. Word borders, and a polynomial
hash of each word, come from a few passes over those bytes, so no word becomes a Python
object. Equal words always have equal hashes, on any machine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of uint64 that spreads every input bit over all output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


@dataclass
class Words:
    """Words of texts 0..n-1; those of text i are offsets[i]:offsets[i+1]."""

    hashes: np.ndarray  # uint64 for each word
    offsets: np.ndarray
    starts: np.ndarray  # first byte of each word in `data`
    ends: np.ndarray  # the byte after it
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """The words of each text: its longest runs of bytes that are no `separators`.

    With `lower`, A-Z count as a-z. A null text has no words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    spans = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[spans[0] : spans[-1]]
    spans = spans - spans[0]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    values = _VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    inside, edge = inside[data], np.zeros(len(data) + 1, bool)
    edge[spans] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    starts = np.flatnonzero(inside & ~before) if len(data) else np.zeros(0, np.int64)
    ends = np.flatnonzero(inside & ~after) + 1 if len(data) else np.zeros(0, np.int64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts])
    return Words(hashes, np.searchsorted(starts, spans), starts, ends, data)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` consecutive words; element i starts at word i."""
    n = max(0, len(hashes) - length + 1)
    total = np.full(n, length, np.uint64)
    weights = mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(length):
        total += hashes[k : k + n] * weights[k]
    return mix(total)


def sequence_starts(w: Words, length: int) -> np.ndarray:
    """The words at which a run of `length` words of one text starts."""
    last = np.repeat(w.offsets[1:], w.counts)
    return np.flatnonzero(np.arange(len(last)) + length <= last)
