"""Word positions and hashes of text columns, computed on UTF-8 bytes with numpy.

Words are runs of anything but ASCII white space. All texts of a slice are
hashed together: a prefix sum of ``value * base**position`` gives the hash of
any span of bytes or words by one subtraction, so spans of 5 or 50 words cost
the same. Slices hold a bounded number of bytes, or one text if it is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """Words of consecutive texts: bytes, byte spans, hashes, and each text's range of words."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spans(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``length`` words that lies in one text."""
        last = np.repeat(self.bounds[1:], self.counts)
        at = np.flatnonzero(np.arange(len(self.hashes)) + length <= last)
        return at, span_hashes(self.hashes, at, at + length)

    def whole(self) -> np.ndarray:
        """One hash for each text's whole word sequence."""
        return span_hashes(self.hashes, self.bounds[:-1], self.bounds[1:])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(1 << max(size - 1, 1).bit_length(), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` for each span; equal spans hash alike wherever they lie."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values))[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(values) + 1)[starts])


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Consecutive parts of ``texts`` with their bytes and offsets; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        own = offsets[first : last + 1]
        yield texts.slice(first, last - first), data[own[0] : own[-1]], own - own[0]
        first = last


def hashed_words(texts: pa.Array) -> Iterator[Words]:
    """``Words`` of slices of ``texts`` in order."""
    for _, data, offsets in text_slices(texts):
        yield _words(data, offsets)


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    solid = ~_IS_SPACE[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    # Texts follow each other without a gap: a text's first byte opens a word, the byte before it closes one.
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = span_hashes(_BYTE_VALUES[data], starts, ends)
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))
