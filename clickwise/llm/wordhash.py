"""Words and rolling hashes of whole Arrow batches of texts, computed with numpy.

A batch's texts lie end to end in one UTF-8 buffer.  Words, windows of words and
windows of bytes get 64-bit hashes from running sums, so no Python code runs per
word.  White space is ASCII only: the space and the bytes 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Most bytes of text hashed at once; a single longer text is hashed alone.
SLICE_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def is_space(data: np.ndarray) -> np.ndarray:
    """Whether each byte is ASCII white space."""
    return _IS_SPACE[data]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


_STEP = 1 << 19


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.size = base, 0

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > self.size:
            self.size = -(-n // _STEP) * _STEP
            self.up = self._series(self.base)
            self.down = self._series(_inverse(self.base))
        return self.up, self.down

    def _series(self, base: int) -> np.ndarray:
        steps = np.full(self.size, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)


_BYTE_POWERS = _Powers(0xD1342543DE82EF95)
_WORD_POWERS = _Powers(0xAF251AF3B0F025B5)


def _sums(values: np.ndarray, powers: _Powers) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of values times powers, with a leading 0, and the inverse powers."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums, down


def byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` bytes, by its first byte."""
    if len(data) < width:
        return np.zeros(0, dtype=np.uint64)
    sums, down = _sums(_BYTE_VALUE[data], _BYTE_POWERS)
    return mix((sums[width:] - sums[:-width]) * down[: len(data) - width + 1])


def byte_ranges(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each range of bytes, which may be of any length."""
    sums, down = _sums(_BYTE_VALUE[data], _BYTE_POWERS)
    return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))


def word_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` word hashes, by its first word."""
    if len(words) < width:
        return np.zeros(0, dtype=np.uint64)
    sums, down = _sums(words, _WORD_POWERS)
    return mix((sums[width:] - sums[:-width]) * down[: len(words) - width + 1])


@dataclass
class Texts:
    """Some texts end to end: their bytes, and where each text begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, lower: bool = False) -> Words:
        """Every word of every text, hashed; ``lower`` folds A to Z first."""
        data = _LOWER[self.data] if lower else self.data
        inside = np.empty(len(data) + 2, dtype=bool)
        inside[0] = inside[-1] = False
        np.logical_not(_IS_SPACE[data], out=inside[1:-1])
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        both = edges[inside[edges] & inside[edges + 1]]
        starts[both] = True
        ends[both - 1] = True
        begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return Words(byte_ranges(data, begin, end), begin, end, np.searchsorted(begin, self.offsets))


@dataclass
class Words:
    """Word hashes with their byte ranges; text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    def text_of(self) -> np.ndarray:
        """The number of the text that holds each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def whole_windows(offsets: np.ndarray, width: int, count: int) -> np.ndarray:
    """Whether each window start leaves the whole window inside one text."""
    ok = np.zeros(count + 1, dtype=np.int64)
    begin, end = offsets[:-1], offsets[1:] - width + 1
    long = end > begin
    np.add.at(ok, begin[long], 1)
    np.add.at(ok, end[long], -1)
    return np.cumsum(ok)[:count] > 0


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts in runs of at most ``limit`` bytes; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def covered(starts: np.ndarray, width: int, count: int) -> np.ndarray:
    """Which of ``count`` places lie in one of the windows that begin at ``starts``."""
    edges = np.zeros(count + width + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return np.cumsum(edges)[:count] > 0
