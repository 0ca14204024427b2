"""Words of many texts at once, as numpy arrays of 64-bit hashes.

Texts arrive as Arrow string columns.  Their bytes are cut into words and hashed
with array operations, in slices of bounded size, so no Python object is made
per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2 ** 64)
_BYTE_CODES = np.random.default_rng(20).integers(0, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def giving_back(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) \
        -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` for ``mapInArrow``, whose process returns its free memory to the system when a task ends.

    Spark keeps Python processes for later tasks.  After large arrays, the C library would
    hold some 200 MB in each, also while other steps need the executor's memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim:
            trim(0)

    return run


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2^64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all 64."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class ByteHasher:
    """Hashes of byte ranges, from prefix sums of a polynomial."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(data):
            self.up, self.down = powers(_MULTIPLIER, len(data) + 1), powers(_INVERSE, len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * self.up[:len(data)], out=sums[1:])
        return sums

    def ranges(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Unmixed hash of ``data[start:end]`` for every pair."""
        return (sums[end] - sums[start]) * self.down[start]


@dataclass
class Texts:
    """The bytes of some texts, one after the other; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, most_bytes: int = 1 << 20) -> Iterator[Texts]:
    """Whole texts in slices of about ``most_bytes`` (a longer text is a slice of its own); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        end = min(end, len(column))
        yield Texts(at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end


@dataclass
class Words:
    """Words of a slice of texts: byte ranges, hashes and, per text, the range of its words."""

    start: np.ndarray
    end: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def find_words(texts: Texts, hasher: ByteHasher, lower: bool) -> Words:
    """Runs of anything but ASCII white space; with ``lower``, A-Z hash as a-z."""
    inside = np.zeros(len(texts.data) + 2, dtype=bool)
    inside[1:-1] = ~SPACES[texts.data]
    begins = inside[1:-1] & ~inside[:-2]
    cuts = texts.bounds[1:-1]
    cuts = cuts[cuts < len(texts.data)]
    begins[cuts] = inside[1:-1][cuts]
    ends = inside[1:-1] & ~inside[2:]
    after = cuts[cuts > 0] - 1
    ends[after] = inside[1:-1][after]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = hasher.prefix(LOWER[texts.data] if lower else texts.data)
    return Words(start, end, mix(hasher.ranges(sums, start, end)), np.searchsorted(start, texts.bounds))


def window_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """Mixed hash of every run of ``length`` consecutive words, whatever text they belong to."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out *= np.uint64(_MULTIPLIER)
        out += codes[k:k + n]
    return mix(out)


def gather(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The pieces ``flat[start:start + length]``, one after the other."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(start - (ends - length), length)]
