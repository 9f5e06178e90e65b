"""Word and shingle hashes of whole Arrow text columns, computed with NumPy.

A column's texts lie end to end in one byte buffer, so a prefix sum of
byte values times powers of an odd base gives the hash of every word by two
lookups, without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one step turns into arrays; a single longer text is its own step. A step takes about 45 times as
#: much memory in each Python worker, and larger steps aren't faster.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
SPACES = b" \t\n\v\f\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, base, dtype=np.uint64) for base in (_BASE, _INVERSE))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64, out=up), np.cumprod(down, dtype=np.uint64, out=down)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``length`` powers of the base and of its inverse. One table serves all blocks of common size."""
    return _powers(max(BLOCK_BYTES + 1, 1 << int(length).bit_length() if length > BLOCK_BYTES + 1 else 0))


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """P with P[j] - P[i] = sum of values[k] * base**k over i <= k < j."""
    up, _ = powers(len(values) + 1)
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of every span [start, end), equal for equal contents wherever they lie."""
    _, down = powers(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start])


def pieces(batch: pa.RecordBatch, sizes: np.ndarray, limit: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices whose ``sizes`` add up to ``limit`` at most; a single larger row is its own slice."""
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``limit`` bytes of text."""
    for batch in batches:
        texts = batch.column(text).cast(pa.large_string()).fill_null("")
        yield from pieces(batch, pc.binary_length(texts).to_numpy(zero_copy_only=False), limit)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and each text's bounds in them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]: bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """Words of many texts: their hashes, and each text's bounds among them."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def byte_classes(separators: bytes, letters_only: bool = False) -> np.ndarray:
    """True for each byte that separates words; letters_only: also for all ASCII but letters and digits."""
    out = np.zeros(256, dtype=bool)
    out[list(separators)] = True
    if letters_only:
        out |= np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
    return out


PLAIN = byte_classes(SPACES)
ALPHANUMERIC = byte_classes(SPACES, letters_only=True)


def word_places(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in the bytes of texts that lie end to end."""
    inside = ~separators[data]
    start, end = inside.copy(), inside.copy()
    first, last = bounds[:-1][np.diff(bounds) > 0], bounds[1:][np.diff(bounds) > 0] - 1
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    start[first], end[last] = inside[first], inside[last]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def words(column: pa.Array, separators: np.ndarray = PLAIN) -> Words:
    """Hash every word of every text."""
    data, bounds = text_bytes(column)
    starts, ends = word_places(data, bounds, separators)
    return Words(span_hash(prefix_hash(_BYTE_VALUES[data]), starts, ends), np.searchsorted(starts, bounds))


def word_texts(column: pa.Array, separators: np.ndarray = PLAIN) -> tuple[pa.Array, np.ndarray]:
    """Every word of every text, and each text's bounds among them."""
    data, bounds = text_bytes(column)
    starts, ends = word_places(data, bounds, separators)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[~separators[data]]))
    return found, np.searchsorted(starts, bounds)


def shingles(found: Words, size: int = 5) -> Words:
    """Hash every run of ``size`` words; a shorter text that has words is one shingle."""
    counts = found.counts
    each = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(each)])
    at = np.arange(bounds[-1]) + np.repeat(found.bounds[:-1] - bounds[:-1], each)
    end = np.repeat(found.bounds[1:], each)
    total = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        total += np.where(at + k < end, padded[at + k], np.uint64(0)) * np.uint64((_BASE * (2 * k + 3)) % (1 << 64))
    return Words(mix(total), bounds)
