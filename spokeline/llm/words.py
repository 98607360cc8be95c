"""Words of many texts at once, as arrays.

A *word* is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, taken as it stands.  The texts of an Arrow
column lie in one buffer, so splitting and hashing them are array operations
over that buffer rather than a loop over documents.
"""

from __future__ import annotations

import ctypes
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes hashed together; bounds the working memory beside the text itself.
_CHUNK = 1 << 18

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = [_rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2)]
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_MASK = (1 << 64) - 1


def release_memory() -> None:
    """Give freed memory back to the machine; Spark keeps its Python workers, and what they hold, for later tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library; NumPy's arrays lie in its heap
    if trim:
        trim(0)


@dataclass
class Words:
    """``data[starts[i]:ends[i]]`` is word i; document d holds words ``first[d]`` up to ``first[d + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_buffer(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    offsets = offsets.astype(np.int64)
    raw = column.buffers()[2] if len(column) else None
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw is not None and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(column, lower: bool = False) -> Words:
    """The words of every row of a string column; ``lower`` maps A-Z to a-z."""
    data, offsets = text_buffer(column)
    if lower:
        data = _LOWER[data]
    n = len(data)
    # a word also ends where its document ends, though the next begins at once
    inside = np.zeros(n + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[:n])
    before = np.zeros(n + 1, dtype=bool)
    before[1:] = inside[:n]
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def fold_words(column, fold: np.ndarray) -> Words:
    """Words of another kind: ``fold`` maps each of the 256 bytes to what it counts as, those of no word to a space."""
    data, offsets = text_buffer(column)
    return split_words(pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(fold[data])]))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, dtype=np.uint64)
    out[:1] = 1
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


_cached: dict[int, np.ndarray] = {}


def _table(base: int, n: int) -> np.ndarray:
    """The first n powers of a base modulo 2**64, kept for the common sizes."""
    if n > 2 * _CHUNK:
        return _powers(base, n)
    if base not in _cached:
        _cached[base] = _powers(base, 2 * _CHUNK)
    return _cached[base][:n]


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result."""
    h = h ^ (h >> np.uint64(32))  # a copy, which the rest may change
    for _ in range(2):
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
    return h


def hash_words(words: Words, kind: int = 0) -> np.ndarray:
    """A 64-bit hash of each word's bytes; ``kind`` 0 and 1 are independent."""
    base, values = _BASES[kind], _BYTE_VALUES[kind]
    out = np.empty(len(words.starts), dtype=np.uint64)
    at = 0
    while at < len(out):
        origin = words.starts[at]
        upto = max(at + 1, int(np.searchsorted(words.ends, origin + _CHUNK)))
        span = words.data[origin : words.ends[upto - 1]]
        sums = np.zeros(len(span) + 1, dtype=np.uint64)
        np.cumsum(values[span] * _table(base, len(span)), out=sums[1:])
        starts = words.starts[at:upto] - origin
        out[at:upto] = (sums[words.ends[at:upto] - origin] - sums[starts]) * _table(_inverse(base), len(span))[starts]
        at = upto
    return mix(out)


def running_hash(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """At each place i a hash of the bytes from ``begins[i]`` up to, not including, i."""
    base, values = _BASES[0], _BYTE_VALUES[0]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * _table(base, len(data)), out=sums[1:])
    return (sums[:-1] - sums[begins]) * _table(_inverse(base), len(data))[begins]


def hash_windows(hashes: np.ndarray, length: int, kind: int = 0) -> np.ndarray:
    """A hash of every run of ``length`` consecutive word hashes; result i starts at word i.

    Runs are taken over the whole array: the caller leaves out those that
    cross from one document into the next.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    base = _BASES[1 - kind]
    out = np.empty(n, dtype=np.uint64)
    for at in range(0, n, _CHUNK):
        part = hashes[at : min(at + _CHUNK, n) + length - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * _table(base, len(part)), out=sums[1:])
        m = len(part) - length + 1
        out[at : at + m] = (sums[length:] - sums[:m]) * _table(_inverse(base), m)
    return mix(out)


def window_starts(words: Words, length: int) -> np.ndarray:
    """Positions at which a run of ``length`` words lies within one document."""
    n = len(words.starts)
    last = np.repeat(words.first[1:], words.counts) - length
    return np.flatnonzero(np.arange(n) <= last)
