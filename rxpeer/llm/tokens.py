"""Words, rolling hashes and packed columns over Arrow batches of texts.

A word is a maximal run of bytes other than space and the control characters
9 to 13. All functions work on the UTF-8 bytes of many texts at once, so a
task spends its time in numpy and never builds a Python object per word.

Strings are hashed by the Rabin-Karp polynomial over 64-bit random byte
codes, modulo 2**64: with prefix sums of code * BASE**position, the hash of any
substring costs one subtraction and one multiplication, whatever its length.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value (in a new array)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
#: Byte codes under which A-Z hash like a-z.
FOLDED = BYTES.copy()
FOLDED[65:91] = BYTES[97:123]


@functools.lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    # BASE**i and BASE**-i for i up to 2**bits; BASE is odd, so it has an inverse.
    up, down = (np.full((1 << bits) + 1, x, np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    # Slices of up to 2**21 items share one table, which each worker keeps.
    return _powers(max(21, (n - 1).bit_length()))


def free_memory() -> None:
    """Returns unused memory to the system: workers live on between tasks and would keep it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Sums from which `gram` takes the hash of any range of the codes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    up, _ = _powers_to(len(codes))
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return sums


def gram(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the ranges [start, end): equal ranges hash alike wherever they lie."""
    _, down = _powers_to(len(sums) - 1)
    return mix((sums[end] - sums[start]) * down[start])


def text_slices(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a text column into runs of whole rows of about `size` bytes.

    Yields (first row, byte bounds of each row from 0, bytes). A longer text
    makes a run of its own; a null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    rows = len(column)
    if not rows:
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + rows + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        to = min(to, rows)
        yield at, bounds[at:to + 1] - bounds[at], data[bounds[at]:bounds[to]]
        at = to


def word_ranges(data: np.ndarray, bounds: np.ndarray,
                gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): byte range of every word, and each text's first word number.

    gaps tells for each byte whether it separates words.
    """
    inside = ~gaps[data]
    cuts = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]
    stops[:-1] &= ~inside[1:]
    stops[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray = BYTES,
                gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): a 64-bit hash of every word, and each text's first word number."""
    starts, ends, first = word_ranges(data, bounds, gaps)
    return gram(prefix_sums(codes[data]), starts, ends), first


def owners(first: np.ndarray) -> np.ndarray:
    """The row number that each item belongs to, given each row's first item number."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def pack(values: np.ndarray) -> bytes:
    """The values with equal byte places side by side, which compresses well."""
    values = np.ascontiguousarray(values)
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(blobs: pa.ChunkedArray | list, dtype: type) -> np.ndarray:
    """The values of all packed blobs of a column, one after another."""
    size = np.dtype(dtype).itemsize
    parts = [np.frombuffer(b.as_buffer() if isinstance(b, pa.Scalar) else b, np.uint8)
             .reshape(size, -1).T for b in blobs]
    if not parts:
        return np.zeros(0, dtype)
    return np.ascontiguousarray(np.concatenate(parts)).view(dtype).ravel()


def runs(keys: np.ndarray) -> np.ndarray:
    """Bounds of the runs of equal neighbours: run i is [bounds[i], bounds[i + 1])."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of [start, start + length) for each pair, one after another."""
    total = int(lengths.sum())
    offsets = np.cumsum(lengths) - lengths
    return np.arange(total) - np.repeat(offsets - starts, lengths)
