"""Word splitting and hashing over whole Arrow string columns with numpy.

The text operators read documents through ``mapInArrow``.  A string column
arrives as one byte buffer plus offsets, so words can be found and hashed for
thousands of documents at once without creating Python strings.  Hashes depend
on the bytes only: every task, executor and run gives a word the same value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space and the control characters tab to return.
WHITE_SPACE = b" \t\n\v\f\r"
#: Text handled at once; a longer single document is handled alone.
SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_values(count: int, seed: int) -> np.ndarray:
    """``count`` fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * _ODD + np.uint64(seed))


_BYTE_VALUES = random_values(256, 1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


def _inverse(odd: int) -> int:
    """Inverse of an odd number modulo 2**64."""
    x = odd
    for _ in range(6):
        x = x * (2 - odd * x) % (1 << 64)
    return x


_BASE = 0xD1342543DE82EF95
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions 0 to n - 1."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _inverse(_BASE))):
            factors = np.full(max(n, SLICE_BYTES), base, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of about ``limit`` bytes.

    Yields ``(first_row, end_row, data, bounds)``: the UTF-8 bytes of those
    rows, and where each row starts in them (one more bound than rows).  Null
    rows count as empty.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), n)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def byte_class(members: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SPACE_TABLE = byte_class(WHITE_SPACE)


def word_spans(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = _SPACE_TABLE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's first word.

    Words never reach over the border of two rows.
    """
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return starts, ends, np.searchsorted(starts, bounds)


def hash_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums from which :func:`span_hashes` takes its hashes; ``lower`` reads A-Z as a-z."""
    up, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * up[:len(data)], out=sums[1:])
    return sums


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False,
                sums: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; ``sums`` saves summing again for the same data."""
    _, down = _power_tables(len(data) + 1)
    sums = hash_sums(data, lower) if sums is None else sums
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64) * _ODD)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values, at the run's first position."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    if length <= 8:
        factors = random_values(length, 7 + length) | np.uint64(1)
        total = words[:n] * factors[0]
        for i in range(1, length):
            total += words[i:i + n] * factors[i]
        return mix(total)
    up, down = _power_tables(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[:n])
