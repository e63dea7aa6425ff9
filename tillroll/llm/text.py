"""Texts as numpy arrays: bytes, words and fingerprints of runs of them.

The functions work on one batch of rows inside a Spark task.  A batch keeps
all its texts in one byte array with the offsets of each text, so the work
on every byte or word is vectorised.  Null texts count as empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes that separate words: tab, line feed, vertical tab, form feed,
#: carriage return and space.
SEPARATORS = b"\t\n\x0b\x0c\r "

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 18

_is_space = np.zeros(256, dtype=bool)
_is_space[list(SEPARATORS)] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
#: A fixed random number for each byte value.
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)

_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * _BLOCK), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit number for each 64-bit number of x."""
    x = x + np.uint64((salt * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_batch(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n+1 offsets of its n texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z; other characters stay."""
    return _lower[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n+1 offsets of each text's words."""
    space = _is_space[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    full = offsets[:-1][np.diff(offsets) > 0]
    before[full] = True
    after[full[1:] - 1] = True
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def sums(codes: np.ndarray) -> np.ndarray:
    """Running sums from which `fingerprints` takes the value of any run of codes."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=out[1:])
    return out


def fingerprints(running: np.ndarray, starts: np.ndarray, ends: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit fingerprint of each run of codes from starts to ends."""
    return mix((running[ends] - running[starts]) * _power(_INVERSE, len(running))[starts], salt)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of every word."""
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + _BLOCK, side="right")))
        low, high = starts[a], ends[b - 1]
        out[a:b] = fingerprints(sums(_BYTE_CODES[data[low:high]]), starts[a:b] - low, ends[a:b] - low)
        a = b
    return out


def byte_codes(data: np.ndarray) -> np.ndarray:
    """The code of every byte, for fingerprints of byte runs."""
    return _BYTE_CODES[data]


def text_blocks(offsets: np.ndarray, most: int = _BLOCK):
    """Ranges of whole texts (first, last) with about `most` units in each."""
    a, n = 0, len(offsets) - 1
    while a < n:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + most, side="right")) - 1)
        yield a, min(b, n)
        a = b
