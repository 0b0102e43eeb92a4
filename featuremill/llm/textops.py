"""Vectorised text work inside Spark tasks: words, n-grams and their 64-bit hashes.

Texts arrive as Arrow batches.  They are cut into pieces of about a megabyte (one
very long text stays whole), so a task's memory does not follow the batch size.
Hashes depend on content alone and are the same in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]
_LOWER_BYTES = _LOWER.astype(np.uint8)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # masks of the first n of eight bytes
LONG_WORD = 512
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors, dtype=np.uint64)
    return _powers[0], _powers[1]


def text_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each row; a null is an empty text."""
    column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.dtype(np.int64 if pa.types.is_large_string(column.type) else np.int32)
    offsets = np.frombuffer(column.buffers()[1], kind, len(column) + 1, column.offset * kind.itemsize)
    offsets = offsets.astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows whose texts hold about `limit` bytes: (rows, text bytes, row offsets)."""
    for batch in batches:
        data, offsets = text_arrays(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield (batch.slice(row, end - row), data[offsets[row]:offsets[end]],
                   offsets[row:end + 1] - offsets[row])
            row = end


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each word; with `lower`, A-Z count as a-z.

    Takes eight bytes at a time through two chains that scramble them differently, so words
    of a regular build do not cancel out as they can in a sum of powers.  Time grows with the
    words' total length, so spans that overlap a lot are better off with `span_hashes`.
    """
    if lower:
        data = _LOWER_BYTES[data]
    size = ends - starts
    eight = np.ndarray((len(data) + 1,), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    one = size.astype(np.uint64) * _U(_BASE)
    two = ~one
    live = np.flatnonzero((size > 0) & (size <= LONG_WORD))
    at, left = starts[live], size[live]
    while len(live):
        part = eight[at] & _FIRST_BYTES[np.minimum(left, 8)]
        one[live] = mix(one[live] ^ part)
        two[live] = mix(two[live] + part * _U(0xC2B2AE3D27D4EB4F))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    out = mix(one ^ (two >> _U(1)))
    for i in np.flatnonzero(size > LONG_WORD):
        out[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; with `lower`, A-Z count as a-z."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def position_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the `size` bytes from each position on."""
    n = len(data) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * down[:n])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between ASCII white space, A-Z lowered, and where each row's begin.

    Row i owns the words `bounds[i]:bounds[i + 1]`.
    """
    inside = ~_IS_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False  # no word runs on from one row into the next
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return word_hashes(data, starts, ends, lower=True), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct `size`-word shingles of each row, ordered by hash, and where each row's begin.

    A row with fewer words has its whole sequence as its one shingle; a row without words has none.
    """
    rows = len(bounds) - 1
    counts = np.diff(bounds)
    row = np.repeat(np.arange(rows), counts)
    n = max(len(hashes) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total += hashes[j:j + n] * _U((_BASE * (2 * j + 3)) % (1 << 64) | 1)
    whole = np.arange(n) + size <= bounds[1:][row[:n]]
    out, out_row = [mix(total[whole])], [row[:n][whole]]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = hashes[bounds[i]:bounds[i + 1]]
        out.append(mix(np.array([sum(int(h) * (2 * j + 5) for j, h in enumerate(own)) % (1 << 64)], np.uint64)
                       + _U(len(own))))
        out_row.append(np.array([i]))
    values, owner = np.concatenate(out), np.concatenate(out_row)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    first = np.ones(len(values), bool)
    first[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[first], owner[first]
    return values, np.searchsorted(owner, np.arange(rows + 1))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut batches sorted by `key` into tables that never split a key's rows."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut or (kept and kept[-1].column(key)[-1].as_py() != keys[0]):
            done = kept + ([batch.slice(0, cut)] if cut else [])
            yield pa.Table.from_batches(done)
            kept = []
        kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept)
