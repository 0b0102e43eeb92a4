"""Find documents that hold passages of benchmark items, edited or not.

Benchmark items are cut into segments of 128 characters that start every 8, so a verbatim
part of 128 or more is found wherever it begins, and every part of 135 or more holds a whole
segment, which is found with up to 6 edits.  An item of up to 128 characters is one segment.
Items of fewer than 35 characters are found without edits, and those of fewer than 16 only
between characters that are neither letters nor digits.

A text region within `e` edits of a segment of m characters shares at least
m - q + 1 - q * e of its q-grams, and their offsets differ by at most e.  So shared q-grams
are counted in overlapping bands of offsets (diagonals); bands with enough of them are kept
and aligned in full.

A q-gram that recurs within a segment's length, as in a ruled line, would pair each of its
places in a text with each in the segment.  Such q-grams are left out and the bound is lowered
by their number.  For segments that consist mostly of them, the bound instead counts places
of a text that hold any q-gram of the segment, whatever their offsets.

Letters A-Z count as a-z and any ASCII white space as a space.  Characters are UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.llm.textops import pieces

Q = 16
SEGMENT = 128
STRIDE = 8
EDIT_SHARE = 0.05
BLOCK_BYTES = 6_400_000  # of items that one pass over the documents looks for
SEARCHED = 1 << 18  # bytes of text taken at once
PART = 1 << 16  # bytes whose q-grams are counted at once
OVERLAP = 2 * SEGMENT  # of neighbouring parts; more than any match
TABLE_BITS = 22
ALIGNED = 20_000  # candidates aligned at once

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[0x09:0x0E] = 0x20
_IN_WORD = np.zeros(256, bool)  # bytes of letters and digits
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the q-gram at each position."""
    n = len(data) - Q + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((n + 8,), "<u8", np.ascontiguousarray(data), strides=(1,))
    return eight[:n] * np.uint64(0x9E3779B97F4A7C15) + eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F)


def _spread(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of the ranges `first[i]:end[i]`, and the i that it belongs to."""
    many = end - first
    ends = np.cumsum(many)
    return np.repeat(np.arange(len(many)), many), np.repeat(first - ends + many, many) + np.arange(ends[-1] if len(ends) else 0)


def _parts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end) of stretches to search: whole texts, or overlapping parts of long ones."""
    sizes = np.diff(offsets)
    many = np.maximum(-(-(sizes - OVERLAP) // (PART - OVERLAP)), 1)
    row, part = _spread(np.zeros_like(many), many)
    start = offsets[row] + part * (PART - OVERLAP)
    return row, start, np.minimum(start + PART, offsets[row + 1])


@dataclass
class SegmentIndex:
    """Benchmark items one after the other, their segments, and where each q-gram occurs in them."""

    data: np.ndarray
    items: np.ndarray  # item id of each segment
    starts: np.ndarray  # of segments in `data`, ascending
    sizes: np.ndarray
    leading: np.ndarray  # first segment of the same item
    edits: np.ndarray  # edits allowed
    shared: np.ndarray  # q-grams that a match must share; of repetitive segments places, of others q-grams that do not recur
    grams: np.ndarray  # distinct, sorted; without those that recur, and with an end mark that occurs nowhere
    bounds: np.ndarray
    places: np.ndarray
    repetitive: np.ndarray  # for each segment
    members: np.ndarray  # q-grams of repetitive segments, sorted
    holders: np.ndarray  # the segment of each of them
    table: np.ndarray

    @classmethod
    def build(cls, found: list[tuple[int, np.ndarray]]) -> SegmentIndex:
        """Index items of at least 16 characters.  Equal segments of an item are kept once."""
        lengths = np.array([len(t) for _, t in found])
        begins = np.cumsum(lengths) - lengths
        own = []
        for _, text in found:
            last, raw = max(len(text) - SEGMENT, 0), text.tobytes()
            distinct: dict = {}
            for start in (*range(0, last, STRIDE), last):
                distinct.setdefault(raw[start:start + SEGMENT], start)
            own.append(np.array([*distinct.values()]))
        many = np.array([len(x) for x in own])
        starts = np.concatenate(own) + np.repeat(begins, many)
        size = np.repeat(np.minimum(lengths, SEGMENT), many)
        edits = np.maximum(np.minimum((size * EDIT_SHARE).astype(int), (size - Q - 3) // Q), 0)
        flat = np.concatenate([_grams(t) for _, t in found])
        place = np.concatenate([b + np.arange(n - Q + 1) for b, n in zip(begins, lengths, strict=True)])
        order = np.argsort(flat, kind="stable")
        flat, place = flat[order], place[order]
        near = (flat[1:] == flat[:-1]) & (np.diff(place) <= SEGMENT - Q)
        recurs = np.append(near, False) | np.append(False, near)
        total = np.zeros(int(lengths.sum()) + 1, np.int64)
        total[place[recurs] + 1] = 1
        total = np.cumsum(total)
        shared = size - Q + 1 - Q * edits
        single = shared - (total[starts + size - Q + 1] - total[starts])
        repetitive = single < 1

        data = np.concatenate([t for _, t in found])
        holder, member = _spread(starts[repetitive], (starts + size - Q + 1)[repetitive])
        pairs = np.unique(np.rec.fromarrays([_grams(data)[member], np.flatnonzero(repetitive)[holder]], names="gram,segment"))
        values, bounds = np.unique(flat[~recurs], return_index=True)
        table = np.zeros(1 << TABLE_BITS, bool)
        for known in (values, pairs["gram"]):
            table[(known >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = True
        usual = int((~recurs).sum())
        return cls(data, np.repeat([i for i, _ in found], many), starts, size, np.repeat(np.cumsum(many) - many, many), edits,
                   np.where(repetitive, shared, single), np.append(values, np.uint64(2**64 - 1)), np.append(bounds, [usual, usual]),
                   place[~recurs], repetitive, pairs["gram"].copy(), pairs["segment"].copy(), table)

    def _banded(self, at, hashed, row, begin) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, segment, band) with enough shared q-grams, for segments whose q-grams rarely recur."""
        entry = np.searchsorted(self.grams, hashed)
        same = self.grams[entry] == hashed
        at, entry, row, begin = at[same], entry[same], row[same], begin[same]
        which, posting = _spread(self.bounds[entry], self.bounds[entry + 1])
        place = self.places[posting]
        last = np.searchsorted(self.starts, place, side="right")
        first = np.maximum(np.searchsorted(self.starts, place - (SEGMENT - Q)), self.leading[last - 1])
        pair, segment = _spread(first, last)
        usual = ~self.repetitive[segment]
        pair, segment = pair[usual], segment[usual]
        which = which[pair]
        band = (at[which] - begin[which] - place[pair] + self.starts[segment] + SEGMENT) // (self.edits[segment] + 1)
        return self._enough(row[which], segment, band)

    def _crowded(self, at, hashed, row, begin) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, segment, band) for repetitive segments: all bands that begin where enough places hold their q-grams."""
        first, last = (np.searchsorted(self.members, hashed, side=side) for side in ("left", "right"))
        which, entry = _spread(first, last)
        row, segment, block = self._enough(row[which], self.holders[entry], (at - begin)[which] // SEGMENT + 1)
        step = self.edits[segment] + 1
        from_band = (block - 1) * SEGMENT // step + SEGMENT // step - 1
        pair, half = _spread(from_band // 2, (from_band + SEGMENT // step + 3) // 2 + 1)
        return row[pair], segment[pair], 2 * half

    def _enough(self, row, segment, band) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bands that, with the next one, hold as many hits as a match must share."""
        bands = int(band.max(initial=0)) + 1
        key = (row * len(self.starts) + segment) * bands + band
        key, count = np.unique(np.concatenate([key, key - 1]), return_counts=True)
        pair, band = key // bands, key % bands
        row, segment = pair // len(self.starts), pair % len(self.starts)
        enough = count >= self.shared[segment]
        return row[enough], segment[enough], band[enough]

    def search(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows (row, segment, edits, start) of every segment found in the texts."""
        data = _FOLDED[data]
        owner, begins, ends = _parts(offsets)
        out = [np.zeros((0, 4), np.int64)]
        for some in np.split(np.arange(len(owner)), np.flatnonzero(np.diff(begins // PART)) + 1):
            if len(some):
                out.append(self._search_parts(data, offsets, owner[some], begins[some], ends[some]))
        return np.concatenate(out)

    def _search_parts(self, data, offsets, owner, begins, ends) -> np.ndarray:
        part, at = _spread(begins, np.maximum(ends - Q + 1, begins))
        hashed = _grams(data[begins[0]:ends[-1]])[at - begins[0]] if len(at) else np.zeros(0, np.uint64)
        known = self.table[(hashed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
        hits = at[known], hashed[known], part[known], begins[part[known]]
        part, segment, band = (np.concatenate(both) for both in zip(self._banded(*hits), self._crowded(*hits), strict=True))
        start = begins[part] + band * (self.edits[segment] + 1) - SEGMENT
        row, size = owner[part], self.sizes[segment]
        out = [np.zeros((0, 4), np.int64)]
        for m in np.unique(size):
            for own in np.array_split(np.flatnonzero(size == m), -(-int((size == m).sum()) // ALIGNED)):
                edits, first = self._align(data, offsets, row[own], segment[own], start[own], int(m))
                good = edits <= self.edits[segment[own]]
                out.append(np.column_stack([row[own], segment[own], edits, first - offsets[row[own]]])[good])
        return np.concatenate(out)

    def _align(self, data, offsets, row, segment, start, m) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits between each segment and any part of its band, and about where that begins."""
        most = int(self.edits[segment].max())
        width = 2 * (most + 1) + 2 * most + 1
        where = (start - most)[:, None] + np.arange(m + width)
        outside = (where < offsets[row][:, None]) | (where >= offsets[row + 1][:, None])
        text = data[np.clip(where, 0, len(data) - 1)]
        text[outside] = 255  # never part of a text
        pattern = self.data[self.starts[segment][:, None] + np.arange(m)]
        both = np.ascontiguousarray(np.column_stack([text, pattern]))  # equal pairs, as along a ruled line, are aligned once
        _, kept, same = np.unique(both.view(f"V{both.shape[1]}").ravel(), return_index=True, return_inverse=True)
        text, pattern = text[kept], pattern[kept]
        slope = np.arange(width, dtype=np.int16)
        cost = np.zeros((len(kept), width), np.int16)
        for i in range(m):
            new = cost + (text[:, i:i + width] != pattern[:, i:i + 1])
            new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(new - slope, axis=1) + slope
        best = cost.argmin(1)
        fewest = cost[np.arange(len(kept)), best].astype(np.int64)
        return fewest[same], np.maximum(start - most + best[same], offsets[row])


@dataclass
class ShortIndex:
    """Benchmark items of fewer than 16 characters, found where they stand as whole words."""

    items: np.ndarray
    known: dict  # by length: the items' hashes, sorted, and the number of each

    @classmethod
    def build(cls, found: list[tuple[int, np.ndarray]]) -> ShortIndex:
        known = {}
        for n in {len(t) for _, t in found}:
            own = [k for k, (_, t) in enumerate(found) if len(t) == n]
            hashed = np.array([_packed(found[k][1], n)[0] for k in own])
            order = np.lexsort((hashed[:, 1], hashed[:, 0]))
            known[n] = hashed[order], np.array(own)[order]
        return cls(np.array([i for i, _ in found]), known)

    def search(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows (row, item's number, 0, start) of every item found in the texts."""
        data = _FOLDED[data]
        edge = np.ones(len(data) + 1, bool)  # places where no word goes on
        edge[1:-1] = ~(_IN_WORD[data[1:]] & _IN_WORD[data[:-1]])
        edge[offsets] = True
        out = [np.zeros((0, 4), np.int64)]
        for n, (hashed, own) in self.known.items():
            at = np.flatnonzero(edge[:len(data) - n + 1] & edge[n:]) if len(data) >= n else np.zeros(0, np.int64)
            row = np.searchsorted(offsets, at, side="right") - 1
            inside = at + n <= offsets[row + 1]
            at, row = at[inside], row[inside]
            text = _packed(data, n)[at]
            first, last = (np.searchsorted(hashed[:, 0], text[:, 0], side=side) for side in ("left", "right"))
            which, entry = _spread(first, last)
            same = hashed[entry, 1] == text[which, 1]
            which, entry = which[same], entry[same]
            out.append(np.column_stack([row[which], own[entry], np.zeros(len(which), np.int64), at[which] - offsets[row[which]]]))
        return np.concatenate(out)


def _packed(data: np.ndarray, n: int) -> np.ndarray:
    """The n bytes from each position on, up to 16, as two numbers."""
    eight = np.ndarray((len(data) + 8,), "<u8", np.concatenate([data, np.zeros(16, np.uint8)]), strides=(1,))
    many = max(len(data) - n + 1, 0)
    masks = [np.uint64((1 << 8 * k) - 1) for k in (min(n, 8), max(n - 8, 0))]
    return np.column_stack([eight[:many] & masks[0], eight[8:8 + many] & masks[1]])


def index_benchmark(benchmark: DataFrame) -> list[SegmentIndex | ShortIndex]:
    """Indexes of all items, each of a bounded size.

    `benchmark` has item_id and text.  Null and blank items are left out, and so are those of
    fewer than 16 bytes without a letter or digit.  Each index costs one pass over the documents.
    """
    indexes: list = []
    long, short = (f"octet_length(text) >= {Q} and text rlike '[^ \\\\t-\\\\r]'",
                   f"octet_length(text) < {Q} and text rlike '[\\\\p{{L}}\\\\p{{N}}]'")
    for kind, chosen in ((SegmentIndex, long), (ShortIndex, short)):
        found, total = [], 0
        for item, text in benchmark.select("item_id", "text").where(
                f"item_id is not null and {chosen}").distinct().toLocalIterator():
            found.append((item, _FOLDED[np.frombuffer(text.encode(), np.uint8)]))
            total += len(found[-1][1])
            if total >= BLOCK_BYTES:
                indexes.append(kind.build(found))
                found, total = [], 0
        if found:
            indexes.append(kind.build(found))
    return indexes


def find_leaks(docs: DataFrame, indexes: list[SegmentIndex | ShortIndex]) -> DataFrame:
    """(doc_id, item_id, edits, start, segments) for each item of which a document holds a passage.

    `edits` is the fewest of any passage found, `start` about where the first begins in
    bytes, `segments` how many segments of the item were found.  Null texts hold nothing;
    repeated documents are reported each.
    """
    schema = "doc_id long, item_id long, edits long, start long, segments long"
    out = docs.sparkSession.createDataFrame([], schema)
    for index in indexes:
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch, data, offsets in pieces(batches, limit=SEARCHED):
                hit = sent.value.search(data, offsets)
                best: dict = {}
                for row, segment, edits, start in np.unique(hit, axis=0).tolist():
                    old = best.get(key := (row, int(sent.value.items[segment])), (edits, start, set()))
                    best[key] = (min(old[0], edits), min(old[1], start), old[2] | {segment})
                ids = batch.column("doc_id").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*values], pa.int64()) for values in
                     ([ids[r] for r, _ in best], [i for _, i in best], [v[0] for v in best.values()],
                      [v[1] for v in best.values()], [len(v[2]) for v in best.values()])],
                    ["doc_id", "item_id", "edits", "start", "segments"])

        out = out.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema))
    return out


def drop_leaks(docs: DataFrame, indexes: list[SegmentIndex | ShortIndex]) -> DataFrame:
    """The documents that hold no passage of any item, with all their columns."""
    for index in indexes:
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch, data, offsets in pieces(batches, limit=SEARCHED):
                clean = np.ones(batch.num_rows, bool)
                clean[sent.value.search(data, offsets)[:, 0]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def find_benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"),
                      index_benchmark(spark.read.parquet(f"{tables}/benchmark.parquet")))
