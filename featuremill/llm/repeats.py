"""Remove text that occurs more than once, found with merged Burrows-Wheeler orders.

Every string of LENGTH bytes is found through its anchor: the part of GRAM bytes that hashes
lowest in it.  Equal strings have equal anchors, so text around anchors that occur once is
never looked at again.  Around the others, the contexts of all shards are lined up at the
anchor and interleaved by a positional Burrows-Wheeler transform: going from the last
column to the first, the order is refined by one preceding byte at a time, which keeps it
sorted by what follows.  With the order goes the column at which each context first differs
from its neighbour, so repeated strings show as neighbours that agree for LENGTH bytes, and
no suffix is sorted anew.

An anchor with more than CROWD different contexts would bring too much text together.  The
strings around it are counted by their hashes, which are spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.llm.packets import PACKET, answered, ask, pack, packets, unpack
from featuremill.llm.storage import stored
from featuremill.llm.textops import PIECE_BYTES, mix, pieces, position_hashes, span_hashes

LENGTH = 200
GRAM = 128
SLACK = LENGTH - GRAM
WIDTH = LENGTH + SLACK  # of a context with its anchor at column SLACK
BLOCK_BYTES = 8 << 20
PLACE_BITS = 28
CROWD = 4_096
ONCE, COPIED, LEADING, OPEN, CROWD_LEADING, CROWD_OPEN = range(6)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of many documents: ids, text sizes and texts."""
    from pyspark import TaskContext
    block, ids, sizes, texts, total = TaskContext.get().partitionId() << 32, [], [], [], 0

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([ids], pa.list_(pa.int64())), pa.array([pack(np.concatenate(sizes))]),
             pa.array([pack(np.frombuffer(b"".join(texts), np.uint8))])], ["block", "doc_ids", "sizes", "texts"])

    for batch, data, offsets in pieces(batches):
        ids += batch.column("doc_id").to_pylist()
        sizes.append(np.diff(offsets))
        texts.append(data.tobytes())
        total += len(data)
        if total >= BLOCK_BYTES:
            yield row()
            block, ids, sizes, texts, total = block + 1, [], [], [], 0
    if ids:
        yield row()


def anchors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows (anchor, first start, last start, anchor hash, context hash) that cover all strings of the texts.

    Each start of a string of LENGTH bytes belongs to the leftmost lowest part inside it.
    """
    starts = len(data) - LENGTH + 1
    if starts < 1:
        return np.zeros((0, 5), np.uint64)
    grams = position_hashes(data, GRAM)
    place = np.uint64((1 << PLACE_BITS) - 1)
    lowest = grams & ~place | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach <= SLACK:  # lowest[i] covers the `reach` parts from i on
        step = min(reach, SLACK + 1 - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    anchor = (lowest[:starts] & place).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:starts]
    inside = np.arange(starts) + LENGTH <= offsets[row + 1]
    edge = np.ones(starts + 1, bool)
    edge[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]) | (row[1:] != row[:-1])
    edge = np.flatnonzero(edge)
    first, last = edge[:-1], edge[1:] - 1
    keep = inside[first]
    first, last = first[keep], last[keep]
    anchor = anchor[first]
    context = span_hashes(data, first, last + LENGTH) ^ mix((anchor - first).astype(np.uint64))
    return np.column_stack([anchor.astype(np.uint64), first.astype(np.uint64), last.astype(np.uint64), grams[anchor], context])


class _Block:
    def __init__(self, row: dict):
        self.id, self.doc_ids = row["block"], row["doc_ids"]
        self.data = np.frombuffer(unpack(row["texts"]), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum(np.frombuffer(unpack(row["sizes"]), np.int64))])
        found, doc = [np.zeros((0, 5), np.uint64)], 0
        while doc < len(self.doc_ids):  # a few megabytes at a time
            end = max(int(np.searchsorted(self.offsets, self.offsets[doc] + PIECE_BYTES, side="right")) - 1, doc + 1)
            base = self.offsets[doc]
            part = anchors(self.data[base:self.offsets[end]], self.offsets[doc:end + 1] - base)
            part[:, :3] += np.uint64(base)
            found.append(part)
            doc = end
        found = np.concatenate(found)
        self.anchor, self.first, self.last = found[:, :3].astype(np.int64).T
        self.keys, self.contexts = found[:, 3].copy(), found[:, 4].copy()

    def open_contexts(self, answers: list[dict], parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What is known of each context, those whose text must be compared, and those whose strings are counted."""
        state = answered(answers, "anchor", self.keys, parts, "a", np.int8)
        return state, np.flatnonzero((state == LEADING) | (state == OPEN)), np.flatnonzero(state >= CROWD_LEADING)

    def strings(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every string of LENGTH bytes in these contexts."""
        starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        while len(which):  # about a megabyte at a time
            end = int(np.searchsorted(self.first[which], self.first[which[0]] + PIECE_BYTES - WIDTH))
            first, last, which = self.first[which[:end]], self.last[which[:end]], which[end:]
            many = last - first + 1
            start = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
            base = start[0]
            starts.append(start)
            hashes.append(span_hashes(self.data[base:start[-1] + LENGTH], start - base, start - base + LENGTH))
        return np.concatenate(starts), np.concatenate(hashes)

    def texts(self, which: np.ndarray) -> np.ndarray:
        """Contexts lined up at their anchors; 255, which is in no text, stands around them."""
        text = np.empty((len(which), WIDTH), np.uint8)
        for i in range(0, len(which), 2000):
            own = which[i:i + 2000]
            at = (self.anchor[own] - SLACK)[:, None] + np.arange(WIDTH)
            part = self.data[np.clip(at, 0, len(self.data) - 1)]
            part[(at < self.first[own][:, None]) | (at >= self.last[own][:, None] + LENGTH)] = 255
            text[i:i + 2000] = part
        return text


def _compare_hashes(_: str, keys: np.ndarray, a: bytes, __: bytes, crowd: int = CROWD):
    """For each context: whether its anchor or all of it occurs again, and whether to compare its text."""
    contexts = np.frombuffer(a, np.uint64)
    order = np.lexsort((contexts, keys))
    key, context = keys[order], contexts[order]
    new_key = np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]
    new = new_key | np.concatenate([[True], context[1:] != context[:-1]])[:len(key)]
    group, kind = np.cumsum(new_key) - 1, np.cumsum(new) - 1
    copies, kinds = np.bincount(kind), np.bincount(group[new])
    state = np.where(copies[kind] > 1, np.where(new & (kinds[group] > 1), LEADING, COPIED),
                     np.where(kinds[group] > 1, OPEN, ONCE)) if len(key) else np.zeros(0)
    if len(key):
        state = np.where((state >= LEADING) & (kinds[group] > crowd), state + CROWD_LEADING - LEADING, state)
    out = np.zeros(len(keys), np.int8)
    out[order] = state
    return out, np.zeros(len(keys), np.int8), None


def repeated_starts(texts: np.ndarray) -> np.ndarray:
    """Which strings of LENGTH bytes occur in another context at the same column.

    `texts` has a row per context; the result a row per context and a column per start.
    """
    columns = np.ascontiguousarray(texts.T)
    width, n = columns.shape
    order = np.arange(n)
    differs = np.full(n + 1, width)  # column where each context first differs from the one before it
    found = np.zeros((max(width - LENGTH + 1, 0), n), bool)
    for column in range(width - 1, -1, -1):
        letters = columns[column][order]
        moved = np.argsort(letters, kind="stable")
        letters = letters[moved]
        spans = np.empty(2 * n, np.int64)
        spans[0], spans[2::2], spans[1::2] = 0, moved[:-1] + 1, moved + 1
        same = np.concatenate([[False], letters[1:] == letters[:-1]])
        spans[::2][~same] = moved[~same]
        differs[:n] = np.where(same, np.minimum.reduceat(differs, spans)[::2], column)
        order = order[moved]
        if column < len(found):
            equal = np.flatnonzero(differs[:n] >= column + LENGTH)
            found[column][order[equal]] = True
            found[column][order[equal - 1]] = True
    return found.T


def _compare_texts(kind: str, keys: np.ndarray, a: bytes, __: bytes):
    """Which strings of each context occur again or, for the kind "string", which of the hashed strings do."""
    if kind == "string":
        _, place = np.unique(keys, return_inverse=True)
        again = np.bincount(place, np.frombuffer(a, np.uint8))[place] > 1 if len(keys) else np.zeros(0, bool)
        return again, np.zeros(len(keys), np.int8), None
    found = repeated_starts(np.frombuffer(a, np.uint8).reshape(-1, WIDTH)) if len(keys) else np.zeros((0, SLACK + 1), bool)
    return np.packbits(found, axis=1), np.zeros(len(keys), np.int8), None


def remove_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of each document without repeated text.

    `docs` has doc_id and text.  A byte goes if a string of 200 bytes that covers it also
    starts anywhere else, in the same document or another; overlaps count, and strings are
    judged on the whole input.  A null text is empty.  Shorter texts are never cut.
    `crowd` is the number of different contexts of one anchor up to which their texts are
    compared in one task; it does not change the result.
    """
    return _cut(docs, False, crowd)


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, kept): the remaining bytes of each document, as `remove_repeats` counts them."""
    return _cut(docs, True)


def _cut(docs: DataFrame, texts: bool, crowd: int = CROWD) -> DataFrame:
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _blocks, "block long, doc_ids array<long>, sizes binary, texts binary"), "text-blocks")

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = _Block(batch.slice(i, 1).to_pylist()[0])
                yield packets(block.id, "anchor", parts, block.keys, block.contexts)

    states = ask(blocks.mapInArrow(list_anchors, PACKET), partial(_compare_hashes, crowd=crowd), "anchor-states")

    def send(_, left: pa.Table, right: pa.Table) -> pa.Table:
        out, answers = [], right.to_pylist()
        for block in map(_Block, left.to_pylist()):
            _, which, crowded = block.open_contexts(answers, parts)
            out.append(packets(block.id, "text", parts, block.keys[which], block.texts(which)))
            if len(crowded):
                strings, many = np.unique(block.strings(crowded)[1], return_counts=True)
                out.append(packets(block.id, "string", parts, strings, np.minimum(many, 2).astype(np.uint8)))
        return pa.Table.from_batches(out)

    compared = ask(blocks.groupBy("block").cogroup(states.groupBy("block")).applyInArrow(send, PACKET),
                   _compare_texts, "context-repeats")

    def cut(_, left: pa.Table, right: pa.Table) -> pa.Table:
        out, answers = [], right.to_pylist()
        for block in map(_Block, left.to_pylist()):
            state, which, crowded = block.open_contexts(answers, parts)
            change = np.zeros(len(block.data) + LENGTH + 1, np.int32)
            copied = np.isin(state, (COPIED, LEADING, CROWD_LEADING))
            np.add.at(change, block.first[copied], 1)
            np.add.at(change, block.last[copied] + LENGTH, -1)
            bits = answered(answers, "text", block.keys[which], parts, "a", np.dtype((np.uint8, -(-(SLACK + 1) // 8))))
            context, column = np.nonzero(np.unpackbits(bits, axis=1, count=SLACK + 1))
            context = which[context]
            start = block.anchor[context] - SLACK + column
            start = start[(start >= block.first[context]) & (start <= block.last[context])]  # not around the context
            np.add.at(change, start, 1)
            np.add.at(change, start + LENGTH, -1)
            if len(crowded):
                start, hashed = block.strings(crowded)
                strings, place = np.unique(hashed, return_inverse=True)
                start = start[answered(answers, "string", strings, parts, "a", bool)[place]]
                np.add.at(change, start, 1)
                np.add.at(change, start + LENGTH, -1)
            gone = np.cumsum(change)[:len(block.data)] > 0
            rows = []
            for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True):
                own = gone[a:b]
                kept = block.data[a:b][~own].tobytes()
                spans = int(own[:1].sum()) + int((own[1:] & ~own[:-1]).sum())
                rows.append((kept,) if texts else (b - a, int(own.sum()), spans, hashlib.sha256(kept).hexdigest()))
            names = ["kept"] if texts else ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
            out.append(pa.RecordBatch.from_arrays(
                [pa.array(block.doc_ids, pa.int64()), *[pa.array(x) for x in zip(*rows, strict=True)]], ["doc_id", *names]))
        return pa.Table.from_batches(out)

    schema = "doc_id long, " + ("kept binary" if texts else "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return blocks.groupBy("block").cogroup(states.union(compared).groupBy("block")).applyInArrow(cut, schema)


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages of 200 bytes or more that occur more than once."""
    return remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
