"""Katz back-off language model over word pairs, scored on every document.

A pair seen at least twice keeps its Good-Turing discounted share of its history; the mass
left over goes to single words, scaled so that each history's probabilities add up to 1.

Documents are packed into blocks of about two million tokens.  A block asks for the counts
of its distinct words and pairs in packets, one for each partition of the n-gram table, and
the answer comes back in the packet's order.  So n-grams are compared once per block, and
no task holds more than one block or one partition of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.llm.langid import fold
from featuremill.llm.packets import PACKET, answered, ask, pack, packets, unpack
from featuremill.llm.storage import stored
from featuremill.llm.textops import mix, pieces, words

BLOCK_TOKENS = 2_000_000
LEAST_PAIR = 2  # times a pair must occur in training to be known
START, END = np.uint64(1), np.uint64(2)  # the context before a text, and the token after it


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of many documents: ids, held_out, token counts, distinct word hashes, tokens as their positions."""
    from pyspark import TaskContext
    block, ids, held, hashes, sizes, total = TaskContext.get().partitionId() << 32, [], [], [], [], 0

    def row() -> pa.RecordBatch:
        vocabulary, tokens = np.unique(np.concatenate([*hashes, [START]]), return_inverse=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([ids], pa.list_(pa.int64())), pa.array([held], pa.list_(pa.bool_())),
             *[pa.array([pack(x)]) for x in (np.concatenate(sizes), vocabulary, tokens[:-1].astype("<u4"))]],
            ["block", "doc_ids", "held_out", "sizes", "vocabulary", "tokens"])

    for batch, data, offsets in pieces(batches):
        found, bounds = words(data, offsets)
        hashes.append(np.insert(np.maximum(found, 3), bounds[1:], END))
        sizes.append(np.diff(bounds) + 1)
        ids += batch.column("doc_id").to_pylist()
        held += batch.column("held_out").to_pylist()
        total += len(hashes[-1])
        if total >= BLOCK_TOKENS:
            yield row()
            block, ids, held, hashes, sizes, total = block + 1, [], [], [], [], 0
    if ids:
        yield row()


class _Block:
    """A block's documents with their tokens, histories and distinct pairs."""

    def __init__(self, row: dict):
        self.id, self.doc_ids, self.held_out = row["block"], row["doc_ids"], np.array(row["held_out"], bool)
        self.sizes = np.frombuffer(unpack(row["sizes"]), np.int64)
        self.vocabulary = np.frombuffer(unpack(row["vocabulary"]), np.uint64)
        self.tokens = np.frombuffer(unpack(row["tokens"]), "<u4").astype(np.int64)
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.start = int(np.searchsorted(self.vocabulary, START))
        self.history = np.concatenate([[self.start], self.tokens[:-1]])
        self.history[np.cumsum(self.sizes)[:-1]] = self.start
        self.trained = ~self.held_out[self.doc]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pair hashes, the first token of each, and each token's pair."""
        both, first, pair = np.unique(self.history << 32 | self.tokens, return_index=True, return_inverse=True)
        return mix(self.vocabulary[both >> 32] * np.uint64(3) + mix(self.vocabulary[both & 0xFFFFFFFF])), first, pair

    def word_counts(self) -> np.ndarray:
        counts = np.bincount(self.tokens[self.trained], minlength=len(self.vocabulary))
        counts[self.start] = (~self.held_out).sum()  # how often the start is a history
        return counts


def _totals(kind: str, keys: np.ndarray, a: bytes, _: bytes):
    """Each key's count over all blocks, whether it stands in the first block that has it, and counts of counts."""
    distinct, first, place = np.unique(keys, return_index=True, return_inverse=True)
    total = np.bincount(place, np.frombuffer(a, np.int64), len(distinct)).astype(np.int64)
    known = total[(distinct != START) & (total > 0)]
    counts, many = np.unique(known, return_counts=True)
    if (distinct == START).any():
        counts, many = np.append(counts, -1), np.append(many, total[distinct == START])
    lead = np.zeros(len(keys), np.int8)
    lead[first] = 1
    return total[place], lead, (counts, many)


def _backoff(_: str, keys: np.ndarray, a: bytes, b: bytes):
    """Logarithm of each history's back-off weight, from the mass of its known pairs and of their words."""
    distinct, place = np.unique(keys, return_inverse=True)
    kept, words_kept = (np.bincount(place, np.frombuffer(x, np.float64), len(distinct)) for x in (a, b))
    weight = np.log10(np.maximum(1 - kept, 1e-12) / np.maximum(1 - words_kept, 1e-12))
    return weight[place], np.zeros(len(keys), np.int8), None


def good_turing(counts: np.ndarray, many: np.ndarray) -> float:
    """Exponent b of the line through the logarithms of counts of counts: n_r ~ r ** b.

    The discounted count is then (r + 1) * n_(r + 1) / n_r = r * (1 + 1 / r) ** (b + 1).
    """
    small = counts <= 10
    if small.sum() < 2:
        return -2.0
    return float(np.clip(np.polyfit(np.log(counts[small]), np.log(many[small]), 1)[0], -4.0, -1.1))


def _share(count: np.ndarray, exponent: float) -> np.ndarray:
    """Discounted counts; 0 stays 0."""
    count = np.asarray(count, float)
    return np.where(count > 0, count * (1 + 1 / np.maximum(count, 1)) ** (exponent + 1), 0.0)


def score_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of each document.

    `docs` has doc_id, text and held_out; the model learns from the others.  Tokens are the
    words between ASCII white space, A-Z lowered, and one end for each text; a null text has
    just its end.  `score` is the model's log10 probability of the text, `base_score` that of
    single words with one added to each count.  Unknown words share the mass that discounted
    word counts leave.  Without training documents every text scores 0 by the model.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = "block long, doc_ids array<long>, held_out array<boolean>, sizes binary, vocabulary binary, tokens binary"
    blocks = stored(docs.select(F.col("doc_id").cast("long"), "text", "held_out").mapInArrow(_blocks, kind), "token-blocks")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            block = _Block(row)
            yield packets(block.id, "word", parts, block.vocabulary, block.word_counts())
            keys, _, pair = block.pairs()
            yield packets(block.id, "pair", parts, keys, np.bincount(pair[block.trained], minlength=len(keys)))

    counts = ask(blocks.mapInArrow(count, PACKET), _totals, "ngram-counts")
    seen: dict = {"word": {}, "pair": {}}
    for row in counts.where("block = -1").select("kind", "a", "b").toLocalIterator():
        for r, n in zip(np.frombuffer(unpack(row.a), np.int64).tolist(), np.frombuffer(unpack(row.b), np.int64).tolist(), strict=True):
            seen[row.kind][r] = seen[row.kind].get(r, 0) + n
    starts = seen["word"].pop(-1, 0)
    (word_counts, word_many), (pair_counts, pair_many) = (
        np.array(sorted(seen[k].items()), np.int64).reshape(-1, 2).T for k in ("word", "pair"))
    total, distinct = int((word_counts * word_many).sum()), int(word_many.sum())
    word_b, pair_b = good_turing(word_counts, word_many), good_turing(pair_counts, pair_many)
    unknown = 1 - float((_share(word_counts, word_b) * word_many).sum()) / max(total, 1)

    def known(block: _Block, answers: list[dict]):
        """Counts of the block's words, log10 probabilities of words, and of pairs (NaN: back off)."""
        c = answered(answers, "word", block.vocabulary, parts, "a", np.int64).copy()
        history = c.copy()
        c[block.start] = 0
        word = np.log10(np.where(c > 0, _share(c, word_b) / max(total, 1), unknown))
        keys, first, pair = block.pairs()
        n = answered(answers, "pair", keys, parts, "a", np.int64)
        with np.errstate(divide="ignore", invalid="ignore"):
            own = np.where(n >= LEAST_PAIR, np.log10(_share(n, pair_b) / history[block.history[first]]), np.nan)
        return c, word, own, first, pair, keys

    def weigh(_, left: pa.Table, right: pa.Table) -> pa.Table:
        answers = right.to_pylist()
        out = []
        for block in map(_Block, left.to_pylist()):
            _, word, own, first, _, keys = known(block, answers)
            lead = answered(answers, "pair", keys, parts, "b", np.int8).astype(bool) & ~np.isnan(own)
            history, token = block.history[first[lead]], block.tokens[first[lead]]
            sums = [np.bincount(history, 10 ** p, len(block.vocabulary)) for p in (own[lead], word[token])]
            out.append(packets(block.id, "history", parts, block.vocabulary, *sums))
        return pa.Table.from_batches(out)

    def score(_, left: pa.Table, right: pa.Table) -> pa.Table:
        answers = right.to_pylist()
        out = []
        for block in map(_Block, left.to_pylist()):
            c, word, own, _, pair, _ = known(block, answers)
            weight = answered(answers, "history", block.vocabulary, parts, "a", np.float64)
            p = own[pair]
            p = np.where(np.isnan(p), weight[block.history] + word[block.tokens], p) if total else np.zeros(len(pair))
            base = np.log10((c + 1) / (total + distinct + 1))
            n = len(block.sizes)
            out.append(pa.RecordBatch.from_arrays(
                [pa.array(block.doc_ids, pa.int64()), pa.array(block.held_out), pa.array(block.sizes),
                 pa.array(np.bincount(block.doc, c[block.tokens] > 0, n).astype(np.int64)), pa.array([total] * n),
                 pa.array(np.bincount(block.doc, base[block.tokens], n)), pa.array(np.bincount(block.doc, p, n))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]))
        return pa.Table.from_batches(out)

    both = blocks.groupBy("block").cogroup(counts.where("block >= 0").groupBy("block"))
    weights = ask(both.applyInArrow(weigh, PACKET), _backoff, "backoff-weights")
    answers = counts.where("block >= 0").union(weights.where("block >= 0"))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def rate_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a model that learns from six sevenths of them.

    Documents whose CRC-32 of doc_id leaves 2 modulo 7 are held out.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return score_documents(docs.select("doc_id", "text", F.coalesce(fold("doc_id", 7) == 2, F.lit(False)).alias("held_out")))
