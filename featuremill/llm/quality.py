"""A quality classifier learned by co-training two views of a document.

One view sees the words of the text, the other the page's metadata: language, source and
length.  In each round, each view labels the unlabelled documents that it is surest of,
and the other view learns from them.  Each view's score is then calibrated on labelled
documents kept aside, and their log-odds are added.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.llm.textops import pieces, span_hashes

BITS = 18
SAMPLE = 16_000  # labelled documents that the classifier learns from, and as many unlabelled ones
ROUNDS = 3
LEAST_DOCS = 8  # documents of the sample that must hold a feature
KINDS = np.full(256, 2, np.int8)  # of bytes: 0 white space, 1 letters, 2 the rest
KINDS[[0x20, *range(0x09, 0x0E)]] = 0
KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text: its words, its runs of other signs, its habits."""
    kind = KINDS[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    keep = kind[starts] > 0 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[keep], ends[keep]
    rows = len(offsets) - 1
    row = np.searchsorted(offsets, starts, side="right") - 1
    bucket = (span_hashes(data, starts, ends, lower=True) >> np.uint64(64 - BITS)).astype(np.int64)
    size = np.maximum(np.diff(offsets), 1)
    habits = []
    for k, mask in enumerate(((data >= 0x41) & (data <= 0x5A), kind == 2)):
        total = np.concatenate([[0], np.cumsum(mask)])
        share = (total[offsets[1:]] - total[offsets[:-1]]) / size
        habits.append(1 + 16 * k + np.minimum(share * 40, 15).astype(np.int64))
    row = np.concatenate([row, np.arange(rows), np.arange(rows)])
    both = np.unique(row << BITS | np.concatenate([bucket, *habits]))
    return both >> BITS, both & ((1 << BITS) - 1)


def page_features(batch: pa.RecordBatch, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of language, source and length."""
    langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
    values = [(f"lang {a}", f"source {b}", f"size {int(n).bit_length()}")
              for a, b, n in zip(langs, sources, sizes, strict=True)]
    bucket = [crc32(v.encode()) >> (32 - BITS) for row in values for v in row]
    return np.repeat(np.arange(len(values)), 3), np.array(bucket, np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class View:
    """The features of sampled documents as one view sees them.

    Document i has `features[ends[i]:ends[i + 1]]`, which are places in `numbers`.
    """

    numbers: np.ndarray
    features: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray, least: int) -> View:
        """Features from packed 32-bit numbers, without those that fewer than `least` documents hold."""
        packed = column.combine_chunks()
        ends = np.frombuffer(packed.buffers()[1], np.int32, len(packed) + 1, packed.offset * 4) // 4
        features = np.frombuffer(packed.buffers()[2], np.int32)[ends[0]:ends[-1]]
        common = np.bincount(features, minlength=1 << BITS) >= min(least, len(packed) // 20 + 1)
        place = (np.cumsum(common) - 1).astype(np.int32)
        held = common[features]
        kept = np.concatenate([[0], np.cumsum(held, dtype=np.int32)])
        return cls(np.flatnonzero(common), place[features[held]], kept[ends - ends[0]])

    def only(self, docs: np.ndarray) -> View:
        """The view of some documents, given as a mask."""
        counts = np.diff(self.ends)
        return View(self.numbers, self.features[np.repeat(docs, counts)], np.concatenate([[0], np.cumsum(counts[docs])]))

    def blocks(self, docs: int = 4_000) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Some documents at a time: which ones, and the document and the place of each of their features."""
        for first in range(0, len(self.ends) - 1, docs):
            ends = self.ends[first:first + docs + 1]
            yield (slice(first, first + len(ends) - 1), np.repeat(np.arange(len(ends) - 1), np.diff(ends)),
                   self.features[ends[0]:ends[-1]])

    def raw(self, weights: np.ndarray) -> np.ndarray:
        """Uncalibrated log-odds of each document."""
        return weights[-1] + np.concatenate([
            np.bincount(row, weights[feature], minlength=docs.stop - docs.start) for docs, row, feature in self.blocks()])

    def spread(self, weights: np.ndarray) -> np.ndarray:
        """Weights by feature number instead of place, 0 for features that the view leaves out."""
        out = np.zeros((1 << BITS) + 1)
        out[self.numbers], out[-1] = weights[:-1], weights[-1]
        return out


def fit_logistic(view: View, y: np.ndarray, start: np.ndarray, steps: int = 80) -> np.ndarray:
    """Weights of a regularised logistic regression over binary features; the last is the bias."""
    weights, speed = start.copy(), np.full(len(start), 1e-8)
    for _ in range(steps):
        slope = 0.3 * weights
        slope[-1] = 0
        for docs, row, feature in view.blocks():
            truth = y[docs]
            error = _sigmoid(np.bincount(row, weights[feature], minlength=len(truth)) + weights[-1]) - truth
            slope[:-1] += np.bincount(feature, error[row], minlength=len(slope) - 1)
            slope[-1] += error.sum()
        speed += slope * slope
        weights -= 0.5 * slope / np.sqrt(speed)
    return weights


@dataclass
class QualityModel:
    """Weights of both views, the calibration (slope, offset) of each, and the share of good documents."""

    text: np.ndarray
    page: np.ndarray
    calibration: list[tuple[float, float]]
    prior: float

    def scores(self, batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each document is good."""
        total = np.full(batch.num_rows, -np.log(self.prior / (1 - self.prior)))
        views = (text_features(data, offsets), page_features(batch, np.diff(offsets)))
        for (row, feature), weights, (slope, offset) in zip(views, (self.text, self.page), self.calibration, strict=True):
            raw = np.bincount(row, weights[feature], minlength=batch.num_rows) + weights[-1]
            total += slope * raw + offset
        return _sigmoid(total)


def _calibrate(raw: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw scores into log-odds, by Newton's method."""
    slope, offset = 1.0, 0.0
    for _ in range(30):
        p = _sigmoid(slope * raw + offset)
        w, error = p * (1 - p) + 1e-6, p - y
        hessian = np.array([[(w * raw * raw).sum() + 1e-3, (w * raw).sum()], [(w * raw).sum(), w.sum() + 1e-3]])
        step = np.linalg.solve(hessian, [(error * raw).sum() + 1e-3 * slope, error.sum()])
        slope, offset = slope - np.clip(step[0], -1, 1), offset - np.clip(step[1], -2, 2)
    return max(float(slope), 0.0), float(offset)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, rounds: int = ROUNDS) -> QualityModel | None:
    """Learn from up to `sample` labelled documents and as many unlabelled ones, those whose doc_id hashes lowest.

    `labels` has doc_id, quality and toxic; a document is good if its quality is 1 and it is
    not toxic (a null toxic counts as 0).  Documents with a null quality or none are
    unlabelled.  Documents labelled twice are good only if every label says so.  Returns
    None if the labelled ones are not both good and bad.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.min(good.cast("int")).alias("good"))
    marked = docs.select("doc_id").where("doc_id is not null").distinct().join(marks, "doc_id", "left").select(
        "doc_id", F.coalesce("good", F.lit(-1)).alias("good"))
    labelled, free = (marked.where(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for kind in ("good >= 0", "good < 0"))
    chosen = labelled.union(free)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in pieces(batches):
            columns = []
            for row, feature in (text_features(data, offsets), page_features(batch, np.diff(offsets))):
                cuts = np.searchsorted(row, np.arange(batch.num_rows + 1))
                columns.append(pa.array([feature[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, batch.column("good")],
                                             ["doc_id", "text", "page", "good"])

    rows = docs.select("doc_id", "text", "lang", "source").join(F.broadcast(chosen), "doc_id").mapInArrow(
        features, "doc_id long, text binary, page binary, good int").toArrow().sort_by("doc_id")
    truth = rows["good"].to_numpy()
    if not ((truth == 0).any() and (truth == 1).any()):
        return None
    views = [View.of(rows[column], LEAST_DOCS) for column in ("text", "page")]
    del rows  # the packed features are not needed any more

    aside = (np.arange(len(truth)) % 5 == 0) & (truth >= 0)
    prior = float(np.clip(truth[truth >= 0].mean(), 0.01, 0.99))
    known = [np.where(aside, -1, truth) for _ in views]  # what each view learns from; -1: nothing
    weights = [np.zeros(len(view.numbers) + 1) for view in views]

    for turn in range(rounds + 1):
        for k, view in enumerate(views):
            used = known[k] >= 0
            weights[k] = fit_logistic(view.only(used), known[k][used], weights[k])
        if turn < rounds:
            for k in range(2):
                score, taught = views[k].raw(weights[k]), known[1 - k]
                free = np.flatnonzero((taught < 0) & ~aside)
                free = free[np.argsort(score[free], kind="stable")]
                sure = _sigmoid(score[free])
                many = max(1, len(free) // 20)
                bad, fine = free[:int(many * (1 - prior)) + 1], free[len(free) - int(many * prior) - 1:]
                taught[bad[sure[:len(bad)] < 0.1]] = 0
                taught[fine[sure[len(free) - len(fine):] > 0.9]] = 1
    fitted = aside if len(set(truth[aside])) == 2 else truth >= 0
    learned = list(zip(views, weights, strict=True))
    return QualityModel(*[view.spread(w) for view, w in learned],
                        [_calibrate(view.raw(w)[fitted], truth[fitted]) for view, w in learned], prior)


def _apply(docs: DataFrame, model: QualityModel | None, make, schema) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in pieces(batches):
            yield make(batch, np.ones(batch.num_rows) if sent.value is None else sent.value.scores(batch, data, offsets))

    return docs.mapInArrow(run, schema)


def score_documents(docs: DataFrame, model: QualityModel | None, threshold: float = 0.5) -> DataFrame:
    """(doc_id, score, accepted): the probability that each document is good, and the decision.

    Null texts are empty texts.  Without a model every document scores 1.
    """
    def make(batch: pa.RecordBatch, score: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array(score >= threshold)],
                                          ["doc_id", "score", "accepted"])
    return _apply(docs.select(F.col("doc_id").cast("long"), "text", "lang", "source"), model, make,
                  "doc_id long, score double, accepted boolean")


def keep_good(docs: DataFrame, model: QualityModel | None, threshold: float = 0.5) -> DataFrame:
    """The documents that the model accepts, with all their columns."""
    return _apply(docs, model, lambda batch, score: batch.filter(pa.array(score >= threshold)), docs.schema)


def rate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a classifier learned from the labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return score_documents(docs, train(docs, spark.read.parquet(f"{tables}/labels.parquet")))
