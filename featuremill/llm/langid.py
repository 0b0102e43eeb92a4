"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.llm.textops import pieces

SIZES = (1, 2, 3)
BUCKET_BITS = 15
UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")


def fold(key: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key as text, modulo `folds`; null for a null key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def _has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in _LETTER.finditer(text))


def _buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, bucket) of every character n-gram of the lower-cased texts, one size at a time."""
    texts = [t.lower() for t in texts]
    row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    for size in SIZES:
        n = len(codes) - size + 1
        if n < 1:
            continue
        hashed = np.full(n, size, np.uint32)
        for j in range(size):
            hashed = (hashed ^ codes[j:j + n]) * np.uint32(0x9E3779B1)
            hashed ^= hashed >> np.uint32(15)
        whole = row[:n] == row[size - 1:]
        yield row[:n][whole], (hashed[whole] >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    rows: dict[str, int] = {}
    for batch, _, _ in pieces(batches):
        langs = np.array(batch.column("lang").to_pylist(), object)
        names, index = np.unique(langs.astype(str), return_inverse=True)
        total = np.zeros(len(names) << BUCKET_BITS, np.int64)
        for row, bucket in _buckets(batch.column("text").to_pylist()):
            total += np.bincount((index[row] << BUCKET_BITS) + bucket, minlength=len(total))
        for k, name in enumerate(names):
            own = total[k << BUCKET_BITS:(k + 1) << BUCKET_BITS]
            counts[name] = counts.get(name, 0) + own
            rows[name] = rows.get(name, 0) + int((index == k).sum())
    for name, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * (len(used) + 1)), pa.array(np.append(used, -1)), pa.array(np.append(own[used], rows[name]))],
            ["lang", "bucket", "n"])


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Learn from text and lang: language names, and log probabilities (languages x buckets + prior).

    Counts every row whose text and lang are not null.  The matrix has a fixed width and a
    row for each language, so it is small enough to send to every task.
    """
    counted = docs.select("text", "lang").dropna().mapInArrow(_count, "lang string, bucket long, n long")
    found = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(found["lang"].unique())
    matrix = np.zeros((len(names), (1 << BUCKET_BITS) + 1))
    matrix[[names.index(x) for x in found["lang"]], found["bucket"]] = found["n"]
    grams, prior = matrix[:, :-1] + 0.5, matrix[:, -1]
    return names, np.column_stack([np.log(grams / grams.sum(1, keepdims=True)), np.log(prior / prior.sum())])


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): the most likely language of each whole text.

    `docs` has doc_id, held_out and text; only text decides.  The score is the posterior
    probability.  A text that is null or has no letter is `und` with score 0, and so is
    every text if the model has learned no language.  Ties go to the first name.
    """
    names, matrix = model
    sent = docs.sparkSession.sparkContext.broadcast(matrix)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = sent.value
        for batch, _, _ in pieces(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            total = np.tile(weights[:, -1:], len(texts))
            for row, bucket in _buckets(texts):
                for k in range(len(names)):
                    total[k] += np.bincount(row, weights[k][bucket], minlength=len(texts))
            known = np.array([bool(names) and _has_letter(t) for t in texts], bool)
            best, top = np.zeros(len(texts), int), np.zeros(len(texts))
            if names:
                best = total.argmax(0)
                top = 1 / np.exp(total - total.max(0)).sum(0)
            lang = [names[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(lang, pa.string()),
                 pa.array(np.where(known, top, 0.0))], ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        score, "doc_id long, held_out boolean, lang_pred string, score double")


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    Documents whose CRC-32 of doc_id leaves 1 modulo 3 are held out of training.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        F.col("doc_id").cast("long"), "text", "lang", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"))
    return predict(docs, train(docs.where("not held_out")))
