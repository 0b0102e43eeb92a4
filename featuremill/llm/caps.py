"""Near-duplicate embeddings through spherical-cap filters.

A filter is a direction; its cap holds the vectors that point closely enough along it.
Directions are a product code: a vector is cut into two halves, each half is compared with
a small random code, and every pair of code words is a filter.  A vector passes the 24
filters with the largest summed inner products, in place of all those above a threshold, so
every vector costs the same.  They are listed without trying all pairs.  Vectors that share
a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.llm.components import connected_components
from featuremill.llm.grouping import spread_pairs
from featuremill.llm.storage import stored
from featuremill.llm.textops import whole_groups

LISTED = 24  # filters that each vector passes
PER_FILTER = 16  # vectors of one label expected in a filter, at any number of vectors
CHUNK = 2048
SEED = 7


def _codes(dim: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation and a code of unit vectors for each half."""
    rng = np.random.default_rng(SEED)
    rotation = np.linalg.qr(rng.standard_normal((dim, dim)))[0]
    halves = [rng.standard_normal((words, n)) for n in (dim // 2, dim - dim // 2)]
    return rotation, *[h / np.linalg.norm(h, axis=1, keepdims=True) if h.shape[1] else h for h in halves]


def list_filters(vectors: np.ndarray, codes: tuple, listed: int = LISTED) -> np.ndarray:
    """The filters with the largest summed inner products for each unit vector, sorted.

    A pair among the best `listed` uses code words of ranks i and j with (i + 1)(j + 1) at
    most `listed`, so only those are decoded.
    """
    rotation, first, second = codes
    turned = vectors @ rotation
    a, b = turned[:, :first.shape[1]] @ first.T, turned[:, first.shape[1]:] @ second.T
    top = min(listed, len(first))
    left, right = np.argsort(-a, axis=1)[:, :top], np.argsort(-b, axis=1)[:, :top]
    i, j = np.array([(i, j) for i in range(top) for j in range(top) if (i + 1) * (j + 1) <= listed]).T
    total = np.take_along_axis(a, left, 1)[:, i] + np.take_along_axis(b, right, 1)[:, j]
    filters = left[:, i].astype(np.int64) * len(second) + right[:, j]
    best = np.argsort(-total, axis=1, kind="stable")[:, :listed]
    return np.sort(np.take_along_axis(filters, best, 1), axis=1)


def _compare(ids, weights, vectors, filters, own, side, across, cosine) -> tuple[np.ndarray, np.ndarray]:
    """Links of one cap: vectors linked to each (with their copies), and the lowest linked position.

    A pair that shares several filters counts in the first of them only.
    """
    links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for start in range(0, len(ids), 256):
        rows = slice(start, start + 256)
        i, j = np.nonzero(vectors[rows] @ vectors[start:].T >= cosine)
        i, j = i + start, j + start
        use = (j > i) & ((side[i] != side[j]) | ~across)
        i, j = i[use], j[use]
        for part in range(0, len(i), 20_000):
            p, q = i[part:part + 20_000], j[part:part + 20_000]
            shared = filters[p][:, :, None] == filters[q][:, None, :]
            first = np.where(shared.any(2), filters[p], np.iinfo(np.int64).max).min(1) == own
            p, q = p[first], q[first]
            np.add.at(links, p, weights[q])
            np.add.at(links, q, weights[p])
            while len(p):
                low = np.minimum(labels[p], labels[q])
                moved = labels[p] != labels[q]
                if not moved.any():
                    break
                for end in (p, q):
                    np.minimum.at(labels, labels[end], low)
                    np.minimum.at(labels, end, low)
                labels = labels[labels]
    return links, labels


def near_duplicates(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    `embeddings` has vec_id, embedding and label.  Vectors link if their labels are equal and
    not null and their cosine, in double precision, reaches `cosine`.  Vectors that are null,
    empty or zero, hold null or non-finite components, or have no vec_id link with nothing.
    Vectors of different lengths never link.  Equal vectors are compared once and counted
    each.  The number of filters follows the number of vectors, so caps stay small; a cap
    that is crowded anyway is split over tasks.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    # Key of equal vectors; a zero of either sign is the same.
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn(
        "same", F.when(F.col("usable"), F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.transform(
            "embedding", lambda x: (x + F.lit(0.0)).cast("string"))), 256)))
    rows = stored(rows, "vectors")
    distinct = stored(rows.where("usable").groupBy("same").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("embedding").alias("vector"),
        F.first("label").alias("label")), "distinct-vectors")
    sizes = {r[0]: r[1] for r in distinct.groupBy(F.size("vector")).agg(
        F.count("*")).collect()}  # one row per vector length
    words = {dim: max(8, int(np.ceil((n * LISTED / PER_FILTER) ** 0.5))) for dim, n in sizes.items()}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict = {}
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                column = batch.column("vector")
                lengths = column.value_lengths().to_numpy()
                out = np.empty(len(lengths), object)
                for dim in np.unique(lengths).tolist():
                    own = np.flatnonzero(lengths == dim)
                    vectors = column.take(pa.array(own)).flatten().to_numpy().reshape(-1, dim)
                    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
                    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                    if dim not in codes:
                        codes[dim] = _codes(dim, words[dim])
                    for i, v, f in zip(own, vectors, list_filters(vectors, codes[dim]), strict=True):
                        out[i] = v.tobytes(), f.tobytes(), f.tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("weight"), batch.column("label").cast(pa.string()),
                     *[pa.array([o[k] for o in out]) for k in (0, 1)], pa.array([o[2] for o in out], pa.list_(pa.int64()))],
                    ["id", "weight", "label", "unit", "filters", "listed"])

    decoded = distinct.select("id", "weight", "vector", "label").mapInArrow(
        decode, "id long, weight long, label string, unit binary, filters binary, listed array<long>")
    decoded = stored(decoded, "vector-filters")
    caps = decoded.select("id", "label", F.octet_length("unit").alias("dim"), F.explode("listed").alias("own"))
    caps = caps.withColumn("cap", F.xxhash64("label", "dim", "own"))
    crowded = caps.groupBy("cap").agg(F.count("*").alias("many")).where("many > 1")
    members = spread_pairs(caps.join(crowded, "cap"), "cap", "many", "id", CHUNK).join(
        decoded.select("id", "weight", "unit", "filters"), "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            columns = {c: table.column(c).to_numpy() for c in ("cell", "id", "weight", "own", "side", "across")}
            units, filters = table.column("unit").to_pylist(), table.column("filters").to_pylist()
            edges = np.flatnonzero(np.concatenate([[True], columns["cell"][1:] != columns["cell"][:-1], [True]]))
            out = []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if len({len(u) for u in units[a:b]}) > 1:
                    raise ValueError("vectors of different lengths share a cap key")
                links, labels = _compare(
                    columns["id"][a:b], columns["weight"][a:b], np.frombuffer(b"".join(units[a:b])).reshape(b - a, -1),
                    np.frombuffer(b"".join(filters[a:b]), np.int64).reshape(b - a, -1), columns["own"][a],
                    columns["side"][a:b], columns["across"][a], cosine)
                some = links > 0
                out.append((columns["id"][a:b][some], links[some], columns["id"][a:b][labels[some]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)],
                                             ["id", "links", "root"])

    found = stored(members.select("cell", "id", "weight", "own", "side", "across", "unit", "filters").repartition(
        "cell").sortWithinPartitions("cell").mapInArrow(compare, "id long, links long, root long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = distinct.select("same", "id", "weight").join(links, "id", "left").join(
        connected_components(found.select("id", "root")), F.col("id") == F.col("node"), "left")
    named = named.select("same", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                         F.coalesce("component", "id").alias("component_id"))
    return rows.select("vec_id", "same").join(named, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def find_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.98 or more within their label."""
    return near_duplicates(spark.read.parquet(f"{tables}/embeddings.parquet"))
