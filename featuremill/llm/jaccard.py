"""Join documents whose word shingles overlap, found through trees over count vectors.

Shingles are hashed into groups; a document's counts per group are a point.  Two documents
share at most the sum of the smaller counts, so a box of points whose largest counts share
too little with another box rules out all its pairs at once.  Surviving pairs are verified
on their shingles.  No pair is lost: documents that are similar enough always share one of
the shingles that come first in a common order, and each such shingle has its own tree.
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
from featuremill.llm.textops import pieces, shingles, whole_groups, words

GROUPS = 256
LEAF = 64
CHUNK = 2048  # points compared at once
VERIFIED = 2_000_000  # shingles of a family in one chunk
COMMON = 1000  # a shingle in more than one of so many documents comes last in the order
FULL = 65_535  # a count from here on stands for any number
COUNTED = 500_000  # shared shingles counted at once
LINKS = "a long, b long"


def _needed(a, b, percent: int):
    """Shared shingles from which on two sets of a and b are similar enough."""
    return -(-percent * (a + b) // (100 + percent))


def _most_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The most shingles that points or boxes can share: the sum of their smaller counts."""
    least = np.minimum(a, b)
    total = least.sum(-1, dtype=np.int64)
    total[(least == FULL).any(-1)] = np.iinfo(np.int64).max
    return total


def _common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Shingles of at least one document in `COMMON`, sorted: at most COMMON times a text's average length."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in pieces(batches):
            values, n = np.unique(shingles(*words(data, offsets), size)[0], return_counts=True)
            often = n >= max(2, batch.num_rows / COMMON / 2)
            yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(n[often])], ["h", "n"])

    least = max(docs.count() / COMMON, 2)
    found = docs.select("text").mapInArrow(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
    rows = found.where(F.col("n") > least).select("h").toArrow()
    return np.sort(rows.column("h").to_numpy().view(np.uint64))


def _signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n, d1, d2, prefix, point): set size, fingerprint, first shingles, counts per group."""
    sent = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, size))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = sent.value
        for batch, data, offsets in pieces(batches):
            values, bounds = shingles(*words(data, offsets), size)
            n = np.diff(bounds)
            row = np.repeat(np.arange(len(n)), n)
            late = np.zeros(len(values), bool)
            if len(common):
                late = common[np.minimum(np.searchsorted(common, values), len(common) - 1)] == values
            total = np.concatenate([[0], np.cumsum(values, dtype=np.uint64)])
            second = np.concatenate([[0], np.cumsum(values * (values >> np.uint64(7) | np.uint64(1)), dtype=np.uint64)])
            points = np.bincount(row * GROUPS + (values >> np.uint64(56)).astype(np.int64), minlength=len(n) * GROUPS)
            order = np.lexsort((values, late, row))
            first = np.arange(len(values)) - bounds[:-1][row] < (n - -(-percent * n // 100) + 1)[row]
            kept = np.bincount(row[first], minlength=len(n))
            prefix = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)]).astype(np.int32)),
                                              pa.array(values[order][first].view(np.int64)))
            points = np.minimum(points, FULL).astype("<u2").reshape(len(n), GROUPS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)),
                 pa.array((second[bounds[1:]] - second[bounds[:-1]]).view(np.int64)), prefix,
                 pa.array([p.tobytes() for p in points], pa.binary())], ["doc_id", "n", "d1", "d2", "prefix", "point"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n long, d1 long, d2 long, prefix array<long>, point binary")


def tree_labels(points: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Group points joined by possible links: for each, the lowest position in its group.

    Points are packed into leaves by size; a leaf's box is its largest count per group.
    """
    order = np.argsort(sizes, kind="stable")
    points, sizes = points[order], sizes[order]
    labels, starts = np.arange(len(sizes)), np.arange(0, len(sizes), LEAF)
    boxes = np.maximum.reduceat(points, starts, axis=0)
    for leaf, start in enumerate(starts):
        rows = slice(start, min(start + LEAF, len(sizes)))
        near = np.arange(leaf, len(starts))
        near = near[100 * sizes[rows][-1] >= percent * sizes[starts[near]]]
        shared = _most_shared(boxes[leaf], boxes[near])
        near = near[shared >= _needed(sizes[start], sizes[starts[near]], percent)]
        columns = (starts[near][:, None] + np.arange(LEAF)).ravel()
        columns = columns[columns < len(sizes)]
        for i in range(rows.start, rows.stop):
            other = columns[(columns > i) & (labels[columns] != labels[i])]
            linked = other[_most_shared(points[i], points[other]) >= _needed(sizes[i], sizes[other], percent)]
            if len(linked):
                joined = np.unique(np.append(labels[linked], labels[i]))
                labels[np.isin(labels, joined)] = joined[0]
    out = np.empty_like(labels)
    out[order] = order[labels]
    return out


def verified_labels(values: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Group sets joined by true links: for each, the position of one set of its group."""
    n = np.diff(bounds)
    order = np.argsort(values, kind="stable")
    holders = np.repeat(np.arange(len(n), dtype=np.int32), n)[order]
    ranked = values[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    del ranked
    starts = np.append(np.flatnonzero(new), len(new))
    entry = np.empty(len(values), np.int32)
    entry[order] = np.cumsum(new, dtype=np.int32) - 1
    del order
    labels, left = np.full(len(n), -1), np.ones(len(n), bool)
    for seed in range(len(n)):
        if labels[seed] >= 0:
            continue
        labels[seed], left[seed], waiting = seed, False, [seed]
        while waiting and left.any():
            i = waiting.pop()
            own = entry[bounds[i]:bounds[i + 1]]
            many = starts[own + 1] - starts[own]
            shared, part = np.zeros(len(n), np.int64), np.cumsum(many) // COUNTED
            for cut in np.split(np.arange(len(own)), np.flatnonzero(np.diff(part)) + 1):
                ends = np.cumsum(many[cut])
                at = np.repeat(starts[own[cut]] - ends + many[cut], many[cut]) + np.arange(ends[-1] if len(ends) else 0)
                shared += np.bincount(holders[at], minlength=len(n))
            linked = np.flatnonzero(left & (shared >= _needed(n[i], n, percent)) & (shared > 0))
            labels[linked], left[linked] = seed, False
            waiting += linked.tolist()
    return labels


def _links(ids: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    moved = labels != np.arange(len(labels))
    return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[labels[moved]])], ["a", "b"])


def _group_slices(table: pa.Table) -> Iterator[pa.Table]:
    cells = table.column("cell").to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield table.slice(a, b - a)


def similar_components(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    `docs` has doc_id and text.  Words are split at ASCII white space and A-Z count as a-z;
    a set holds the distinct `size`-word shingles, or the whole text if it has fewer words.
    Documents link if their sets share `percent` of their union.  A component is named by
    its smallest doc_id.  Null, empty and blank texts have no shingles and link with
    nothing.  Rows with the same doc_id count as one document; rows without one link others
    only through equal texts that have one.

    Equal sets are joined first, so copies cost nothing further.  Groups of any size are
    split over tasks in chunks.
    """
    signed = stored(_signatures(docs, size, percent), "shingle-signatures")
    sets = signed.where("n > 0").groupBy("d1", "d2").agg(
        F.min("doc_id").alias("id"), F.first(F.struct("n", "prefix", "point")).alias("s")).where("id is not null")
    sets = stored(sets.select("d1", "d2", "id", "s.*"), "shingle-sets")

    entries = sets.select("id", F.explode("prefix").alias("h"))
    cells = entries.groupBy("h").agg(F.count("*").alias("many"), F.expr("bit_xor(xxhash64(id))").alias("who"))
    cells = cells.where("many > 1").groupBy("many", "who").agg(F.min("h").alias("h"))  # one of those with equal members
    members = entries.join(cells.drop("who"), "h").join(sets.select("id", "n", "point"), "id")
    members = spread_pairs(members, "h", "many", "id", CHUNK).select("cell", "id", "n", "point")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            ids, sizes = table.column("id").to_numpy(), table.column("n").to_numpy()
            points = np.frombuffer(b"".join(table.column("point").to_pylist()), "<u2").reshape(-1, GROUPS)
            cells = table.column("cell").to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
            labels = np.arange(len(ids))
            pair = edges[:-1][np.diff(edges) == 2]
            linked = _most_shared(points[pair], points[pair + 1]) >= _needed(sizes[pair], sizes[pair + 1], percent)
            labels[pair[linked] + 1] = pair[linked]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if b - a > 2:
                    labels[a:b] = a + tree_labels(points[a:b], sizes[a:b], percent)
            yield _links(ids, labels)

    def by_cell(df: DataFrame) -> DataFrame:
        return df.repartition("cell").sortWithinPartitions("cell")

    possible = connected_components(by_cell(members).mapInArrow(probe, LINKS))
    families = possible.union(possible.select("component", "component").distinct()).toDF("id", "family").join(
        sets.select("id", "n"), "id")
    families = families.join(families.groupBy("family").agg(F.sum("n").alias("many")), "family").select(
        F.col("id").alias("doc_id"), "family", "many")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(families, "doc_id")
    texts = spread_pairs(texts, "family", "many", "doc_id", VERIFIED).select("cell", "doc_id", "text")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            for group in _group_slices(table):
                found = [(values, np.diff(bounds)) for _, data, offsets in pieces(group.select(["text"]).to_batches())
                         for values, bounds in [shingles(*words(data, offsets), size)]]
                values = np.concatenate([f[0] for f in found])
                bounds = np.concatenate([[0], np.cumsum(np.concatenate([f[1] for f in found]))])
                yield _links(group.column("doc_id").to_numpy(), verified_labels(values, bounds, percent))

    found = connected_components(by_cell(texts).mapInArrow(verify, LINKS))
    named = sets.select("d1", "d2", "id").join(found, F.col("id") == F.col("node"), "left").select(
        "d1", "d2", F.coalesce("component", "id").alias("component_id"))
    return signed.select("doc_id", "n", "d1", "d2").join(named, ["d1", "d2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The first document, by doc_id, of every group of similar ones, with all its columns.

    Rows without doc_id stay.  Of rows that repeat a doc_id, all stay or none.
    """
    groups = similar_components(docs, size, percent).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def join_similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 percent."""
    return similar_components(spark.read.parquet(f"{tables}/documents.parquet"))
