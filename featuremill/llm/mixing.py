"""Mix sources to target weights with a proportionate-fair (Pfair) schedule.

Each source is cut into blocks of about equal text.  Block i of a source with weight w
is released at slot floor(i / w) and due by slot ceil((i + 1) / w).  Serving the released
block with the earliest deadline in every slot keeps each source less than one block away
from its share at any point of the mixture.  When a source runs out, the others go on in the
proportion of their weights: i / w is then a virtual time that passes faster.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 100_000
RUNS = 4_096


def schedule(blocks: Mapping, weights: Mapping) -> dict:
    """The slots of each source's blocks.  There are as many slots as blocks."""
    names = [k for k in blocks if blocks[k] > 0]
    many, weight = [int(blocks[k]) for k in names], [float(weights[k]) for k in names]
    ends = np.array(many) / np.array(weight)  # virtual time at which each source runs out
    order = np.argsort(ends)
    rates = np.cumsum(np.array(weight)[order][::-1])[::-1]  # slots in a unit of virtual time until then
    slots = np.cumsum(rates * np.diff(ends[order], prepend=0))
    # The tolerance keeps a block that is released exactly at the end of a slot out of it.
    times = np.interp(np.arange(1, sum(many) + 1) - 1e-6, np.append(0, slots), np.append(0, ends[order]))
    served, owner = [0] * len(names), array("i")
    waiting: list = [(0.0, i) for i in range(len(names))]
    ready: list = []
    for now in times:
        while waiting and (waiting[0][0] < now or not ready):
            i = heapq.heappop(waiting)[1]
            heapq.heappush(ready, ((served[i] + 1) / weight[i], i))
        i = heapq.heappop(ready)[1]
        owner.append(i)
        served[i] += 1
        if served[i] < many[i]:
            heapq.heappush(waiting, (served[i] / weight[i], i))
    slots = np.argsort(np.array(owner), kind="stable")
    return dict(zip(names, np.split(slots, np.cumsum(many)[:-1]), strict=True)) if names else {}


def mix_sources(docs: DataFrame, weights: Mapping | None = None, tempering: float = 0.5,
                block_chars: int = BLOCK_CHARS) -> DataFrame:
    """`docs` with their place in the mixture: mix_slot, mix_offset, mix_block.

    Ordering by (mix_slot, mix_offset, doc_id) gives the mixture.  Every row is kept once.
    `weights` maps sources (None for a null source) to positive target weights of text;
    without it a source's weight is its amount of text to the power `tempering`, which
    lifts small sources.  A source missing from `weights` raises ValueError.  Empty and
    null texts count as one character.  Within a source rows follow a hash of doc_id.  A
    text longer than a block takes the slot where it begins.  Columns named like the
    result's are replaced.

    A row's place in its source is a sum within one of many runs of the source plus the
    sums of the runs before it, so no task sees a whole source.  Only one total per source
    reaches the caller, which makes the schedule: one number for each block of text.
    """
    docs = docs.drop("mix_slot", "mix_offset", "mix_block")
    return _place(docs, weights, tempering, block_chars).select(
        *_named(docs), F.col("_slot").alias("mix_slot"), F.col("_offset").alias("mix_offset"), F.col("_block").alias("mix_block"))


def _named(docs: DataFrame) -> list[Column]:
    """The columns of `docs` under their own names, from the numbered ones of `_place`."""
    return [F.col(f"c{i}").alias(name) for i, name in enumerate(docs.columns)]


def _place(docs: DataFrame, weights: Mapping | None = None, tempering: float = 0.5, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """`docs` with columns c0, c1 and so on, which clash with no other, and _slot, _offset and _block."""
    spark = docs.sparkSession
    doc_id, source, text = (f"c{docs.columns.index(name)}" for name in ("doc_id", "source", "text"))
    docs = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    order = F.xxhash64(doc_id)
    run = F.pmod(F.shiftrightunsigned(order, 20), F.lit(RUNS))
    size = F.greatest(F.coalesce(F.length(text), F.lit(0)), F.lit(1)).cast("long")
    runs = docs.select(F.col(source).alias("_source"), run.alias("_of"), size.alias("_n")).groupBy("_source", "_of").agg(F.sum("_n").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_source").orderBy("_of")) - F.col("_n")
    runs = runs.select("_source", "_of", before.alias("_before"), "_n")
    totals = {r[0]: r[1] for r in runs.groupBy("_source").agg(F.max(F.col("_before") + F.col("_n"))).collect()}
    if weights is None:
        weights = {k: n ** tempering for k, n in totals.items()}
    if missing := [k for k in totals if not weights.get(k, 0) > 0]:
        raise ValueError(f"no positive weight for sources {missing[:5]}")
    plan = schedule({k: -(-n // block_chars) for k, n in totals.items()}, weights)
    plans = spark.createDataFrame([(k if k is None else str(k), v.tolist()) for k, v in plan.items()],
                                  "source string, slots array<long>", verifySchema=False)
    first = F.floor(F.col("_before") / block_chars).cast("int")
    last = F.floor((F.col("_before") + F.col("_n") - 1) / block_chars).cast("int")
    plans = runs.join(F.broadcast(plans), F.col("_source").cast("string").eqNullSafe(F.col("source"))).select(
        "_source", "_of", "_before", first.alias("_first"), F.slice("slots", first + 1, last - first + 1).alias("_slots"))

    # The sums inside runs and the join use one and the same partitioning by these keys.
    key = lambda name: {"_none": F.col(name).isNull(), "_name": F.coalesce(F.col(name).cast("string"), F.lit(""))}
    inside = Window.partitionBy("_none", "_name", "_run").orderBy("_order", doc_id, "_n").rowsBetween(Window.unboundedPreceding, -1)
    placed = docs.withColumns({"_order": order, "_run": run, "_n": size, **key(source)}).withColumn(
        "_inside", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    placed = placed.join(plans.withColumns(key("_source")).withColumnRenamed("_of", "_run").drop("_source"),
                         ["_none", "_name", "_run"])
    placed = placed.withColumn("_offset", F.col("_before") + F.col("_inside"))
    placed = placed.withColumn("_block", F.floor(F.col("_offset") / block_chars))
    return placed.withColumn("_slot", F.get("_slots", (F.col("_block") - F.col("_first")).cast("int")))


def mixture_order(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in a mixture whose weights are tempered by source size."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")


def in_mixture_order(docs: DataFrame, weights: Mapping | None = None) -> DataFrame:
    """The same rows and columns, sorted so that files written from them follow the mixture."""
    keys = ["_slot", "_offset", f"c{docs.columns.index('doc_id')}"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _place(docs, weights).repartitionByRange(parts, *keys).sortWithinPartitions(*keys).select(*_named(docs))
