"""Shuffle a table into shards of equal length by a permutation that is computed, not stored.

The rows of a stored table are numbered through its files, in the order of their paths.
A Feistel network permutes these numbers; the shard and the slot of a row follow from its new
number by division, and the inverse permutation finds the row of any slot.  The numbers of
n rows are written as pairs of digits whose product is at least n.  A result outside 0..n-1 is
permuted again until it falls inside (cycle walking), which leaves a permutation of the rows.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuremill.llm.textops import mix
from featuremill.session import run_dir

ROUNDS = 6
FILE_ROWS = 50_000


class RowPermutation:
    """A reproducible permutation of 0..size-1 that needs no memory for its rows."""

    def __init__(self, size: int, seed: int = 0, rounds: int = ROUNDS):
        self.size, self.rounds = size, rounds
        self.high = isqrt(max(size - 1, 0)) + 1
        self.low = -(-max(size, 1) // self.high)
        self.keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(seed * (rounds + 1) % (1 << 64)))

    def _walk(self, rows: np.ndarray, order: range, sign: int) -> np.ndarray:
        out = np.array(rows, np.int64)
        left = np.arange(len(out))
        while len(left):
            digits, bases = list(np.divmod(out[left], self.low)), (self.high, self.low)
            for k in order:
                own, other = k % 2, 1 - k % 2
                moved = mix(digits[other].astype(np.uint64) ^ self.keys[k]) % np.uint64(bases[own])
                digits[own] = (digits[own] + sign * moved.astype(np.int64)) % bases[own]
            out[left] = digits[0] * self.low + digits[1]
            left = left[out[left] >= self.size]
        return out

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """New numbers of rows."""
        return self._walk(rows, range(self.rounds), 1)

    def invert(self, places: np.ndarray) -> np.ndarray:
        """Rows that have these new numbers."""
        return self._walk(places, range(self.rounds - 1, -1, -1), -1)


def number_rows(table: DataFrame) -> tuple[DataFrame, int]:
    """(row, number) for every row of a table read from Parquet files, and how many rows it has.

    `row` holds all columns.  Numbers depend on the files alone, not on how a session splits
    them into tasks.
    """
    located = table.select(F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("row"),
                           F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    files = located.groupBy("file").count()
    total = files.agg(F.sum("count")).first()[0] or 0
    # One row for each file, a list that Spark's driver keeps for every table it reads.
    starts = files.select("file", (F.sum("count").over(Window.orderBy("file")) - F.col("count")).alias("start"))
    return located.join(F.broadcast(starts), "file").select("row", (F.col("start") + F.col("index")).alias("number")), total


def write_shards(table: DataFrame, path: str, shards: int, seed: int = 0, file_rows: int = FILE_ROWS) -> DataFrame:
    """Write a table in shuffled order as folders shard=0, shard=1 ... of `path`, a new folder, and read it back.

    `table` must be read from Parquet files; store any other DataFrame first.  All its columns are
    kept, and `slot` numbers a shard's rows from 0; a column that is called shard or slot already is
    an error.  Row counts of shards differ by one at most, whatever the rows hold: nulls and
    repeated rows are rows like others.  Files hold up to `file_rows` rows, in the order of slots.
    The same files, seed and number of shards always give the same shards.
    """
    if clash := {"shard", "slot"} & {c.lower() for c in table.columns}:
        raise ValueError(f"the table has columns {sorted(clash)} already")
    numbered, total = number_rows(table)
    permutation = RowPermutation(total, seed)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permutation.apply(numbers.to_numpy()))

    files = max(1, -(-total // (shards * file_rows)))  # of each shard
    placed = numbered.withColumn("place", place("number")).select(
        "row.*", F.floor(F.col("place") / shards).alias("slot"), (F.col("place") % shards).cast("int").alias("shard"))
    # The file of a row is known, so each task writes one whole file.
    file = (F.col("shard") * files + F.floor(F.col("slot") / file_rows)).cast("int")
    placed.repartitionById(shards * files, file).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return table.sparkSession.read.schema(placed.schema).parquet(path)


def shard_documents(spark: SparkSession, tables: str, shards: int = 40) -> DataFrame:
    """Write all documents as shards and report, from the files, where each one lies."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    return write_shards(docs, run_dir(spark, "document-shards"), shards).select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
