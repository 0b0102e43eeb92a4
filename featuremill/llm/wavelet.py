"""Token shards as wavelet matrices.

A shard is one row of a Parquet file: the documents' ids and token counts, and one packed
bit-plane for each bit of a token id.  Rank and select over the planes read any token,
count a token in any range and list where it occurs, without decoding the shard.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuremill.llm.textops import PIECE_BYTES, pieces
from featuremill.llm.tokens import shared_encoder
from featuremill.session import run_dir

SHARD_TOKENS = 2_000_000
WORD = 64  # bits counted together
SHARD_SCHEMA = """shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,
                  zeros array<long>, planes array<binary>"""


class WaveletMatrix:
    """A sequence of unsigned integers as bit-planes, highest bit first.

    After each plane the values with a 0 bit go before those with a 1 bit, both in order.
    """

    def __init__(self, planes: list[bytes], zeros: list[int], size: int):
        self.planes, self.zeros, self.size = planes, zeros, size
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        planes, zeros = [], []
        for level in range(bits - 1, -1, -1):
            ones = (values >> level & 1).astype(bool)
            planes.append(np.packbits(ones, bitorder="little").tobytes())
            low = values[~ones]
            zeros.append(len(low))
            values = np.concatenate([low, values[ones]])
        return cls(planes, zeros, len(values))

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(np.frombuffer(self.planes[level], np.uint8), count=self.size, bitorder="little").view(bool)

    def decode(self) -> np.ndarray:
        """The whole sequence, from the lowest plane up."""
        values = np.zeros(self.size, np.uint32 if len(self.planes) > 16 else np.uint16)
        for level in range(len(self.planes) - 1, -1, -1):
            ones, zeros = self._bits(level), self.zeros[level]
            before = np.empty_like(values)
            before[~ones] = values[:zeros]
            before[ones] = values[zeros:] | values.dtype.type(1 << (len(self.planes) - 1 - level))
            values = before
        return values

    def _rank(self, level: int, position: int) -> int:
        """Ones of a plane before a position."""
        if self._ranks is None:
            self._ranks = []
            for plane in self.planes:
                words = np.frombuffer(plane + bytes(-len(plane) % 8), np.uint64)
                self._ranks.append(np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))
        word, rest = divmod(position, WORD)
        part = int.from_bytes(self.planes[level][word * 8:word * 8 + 8], "little") & ((1 << rest) - 1)
        return int(self._ranks[level][word]) + part.bit_count()

    def access(self, position: int) -> int:
        """The value at a position."""
        value = 0
        for level in range(len(self.planes)):
            ones = self._rank(level, position)
            bit = self._rank(level, position + 1) - ones
            position = self.zeros[level] + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often a value occurs in a range of positions."""
        first, last = self._range(value, start, self.size if end is None else end)
        return last - first

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) bit of a kind in a plane."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > k:
                high = middle
            else:
                low = middle + 1
        return low

    def occurrences(self, value: int) -> list[int]:
        """Every position of a value, in order."""
        first, last = self._range(value, 0, self.size)
        found = []
        for position in range(first, last):
            for level in range(len(self.planes) - 1, -1, -1):
                bit = value >> (len(self.planes) - 1 - level) & 1
                position = self._select(level, bit, position - self.zeros[level] if bit else position)
            found.append(position)
        return found


def write_token_shards(docs: DataFrame, tokenizer_json: str, path: str, end_id: int,
                       order_by: tuple[str, ...] = ("doc_id",), shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text, append `end_id`, and write shards in the order of `order_by`.

    `docs` has doc_id (may be null or repeated), text (null is empty) and the ordering
    columns.  A shard ends with the document that brings it to `shard_tokens`.  `path` must
    be a new folder that all executors reach.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(tokenizer_json)
    bits = max(_largest_id(tokenizer_json), end_id).bit_length()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encoder, shard = shared_encoder(sent.value), TaskContext.get().partitionId() << 32
        ids, parts, counts, total = [], [], [], 0

        def row() -> pa.RecordBatch:
            tokens = np.concatenate(parts)
            matrix = WaveletMatrix.build(tokens.astype(np.uint16 if bits <= 16 else np.uint32), bits)
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "n_tokens": len(tokens), "doc_ids": ids, "doc_tokens": np.concatenate(counts).tolist(),
                "zeros": matrix.zeros, "planes": matrix.planes}], schema=kind)

        kind = pa.schema([("shard", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                          ("doc_tokens", pa.list_(pa.int64())), ("zeros", pa.list_(pa.int64())),
                          ("planes", pa.list_(pa.binary()))])
        for batch, data, offsets in pieces(batches, limit=2 * PIECE_BYTES):
            tokens, bounds = encoder.encode(data, offsets)
            parts.append(np.insert(tokens, bounds[1:], end_id))
            counts.append(np.diff(bounds) + 1)
            ids += batch.column("doc_id").to_pylist()
            total += len(parts[-1])
            if total >= shard_tokens:
                yield row()
                ids, parts, counts, total, shard = [], [], [], 0, shard + 1
        if ids:
            yield row()

    shown = docs.select(F.col("doc_id").cast("long"), "text", *[F.col(c).alias(f"_{i}") for i, c in enumerate(order_by)])
    keys = [f"_{i}" for i in range(len(order_by))]
    ordered = shown.repartitionByRange(_partitions(spark), *keys).sortWithinPartitions(*keys)
    ordered.select("doc_id", "text").mapInArrow(write, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _largest_id(tokenizer_json: str) -> int:
    from tokenizers import Tokenizer
    return Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1


def read_token_report(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, decoded from written shards.

    `start` counts the ids of all documents before it.  The checksum covers the document's
    ids, its end id included, as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row per shard: small beside the documents.
    before = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    starts = shards.select("shard", "n_tokens").withColumn("before", before).select("shard", "before")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = WaveletMatrix(row["planes"], row["zeros"], row["n_tokens"]).decode().astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                sums = [zlib.crc32(tokens[a:b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(row["doc_tokens"], pa.int64()),
                     pa.array(sums, pa.int64()), pa.array([row["shard"]] * len(sums), pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "shard"])

    found = shards.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, shard long")
    return found.join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file in `folder`, by default the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def write_documents(spark: SparkSession, docs: DataFrame, order_by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Write documents as token shards in the shared folder and report what the files hold."""
    path = run_dir(spark, "token-shards")
    write_token_shards(docs, tokenizer_file(), path, end_id=2, order_by=order_by)
    return read_token_report(spark, path)


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as token shards in ascending doc_id order, read back."""
    return write_documents(spark, spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
