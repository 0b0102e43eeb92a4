"""Look up many keys of many blocks in a table that is spread over tasks.

A block of documents asks about its distinct keys in packets, one for each partition of the
table.  Each partition answers every packet in the packet's own order, so answers carry no
keys.  Keys are 64-bit hashes and spread evenly; a key that all blocks share arrives once
per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from featuremill.llm.storage import stored

PACKET = "part int, block long, kind string, keys binary, a binary, b binary"
ANSWER = "part int, block long, kind string, a binary, b binary"


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes."""
    data = np.ascontiguousarray(values).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes) -> bytes:
    """The bytes of a packed array."""
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def packets(block: int, kind: str, parts: int, keys: np.ndarray, a: np.ndarray,
             b: np.ndarray | None = None) -> pa.RecordBatch:
    """A block's keys and their values, cut by partition of the table."""
    order, cuts = _deal(keys, parts)
    cut = [[pack(x[order][i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
           for x in (keys, a, np.zeros(len(keys), "V0") if b is None else b)]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(parts, dtype=np.int32)), pa.array([block] * parts), pa.array([kind] * parts),
         *map(pa.array, cut)], ["part", "block", "kind", "keys", "a", "b"])


def _deal(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of keys by partition, and where each partition's begin."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def answered(answers: list[dict], kind: str, keys: np.ndarray, parts: int, column: str, dtype) -> np.ndarray:
    """Answers to a block's packets, in the order of its keys."""
    own = sorted((r for r in answers if r["kind"] == kind), key=lambda r: r["part"])
    out = np.empty(len(keys), dtype)
    out[_deal(keys, parts)[0]] = np.frombuffer(b"".join(unpack(r[column]) for r in own), dtype)
    return out


def ask(asked: DataFrame, answer: Callable, name: str) -> DataFrame:
    """Bring the packets of each partition together and store an answer to each.

    `answer(kind, keys, a, b)` gets the keys and values of all packets in a row and returns
    two arrays of the same length, and optionally a table of counts, kept as block -1.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in batch.to_pylist()]
        for part, kind in sorted({(r["part"], r["kind"]) for r in rows}):
            own = sorted((r for r in rows if (r["part"], r["kind"]) == (part, kind)), key=lambda r: r["block"])
            keys = [np.frombuffer(unpack(r["keys"]), np.uint64) for r in own]
            ends = np.cumsum([len(k) for k in keys])
            a, b, summary = answer(kind, np.concatenate(keys), *(b"".join(unpack(r[c]) for r in own) for c in "ab"))
            out = [(r["block"], pack(a[e - len(k):e]), pack(b[e - len(k):e]))
                   for r, k, e in zip(own, keys, ends, strict=True)] + ([(-1, *map(pack, summary))] if summary else [])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(out), pa.int32()), pa.array([o[0] for o in out]), pa.array([kind] * len(out)),
                 pa.array([o[1] for o in out]), pa.array([o[2] for o in out])], ["part", "block", "kind", "a", "b"])

    return stored(asked.repartition("part", "kind").mapInArrow(run, ANSWER), name)
