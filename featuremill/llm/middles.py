"""Fill-in-the-middle examples: a text is cut in three, and its middle goes to the end.

A text is written into a byte array with a marker before each part.  Two neighbouring
blocks then change places by three reversals, inside the array.  The same exchange in the
other direction, and taking out the markers, gives back the exact text.  Parts:

    psm    <P>prefix<S>suffix<M>middle
    spm    <S>suffix<P>prefix<M>middle
    plain  the text as it is
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.llm.textops import pieces

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
EXAMPLE_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Let the blocks start:middle and middle:end change places, by reversing each and then both."""
    view = np.frombuffer(buffer, np.uint8)
    for a, b in ((start, middle), (middle, end), (start, end)):
        view[a:b] = view[a:b][::-1]


def rearrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """Cut a text before its bytes `first` and `second`, mark the parts and put them in a form's order."""
    out = bytearray(text)
    for cut, marker in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):  # from the right: earlier cuts stay put
        out[cut:cut] = marker
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(out, middle if form == "psm" else 0, suffix, len(out))
    return out


def restore(output: bytes, form: str) -> bytearray:
    """The text that an output was made from."""
    out = bytearray(output)
    if form == "plain":
        return out
    start, turned = (out.index(SUFFIX), out.index(MIDDLE)) if form == "psm" else (0, out.index(PREFIX))
    exchange(out, start, turned, len(out))
    for marker in (PREFIX, MIDDLE, SUFFIX):
        at = out.index(marker)
        del out[at:at + len(marker)]
    return out


def _text(values: list[bytearray]) -> pa.Array:
    return pa.array(values, pa.binary()).view(pa.string())


def middle_examples(docs: DataFrame, seed: int = 1, changed_percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output): one example for each row of `docs`.

    Both cuts, and whether and how a text is rearranged, follow from `seed` and doc_id alone, so
    every run gives the same examples; rows that repeat a doc_id are cut by the same numbers, and
    a null doc_id counts as no digits.  n, the prefix and the middle are counted in code points.
    A null text is an empty one.  Empty texts and texts that hold a marker stay plain, with null
    prefix_chars and middle_chars.  Other columns are left out.
    """
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in pieces(batches):
            # Where each code point begins, and which of them belong to each row.
            points = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            bounds = np.searchsorted(points, offsets)
            raw, rows = data.tobytes(), []
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                text, n = raw[offsets[i]:offsets[i + 1]], int(bounds[i + 1] - bounds[i])
                digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
                draws = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
                if not text or draws[2] % 100 >= changed_percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((doc_id, n, "plain", None, None, text))
                    continue
                low, high = sorted(draw % (n + 1) for draw in draws[:2])
                first, second = (int(points[bounds[i] + k] - offsets[i]) for k in (low, high))
                form = "spm" if draws[3] % 100 < spm_percent else "psm"
                rows.append((doc_id, n, form, low, high - low, rearrange(text, first, second, form)))
            ids, sizes, forms, prefixes, middles, outputs = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(forms), pa.array(prefixes, pa.int64()),
                 pa.array(middles, pa.int64()), _text(outputs)],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(make, EXAMPLE_SCHEMA)


def restored_texts(examples: DataFrame) -> DataFrame:
    """Examples with one more column, `text`: the text that each was made from.  They need `form` and `output`."""
    def undo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in pieces(batches, "output"):
            raw, forms = data.tobytes(), batch.column("form").to_pylist()
            texts = [restore(raw[a:b], form) for a, b, form in zip(offsets[:-1], offsets[1:], forms, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, _text(texts)], [*batch.schema.names, "text"])

    return examples.mapInArrow(undo, examples.drop("text").schema.add("text", "string"))


def fill_in_middles(spark: SparkSession, tables: str) -> DataFrame:
    """An example for every document, as digests of its output and of the text rebuilt from it."""
    examples = middle_examples(spark.read.parquet(f"{tables}/documents.parquet"))
    digest = {f"{name}_sha256": F.sha2(F.col(column).cast("binary"), 256)
              for name, column in (("output", "output"), ("restored", "text"))}
    return restored_texts(examples).withColumns(digest).drop("output", "text")
