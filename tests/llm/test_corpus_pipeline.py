"""The whole chain of corpus stages on made-up documents."""

import random

import pytest

import corpus_pipeline

WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "so") for b in ("lan", "dor", "fis", "gem", "hup", "nit")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """400 documents: every fourth is bad, 100 to 109 copy 101, and 201 to 203 quote a benchmark item."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = prose(9000, 40)

    def text(i: int) -> str:
        own = prose(101 if 100 <= i < 110 else i, 60)
        return own + (" grubbly" * 3 if i % 4 == 0 else "") + (f" {item}" if i in (201, 202, 203) else "")

    docs = [(i, text(i), "xx", f"site{i % 3}" if i % 7 else None, 0) for i in range(400)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect_and_keeps_the_rest(spark, tables):
    report = corpus_pipeline.run(spark, tables).collect()
    clean = {i for i in range(400) if i % 4 and i not in (201, 202, 203)}
    copies = {i for i in clean if 100 <= i < 110}
    kept = {r.doc_id for r in report}
    assert len(report) == len(kept)
    assert len(kept & copies) == 1
    assert kept - copies == clean - copies


def test_stages_return_the_columns_of_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns
