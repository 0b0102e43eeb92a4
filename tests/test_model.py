"""The fraud model scores exactly the held-out spine rows, consistently."""

from pyspark.sql import functions as F

from featuremill.plans import model
from featuremill.sources.tables import read_input


def test_scores_cover_held_out_rows(spark, sf001):
    scores = model.train_label_model(spark, sf001)
    spine = read_input(spark, sf001, "training_spine")
    held_out = spine.where(F.pmod("row_id", F.lit(5)) == 0)
    assert scores.count() == held_out.count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    per_row = scores.groupBy("row_id").agg(F.countDistinct("score").alias("n"))
    assert per_row.where("n > 1").count() == 0
    got = sorted((r.row_id, r.label) for r in scores.select("row_id", "label").collect())
    exp = sorted((r.row_id, r.label) for r in held_out.select("row_id", "label").collect())
    assert got == exp
