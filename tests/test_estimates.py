"""Approximate distinct counts against exact ones."""

from pyspark.sql import functions as F

from featuremill.operators.windows import RunWindow
from featuremill.plans import banking, compute, estimates
from featuremill.sources.tables import read_transaction_feed


def test_user_estimates_are_close_to_exact_counts(spark, odd):
    run = RunWindow(compute.RUN_START, compute.RUN_END, compute.RUN_AS_OF, compute.RUN_COMPUTED_AT)
    rows, _, _ = banking.single_window(read_transaction_feed(spark, odd), run)
    exact = {r[0]: r[1:] for r in rows.groupBy("user_id").agg(
        F.countDistinct("counterparty_name"), F.countDistinct("transaction_origin_country"), F.countDistinct("channel")).collect()}
    found = {r[0]: r[1:] for r in estimates.approx_user_diversity_counts(spark, odd).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(a - b) <= 0.05 * b for k in exact for a, b in zip(found[k], exact[k]))


def test_sketches_count_empty_texts_and_many_values(spark):
    rows = spark.range(50_000).selectExpr("id % 2 as k", "if(id % 2 = 0, if(id % 4 = 0, '', null), cast(id as string)) as v")
    few, many = (r.n for r in rows.groupBy("k").agg(estimates.sketched_count("v").alias("n")).orderBy("k").collect())
    assert few == 1 and abs(many - 25_000) < 1250
