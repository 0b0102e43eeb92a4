"""Checks count planted faults exactly; plans push filters down and stay in the JVM."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from featuremill.plans import backfill, compute, estimates
from featuremill.sources.tables import read_input, read_transaction_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark, tiny):
    df = compute.compute_user_transaction_features(spark, tiny)
    from featuremill.operators.windows import RunWindow
    from featuremill.plans import banking

    run = RunWindow(compute.RUN_START, compute.RUN_END, compute.RUN_AS_OF, compute.RUN_COMPUTED_AT)
    plan = _plan(banking.user_transaction_features(read_transaction_feed(spark, tiny), run))
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date" in plan
    assert "memo" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert df.count() > 0


def test_retrieval_plans_have_no_python_or_cartesian_steps(spark, tiny):
    from featuremill.plans import retrieval

    plan = _plan(retrieval.point_in_time_join_account_views(spark, tiny))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_estimates_stay_within_bounds(spark, sf001):
    approx = {r.user_id: r for r in estimates.approx_user_diversity_counts(spark, sf001).collect()}
    exact = {r.user_id: r for r in compute.compute_user_transaction_features(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        for a_col, e_col in (("approx_unique_counterparties", "unique_counterparties"),
                             ("approx_unique_countries", "unique_countries"),
                             ("approx_unique_channels", "unique_channels")):
            assert abs(approx[k][a_col] - e[e_col]) <= max(2, 0.05 * e[e_col])


def test_key_count_estimates_within_five_percent(spark, sf001):
    out = {r.table_column: r for r in estimates.approx_table_key_counts(spark, sf001).collect()}
    assert sorted(out) == ["bank_accounts.account_id", "bank_transactions.account_id",
                           "bank_transactions.customer_number", "bank_transactions.transaction_id",
                           "training_spine.user_id"]
    for table_column, row in out.items():
        table, column = table_column.split(".")
        df = read_input(spark, sf001, table)
        assert row.total_rows == df.count()
        exact = df.where(F.col(column).isNotNull()).select(column).distinct().count()
        assert abs(row.approx_distinct - exact) <= 0.05 * exact
