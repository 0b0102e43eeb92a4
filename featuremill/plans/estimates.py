"""Approximate distinct counts with bounded memory per group.

Sketches bound the state of a group, however many rows a hot key holds.  A
relative standard deviation of 1% keeps estimates well inside a 5% error bound.
Users are many and most have few values, so their counts use sketches that
start small and grow with what they hold; table-wide counts have one group each
and use `approx_count_distinct`.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.operators.windows import RunWindow
from featuremill.plans import banking, compute
from featuremill.sources.tables import ACCOUNTS, TRAINING_SPINE, read_input, read_transaction_feed

RELATIVE_SD = 0.01


def sketched_count(column: str, rsd: float = RELATIVE_SD) -> Column:
    """Estimated distinct non-NULL values of a text column, from a sketch that is small for few values."""
    marked = F.concat(F.lit("="), F.col(column))  # sketches skip empty texts
    return F.hll_sketch_estimate(F.hll_sketch_agg(marked, min(max(ceil(2 * log2(1.04 / rsd)), 4), 21)))


def approx_user_diversity_counts(spark: SparkSession, data_dir: str, rsd: float = RELATIVE_SD) -> DataFrame:
    """Estimated distinct counterparties, countries and channels per user over the standard window."""
    run = RunWindow(compute.RUN_START, compute.RUN_END, compute.RUN_AS_OF, compute.RUN_COMPUTED_AT)
    rows, _, _ = banking.single_window(read_transaction_feed(spark, data_dir), run)
    return rows.groupBy("user_id").agg(
        sketched_count("counterparty_name", rsd).alias("approx_unique_counterparties"),
        sketched_count("transaction_origin_country", rsd).alias("approx_unique_countries"),
        sketched_count("channel", rsd).alias("approx_unique_channels"),
    )


def approx_key_counts(table_name: str, df: DataFrame, columns: list[str], rsd: float = RELATIVE_SD) -> DataFrame:
    """Exact rows and estimated distinct non-NULL values of columns of one table, in one pass."""
    wide = df.agg(F.count(F.lit(1)).alias("total_rows"),
                  *[F.approx_count_distinct(c, rsd).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(f"{table_name}.{c}").alias("table_column"), F.col(c).alias("approx_distinct"))
                      for c in columns])
    return wide.select("total_rows", F.inline(pairs)).select(
        "table_column", F.col("total_rows").cast("long"), F.col("approx_distinct").cast("long"))


def approx_table_key_counts(spark: SparkSession, data_dir: str, rsd: float = RELATIVE_SD) -> DataFrame:
    """Estimated distinct keys of the large input columns, for capacity planning."""
    t = read_input(spark, data_dir, "bank_transactions")
    return (approx_key_counts("bank_transactions", t, ["transaction_id", "customer_number", "account_id"], rsd)
            .unionByName(approx_key_counts("bank_accounts", read_input(spark, data_dir, ACCOUNTS), ["account_id"], rsd))
            .unionByName(approx_key_counts("training_spine", read_input(spark, data_dir, TRAINING_SPINE),
                                           ["user_id"], rsd)))
