"""Scalar features derived from aggregates and dates.

ANSI mode raises on division by zero, so every ratio is guarded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def p2p_ratio(part: Column, n: Column) -> Column:
    """Share of P2P transactions; 0.0 when there are none."""
    return F.when(n > 0, part.cast("double") / n.cast("double")).otherwise(F.lit(0.0))


def recency_days(last: Column, as_of: Column) -> Column:
    """Days from the last transaction's date to the as-of date (may be negative)."""
    return F.datediff(as_of, last).cast("long")


def mean_gap_days(first: Column, last: Column, n: Column) -> Column:
    """Mean calendar-day gap between transactions; 0.0 for a single one."""
    return F.when(
        n > 1, F.datediff(last, first).cast("double") / (n - 1).cast("double")
    ).otherwise(F.lit(0.0))


def age_days(since: Column, as_of: Column) -> Column:
    """Whole days from a date to the as-of date; NULL stays NULL."""
    return F.datediff(as_of, since).cast("long")
