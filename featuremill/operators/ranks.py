"""Exact cumulative counts over sorted values, without sorting a group in one task.

Quantiles and rank statistics need, for every value, how many rows have a
smaller one.  Rows are first counted per distinct value.  Approximate
quantiles then cut each group's values into ranges of similar size; a
running sum within each range plus the total of the ranges before it is
exact, wherever the cuts fall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

RANGES = 100


def cumulative_counts(counted: DataFrame, groups: list[str], value: str, counts: list[str],
                      ranges: int = RANGES) -> DataFrame:
    """Add `below_<count>` and `total_<count>` to rows that are unique per group and value.

    NULL values are left out; NaN ranks above every number.  `counted` is read
    several times, so callers store it first.  The cuts and range totals are
    broadcast: they hold `ranges` values for each group, and groups are
    features or dates, never keys.
    """
    rows = counted.where(F.col(value).isNotNull())
    cut_at = [i / ranges for i in range(1, ranges)]
    cuts = rows.groupBy(*groups).agg(
        F.percentile_approx(F.when(~F.isnan(value), F.col(value)), cut_at).alias("_cuts"))
    placed = rows.join(F.broadcast(cuts), groups).withColumn(
        "_range", F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col(value))), F.lit(0))).drop("_cuts")
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    range_totals = placed.groupBy(*groups, "_range").agg(*[F.sum(c).alias(c) for c in counts]).select(
        *groups, "_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in counts],
        *[F.sum(c).over(whole).alias(f"total_{c}") for c in counts])
    inside = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = placed.withColumns({f"_inside_{c}": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in counts})
    return ranked.join(F.broadcast(range_totals), [*groups, "_range"]).select(
        *counted.columns, *[(F.col(f"_before_{c}") + F.col(f"_inside_{c}")).alias(f"below_{c}") for c in counts],
        *[f"total_{c}" for c in counts])
