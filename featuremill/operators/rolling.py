"""Trailing-window aggregation: one feature row per key and day, over the
last N days.

Copying every transaction into the N windows it belongs to would multiply
the largest table by N.  Instead:

1. transactions collapse to one partial row per (key, day) with map-side
   partial aggregation, so a hot key shrinks to one row per active day;
2. a key's window holds the same partials from one feature date to the next
   unless a day enters it or leaves it.  The partials are merged once for each
   such stretch of dates (sums and counts add, extremes take extremes), and
   only the finished rows are copied to the stretch's dates, as they stream on;
3. distinct counts cannot be merged from partials without holding sets.
   Each distinct (key, value, day) opens a coverage interval of feature
   dates that ends where the value's next day takes over, or after N days;
   the interval contributes +1 at its start and -1 after its end, and a
   running sum over each key's feature dates is the exact distinct count.
   Only calendar-bounded data is ever held per key, and the number of
   tasks follows the number of rows, so that a task's memory does not grow.

Where only some dates are wanted, as for the events of a training set,
`trailing_windows_at` looks them up among the same partial rows and computes
no others.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from featuremill.functions.time import as_date

FD = "feature_date"


ROWS_PER_TASK = 50_000  # each may become up to one feature row for every day of a window

ONE_DAY = {"_n": "sum", "_first_day": "min", "_last_day": "max"}  # partials that every window has


@dataclass(frozen=True)
class TrailingFeatures:
    """How features of a key's rows over the last days are computed.

    `daily` aggregates the rows of one key and day; `merged` aggregates those
    partials over the days of a window; `distinct` maps a feature to the column
    whose distinct non-NULL values it counts.  `derived` gives further features
    from the merged ones and from `_n` (rows), `_first_day`, `_last_day` and
    `feature_date`.
    """

    key: str
    daily: dict[str, Column]
    merged: dict[str, Column]
    distinct: dict[str, str] = field(default_factory=dict)
    derived: Callable[[], dict[str, Column]] = dict


def _daily_partials(rows: DataFrame, spec: TrailingFeatures, day_col: str) -> DataFrame:
    """One partial row per key and day."""
    day = F.col(day_col)
    return rows.groupBy(spec.key, day_col).agg(F.count(F.lit(1)).alias("_n"), *[c.alias(n) for n, c in spec.daily.items()]).withColumns(
        {"_first_day": day, "_last_day": day})


def _distinct_changes(rows: DataFrame, spec: TrailingFeatures, distinct: dict[str, str], length_days: int, day_col: str,
                      tasks: int | None = None) -> DataFrame:
    """How each distinct count changes per key and feature date, all columns from one scan."""
    day = F.col(day_col)
    values = F.array(*[F.struct(F.lit(name).alias("_attr"), F.col(col).cast("string").alias("_v")) for name, col in distinct.items()])
    seen = rows.select(spec.key, day_col, F.inline(values)).where(F.col("_v").isNotNull()).distinct()
    if tasks is not None:
        seen = seen.repartition(tasks, spec.key, "_attr", "_v")
    seen = seen.withColumn("_next", F.lead(day_col).over(Window.partitionBy(spec.key, "_attr", "_v").orderBy(day_col)))
    last_covered = F.date_add(day, length_days)
    ends = F.date_add(F.least(last_covered, F.coalesce(F.col("_next"), last_covered)), 1)
    one = F.lit(1).cast("long")
    turns = seen.select(spec.key, "_attr", F.inline(F.array(
        F.struct(F.date_add(day, 1).alias(FD), one.alias("_d")), F.struct(ends.alias(FD), (-one).alias("_d")))))
    return turns.groupBy(spec.key, FD).agg(*[
        F.sum(F.when(F.col("_attr") == F.lit(name), F.col("_d"))).alias(f"_d_{name}") for name in distinct])


def _wanted(spec: TrailingFeatures, features: list[str] | None) -> dict[str, str]:
    """The distinct counts that are asked for; each costs rows of its own."""
    return {n: c for n, c in spec.distinct.items() if features is None or n in features}


def trailing_windows(rows: DataFrame, spec: TrailingFeatures, first_end_day: date, last_end_day: date, length_days: int,
                     day_col: str = "txn_day") -> DataFrame:
    """All features per (key, feature_date), for every date whose window holds rows.

    The window of feature date F covers days [F - length, F - 1]; feature
    dates run from `first_end_day + 1` to `last_end_day + 1`.
    """
    first_end_day, last_end_day = as_date(first_end_day), as_date(last_end_day)
    if length_days < 1:
        raise ValueError("window length must be at least one day")
    lo, hi = (F.lit(d + timedelta(days=1)) for d in (first_end_day, last_end_day))
    day, key = F.col(day_col), spec.key
    in_range = rows.where(day.between(F.lit(first_end_day - timedelta(days=length_days - 1)), F.lit(last_end_day)))
    tasks = max(1, math.ceil(in_range.count() / ROWS_PER_TASK))
    # A day's rows enter the windows on the next date and leave them `length_days` later.
    enters = F.date_add(day, 1)
    moved = _daily_partials(in_range, spec, day_col).withColumn("_dates", F.array(enters, F.date_add(enters, length_days))).drop(day_col)
    if spec.distinct:
        changes = _distinct_changes(in_range, spec, spec.distinct, length_days, day_col, tasks)
        moved = moved.unionByName(changes.withColumn("_dates", F.array(FD)).drop(FD), allowMissingColumns=True)
    # From here on, all rows of a key stay in one partition.
    values = [*ONE_DAY, *spec.daily, *[f"_d_{n}" for n in spec.distinct]]
    turns = moved.repartition(tasks, key).select(key, *values, F.posexplode("_dates").alias("_leaving", FD))
    turns = turns.groupBy(key, FD).agg(*[
        F.first(F.when(F.col("_leaving") == 0, F.col(c)), ignorenulls=True).alias(c) for c in values])
    by_date = Window.partitionBy(key).orderBy(F.unix_date(FD))
    window, so_far = by_date.rangeBetween(1 - length_days, 0), by_date.rangeBetween(Window.unboundedPreceding, 0)
    merged = turns.select(
        key, F.greatest(FD, lo).alias("_from"), F.least(F.date_sub(F.lead(FD).over(by_date), 1), hi).alias("_to"),
        *[getattr(F, how)(name).over(window).alias(name) for name, how in ONE_DAY.items()],
        *[c.over(window).alias(n) for n, c in spec.merged.items()],
        *[F.coalesce(F.sum(f"_d_{n}").over(so_far), F.lit(0)).alias(n) for n in spec.distinct])
    stretches = merged.where((F.col("_n") > 0) & (F.col("_from") <= F.col("_to")))
    return stretches.withColumn(FD, F.explode(F.sequence("_from", "_to"))).drop("_from", "_to").withColumns(spec.derived())


def trailing_windows_at(rows: DataFrame, spec: TrailingFeatures, asked: DataFrame, asked_date: str, length_days: int,
                        features: list[str] | None = None, day_col: str = "txn_day") -> DataFrame:
    """Features of the newest window that holds rows, at or before each asked date.

    `asked` has the key and `asked_date`, each pair once and neither NULL.  The
    result has a row for each pair with an earlier row of its key: the pair, the
    window's `feature_date` and the `features` (all by default).  Per key, only
    one row for each active or asked day is ever brought together.
    """
    key, distinct = spec.key, _wanted(spec, features)
    calendar = _daily_partials(rows, spec, day_col).withColumn("_at", F.col(day_col)).drop(day_col)
    if distinct:
        changes = _distinct_changes(rows, spec, distinct, length_days, day_col).withColumnRenamed(FD, "_at")
        calendar = calendar.unionByName(changes, allowMissingColumns=True)
    keys = asked.select(key).distinct()
    calendar = calendar.join(keys, key, "left_semi").unionByName(
        asked.select(key, F.col(asked_date).alias("_asked"), F.col(asked_date).alias("_at")), allowMissingColumns=True)

    def days(order: str, first: int, last: int):
        return Window.partitionBy(key).orderBy(F.unix_date(order)).rangeBetween(first, last)

    # The newest window with rows ends by the asked date, or as the last active day leaves it.
    last_active = F.max("_last_day").over(days("_at", Window.unboundedPreceding, -1))
    dated = calendar.withColumn(FD, F.when(F.col("_asked").isNull(), F.col("_at")).otherwise(
        F.least("_at", F.date_add(last_active, length_days)))).where(F.col(FD).isNotNull())
    window, so_far = days(FD, -length_days, -1), days(FD, Window.unboundedPreceding, 0)
    merged = dated.select(
        key, "_asked", FD, *[getattr(F, how)(name).over(window).alias(name) for name, how in ONE_DAY.items()],
        *[c.over(window).alias(n) for n, c in spec.merged.items()],
        *[F.coalesce(F.sum(f"_d_{n}").over(so_far), F.lit(0)).alias(n) for n in distinct])
    found = merged.where(F.col("_asked").isNotNull() & (F.col("_n") > 0)).withColumns(
        {n: c for n, c in spec.derived().items() if features is None or n in features})
    names = features if features is not None else [*spec.merged, *distinct, *spec.derived()]
    return found.select(key, F.col("_asked").alias(asked_date), FD, *names)
