"""Date windows of feature computations and the stamps put on their rows.

A window is a range of whole UTC days, both ends included.  Its rows are
stamped with a `feature_date` and an `as_of` date:

* "start" stamps the window's first day (the layout of the single-window
  jobs);
* "available" stamps the day after its last day, the first moment the
  window's data is complete.  Histories that point-in-time joins read use
  it, so a training row never sees data from its own future.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuremill.functions.time import as_date, as_utc_datetime, day_after, day_start


@dataclass(frozen=True)
class RunWindow:
    """One computation window with its stamps."""

    start: date
    end: date
    as_of: date
    computed_at: datetime
    stamp: str = "start"

    def __post_init__(self):
        object.__setattr__(self, "start", as_date(self.start))
        object.__setattr__(self, "end", as_date(self.end))
        object.__setattr__(self, "as_of", as_date(self.as_of))
        object.__setattr__(self, "computed_at", as_utc_datetime(self.computed_at))
        validate_window(self.start, self.end)
        if self.stamp not in ("start", "available"):
            raise ValueError(f"unknown stamp rule {self.stamp!r}")

    @property
    def feature_date(self) -> date:
        return self.start if self.stamp == "start" else self.end + timedelta(days=1)


def validate_window(start: date, end: date) -> None:
    if as_date(start) > as_date(end):
        raise ValueError(f"window start {start} is after its end {end}")


def filter_dates(df: DataFrame, col: str, start: date | None, end: date | None) -> DataFrame:
    """Rows whose date or timestamp lies in [start, end], whole UTC days; None leaves a side open.

    The bounds are literals, so the filter reaches the Parquet scan; NULL
    dates drop out.
    """
    if start is not None and end is not None:
        validate_window(start, end)
    c = F.col(col)
    is_date = df.schema[col].dataType.typeName() == "date"
    out = df.where(c.isNotNull())
    if start is not None:
        out = out.where(c >= F.lit(as_date(start) if is_date else day_start(start)))
    if end is not None:
        out = out.where(c <= F.lit(as_date(end)) if is_date else c < F.lit(day_after(end)))
    return out


def month_starts(first: date, last: date) -> list[date]:
    """First days of the calendar months from `first`'s month to `last`'s."""
    out, d = [], as_date(first).replace(day=1)
    last = as_date(last)
    while d <= last:
        out.append(d)
        d = (d.replace(day=28) + timedelta(days=4)).replace(day=1)
    return out


def next_month(col: Column) -> Column:
    """First day of the month after a date."""
    return F.add_months(F.trunc(col, "month"), 1)


def stamp(df: DataFrame, feature_date: Column | date, computed_at: Column | datetime) -> DataFrame:
    """Add the feature_date and computed_at stamps."""
    fd = feature_date if isinstance(feature_date, Column) else F.lit(as_date(feature_date))
    ca = computed_at if isinstance(computed_at, Column) else F.lit(as_utc_datetime(computed_at))
    return df.withColumns({"feature_date": fd, "computed_at": ca})
