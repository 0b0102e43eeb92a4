"""Time helpers that do not depend on the session time zone.

Feature windows are whole UTC days and a DATE event time means midnight
UTC, whatever time zone the session happens to run in.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000


def as_date(value: date | str) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))


def as_utc_datetime(value: datetime | date | str) -> datetime:
    """A timezone-aware UTC datetime; naive values are read as UTC."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    if isinstance(value, date):
        return datetime.combine(value, time(), tzinfo=timezone.utc)
    text = str(value)
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def day_start(value: date | str) -> datetime:
    """Midnight UTC at the start of a day, as an aware datetime literal."""
    return datetime.combine(as_date(value), time(), tzinfo=timezone.utc)


def day_after(value: date | str) -> datetime:
    return day_start(as_date(value) + timedelta(days=1))


def epoch_micros(col: Column, dtype: T.DataType) -> Column:
    """Microseconds since the epoch; a DATE counts as midnight UTC."""
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast("long") * F.lit(MICROS_PER_DAY)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(col)
    if isinstance(dtype, T.TimestampNTZType):
        # A wall-clock timestamp is read as UTC: its calendar day plus its
        # time of day, with no time-zone conversion.
        seconds = F.date_part(F.lit("SECOND"), col)
        return (
            F.unix_date(F.to_date(col)).cast("long") * F.lit(MICROS_PER_DAY)
            + F.hour(col).cast("long") * F.lit(3_600_000_000)
            + F.minute(col).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long")
        )
    raise TypeError(f"not a date or timestamp type: {dtype}")


def utc_date(col: Column, dtype: T.DataType) -> Column:
    """The UTC calendar day of a date or timestamp column."""
    if isinstance(dtype, T.DateType):
        return col
    micros = epoch_micros(col, dtype)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))

