"""Declarations, references, windows and layout settings (no Spark session needed)."""

from datetime import date, datetime, timedelta, timezone

import pytest

from featuremill.definitions import DECLARED_VIEWS, FEATURE_DATE
from featuremill.operators.asof import default_bucket_days
from featuremill.operators.windows import RunWindow, month_starts
from featuremill.plans.backfill import monthly_feature_dates, rolling_feature_dates
from featuremill.plans.retrieval import UnknownReference, resolve_references
from featuremill.sources.catalog import KeyedLayout


def test_declared_views_hold_48_features():
    assert sum(len(v.features) for v in DECLARED_VIEWS.values()) == 48
    user = DECLARED_VIEWS["user_transaction_features"]
    schema = user.table_schema()
    assert [f.name for f in schema.fields][:2] == ["user_id", FEATURE_DATE]
    assert schema.fields[-1].name == "computed_at"
    assert not schema["user_id"].nullable and schema["total_transaction_amount"].nullable
    assert schema["high_amount_transaction_count"].dataType.typeName() == "long"
    assert DECLARED_VIEWS["account_balance_features"].ttl == timedelta(days=7)


def test_references_resolve_exactly():
    refs = resolve_references(["user_transaction_features:transaction_count",
                               "account_risk_features:account_risk_score"], DECLARED_VIEWS, prefix=True)
    assert [r.output_name for r in refs] == ["user_transaction_features__transaction_count",
                                             "account_risk_features__account_risk_score"]
    assert [r.position for r in refs] == [1, 2]
    for bad in ("account_features:account_balance", "user_transaction_features:Transaction_count",
                "user_transaction_features: transaction_count", "user_transaction_features"):
        with pytest.raises(UnknownReference):
            resolve_references([bad], DECLARED_VIEWS)
    with pytest.raises(ValueError):
        resolve_references(["account_balance_features:account_status", "account_balance_features:account_status"],
                           DECLARED_VIEWS)


def test_windows_and_calendars():
    run = RunWindow("2024-03-01", "2024-03-31", "2024-04-01", "2024-04-01T00:00:00")
    assert run.feature_date == date(2024, 3, 1)
    assert run.computed_at == datetime(2024, 4, 1, tzinfo=timezone.utc)
    assert RunWindow(date(2024, 3, 1), date(2024, 3, 31), date(2024, 4, 1), run.computed_at,
                     stamp="available").feature_date == date(2024, 4, 1)
    with pytest.raises(ValueError):
        RunWindow(date(2024, 3, 2), date(2024, 3, 1), date(2024, 4, 1), run.computed_at)
    assert month_starts(date(2024, 11, 15), date(2025, 2, 1)) == [date(2024, 11, 1), date(2024, 12, 1),
                                                                   date(2025, 1, 1), date(2025, 2, 1)]
    dates = monthly_feature_dates(date(2024, 1, 1), date(2024, 12, 1))
    assert dates[0] == date(2024, 2, 1) and dates[-1] == date(2025, 1, 1) and len(dates) == 12
    rolling = rolling_feature_dates(date(2024, 1, 30), date(2024, 12, 31))
    assert rolling[0] == date(2024, 1, 31) and rolling[-1] == date(2025, 1, 1) and len(rolling) == 337


def test_keyed_layout_settings():
    opts = KeyedLayout().options("user_id")
    assert opts["compression"] == "snappy"
    assert opts["parquet.block.size"] == str(128 * 1024 * 1024)
    assert opts["parquet.bloom.filter.enabled#user_id"] == "true"
    assert opts["parquet.bloom.filter.max.bytes"] == str(1024 * 1024)
    assert "parquet.bloom.filter.enabled#user_id" not in KeyedLayout().options(None)


def test_bucket_width_bounds_interval_copies():
    for ttl_days in (1, 7, 30, 90, 365):
        width = default_bucket_days(timedelta(days=ttl_days))
        assert width >= 1 and ttl_days / width <= 4


def test_table_ddl_follows_the_declared_view():
    from featuremill.sources.catalog import _ddl, _sql_options

    ddl = _ddl(DECLARED_VIEWS["account_transaction_features"].table_schema())
    assert ddl.startswith("`account_id` BIGINT NOT NULL, `feature_date` DATE NOT NULL, "
                          "`account_total_transaction_amount` DOUBLE, `account_transaction_count` BIGINT")
    assert ddl.endswith("`computed_at` TIMESTAMP NOT NULL")
    assert _sql_options({"compression": "snappy"}) == "'compression' = 'snappy'"


def test_utc_conversions():
    from featuremill.functions.time import as_date, as_utc_datetime, day_after, day_start

    assert as_date("2024-02-29") == date(2024, 2, 29)
    assert as_utc_datetime("2025-01-15") == datetime(2025, 1, 15, tzinfo=timezone.utc)
    assert as_utc_datetime(datetime(2025, 1, 15, 5)) == datetime(2025, 1, 15, 5, tzinfo=timezone.utc)
    offset = datetime(2025, 1, 15, 5, tzinfo=timezone(timedelta(hours=2)))
    assert as_utc_datetime(offset) == offset
    assert day_start(date(2024, 12, 31)) == datetime(2024, 12, 31, tzinfo=timezone.utc)
    assert day_after(date(2024, 12, 31)) == datetime(2025, 1, 1, tzinfo=timezone.utc)
