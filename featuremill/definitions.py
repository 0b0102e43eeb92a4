"""Declared entities and feature views.

A feature view names an entity's join key, the table its rows come from,
the event-time column, a time to live and the typed features it serves.
Views are declared as rows of a specification table (one row per feature);
`load_views` turns those rows into frozen `FeatureView` objects.  The
specification table is a registry of declarations, bounded by the number
of features a team declares, so reading it into the driver is the same as
reading a catalog.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Declared value types and the Spark types that store them.
VALUE_TYPES: dict[str, T.DataType] = {
    "DOUBLE": T.DoubleType(),
    "INT64": T.LongType(),
    "STRING": T.StringType(),
}

FEATURE_DATE = "feature_date"
COMPUTED_AT = "computed_at"

# The views that the banking jobs fill, by name.
USER_TRANSACTION_FEATURES = "user_transaction_features"
ACCOUNT_TRANSACTION_FEATURES = "account_transaction_features"
CUSTOMER_FEATURES = "customer_features"
ACCOUNT_BALANCE_FEATURES = "account_balance_features"
ACCOUNT_RISK_FEATURES = "account_risk_features"

# The three views stored as dated feature tables.
DATED_FEATURE_TABLES = (
    USER_TRANSACTION_FEATURES,
    ACCOUNT_TRANSACTION_FEATURES,
    CUSTOMER_FEATURES,
)


@dataclass(frozen=True)
class Feature:
    name: str
    value_type: str

    @property
    def spark_type(self) -> T.DataType:
        try:
            return VALUE_TYPES[self.value_type]
        except KeyError:
            raise ValueError(f"feature {self.name!r} has unknown type {self.value_type!r}") from None


@dataclass(frozen=True)
class FeatureView:
    """A typed, keyed, time-stamped set of features with a time to live."""

    name: str
    entity: str
    join_key: str
    source_table: str
    timestamp_field: str
    ttl_days: int | None
    features: tuple[Feature, ...]
    domain: str = ""
    tags: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def ttl(self) -> timedelta | None:
        return None if self.ttl_days is None else timedelta(days=self.ttl_days)

    @property
    def feature_names(self) -> list[str]:
        return [f.name for f in self.features]

    def feature(self, name: str) -> Feature:
        for f in self.features:
            if f.name == name:
                return f
        raise KeyError(f"view {self.name!r} declares no feature {name!r}")

    def table_schema(self) -> T.StructType:
        """Schema of the dated feature table: key, date, features, stamp."""
        fields = [
            T.StructField(self.join_key, T.LongType(), False),
            T.StructField(FEATURE_DATE, T.DateType(), False),
        ]
        fields += [T.StructField(f.name, f.spark_type, True) for f in self.features]
        fields.append(T.StructField(COMPUTED_AT, T.TimestampType(), False))
        return T.StructType(fields)

    @property
    def table_columns(self) -> list[str]:
        return [f.name for f in self.table_schema().fields]


def load_views(specs: DataFrame) -> dict[str, FeatureView]:
    """Build the declared views from a specification table.

    Expected columns: view_name, feature_name, value_type, feature_position,
    entity_name, join_key, source_table, timestamp_field, ttl_days, domain.
    Exact copies of a row are read once.  Per view the first row's entity,
    key, source, timestamp field, TTL and domain are used; the data checks
    in `featuremill.plans.reports` flag views whose rows disagree.
    """
    rows = (
        specs.select(
            "view_name", "feature_name", "value_type", "feature_position",
            "entity_name", "join_key", "source_table", "timestamp_field",
            "ttl_days", "domain",
        )
        .distinct()
        .orderBy("view_name", "feature_position", "feature_name")
        .collect()
    )
    grouped: dict[str, list] = {}
    for r in rows:
        grouped.setdefault(r["view_name"], []).append(r)
    views = {}
    for name, rs in grouped.items():
        head = rs[0]
        seen: set[str] = set()
        features = []
        for r in rs:
            if r["feature_name"] in seen:
                continue
            seen.add(r["feature_name"])
            features.append(Feature(r["feature_name"], r["value_type"]))
        views[name] = FeatureView(
            name=name,
            entity=head["entity_name"],
            join_key=head["join_key"],
            source_table=head["source_table"],
            timestamp_field=head["timestamp_field"],
            ttl_days=head["ttl_days"],
            features=tuple(features),
            domain=head["domain"] or "",
        )
    return views


def _view(name, entity, key, source, ts, ttl, domain, features):
    return FeatureView(name, entity, key, source, ts, ttl, tuple(Feature(n, t) for n, t in features), domain)


# The five declared views: name, entity, join key, source, event-time column,
# TTL in days, domain, and (feature, value type) in declared order.
DECLARED_VIEWS: dict[str, FeatureView] = {v.name: v for v in (
    _view("user_transaction_features", "user", "user_id", "user_transaction_features", "feature_date", 30, "payments", [
        ("total_transaction_amount", "DOUBLE"), ("transaction_count", "INT64"),
        ("avg_transaction_amount", "DOUBLE"), ("max_transaction_amount", "DOUBLE"),
        ("min_transaction_amount", "DOUBLE"), ("p2p_transaction_count", "INT64"),
        ("zelle_transaction_count", "INT64"), ("p2p_transaction_ratio", "DOUBLE"),
        ("unique_counterparties", "INT64"), ("unique_countries", "INT64"),
        ("unique_channels", "INT64"), ("days_since_last_transaction", "INT64"),
        ("transaction_frequency_days", "DOUBLE"), ("high_amount_transaction_count", "INT64"),
        ("international_transaction_count", "INT64"),
    ]),
    _view("account_transaction_features", "account", "account_id", "account_transaction_features", "feature_date", 30, "payments", [
        ("account_total_transaction_amount", "DOUBLE"), ("account_transaction_count", "INT64"),
        ("account_avg_transaction_amount", "DOUBLE"), ("account_p2p_transaction_count", "INT64"),
        ("account_zelle_transaction_count", "INT64"), ("account_debit_transaction_count", "INT64"),
        ("account_credit_transaction_count", "INT64"), ("account_high_amount_transaction_count", "INT64"),
        ("account_international_transaction_count", "INT64"),
    ]),
    _view("customer_features", "customer", "customer_id", "customer_features", "feature_date", 30, "customers", [
        ("customer_risk_score", "DOUBLE"), ("customer_risk_rating", "INT64"),
        ("customer_segment", "STRING"), ("total_accounts", "INT64"),
        ("active_accounts", "INT64"), ("customer_age_days", "INT64"),
        ("total_balance", "DOUBLE"), ("avg_account_balance", "DOUBLE"),
        ("max_account_balance", "DOUBLE"),
    ]),
    _view("account_balance_features", "account", "account_id", "bank_accounts", "open_date", 7, "accounts", [
        ("account_balance", "DOUBLE"), ("account_currency", "STRING"), ("account_type", "STRING"),
        ("account_status", "STRING"), ("is_joint_account", "STRING"), ("is_zelle_enabled", "STRING"),
        ("account_holder_name", "STRING"), ("branch_id", "STRING"), ("product_identifier", "STRING"),
    ]),
    _view("account_risk_features", "account", "account_id", "bank_accounts", "open_date", 90, "accounts", [
        ("account_risk_score", "DOUBLE"), ("risk_rating", "INT64"), ("account_age_days", "INT64"),
        ("days_since_account_opened", "INT64"), ("entity_id", "INT64"), ("customer_account_id", "STRING"),
    ]),
)}
