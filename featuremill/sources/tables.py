"""Input tables: declared schemas, strict reads and view sources.

A job's input source is a folder (`<folder>/<name>.parquet`, or any format
Spark reads) or the name of a catalog database.  Reads stay lazy, so Catalyst pushes filters
and column pruning down to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featuremill.definitions import FeatureView
from featuremill.functions.time import epoch_micros

# Declared schema of the landed transaction feed.
TRANSACTION_FEED_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_number", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("transaction_date", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("is_p2p_transaction", T.IntegerType()),
    T.StructField("is_zelle_transaction", T.StringType()),
    T.StructField("debit_credit_indicator", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("location_country", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("memo", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# Feed column names and the canonical names the feature jobs use.
TRANSACTION_COLUMN_MAP = {
    "customer_number": "user_id",
    "merchant_name": "counterparty_name",
    "location_country": "transaction_origin_country",
}

# Input table names of the banking jobs.
TRANSACTIONS = "bank_transactions"
CUSTOMERS = "bank_customers"
ACCOUNTS = "bank_accounts"
RISK_ENTITIES = "risk_entities"
CUSTOMER_SNAPSHOTS = ("bank_customer_snapshots", "bank_account_snapshots", "risk_entity_snapshots")
TRAINING_SPINE = "training_spine"
LOOKUP_REQUESTS = "lookup_requests"
FEATURE_SPECS = "feature_specs"


class SchemaMismatch(ValueError):
    pass


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, name_or_path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a whole table by catalog name, or by path in the given format."""
    if "/" not in name_or_path and spark.catalog.tableExists(name_or_path):
        return spark.table(name_or_path)
    return spark.read.format(fmt).options(**(options or {})).load(name_or_path)


def is_database(spark: SparkSession, source: str) -> bool:
    """Whether a job's input source names a catalog database rather than a folder."""
    return "/" not in source and spark.catalog.databaseExists(source)


def read_input(spark: SparkSession, source: str, name: str, fmt: str = "parquet") -> DataFrame:
    """An input table of a catalog database, or of a folder of `<name>.<fmt>` files."""
    if is_database(spark, source):
        return spark.table(f"{source}.{name}")
    return read_table(spark, table_path(source, name, fmt), fmt)


def check_schema(df: DataFrame, declared: T.StructType) -> list[str]:
    """Problems of a DataFrame against a declared schema (missing or mistyped columns)."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(f"column {f.name} is {actual[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    return problems


def conform_to_schema(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Fail on a missing or mistyped column, then keep the declared columns in order."""
    problems = check_schema(df, declared)
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select([f.name for f in declared.fields])


def read_transaction_feed(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The landed transaction feed, checked against its declared schema."""
    return conform_to_schema(read_input(spark, folder, TRANSACTIONS, fmt), TRANSACTION_FEED_SCHEMA)


def canonical_transactions(feed: DataFrame) -> DataFrame:
    """Rename feed columns to the canonical names the feature jobs read."""
    present = {k: v for k, v in TRANSACTION_COLUMN_MAP.items() if k in feed.columns}
    return feed.withColumnsRenamed(present) if present else feed


def event_timestamp(col: Column, dtype: T.DataType) -> Column:
    """An event time as TIMESTAMP; a DATE becomes midnight UTC."""
    if isinstance(dtype, T.TimestampType):
        return col
    return F.timestamp_micros(epoch_micros(col, dtype))


def read_view_source(
    source: DataFrame,
    view: FeatureView,
    column_aliases: dict[str, str] | None = None,
) -> DataFrame:
    """A view's source as key, event_timestamp and the declared features.

    Features come in declared order, cast to their declared types; values
    are not trimmed or case-folded.  `column_aliases` maps a feature name to
    the source column that holds it.  A declared feature absent from the
    source is an error.
    """
    aliases = column_aliases or {}
    fields = {f.name: f.dataType for f in source.schema.fields}
    for needed in (view.join_key, view.timestamp_field):
        if needed not in fields:
            raise SchemaMismatch(f"source of {view.name} lacks column {needed}")
    cols = [
        F.col(view.join_key).cast("long").alias(view.join_key),
        event_timestamp(F.col(view.timestamp_field), fields[view.timestamp_field]).alias("event_timestamp"),
    ]
    for feat in view.features:
        src = aliases.get(feat.name, feat.name)
        if src not in fields:
            raise SchemaMismatch(f"view {view.name} declares {feat.name}, absent from its source")
        cols.append(F.col(src).cast(feat.spark_type).alias(feat.name))
    return source.select(cols)
