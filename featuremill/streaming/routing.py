"""Streaming quarantine, lookups and point-in-time joins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featuremill import definitions as D
from featuremill.definitions import DECLARED_VIEWS
from featuremill.plans.ingest import CLEAN_TABLE, QUARANTINE_TABLE, classify
from featuremill.plans.views import Events, stored_source
from featuremill.sources.catalog import FeatureStore
from featuremill.sources.tables import TRANSACTION_FEED_SCHEMA


@dataclass
class QuarantineStream:
    """foreachBatch handler routing valid rows to the clean table and invalid
    ones, with their reason, to the quarantine table.  Each batch replaces
    its own `batch_id` partition, so replays write nothing twice."""

    store: FeatureStore

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = classify(batch).withColumn("batch_id", F.lit(batch_id)).checkpoint()
        feed_cols = [f.name for f in TRANSACTION_FEED_SCHEMA.fields]
        self._replace(CLEAN_TABLE, classified.where(F.col("quarantine_reason").isNull())
                      .select(*feed_cols, "batch_id"))
        self._replace(QUARANTINE_TABLE, classified.where(F.col("quarantine_reason").isNotNull()))

    def _replace(self, table: str, df: DataFrame) -> None:
        self.store.replace_partitions(table, df, ["batch_id"])

    def result(self) -> DataFrame:
        feed_cols = [f.name for f in TRANSACTION_FEED_SCHEMA.fields]
        clean = self.store.table(CLEAN_TABLE).select(*feed_cols, F.lit(None).cast("string").alias("quarantine_reason"))
        held = self.store.table(QUARANTINE_TABLE).select(*feed_cols, "quarantine_reason")
        return clean.unionByName(held)


def answer_lookups(requests: DataFrame, snapshot: DataFrame, key: str, features: list[str]) -> DataFrame:
    """Stream-static left join of arriving requests to a key snapshot (one row per key)."""
    snap = snapshot.select(F.col(key).alias("_sk"), *features)
    return requests.join(snap, F.col(key) == F.col("_sk"), "left").drop("_sk")


@dataclass
class PointInTimeStream:
    """foreachBatch handler joining each batch of spine events to the feature
    rows stored so far, as of each event's time."""

    store: FeatureStore
    features: list[str]
    output: str = "streamed_training_rows"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        view = DECLARED_VIEWS[D.USER_TRANSACTION_FEATURES]
        # Only the dates that the batch's events can see are read.
        joined = stored_source(self.store, view, unique=True).attach(
            Events.of(batch, "event_timestamp"), "user_id", view, {f: f for f in self.features}, self.store.table)
        out = joined.withColumn("batch_id", F.lit(batch_id))
        self.store.replace_partitions(self.output, out, ["batch_id"])


SPINE_STREAM_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("customer_id", T.LongType()), T.StructField("account_id", T.LongType()),
    T.StructField("event_timestamp", T.TimestampType()), T.StructField("label", T.IntegerType()),
])
REQUEST_STREAM_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("account_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])


def file_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
