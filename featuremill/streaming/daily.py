"""Daily feature tables maintained from the arriving transaction feed.

Each micro-batch (via `foreachBatch`):

1. lands its admitted rows in a raw table partitioned by (transaction day,
   batch id), replacing that batch's partitions, so a replayed batch after
   a failure lands the same rows once.  Rows are gathered by day first: the
   feed's few large files then keep all tasks busy, and a day gets few files.
   Columns that no feature reads stay in the feed;
2. finds the days the batch touched, late arrivals included;
3. replaces the feature-date partitions of these days in the daily table,
   computed from all their landed rows (partition pruning by day).  A
   partition is the least that can be rewritten, and computing its untouched
   groups again costs less than telling them apart and merging them back.

Offsets live in the query's checkpoint, and every write is a pure function
of the batch id and the landed rows, so a restart resumes where it stopped
with no row lost or counted twice.  Distinct counts stay exact, which
Spark's streaming aggregation cannot do.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill import definitions as D
from featuremill.definitions import DECLARED_VIEWS, FeatureView
from featuremill.plans import banking
from featuremill.sources.catalog import FeatureStore
from featuremill.sources.tables import TRANSACTION_FEED_SCHEMA, canonical_transactions

STREAM_COMPUTED_AT = datetime(2025, 1, 1, tzinfo=timezone.utc)
# Feed columns that no daily feature reads, once a row's day is known.
UNREAD_COLUMNS = ("transaction_id", "transaction_date", "memo", "ingested_at")


def transaction_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The landed feed as a stream, read with its declared schema, in landing order."""
    return (spark.readStream.schema(TRANSACTION_FEED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))


def lateness_rule(max_hours: float) -> Column:
    """A row is admitted when it arrives at most `max_hours` after its transaction time."""
    lag = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("transaction_date"))
    return F.coalesce(lag <= F.lit(int(max_hours * 3600 * 1_000_000)), F.lit(False))


@dataclass
class DailyFeatureStream:
    """foreachBatch handler keeping a daily feature table current."""

    store: FeatureStore
    kind: str = "user"
    computed_at: datetime = STREAM_COMPUTED_AT
    admit: Column | None = None
    snapshot: bool = False

    @property
    def view(self) -> FeatureView:
        return DECLARED_VIEWS[D.USER_TRANSACTION_FEATURES if self.kind == "user" else D.ACCOUNT_TRANSACTION_FEATURES]

    @property
    def key(self) -> str:
        return self.view.join_key

    @property
    def raw_table(self) -> str:
        return f"{self.kind}_stream_rows"

    @property
    def late_table(self) -> str:
        return f"{self.kind}_stream_late_rows"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = banking.with_txn_day(canonical_transactions(batch)).where(F.col("txn_day").isNotNull())
        if self.admit is not None:
            flagged = rows.withColumn("_admitted", self.admit).checkpoint()
            late = flagged.where(~F.col("_admitted")).drop("_admitted").withColumn("batch_id", F.lit(batch_id))
            self._replace_batch(spark, self.late_table, late, ["batch_id"])
            rows = flagged.where(F.col("_admitted")).drop("_admitted")
        gathered = rows.drop(*UNREAD_COLUMNS).hint("rebalance", "txn_day").withColumn("batch_id", F.lit(batch_id))
        self._replace_batch(spark, self.raw_table, gathered, ["txn_day", "batch_id"])
        raw = self.store.table(self.raw_table)
        days = [r[0] for r in raw.where(F.col("batch_id") == batch_id).select("txn_day").distinct().collect()]
        if not days:
            return
        # NULL keys' groups are not stored.
        landed = raw.where(F.col("txn_day").isin(days) & F.col(self.key).isNotNull())
        fd = F.date_add(F.col("txn_day"), 1)
        if self.kind == "user":
            fresh = banking.user_features_from_rows(landed, fd, fd, self.computed_at, small_groups=True)
        else:
            fresh = banking.account_features_from_rows(landed, fd, self.computed_at)
        self.store.write(self.view, fresh, mode="replace_dates", in_ranges=self.kind == "user")
        if self.snapshot:
            touched = landed.where(F.col("batch_id") == batch_id).select(self.key, fd.alias(D.FEATURE_DATE))
            stored = self.store.read(self.view).where(F.col(D.FEATURE_DATE).isin([d + timedelta(days=1) for d in days]))
            self._merge_snapshot(stored.join(touched, [self.key, D.FEATURE_DATE], "left_semi"))

    def _replace_batch(self, spark: SparkSession, table: str, df: DataFrame, partitions: list[str]) -> None:
        self.store.replace_partitions(table, df, partitions)

    def _merge_snapshot(self, fresh: DataFrame) -> None:
        """Upsert each changed user's newest row into the lookup snapshot.

        A changed row replaces the snapshot row when its date is the same
        (updated values) or newer; an older date never displaces a newer one.
        """
        table, cols = f"{self.view.name}_snapshot", self.view.table_columns
        newest = fresh.groupBy(self.key).agg(F.max(F.struct(D.FEATURE_DATE, F.struct(*cols).alias("_row"))).alias("_m")).select(
            [F.col(f"_m._row.{c}").alias(c) for c in cols])
        if not self.store.exists(table):
            self.store.publish_snapshot(table, newest, self.key)
            return
        stored = self.store.table(table).select(F.col(self.key).alias("_key"), F.col(D.FEATURE_DATE).alias("_date"))
        changed = newest.join(stored, F.col(self.key) == F.col("_key"), "left").where(
            F.col("_key").isNull() | (F.col(D.FEATURE_DATE) >= F.col("_date"))).select(cols)
        self.store.merge_snapshot(table, changed.checkpoint(), self.key)


def run_daily_stream(spark: SparkSession, stream: DataFrame, handler, checkpoint: str, name: str | None = None):
    """Run a feed stream through a foreachBatch handler until the landed files are consumed."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True))
    if name:
        query = query.queryName(name)
    q = query.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def daily_result(store: FeatureStore, kind: str = "user") -> DataFrame:
    """The stored daily features, and each day's group of rows without a key.

    That group is never stored; it is computed from the landed rows.
    """
    stream = DailyFeatureStream(store, kind)
    rows = store.table(stream.raw_table).where(F.col(stream.key).isNull())
    stamp = F.date_add(F.col("txn_day"), 1)
    if kind == "user":
        keyless = banking.user_features_from_rows(rows, stamp, stamp, stream.computed_at)
    else:
        keyless = banking.account_features_from_rows(rows, stamp, stream.computed_at)
    return store.read(stream.view).unionByName(keyless.select(stream.view.table_columns))


def snapshot_result(store: FeatureStore) -> DataFrame:
    view = DECLARED_VIEWS[D.USER_TRANSACTION_FEATURES]
    return store.table(f"{view.name}_snapshot").select(view.table_columns)

