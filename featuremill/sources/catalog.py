"""The feature store's tables: dated feature tables, snapshots and run logs.

Tables are Spark catalog tables in one database whose files sit below the
session's shared folder (see `featuremill.session`), in the store's format
(Parquet unless told otherwise).  Dated feature tables are partitioned by
`feature_date`, with a layout built for key lookups.  Writes go through
`INSERT`, so Spark casts rows to the table's declared types; rows with a
NULL key, date or stamp are refused and counted, since file tables do not
enforce NOT NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featuremill.definitions import COMPUTED_AT, FEATURE_DATE, FeatureView
from featuremill.session import new_run_id, path_exists, run_dir, session_conf, shared_dir
from featuremill.sources.tables import SchemaMismatch

PARTITION_MODE = "spark.sql.sources.partitionOverwriteMode"
BUCKET = "key_bucket"  # the partition column of snapshot tables
DAY_SLOTS = 32_768  # a bitmap's positions; dates less than 89 years apart have places of their own


@dataclass(frozen=True)
class KeyedLayout:
    """File settings for key lookups: Snappy compression, 128 MiB row groups
    (stripes in ORC) and a bloom filter on the join key, in Parquet of at most
    1 MiB per file.  Other formats keep their own defaults."""

    compression: str = "snappy"
    row_group_bytes: int = 128 * 1024 * 1024
    bloom_filter_max_bytes: int = 1024 * 1024
    # Candidate filter sizes halve from the maximum; ten reach down to 2 KiB.
    bloom_filter_candidates: int = 10

    def options(self, key: str | None, fmt: str = "parquet") -> dict[str, str]:
        if fmt == "orc":
            opts = {"compression": self.compression, "orc.stripe.size": str(self.row_group_bytes)}
            return opts | ({"orc.bloom.filter.columns": key} if key else {})
        if fmt != "parquet":
            return {}
        opts = {
            "compression": self.compression,
            "parquet.block.size": str(self.row_group_bytes),
        }
        if key:
            opts[f"parquet.bloom.filter.enabled#{key}"] = "true"
            opts["parquet.bloom.filter.max.bytes"] = str(self.bloom_filter_max_bytes)
            # Size each file's filter to the keys it holds, up to the maximum,
            # instead of giving every file, however small, the largest filter.
            opts["parquet.bloom.filter.adaptive.enabled"] = "true"
            opts["parquet.bloom.filter.candidates.number"] = str(self.bloom_filter_candidates)
            opts[f"parquet.bloom.filter.candidates.number#{key}"] = str(self.bloom_filter_candidates)
        return opts


KEYED_LAYOUT = KeyedLayout()


@dataclass(frozen=True)
class WriteReport:
    """What a write stored and refused.  `rows` reads the stored dates back and adds the rows without a key."""

    table_name: str
    rows_written: int
    null_key_rows: int
    feature_dates: tuple[date, ...] = ()
    rows: DataFrame | None = field(default=None, compare=False, repr=False)


def _sql_options(opts: dict[str, str]) -> str:
    return ", ".join(f"'{k}' = '{v}'" for k, v in opts.items())


def _ddl(schema: T.StructType) -> str:
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString().upper()}{'' if f.nullable else ' NOT NULL'}"
        for f in schema.fields
    )


def _dates_of(bitmap: bytes, first: date | None) -> list[date]:
    """The dates whose places are set in a bitmap, the earliest of which is `first`."""
    if first is None:
        return []
    start = (first - date(1970, 1, 1)).days
    places = [8 * i + bit for i, byte in enumerate(bitmap) if byte for bit in range(8) if byte >> bit & 1]
    return sorted(first + timedelta(days=(place - start) % DAY_SLOTS) for place in places)


def key_bucket(key: str, buckets: int) -> Column:
    """The bucket that Spark's own bucketing puts a key in."""
    return F.pmod(F.hash(key), F.lit(buckets))


class FeatureStore:
    """A database of feature tables and snapshots below a shared folder.

    New snapshot tables are cut into `snapshot_buckets` by key, by default a quarter
    of the session's shuffle partitions; about one for each million keys is right.
    """

    def __init__(self, spark: SparkSession, database: str, location: str, fmt: str = "parquet",
                 snapshot_buckets: int | None = None):
        self.spark = spark
        self.snapshot_buckets = snapshot_buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 4)
        self.fmt = fmt
        self.database = database
        self.location = location.rstrip("/")
        shared_dir(spark)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "featuremill", fmt: str = "parquet") -> FeatureStore:
        """A new, empty store for one run, below the session's shared folder."""
        return cls(spark, f"{name}_{new_run_id()}", run_dir(spark, name), fmt)

    # -- names ---------------------------------------------------------
    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def table_location(self, table: str) -> str:
        return f"{self.location}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def tables(self) -> list[str]:
        return [t.name for t in self.spark.catalog.listTables(self.database)]

    # -- dated feature tables -----------------------------------------
    def create_feature_table(self, view: FeatureView, layout: KeyedLayout = KEYED_LAYOUT) -> bool:
        """Create an empty typed table partitioned by feature_date, if absent.

        Returns True when the table was created, False when it existed
        already; an existing table and its rows are left untouched.
        """
        if self.exists(view.name):
            return False
        options = layout.options(view.join_key, self.fmt)
        had_files = path_exists(self.spark, self.table_location(view.name))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(view.name)} ({_ddl(view.table_schema())}) "
            f"USING {self.fmt} PARTITIONED BY ({FEATURE_DATE}) "
            f"LOCATION '{self.table_location(view.name)}' "
            + (f"OPTIONS ({_sql_options(options)})" if options else "")
        )
        if had_files:
            # Partitions left at the location by an earlier session are picked up.
            self.spark.sql(f"ALTER TABLE {self.qualified(view.name)} RECOVER PARTITIONS")
        return True

    def add_new_features(self, view: FeatureView) -> list[str]:
        """Give an existing table a column for each feature that its view has gained.

        Stored rows read NULL there.  A feature whose type is not that of its
        stored column is refused before anything changes.  Columns of features
        that the view has lost stay.
        """
        stored = {f.name: f.dataType for f in self.table(view.name).schema.fields}
        declared = view.table_schema().fields
        changed = [f"{f.name} is stored as {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}"
                   for f in declared if f.name in stored and stored[f.name] != f.dataType]
        if changed:
            raise SchemaMismatch(f"table {view.name}: " + "; ".join(changed))
        new = [f for f in declared if f.name not in stored]
        if new:
            self.spark.sql(f"ALTER TABLE {self.qualified(view.name)} ADD COLUMNS ({_ddl(T.StructType(new))})")
        return [f.name for f in new]

    def read(self, view: FeatureView) -> DataFrame:
        """A dated feature table in declared column order; features that it does not hold yet are NULL."""
        table = self.spark.table(self.qualified(view.name))
        return table.select([F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in view.table_schema().fields])

    def partitions(self, view: FeatureView) -> list[date]:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(view.name)}").collect()
        return sorted(date.fromisoformat(r[0].split("=", 1)[1]) for r in rows)

    def write(
        self,
        view: FeatureView,
        df: DataFrame,
        mode: str = "replace_dates",
        dates: list[date] | None = None,
        in_ranges: bool = False,
    ) -> WriteReport:
        """Store rows of a view in its dated table.

        mode "overwrite" replaces the whole table, "append" adds rows, and
        "replace_dates" replaces exactly the feature dates written plus any
        of `dates` that came out empty, so reruns are idempotent and every
        other date survives.  Rows with a NULL key, date or stamp are
        refused and counted.  Every row is written once; counts are taken by
        the tasks that write.  A feature new to the view becomes a column.
        `in_ranges` says that each task of `df` already holds a range of dates
        and keys, so that rows need not be moved before they are written.
        """
        if mode not in ("overwrite", "append", "replace_dates"):
            raise ValueError(f"unknown write mode {mode!r}")
        if not self.create_feature_table(view):
            self.add_new_features(view)
        target = self.qualified(view.name)
        key_missing = F.col(view.join_key).isNull()
        storable = ~key_missing & F.col(FEATURE_DATE).isNotNull() & F.col(COMPUTED_AT).isNotNull()
        day = F.when(storable, F.pmod(F.unix_date(FEATURE_DATE), F.lit(DAY_SLOTS)))
        seen = Observation()
        # Rebalancing splits large weeks over several tasks and puts small ones together; within
        # files, keys are in order for lookups.  A key's rows of one week are much alike and travel
        # side by side, so they compress to a fraction of what they take when dates part them.
        week = F.floor(F.unix_date(FEATURE_DATE) / F.lit(7))
        gathered = df.select(*view.table_columns) if in_ranges else (
            df.select(*view.table_columns, week.alias("_week")).hint("rebalance", "_week").drop("_week"))
        rows = (gathered.sortWithinPartitions(FEATURE_DATE, view.join_key)
                .observe(seen, F.count_if(storable).alias("stored"), F.count_if(key_missing).alias("null_keys"),
                         F.min(F.when(storable, F.col(FEATURE_DATE))).alias("first"),
                         F.bitmap_construct_agg(day.cast("long")).alias("days"))
                .where(storable))
        columns = self.spark.table(target).schema.fields
        rows = rows.select([F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                            for f in columns])
        partition_mode = "static" if mode == "overwrite" else "dynamic"
        with session_conf(rows.sparkSession, PARTITION_MODE, partition_mode):
            rows.write.insertInto(target, overwrite=mode != "append")
        counts = seen.get
        written = _dates_of(counts["days"], counts["first"])
        if mode == "replace_dates":
            for d in sorted((set(dates or ()) - set(written)) & set(self.partitions(view)) if dates else ()):
                self._clear_date(view, d)
        self.spark.sql(f"REFRESH TABLE {target}")
        stored = self.read(view).where(F.col(FEATURE_DATE).isin(written)) if written else self.read(view).limit(0)
        return WriteReport(view.name, counts["stored"], counts["null_keys"], tuple(written),
                           stored.unionByName(df.select(view.table_columns).where(key_missing)))

    def _clear_date(self, view: FeatureView, d: date) -> None:
        """Replace one date's partition with nothing, removing it."""
        schema = view.table_schema()
        values = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString().upper()})" for f in schema.fields if f.name != FEATURE_DATE
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.qualified(view.name)} PARTITION ({FEATURE_DATE} = DATE'{d.isoformat()}') "
            f"SELECT {values} WHERE false"
        )
        self.spark.sql(
            f"ALTER TABLE {self.qualified(view.name)} DROP IF EXISTS PARTITION ({FEATURE_DATE} = DATE'{d.isoformat()}')"
        )

    # -- plain tables --------------------------------------------------
    def save(self, table: str, df: DataFrame, mode: str = "overwrite", partition_by: list[str] | None = None,
             options: dict[str, str] | None = None) -> DataFrame:
        """Save a DataFrame as a table of the store and return it read back."""
        writer = df.write.format(self.fmt).mode(mode).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.option("path", self.table_location(table)).saveAsTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def register(self, table: str, path: str, fmt: str = "parquet") -> None:
        """Make files that lie elsewhere readable as a table of the store; nothing is copied."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} USING {fmt} LOCATION '{path}'")

    def replace_partitions(self, table: str, df: DataFrame, partition_by: list[str]) -> None:
        """Replace the partitions of a plain table that `df` holds, creating the
        table on first use.  Rewriting the same partitions again leaves the
        table as it was, so replayed batches and reruns are idempotent."""
        if not self.exists(table):
            self.save(table, df.limit(0), mode="errorifexists", partition_by=partition_by)
        columns = self.table(table).columns
        # The setting must be on the session that owns `df`; a streaming batch
        # runs in a clone of the store's session.
        with session_conf(df.sparkSession, PARTITION_MODE, "dynamic"):
            df.select(columns).write.insertInto(self.qualified(table), overwrite=True)
        self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    # -- versioned snapshots -------------------------------------------
    def _snapshot_property(self, table: str, name: str, default: int) -> int:
        if not self.exists(table):
            return default
        props = {r[0]: r[1] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()}
        return int(props.get(f"featuremill.{name}", default))

    def snapshot_version(self, table: str) -> int:
        """Current version number of a snapshot table, 0 when none exists."""
        return self._snapshot_property(table, "version", 0)

    def buckets_of(self, table: str) -> int:
        """How many buckets a snapshot table has, or will have once it is created."""
        return self._snapshot_property(table, "buckets", self.snapshot_buckets)

    def publish_snapshot(self, table: str, df: DataFrame, key: str, layout: KeyedLayout = KEYED_LAYOUT,
                         only: list[int] | None = None) -> int:
        """Write `df`, one row per key, as the next version of a snapshot table and switch to it.

        The table is bucketed by key, so joins on the key read it in place, and
        each bucket is a partition with a folder of its own.  With `only`, `df`
        holds the rows of those buckets and the others keep their files.  New
        files go to the version's own folder before the catalog points to them:
        readers never see a half-written bucket, and a job may read the current
        version while it writes the next.  Folders of earlier versions stay.
        """
        version, buckets = self.snapshot_version(table) + 1, self.buckets_of(table)
        # A run stopped mid-publish may have left files of an unpublished
        # version behind; they are skipped, never read or reused.
        while path_exists(self.spark, f"{self.table_location(table)}/v{version:06d}"):
            version += 1
        path, target = f"{self.table_location(table)}/v{version:06d}", self.qualified(table)
        first = not self.exists(table)
        written = target if first else self.qualified(f"{table}_v{version:06d}")
        (df.withColumn(BUCKET, key_bucket(key, buckets)).repartition(buckets, key)
         .write.format(self.fmt).options(**layout.options(key, self.fmt)).partitionBy(BUCKET)
         .bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(written))
        if not first:
            found = [r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {written}").collect()]
            replaced = ", ".join(f"PARTITION ({BUCKET} = {b})" for b in (range(buckets) if only is None else only))
            self.spark.sql(f"ALTER TABLE {target} DROP IF EXISTS {replaced}")
            if found:
                added = " ".join(f"PARTITION ({BUCKET} = {b}) LOCATION '{path}/{BUCKET}={b}'" for b in found)
                self.spark.sql(f"ALTER TABLE {target} ADD {added}")
            self.spark.sql(f"DROP TABLE {written}")  # its files belong to the snapshot now
            self.spark.sql(f"REFRESH TABLE {target}")
        self.spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES "
                       f"('featuremill.version' = '{version}', 'featuremill.buckets' = '{buckets}')")
        return version

    def merge_snapshot(self, table: str, rows: DataFrame, key: str) -> int:
        """Put `rows`, one per key, into a snapshot in place of those with the same keys.

        Only the buckets of these keys are written, as a new version; without
        rows nothing is.  `rows` are read more than once, so they should be stored
        or checkpointed.
        """
        # At most one number for each bucket of the table.
        touched = [r[0] for r in rows.select(key_bucket(key, self.buckets_of(table))).distinct().collect()]
        if not touched:
            return self.snapshot_version(table)
        kept = self.table(table).where(F.col(BUCKET).isin(touched)).join(rows.select(key), key, "left_anti").drop(BUCKET)
        return self.publish_snapshot(table, kept.unionByName(rows, allowMissingColumns=True), key, only=touched)

    # -- run logs ------------------------------------------------------
    def log_rows(self, table: str, df: DataFrame) -> None:
        """Append rows to a small log table (progress records, high-water marks)."""
        if self.exists(table):
            df.write.insertInto(self.qualified(table), overwrite=False)
        else:
            self.save(table, df, mode="errorifexists")
        self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")

    def read_log(self, table: str) -> DataFrame | None:
        return self.table(table) if self.exists(table) else None
