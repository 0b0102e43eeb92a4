"""Point-in-time (as-of) join of a feature history onto a spine.

For each spine row, the newest history row with the same key whose event
time lies in [ts - ttl, ts] wins; ties on event time go to the later
`computed_at` (where the history has one), then to the greater feature
tuple in declared order, NULL lowest.  The whole winning row is taken, and
no match (or a NULL key) gives NULL features.  Every spine row comes out
exactly once, repeats included.

Plan: the history is reduced to one winner per (key, event time) and cut
into fixed-width time buckets.  Within its bucket a winner is valid until the
next one; the last of a bucket stays valid for its TTL.  Each (key, time) of
the spine asks its own bucket and the few before it that the TTL reaches,
gets at most one row from each, and keeps the newest.  So the
history, by far the larger side, moves once and without copies, a hot key is
spread over its buckets, and no pairs outside a bucket are formed.

Without a TTL, a row may be seen from any later bucket.  Winners are then
valid until the next of their key and are copied into the buckets they
overlap, where the spine asks only its own.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from featuremill.functions.time import MICROS_PER_DAY, epoch_micros

FAR_FUTURE_MICROS = 253402300799000000  # 9999-12-31 23:59:59 UTC


def default_bucket_days(ttl: timedelta | None) -> int:
    """Bucket width: about a quarter of the TTL, so an interval spans at most
    about five buckets, and one day at least."""
    if ttl is None:
        return 7
    return max(1, math.ceil(ttl.total_seconds() / 86400 / 4))


def point_in_time_join(
    spine: DataFrame,
    spine_key: str,
    spine_time: str,
    history: DataFrame,
    history_key: str,
    event_time: str,
    features: list[str],
    ttl: timedelta | None,
    order_features: list[str] | None = None,
    tie_column: str | None = "computed_at",
    output_names: dict[str, str] | None = None,
    matched_time_name: str | None = None,
    bucket_days: int | None = None,
    unique_history: bool = False,
) -> DataFrame:
    """Attach the as-of winning history row's `features` to every spine row.

    `order_features` is the declared feature tuple that breaks ties (all
    `features` by default).  `output_names` renames features in the output;
    `matched_time_name`, if given, adds the winner's event time.  A history
    known to hold one row per key and event time (`unique_history`) needs no
    tie-breaking, which saves a shuffle.
    """
    order_features = list(order_features or features)
    output_names = output_names or {}
    width = (bucket_days or default_bucket_days(ttl)) * MICROS_PER_DAY
    ev_type = history.schema[event_time].dataType
    ts_type = spine.schema[spine_time].dataType
    has_tie = tie_column is not None and tie_column in history.columns

    # One winner per (key, event time); only the requested features go on from here.
    keyed = history.where(F.col(history_key).isNotNull() & F.col(event_time).isNotNull()).withColumns({
        "_hk": F.col(history_key), "_ev": epoch_micros(F.col(event_time), ev_type), "_event": F.col(event_time)})
    requested = (["_event"] if matched_time_name else []) + list(dict.fromkeys(features))
    if unique_history:
        winners = keyed.select("_hk", "_ev", F.struct(*requested).alias("_row"))
    else:
        ranking = list(dict.fromkeys(([tie_column] if has_tie else []) + order_features + requested))
        best = keyed.groupBy("_hk", "_ev").agg(F.max(F.struct(*ranking)).alias("_best"))
        winners = best.select("_hk", "_ev", F.struct(*[F.col(f"_best.{c}").alias(c) for c in requested]).alias("_row"))

    def bucket(micros: Column) -> Column:
        return F.floor(micros / F.lit(width))

    # Validity interval [_ev, _until) of each winner, and the bucket where it is found.
    def until_next(*group: str) -> Column:
        return F.coalesce(F.lead("_ev").over(Window.partitionBy(*group).orderBy("_ev")), F.lit(FAR_FUTURE_MICROS))

    s = spine.withColumns({"_sk": F.col(spine_key), "_ts": epoch_micros(F.col(spine_time), ts_type)})
    asked = s.select(F.col("_sk").alias("_ak"), F.col("_ts").alias("_at")).where(
        F.col("_ak").isNotNull() & F.col("_at").isNotNull())
    if ttl is not None:
        ttl_micros = F.lit(int(ttl.total_seconds() * 1_000_000))
        intervals = winners.withColumn("_b", bucket(F.col("_ev"))).withColumn(
            "_until", F.least(until_next("_hk", "_b"), F.col("_ev") + ttl_micros + 1))
        asked = asked.withColumn("_ab", F.explode(F.sequence(bucket(F.col("_at") - ttl_micros), bucket(F.col("_at")))))
    else:
        # Open intervals are cut at the last spine time, so bucket copies stay bounded.
        last = spine.agg(F.max(epoch_micros(F.col(spine_time), ts_type))).first()[0]
        cap = F.lit((last if last is not None else 0) + 1)
        intervals = winners.withColumn("_until", F.least(until_next("_hk"), cap)).where(F.col("_ev") < F.col("_until"))
        intervals = intervals.withColumn("_b", F.explode(F.sequence(bucket(F.col("_ev")), bucket(F.col("_until") - 1))))
        asked = asked.withColumn("_ab", bucket(F.col("_at")))
    # Intervals may be many times their stored size, which a broadcast would put into every task.
    found = asked.join(
        intervals.hint("merge"),
        (F.col("_ak") == F.col("_hk")) & (F.col("_ab") == F.col("_b"))
        & (F.col("_at") >= F.col("_ev")) & (F.col("_at") < F.col("_until")),
    ).select("_ak", "_at", "_row", F.row_number().over(Window.partitionBy("_ak", "_at").orderBy(F.desc("_ev"))).alias("_place"))
    found = found.where(F.col("_place") == 1).drop("_place")
    joined = s.join(found, (F.col("_sk") == F.col("_ak")) & (F.col("_ts") == F.col("_at")), "left")
    out = [F.col(c) for c in spine.columns]
    if matched_time_name:
        out.append(F.col("_row._event").alias(matched_time_name))
    out += [F.col(f"_row.{c}").alias(output_names.get(c, c)) for c in features]
    return joined.select(out)
