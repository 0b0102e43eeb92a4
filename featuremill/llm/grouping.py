"""Split hot groups so that no task compares more than two chunks of one group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_pairs(members: DataFrame, key: str, count: str, member: str, chunk: int) -> DataFrame:
    """Deal the members of each group out so that any two of them meet exactly once.

    A group of up to `chunk` members (its size is in column `count`) stays together.  A
    larger one is cut into k chunks, and each pair of chunks meets under a key of its own,
    which sends every member to k places.  Adds `cell`, the new key; `across`, whether only
    members of different sides are to be compared; and `side`.
    """
    k = F.ceil(F.col(count) / chunk)
    own = F.pmod(F.xxhash64(member), k)
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    out = members.withColumns({"_k": k, "_own": own}).withColumn(
        "_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_k") - 1)))
    return out.withColumns({"cell": F.xxhash64(key, low, high), "across": low != high, "side": F.col("_own") == high}
                           ).drop("_k", "_own", "_other")
