"""Values as of a moment: as-of joins and running values over long histories.

A window over all rows of a key puts a busy customer or listing into one task.
Here each key's history is cut into slices of time. A running value is found
within its slice, and where the slice has none yet, it comes from a summary of
the earlier slices, which holds one row per key and slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def latest_so_far(rows: DataFrame, keys: list[str], at: str, value: Column, name: str,
                  before: bool = False, slice_seconds: int = DAY) -> DataFrame:
    """Add ``name``: the greatest non-null ``value`` of the same keys up to each row's time ``at``.

    ``value`` must grow with time, as a time or a struct that begins with one
    does. Rows of the same moment count as well, unless ``before`` is set. Rows
    with a null time or key get a null.
    """
    timed = rows.withColumns({"_at": F.unix_micros(at), "_value": value})
    timed = timed.withColumn("_slice", F.floor(F.col("_at") / (slice_seconds * 1_000_000)))
    slices = [*keys, "_slice"]
    within = Window.partitionBy(*slices).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1 if before else 0)
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (timed.groupBy(*slices).agg(F.max("_value").alias("_last"))
               .select(*slices, F.max("_last").over(earlier).alias("_carried")).where("_carried is not null"))
    found = timed.withColumn("_found", F.max("_value").over(within)).join(carried, slices, "left")
    known = F.col("_at").isNotNull()
    for k in keys:
        known = known & F.col(k).isNotNull()
    return found.select(*rows.columns, F.when(known, F.coalesce("_found", "_carried")).alias(name))


def in_force(facts: DataFrame, versions: DataFrame, keys: list[str], at: str, since: str, name: str = "in_force",
             slice_seconds: int = DAY) -> DataFrame:
    """Add to each fact the version of its keys that was in force at its time ``at``, as the struct ``name``.

    That is the row of ``versions`` with the greatest ``since`` at or before
    ``at``; of several, the one with the greatest other columns, in their order.
    Facts without such a version get a null, and no fact is lost or repeated.
    """
    others = [c for c in versions.columns if c not in keys and c != since]
    version = F.struct(since, *others)
    fact = F.struct(*facts.columns)
    left = facts.select(*keys, F.col(at).alias("_time"), fact.alias("_fact"))
    right = versions.select(*keys, F.col(since).alias("_time"), version.alias("_version"))
    right = right.where(F.col("_time").isNotNull())
    both = left.unionByName(right, allowMissingColumns=True)
    found = latest_so_far(both, keys, "_time", F.col("_version"), name, slice_seconds=slice_seconds)
    return found.where(F.col("_fact").isNotNull()).select("_fact.*", name)
