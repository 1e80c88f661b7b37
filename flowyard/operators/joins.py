"""Join helpers.

Catalogue tables (songs, products, locations, vehicles) are small and bounded,
while the fact tables they enrich can be skewed: one track can hold a tenth of
all plays. A broadcast hash join removes both the shuffle of the big side and
its skew, but only when the small side really is small, so the size is checked
first; beyond the bound the join is left to adaptive execution (sort-merge
with skew splitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest catalogue we broadcast without further thought (rows).
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Larger inputs are returned
    unchanged so the planner picks a shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str | list[str], str]],
              how: str = "inner") -> DataFrame:
    """Join ``fact`` to each ``(dim, keys, suffix)``; clashing dimension columns get ``suffix``."""
    out = fact
    for dim, keys, suffix in dims:
        keys = [keys] if isinstance(keys, str) else list(keys)
        renamed = dim.select(*[F.col(c).alias(c if (c in keys or c not in out.columns) else c + suffix)
                               for c in dim.columns])
        out = out.join(renamed, keys, how)
    return out


def pairs_within(rows: DataFrame, group: str, item: str, part_rows: int = 1000) -> DataFrame:
    """All pairs of different items of one group, as ``item_a`` < ``item_b``; ``rows`` must be distinct.

    A group of more than ``part_rows`` items is joined in parts, so that its
    many pairs are made by many tasks.
    """
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy(group)) / part_rows)
    sized = rows.select(F.col(group).alias("_group"), F.col(item).alias("_item"), parts.alias("_parts"))
    left = sized.select("_group", F.pmod(F.xxhash64("_item"), "_parts").alias("_part"), F.col("_item").alias(f"{item}_a"))
    right = sized.select("_group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_part"), F.col("_item").alias(f"{item}_b"))
    return left.join(right, ["_group", "_part"]).where(F.col(f"{item}_a") < F.col(f"{item}_b")).select(
        F.col("_group").alias(group), f"{item}_a", f"{item}_b")
