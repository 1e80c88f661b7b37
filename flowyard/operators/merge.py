"""Keyed merges, deduplication and surrogate keys as pure DataFrame operators.

Each merge returns the new table; callers write it as a new version (see
``flowyard.sources.tables``). Keys compare with SQL semantics, so a NULL key
never matches. Deduplication uses grouped ``max``/``min`` over row structs,
which aggregate partially on the map side, instead of windows that would move
all rows of a hot key into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowyard.operators.ranking import global_rank
from flowyard.session import stage


class DuplicateKeyError(ValueError):
    """A merge source holds differing rows for one key."""


def _rest(df: DataFrame, exclude: list[str]) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per non-null key: greatest ``order``; ties go to the greatest remaining columns.

    Rows with a NULL ``order`` lose to any other row. Struct comparison treats
    NULL fields as lowest.
    """
    rest = _rest(df, keys + [order])
    best = F.max(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in rest])).alias("_best")
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    out = df.where(nonnull).groupBy(*keys).agg(best)
    return out.select(*keys, F.col("_best._o").alias(order), *[F.col("_best." + c).alias(c) for c in rest]) \
        .select(*df.columns)


def consistent_latest(df: DataFrame, keys: list[str], order: str) -> tuple[DataFrame, DataFrame]:
    """Latest version per key, or the key quarantined when differing rows tie for latest.

    Exact repeats count once. Returns ``(kept, quarantined_keys)``.
    """
    rest = _rest(df, keys + [order])
    row = F.struct(*[F.col(c) for c in rest])
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    per_version = (df.where(nonnull).groupBy(*keys, order)
                   .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi")))
    latest = (per_version.groupBy(*keys)
              .agg(F.max_by(F.struct(F.col(order).alias("_o"), "_lo", "_hi"), F.col(order)).alias("_v")))
    ok = F.col("_v._lo").eqNullSafe(F.col("_v._hi"))
    kept = latest.where(ok).select(*keys, F.col("_v._o").alias(order),
                                   *[F.col("_v._hi." + c).alias(c) for c in rest]).select(*df.columns)
    return kept, latest.where(~ok).select(*keys)


def consistent_rows(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """One row per key whose rows are all identical; keys with differing rows are quarantined."""
    rest = _rest(df, keys)
    row = F.struct(*[F.col(c) for c in rest])
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    g = df.where(nonnull).groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    ok = F.col("_lo").eqNullSafe(F.col("_hi"))
    kept = g.where(ok).select(*keys, *[F.col("_hi." + c).alias(c) for c in rest]).select(*df.columns)
    return kept, g.where(~ok).select(*keys)


def require_unique(source: DataFrame, keys: list[str]) -> DataFrame:
    """Drop exact repeats and fail if differing rows share a key; the source is computed once and staged."""
    distinct = stage(source.distinct(), "merge-source")
    clashes = distinct.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if clashes:
        raise DuplicateKeyError(f"merge source has differing rows for one key of {keys}")
    return distinct


def upsert(target: DataFrame, source: DataFrame, keys: list[str], check_unique: bool = True) -> DataFrame:
    """Replace matched rows whole and insert new ones (a keyed MERGE).

    With ``check_unique`` the source must hold one row per key (exact repeats
    are collapsed). Without it this is a staged delete-then-insert and
    repeated source keys all survive.
    """
    source = source.select(*target.columns)
    # The source is used twice below, so it is staged instead of being computed again.
    src = require_unique(source, keys) if check_unique else stage(source, "merge-source")
    return target.join(src.select(*keys), keys, "left_anti").unionByName(src)


def replace_by_key(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Delete target rows whose key appears in ``source``, then insert all source rows."""
    return upsert(target, source, keys, check_unique=False)


def merge_columns(target: DataFrame, source: DataFrame, keys: list[str], update_cols: list[str]) -> DataFrame:
    """On a key match replace only ``update_cols`` (a source NULL overwrites); insert new keys."""
    s = source.select(*keys, *[F.col(c).alias("_s_" + c) for c in update_cols], F.lit(True).alias("_in_s"))
    j = target.withColumn("_in_t", F.lit(True)).join(s, keys, "full")
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in update_cols:
            cols.append(F.when(F.col("_in_s"), F.col("_s_" + c)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def merge_audited(target: DataFrame, source: DataFrame, keys: list[str], now: dt.datetime,
                  stamp_col: str = "load_timestamp") -> DataFrame:
    """Upsert that stamps ``stamp_col`` with ``now`` on every inserted or updated row."""
    stamped = source.withColumn(stamp_col, F.lit(now).cast("timestamp"))
    return upsert(target, stamped, keys)


def update_existing(target: DataFrame, patches: DataFrame, keys: list[str], fields: list[str],
                    present: dict[str, Column] | None = None) -> DataFrame:
    """Patch ``fields`` of rows that already exist; patches for unknown keys are skipped.

    ``present`` maps a field to a boolean column telling whether the patch
    carries that field (an absent field keeps the old value, a present NULL
    sets NULL). By default a field is present when the patch column is non-null.
    """
    present = present or {}
    p = patches.select(*keys, *[F.col(f).alias("_p_" + f) for f in fields],
                       *[(present.get(f, F.col(f).isNotNull())).alias("_has_" + f) for f in fields])
    j = target.join(p, keys, "left")
    return j.select(*[F.when(F.coalesce(F.col("_has_" + c), F.lit(False)), F.col("_p_" + c))
                      .otherwise(F.col(c)).alias(c) if c in fields else F.col(c) for c in target.columns])


def assign_surrogate_keys(existing_max: Column | int, new_rows: DataFrame, order_cols: list[str],
                          key_col: str) -> DataFrame:
    """Give ``new_rows`` keys ``existing_max + 1, + 2, ...`` in ``order_cols`` order.

    The numbering is a distributed global rank over a unique ordering, so it is
    the same on every run over the same input.
    """
    keyed = new_rows.withColumn("_order", F.struct(*[F.col(c) for c in order_cols]))
    ranked = global_rank(keyed, "_order", "_r", descending=False, rank_type="bigint")
    base = existing_max if isinstance(existing_max, Column) else F.lit(existing_max)
    return ranked.withColumn(key_col, (base + F.col("_r")).cast("bigint")).drop("_order", "_r")
