"""Data profiling and cleaning operators.

Every profile is one or two aggregations over the input with map-side partial
aggregation; nothing is collected to the driver except schema metadata and
one-row scalar results used as scalar subqueries. Exact quantiles use
``percentile``, whose buffer is a value -> count map, so its memory grows with
the number of distinct values of a group, not with its rows.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _type_name(dtype) -> str:
    return dtype.simpleString().lower()


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: type, null count, and the table's total nulls and columns with nulls."""
    cols = df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    total = sum((F.col(f"_n{i}") for i in range(len(cols))), F.lit(0))
    with_nulls = sum((F.when(F.col(f"_n{i}") > 0, 1).otherwise(0) for i in range(len(cols))), F.lit(0))
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.lit(_type_name(df.schema[c].dataType)).alias("data_type"),
                              F.col(f"_n{i}").alias("null_count"))
                     for i, c in enumerate(cols)])
    return (counts.select(F.inline(rows), total.cast("bigint").alias("total_nulls"),
                          with_nulls.cast("bigint").alias("columns_with_nulls")))


def duplicate_profile(df: DataFrame) -> DataFrame:
    """Total, distinct (nulls equal) and duplicate row counts."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return (groups.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("total_rows"),
                       F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows")))


def _unpivot_text(df: DataFrame, cols: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    return df.select(F.inline(pairs))


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each column's distinct values as text (NULL once if present) and its cardinality."""
    values = _unpivot_text(df, cols).distinct()
    card = values.groupBy("column_name").agg(F.count("value").alias("cardinality"))
    return values.join(F.broadcast(card), "column_name").select("column_name", "value", "cardinality")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency and share of each non-null value, marking the most and least frequent."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    stats = counts.select(F.struct(F.sum("count").alias("t"), F.max("count").alias("hi"),
                                   F.min("count").alias("lo"))).scalar()
    return counts.select(col, "count", (F.col("count") / stats["t"]).alias("share"),
                         (F.col("count") == stats["hi"]).alias("is_most"),
                         (F.col("count") == stats["lo"]).alias("is_least"))


def _unpivot_double(df: DataFrame, cols: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                      for c in cols])
    return df.select(F.inline(pairs)).where(F.col("v").isNotNull())


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column."""
    q = F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (_unpivot_double(df, cols).groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"),
                 F.stddev_samp("v").alias("std"), F.min("v").alias("min"), q.alias("_q"),
                 F.max("v").alias("max"))
            .select("column_name", "count", "mean", "std", "min",
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q75"), "max"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows.

    Computed in one pass: per unordered pair, sample covariance and standard
    deviations over rows where both sides are present and not NaN. A constant
    side or fewer than two rows gives NULL; the diagonal is 1 when defined.
    """
    def valid(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.isnan(F.col(c))

    aggs, names = [], {}
    for i, (a, b) in enumerate(itertools.combinations_with_replacement(cols, 2)):
        both = valid(a) & valid(b)
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        if a == b:
            sd = F.stddev_samp(xa)
            value = F.when(sd > 0, F.lit(1.0))
        else:
            value = F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb))
            value = F.when(F.stddev_samp(xa) > 0, F.when(F.stddev_samp(xb) > 0, value))
        aggs.append(value.alias(f"_p{i}"))
        names[(a, b)] = names[(b, a)] = f"_p{i}"
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                               F.col(names[(a, b)]).alias("corr")) for a in cols for b in cols])
    return wide.select(F.inline(pairs))


def histogram(df: DataFrame, col: str, bins: int = 10, by: str | None = None) -> DataFrame:
    """Equal-width bin counts of ``col`` between its global min and max, per ``by``.

    Bins are left-closed; the maximum goes into the last bin and a constant
    column puts everything in bin 1.
    """
    rng = df.select(F.struct(F.min(col).cast("double").alias("lo"),
                             F.max(col).cast("double").alias("hi"))).scalar()
    lo, hi = rng["lo"], rng["hi"]
    width = (hi - lo) / F.lit(float(bins))
    v = F.col(col).cast("double")
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((v - lo) / width).cast("int") + 1, F.lit(bins)))
    keys = ([by] if by else [])
    return (df.where(F.col(col).isNotNull()).withColumn("bin", b.cast("int"))
            .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("rows"))
            .select(*keys, "bin",
                    F.when(hi == lo, lo).otherwise(lo + (F.col("bin") - 1) * width).alias("bin_low"),
                    F.when(hi == lo, hi).otherwise(lo + F.col("bin") * width).alias("bin_high"),
                    "rows"))


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of ``value`` per ``by`` group."""
    vals = (df.where(F.col(by).isNotNull() & F.col(value).isNotNull())
            .select(by, F.col(value).cast("double").alias("v"))
            .groupBy(by, "v").agg(F.count(F.lit(1)).alias("n")))
    q = (vals.groupBy(by).agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n"))
                               .alias("_q"))
         .select(by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    joined = vals.join(q, by)
    return (joined.groupBy(by, "q1", "median", "q3")
            .agg(F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("lower_whisker"),
                 F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("upper_whisker"),
                 F.coalesce(F.sum(F.when((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi")),
                                         F.col("n"))), F.lit(0)).alias("outliers"))
            .select(by, "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"))


def normalize_text(df: DataFrame, cols: list[str], sentinels: tuple[str, ...] = ("", "?")) -> DataFrame:
    """Trim white space, lower-case and turn sentinel values into NULL; trim column names."""
    out = df
    for c in cols:
        cleaned = F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))
        out = out.withColumn(c, F.when(~cleaned.isin(*sentinels), cleaned))
    return out.toDF(*[c.strip() for c in out.columns])


def drop_missing(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column."""
    return df.dropna(how="any")


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop every column that holds at least one NULL (the column-wise form of dropping)."""
    profile_rows = null_profile(df).where(F.col("null_count") > 0).select("column_name").collect()
    return df.drop(*[r["column_name"] for r in profile_rows])


def impute(df: DataFrame, strategies: dict[str, str], constants: dict[str, object] | None = None) -> DataFrame:
    """Fill NULLs per column by ``mean``, ``median`` (columns become double), ``mode`` or ``constant``.

    The mode is the most frequent non-null value (ties: the smallest);
    ``constants`` gives the value for ``constant`` columns.
    """
    aggs, out = [], df
    for c, how in strategies.items():
        x = F.col(c).cast("double")
        if how == "mean":
            aggs.append(F.avg(x).alias(c))
        elif how == "median":
            aggs.append(F.percentile(x, F.lit(0.5)).alias(c))
        elif how not in ("mode", "constant"):
            raise ValueError(f"unknown strategy {how!r}")
    if aggs:
        fills = df.select(F.struct(*aggs)).scalar()
        for c, how in strategies.items():
            if how in ("mean", "median"):
                out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), fills[c]))
    for c, how in strategies.items():
        if how == "mode":
            counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
            mode = counts.select(F.min_by(c, F.struct(-F.col("_n"), F.col(c)))).scalar()
            out = out.withColumn(c, F.coalesce(F.col(c), mode))
        elif how == "constant":
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit((constants or {})[c]).cast(df.schema[c].dataType)))
    return out
