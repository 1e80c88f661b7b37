"""General relational helpers: set operations, reductions, SQL and user functions.

These are thin, named forms of what Spark already does well, kept so that
pipelines read in their own vocabulary: unions by column name, set algebra
with SQL semantics, keyed reductions with partial aggregation, ad hoc SQL over
named DataFrames, and the Arrow-batched path for opaque user code.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce as _fold

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_REDUCERS = {"sum": F.sum, "min": F.min, "max": F.max, "product": F.product, "count": F.count}


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates; missing columns become NULL."""
    return _fold(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows in either input, once each."""
    return a.unionByName(b).distinct()


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs."""
    return a.intersect(b.select(*a.columns))


def difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that are not in ``b``."""
    return a.subtract(b.select(*a.columns))


def first_per_key(df: DataFrame, keys: list[str], order: list[str], descending: bool = False) -> DataFrame:
    """The first row of each key by the ``order`` columns (all ascending, or all descending).

    A grouped ``min_by``/``max_by`` reduces a hot key map-side instead of
    sorting it in one task; make ``order`` unique within a key for a
    deterministic pick.
    """
    rest = [c for c in df.columns if c not in keys]
    pick = F.max_by if descending else F.min_by
    best = pick(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order])).alias("_b")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col("_b." + c).alias(c) for c in rest]).select(*df.columns)


def first_per_key_window(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """As :func:`first_per_key` for any ordering expression, using ``row_number``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def reduce(df: DataFrame, col: str, op: str) -> DataFrame:
    """One-row sum, product, min, max or count of ``col``."""
    return df.agg(_REDUCERS[op](col).alias(f"{op}_{col}"))


def reduce_by_key(df: DataFrame, keys: list[str], col: str, op: str) -> DataFrame:
    """Keyed sum, product, min, max or count of ``col``."""
    return df.groupBy(*keys).agg(_REDUCERS[op](col).alias(f"{op}_{col}"))


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def map_rows(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace columns with caller-supplied Spark expressions."""
    return df.withColumns(exprs)


def filter_by(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows satisfying a caller-supplied Spark predicate."""
    return df.where(predicate)


def apply_groups(df: DataFrame, keys: list[str], fn: Callable, schema: str) -> DataFrame:
    """Run an opaque pandas function per group (Arrow batches; the slow path for user code)."""
    return df.groupBy(*keys).applyInPandas(fn, schema)
