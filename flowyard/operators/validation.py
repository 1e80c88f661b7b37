"""Dataset gates: required columns, type contracts and readiness.

Schemas are metadata and are compared on the driver; row counts and bad-value
counts are Spark aggregations, one per dataset, combined into one report.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowyard.functions.times import is_accepted_timestamp_text


def required_column_report(spark: SparkSession, datasets: dict[str, DataFrame],
                           required: dict[str, list[str]]) -> DataFrame:
    """One row per dataset: missing required columns, rows, valid; plus an overall ``ready``."""
    parts = []
    for name, df in datasets.items():
        missing = sorted(c for c in required.get(name, []) if c not in df.columns)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("dataset"), F.lit(",".join(missing)).alias("missing_columns"),
                             "row_count", F.lit(not missing).alias("valid")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    ready = report.select(F.coalesce(F.bool_and(F.col("valid") & (F.col("row_count") > 0)),
                                     F.lit(False))).scalar()
    return report.withColumn("ready", ready)


SPARK_TYPE_NAMES = {"BIGINT": T.LongType(), "STRING": T.StringType(), "DOUBLE": T.DoubleType(),
                    "TIMESTAMP_TEXT": T.StringType()}


def _contract_checks(schema: T.StructType, contract: dict[str, str]) -> tuple[list[str], list[str], Column, Column]:
    """Missing and mistyped columns, and aggregates that count null integers and bad timestamps."""
    present = {f.name: f.dataType for f in schema.fields}
    missing = sorted(c for c in contract if c not in present)
    mismatched = sorted(c for c, t in contract.items() if c in present and present[c] != SPARK_TYPE_NAMES[t])
    fit = {c: t for c, t in contract.items() if c in present and c not in mismatched}
    null_ints = sum((F.count_if(F.col(c).isNull()) for c, t in fit.items() if t == "BIGINT"), F.lit(0))
    bad_times = sum((F.count_if(F.col(c).isNotNull() & ~is_accepted_timestamp_text(c)) for c, t in fit.items() if t == "TIMESTAMP_TEXT"), F.lit(0))
    return missing, mismatched, null_ints.cast("bigint").alias("null_integers"), bad_times.cast("bigint").alias("bad_timestamps")


def contract_report(datasets: dict[str, DataFrame], contracts: dict[str, dict[str, str]]) -> DataFrame:
    """Check each dataset against ``{column: type}``; ``TIMESTAMP_TEXT`` means timestamp text.

    Reports missing columns, columns of another type, NULLs in BIGINT columns
    and timestamp texts that are neither a date nor a time with up to six
    fraction digits. Bad timestamps are counted but do not make a dataset invalid.
    """
    parts = []
    for name, df in datasets.items():
        missing, mismatched, null_ints, bad_times = _contract_checks(df.schema, contracts[name])
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), null_ints, bad_times).select(
            F.lit(name).alias("dataset"), "rows", F.lit(",".join(missing)).alias("missing_columns"),
            F.lit(",".join(mismatched)).alias("type_mismatches"), "null_integers", "bad_timestamps",
            (F.lit(not missing and not mismatched) & (F.col("null_integers") == 0)).alias("valid")))
    return reduce(DataFrame.unionByName, parts)


#: Footers of landed files read at the same time.
FOOTER_READERS = 8


def file_report(spark: SparkSession, files: list[str], contract: dict[str, str]) -> DataFrame:
    """Judge each Parquet file by itself: rows, null integers, bad timestamps, missing and mistyped columns, and a verdict.

    Files with the same columns are checked together in one job, which groups
    the rows by the file that the scan names. A file with other columns thus
    never spoils the check of the others.
    """
    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        schemas = list(pool.map(lambda f: spark.read.parquet(f).schema, files))
    alike: dict[str, list[int]] = {}
    for i, schema in enumerate(schemas):
        alike.setdefault(schema.json(), []).append(i)
    parts = [spark.createDataFrame([], "file string, rows long, null_integers long, bad_timestamps long, missing_columns string, "
                                       "type_mismatches string, valid boolean")]
    for members in alike.values():
        schema = schemas[members[0]]
        missing, mismatched, null_ints, bad_times = _contract_checks(schema, contract)
        rows = spark.read.schema(schema).parquet(*[files[i] for i in members]).select("*", _plain_path("_metadata.file_path").alias("_file"))
        counts = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("rows"), null_ints, bad_times)
        # A file without rows is in no group.
        listed = spark.createDataFrame([(files[i],) for i in members], "file string")
        parts.append(listed.join(counts, _plain_path("file") == F.col("_file"), "left").fillna(0).select(
            "file", "rows", "null_integers", "bad_timestamps", F.lit(",".join(missing)).alias("missing_columns"),
            F.lit(",".join(mismatched)).alias("type_mismatches"),
            (F.lit(not missing and not mismatched) & (F.col("null_integers") == 0)).alias("valid")))
    return reduce(DataFrame.unionByName, parts)


def _plain_path(path: str) -> Column:
    """A file's path without its scheme and host, which the scan and the file system write in different ways."""
    return F.regexp_replace(F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B"))), "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
