"""Profiling, cleaning and gate reports over the raw tables.

These are the checks a data team runs before loading: where the nulls are,
how many rows repeat, what the categorical domains look like, summary
statistics and correlations, and whether landed datasets meet their column
and type contracts.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowyard.operators import profile
from flowyard.operators.rules import log_level_counts
from flowyard.operators.validation import contract_report, required_column_report
from flowyard.session import pin_utc, read_table, run_folder

AUDIO_FEATURES = ["danceability", "energy", "loudness", "speechiness", "acousticness",
                  "instrumentalness", "liveness", "valence", "tempo"]
SONG_CATEGORIES = ["track_genre", "explicit", "key", "mode", "time_signature"]
ATTRIBUTE_NUMBERS = ["square_feet", "bathrooms", "bedrooms", "fee"]

# Columns each music dataset must carry before the daily KPI load may run.
MUSIC_REQUIRED = {
    "plays": ["user_id", "track_id", "listen_time"],
    "songs": ["track_id", "track_genre", "duration_ms", "artists"],
    "listeners": ["user_id", "user_age"],
}

# Column and type contracts of the landed shop datasets.
SHOP_CONTRACTS = {
    "shop_orders": {"order_id": "BIGINT", "user_id": "BIGINT", "num_of_item": "BIGINT",
                    "status": "STRING", "created_at": "TIMESTAMP_TEXT"},
    "order_items": {"id": "BIGINT", "order_id": "BIGINT", "user_id": "BIGINT", "product_id": "BIGINT",
                    "status": "STRING", "created_at": "TIMESTAMP_TEXT", "sale_price": "DOUBLE"},
    "products": {"id": "BIGINT", "sku": "STRING", "category": "STRING", "name": "STRING",
                 "department": "STRING", "cost": "DOUBLE", "retail_price": "DOUBLE"},
}


def _t(spark, base, name):
    pin_utc(spark)
    return read_table(spark, base, name)


def null_profile_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return profile.null_profile(_t(spark, base, "apartment_attributes"))


def duplicate_profile_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return profile.duplicate_profile(_t(spark, base, "plays"))


def distinct_values_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return profile.distinct_values(_t(spark, base, "songs"), SONG_CATEGORIES)


def value_counts_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return profile.value_counts(_t(spark, base, "listeners"), "user_country")


def describe_numeric_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return profile.describe(_t(spark, base, "apartment_attributes"), ATTRIBUTE_NUMBERS)


def correlation_matrix_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return profile.correlation_matrix(_t(spark, base, "songs"), AUDIO_FEATURES)


def popularity_histogram_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return profile.histogram(_t(spark, base, "songs"), "popularity", 10, by="explicit")


def price_box_stats_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return profile.box_stats(_t(spark, base, "apartments"), "price", "source")


def normalize_listeners_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return profile.normalize_text(_t(spark, base, "listeners"), ["user_country", "user_name"])


def drop_incomplete_listeners_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return profile.drop_missing(_t(spark, base, "listeners"))


def impute_attributes_from_tables(spark: SparkSession, base: str) -> DataFrame:
    attrs = _t(spark, base, "apartment_attributes").select("id", "square_feet", "bathrooms")
    return profile.impute(attrs, {"square_feet": "mean", "bathrooms": "median"})


def dataset_readiness_gate_from_tables(spark: SparkSession, base: str) -> DataFrame:
    datasets = {name: _t(spark, base, name) for name in MUSIC_REQUIRED}
    return required_column_report(spark, datasets, MUSIC_REQUIRED)


def document_lines(documents: DataFrame) -> DataFrame:
    """Every line of every document text (whole texts, split on line breaks)."""
    return documents.select("doc_id", F.explode(F.split(F.col("text"), r"\r?\n")).alias("line"))


def log_level_counts_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return log_level_counts(document_lines(_t(spark, base, "documents")), "line")


def validate_and_promote(datasets: dict[str, DataFrame], contracts: dict[str, dict[str, str]],
                         validated_dir: str) -> tuple[DataFrame, int]:
    """Check datasets against their contracts and copy the valid ones to ``validated_dir``.

    Invalid datasets stay where they are; the written report says why.
    Returns the report (read back from ``validated_dir/_report``) and the
    number of valid datasets, which downstream gates compare with the
    number expected.
    """
    spark = next(iter(datasets.values())).sparkSession
    contract_report(datasets, contracts).write.mode("overwrite").parquet(f"{validated_dir}/_report")
    report = spark.read.parquet(f"{validated_dir}/_report")
    valid = [r["dataset"] for r in report.where("valid").select("dataset").collect()]
    for name in valid:
        datasets[name].write.mode("overwrite").parquet(f"{validated_dir}/{name}")
    return report, len(valid)


def shop_file_validation_from_tables(spark: SparkSession, base: str) -> DataFrame:
    datasets = {name: _t(spark, base, name) for name in SHOP_CONTRACTS}
    report, _ = validate_and_promote(datasets, SHOP_CONTRACTS, run_folder(spark, "shop-validation"))
    return report


# --- reference SQL (DuckDB) -----------------------------------------------------

_ATTRIBUTE_COLUMNS = ["id", "category", "body", "amenities", "bathrooms", "bedrooms", "fee", "has_photo",
                      "pets_allowed", "price_display", "price_type", "square_feet", "address", "cityname",
                      "state", "latitude", "longitude"]
_DUCK_TO_SPARK_TYPE = ("CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t = 'INTEGER' THEN 'int' "
                       "WHEN t = 'BIGINT' THEN 'bigint' WHEN t = 'DOUBLE' THEN 'double' "
                       "WHEN t = 'BOOLEAN' THEN 'boolean' ELSE lower(replace(t, ' ', '')) END")

NULL_PROFILE_SQL = (
    "WITH c AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, (SELECT typeof({c}) FROM apartment_attributes LIMIT 1) AS t, "
        f"count(*) - count({c}) AS null_count FROM apartment_attributes" for c in _ATTRIBUTE_COLUMNS)
    + f") SELECT column_name, {_DUCK_TO_SPARK_TYPE} AS data_type, null_count, "
      "sum(null_count) OVER () AS total_nulls, "
      "CAST(sum(CASE WHEN null_count > 0 THEN 1 ELSE 0 END) OVER () AS BIGINT) AS columns_with_nulls FROM c")

DUPLICATE_PROFILE_SQL = """
SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM plays)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM plays)) AS duplicate_rows FROM plays
"""

DISTINCT_VALUES_SQL = "WITH v AS (" + " UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, lower(CAST({c} AS VARCHAR)) AS value FROM songs"
    if c == "explicit" else f"SELECT DISTINCT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM songs"
    for c in SONG_CATEGORIES) + """)
SELECT column_name, value, count(value) OVER (PARTITION BY column_name) AS cardinality FROM v
"""

VALUE_COUNTS_SQL = """
WITH c AS (SELECT user_country, count(*) AS count FROM listeners WHERE user_country IS NOT NULL GROUP BY 1)
SELECT user_country, count, count / sum(count) OVER () AS share,
       count = max(count) OVER () AS is_most, count = min(count) OVER () AS is_least FROM c
"""

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, "
    f"quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, "
    f"max(x) AS max FROM (SELECT CAST({c} AS DOUBLE) AS x FROM apartment_attributes WHERE {c} IS NOT NULL)"
    for c in ATTRIBUTE_NUMBERS)


def _pair_sql(a: str, b: str) -> str:
    cond = f"{a} IS NOT NULL AND NOT isnan({a}) AND {b} IS NOT NULL AND NOT isnan({b})"
    sa = f"stddev_samp({a}) FILTER (WHERE {cond})"
    sb = f"stddev_samp({b}) FILTER (WHERE {cond})"
    if a == b:
        value = f"CASE WHEN {sa} > 0 THEN 1.0 END"
    else:
        value = (f"CASE WHEN {sa} > 0 AND {sb} > 0 THEN covar_samp({a}, {b}) FILTER (WHERE {cond}) "
                 f"/ ({sa} * {sb}) END")
    return f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {value} AS corr FROM songs"


CORRELATION_MATRIX_SQL = " UNION ALL ".join(_pair_sql(a, b) for a, b in itertools.product(AUDIO_FEATURES, repeat=2))

POPULARITY_HISTOGRAM_SQL = """
WITH r AS (SELECT CAST(min(popularity) AS DOUBLE) AS lo, CAST(max(popularity) AS DOUBLE) AS hi FROM songs),
b AS (
  SELECT s.explicit,
         CASE WHEN r.hi = r.lo THEN 1
              ELSE least(CAST(floor((s.popularity - r.lo) / ((r.hi - r.lo) / 10.0)) AS INTEGER) + 1, 10) END AS bin,
         r.lo, r.hi
  FROM songs s, r WHERE s.popularity IS NOT NULL
)
SELECT explicit, bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * ((hi - lo) / 10.0) END AS bin_low,
       CASE WHEN hi = lo THEN hi ELSE lo + bin * ((hi - lo) / 10.0) END AS bin_high,
       count(*) AS rows
FROM b GROUP BY explicit, bin, lo, hi
"""

PRICE_BOX_STATS_SQL = """
WITH v AS (SELECT source, CAST(price AS DOUBLE) AS p FROM apartments WHERE source IS NOT NULL AND price IS NOT NULL),
q AS (SELECT source, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.5) AS median, quantile_cont(p, 0.75) AS q3
      FROM v GROUP BY source)
SELECT q.source, q.q1, q.median, q.q3,
       min(v.p) FILTER (WHERE v.p >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.p) FILTER (WHERE v.p <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.p < q.q1 - 1.5 * (q.q3 - q.q1) OR v.p > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v USING (source) GROUP BY q.source, q.q1, q.median, q.q3
"""

NORMALIZE_LISTENERS_SQL = """
SELECT user_id,
       CASE WHEN lower(regexp_replace(user_name, '^\\s+|\\s+$', '', 'g')) IN ('', '?') THEN NULL
            ELSE lower(regexp_replace(user_name, '^\\s+|\\s+$', '', 'g')) END AS user_name,
       user_age,
       CASE WHEN lower(regexp_replace(user_country, '^\\s+|\\s+$', '', 'g')) IN ('', '?') THEN NULL
            ELSE lower(regexp_replace(user_country, '^\\s+|\\s+$', '', 'g')) END AS user_country,
       created_at
FROM listeners
"""

DROP_INCOMPLETE_LISTENERS_SQL = """
SELECT * FROM listeners WHERE user_id IS NOT NULL AND user_name IS NOT NULL AND user_age IS NOT NULL
  AND user_country IS NOT NULL AND created_at IS NOT NULL
"""

IMPUTE_ATTRIBUTES_SQL = """
SELECT id, coalesce(CAST(square_feet AS DOUBLE), (SELECT avg(square_feet) FROM apartment_attributes)) AS square_feet,
       coalesce(CAST(bathrooms AS DOUBLE),
                (SELECT quantile_cont(CAST(bathrooms AS DOUBLE), 0.5) FROM apartment_attributes)) AS bathrooms
FROM apartment_attributes
"""

DATASET_READINESS_GATE_SQL = """
WITH r AS (
  SELECT 'plays' AS dataset, '' AS missing_columns, (SELECT count(*) FROM plays) AS row_count, true AS valid
  UNION ALL SELECT 'songs', '', (SELECT count(*) FROM songs), true
  UNION ALL SELECT 'listeners', '', (SELECT count(*) FROM listeners), true
)
SELECT *, bool_and(valid AND row_count > 0) OVER () AS ready FROM r
"""

LOG_LEVEL_COUNTS_SQL = """
WITH lines AS (SELECT unnest(regexp_split_to_array(text, '\\r?\\n')) AS line FROM documents),
c AS (SELECT split_part(line, ':', 1) AS level, count(*) AS lines FROM lines GROUP BY 1)
SELECT l.level, coalesce(c.lines, 0) AS lines
FROM (VALUES ('INFO'), ('ERROR'), ('WARNING')) AS l(level) LEFT JOIN c USING (level)
"""
