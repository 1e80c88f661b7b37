"""Rental-listing warehouse: extracts, raw layer, star schema and listing views.

The listing source lands three feeds: ``apartments`` (listing versions),
``apartment_attributes`` and ``viewings``. The jobs here extract them with
bookmarks, merge them into a raw layer and build an apartment dimension, a
viewer dimension and a viewing fact with surrogate keys. Conflicting versions
(differing rows that tie for latest) are quarantined instead of picked at
random. Every table is written as a new version, so a failed load leaves the
previous state intact and a replay of the same input changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowyard.operators.history import in_force
from flowyard.operators.merge import (assign_surrogate_keys, consistent_latest, consistent_rows,
                                      latest_per_key, merge_audited, merge_columns, upsert)
from flowyard.sources.files import read_csv, write_csv
from flowyard.sources.tables import VersionedTable
from flowyard.session import pin_utc, read_table, run_folder, stage

DIMENSION_COLUMNS = ["category", "body", "amenities", "bedrooms", "bathrooms", "square_feet", "address",
                     "cityname", "state", "latitude", "longitude", "has_photo", "pets_allowed",
                     "price_display", "price_type"]

BOOKMARK_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                                T.StructField("load_column", T.StringType()),
                                T.StructField("last_extracted_value", T.StringType())])

# Bookmarks before the first incremental run: (table, load column, last value).
INITIAL_BOOKMARKS = [("apartments", "last_modified_timestamp", "2024-04-01 00:00:00"),
                     ("viewings", "viewed_at", "2024-04-01 00:00:00"),
                     ("apartment_attributes", "id", None)]

RAW_APARTMENTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("currency", T.StringType()), T.StructField("listing_created_on", T.TimestampType()),
    T.StructField("is_active", T.BooleanType()), T.StructField("source_modified_at", T.TimestampType()),
    T.StructField("load_timestamp", T.TimestampType())])

FACT_SCHEMA = T.StructType([
    T.StructField("viewing_id", T.LongType()), T.StructField("apartment_id", T.LongType()),
    T.StructField("user_id", T.IntegerType()), T.StructField("viewed_at", T.TimestampType()),
    T.StructField("is_wishlisted", T.BooleanType()), T.StructField("call_to_action", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)), T.StructField("fee", T.DecimalType(10, 2)),
    T.StructField("currency", T.StringType())])

FACT_KEYS = ["apartment_id", "viewed_at"]
VIEWING_KEYS = ["apartment_id", "user_id", "viewed_at"]


def latest_listing_version(apartments: DataFrame) -> DataFrame:
    """One row per listing id: the most recently modified version, unchanged."""
    return latest_per_key(apartments, ["id"], "last_modified_timestamp")


def current_listings(apartments: DataFrame) -> DataFrame:
    """Latest version per listing; ids whose differing versions tie are left out."""
    kept, _ = consistent_latest(apartments, ["id"], "last_modified_timestamp")
    return kept


def consistent_attributes(attributes: DataFrame) -> DataFrame:
    """Attribute rows of ids whose rows all agree, once each."""
    kept, _ = consistent_rows(attributes, ["id"])
    return kept


def listing_dimension_rows(listings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Inner join of current listings with their attributes, one row per apartment."""
    a = listings.select(F.col("id").alias("apartment_id"), "title")
    b = attributes.select(F.col("id").alias("apartment_id"), *DIMENSION_COLUMNS)
    return a.join(b, "apartment_id").select("apartment_id", "title", *DIMENSION_COLUMNS)


def listing_dimension(apartments: DataFrame, attributes: DataFrame) -> DataFrame:
    return listing_dimension_rows(current_listings(apartments), consistent_attributes(attributes))


def viewer_ids(viewings: DataFrame) -> DataFrame:
    return viewings.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def add_unseen_viewers(dimension: DataFrame, viewings: DataFrame) -> DataFrame:
    """The viewer dimension plus users it does not hold yet (never duplicating one)."""
    new = viewer_ids(viewings).join(dimension, "user_id", "left_anti")
    return dimension.unionByName(new)


def viewer_overlap(viewings: DataFrame, first: str = "2024-03", second: str = "2024-04") -> DataFrame:
    """Membership of each viewer in the two months' viewer sets and their set algebra."""
    month = F.date_format("viewed_at", "yyyy-MM")
    g = (viewings.where(F.col("user_id").isNotNull() & month.isin(first, second))
         .groupBy("user_id")
         .agg(F.bool_or(month == first).alias("in_march"), F.bool_or(month == second).alias("in_april")))
    return g.select("user_id", "in_march", "in_april",
                    (F.col("in_march") & F.col("in_april")).alias("both"),
                    (F.col("in_march") & ~F.col("in_april")).alias("only_march"),
                    (~F.col("in_march") & F.col("in_april")).alias("only_april"))


def viewings_of_day(viewings: DataFrame, day: str) -> DataFrame:
    """Viewings in the half-open UTC day ``[day, day + 1)``; the range filter pushes down."""
    start = F.lit(day + " 00:00:00").cast("timestamp")
    return viewings.where((F.col("viewed_at") >= start) & (F.col("viewed_at") < start + F.expr("INTERVAL 1 DAY")))


def land_day_extract(viewings: DataFrame, day: str, landing: str) -> DataFrame:
    """Write one day's viewings as CSV under ``landing/<day>`` (replacing it) and read it back."""
    path = f"{landing.rstrip('/')}/{day}"
    write_csv(viewings_of_day(viewings, day), path)
    return read_csv(viewings.sparkSession, path, viewings.schema)


def land_snapshot(source: DataFrame, path: str) -> DataFrame:
    """Full snapshot as one headed CSV extract replacing the previous one; read back."""
    write_csv(source, path)
    return read_csv(source.sparkSession, path, source.schema)


def extract_incremental(sources: dict[str, tuple[DataFrame, str]], bookmarks: VersionedTable,
                        landing: str) -> DataFrame:
    """Land each source's rows after its bookmark as CSV, then advance the bookmarks.

    A table without a bookmark value yields all rows; otherwise rows strictly
    after it. NULL load values are never extracted. Bookmarks move to the
    maximum landed value only after every extract is written, and stay put on
    an empty extract. Returns one report row per source table.
    """
    spark = bookmarks.spark
    run = uuid.uuid4().hex[:12]
    marks = {r["table_name"]: r for r in bookmarks.read().collect()}
    report, new_marks = [], []
    for name, (df, col) in sources.items():
        dtype = df.schema[col].dataType
        old = marks[name]["last_extracted_value"] if name in marks else None
        cond = F.col(col).isNotNull()
        if old is not None:
            cond = cond & (F.col(col) > F.lit(old).cast(dtype))
        path = f"{landing.rstrip('/')}/{name}/run={run}"
        write_csv(df.where(cond), path)
        # As text, a time keeps just the digits that its fraction of a second has.
        stats = read_csv(spark, path, df.schema).agg(F.count(F.lit(1)).alias("n"), F.max(col).cast("string").alias("m")).collect()[0]
        value = stats["m"] if stats["n"] else old
        report.append((name, col, stats["n"], value))
        new_marks.append((name, col, value))
    bookmarks.commit(spark.createDataFrame(new_marks, BOOKMARK_SCHEMA))
    return spark.createDataFrame(report, "table_name string, load_column string, rows_extracted bigint, "
                                         "last_extracted_value string")


def load_raw_layer(apartments: DataFrame, attributes: DataFrame, viewings: DataFrame, root: str,
                   now: dt.datetime | None = None) -> DataFrame:
    """Merge landed extracts into the raw layer and return the raw apartments table.

    Apartments: audited upsert of the latest version per id, stamping
    ``load_timestamp``; ids with conflicting tied versions are quarantined.
    Attributes: column merge on id (a NULL overwrites); ids with conflicting
    rows are quarantined. Viewings: keyed merge on apartment, user and time.
    """
    spark = apartments.sparkSession
    now = now or dt.datetime.now(dt.timezone.utc)
    root = root.rstrip("/")
    apt_table = VersionedTable(spark, f"{root}/raw_apartments", RAW_APARTMENTS_SCHEMA)
    attr_table = VersionedTable(spark, f"{root}/raw_apartment_attributes", attributes.schema)
    view_table = VersionedTable(spark, f"{root}/raw_viewings", viewings.schema)

    latest, bad_apts = consistent_latest(apartments, ["id"], "last_modified_timestamp")
    source = latest.withColumnRenamed("last_modified_timestamp", "source_modified_at")
    apt_table.commit(merge_audited(apt_table.read(), source, ["id"], now))
    bad_apts.write.mode("overwrite").parquet(f"{root}/quarantine/apartments")

    attrs, bad_attrs = consistent_rows(attributes, ["id"])
    attr_cols = [c for c in attributes.columns if c != "id"]
    attr_table.commit(merge_columns(attr_table.read(), attrs, ["id"], attr_cols))
    bad_attrs.write.mode("overwrite").parquet(f"{root}/quarantine/apartment_attributes")

    views, bad_views = consistent_rows(viewings.where(F.col("apartment_id").isNotNull()
                                                      & F.col("user_id").isNotNull()
                                                      & F.col("viewed_at").isNotNull()), VIEWING_KEYS)
    view_table.commit(upsert(view_table.read(), views, VIEWING_KEYS))
    bad_views.write.mode("overwrite").parquet(f"{root}/quarantine/viewings")
    return apt_table.read()


def wishlist_flag(c) -> F.Column:
    """True only for exactly 'Y', NULL for NULL, otherwise false."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(c == "Y")


def fact_candidates(viewings: DataFrame, listings: DataFrame, attributes: DataFrame,
                    since: F.Column) -> DataFrame:
    """Viewings at or after ``since`` joined to listing price/currency and fee, one per fact key.

    Colliding viewings of one apartment at one time keep the highest user id,
    then a wishlisted one, then the smallest call to action.
    """
    v = viewings.where(F.col("apartment_id").isNotNull() & F.col("user_id").isNotNull()
                       & F.col("viewed_at").isNotNull() & (F.col("viewed_at") >= since))
    prices = listings.select(F.col("id").alias("apartment_id"), "price", "currency")
    fees = attributes.select(F.col("id").alias("apartment_id"), "fee")
    j = v.join(prices, "apartment_id").join(fees, "apartment_id").withColumn("wish", wishlist_flag("is_wishlisted"))
    wish_rank = F.when(F.col("wish"), 0).when(~F.col("wish"), 1).otherwise(2)
    picked = j.groupBy(*FACT_KEYS).agg(F.min_by(
        F.struct("user_id", "wish", "call_to_action", "price", "fee", "currency"),
        F.struct(-F.col("user_id"), wish_rank, F.col("call_to_action").isNull(), F.col("call_to_action")))
        .alias("_p"))
    return picked.select(*FACT_KEYS, F.col("_p.user_id").alias("user_id"),
                         F.col("_p.wish").alias("is_wishlisted"),
                         F.col("_p.call_to_action").alias("call_to_action"),
                         F.col("_p.price").alias("price"), F.col("_p.fee").alias("fee"),
                         F.col("_p.currency").alias("currency"))


def load_star_schema(apartments: DataFrame, attributes: DataFrame, viewings: DataFrame, root: str) -> DataFrame:
    """Load the apartment and viewer dimensions and the viewing fact; return the fact.

    The fact loads incrementally from its own bookmark (its greatest
    ``viewed_at``, 1970-01-01 when empty); facts already present keep their
    ``viewing_id`` and new facts get the next ids.
    """
    spark = apartments.sparkSession
    root = root.rstrip("/")
    listings = current_listings(apartments)
    attrs = consistent_attributes(attributes)

    dim = listing_dimension_rows(listings, attrs)
    dim_table = VersionedTable(spark, f"{root}/dim_apartments", dim.schema)
    dim_table.commit(upsert(dim_table.read(), dim, ["apartment_id"]))

    users = VersionedTable(spark, f"{root}/dim_viewers", T.StructType([T.StructField("user_id", T.IntegerType())]))
    users.commit(add_unseen_viewers(users.read(), viewings))

    fact_table = VersionedTable(spark, f"{root}/fact_viewings", FACT_SCHEMA)
    current = fact_table.read()
    mark = current.agg(F.max("viewed_at").alias("m"), F.max("viewing_id").alias("k")).collect()[0]
    since = F.lit(mark["m"] or dt.datetime(1970, 1, 1)).cast("timestamp")
    candidates = fact_candidates(viewings, listings, attrs, since)
    ids = current.select(*FACT_KEYS, "viewing_id")
    matched = candidates.join(ids, FACT_KEYS)
    fresh = assign_surrogate_keys(mark["k"] or 0, candidates.join(ids, FACT_KEYS, "left_anti"),
                                  FACT_KEYS, "viewing_id")
    changes = matched.unionByName(fresh).select(*FACT_SCHEMA.fieldNames())
    fact_table.commit(upsert(current, changes, FACT_KEYS))
    return fact_table.read()


# --- table-reading entry points -------------------------------------------------

def _t(spark, base, *names):
    pin_utc(spark)
    return [read_table(spark, base, n) for n in names]


def latest_listing_version_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return latest_listing_version(*_t(spark, base, "apartments"))


def listing_dimension_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return listing_dimension(*_t(spark, base, "apartments", "apartment_attributes"))


def viewer_dimension_from_tables(spark: SparkSession, base: str) -> DataFrame:
    (viewings,) = _t(spark, base, "viewings")
    empty = spark.createDataFrame([], "user_id int")
    return add_unseen_viewers(empty, viewings)


def viewer_overlap_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return viewer_overlap(*_t(spark, base, "viewings"))


def viewings_day_extract_from_tables(spark: SparkSession, base: str) -> DataFrame:
    (viewings,) = _t(spark, base, "viewings")
    return land_day_extract(viewings, "2024-04-15", run_folder(spark, "viewings-day"))


def listing_snapshot_extract_from_tables(spark: SparkSession, base: str) -> DataFrame:
    (apartments,) = _t(spark, base, "apartments")
    return land_snapshot(apartments, run_folder(spark, "listing-snapshot") + "/apartments")


def listing_incremental_extract_from_tables(spark: SparkSession, base: str) -> DataFrame:
    apartments, attributes, viewings = _t(spark, base, "apartments", "apartment_attributes", "viewings")
    root = run_folder(spark, "listing-extract")
    bookmarks = VersionedTable(spark, f"{root}/bookmarks", BOOKMARK_SCHEMA)
    bookmarks.commit(spark.createDataFrame(INITIAL_BOOKMARKS, BOOKMARK_SCHEMA))
    sources = {"apartments": (apartments, "last_modified_timestamp"), "viewings": (viewings, "viewed_at"),
               "apartment_attributes": (attributes, "id")}
    return extract_incremental(sources, bookmarks, f"{root}/landing")


def listing_raw_merge_from_tables(spark: SparkSession, base: str) -> DataFrame:
    apartments, attributes, viewings = _t(spark, base, "apartments", "apartment_attributes", "viewings")
    return load_raw_layer(apartments, attributes, viewings, run_folder(spark, "listing-raw"))


def listing_star_load_from_tables(spark: SparkSession, base: str) -> DataFrame:
    apartments, attributes, viewings = _t(spark, base, "apartments", "apartment_attributes", "viewings")
    return load_star_schema(apartments, attributes, viewings, run_folder(spark, "listing-star"))


# --- reference SQL (DuckDB) -----------------------------------------------------

_APARTMENT_REST = ["title", "source", "price", "currency", "listing_created_on", "is_active"]

LATEST_LISTING_VERSION_SQL = """
SELECT id, title, source, price, currency, listing_created_on, is_active, last_modified_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_modified_timestamp DESC NULLS LAST,
    title DESC NULLS LAST, source DESC NULLS LAST, price DESC NULLS LAST, currency DESC NULLS LAST,
    listing_created_on DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
  FROM apartments WHERE id IS NOT NULL) WHERE rn = 1
"""

_CURRENT_LISTINGS_SQL = """
latest AS (
  SELECT id, max(last_modified_timestamp) AS m FROM apartments WHERE id IS NOT NULL GROUP BY id
),
at_latest AS (
  SELECT DISTINCT a.* FROM apartments a JOIN latest l ON a.id = l.id AND a.last_modified_timestamp = l.m
),
listings AS (
  SELECT * FROM at_latest WHERE id IN (SELECT id FROM at_latest GROUP BY id HAVING count(*) = 1)
),
attrs AS (
  SELECT DISTINCT * FROM apartment_attributes
  WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM apartment_attributes) GROUP BY id HAVING count(*) = 1)
)"""

LISTING_DIMENSION_SQL = "WITH" + _CURRENT_LISTINGS_SQL + """
SELECT l.id AS apartment_id, l.title, a.category, a.body, a.amenities, a.bedrooms, a.bathrooms, a.square_feet,
       a.address, a.cityname, a.state, a.latitude, a.longitude, a.has_photo, a.pets_allowed, a.price_display,
       a.price_type
FROM listings l JOIN attrs a ON l.id = a.id
"""

VIEWER_DIMENSION_SQL = "SELECT DISTINCT user_id FROM viewings WHERE user_id IS NOT NULL"

VIEWER_OVERLAP_SQL = """
WITH m AS (
  SELECT user_id, bool_or(strftime(viewed_at, '%Y-%m') = '2024-03') AS in_march,
         bool_or(strftime(viewed_at, '%Y-%m') = '2024-04') AS in_april
  FROM viewings WHERE user_id IS NOT NULL AND strftime(viewed_at, '%Y-%m') IN ('2024-03', '2024-04')
  GROUP BY user_id
)
SELECT user_id, in_march, in_april, in_march AND in_april AS both,
       in_march AND NOT in_april AS only_march, in_april AND NOT in_march AS only_april FROM m
"""

VIEWINGS_DAY_EXTRACT_SQL = """
SELECT * FROM viewings
WHERE viewed_at >= TIMESTAMPTZ '2024-04-15 00:00:00+00' AND viewed_at < TIMESTAMPTZ '2024-04-16 00:00:00+00'
"""

LISTING_SNAPSHOT_EXTRACT_SQL = "SELECT * FROM apartments"

LISTING_STAR_LOAD_SQL = "WITH" + _CURRENT_LISTINGS_SQL + """,
v AS (
  SELECT w.apartment_id, w.user_id, w.viewed_at,
         CASE WHEN w.is_wishlisted IS NULL THEN NULL ELSE w.is_wishlisted = 'Y' END AS is_wishlisted,
         w.call_to_action, l.price, a.fee, l.currency
  FROM viewings w JOIN listings l ON w.apartment_id = l.id JOIN attrs a ON w.apartment_id = a.id
  WHERE w.apartment_id IS NOT NULL AND w.user_id IS NOT NULL AND w.viewed_at IS NOT NULL
),
picked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY apartment_id, viewed_at ORDER BY user_id DESC,
      CASE WHEN is_wishlisted THEN 0 WHEN NOT is_wishlisted THEN 1 ELSE 2 END,
      call_to_action ASC NULLS LAST) AS rn FROM v) WHERE rn = 1
)
SELECT row_number() OVER (ORDER BY apartment_id, viewed_at) AS viewing_id, apartment_id, user_id, viewed_at,
       is_wishlisted, call_to_action, price, fee, currency
FROM picked
"""

LISTING_RAW_MERGE_COLUMNS_SQL = "WITH" + _CURRENT_LISTINGS_SQL + """
SELECT id, title, source, price, currency, listing_created_on, is_active,
       last_modified_timestamp AS source_modified_at FROM listings
"""

LISTING_INCREMENTAL_EXTRACT_SQL = """
SELECT 'apartments' AS table_name, 'last_modified_timestamp' AS load_column, count(*) AS rows_extracted,
       coalesce(strftime(max(last_modified_timestamp), '%Y-%m-%d %H:%M:%S'), '2024-04-01 00:00:00')
         AS last_extracted_value
FROM apartments WHERE last_modified_timestamp > TIMESTAMPTZ '2024-04-01 00:00:00+00'
UNION ALL
SELECT 'viewings', 'viewed_at', count(*),
       coalesce(strftime(max(viewed_at), '%Y-%m-%d %H:%M:%S'), '2024-04-01 00:00:00')
FROM viewings WHERE viewed_at > TIMESTAMPTZ '2024-04-01 00:00:00+00'
UNION ALL
SELECT 'apartment_attributes', 'id', count(*), CAST(max(id) AS VARCHAR) FROM apartment_attributes WHERE id IS NOT NULL
"""


def conflicting_listing_versions(apartments: DataFrame) -> DataFrame:
    """Rows of listings left out because differing rows tie for the latest version.

    Data owners use it to repair the source: each returned id has at least two
    distinct rows at its greatest ``last_modified_timestamp``.
    """
    _, bad = consistent_latest(apartments, ["id"], "last_modified_timestamp")
    latest = apartments.groupBy("id").agg(F.max("last_modified_timestamp").alias("_m"))
    return (apartments.join(bad, "id").join(latest, "id")
            .where(F.col("last_modified_timestamp") == F.col("_m")).drop("_m").distinct()
            .select(*apartments.columns))


def listing_conflicting_versions_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return conflicting_listing_versions(*_t(spark, base, "apartments"))


LISTING_CONFLICTING_VERSIONS_SQL = """
WITH latest AS (SELECT id, max(last_modified_timestamp) AS m FROM apartments WHERE id IS NOT NULL GROUP BY id),
at_latest AS (SELECT DISTINCT a.* FROM apartments a JOIN latest l ON a.id = l.id AND a.last_modified_timestamp = l.m)
SELECT * FROM at_latest WHERE id IN (SELECT id FROM at_latest GROUP BY id HAVING count(*) > 1)
"""


def listing_price_history(apartments: DataFrame) -> DataFrame:
    """Every price a listing has had and when it took effect; versions without a price are passed over."""
    versions = (apartments.where(F.col("price").isNotNull())
                .select("id", F.col("last_modified_timestamp").alias("effective_at"), "price").distinct())
    before = F.lag("price").over(Window.partitionBy("id").orderBy("effective_at"))
    return versions.withColumn("_before", before).where(~F.col("price").eqNullSafe(F.col("_before"))).drop("_before")


def listing_price_history_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return listing_price_history(*_t(spark, base, "apartments"))


LISTING_PRICE_HISTORY_SQL = """
SELECT id, effective_at, price FROM (
  SELECT *, lag(price) OVER (PARTITION BY id ORDER BY effective_at) AS before
  FROM (SELECT DISTINCT id, last_modified_timestamp AS effective_at, price FROM apartments WHERE price IS NOT NULL))
WHERE price IS DISTINCT FROM before
"""


def viewing_price_in_force(viewings: DataFrame, apartments: DataFrame) -> DataFrame:
    """Every viewing with the price that its listing showed at that moment and the time of that version.

    A version without a price gives a null price; an earlier one never stands in.
    """
    views = viewings.select("apartment_id", "user_id", "viewed_at")
    versions = apartments.select(F.col("id").alias("apartment_id"), F.col("last_modified_timestamp").alias("priced_at"), "price")
    seen = in_force(views, versions, ["apartment_id"], "viewed_at", "priced_at", "_seen")
    return seen.select(*views.columns, "_seen.priced_at", "_seen.price")


def viewing_price_in_force_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return viewing_price_in_force(*_t(spark, base, "viewings", "apartments"))


VIEWING_PRICE_IN_FORCE_SQL = """
SELECT v.apartment_id, v.user_id, v.viewed_at, a.last_modified_timestamp AS priced_at, a.price
FROM viewings v ASOF LEFT JOIN (SELECT DISTINCT id, last_modified_timestamp, price FROM apartments) a
ON v.apartment_id = a.id AND v.viewed_at >= a.last_modified_timestamp
"""


ALERT_KEYS = ["user_id", "apartment_id", "effective_at"]
ALERT_SCHEMA = T.StructType([T.StructField("user_id", T.IntegerType()), T.StructField("apartment_id", T.LongType()),
                             T.StructField("effective_at", T.TimestampType()), T.StructField("old_price", T.DecimalType(10, 2)),
                             T.StructField("new_price", T.DecimalType(10, 2))])


def price_drops(apartments: DataFrame) -> DataFrame:
    """The changes in ``listing_price_history`` that made a listing cheaper, with the price before and after."""
    before = F.lag("price").over(Window.partitionBy("id").orderBy("effective_at"))
    history = listing_price_history(apartments).withColumn("old_price", before)
    return history.where(F.col("price") < F.col("old_price")).select(
        F.col("id").alias("apartment_id"), "effective_at", "old_price", F.col("price").alias("new_price"))


def price_drop_alerts(apartments: DataFrame, viewings: DataFrame, alerts: VersionedTable) -> DataFrame:
    """Add an alert for every price drop and visitor who had wishlisted the listing before it; returns all alerts.

    A visitor's wishes shrink to the first one per listing. Alerts already in
    the table are left alone, so nobody is told twice.
    """
    wishes = (viewings.where(F.col("is_wishlisted") == "Y").groupBy("apartment_id", "user_id")
              .agg(F.min("viewed_at").alias("wished_at")))
    due = price_drops(apartments).join(wishes, "apartment_id").where(F.col("wished_at") < F.col("effective_at"))
    told = alerts.read()
    fresh = stage(due.select(*ALERT_SCHEMA.fieldNames()).join(told.select(*ALERT_KEYS), ALERT_KEYS, "left_anti"), "new-alerts")
    if not fresh.isEmpty():
        alerts.commit(told.unionByName(fresh))
    return alerts.read()


def price_drop_alerts_from_tables(spark: SparkSession, base: str) -> DataFrame:
    apartments, viewings = _t(spark, base, "apartments", "viewings")
    return price_drop_alerts(apartments, viewings, VersionedTable(spark, f"{run_folder(spark, 'price-alerts')}/alerts", ALERT_SCHEMA))


PRICE_DROP_ALERTS_SQL = "WITH h AS (" + LISTING_PRICE_HISTORY_SQL + """),
d AS (SELECT id, effective_at, lag(price) OVER (PARTITION BY id ORDER BY effective_at) AS old_price, price FROM h)
SELECT DISTINCT v.user_id, v.apartment_id, d.effective_at, d.old_price, d.price AS new_price
FROM d JOIN viewings v ON v.apartment_id = d.id AND v.viewed_at < d.effective_at AND v.is_wishlisted = 'Y' WHERE d.price < d.old_price
"""
