"""Scheduled batch loads: gate the landed files, compute reports, merge them into serving tables.

Each job takes landed files once (see ``flowyard.sources.landing``), checks
them, computes its reports with the same functions as the ad hoc queries, and
merges the results into keyed tables that are written as new versions. Only
then do the files count as loaded, so a run that fails or is stopped by its
gate loses nothing. A rerun over the same files finds nothing new and changes
nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowyard.functions.times import parse_utc_text
from flowyard.operators.merge import DuplicateKeyError, merge_columns, replace_by_key
from flowyard.operators.validation import required_column_report
from flowyard.plans import music, profiling, shop
from flowyard.session import pin_utc, run_folder
from flowyard.sources.files import read_csv, write_csv
from flowyard.sources.landing import LandedTable, land_files
from flowyard.sources.tables import PartitionedTable, VersionedTable


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:6]


#: The text from which the growing tables take the day they are stored by.
DAY_TEXTS = {"plays": "listen_time", "shop_orders": "created_at"}


def _land(spark: SparkSession, landing: str, root: str, names: list[str]) -> dict[str, LandedTable]:
    days = {n: F.substring(c, 1, 10).try_cast("date") for n, c in DAY_TEXTS.items()}
    return {n: land_files(spark, landing, f"{n}.parquet", f"{root}/_consumed/{n}", f"{root}/staging/{n}", days.get(n))
            for n in names}


def _plays_of_new_days(plays: LandedTable) -> DataFrame:
    """All plays of the days that have new ones, so that late plays add to a day instead of replacing it."""
    return plays.all(plays.new_days())


# --- music: daily genre and hourly KPIs -------------------------------------------

GENRE_KEYS = ["listen_date", "track_genre"]
HOURLY_KEYS = ["listen_date", "listen_hour"]


def hourly_kpi_table(spark: SparkSession, root: str) -> VersionedTable:
    """The warehouse table of hourly KPIs that the music load keeps under ``root``."""
    return VersionedTable(spark, f"{root.rstrip('/')}/warehouse/hourly_kpis", _HOURLY_SCHEMA)


def music_daily_kpi_load(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Gate new plays and the songs and listeners known so far, then replace KPI rows by key; returns the genre table."""
    root = root.rstrip("/")
    landed = _land(spark, landing, root, ["plays", "songs", "listeners"])
    gated = {"plays": landed["plays"].new(), "songs": landed["songs"].all(), "listeners": landed["listeners"].all()}
    report = required_column_report(spark, gated, profiling.MUSIC_REQUIRED)
    report.write.mode("overwrite").parquet(f"{root}/gate_reports/run={_stamp()}")
    genre_table = VersionedTable(spark, f"{root}/warehouse/genre_daily_kpis", _GENRE_SCHEMA)
    hourly_table = hourly_kpi_table(spark, root)
    if not report.select("ready").first()["ready"]:
        return genre_table.read()
    plays, songs = _plays_of_new_days(landed["plays"]), landed["songs"].latest("track_id")
    genre = music.genre_daily_kpis(plays, songs)
    hourly = music.hourly_kpis(plays, songs, landed["listeners"].latest("user_id"))
    genre_table.commit(replace_by_key(genre_table.read(), genre, GENRE_KEYS))
    hourly_table.commit(replace_by_key(hourly_table.read(), hourly, HOURLY_KEYS))
    for table in landed.values():
        table.mark_loaded()
    return genre_table.read()


_GENRE_SCHEMA = T.StructType([
    T.StructField("listen_date", T.DateType()), T.StructField("track_genre", T.StringType()),
    T.StructField("listen_count", T.LongType()), T.StructField("popularity_index", T.DoubleType()),
    T.StructField("average_duration", T.DoubleType()), T.StructField("most_popular_track_id", T.StringType())])
_HOURLY_SCHEMA = T.StructType([
    T.StructField("listen_date", T.DateType()), T.StructField("listen_hour", T.IntegerType()),
    T.StructField("unique_listeners", T.LongType()), T.StructField("listen_counts", T.LongType()),
    T.StructField("top_artist", T.StringType()), T.StructField("avg_sessions_per_user", T.DoubleType()),
    T.StructField("diversity_index", T.DoubleType()), T.StructField("most_engaged_age_group", T.StringType())])


# --- music: daily chart report and serving table -----------------------------------

CHART_KEYS = ["listen_date", "track_id"]
CHART_UPDATES = ["daily_rank", "track_genre", "track_name", "play_count"]
_CHART_SCHEMA = T.StructType([
    T.StructField("listen_date", T.DateType()), T.StructField("track_id", T.StringType()),
    T.StructField("daily_rank", T.IntegerType()), T.StructField("track_genre", T.StringType()),
    T.StructField("track_name", T.StringType()), T.StructField("play_count", T.LongType())])


def chart_report_rows(report: DataFrame) -> DataFrame:
    """Typed rows of a chart CSV report; rows whose integers do not parse are skipped.

    A track listed under several genres appears once per genre in the chart;
    the serving table holds one row per date and track, the smallest genre
    (then track name, nulls last) of its report rows.
    """
    typed = report.select(F.col("listen_date").try_cast("date").alias("listen_date"), "track_id",
                          F.col("daily_rank").try_cast("int").alias("daily_rank"), "track_genre", "track_name",
                          F.col("play_count").try_cast("bigint").alias("play_count"))
    typed = typed.where(F.col("play_count").isNotNull() & F.col("daily_rank").isNotNull()
                        & F.col("listen_date").isNotNull() & F.col("track_id").isNotNull())
    order = [x for c in ("track_genre", "track_name") for x in (F.col(c).isNull(), F.col(c))]
    best = typed.groupBy(*CHART_KEYS).agg(F.min_by(F.struct(*CHART_UPDATES), F.struct(*order, "daily_rank", "play_count")).alias("_r"))
    return best.select(*CHART_KEYS, *[F.col("_r." + c).alias(c) for c in CHART_UPDATES])


def track_chart_load(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Gate on non-empty plays and songs, write the chart report, merge it into the serving table."""
    root = root.rstrip("/")
    landed = _land(spark, landing, root, ["plays", "songs"])
    serving = VersionedTable(spark, f"{root}/serving/daily_chart", _CHART_SCHEMA)
    if landed["plays"].new().isEmpty() or landed["songs"].all().isEmpty():
        return serving.read()
    chart = music.daily_chart(music.top_tracks_per_genre(_plays_of_new_days(landed["plays"]), landed["songs"].latest("track_id")))
    path = f"{root}/reports/daily_chart/run={_stamp()}"
    write_csv(chart, path)
    text = read_csv(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in chart.columns]))
    serving.commit(merge_columns(serving.read(), chart_report_rows(text), CHART_KEYS, CHART_UPDATES))
    for table in landed.values():
        table.mark_loaded()
    return serving.read()


# --- shop: validated daily KPIs --------------------------------------------------

CATEGORY_KEYS = ["category", "order_date"]
_MONEY = "decimal(38,10)"


def _integers_missing(rows: DataFrame, contract: dict[str, str]) -> F.Column:
    missing = F.lit(False)
    for column, kind in contract.items():
        if kind == "BIGINT" and column in rows.columns:
            missing = missing | F.col(column).isNull()
    return missing


def _complete(rows: DataFrame, name: str) -> DataFrame:
    """The rows of a shop table that have all their required integers."""
    return rows.where(~_integers_missing(rows, profiling.SHOP_CONTRACTS[name]))


def _orders_of_changed_days(landed: dict[str, LandedTable]) -> DataFrame:
    """All orders of the days that gain orders or items.

    Items can land after their orders, so their days are found among all orders.
    """
    changed = landed["shop_orders"].new().select("order_id").union(landed["order_items"].new().select("order_id")).distinct()
    day = F.substring("created_at", 1, 10).try_cast("date")
    days = landed["shop_orders"].all().join(changed, "order_id", "left_semi").select(day.alias("day")).where("day is not null").distinct()
    return _complete(landed["shop_orders"].all([r["day"] for r in days.collect()]), "shop_orders")


def shop_daily_kpi_load(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Validate landed shop files; if all are valid, upsert the category and order KPIs of the days they change.

    Rows without a required integer are quarantined first and never count. If
    a dataset then breaks its contract, its new rows are rejected, and those of
    the others wait for its next landing. A changed day is computed anew from
    everything landed for it, so late orders and items add to it. Money and rates
    are stored as decimals; the returned category table shows them as doubles.
    """
    root, run = root.rstrip("/"), _stamp()
    landed = _land(spark, landing, root, list(profiling.SHOP_CONTRACTS))
    new = {name: table.new() for name, table in landed.items()}
    for name, rows in new.items():
        rows.where(_integers_missing(rows, profiling.SHOP_CONTRACTS[name])).write.parquet(f"{root}/quarantine/{name}/run={run}")
    report, n_valid = profiling.validate_and_promote({name: _complete(rows, name) for name, rows in new.items()},
                                                     profiling.SHOP_CONTRACTS, f"{root}/validated/run={run}")
    cat_schema = T.StructType([T.StructField("order_date", T.DateType()), T.StructField("category", T.StringType()),
                               T.StructField("daily_revenue", T.DecimalType(38, 10)),
                               T.StructField("avg_order_value", T.DecimalType(38, 10)),
                               T.StructField("avg_return_rate", T.DecimalType(38, 10))])
    categories = VersionedTable(spark, f"{root}/serving/category_daily_kpis", cat_schema)
    for row in report.where("not valid").collect():
        landed[row["dataset"]].reject()
    if n_valid == len(profiling.SHOP_CONTRACTS) and any(landed[n].pending for n in ("shop_orders", "order_items")):
        o, i, p = _orders_of_changed_days(landed), _complete(landed["order_items"].all(), "order_items"), landed["products"].latest("id")
        cat = shop.category_daily_kpis(o, i, p)
        cat = cat.select("order_date", "category", *[F.col(c).cast(_MONEY).alias(c) for c in
                                                     ["daily_revenue", "avg_order_value", "avg_return_rate"]])
        daily = shop.order_daily_kpis(o, i, p)
        daily = daily.select("order_date", "total_orders", F.col("total_revenue").cast(_MONEY).alias("total_revenue"),
                             "total_items_sold", F.col("return_rate").cast(_MONEY).alias("return_rate"),
                             "unique_customers")
        orders_table = VersionedTable(spark, f"{root}/serving/order_daily_kpis", daily.schema)
        categories.merge(cat, CATEGORY_KEYS)
        orders_table.merge(daily, ["order_date"])
        for table in landed.values():
            table.mark_loaded()
    return categories.read().select("order_date", "category",
                                    *[F.col(c).cast("double").alias(c) for c in
                                      ["daily_revenue", "avg_order_value", "avg_return_rate"]])


# --- shop: date-partitioned lakehouse tables ---------------------------------------

_ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("num_of_item", T.LongType()), T.StructField("order_date", T.DateType())])


def lakehouse_upsert(table: VersionedTable | PartitionedTable, batch: DataFrame, keys: list[str], rejects: str) -> bool:
    """Merge one load into ``table`` (exact repeats collapse); a load with clashing keys is rejected."""
    try:
        table.merge(batch, keys)
    except DuplicateKeyError:
        batch.write.mode("overwrite").parquet(f"{rejects}/run={_stamp()}")
        return False
    return True


def orders_lakehouse_upsert(spark: SparkSession, landing: str, root: str, cutoff: str = "2024-04-01") -> DataFrame:
    """Upsert landed orders in two loads (before and from ``cutoff``) into a date-partitioned table.

    A load rewrites only the dates it changes.

    Rows whose time does not parse or whose order id is NULL are quarantined.
    Products are upserted on id into a flat table. Returns the orders table.
    """
    root = root.rstrip("/")
    landed = _land(spark, landing, root, ["shop_orders", "products"])
    data = {name: table.new() for name, table in landed.items()}
    parsed = data["shop_orders"].withColumn("_ts", parse_utc_text("created_at"))
    bad = F.col("_ts").isNull() | F.col("order_id").isNull()
    parsed.where(bad).drop("_ts").write.mode("overwrite").parquet(f"{root}/quarantine/run={_stamp()}")
    good = parsed.where(~bad).select("order_id", "user_id", "status", F.col("_ts").alias("created_at"),
                                     "num_of_item", F.to_date("_ts").alias("order_date"))
    orders = PartitionedTable(spark, f"{root}/lakehouse/orders", _ORDERS_SCHEMA, "order_date")
    cut = F.lit(cutoff).cast("date")
    for load in (good.where(F.col("order_date") < cut), good.where(F.col("order_date") >= cut)):
        if not load.isEmpty():
            lakehouse_upsert(orders, load, ["order_id"], f"{root}/rejected/orders")
    products = VersionedTable(spark, f"{root}/lakehouse/products", data["products"].schema)
    if not data["products"].isEmpty():
        lakehouse_upsert(products, data["products"], ["id"], f"{root}/rejected/products")
    for table in landed.values():
        table.mark_loaded()
    return orders.read()


# --- table-reading entry points -------------------------------------------------

def music_daily_kpi_load_from_tables(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return music_daily_kpi_load(spark, base, run_folder(spark, "music-daily-load"))


def track_chart_load_from_tables(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return track_chart_load(spark, base, run_folder(spark, "track-chart-load"))


def shop_daily_kpi_load_from_tables(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return shop_daily_kpi_load(spark, base, run_folder(spark, "shop-daily-load"))


def orders_lakehouse_upsert_from_tables(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return orders_lakehouse_upsert(spark, base, run_folder(spark, "orders-lakehouse"))


# --- reference SQL (DuckDB) -----------------------------------------------------

TRACK_CHART_LOAD_SQL = "WITH chart AS (" + music.DAILY_CHART_SQL + """)
SELECT listen_date, track_id, arg_min(daily_rank, (track_genre, track_name, daily_rank, play_count)) AS daily_rank,
       min(track_genre) AS track_genre,
       arg_min(track_name, (track_genre, track_name)) AS track_name,
       arg_min(play_count, (track_genre, track_name, daily_rank, play_count)) AS play_count
FROM chart GROUP BY listen_date, track_id
"""

SHOP_DAILY_KPI_LOAD_SQL = (
    "WITH " + ", ".join(f"{name} AS (SELECT * FROM main.{name} WHERE "
                        + " AND ".join(f"{c} IS NOT NULL" for c, kind in contract.items() if kind == "BIGINT") + ")"
                        for name, contract in profiling.SHOP_CONTRACTS.items())
    + " SELECT * FROM (" + shop.CATEGORY_DAILY_KPIS_SQL + ")")

ORDERS_LAKEHOUSE_UPSERT_SQL = """
WITH p AS (
  SELECT DISTINCT order_id, user_id, status,
         CASE WHEN regexp_full_match(regexp_replace(created_at, ' UTC$', ''),
                                     '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
              THEN try_strptime(regexp_replace(created_at, ' UTC$', ''),
                                ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS created_at,
         num_of_item
  FROM shop_orders
)
SELECT order_id, user_id, status, created_at, num_of_item, CAST(created_at AS DATE) AS order_date
FROM p WHERE created_at IS NOT NULL AND order_id IS NOT NULL
"""
