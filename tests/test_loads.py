import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from flowyard.plans import loads as LD
from flowyard.plans import profiling, shop
from tests.compare import assert_matches_sql


def _landing(spark, base, scratch, names, transform=None):
    """A landing folder holding copies of the named tables (optionally transformed)."""
    folder = os.path.join(scratch, "landing")
    for n in names:
        df = spark.read.parquet(f"{base}/{n}.parquet")
        if transform and n in transform:
            df = transform[n](df)
        tmp = os.path.join(scratch, "_w", n)
        df.coalesce(1).write.parquet(tmp)
        f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
        os.makedirs(folder, exist_ok=True)
        os.link(os.path.join(tmp, f), os.path.join(folder, f"{n}.parquet"))
    return folder


def test_music_daily_load_blocks_on_missing_column(spark, sf001, scratch):
    landing = _landing(spark, sf001, scratch, ["plays", "songs", "listeners"],
                       {"songs": lambda d: d.drop("artists")})
    out = LD.music_daily_kpi_load(spark, landing, os.path.join(scratch, "job"))
    assert out.count() == 0


def _add(df, landing, name):
    """Land more rows of a table that is a folder of part files."""
    df.coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")


def _rows(df, digits=9):
    return sorted((tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_track_chart_load_and_rerun(spark, sf001, scratch):
    landing = _landing(spark, sf001, scratch, ["plays", "songs"])
    root = os.path.join(scratch, "job")
    first = LD.track_chart_load(spark, landing, root)
    assert_matches_sql(first, sf001, LD.TRACK_CHART_LOAD_SQL)
    again = LD.track_chart_load(spark, landing, root)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_chart_report_skips_bad_integers(spark):
    rows = [("2024-03-01", "t1", "1", "pop", "A", "10"), ("2024-03-01", "t2", "2", "pop", "B", "x1"),
            ("2024-03-01", "t1", "1", "jazz", "A", "10")]
    df = spark.createDataFrame(rows, "listen_date string, track_id string, daily_rank string, track_genre string, "
                                     "track_name string, play_count string")
    unnamed = spark.createDataFrame([("2024-03-01", "t1", "1", "jazz", None, "10")], df.schema)
    got = [tuple(r) for r in LD.chart_report_rows(df.union(unnamed)).collect()]
    assert got == [(dt.date(2024, 3, 1), "t1", 1, "jazz", "A", 10)]


SHOP = ["shop_orders", "order_items", "products"]


def _complete_shop(spark, base):
    """The shop tables without rows that lack a required integer."""
    tables = [spark.read.parquet(f"{base}/{n}.parquet") for n in SHOP]
    return [t.dropna(subset=[c for c, k in profiling.SHOP_CONTRACTS[n].items() if k == "BIGINT"]) for n, t in zip(SHOP, tables)]


def test_shop_load_is_blocked_by_a_missing_column(spark, sf001, scratch):
    landing = _landing(spark, sf001, scratch, SHOP, {"order_items": lambda d: d.drop("sale_price")})
    assert LD.shop_daily_kpi_load(spark, landing, os.path.join(scratch, "job")).count() == 0


def test_late_orders_and_items_count_on_their_days(spark, sf001, scratch):
    orders, items, products = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in SHOP)
    landing, root = os.path.join(scratch, "in"), os.path.join(scratch, "job")
    early, even = F.col("order_id") % 3 != 0, F.col("id") % 2 == 0
    _add(products, landing, "products")
    for o, i in ((orders.where(early), items.where(even)), (orders.limit(0), items.where(~even)), (orders.where(~early), items.limit(0))):
        _add(o, landing, "shop_orders")
        _add(i, landing, "order_items")
        loaded = LD.shop_daily_kpi_load(spark, landing, root)
    assert _rows(loaded, 6) == _rows(shop.category_daily_kpis(*_complete_shop(spark, sf001)), 6)
