import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from flowyard.functions.times import calendar_columns
from flowyard.functions.values import bucketize, recode, to_decimal
from flowyard.plans.music import age_group


def test_age_bins_are_right_closed(spark):
    df = spark.createDataFrame([(0,), (25,), (26,), (100,), (101,), (None,)], "age int")
    got = [r.g for r in df.select(age_group("age").alias("g")).collect()]
    assert got == [None, "18-25", "26-35", "66+", None, None]
    b = df.select(bucketize("age", [0, 50, 100], ["low", "high"]).alias("b")).collect()
    assert [r.b for r in b] == [None, "low", "low", "high", None, None]


def test_recode_and_decimal(spark):
    df = spark.createDataFrame([("Yes", "12.5"), ("No", "n/a"), ("maybe", None)], "a string, m string")
    got = df.select(recode("a", {"Yes": 1, "No": 0}).alias("r"), to_decimal("m").alias("d")).collect()
    assert [(r.r, r.d) for r in got] == [(1, Decimal("12.50")), (0, None), (None, None)]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 2, 13, 5),)], "ts timestamp")
    r = calendar_columns(df, "ts").collect()[0]
    assert (r.year, r.month, r.hour, r.weekday, r.is_weekend, r.month_text) == (2024, 3, 13, "Saturday", True, "2024-03")
