import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from flowyard.plans import listings, music, trips
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("base", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [(listings.listing_price_history_from_tables, listings.LISTING_PRICE_HISTORY_SQL),
                                       (music.hourly_plays_by_country_from_tables, music.HOURLY_PLAYS_BY_COUNTRY_SQL)])
def test_reports_match_reference_sql(spark, request, base, query, sql):
    folder = request.getfixturevalue(base)
    assert_matches_sql(query(spark, folder), folder, sql)


def test_durations_of_made_up_trips(spark):
    rows = [("2024-03-01 23:30:00", "2024-03-02 01:00:00"), ("2024-03-01 08:00:00", "2024-03-01 07:30:00"),
            ("2024-03-01 08:00:00", None), ("2024-03-02", "2024-03-02 08:00:00")]
    got = trips.daily_durations(spark.createDataFrame(rows, "pickup_datetime string, dropoff_datetime string")).collect()
    assert [(str(r.pickup_date), r.finished_trips, r.max_duration, r.min_duration, r.avg_duration) for r in got] == [
        ("2024-03-01", 2, 1.5, -0.5, 0.5)]


def test_fare_report_is_written_once_per_run(spark, scratch):
    state = spark.createDataFrame([("2024-03-01 10:00:00", 5.5), ("2024-03-01 11:00:00", None), ("2024-03-02 10:00:00", 3.0)],
                                  "pickup_datetime string, fare double").withColumn("fare_amount", F.col("fare").cast("decimal(10,2)"))
    for day in (1, 2):
        report = trips.write_fare_report(trips.daily_fares(state), f"{scratch}/fares", dt.datetime(2024, 5, day))
    assert sorted(os.listdir(f"{scratch}/fares")) == ["run=20240501T000000", "run=20240502T000000"]
    lines = [x for name in os.listdir(f"{scratch}/fares/run=20240501T000000") if name.endswith(".json")
             for x in open(f"{scratch}/fares/run=20240501T000000/{name}").read().splitlines()]
    assert len(lines) == 2 and '"pickup_date":"2024-03-01","total_fare":5.50,"count_trips":2' in "".join(lines)
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, trips.daily_fares(state).collect()))


def test_cars_needed_match_a_count_of_every_second(spark):
    rng, start = random.Random(2), dt.datetime(2024, 3, 1, 8)
    times = [(a := rng.randrange(0, 9000, 300), a + rng.choice([-60, 0, 300, 1500, 9000])) for _ in range(60)]
    rows = [tuple(str(start + dt.timedelta(seconds=s)) for s in t) for t in times] + [("2024-03-01 08:00:00", None), ("soon", "2024-03-01 09:00:00")]
    got = trips.trips_under_way(spark.createDataFrame(rows, "pickup_datetime string, dropoff_datetime string")).collect()
    level = [sum(a <= s < b for a, b in times) for s in range(0, 4 * 3600)]
    want = []
    for h in range(4):
        hour, begun = level[3600 * h: 3600 * h + 3600], sum(a // 3600 == h and b > a for a, b in times)
        if begun:
            want.append((start + dt.timedelta(hours=h), begun, max(hour), start + dt.timedelta(seconds=3600 * h + hour.index(max(hour)))))
    utc = [(r.hour_start, r.trips_started, r.most_under_way, r.reached_at) for r in got]
    assert sorted(utc) == want
