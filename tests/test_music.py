import pytest

from flowyard.plans import music
from tests.compare import assert_matches_sql

CASES = [
    (music.genre_daily_kpis_from_tables, music.GENRE_DAILY_KPIS_SQL),
    (music.hourly_kpis_from_tables, music.HOURLY_KPIS_SQL),
    (music.top_tracks_per_genre_from_tables, music.TOP_TRACKS_PER_GENRE_SQL),
    (music.daily_chart_from_tables, music.DAILY_CHART_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_music_reports_match_reference_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, base), base, sql)


def test_track_daily_kpis_within_tolerance(spark, sf001):
    from pyspark.sql import functions as F
    got = music.track_daily_kpis_from_tables(spark, sf001)
    plays = music.counted_plays(spark.read.parquet(f"{sf001}/plays.parquet"))
    exact = plays.groupBy("track_id", "listen_date").agg(
        F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    joined = got.join(exact, ["track_id", "listen_date"], "full")
    assert joined.where(F.col("exact").isNull() | F.col("unique_listeners").isNull()).count() == 0
    assert joined.where(F.col("n") != F.col("play_count")).count() == 0
    bad = joined.where(F.abs(F.col("unique_listeners") - F.col("exact")) > 0.05 * F.col("exact"))
    assert bad.count() == 0
