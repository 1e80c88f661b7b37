import datetime as dt

import pytest

from flowyard.plans import listings as L
from tests.compare import assert_matches_sql

CASES = [
    (L.latest_listing_version_from_tables, L.LATEST_LISTING_VERSION_SQL),
    (L.listing_dimension_from_tables, L.LISTING_DIMENSION_SQL),
    (L.viewer_dimension_from_tables, L.VIEWER_DIMENSION_SQL),
    (L.viewer_overlap_from_tables, L.VIEWER_OVERLAP_SQL),
    (L.viewings_day_extract_from_tables, L.VIEWINGS_DAY_EXTRACT_SQL),
    (L.listing_snapshot_extract_from_tables, L.LISTING_SNAPSHOT_EXTRACT_SQL),
    (L.listing_star_load_from_tables, L.LISTING_STAR_LOAD_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_listing_views_match_reference_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, base), base, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_raw_merge_columns_and_replay(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    a, b, v = (spark.read.parquet(f"{base}/{n}.parquet") for n in ("apartments", "apartment_attributes", "viewings"))
    first = L.load_raw_layer(a, b, v, scratch, now=dt.datetime(2024, 5, 1))
    assert_matches_sql(first.drop("load_timestamp"), base, L.LISTING_RAW_MERGE_COLUMNS_SQL)
    again = L.load_raw_layer(a, b, v, scratch, now=dt.datetime(2024, 5, 2))
    assert sorted(map(tuple, first.drop("load_timestamp").collect())) == \
        sorted(map(tuple, again.drop("load_timestamp").collect()))
    assert again.select("load_timestamp").distinct().count() == 1


def test_upsert_rejects_conflicting_keys_and_null_keys_never_match(spark):
    from flowyard.operators.merge import DuplicateKeyError, upsert
    t = spark.createDataFrame([(1, "a"), (None, "n")], "k int, v string")
    s = spark.createDataFrame([(1, "b"), (1, "b"), (None, "m")], "k int, v string")
    got = sorted(map(tuple, upsert(t, s, ["k"]).collect()), key=repr)
    assert got == sorted([(1, "b"), (None, "n"), (None, "m")], key=repr)
    with pytest.raises(DuplicateKeyError):
        upsert(t, spark.createDataFrame([(1, "b"), (1, "c")], "k int, v string"), ["k"])


def test_merge_columns_null_overwrites(spark):
    from flowyard.operators.merge import merge_columns
    t = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, v string, w string")
    s = spark.createDataFrame([(1, None), (3, "c")], "k int, v string")
    got = sorted(map(tuple, merge_columns(t, s, ["k"], ["v"]).collect()))
    assert got == [(1, None, "x"), (2, "b", "y"), (3, "c", None)]


def test_incremental_extract_report_matches_reference_sql(spark, sf001):
    assert_matches_sql(L.listing_incremental_extract_from_tables(spark, sf001), sf001,
                       L.LISTING_INCREMENTAL_EXTRACT_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_conflicting_versions_match_reference_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches_sql(L.listing_conflicting_versions_from_tables(spark, base), base,
                       L.LISTING_CONFLICTING_VERSIONS_SQL)
