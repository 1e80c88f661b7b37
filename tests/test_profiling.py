import pytest
from pyspark.sql import functions as F

from flowyard.operators import profile
from flowyard.plans import profiling as pr
from tests.compare import assert_matches_sql

CASES = [
    (pr.null_profile_from_tables, pr.NULL_PROFILE_SQL),
    (pr.duplicate_profile_from_tables, pr.DUPLICATE_PROFILE_SQL),
    (pr.distinct_values_from_tables, pr.DISTINCT_VALUES_SQL),
    (pr.value_counts_from_tables, pr.VALUE_COUNTS_SQL),
    (pr.describe_numeric_from_tables, pr.DESCRIBE_NUMERIC_SQL),
    (pr.correlation_matrix_from_tables, pr.CORRELATION_MATRIX_SQL),
    (pr.popularity_histogram_from_tables, pr.POPULARITY_HISTOGRAM_SQL),
    (pr.price_box_stats_from_tables, pr.PRICE_BOX_STATS_SQL),
    (pr.normalize_listeners_from_tables, pr.NORMALIZE_LISTENERS_SQL),
    (pr.drop_incomplete_listeners_from_tables, pr.DROP_INCOMPLETE_LISTENERS_SQL),
    (pr.impute_attributes_from_tables, pr.IMPUTE_ATTRIBUTES_SQL),
    (pr.dataset_readiness_gate_from_tables, pr.DATASET_READINESS_GATE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profiles_match_reference_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, base), base, sql)


def test_edge_cases_constant_all_null_single_row(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (1.0, None, 4.0)], "c double, n double, x double")
    corr = {(r.feature_a, r.feature_b): r.corr for r in profile.correlation_matrix(df, ["c", "n", "x"]).collect()}
    assert corr[("c", "x")] is None and corr[("c", "c")] is None and corr[("x", "x")] == 1.0
    assert corr[("n", "x")] is None
    one = profile.describe(spark.createDataFrame([(5.0,)], "v double"), ["v"]).collect()[0]
    assert one["std"] is None and one["median"] == 5.0 and one["q25"] == 5.0
    hist = profile.histogram(spark.createDataFrame([(7,), (7,)], "p int"), "p").collect()
    assert [(r.bin, r.rows) for r in hist] == [(1, 2)]


def test_normalize_is_idempotent_and_case_blind(spark):
    df = spark.createDataFrame([(" US ", "?"), ("us", " Ann "), ("", "ÉLISE")], "c string, n string")
    once = profile.normalize_text(df, ["c", "n"])
    twice = profile.normalize_text(once, ["c", "n"])
    assert once.collect() == twice.collect()
    assert [tuple(r) for r in once.collect()] == [("us", None), ("us", "ann"), (None, "élise")]


def test_readiness_fails_on_missing_column_or_empty(spark):
    from flowyard.operators.validation import required_column_report
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([], "x int, y int")
    rep = {r.dataset: r for r in required_column_report(spark, {"a": a, "b": b}, {"a": ["x", "z"], "b": ["y"]}).collect()}
    assert rep["a"].missing_columns == "z" and not rep["a"].valid
    assert rep["b"].valid and rep["b"].row_count == 0 and not rep["b"].ready


def test_shop_file_validation_counts_and_promotes(spark, sf001, scratch):
    datasets = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in pr.SHOP_CONTRACTS}
    report, n_valid = pr.validate_and_promote(datasets, pr.SHOP_CONTRACTS, scratch)
    rows = {r.dataset: r for r in report.collect()}
    nulls = datasets["shop_orders"].where(F.col("num_of_item").isNull()).count()
    assert rows["shop_orders"].null_integers == nulls
    assert rows["shop_orders"].valid == (nulls == 0)
    assert rows["products"].valid and rows["order_items"].type_mismatches == ""
    import os
    assert n_valid == sum(r.valid for r in rows.values())
    assert os.path.isdir(f"{scratch}/products") and (rows["shop_orders"].valid or not os.path.isdir(f"{scratch}/shop_orders"))
