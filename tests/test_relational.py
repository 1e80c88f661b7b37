import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowyard.operators import relational as R
from flowyard.operators.profile import drop_null_columns, impute


def test_set_operations(spark):
    # Made-up employee tuples for the test.
    a = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y"), (None, "z")], "id int, name string")
    b = spark.createDataFrame([(2, "y"), (3, "w"), (None, "z")], "id int, name string")
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(R.union_all(a, b)) == sorted([(1, "x"), (2, "y"), (2, "y"), (None, "z"), (2, "y"), (3, "w"), (None, "z")], key=repr)
    assert rows(R.union_distinct(a, b)) == sorted([(1, "x"), (2, "y"), (None, "z"), (3, "w")], key=repr)
    assert rows(R.intersect(a, b)) == sorted([(2, "y"), (None, "z")], key=repr)
    assert rows(R.difference(a, b)) == [(1, "x")]
    wide = R.union_all(a, spark.createDataFrame([(9,)], "id int"))
    assert wide.where(F.col("id") == 9).collect()[0]["name"] is None


def test_first_per_key_and_reductions(spark):
    df = spark.createDataFrame([("k", 3, 1.0), ("k", 1, 2.0), ("j", 5, 3.0), ("k", 2, None)], "key string, t int, v double")
    first = {r.key: r.t for r in R.first_per_key(df, ["key"], ["t"]).collect()}
    last = {r.key: r.t for r in R.first_per_key(df, ["key"], ["t"], descending=True).collect()}
    assert first == {"k": 1, "j": 5} and last == {"k": 3, "j": 5}
    assert R.reduce(df, "t", "product").collect()[0][0] == 30
    red = {r.key: r[1] for r in R.reduce_by_key(df, ["key"], "v", "sum").collect()}
    assert red == {"k": 3.0, "j": 3.0}
    got = R.run_sql(spark, "SELECT key, count(*) n FROM t GROUP BY key", t=df)
    assert {r.key: r.n for r in got.collect()} == {"k": 3, "j": 1}
    assert R.filter_by(R.map_rows(df, w=F.col("t") * 2), F.col("w") > 4).count() == 2

    def spread(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"key": [pdf.key.iloc[0]], "spread": [int(pdf.t.max() - pdf.t.min())]})
    assert {r.key: r.spread for r in R.apply_groups(df, ["key"], spread, "key string, spread int").collect()} == {"k": 2, "j": 0}


def test_drop_null_columns_and_mode_constant(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, 1.0), (3, "a", None), (4, "b", None)], "id int, c string, v double")
    assert drop_null_columns(df).columns == ["id"]
    filled = impute(df, {"c": "mode", "v": "constant"}, {"v": 0.0})
    assert [(r.c, r.v) for r in filled.orderBy("id").collect()] == [("a", 0.0), ("a", 1.0), ("a", 0.0), ("b", 0.0)]
