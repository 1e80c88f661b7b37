import numpy as np
import pytest
from pyspark.sql import functions as F

from flowyard.plans import learning as ML
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("fn,sql", [(ML.genre_label_codes_from_tables, ML.GENRE_LABEL_CODES_SQL),
                                    (ML.genre_one_hot_from_tables, ML.GENRE_ONE_HOT_SQL),
                                    (ML.listing_price_ols_from_tables, ML.LISTING_PRICE_OLS_SQL)],
                         ids=["codes", "one_hot", "ols"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_encoders_and_ols_match_reference_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, base), base, sql)


def _usable(spark, base):
    pdf = spark.read.parquet(f"{base}/embeddings.parquet").toPandas()
    ok = [r for r in pdf.itertuples() if r.label == r.label and r.label is not None and r.embedding is not None
          and all(x is not None and x == x for x in r.embedding)]
    lengths = {}
    for r in ok:
        lengths[len(r.embedding)] = lengths.get(len(r.embedding), 0) + 1
    mode = sorted(lengths.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    return {r.vec_id: (int(r.label), np.array(r.embedding, dtype=np.float32).astype(float))
            for r in ok if len(r.embedding) == mode}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scalers_against_numpy(spark, request, which):
    base = request.getfixturevalue(which)
    rows = _usable(spark, base)
    ids = sorted(rows)
    x = np.stack([rows[i][1] for i in ids])
    train = np.array([i % 5 != 0 for i in ids])
    mean, std = x[train].mean(axis=0), x[train].std(axis=0)
    z = np.where(std == 0, 0.0, (x - mean) / np.where(std == 0, 1, std))
    got = {r.vec_id: np.array(r.scaled) for r in ML.embedding_standard_scale_from_tables(spark, base).collect()}
    assert set(got) == set(ids)
    assert np.allclose(np.stack([got[i] for i in ids]), z, atol=1e-9)
    lo, hi = x.min(axis=0), x.max(axis=0)
    m = np.where(hi == lo, 0.0, (x - lo) / np.where(hi == lo, 1, hi - lo))
    got = {r.vec_id: np.array(r.scaled) for r in ML.embedding_minmax_scale_from_tables(spark, base).collect()}
    s = np.stack([got[i] for i in ids])
    assert np.allclose(s, m, atol=1e-9) and s.min() >= 0 and s.max() <= 1


def test_holdout_split_is_stable_and_near_fraction(spark, sf001):
    a = {r.vec_id: r.split for r in ML.holdout_split_from_tables(spark, sf001).collect()}
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet")
    sub = {r.vec_id: r.split for r in ML.holdout_split(emb.where(F.col("vec_id") % 2 == 0)).collect()}
    assert all(a[k] == v for k, v in sub.items())
    big = ML.holdout_split(emb.unionByName(emb.withColumn("vec_id", F.col("vec_id") + 10_000_000))).toPandas()
    assert len(big) >= 1000 and abs((big.split == "test").mean() - 0.2) <= 0.03


def _majority(scored):
    counts = scored.groupBy("label").count().collect()
    return max(r["count"] for r in counts) / sum(r["count"] for r in counts)


def _accuracy(scored):
    return scored.where(F.col("label") == F.col("prediction")).count() / scored.count()


def test_classifiers_meet_quality_floors(spark, sf01):
    # The floors compare accuracies on held-out rows; sf0.1 gives 400 of them, where
    # sampling noise (about 1.5 points) is well below the 5-point margin.
    emb = spark.read.parquet(f"{sf01}/embeddings.parquet")
    lr = ML.label_logistic(emb).cache()
    assert lr.where((F.col("probability") <= 0) | (F.col("probability") > 1)).count() == 0
    assert _accuracy(lr) >= _majority(lr) - 0.05
    model, train, test, labels = ML.fit_tree(emb)
    fitted = model.transform(train)
    assert fitted.where(F.col("prediction") == F.col("idx")).count() / train.count() >= 0.95
    tree = ML.label_tree(emb).cache()
    forest = ML.label_forest(emb).cache()
    assert _accuracy(forest) >= max(_accuracy(tree), _majority(forest)) - 0.05
    train_labels = {r.label for r in emb.where(F.col("vec_id") % 5 != 0).select("label").distinct().collect()}
    for df in (lr, tree, forest):
        assert {r.prediction for r in df.select("prediction").distinct().collect()} <= train_labels


def test_confusion_and_report_laws(spark, sf001):
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet")
    conf = ML.classifier_confusion(emb).toPandas()
    n = ML.embedding_rows(emb).where(F.col("vec_id") % 5 == 0).count()
    per_model = conf.groupby("model").rows.sum()
    assert set(per_model.index) == {"logistic", "tree", "forest"} and (per_model == n).all()
    actual = conf.groupby(["model", "actual"]).rows.sum().unstack(0)
    assert (actual.nunique(axis=1) == 1).all()
    from flowyard.operators.learning import classification_report
    rep = classification_report(spark.createDataFrame(conf)).toPandas()
    for model, g in conf.groupby("model"):
        tp = g[g.actual == g.predicted].rows.sum()
        r = rep[(rep.model == model)]
        assert np.allclose(r.accuracy, tp / g.rows.sum())
        cls = r[r.class_label.notna()]
        for row in cls.itertuples():
            t = g[(g.actual == row.class_label) & (g.predicted == row.class_label)].rows.sum()
            p = g[g.predicted == row.class_label].rows.sum()
            a = g[g.actual == row.class_label].rows.sum()
            prec = t / p if p else 0.0
            rec = t / a if a else 0.0
            f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
            assert np.isclose(row.precision, prec) and np.isclose(row.recall, rec) and np.isclose(row.f1, f1)
        assert np.allclose(r.macro_f1, cls.f1.mean())
        assert np.allclose(r.weighted_f1, (cls.f1 * cls.support).sum() / cls.support.sum())


def test_forest_importance_sums_to_one(spark, sf001):
    imp = ML.forest_importance_from_tables(spark, sf001).toPandas()
    assert len(imp) == 64 and np.isclose(imp.importance.sum(), 1.0) and (imp.importance >= 0).all()
    for row in imp.itertuples():
        assert row.importance_rank == 1 + (imp.importance > row.importance).sum()


def test_price_models(spark, sf001):
    a = spark.read.parquet(f"{sf001}/apartments.parquet")
    b = spark.read.parquet(f"{sf001}/apartment_attributes.parquet")
    m = ML.price_regression_metrics(a, b).collect()[0]
    assert m.rmse >= m.mae >= 0 and np.isclose(m.rmse ** 2, m.mse)
    rows = ML.listing_feature_rows(a, b).toPandas()
    train = rows[(rows.apartment_id % 5 != 0) & rows.price.notna()]
    unpriced = ML.unpriced_listing_scoring(a, b).toPandas()
    assert len(unpriced) == rows.price.isna().sum()
    assert ((unpriced.prediction >= train.price.min()) & (unpriced.prediction <= train.price.max())).all()


def test_price_forest_is_no_worse_than_the_mean_price(spark, sf001):
    a = spark.read.parquet(f"{sf001}/apartments.parquet")
    b = spark.read.parquet(f"{sf001}/apartment_attributes.parquet")
    scored = ML.listing_price_forest(a, b).toPandas()
    rows = ML.listing_feature_rows(a, b).toPandas()
    train = rows[(rows.apartment_id % 5 != 0) & rows.price.notna()]
    # Prices in the tables don't depend on the features, so the mean can't be beaten, but it bounds the error.
    assert (abs(scored.prediction - scored.price)).mean() <= 1.3 * (abs(scored.price - train.price.mean())).mean()


def test_kmeans_is_a_lloyd_fixed_point(spark, sf001):
    a = spark.read.parquet(f"{sf001}/apartments.parquet")
    b = spark.read.parquet(f"{sf001}/apartment_attributes.parquet")
    got = ML.listing_kmeans(a, b).toPandas()
    rows = ML.listing_feature_rows(a, b).toPandas().set_index("apartment_id")
    x = rows[ML.PRICE_FEATURES].astype(float)
    x = x.fillna(x.mean()).loc[got.apartment_id].to_numpy()
    lo, hi = x.min(axis=0), x.max(axis=0)
    span = np.where(hi == lo, 1.0, hi - lo)
    x = np.where(hi == lo, 0.0, (x - lo) / span)
    labels = got.cluster.to_numpy()
    assert set(labels) == {0, 1}
    centres = np.stack([x[labels == k].mean(axis=0) for k in (0, 1)])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (d[np.arange(len(x)), labels] <= d.min(axis=1) + 1e-9).all()
    assert np.isclose(got.inertia.iloc[0], d[np.arange(len(x)), labels].sum())


def test_class_rates_follow_from_the_confusion_counts(spark):
    from flowyard.operators.learning import class_rates
    counts = {("a", 1, 1): 5, ("a", 1, 2): 2, ("a", 2, 1): 1, ("a", 2, 2): 7, ("b", 1, 2): 3, ("b", 2, 2): 4}
    rows = spark.createDataFrame([(*k, n) for k, n in counts.items()], "model string, actual int, predicted int, rows long")
    labels = spark.createDataFrame([(1,), (2,), (3,), (2,)], "label int")
    got = {(r.model, r.class_label): tuple(r)[2:] for r in class_rates(rows, labels).collect()}
    assert got == {("a", 1): (5, 2, 1, 7, 7 / 8, 7 / 9), ("a", 2): (7, 1, 2, 5, 5 / 7, 5 / 6), ("a", 3): (0, 0, 0, 15, 1.0, 1.0),
                   ("b", 1): (0, 3, 0, 4, 1.0, 4 / 7), ("b", 2): (4, 0, 3, 0, 0.0, 0.0), ("b", 3): (0, 0, 0, 7, 1.0, 1.0)}


@pytest.mark.parametrize("query, rows", [(ML.listing_price_forest, 200), (ML.price_regression_metrics, 1)], ids=["forest", "metrics"])
def test_price_forest_trains_on_all_listings_in_small_parts(spark, monkeypatch, query, rows):
    listings = spark.range(1000).select("id", F.lit("2024-03-01").cast("timestamp").alias("last_modified_timestamp"),
                                        (F.col("id") % 90 + 10).alias("price"))
    attributes = spark.range(1000).select("id", F.lit("CO").alias("state"), *[(F.col("id") % 7).alias(c) for c in ML.PRICE_FEATURES])
    parts, fit = [], ML.RandomForestRegressor.fit

    def noted_fit(self, train):
        parts.extend(r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect())
        return fit(self, train)

    monkeypatch.setattr(ML.RandomForestRegressor, "fit", noted_fit)
    monkeypatch.setattr(ML, "PRICE_ROWS_PER_TASK", 40)
    assert len(query(listings, attributes).collect()) == rows
    assert sum(parts) == 800 and max(parts) < 80
