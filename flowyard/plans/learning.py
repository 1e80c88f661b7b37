"""Tabular machine learning on MLlib: encoders, splits, scalers, classifiers, price models.

Two datasets are modelled. Labelled ``embeddings`` train three classifiers
(multinomial logistic regression, a Gini decision tree and a 100-tree random
forest) that are compared on held-out rows. Rental listings train an OLS line
and a 100-tree forest for price and are clustered with k-means. Training rows
are those whose id is not divisible by 5; the rest are scored, so the split
is reproducible and independent of partitioning. Fitting runs on MLlib's
distributed trainers; only fitted model metadata (label lists, centres,
importances) is brought to the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowyard.operators.learning import (class_rates, classification_report, confusion_counts, dimension_stats, label_codes,
                                         minmax, one_hot, regression_metrics, seeded_split, standardize,
                                         usable_vectors)
from flowyard.plans.listings import consistent_attributes, current_listings
from flowyard.session import cut_lineage, pin_utc, read_table

SEED = 42
TEST_FRACTION = 0.2
PRICE_FEATURES = ["bedrooms", "bathrooms", "square_feet", "fee"]
# Deepest tree MLlib grows; it stands in for "unbounded depth".
MAX_TREE_DEPTH = 30
FOREST_DEPTH = 16
# Tree training settings: cache each row's node id between levels and group
# more nodes per pass over the data (deep trees then need far fewer passes).
TREE_TRAINING = {"cacheNodeIds": True, "maxMemoryInMB": 1024}
# Listing prices are a small, noisy table: shallower trees with a minimum leaf size.
PRICE_FOREST_DEPTH = 8
PRICE_FOREST_MIN_LEAF = 5
# How many listings one task trains on: a listing takes over 1 KB there, as it
# notes how often each of the 100 trees draws it.
PRICE_ROWS_PER_TASK = 20_000


def is_training(key: str) -> Column:
    return F.pmod(F.col(key), F.lit(5)) != 0


# --- songs: label codes ------------------------------------------------------------

def genre_label_codes(songs: DataFrame) -> DataFrame:
    """Genre codes 0..k-1 in code-point order of the exact genre text; NULL stays NULL."""
    return label_codes(songs, "track_genre", "genre_code").select("id", "track_genre", "genre_code")


def genre_one_hot(songs: DataFrame) -> DataFrame:
    """One indicator per genre label for each song row."""
    k = songs.select(F.count_distinct("track_genre")).scalar()
    coded = label_codes(songs, "track_genre", "genre_code")
    return one_hot(coded, "genre_code", k, "genre_vector").select("id", "genre_vector")


# --- embeddings ----------------------------------------------------------------------

def embedding_rows(embeddings: DataFrame) -> DataFrame:
    return usable_vectors(embeddings, "embedding", "label")


def holdout_split(embeddings: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Seeded train/test assignment of every usable labelled embedding."""
    return embedding_rows(embeddings).select("vec_id", "label",
                                             seeded_split(F.col("vec_id"), seed, test_fraction).alias("split"))


def standard_scaled(rows: DataFrame) -> DataFrame:
    """Embeddings z-scored with training-row mean and population std per dimension."""
    stats = dimension_stats(rows.where(is_training("vec_id")), "embedding")
    return standardize(rows, "embedding", stats, "scaled")


def minmax_scaled(rows: DataFrame) -> DataFrame:
    """Embeddings scaled to [0, 1] per dimension over all usable rows."""
    return minmax(rows, "embedding", dimension_stats(rows, "embedding"), "scaled")


def _training_labels(train: DataFrame) -> list[int]:
    return [r[0] for r in train.select("label").distinct().orderBy("label").collect()]


def _indexed(df: DataFrame, labels: list[int], features: str) -> DataFrame:
    arr = F.array(*[F.lit(x) for x in labels])
    return df.select("vec_id", "label", array_to_vector(features).alias("features"),
                     (F.array_position(arr, F.col("label")) - 1).cast("double").alias("idx"))


def _decoded(scored: DataFrame, labels: list[int], with_probability: bool) -> DataFrame:
    arr = F.array(*[F.lit(x) for x in labels])
    cols = ["vec_id", "label", F.element_at(arr, F.col("prediction").cast("int") + 1).alias("prediction")]
    if with_probability:
        cols.append(F.array_max(vector_to_array("probability")).alias("probability"))
    return scored.select(*cols)


def _split_sets(rows: DataFrame, features: str):
    train = rows.where(is_training("vec_id"))
    labels = _training_labels(train)
    return (_indexed(train, labels, features).where(F.col("idx") >= 0).cache(),
            _indexed(rows.where(~is_training("vec_id")), labels, features), labels)


def label_logistic(embeddings: DataFrame) -> DataFrame:
    """L2 multinomial logistic regression on standardised embeddings; held-out predictions."""
    train, test, labels = _split_sets(standard_scaled(embedding_rows(embeddings)), "scaled")
    n = train.count()
    model = LogisticRegression(featuresCol="features", labelCol="idx", family="multinomial",
                               regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False,
                               maxIter=200).fit(train)
    return _decoded(model.transform(test), labels, True)


def fit_tree(embeddings: DataFrame):
    """Fit the Gini tree; returns (model, indexed training rows, indexed held-out rows, labels)."""
    train, test, labels = _split_sets(embedding_rows(embeddings), "embedding")
    model = DecisionTreeClassifier(featuresCol="features", labelCol="idx", impurity="gini",
                                   maxDepth=MAX_TREE_DEPTH, seed=SEED, **TREE_TRAINING).fit(train)
    return model, train, test, labels


def label_tree(embeddings: DataFrame) -> DataFrame:
    """Gini decision tree of (engine-)unbounded depth on raw embeddings; held-out predictions."""
    model, _, test, labels = fit_tree(embeddings)
    return _decoded(model.transform(test), labels, False)


def fit_forest(embeddings: DataFrame):
    train, test, labels = _split_sets(embedding_rows(embeddings), "embedding")
    model = RandomForestClassifier(featuresCol="features", labelCol="idx", numTrees=100, impurity="gini",
                                   maxDepth=FOREST_DEPTH, featureSubsetStrategy="sqrt", seed=SEED,
                                   **TREE_TRAINING).fit(train)
    return model, test, labels


def label_forest(embeddings: DataFrame) -> DataFrame:
    """100-tree random forest on raw embeddings; held-out predictions and probabilities."""
    model, test, labels = fit_forest(embeddings)
    return _decoded(model.transform(test), labels, True)


def forest_importance(embeddings: DataFrame) -> DataFrame:
    """Impurity importances of the forest per embedding dimension, with their rank."""
    model, test, _ = fit_forest(embeddings)
    spark = test.sparkSession
    values = model.featureImportances.toArray().tolist()
    df = spark.createDataFrame(list(enumerate(values)), "feature int, importance double")
    return df.select("feature", "importance",
                     (F.lit(1) + F.size(F.filter(F.lit(values), lambda v: v > F.col("importance"))))
                     .cast("int").alias("importance_rank"))


def classifier_confusion(embeddings: DataFrame) -> DataFrame:
    """Confusion counts of the logistic, tree and forest models on the held-out rows."""
    return (confusion_counts(label_logistic(embeddings), "logistic")
            .unionByName(confusion_counts(label_tree(embeddings), "tree"))
            .unionByName(confusion_counts(label_forest(embeddings), "forest")))


def classifier_comparison(embeddings: DataFrame) -> DataFrame:
    """Classification report of the three models; the small confusion table is materialised
    first so the report's several aggregations do not re-run the model predictions."""
    return classification_report(cut_lineage(classifier_confusion(embeddings)))


def classifier_specificity(embeddings: DataFrame) -> DataFrame:
    """Specificity and negative predictive value of the three models per class."""
    return class_rates(cut_lineage(classifier_confusion(embeddings)), embedding_rows(embeddings).select("label"))


# --- listings -------------------------------------------------------------------------

def listing_feature_rows(apartments: DataFrame, attributes: DataFrame) -> DataFrame:
    """Listing-dimension rows with latest price (double), numeric features and a state code."""
    listings = current_listings(apartments).select(F.col("id").alias("apartment_id"),
                                                   F.col("price").cast("double").alias("price"))
    attrs = consistent_attributes(attributes).select(
        F.col("id").alias("apartment_id"), "state", *[F.col(c).cast("double").alias(c) for c in PRICE_FEATURES])
    rows = listings.join(attrs, "apartment_id")
    return label_codes(rows, "state", "state_code")


def _fill_means(train: DataFrame) -> Column:
    return train.select(F.struct(*[F.avg(c).alias(c) for c in PRICE_FEATURES])).scalar()


def _price_features(df: DataFrame, means: Column) -> DataFrame:
    filled = [F.coalesce(F.col(c), means[c]) for c in PRICE_FEATURES]
    code = F.coalesce(F.col("state_code"), F.lit(-1)).cast("double")
    return df.withColumn("features", array_to_vector(F.array(*filled, code)))


def _spread_rows(rows: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """``rows`` in equal parts of about ``rows_per_task``, each ordered by ``key``; fewer rows stay as they are."""
    n = rows.count()
    if n <= rows_per_task:
        return rows
    return rows.repartition(-(-n // rows_per_task), key).sortWithinPartitions(key)


def fit_price_forest(apartments: DataFrame, attributes: DataFrame):
    """Fit the price forest; returns (model, fill means, feature rows)."""
    rows = listing_feature_rows(apartments, attributes)
    priced = rows.where(F.col("price").isNotNull())
    train = priced.where(is_training("apartment_id"))
    means = _fill_means(train)
    model = RandomForestRegressor(featuresCol="features", labelCol="price", numTrees=100,
                                  featureSubsetStrategy="all", maxDepth=PRICE_FOREST_DEPTH,
                                  minInstancesPerNode=PRICE_FOREST_MIN_LEAF, seed=SEED, **TREE_TRAINING).fit(
        _spread_rows(_price_features(train, means).cache(), "apartment_id", PRICE_ROWS_PER_TASK))
    return model, means, rows


def listing_price_forest(apartments: DataFrame, attributes: DataFrame) -> DataFrame:
    model, means, rows = fit_price_forest(apartments, attributes)
    test = rows.where(F.col("price").isNotNull() & ~is_training("apartment_id"))
    return model.transform(_price_features(test, means)).select("apartment_id", "price", "prediction")


def price_regression_metrics(apartments: DataFrame, attributes: DataFrame) -> DataFrame:
    return regression_metrics(listing_price_forest(apartments, attributes), "price", "prediction")


def unpriced_listing_scoring(apartments: DataFrame, attributes: DataFrame) -> DataFrame:
    """The fitted price model and fill values applied to listings without a price."""
    model, means, rows = fit_price_forest(apartments, attributes)
    unpriced = rows.where(F.col("price").isNull())
    return model.transform(_price_features(unpriced, means)).select("apartment_id", "prediction")


def listing_price_ols(apartments: DataFrame, attributes: DataFrame) -> DataFrame:
    """Least-squares line of price on square footage with R² and row count."""
    rows = listing_feature_rows(apartments, attributes).where(
        F.col("price").isNotNull() & F.col("square_feet").isNotNull())
    y, x = F.col("price"), F.col("square_feet")
    return rows.agg(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
                    F.regr_r2(y, x).alias("r2"), F.count(F.lit(1)).alias("n"))


def listing_kmeans(apartments: DataFrame, attributes: DataFrame, k: int = 2) -> DataFrame:
    """Two clusters of listings by size and fee after mean filling and min-max scaling."""
    rows = listing_feature_rows(apartments, attributes)
    means = rows.select(F.struct(*[F.avg(c).alias(c) for c in PRICE_FEATURES])).scalar()
    filled = rows.select("apartment_id", F.array(*[F.coalesce(F.col(c), means[c]) for c in PRICE_FEATURES])
                         .alias("x"))
    scaled = minmax(filled, "x", dimension_stats(filled, "x"), "scaled")
    vectors = scaled.select("apartment_id", "scaled", array_to_vector("scaled").alias("features")).cache()
    model = KMeans(featuresCol="features", k=k, seed=SEED, maxIter=300, tol=0.0).fit(vectors)
    centres = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in model.clusterCenters()])
    out = model.transform(vectors)
    centre = F.element_at(centres, F.col("prediction") + 1)
    sq = F.aggregate(F.zip_with("scaled", centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)
    out = out.withColumn("_d", sq)
    inertia = out.select(F.sum("_d")).scalar()
    return out.select("apartment_id", F.col("prediction").cast("int").alias("cluster"), inertia.alias("inertia"))


# --- table-reading entry points -------------------------------------------------

def _t(spark, base, *names):
    pin_utc(spark)
    return [read_table(spark, base, n) for n in names]


def genre_label_codes_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return genre_label_codes(*_t(spark, base, "songs"))


def genre_one_hot_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return genre_one_hot(*_t(spark, base, "songs"))


def holdout_split_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return holdout_split(*_t(spark, base, "embeddings"))


def embedding_standard_scale_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return standard_scaled(embedding_rows(*_t(spark, base, "embeddings"))).select("vec_id", "scaled")


def embedding_minmax_scale_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return minmax_scaled(embedding_rows(*_t(spark, base, "embeddings"))).select("vec_id", "scaled")


def label_logistic_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return label_logistic(*_t(spark, base, "embeddings"))


def label_tree_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return label_tree(*_t(spark, base, "embeddings"))


def label_forest_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return label_forest(*_t(spark, base, "embeddings"))


def classifier_confusion_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return classifier_confusion(*_t(spark, base, "embeddings"))


def classifier_specificity_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return classifier_specificity(*_t(spark, base, "embeddings"))


def classifier_comparison_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return classifier_comparison(*_t(spark, base, "embeddings"))


def forest_importance_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return forest_importance(*_t(spark, base, "embeddings"))


def listing_price_ols_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return listing_price_ols(*_t(spark, base, "apartments", "apartment_attributes"))


def listing_price_forest_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return listing_price_forest(*_t(spark, base, "apartments", "apartment_attributes"))


def price_regression_metrics_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return price_regression_metrics(*_t(spark, base, "apartments", "apartment_attributes"))


def unpriced_listing_scoring_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return unpriced_listing_scoring(*_t(spark, base, "apartments", "apartment_attributes"))


def listing_kmeans_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return listing_kmeans(*_t(spark, base, "apartments", "apartment_attributes"))


# --- reference SQL (DuckDB) -----------------------------------------------------

GENRE_LABEL_CODES_SQL = """
SELECT id, track_genre,
       CAST(CASE WHEN track_genre IS NOT NULL THEN
         (SELECT count(DISTINCT g.track_genre) FROM songs g WHERE g.track_genre < s.track_genre) END AS INTEGER)
         AS genre_code
FROM songs s
"""

GENRE_ONE_HOT_SQL = """
WITH codes AS (
  SELECT id, CASE WHEN track_genre IS NOT NULL THEN
           (SELECT count(DISTINCT g.track_genre) FROM songs g WHERE g.track_genre < s.track_genre) END AS code
  FROM songs s
), k AS (SELECT count(DISTINCT track_genre) AS k FROM songs)
SELECT id, CAST(list_transform(range(k.k), lambda i: CASE WHEN i = code THEN 1 ELSE 0 END) AS INTEGER[]) AS genre_vector
FROM codes, k
"""

LISTING_PRICE_OLS_SQL = """
WITH latest AS (SELECT id, max(last_modified_timestamp) AS m FROM apartments WHERE id IS NOT NULL GROUP BY id),
at_latest AS (SELECT DISTINCT a.* FROM apartments a JOIN latest l ON a.id = l.id AND a.last_modified_timestamp = l.m),
listings AS (SELECT * FROM at_latest WHERE id IN (SELECT id FROM at_latest GROUP BY id HAVING count(*) = 1)),
attrs AS (SELECT DISTINCT * FROM apartment_attributes
          WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM apartment_attributes) GROUP BY id HAVING count(*) = 1)),
r AS (SELECT CAST(l.price AS DOUBLE) AS y, CAST(a.square_feet AS DOUBLE) AS x FROM listings l JOIN attrs a ON l.id = a.id
      WHERE l.price IS NOT NULL AND a.square_feet IS NOT NULL)
SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2, count(*) AS n FROM r
"""
