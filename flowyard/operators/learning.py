"""Feature encoding, splitting, scaling and evaluation as DataFrame operators.

Fitted statistics (label order, per-dimension means, minima and maxima) stay
inside Spark as scalar subqueries over one-row aggregates, so applying them is
a projection and nothing but bounded model metadata reaches the driver.
Scalers follow the usual single-machine conventions: the z-score uses the
population standard deviation and a constant feature scales to 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowyard.operators.ranking import global_rank


def label_codes(df: DataFrame, col: str, code_col: str) -> DataFrame:
    """Integer codes ``0..k-1`` for the distinct non-null values of ``col`` in sorted order."""
    ranked = global_rank(df, col, "_code", descending=False, dense=True)
    return ranked.withColumn(code_col, F.when(F.col(col).isNotNull(), F.col("_code") - 1).cast("int")).drop("_code")


def one_hot(df: DataFrame, code_col: str, k: Column, vector_col: str) -> DataFrame:
    """``k`` integers with 1 at ``code_col`` and 0 elsewhere (all zeros for a NULL code)."""
    with_k = df.withColumn("_k", k)
    slots = F.when(F.col("_k") > 0, F.sequence(F.lit(0), F.col("_k") - 1)).otherwise(F.array().cast("array<int>"))
    return with_k.withColumn(vector_col, F.transform(slots, lambda i: F.when(i == F.col(code_col), 1).otherwise(0))) \
        .drop("_k")


def seeded_split(key: Column, seed: int, test_fraction: float) -> Column:
    """'test' or 'train' as a pure function of a key and a seed (stable across reruns and new rows)."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000))
    return F.when(bucket < F.lit(int(round(test_fraction * 1_000_000))), "test").otherwise("train")


def usable_vectors(df: DataFrame, vec: str, label: str) -> DataFrame:
    """Rows with a label and a complete vector of the most common length (ties: shorter), as doubles."""
    ok = (df.where(F.col(label).isNotNull() & F.col(vec).isNotNull())
          .where(F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x))))
    lengths = ok.groupBy(F.size(vec).alias("n")).agg(F.count(F.lit(1)).alias("c"))
    mode = lengths.orderBy(F.desc("c"), F.asc("n")).limit(1).select("n").scalar()
    return (ok.where(F.size(vec) == mode)
            .withColumn(vec, F.transform(vec, lambda x: x.cast("double"))))


def dimension_stats(df: DataFrame, vec: str) -> Column:
    """Scalar subquery: per-dimension mean, population std, min and max, as an array of structs."""
    per_dim = (df.select(F.posexplode(vec).alias("i", "x")).groupBy("i")
               .agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"),
                    F.min("x").alias("lo"), F.max("x").alias("hi")))
    return per_dim.agg(F.array_sort(F.collect_list(F.struct("i", "mean", "std", "lo", "hi")))).scalar()


def standardize(df: DataFrame, vec: str, stats: Column, out: str) -> DataFrame:
    """(x - mean) / std per dimension, 0 where std is 0."""
    def z(x, i):
        s = F.element_at(F.col("_stats"), i + 1)
        return F.when(s["std"] == 0, F.lit(0.0)).otherwise((x - s["mean"]) / s["std"])
    return df.withColumn("_stats", stats).withColumn(out, F.transform(vec, z)).drop("_stats")


def minmax(df: DataFrame, vec: str, stats: Column, out: str) -> DataFrame:
    """(x - min) / (max - min) per dimension, 0 where max equals min."""
    def s01(x, i):
        s = F.element_at(F.col("_stats"), i + 1)
        return F.when(s["hi"] == s["lo"], F.lit(0.0)).otherwise((x - s["lo"]) / (s["hi"] - s["lo"]))
    return df.withColumn("_stats", stats).withColumn(out, F.transform(vec, s01)).drop("_stats")


def confusion_counts(scored: DataFrame, model: str, actual: str = "label",
                     predicted: str = "prediction") -> DataFrame:
    """Rows per (model, actual, predicted) with at least one scored row."""
    return (scored.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
            .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(model).alias("model"), "actual", "predicted", "rows"))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per model and class: precision, recall, F1, support; plus one average row per model.

    Undefined ratios are 0. Every row carries the model's accuracy and its
    macro and support-weighted F1; the average row (class NULL) holds the
    macro precision, recall and F1 and the total support.
    """
    c = confusion
    actual = c.groupBy("model", F.col("actual").alias("cls")).agg(F.sum("rows").alias("support"))
    pred = c.groupBy("model", F.col("predicted").alias("cls")).agg(F.sum("rows").alias("predicted_rows"))
    tp = c.where(F.col("actual") == F.col("predicted")).select("model", F.col("actual").alias("cls"),
                                                               F.col("rows").alias("tp"))
    per = (actual.join(pred, ["model", "cls"], "full").join(tp, ["model", "cls"], "left")
           .fillna(0, ["support", "predicted_rows", "tp"]))
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted_rows")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    per = per.withColumn("precision", precision.cast("double")).withColumn("recall", recall.cast("double"))
    per = per.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                       F.col("precision") + F.col("recall")), F.lit(0.0)))
    totals = per.groupBy("model").agg(
        F.sum("support").alias("_n"), F.sum("tp").alias("_tp"), F.avg("precision").alias("_mp"),
        F.avg("recall").alias("_mr"), F.avg("f1").alias("macro_f1"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("weighted_f1"))
    totals = totals.withColumn("accuracy", F.coalesce(F.try_divide(F.col("_tp"), F.col("_n")), F.lit(0.0)).cast("double"))
    classes = per.join(totals, "model").select(
        "model", F.col("cls").cast("int").alias("class_label"), "precision", "recall", "f1",
        F.col("support").cast("bigint").alias("support"), "accuracy", "macro_f1", "weighted_f1")
    averages = totals.select("model", F.lit(None).cast("int").alias("class_label"), F.col("_mp").alias("precision"),
                             F.col("_mr").alias("recall"), F.col("macro_f1").alias("f1"),
                             F.col("_n").cast("bigint").alias("support"), "accuracy", "macro_f1", "weighted_f1")
    return classes.unionByName(averages)


def class_rates(confusion: DataFrame, labels: DataFrame) -> DataFrame:
    """Per model and class: the four counts, specificity and negative predictive value.

    ``labels`` has one column with the classes; those that no scored row has are
    reported as well. A rate without rows is 0.
    """
    models = F.array(*[F.lit(r["model"]) for r in confusion.select("model").distinct().collect()]).cast("array<string>")
    classes = labels.toDF("class_label").distinct().select(F.explode(models).alias("model"), F.col("class_label").cast("int").alias("class_label"))

    def part(label: str, actual: Column, predicted: Column, hit: Column) -> Column:
        return F.struct(F.col(label).cast("int").alias("class_label"), actual.alias("actual_rows"), predicted.alias("predicted_rows"),
                        hit.alias("true_positives"))

    n, none = F.col("rows"), F.lit(0).cast("long")
    hit = F.when(F.col("actual") == F.col("predicted"), n).otherwise(none)
    sums = ["actual_rows", "predicted_rows", "true_positives"]
    per_class = (confusion.select("model", F.inline(F.array(part("actual", n, none, hit), part("predicted", none, n, none))))
                 .groupBy("model", "class_label").agg(*[F.sum(x).alias(x) for x in sums]))
    counts = classes.join(per_class, ["model", "class_label"], "left").fillna(0, sums).join(
        confusion.groupBy("model").agg(F.sum("rows").alias("scored")), "model")
    hits = F.col("true_positives")
    counts = counts.select("model", "class_label", "true_positives", (F.col("actual_rows") - hits).alias("false_negatives"),
                           (F.col("predicted_rows") - hits).alias("false_positives"),
                           (F.col("scored") - F.col("actual_rows") - F.col("predicted_rows") + hits).alias("true_negatives"))

    def rate(other: str) -> Column:
        return F.coalesce(F.try_divide(F.col("true_negatives"), F.col("true_negatives") + F.col(other)), F.lit(0.0)).cast("double")

    return counts.withColumns({"specificity": rate("false_positives"), "negative_predictive_value": rate("false_negatives")})


def regression_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Mean absolute error, mean squared error, its root, and row count."""
    e = F.col(prediction) - F.col(label)
    return (scored.agg(F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"), F.count(F.lit(1)).alias("n"))
            .select("mae", "mse", F.sqrt("mse").alias("rmse"), "n"))
