import numpy as np
from pyspark.sql import functions as F

from flowyard.llm import boosted_trees
from flowyard.llm.queries import quality_scores, scored_documents
from flowyard.llm.quality_model import score_quality
from tests.llm.rows import ODD_TEXTS, documents


def test_trees_learn_what_one_feature_cannot_tell():
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 5)).astype(np.float32)
    labels = ((rows[:, 1] > 0.5) != (rows[:, 3] > 0.3)).astype(float)
    model = boosted_trees.fit(rows[:3000], labels[:3000])
    assert np.mean((model.probability(rows[3000:]) > 0.5) == labels[3000:]) > 0.95


def test_held_out_documents_are_told_apart(spark, sf001):
    scores = scored_documents(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").filter("held_out").toPandas()
    assert np.mean(scores.predicted == scores.quality) > 0.95
    good, bad = scores.score[scores.quality == 1].to_numpy(), scores.score[scores.quality == 0].to_numpy()
    assert np.mean(good[:, None] > bad[None, :]) > 0.95


def test_labels_do_not_leak_and_odd_rows_are_scored(spark):
    docs = documents(spark, ODD_TEXTS * 20)
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 200, 3)] + [(4, None)], "doc_id long, quality int")
    rows = quality_scores(docs, labels).collect()
    assert len(rows) == 200 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    held = {r.doc_id for r in rows if r.held_out}
    flipped = labels.withColumn("quality", F.when(F.col("doc_id").isin(*held), 1 - F.col("quality")).otherwise(F.col("quality")))
    assert {r.doc_id: r.score for r in quality_scores(docs, flipped).collect()} == {r.doc_id: r.score for r in rows}
    none = score_quality(docs, labels.limit(0), learns=F.lit(True)).select("score").distinct().collect()
    assert [r.score for r in none] == [0.5]
    assert quality_scores(documents(spark, []), labels).count() == 0
