"""From raw documents to packed training sequences.

Five stages, each over all documents that the one before it kept: drop texts
that the quality model rejects, clean lines and drop what is not worth keeping,
keep one document of each group of near duplicates, drop documents that contain
benchmark passages, and pack the rest into sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowyard.llm import decontamination, quality_rules, queries, simhash
from flowyard.llm.common import keyed, staged
from flowyard.session import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model takes for good ones."""
    return queries.quality_scores(docs, read_table(spark, sf_dir, "labels")).filter("predicted = 1").select(docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without their failing lines."""
    kept = quality_rules.clean_documents(docs).filter("kept")
    return kept.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, with the smallest id; rows without an id come last."""
    rows = keyed(docs, "distinct-rows")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = simhash.near_duplicates(rows.select(order.alias("place"), "text"), "place", shingle=3, radius=3)
    first = groups.filter("place._row = component_id._row").select("place._row")
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark passage."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return queries.packed_pieces(docs)


STAGES = [
    ("quality_model", good_quality),
    ("quality_rules", clean_lines),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
