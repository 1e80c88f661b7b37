"""The corpus operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowyard.llm import (decontamination, language_model, license_scan, merkle, packing, quality_model, quality_rules, ranked_search,
                          secret_scan, sharding, simhash, token_store, url_rules)
from flowyard.llm.common import id_bucket
from flowyard.session import read_table, run_folder

#: Hosts and paths whose pages are taken or left out.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    placed = sharding.shard_documents(read_table(spark, base, "documents"), shards=24)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page's URL judged by the block and allow rules."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    pages = read_table(spark, base, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ by at most three bits."""
    return simhash.near_duplicates(read_table(spark, base, "documents"), shingle=3, radius=3)


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packed_pieces(read_table(spark, base, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The place of each piece of ``docs`` in sequences of 2048 tokens, with a checksum of its token ids."""
    pieces = packing.token_pieces(docs, tokenizer_file(), capacity=2048).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, capacity=2048, key=["doc_id", "piece"])


def stored_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of all documents, written to compressed files and read back from them."""
    folder = run_folder(spark, "token-store")
    token_store.write_tokens(read_table(spark, base, "documents"), folder, tokenizer_file())
    ids = token_store.read_tokens(spark, folder)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def cleaned_documents(spark: SparkSession, base: str) -> DataFrame:
    """Text measures of every document and whether the line rules keep it."""
    return quality_rules.clean_documents(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def leaked_passages(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain passages of the benchmark, with the passages."""
    return decontamination.find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """License notices in all documents, with how much of each is there and where."""
    return license_scan.scan_licenses(read_table(spark, base, "documents"))


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores of all documents, learned from two thirds of the labelled ones."""
    return quality_scores(read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "labels")).select(
        "doc_id", "held_out", "score", "predicted")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``held_out``, ``score`` and ``predicted`` to each row of ``docs``; a third of the ids is never learned from."""
    held_out = id_bucket(F.col("doc_id"), 3) == 1
    scored = quality_model.score_quality(docs, labels, learns=~held_out)
    return scored.withColumns({"held_out": held_out, "predicted": (F.col("score") >= 0.5).cast("int")})


def modelled_documents(spark: SparkSession, base: str) -> DataFrame:
    """Log probabilities of all documents under language models learned from nine tenths of them."""
    docs, held_out = read_table(spark, base, "documents"), id_bucket(F.col("doc_id"), 10) == 0
    return language_model.score_texts(docs, learns=~held_out).withColumn("held_out", id_bucket(F.col("doc_id"), 10) == 0)


def credential_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in all documents, with the weak parts that belong to a credential."""
    return secret_spans(read_table(spark, base, "documents"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Numbers of secrets of each certain kind per row, a digest of their places, and the places of all parts found."""
    certain = ("assign", "access", "hex")
    found = secret_scan.find_secrets(docs)

    def listed(parts):
        return F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])), ",")

    def of(*kinds):
        return F.filter("parts", lambda p: p["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in certain]
    return found.select("doc_id", *counts, F.sha2(listed(of(*certain)), 256).alias("base_sha256"),
                        listed(F.col("parts")).alias("spans"))


def manifest_checks(spark: SparkSession, base: str) -> DataFrame:
    """A Merkle manifest of all documents, and whether it notices that some have lost their line breaks."""
    return checked_manifest(read_table(spark, base, "documents"))


def checked_manifest(docs: DataFrame, block_levels: int = 6) -> DataFrame:
    """Each row's proof in the manifest of ``docs``, checked against the row without its line breaks for half of the ids."""
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    leaf = merkle.leaf_digest(*map(F.col, columns))
    stripped = merkle.leaf_digest(*map(F.col, columns[:-1]), F.replace(F.col("text"), F.lit("\n"), F.lit("")))
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(id_bucket(F.col("doc_id"), 2) == 0, stripped).alias("changed"))
    folded = F.coalesce(F.try_element_at("ancestors", F.lit(-1)), "version")
    return merkle.dataset_manifest(leaves, "doc_id", "source", "leaf", "changed", block_levels).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that have most in common with each benchmark item."""
    return ranked_search.best_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), k=20)
