"""Judge URLs by block and allow rules on hosts, their subdomains and path prefixes.

A rule is a host and a path prefix, written together like ``example.org/en/``.
Each URL is expanded into all expressions that could match it: every suffix of
its host with every prefix of its path at a length that occurs among the rules.
Expressions meet rules on a short hash prefix; full digests then confirm the
match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _hashed(df: DataFrame, expression: Column) -> DataFrame:
    """Add the full digest of an expression and the short prefix of it that joins use."""
    return df.withColumn("digest", F.sha2(expression, 256)).withColumn("short", F.substring("digest", 1, 8))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``pages``.

    ``rules`` has ``rule`` (host and path, with a ``/`` at the path's start) and
    ``verdict``. A rule fits its host and all subdomains of it if the URL's path
    starts with the rule's path. The longest rule wins; among equally long ones
    the one with the longer host, then ``block``. URLs that no rule fits, null
    and malformed ones among them, get a null rule and the verdict ``default``.
    Columns of ``pages`` named like the added ones are replaced.
    """
    split = rules.dropDuplicates(["rule", "verdict"]).select(
        "rule", "verdict", F.lower(F.substring_index("rule", "/", 1)).alias("rule_host"),
        F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("rule_path"))
    known = _hashed(split, F.concat("rule_host", "rule_path"))
    lengths = sorted(r[0] for r in split.select(F.length("rule_path")).distinct().collect() if r[0] is not None)

    judged = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    cut = F.filter(F.array(*map(F.lit, lengths)) if lengths else F.expr("cast(array() as array<int>)"),
                   lambda n: n <= F.length("path"))
    expressions = _hashed(
        judged.select("host", "path").filter("host <> ''").distinct()
        .withColumn("suffix", F.explode(suffixes)).withColumn("cut", F.explode(cut))
        .withColumn("prefix", F.expr("substring(path, 1, cut)")), F.concat("suffix", "prefix"))
    best = F.struct(F.length("rule"), F.length("rule_host"), (F.col("verdict") == "block"), "rule", "verdict")
    found = (expressions.join(known.withColumnRenamed("digest", "rule_digest"), "short")
             .filter("digest = rule_digest and suffix = rule_host and prefix = rule_path")
             .groupBy("host", "path").agg(F.max(best).alias("best"))
             .select(F.col("host").alias("found_host"), F.col("path").alias("found_path"), "best"))
    kept = [judged[c] for c in judged.columns if c not in ("rule", "verdict")]
    return (judged.join(found, (judged["host"] == found["found_host"]) & (judged["path"] == found["found_path"]), "left")
            .select(*kept, F.col("best.rule").alias("rule"),
                    F.coalesce(F.col("best.verdict"), F.lit(default)).alias("verdict")))
