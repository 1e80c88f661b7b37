"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowyard.llm.common import staged


def _lowest(links: DataFrame) -> DataFrame:
    """Per node ``u``, its smallest neighbour or itself."""
    return links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (two long columns ``a``, ``b``).

    ``root`` is the smallest node of the component. Each round links all
    neighbours of a node to its smallest neighbour, first from the larger side,
    then from the smaller one, until every component is a star around its
    root; the number of rounds grows with the logarithm of the longest chain.
    Nulls and loops are ignored; an edge may repeat in either direction.
    """
    def stars(links: DataFrame) -> DataFrame:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_lowest(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .distinct())
        small = large.join(_lowest(large), "u")
        return (small.select(F.col("v").alias("u"), F.col("low").alias("v")).filter("u > v")
                .unionByName(small.select("u", F.col("low").alias("v"))).distinct())

    def state(links: DataFrame):
        return links.agg(F.count("*"), F.expr("sum(cast(xxhash64(u, v) as decimal(20, 0)))")).first()

    links = staged(edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "component-links")
    before, now = None, state(links)
    while now != before:
        links = staged(stars(links), "component-links")
        before, now = now, state(links)
    return (links.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()))
