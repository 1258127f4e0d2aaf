"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genolake.llm.intermediate import saved


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) of 64-bit nodes to one row (node, root) for each node that is not
    the smallest of its component; ``root`` is that smallest node.

    Alternates two star operations until nothing changes: first every larger neighbour of
    a node is linked to the node's smallest neighbour, then every smaller one. Chains
    shorten geometrically. Neighbour minima are partial aggregates joined back, so a node
    with very many links is never gathered in one task, and each round's links are saved.
    """
    stars = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    before = _summary(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = (
            both.where("root > node").join(least, "node")
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        )
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (
            larger.join(least, "node").where("root <> least")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
        )
        stars = saved(least.withColumnRenamed("least", "root").unionByName(smaller).distinct(), "links")
        after = _summary(stars)
        if after == before:
            break
        before = after
    return stars
