"""Connected components of a link table, by joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.store import written


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of ``links`` (a, b) the smallest node it reaches: (node, root).

    Each pass moves every node's larger neighbours, then its smaller ones, to
    the smallest node beside it, until all links point straight at their root.
    Passes grow with the logarithm of the longest chain, and a node with very
    many links is only ever grouped by minimum or joined, never gathered.
    """
    links = written(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .union(least).distinct()
        links = written(links, "links")
        after = _state(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
