"""One key for each supplier, whatever its registry ids and the spellings of its name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.columns import NULL_TOKENS
from tenderlens.session import materialize

# First letter of a node: names sort before ids, so a supplier's smallest node is a name if it has one.
_NAME, _ID = "0", "1"


def _trimmed(text) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node it reaches over any number of links.

    In each pass every node hands the smallest node beside it first to its
    greater neighbours, then to its smaller ones. That about halves the longest
    way, so chains of any length take few passes. A node with very many links
    is only grouped by minimum or joined.
    """
    pointers = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    pointers, before = materialize(pointers), None
    while True:
        state = pointers.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return pointers
        before = state
        around = pointers.union(pointers.select("root", "node"))
        nearest = around.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        pointers = around.join(nearest, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        nearest = pointers.groupBy("node").agg(F.min("root").alias("least"))
        pointers = materialize(pointers.join(nearest, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
                               .union(nearest).distinct())


def supplier_registry(*tables: DataFrame) -> DataFrame:
    """(registry_id, name, mentions, supplier_key) for each id and name in ``tables`` (id, name).

    Rows belong to one supplier if they share an id or a plain name, directly
    or through other rows. The key is the supplier's smallest plain name, or
    its smallest id if it has no name. Missing-value tokens count as null; rows
    with neither id nor name are left out.
    """
    rows = tables[0].select("id", "name")
    for table in tables[1:]:
        rows = rows.union(table.select("id", "name"))
    known = lambda text, value: F.when(~_trimmed(text).isin(*NULL_TOKENS), value)
    pairs = materialize(rows.select(known("id", _trimmed("id")).alias("registry_id"), known("name", F.col("name")).alias("name"))
                        .where("registry_id is not null or name is not null")
                        .groupBy("registry_id", "name").agg(F.count("*").alias("mentions")))
    by_id, by_name = F.concat(F.lit(_ID), "registry_id"),
    roots = smallest_reachable(pairs.where("registry_id is not null and name is not null").select(by_id.alias("a"), by_name.alias("b")))
    return pairs.withColumn("node", F.coalesce(by_name, by_id)).join(roots, "node", "left").select(
        "registry_id", "name", "mentions", F.expr("substring(coalesce(root, node), 2)").alias("supplier_key"))
