"""Licence notices in texts, found by voting on diagonals.

Every pair of neighbouring words is hashed and joined with the word pairs of
the known notices. A pair at text position p that stands at position q of a
notice votes for the diagonal p - q; a notice quoted word for word collects all
its votes on one diagonal, and one with words added or left out spreads them
over neighbouring diagonals, which are merged before the span is judged.

Only built-in functions run on the rows, so the work stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlens.llm.store import written

#: Short phrases that count wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Longer notices, also found when somewhat altered.
NOTICES = {
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the apache license version 2 0": "apache-2",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl",
}
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    # The Kelvin sign is the one other character whose lower case is an ASCII letter by itself.
    plain = F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit("K"), F.lit("ĸ"))
    return F.array_remove(F.split(F.lower(plain), _SEPARATORS), "")


def _pairs(words: Column) -> Column:
    return F.transform(words, lambda word, at: F.xxhash64(word, F.get(words, at + 1)))


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(pair, place, template, label, phrase, pairs): one row for each word pair of each template."""
    rows = [(n, text, label, text in phrases) for n, (text, label) in enumerate([*phrases.items(), *notices.items()])]
    words = spark.createDataFrame(rows, "template int, text string, label string, phrase boolean") \
        .withColumn("words", F.split("text", " "))
    return words.select("template", "label", "phrase", (F.size("words") - 1).alias("pairs"),
                        F.posexplode(_pairs(F.col("words"))).alias("place", "pair")).where("place < pairs")


def license_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  min_share: float = 0.7, max_shift: int = 3) -> DataFrame:
    """Places of phrases and notices: (doc_id, label, phrase, first_word, last_word, share).

    A phrase must stand word for word. A notice counts if at least the share
    ``min_share`` of its word pairs is there within ``max_shift`` added or
    missing words between neighbouring pieces.
    """
    templates = _templates(docs.sparkSession, phrases, notices)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words_of(F.col("text")).alias("words"))
    votes = written(texts.select("doc_id", F.posexplode(_pairs(F.col("words"))).alias("at", "pair")) \
        .join(F.broadcast(templates), "pair") \
        .select("doc_id", "template", "label", "phrase", "pairs", "at", "place").distinct(), "license-votes")
    hits = F.sort_array(F.collect_list(F.struct("at", "place"))).alias("hits")
    diagonals = votes.groupBy("doc_id", "template", "label", "phrase", "pairs", (F.col("at") - F.col("place")).alias("diagonal")) \
        .agg(F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"), hits)
    exact = diagonals.where("phrase and votes = pairs")
    # Pieces of one notice follow each other on diagonals close by.
    order = Window.partitionBy("doc_id", "template").orderBy("first", "diagonal")
    apart = F.coalesce((F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > max_shift)
                       | (F.col("first") - F.lag("last").over(order) > max_shift + 1), F.lit(True))
    merged = diagonals.where("not phrase").withColumn("apart", apart.cast("int")) \
        .withColumn("span", F.sum("apart").over(order)) \
        .groupBy("doc_id", "template", "label", "phrase", "pairs", "span") \
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"))
    # Read in text order, the span must go through the notice: a pair counts once, and only behind those before it.
    start = F.struct(F.lit(-1).alias("place"), F.lit(0).cast("long").alias("votes"))
    rising = F.aggregate("hits", start, lambda seen, hit: F.when(hit["place"] > seen["place"], F.struct(
        hit["place"].alias("place"), (seen["votes"] + 1).alias("votes"))).otherwise(seen))
    verified = merged.withColumn("votes", rising["votes"]).where(
        (F.col("votes") >= min_share * F.col("pairs")) & (F.col("last") - F.col("first") < F.col("pairs") + 2 * max_shift))
    found = exact.drop("diagonal", "hits").unionByName(verified.drop("span", "hits"))
    return found.select("doc_id", "label", "phrase", F.col("first").cast("long").alias("first_word"),
                        (F.col("last") + 1).cast("long").alias("last_word"),
                        F.least(F.lit(1.0), F.col("votes") / F.col("pairs")).alias("share"))


def license_report(docs: DataFrame) -> DataFrame:
    """What each document says about its licence.

    Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (smallest and largest start of such a place, null without one),
    base_labels, labels (of phrases and notices; sorted, comma-joined, empty
    without any) and score (the largest share of a notice or phrase found).
    Null and empty texts have no words. Repeated rows are reported alike, and
    rows without an id as if they were one document; other columns are ignored.
    """
    def labels(which: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.collect_set(F.when(which, F.col("label")))))

    found = license_spans(docs).groupBy("doc_id").agg(
        F.count_if("phrase").alias("n_base"), F.min(F.when(F.col("phrase"), F.col("first_word"))).alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("first_word"))).alias("last_word"),
        labels(F.col("phrase")).alias("base_labels"), labels(F.lit(True)).alias("labels"), F.max("share").alias("score")) \
        .withColumnRenamed("doc_id", "found_id")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.size(words_of(F.col("text"))).cast("long").alias("n_words")) \
        .join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").drop("found_id") \
        .fillna(0, ["n_base"]).fillna("", ["base_labels", "labels"]).fillna(0.0, ["score"])
