"""Prepare a text corpus for training: filter, deduplicate, decontaminate, encode.

Each stage takes the documents its predecessor kept, and all but the last
return the same columns. ``run`` writes every stage's result to the shared
folder before the next one reads it, so a lost executor never costs more than
part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm import leaks, lines, pieces, quality, simhash
from tenderlens.llm.queries import piece_model
from tenderlens.llm.store import written


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Documents whose id is not in ``gone``; rows without an id stay."""
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return _without(docs, quality.judge_quality(docs, labels).where("not keep"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line; every document stays, with what is left of it."""
    # The other columns travel as one, so that their names can't clash with the operator's.
    cut = lines.remove_repeated_lines(docs.select("doc_id", "text", F.struct(*(
        c for c in docs.columns if c != "text")).alias("others")), carry=("others",))
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[new.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once.

    Documents without an id can't be told apart by the groups; of those, only exact copies go.
    """
    groups = simhash.group_near_duplicates(docs, shingle=4, distance=4)
    copy = F.when(F.col("doc_id").isNull(), F.sha2("text", 256))
    name = "_".join(["copy", *docs.columns])  # longer than any other column's name
    return _without(docs, groups.where("doc_id != component_id")).withColumn(name, copy) \
        .dropDuplicates(["doc_id", name]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return _without(docs, leaks.leaked_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document, and whether decoding them gives its text back."""
    return pieces.encode_and_check(docs, piece_model())


STAGES = [
    ("quality", keep_good_text),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
