"""The text operators applied to a folder of Parquet tables, one function for each job."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm import archives, centroids, divergence, leaks, licenses, lines, page_text, passages, pieces, quality, simhash
from tenderlens.llm.store import shared_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_model(path: str | None = None) -> bytes:
    """The serialized piece model at ``path``, else the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document says about its licence."""
    return licenses.license_report(_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items and word places."""
    return leaks.contaminated_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left of every document once passages of earlier documents are cut; the kept text as its digest."""
    kept = passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under the model of trusted text, and whether to keep it."""
    return quality.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    return pieces.encode_and_check(_table(spark, data_dir, "documents"), piece_model())


def cut_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that repeat an earlier one."""
    return lines.remove_repeated_lines(_table(spark, data_dir, "documents"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.group_near_duplicates(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives and report the records read back."""
    folder = f"{shared_folder(spark)}/web-archives-{uuid.uuid4().hex}"
    records = archives.read_archives(archives.write_archives(_table(spark, data_dir, "pages"), folder))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(_table(spark, data_dir, "pages"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every complete 64-component embedding."""
    return centroids.cluster(centroids.scaled_vectors(_table(spark, data_dir, "embeddings"), 64))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return divergence.audit_sources(_table(spark, data_dir, "documents"))
