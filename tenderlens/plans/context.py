"""Shared inputs of the jobs over one export folder.

The conformed award rows feed most jobs. They are built once per session and
folder and written as a Parquet table in the cluster's checkpoint folder,
then read back: later jobs start from a plain scan (with column pruning and
filter pushdown) instead of the whole join lineage, and a lost executor does
not force the joins to run again. Without a checkpoint folder the frames are
persisted (memory, spilling to disk) instead.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators.clean import clean_and_report
from tenderlens.operators.master import MASTER_FEATURE_COLUMNS, build_master, master_features
from tenderlens.session import checkpoint_dir
from tenderlens.sources.tables import read_table

_MEMO: dict[tuple, DataFrame] = {}


def input_state(spark: SparkSession, data_dir: str) -> str:
    """A name that changes when a file of the export folder is added, removed or rewritten."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for table in files.listStatus(path):
        for file in files.listStatus(table.getPath()) if table.isDirectory() else [table]:
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()[:20]


def _key(spark: SparkSession, data_dir: str, what: str) -> tuple:
    return (id(spark), spark.sparkContext.applicationId, data_dir.rstrip("/"), input_state(spark, data_dir), what)


def _remember(spark, data_dir, what, build):
    key = _key(spark, data_dir, what)
    df = _MEMO.get(key)
    if df is None:
        for old in [k for k in _MEMO if (*k[:3], k[4]) == (*key[:3], key[4])]:
            _MEMO.pop(old).unpersist()  # made of files that have changed since
        df = _cut(spark, build(), what)
        _MEMO[key] = df
    return df


def _cut(spark: SparkSession, df: DataFrame, what: str) -> DataFrame:
    """Write ``df`` as a table in the checkpoint folder and read it back."""
    root = checkpoint_dir(spark)
    if not root:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    name = "".join(ch if ch.isalnum() else "_" for ch in what)
    path = f"{root.rstrip('/')}/tenderlens-tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def forget(spark: SparkSession | None = None) -> None:
    """Drop the remembered inputs (all sessions, or one)."""
    for key in list(_MEMO):
        if spark is None or key[0] == id(spark):
            _MEMO.pop(key).unpersist()


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def cleaned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A cleaned staging table computed from the raw export."""
    return _remember(spark, data_dir, f"clean:{name}",
                     lambda: clean_and_report(name, read_table(spark, data_dir, name)))


def master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed award rows (award × supplier × tender × contract)."""
    return _remember(spark, data_dir, "master", lambda: build_master(
        read_table(spark, data_dir, "awards"), read_table(spark, data_dir, "awards_suppliers"),
        read_table(spark, data_dir, "tenders"), read_table(spark, data_dir, "contracts")))


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed rows with all derived features (the input of flags and the matrix)."""
    return _remember(spark, data_dir, "features",
                     lambda: master_features(master_rows(spark, data_dir)))


def features_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows(spark, data_dir).select(*MASTER_FEATURE_COLUMNS)
