"""Tables that several steps of a job read, kept in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tenderlens.llm.words import as_bytes


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; a temporary one only in local mode without it."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def send_few_texts(spark: SparkSession, rows: int = 2000) -> None:
    """Hand at most ``rows`` texts at once to Python workers, unless the session sets a number of its own.

    Spark's usual 10,000 rows of whole texts take tens of MB, several times over, on either side of each worker.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, str(rows))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once as Parquet and read it back: short lineage, and no work repeated when an executor is lost."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def pack_text(df: DataFrame, column: str = "text") -> DataFrame:
    """Replace a text column by its compressed UTF-8 bytes, so that whole texts take little room in a shuffle."""
    at = df.columns.index(column)

    def pack(batches):
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            packed = pa.array([packer.compress(text) for text in as_bytes(batch.column(at))], pa.binary())
            yield pa.RecordBatch.from_arrays([packed if i == at else c for i, c in enumerate(batch.columns)], batch.schema.names)

    schema = T.StructType([T.StructField(f.name, T.BinaryType() if f.name == column else f.dataType) for f in df.schema])
    return df.mapInArrow(pack, schema)


def unpack_text(packed: bytes) -> bytes:
    """The UTF-8 bytes of a text that ``pack_text`` compressed."""
    return zstandard.ZstdDecompressor().decompress(packed)


def unpacked_size(packed: bytes) -> int:
    """Bytes of a text that ``pack_text`` compressed."""
    return zstandard.frame_content_size(packed)
