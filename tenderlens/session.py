"""Session helpers: a configured SparkSession and lineage cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "tenderlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    Time zone is pinned to UTC (all timestamps in the data are UTC), AQE is on
    so joins switch to broadcast only when runtime statistics show a small side,
    and skewed shuffle partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small intermediate result.

    Uses a reliable checkpoint in the cluster's checkpoint folder, so a lost
    executor does not force recomputation of earlier passes. Without a
    checkpoint folder the frame is persisted (memory and disk) instead, which
    Spark can still rebuild from lineage.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    out = df.persist()
    out.count()
    return out


OUTPUT_CONF = "tenderlens.output.dir"


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``tenderlens.output.dir``, else under the checkpoint folder."""
    conf = spark.conf.get(OUTPUT_CONF, None)
    if conf:
        return conf.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/tenderlens-output"
    raise RuntimeError(f"set {OUTPUT_CONF} or spark.checkpoint.dir to a shared folder for job outputs")


def scale_settings(input_bytes: int, partition_bytes: int = 256 * 1024 ** 2,
                   broadcast_bytes: int = 64 * 1024 ** 2) -> dict[str, str]:
    """Shuffle and scan settings for an input of ``input_bytes``.

    Shuffles start with about one partition per ``partition_bytes`` of input
    (AQE coalesces small ones and splits skewed ones at runtime), file splits
    are ``partition_bytes`` so scan tasks fit executor memory, and runtime
    broadcasts are capped at ``broadcast_bytes``.
    """
    partitions = max(200, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
    }
