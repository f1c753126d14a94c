"""Streaming maintenance of flag counts and quarterly spend.

Each source table is read with Structured Streaming's file source. Every
micro-batch is written to an accumulated store under ``batch=<id>`` with
overwrite, so a replayed batch after a failure rewrites the same folder and
nothing is counted twice; the store keeps the columns that conformed rows are
made of; the stream checkpoint records which files were
consumed, so a restart resumes where it stopped.

Awards, tenders and contracts are stored by a hash bucket of their tender key
(ocid), and each batch records the buckets it touched; supplier links touch
the bucket of their award (links that arrive before their award are picked
up when the award lands, since its bucket is then touched). An update
rebuilds the conformed rows of the touched buckets only and overwrites just
those partitions of the conformed table, so the four-way join runs over the
changed tenders, not the whole history. Outer joins across streams would
otherwise need watermarks, which drop late rows; here late, out-of-order and
repeated rows count exactly as in batch.

Results that need every row (a supplier's award count for the rule flags,
spend per province and quarter) are aggregations over the conformed table.
The flag register receives the flagged rows that are new since the previous
update (multiset difference).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators.flags import quarterly_spikes, rule_flag_expr
from tenderlens.operators.master import SOURCE_COLUMNS, build_master, master_features, supplier_awards
from tenderlens.schemas import RAW_SCHEMAS
from tenderlens.sources.tables import table_path

CONFORMED_SOURCES = ("awards", "awards_suppliers", "tenders", "contracts")
# Tender-key column of each bucketed source table.
TENDER_KEYS = {"awards": "main_ocid", "tenders": "ocid", "contracts": "main_ocid"}
DEFAULT_BUCKETS = 64
# New files are taken together up to this size, so the number of batches follows
# the amount of data and not the number of files.
BATCH_BYTES = 4 * 1024 ** 3


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def _is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def bucket_of(key, buckets: int = DEFAULT_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key) if isinstance(key, str) else key), F.lit(buckets)).cast("int")


def _list_values(spark: SparkSession, path: str, prefix: str) -> set[int]:
    """Integer values of ``prefix=<n>`` sub-folders of ``path`` (a listing, no data read)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return set()
    out = set()
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            out.add(int(name.split("=", 1)[1]))
    return out


class SourceStore:
    """Accumulates streamed source rows exactly once and keeps conformed rows per bucket."""

    def __init__(self, spark: SparkSession, source_dir: str, state_dir: str,
                 tables=CONFORMED_SOURCES, batch_bytes: int = BATCH_BYTES, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.source_dir = source_dir
        self.state_dir = state_dir.rstrip("/")
        self.tables = tuple(tables)
        self.batch_bytes = batch_bytes
        self.buckets = self._check_buckets(buckets)

    def _check_buckets(self, buckets: int) -> int:
        """The bucket count is part of the stored layout: record it once, refuse a change."""
        path = f"{self.state_dir}/layout"
        if _exists(self.spark, path):
            stored = self.spark.read.parquet(path).first()["buckets"]
            if stored != buckets:
                raise ValueError(f"state at {self.state_dir} uses {stored} buckets, not {buckets}")
        else:
            self.spark.range(1).select(F.lit(buckets).alias("buckets")).write.mode("overwrite").parquet(path)
        return buckets

    def store_path(self, name: str) -> str:
        return f"{self.state_dir}/store/{name}"

    @property
    def conformed_path(self) -> str:
        return f"{self.state_dir}/conformed"

    def _writer(self, name: str):
        target = self.store_path(name)
        key = TENDER_KEYS.get(name)

        def write(batch: DataFrame, batch_id: int) -> None:
            if key:
                # Brought together first, so that a batch has one file per bucket and not one per task and bucket.
                batch.withColumn("bucket", bucket_of(key, self.buckets)).repartition("bucket").write.mode("overwrite") \
                    .partitionBy("bucket").parquet(f"{target}/batch={batch_id}")
            else:
                batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        return write

    def advance(self) -> None:
        """Consume every source row available now, resuming from the saved progress."""
        queries = []
        try:
            for name in self.tables:
                reader = (self.spark.readStream.schema(RAW_SCHEMAS[name])
                          .option("maxBytesPerTrigger", self.batch_bytes))
                path = table_path(self.source_dir, name)
                if _is_dir(self.spark, path):
                    stream = reader.parquet(path)
                else:
                    # A table stored as one file: watch the folder for that file name.
                    stream = reader.option("pathGlobFilter", os.path.basename(path)).parquet(self.source_dir)
                queries.append(stream.select(*SOURCE_COLUMNS.get(name, ("*",))).writeStream.foreachBatch(self._writer(name))
                               .option("checkpointLocation", f"{self.state_dir}/checkpoints/{name}")
                               .trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def table(self, name: str) -> DataFrame:
        """Every row of a source table as stored, with ``batch`` (and ``bucket``) columns."""
        path, kept = self.store_path(name), SOURCE_COLUMNS.get(name, RAW_SCHEMAS[name].fieldNames())
        schema = ", ".join(f"`{c}` {RAW_SCHEMAS[name][c].dataType.simpleString()}" for c in kept) + ", batch int"
        if name in TENDER_KEYS:
            schema += ", bucket int"
        # A store of empty batches has no file that could tell its columns.
        return self.spark.read.schema(schema).parquet(path) if _exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _processed(self) -> DataFrame:
        path = f"{self.state_dir}/processed"
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], "source string, batch int")
        return self.spark.read.parquet(path)

    def _files(self, bucket: int) -> set[str]:
        """The files that hold the conformed rows of a bucket; every write gives them new names."""
        p, fs = _fs(self.spark, f"{self.conformed_path}/bucket={bucket}")
        return {f.getPath().getName() for f in fs.listStatus(p)} if fs.exists(p) else set()

    def _touched(self) -> tuple[list[int], list[tuple[str, int]]]:
        """Buckets changed by batches not yet folded into the conformed rows.

        Batch and bucket numbers are read from the store's folder names, so
        finding them reads no data; only new supplier-link batches are read,
        to find the buckets of their awards, unless every bucket has changed anyway.
        """
        done = {(r.source, r.batch) for r in self._processed().collect()}
        pending, buckets = [], set()
        for name in sorted(self.tables, key=lambda n: n not in TENDER_KEYS):
            root = self.store_path(name)
            new = sorted(b for b in _list_values(self.spark, root, "batch") if (name, b) not in done)
            pending.extend((name, b) for b in new)
            if name in TENDER_KEYS:
                for b in new:
                    buckets |= _list_values(self.spark, f"{root}/batch={b}", "bucket")
            elif new and len(buckets) < self.buckets:
                links = self.spark.read.parquet(*[f"{root}/batch={b}" for b in new]).select("awards_id")
                awards = self.table("awards").select(F.col("id").alias("awards_id"), "bucket")
                buckets |= {r.bucket for r in links.join(awards, "awards_id").select("bucket").distinct().collect()}
        return sorted(buckets), pending

    def refresh(self) -> DataFrame:
        """Rebuild the conformed rows of touched buckets; return all conformed rows."""
        buckets, pending = self._touched()
        if buckets:
            keep = F.col("bucket").isin(buckets)
            awards = self.table("awards").where(keep)
            tenders = self.table("tenders").where(keep)
            contracts = self.table("contracts").where(keep)
            rows = build_master(awards.drop("batch", "bucket"), self.table("awards_suppliers").drop("batch"),
                                tenders.drop("batch", "bucket"), contracts.drop("batch", "bucket"))
            rows = rows.withColumn("bucket", bucket_of("ocid", self.buckets)).repartition("bucket")
            before = {bucket: self._files(bucket) for bucket in buckets}
            (rows.write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.conformed_path))
            # Overwriting leaves the folders of buckets without rows as they were, so those are replaced by empty ones.
            for bucket, files in before.items():
                if files and self._files(bucket) == files:
                    rows.drop("bucket").limit(0).write.mode("overwrite").parquet(f"{self.conformed_path}/bucket={bucket}")
            # Results of earlier updates that are still cached would else look for the replaced files.
            self.spark.catalog.refreshByPath(self.conformed_path)
        if pending:
            self.spark.createDataFrame(pending, "source string, batch int").write.mode("append") \
                .parquet(f"{self.state_dir}/processed")
        if not _exists(self.spark, self.conformed_path):
            return build_master(*(self.spark.createDataFrame([], RAW_SCHEMAS[n]) for n in
                                  ("awards", "awards_suppliers", "tenders", "contracts")))
        return self.spark.read.parquet(self.conformed_path).drop("bucket")

    def conformed(self) -> DataFrame:
        return master_features(self.refresh())


def _next_update(spark: SparkSession, register: str) -> int:
    if not _exists(spark, register):
        return 0
    return spark.read.parquet(register).agg(F.coalesce(F.max("update"), F.lit(-1))).first()[0] + 1


def rule_flag_counts(f: DataFrame) -> DataFrame:
    rows = f.withColumn("rule_flag", rule_flag_expr())
    return rows.groupBy("rule_flag").agg(
        F.count("*").alias("rows"), F.sum("contract_value").cast("decimal(38,2)").alias("total_value"))


def streaming_rule_flags(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
    """Advance the streams, append newly flagged rows to the register, return flag counts."""
    store = SourceStore(spark, source_dir, state_dir)
    store.advance()
    # The rules need no other feature than the supplier's number of awards.
    rows = store.refresh()
    f = rows.join(supplier_awards(rows), "supplier_name", "left").persist()
    register = f"{state_dir.rstrip('/')}/flag_register"
    flagged = (f.withColumn("anomaly_flag", rule_flag_expr()).where(F.col("anomaly_flag") != "Normal")
               .select("ocid", "award_id", "province", "category", "method", "supplier_name",
                       "contract_value", "tender_date", "anomaly_flag"))
    if _exists(spark, register):
        known = spark.read.parquet(register).drop("update")
        new_rows = flagged.exceptAll(known.select(*flagged.columns))
    else:
        new_rows = flagged
    new_rows.withColumn("update", F.lit(_next_update(spark, register))).write.mode("append").parquet(register)
    return rule_flag_counts(f)


def quarterly_spend(f: DataFrame) -> DataFrame:
    return (f.where(F.col("province").isNotNull() & F.col("quarter").isNotNull())
            .groupBy("province", F.col("quarter").cast("int").alias("quarter"))
            .agg(F.count("*").alias("rows"), F.sum("contract_value").cast("decimal(38,2)").alias("q_total")))


def streaming_quarterly_spend(spark: SparkSession, source_dir: str, state_dir: str) -> DataFrame:
    """Advance the streams, save the spike marks of this update, return province-quarter spend."""
    store = SourceStore(spark, source_dir, state_dir)
    store.advance()
    f = store.conformed().persist()
    spikes = f"{state_dir.rstrip('/')}/quarterly_spikes"
    quarterly_spikes(f).write.mode("overwrite").parquet(spikes)
    return quarterly_spend(f)


def state_dir_for(root: str, job: str, source_dir: str) -> str:
    """A stable state folder per job and source folder, so reruns resume."""
    uri = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha256(uri.rstrip("/").encode()).hexdigest()[:32]
    return f"{root.rstrip('/')}/streaming/{job}/{tag}"


# DuckDB statements of the final state once all rows have arrived (independent checks).
def _final_state_sql():
    from tenderlens.operators.flags import RULE_FLAGS_SQL
    from tenderlens.operators.master import MASTER_FEATURES_SQL
    flags_sql = (f"SELECT rule_flag, count(*) AS rows, CAST(sum(contract_value) AS DECIMAL(38,2)) AS total_value "
                 f"FROM ({RULE_FLAGS_SQL}) GROUP BY rule_flag")
    spend_sql = (f"SELECT province, CAST(quarter AS INTEGER) AS quarter, count(*) AS rows, "
                 f"CAST(sum(contract_value) AS DECIMAL(38,2)) AS q_total FROM ({MASTER_FEATURES_SQL}) "
                 f"WHERE province IS NOT NULL AND quarter IS NOT NULL GROUP BY 1, 2")
    return flags_sql, spend_sql


STREAMING_RULE_FLAGS_SQL, STREAMING_QUARTERLY_SPEND_SQL = _final_state_sql()
