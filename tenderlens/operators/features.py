"""Model inputs: fitted encoders, the fourteen-feature matrix, splits and samples."""

from __future__ import annotations

import json
import os

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlens.functions.columns import duration_code
from tenderlens.functions.frames import MAX_SENT_GROUPS
from tenderlens.schemas import require_columns

LABEL_COLUMNS = ("province", "category", "method")
FREQUENCY_COLUMNS = ("province_quarter", "prov_cat_q")
PASSTHROUGH = ("month", "quarter", "year", "duration_days", "supplier_prior_awards",
               "is_new_supplier", "is_year_end_quarter", "is_peak_month")
FEATURES = ("province", "category", "method", "duration_code", "month", "quarter", "year",
            "duration_days", "supplier_prior_awards", "is_new_supplier", "is_year_end_quarter",
            "is_peak_month", "province_quarter_freq", "prov_cat_q_freq")
REQUIRED = LABEL_COLUMNS + FREQUENCY_COLUMNS + PASSTHROUGH + ("duration_band", "log_value")
MISSING_LABEL = "nan"
TEST_SHARE = 0.20
SEED = 42
_BUCKETS = 10_000


class FeatureEncoders:
    """Label encoders (alphabetical codes, unseen → last code) and frequency tables."""

    def __init__(self, indexer: StringIndexerModel, frequencies: dict[str, DataFrame]):
        self.indexer = indexer
        self.frequencies = frequencies

    @staticmethod
    def fit(t: DataFrame) -> "FeatureEncoders":
        require_columns(t, REQUIRED, "feature rows")
        labelled = t.select(*[F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LABEL)).alias(f"{c}_text")
                              for c in LABEL_COLUMNS])
        indexer = StringIndexer(inputCols=[f"{c}_text" for c in LABEL_COLUMNS],
                                outputCols=[f"{c}_code" for c in LABEL_COLUMNS],
                                stringOrderType="alphabetAsc", handleInvalid="keep").fit(labelled)
        freqs = {}
        for c in FREQUENCY_COLUMNS:
            known = t.where(F.col(c).isNotNull())
            counts = known.groupBy(c).agg(F.count("*").alias("_n"))
            total = F.sum("_n").over(Window.partitionBy())
            freqs[c] = counts.select(c, (F.col("_n") / total).alias(f"{c}_freq")).persist()
        return FeatureEncoders(indexer, freqs)

    def transform(self, t: DataFrame) -> DataFrame:
        """Feature matrix rows: ids, fourteen numeric inputs and the target if present."""
        df = t
        for c in LABEL_COLUMNS:
            df = df.withColumn(f"{c}_text", F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LABEL)))
        df = self.indexer.transform(df)
        for c in FREQUENCY_COLUMNS:
            # The table has one row per distinct interaction value seen at fit time.
            df = df.join(self.frequencies[c], c, "left")
        cols = [F.col("ocid"), F.col("award_id")] if "award_id" in df.columns else []
        for c in LABEL_COLUMNS:
            cols.append(F.col(f"{c}_code").cast("int").alias(c))
        cols.append(duration_code("duration_band").alias("duration_code"))
        int_cols = {"month", "quarter", "year", "duration_days", "is_new_supplier",
                    "is_year_end_quarter", "is_peak_month"}
        for c in PASSTHROUGH:
            typ = "int" if c in int_cols else "bigint"
            cols.append(F.coalesce(F.col(c).cast(typ), F.lit(0).cast(typ)).alias(c))
        for c in FREQUENCY_COLUMNS:
            cols.append(F.coalesce(F.col(f"{c}_freq"), F.lit(0.0)).alias(f"{c}_freq"))
        if "log_value" in df.columns:
            cols.append(F.col("log_value").alias("target"))
        for extra in ("request_id",):
            if extra in df.columns:
                cols.insert(0, F.col(extra))
        return df.select(*cols)

    def save(self, path: str) -> None:
        self.indexer.write().overwrite().save(os.path.join(path, "labels"))
        for c, table in self.frequencies.items():
            table.write.mode("overwrite").parquet(os.path.join(path, f"freq_{c}"))
        spark = table.sparkSession
        meta = {"features": list(FEATURES), "label_columns": list(LABEL_COLUMNS),
                "frequency_columns": list(FREQUENCY_COLUMNS)}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").text(
            os.path.join(path, "meta"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FeatureEncoders":
        indexer = StringIndexerModel.load(os.path.join(path, "labels"))
        freqs = {c: spark.read.parquet(os.path.join(path, f"freq_{c}")) for c in FREQUENCY_COLUMNS}
        return FeatureEncoders(indexer, freqs)


def feature_matrix(t: DataFrame, encoders: FeatureEncoders | None = None) -> DataFrame:
    """The fourteen model inputs and log-value target, encoders fitted on ``t`` by default."""
    enc = encoders or FeatureEncoders.fit(t)
    return enc.transform(t)


def one_hot(df: DataFrame, column: str, values, drop_first: bool = True) -> DataFrame:
    """0/1 indicator columns ``<column>_<value>`` for the given values.

    ``values`` is the known level list (e.g. a fitted label list); with
    ``drop_first`` the first level in sorted order is the baseline and gets no
    column. A null matches no level.
    """
    levels = sorted(v for v in values if v is not None)
    if drop_first:
        levels = levels[1:]
    return df.select("*", *[F.coalesce((F.col(column) == v).cast("int"), F.lit(0)).alias(f"{column}_{v}")
                            for v in levels])


def _row_hash(df: DataFrame, seed: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed)), F.lit(_BUCKETS))


def train_test_split(x: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Add ``split`` ('train'/'test') from a hash of the row's content and the seed.

    The side depends only on the row and the seed, so identical rows land
    together and the split does not change with partitioning or re-execution.
    """
    cut = int(round(test_share * _BUCKETS))
    return x.withColumn("split", F.when(_row_hash(x, seed) < cut, "test").otherwise("train"))


def fold_column(x: DataFrame, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Add ``fold`` in 0..folds-1 from a hash of the row and the seed."""
    return x.withColumn("fold", F.pmod(F.xxhash64(*[F.col(c) for c in x.columns], F.lit(seed + 1)),
                                       F.lit(folds)).cast("int"))


def sample_rows(t: DataFrame, n: int = 5000, seed: int = SEED) -> DataFrame:
    """Exactly min(n, rows) rows, reproducibly: the n smallest random keys.

    The key is a hash of the row's content, the seed and the row's rank among
    identical copies, so copies are distinct draws, every row has the same
    chance, and the draw does not depend on partitioning. Rows are drawn by
    their hashes alone; only the drawn ones are then grouped in full.
    """
    cols = t.columns
    # Averages and deviations may differ in their last bits from run to run, so they take no part in the key.
    stable = [c for c, kind in t.dtypes if kind not in ("double", "float")] or cols
    rows = t.withColumn("_content", F.xxhash64(*[F.col(c) for c in stable], F.lit(seed)))
    copies = rows.groupBy("_content").agg(F.count("*").alias("_copies"))
    drawn = copies.select("_content", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")) \
        .orderBy(F.xxhash64("_content", "_copy"), "_content", "_copy").limit(int(n)).groupBy("_content").agg(F.count("*").alias("_wanted"))
    found = rows.join(F.broadcast(drawn) if n <= MAX_SENT_GROUPS else drawn, "_content") \
        .groupBy("_content", "_wanted", *cols).agg(F.count("*").alias("_copies"))
    # Rows that share a hash differ at most in the last bits of an average.
    upto = F.sum("_copies").over(Window.partitionBy("_content").orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0))
    taken = found.withColumn("_taken", F.least("_copies", F.col("_wanted") - upto + F.col("_copies"))).where("_taken > 0")
    return taken.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_taken"))).alias("_copy")).drop("_copy")


def _feature_matrix_sql() -> str:
    from tenderlens.operators.master import MASTER_FEATURES_SQL
    labels = ",\n".join(
        f"l_{c} AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code "
        f"FROM (SELECT DISTINCT coalesce({c}, '{MISSING_LABEL}') AS v FROM f))" for c in LABEL_COLUMNS)
    freqs = ",\n".join(
        f"q_{c} AS (SELECT {c} AS k, count(*) * 1.0 / sum(count(*)) OVER () AS fr FROM f "
        f"WHERE {c} IS NOT NULL GROUP BY 1)" for c in FREQUENCY_COLUMNS)
    joins = "\n".join(f"LEFT JOIN l_{c} ON l_{c}.v = coalesce(f.{c}, '{MISSING_LABEL}')" for c in LABEL_COLUMNS)
    joins += "\n" + "\n".join(f"LEFT JOIN q_{c} ON q_{c}.k = f.{c}" for c in FREQUENCY_COLUMNS)
    codes = ", ".join(f"CAST(l_{c}.code AS INTEGER) AS {c}" for c in LABEL_COLUMNS)
    bands = " ".join(f"WHEN '{k}' THEN {v}" for k, v in
                     (("<3mo", 0), ("3-6mo", 1), ("6-12mo", 2), ("1-2yr", 3), ("2-3yr", 4), (">3yr", 5)))
    passthrough = ", ".join(f"coalesce(f.{c}, 0) AS {c}" for c in PASSTHROUGH)
    return (f"WITH f AS ({MASTER_FEATURES_SQL}),\n{labels},\n{freqs}\n"
            f"SELECT f.ocid, f.award_id, {codes}, CAST(CASE f.duration_band {bands} ELSE -1 END AS INTEGER) "
            f"AS duration_code, {passthrough}, coalesce(q_province_quarter.fr, 0.0) AS province_quarter_freq, "
            f"coalesce(q_prov_cat_q.fr, 0.0) AS prov_cat_q_freq, f.log_value AS target\nFROM f\n{joins}")


# DuckDB statement of the feature matrix with encoders fitted on all rows (an independent check).
FEATURE_MATRIX_SQL = _feature_matrix_sql()
