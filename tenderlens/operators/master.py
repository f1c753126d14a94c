"""Conformed award rows and their features.

``build_master`` joins each positive award to its suppliers, its tender and
the tender's contracts; ``master_features`` adds date, duration, interaction,
supplier-history, buyer and capped-value features; ``extended_features`` adds
cyclic encodings and activity counts.

Group statistics are computed with ``groupBy`` (partial aggregation, so a hot
supplier or buyer is combined map-side) and joined back; AQE turns the join
into a broadcast when the aggregate is small and splits skewed partitions
otherwise. No window runs over all rows of one supplier.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.columns import (duration_band, normalize_category,
                                          normalize_method, normalize_province, null_tokens)
from tenderlens.functions.frames import skew_safe_left_join
from tenderlens.operators.quantiles import exact_quantile_values

MASTER_COLUMNS = ("ocid", "award_id", "award_value", "supplier_name", "buyer_name",
                  "tender_date", "province", "category", "method", "contract_value",
                  "duration_days")

# The columns of the raw tables that conformed rows are made of.
SOURCE_COLUMNS = {
    "awards": ("id", "main_ocid", "value_amount"),
    "awards_suppliers": ("awards_id", "name"),
    "tenders": ("ocid", "buyer_name", "date", "tender_province", "tender_mainprocurementcategory", "tender_procurementmethod"),
    "contracts": ("main_ocid", "value_amount", "period_durationindays"),
}

# Keep awards with a real contract period or a large value.
LARGE_AWARD_VALUE = 500_000
# Contract values are capped at this quantile before the log target is taken.
VALUE_CAP_QUANTILE = 0.995
DAY_MICROS = 86_400_000_000


def build_master(awards: DataFrame, awards_suppliers: DataFrame, tenders: DataFrame,
                 contracts: DataFrame, min_value_or_contract: float = LARGE_AWARD_VALUE) -> DataFrame:
    """One row per positive award × supplier × contract of a tender with a province.

    Repeated raw rows multiply, as in the source; nothing is de-duplicated.
    """
    award = (awards.where(F.col("value_amount") > 0)
             .select(F.col("id").alias("award_id"), F.col("main_ocid").alias("ocid"),
                     F.col("value_amount").alias("award_value")))
    supplier = awards_suppliers.select(F.col("awards_id").alias("award_id"),
                                       null_tokens("name").alias("supplier_name"))
    tender = (tenders.where(F.col("tender_province").isNotNull()).select(
        "ocid",
        null_tokens("buyer_name").alias("buyer_name"),
        F.col("date").alias("tender_date"),
        null_tokens("tender_province").alias("_province"),
        null_tokens("tender_mainprocurementcategory").alias("_category"),
        null_tokens("tender_procurementmethod").alias("_method"))
        .where(F.col("_province").isNotNull()))
    contract = (contracts.where(F.col("value_amount") > 0)
                .select(F.col("main_ocid").alias("ocid"),
                        F.col("value_amount").alias("_contract_value"),
                        F.col("period_durationindays").alias("_days")))

    # Left joins as inner ∪ unmatched, so a skewed award or tender key can be
    # split on either side (one tender may carry a large share of contracts).
    rows = skew_safe_left_join(award, supplier, "award_id").join(tender, "ocid", "inner")
    rows = skew_safe_left_join(rows, contract, "ocid")
    out = rows.select(
        "ocid", "award_id", "award_value", "supplier_name", "buyer_name", "tender_date",
        normalize_province("_province").alias("province"),
        normalize_category("_category").alias("category"),
        normalize_method("_method").alias("method"),
        F.coalesce("_contract_value", "award_value").cast("decimal(18,2)").alias("contract_value"),
        F.coalesce(F.col("_days"), F.lit(0)).cast("int").alias("duration_days"))
    return out.where((F.col("duration_days") > 0) | (F.col("contract_value") > min_value_or_contract))


# Which of several rows with the same supplier and tender date counts as the first.
TIE_ORDER = ("ocid", "award_id", "award_value", "buyer_name", "province", "category", "method", "contract_value", "duration_days")


def _previous_supplier_dates(t: DataFrame) -> DataFrame:
    """Days since the supplier's previous row by tender date, per row.

    The gap is the whole days since the supplier's latest earlier date; 0 for
    its first date and for rows without supplier or date. Of rows that share a
    supplier and an exact date, the first by content takes the gap and the
    others follow it after 0 days.

    The work runs on distinct (supplier, date) pairs, split by day: the
    previous date inside a day comes from a window over that day's dates, and
    for the first date of a day from the latest date of the supplier's
    previous active day (a window over one row per active day). A supplier
    with a third of all rows is therefore spread over its active days.
    """
    day = F.floor(F.unix_micros("tender_date") / DAY_MICROS)
    dated = F.col("supplier_name").isNotNull() & F.col("tender_date").isNotNull()
    pairs = t.where(dated).select("supplier_name", "tender_date").distinct().withColumn("_day", day)
    in_day = Window.partitionBy("supplier_name", "_day").orderBy("tender_date")
    pairs = pairs.withColumn("_prev", F.lag("tender_date").over(in_day))
    day_max = pairs.groupBy("supplier_name", "_day").agg(F.max("tender_date").alias("_day_max"))
    by_day = Window.partitionBy("supplier_name").orderBy("_day")
    day_prev = day_max.select("supplier_name", "_day",
                              F.lag("_day_max").over(by_day).alias("_prev_day_max"))
    pairs = pairs.join(day_prev, ["supplier_name", "_day"], "left")
    prev = F.coalesce("_prev", "_prev_day_max")
    gap = F.floor((F.unix_micros("tender_date") - F.unix_micros(prev)) / DAY_MICROS)
    pairs = pairs.select("supplier_name", "tender_date", F.coalesce(gap, F.lit(0)).cast("int").alias("_gap"))
    tied = Window.partitionBy("supplier_name", "tender_date").orderBy(*[c for c in TIE_ORDER if c in t.columns])
    gaps = t.where(dated).join(pairs, ["supplier_name", "tender_date"]).withColumn(
        "days_since_supplier_last", F.when(F.row_number().over(tied) == 1, F.col("_gap")).otherwise(0)).drop("_gap")
    return gaps.unionByName(t.where(~dated).withColumn("days_since_supplier_last", F.lit(0)))


def supplier_awards(t: DataFrame) -> DataFrame:
    """The number of conformed rows of every named supplier."""
    return (t.where(F.col("supplier_name").isNotNull()).groupBy("supplier_name")
            .agg(F.count("*").alias("supplier_prior_awards")))


def master_features(t: DataFrame, cap_value: float | None = None) -> DataFrame:
    """Add date, duration, interaction, history, buyer and capped-value features.

    ``cap_value`` is the contract-value cap; by default the exact 99.5th
    percentile of contract_value over ``t`` (linearly interpolated).
    """
    q = F.quarter("tender_date")
    m = F.month("tender_date")
    f = t.select(
        "*",
        F.year("tender_date").alias("year"), m.alias("month"), q.alias("quarter"),
        F.coalesce((m == 8).cast("int"), F.lit(0)).alias("is_peak_month"),
        F.coalesce((q == 4).cast("int"), F.lit(0)).alias("is_year_end_quarter"),
        (F.col("duration_days") > 0).cast("int").alias("has_contract"),
        (F.col("duration_days") / F.lit(365.25)).alias("duration_years"),
        duration_band("duration_days").alias("duration_band"),
        F.concat(F.col("province"), F.lit("_Q"), q.cast("string")).alias("province_quarter"),
        F.concat(F.col("province"), F.lit("_"), F.col("category"), F.lit("_Q"),
                 q.cast("string")).alias("prov_cat_q"))

    buyers = (t.where(F.col("buyer_name").isNotNull()).groupBy("buyer_name")
              .agg(F.avg("contract_value").cast("double").alias("buyer_mean"),
                   F.stddev_samp(F.col("contract_value").cast("double")).alias("buyer_std"),
                   F.countDistinct("ocid").alias("buyer_count")))
    f = f.join(supplier_awards(t), "supplier_name", "left").join(buyers, "buyer_name", "left")
    f = f.withColumn("is_new_supplier",
                     F.coalesce((F.col("supplier_prior_awards") == 1).cast("int"), F.lit(0)))
    f = _previous_supplier_dates(f)

    if cap_value is None:
        cap_value = exact_quantile_values(t, "contract_value", [VALUE_CAP_QUANTILE])[0]
    cap = F.lit(float(cap_value) if cap_value is not None else math.inf)
    capped = F.least(F.col("contract_value").cast("double"), cap)
    f = f.withColumn("contract_value_capped", capped) \
         .withColumn("log_value", F.log1p("contract_value_capped"))
    return f.select(
        "ocid", "award_id", "supplier_name", "buyer_name", "province", "category", "method",
        "tender_date", "contract_value", "duration_days", "year", "month", "quarter",
        "is_peak_month", "is_year_end_quarter", "has_contract", "duration_years",
        "duration_band", "province_quarter", "prov_cat_q", "supplier_prior_awards",
        "is_new_supplier", "buyer_mean", "buyer_std", "buyer_count",
        "days_since_supplier_last", "contract_value_capped", "log_value",
        "award_value")


MASTER_FEATURE_COLUMNS = (
    "ocid", "award_id", "supplier_name", "buyer_name", "province", "category", "method",
    "tender_date", "contract_value", "duration_days", "year", "month", "quarter",
    "is_peak_month", "is_year_end_quarter", "has_contract", "duration_years",
    "duration_band", "province_quarter", "prov_cat_q", "supplier_prior_awards",
    "is_new_supplier", "buyer_mean", "buyer_std", "buyer_count",
    "days_since_supplier_last", "contract_value_capped", "log_value")


def extended_features(f: DataFrame) -> DataFrame:
    """Cyclic month/quarter encodings and buyer/supplier activity per category."""
    two_pi = 2 * math.pi
    buyer_cat = (f.where(F.col("buyer_name").isNotNull()).groupBy("buyer_name", "category")
                 .agg(F.countDistinct("ocid").alias("buyer_category_tenders")))
    supplier_cat = (f.where(F.col("supplier_name").isNotNull()).groupBy("supplier_name", "category")
                    .agg(F.count("*").alias("supplier_category_awards")))
    out = (f.withColumn("month_sin", F.sin(F.lit(two_pi) * F.col("month") / 12))
           .withColumn("month_cos", F.cos(F.lit(two_pi) * F.col("month") / 12))
           .withColumn("quarter_sin", F.sin(F.lit(two_pi) * F.col("quarter") / 4))
           .withColumn("quarter_cos", F.cos(F.lit(two_pi) * F.col("quarter") / 4))
           .join(buyer_cat, ["buyer_name", "category"], "left")
           .join(supplier_cat, ["supplier_name", "category"], "left"))
    return out


# DuckDB statement of the conformed rows over the raw tables (an independent
# check of build_master). Title case: every run of letters gets an upper-case
# first letter and lower-case rest.
_TOKEN_NULL = "CASE WHEN {c} IN ('nan', 'NaT', '') THEN NULL ELSE {c} END"
_TITLE = ("array_to_string(list_transform(regexp_extract_all({c}, '\\p{{L}}+|[^\\p{{L}}]+'), "
          "lambda x: upper(x[1]) || lower(x[2:])), '')")

CONFORMED_ROWS_SQL = f"""
WITH a AS (
  SELECT id AS award_id, main_ocid AS ocid, value_amount AS award_value
  FROM awards WHERE value_amount > 0),
s AS (
  SELECT awards_id, {_TOKEN_NULL.format(c='name')} AS supplier_name FROM awards_suppliers),
m AS (
  SELECT ocid, {_TOKEN_NULL.format(c='buyer_name')} AS buyer_name,
         CAST(timezone('UTC', date) AS TIMESTAMP) AS tender_date,
         {_TOKEN_NULL.format(c='tender_province')} AS p,
         {_TOKEN_NULL.format(c='tender_mainprocurementcategory')} AS cat,
         {_TOKEN_NULL.format(c='tender_procurementmethod')} AS meth
  FROM tenders),
c AS (
  SELECT main_ocid AS ocid, value_amount AS cv, period_durationindays AS days
  FROM contracts WHERE value_amount > 0),
j AS (
  SELECT a.ocid, a.award_id, a.award_value, s.supplier_name, m.buyer_name, m.tender_date,
         {_TITLE.format(c='trim(m.p)')} AS province,
         CASE lower(trim(m.cat)) WHEN 'works' THEN 'Works' WHEN 'goods' THEN 'Goods'
              WHEN 'services' THEN 'Services' ELSE 'Unknown' END AS category,
         coalesce(lower(trim(m.meth)), 'unknown') AS method,
         CAST(coalesce(c.cv, a.award_value) AS DECIMAL(18,2)) AS contract_value,
         CAST(coalesce(c.days, 0) AS INTEGER) AS duration_days
  FROM a LEFT JOIN s ON s.awards_id = a.award_id
  JOIN m ON m.ocid = a.ocid AND m.p IS NOT NULL
  LEFT JOIN c ON c.ocid = a.ocid)
SELECT * FROM j WHERE duration_days > 0 OR contract_value > 500000
"""

# DuckDB statement of the feature rows (an independent check of master_features).
MASTER_FEATURES_SQL = f"""
WITH t AS ({CONFORMED_ROWS_SQL}),
sup AS (SELECT supplier_name, count(*) AS n FROM t WHERE supplier_name IS NOT NULL GROUP BY 1),
buy AS (SELECT buyer_name, avg(CAST(contract_value AS DOUBLE)) AS bm,
               stddev_samp(CAST(contract_value AS DOUBLE)) AS bs, count(DISTINCT ocid) AS bc
        FROM t WHERE buyer_name IS NOT NULL GROUP BY 1),
cap AS (SELECT quantile_cont(CAST(contract_value AS DOUBLE), 0.995) AS cap FROM t),
dd AS (SELECT DISTINCT supplier_name, tender_date FROM t
       WHERE supplier_name IS NOT NULL AND tender_date IS NOT NULL),
dp AS (SELECT supplier_name, tender_date,
              lag(tender_date) OVER (PARTITION BY supplier_name ORDER BY tender_date) AS prev FROM dd),
f AS (
  SELECT t.*, CAST(year(t.tender_date) AS INTEGER) AS year, CAST(month(t.tender_date) AS INTEGER) AS month,
         CAST(quarter(t.tender_date) AS INTEGER) AS quarter,
         row_number() OVER (PARTITION BY supplier_name, tender_date
                            ORDER BY {", ".join(f"{c} NULLS FIRST" for c in TIE_ORDER)}) AS tie
  FROM t)
SELECT f.ocid, f.award_id, f.supplier_name, f.buyer_name, f.province, f.category, f.method,
       f.tender_date, f.contract_value, f.duration_days, f.year, f.month, f.quarter,
       CAST(coalesce(f.month = 8, false) AS INTEGER) AS is_peak_month,
       CAST(coalesce(f.quarter = 4, false) AS INTEGER) AS is_year_end_quarter,
       CAST(f.duration_days > 0 AS INTEGER) AS has_contract,
       f.duration_days / 365.25 AS duration_years,
       CASE WHEN f.duration_days <= 0 THEN NULL WHEN f.duration_days <= 90 THEN '<3mo'
            WHEN f.duration_days <= 180 THEN '3-6mo' WHEN f.duration_days <= 365 THEN '6-12mo'
            WHEN f.duration_days <= 730 THEN '1-2yr' WHEN f.duration_days <= 1095 THEN '2-3yr'
            ELSE '>3yr' END AS duration_band,
       f.province || '_Q' || CAST(f.quarter AS VARCHAR) AS province_quarter,
       f.province || '_' || f.category || '_Q' || CAST(f.quarter AS VARCHAR) AS prov_cat_q,
       sup.n AS supplier_prior_awards, CAST(coalesce(sup.n = 1, false) AS INTEGER) AS is_new_supplier,
       buy.bm AS buyer_mean, buy.bs AS buyer_std, buy.bc AS buyer_count,
       CAST(CASE WHEN f.tie > 1 OR dp.prev IS NULL THEN 0
                 ELSE (epoch_us(f.tender_date) - epoch_us(dp.prev)) // 86400000000 END AS INTEGER)
         AS days_since_supplier_last,
       least(CAST(f.contract_value AS DOUBLE), (SELECT cap FROM cap)) AS contract_value_capped,
       ln(1 + least(CAST(f.contract_value AS DOUBLE), (SELECT cap FROM cap))) AS log_value
FROM f
LEFT JOIN sup ON sup.supplier_name = f.supplier_name
LEFT JOIN buy ON buy.buyer_name = f.buyer_name
LEFT JOIN dp ON dp.supplier_name = f.supplier_name AND dp.tender_date = f.tender_date
"""


def write_conformed_rows(t: DataFrame, path: str) -> None:
    """Write conformed rows as a table partitioned by tender year (replacing it)."""
    (t.withColumn("tender_year", F.year("tender_date"))
     .write.mode("overwrite").partitionBy("tender_year").parquet(path))


# DuckDB statement of the extended features (an independent check).
EXTENDED_FEATURES_SQL = f"""
WITH f AS ({MASTER_FEATURES_SQL}),
bc AS (SELECT buyer_name, category, count(DISTINCT ocid) AS n FROM f
       WHERE buyer_name IS NOT NULL GROUP BY 1, 2),
sc AS (SELECT supplier_name, category, count(*) AS n FROM f WHERE supplier_name IS NOT NULL GROUP BY 1, 2)
SELECT f.ocid, f.award_id, f.supplier_name, f.buyer_name, f.category, f.month, f.quarter,
       sin(2 * pi() * f.month / 12) AS month_sin, cos(2 * pi() * f.month / 12) AS month_cos,
       sin(2 * pi() * f.quarter / 4) AS quarter_sin, cos(2 * pi() * f.quarter / 4) AS quarter_cos,
       bc.n AS buyer_category_tenders, sc.n AS supplier_category_awards
FROM f
LEFT JOIN bc ON bc.buyer_name = f.buyer_name AND bc.category = f.category
LEFT JOIN sc ON sc.supplier_name = f.supplier_name AND sc.category = f.category"""


def read_conformed_rows(spark, path: str) -> DataFrame:
    """Read conformed rows written by ``write_conformed_rows``; fail clearly when absent."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        raise FileNotFoundError(f"no conformed rows at {path}")
    return spark.read.parquet(path).drop("tender_year")
