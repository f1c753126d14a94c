"""Exploratory reports: period counts, distributions, histograms, correlations.

Histograms use equal-width bins computed from a one-row min/max aggregate and
a ``groupBy`` of bin indices (partial aggregation); empty bins come from a
range of bin numbers. Quantiles use the distributed exact operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.functions.columns import money_round
from tenderlens.functions.frames import combine_single_rows
from tenderlens.operators.quantiles import exact_quantiles

# Sectors of tender categories by the whole words that name them; the first match wins.
SECTORS = {
    "health": ("medical", "pharmaceutical", "laboratory"),
    "digital": ("ict", "it", "software", "network"),
    "protection": ("security", "guarding"),
    "public works": ("building", "civil", "electrical", "water", "sanitation"),
    "premises": ("cleaning", "facility", "waste"),
    "food and farming": ("agricultural", "catering", "food"),
    "vehicles and plant": ("fleet", "vehicles", "plant"),
    "office": ("office", "stationery", "travel"),
    "skills": ("consulting", "training"),
}
UNSORTED, UNKNOWN = "unsorted", "unknown"
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct",
                       "Nov", "Dec")
DESCRIBE_QUANTILES = ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90"), (0.95, "p95"),
                      (0.99, "p99"))


def tenders_by_period(m: DataFrame) -> DataFrame:
    """Tender rows per calendar month and per quarter (all years merged)."""
    dated = m.where(F.col("date").isNotNull())
    months = dated.groupBy(F.month("date").alias("period")).agg(F.count("*").alias("tender_count"))
    quarters = dated.groupBy(F.quarter("date").alias("period")).agg(F.count("*").alias("tender_count"))
    return (months.select(F.lit("month").alias("grain"), F.col("period").cast("int"), "tender_count")
            .unionByName(quarters.select(F.lit("quarter").alias("grain"),
                                         F.col("period").cast("int"), "tender_count")))


def spend_by_province(m: DataFrame, c: DataFrame) -> DataFrame:
    """Tender rows and summed contract value (joined by release id) per province."""
    tenders = m.where(F.col("tender_province").isNotNull())
    counts = tenders.groupBy(F.col("tender_province").alias("province")).agg(
        F.count("*").alias("tender_count"))
    values = (tenders.select("id", F.col("tender_province").alias("province"))
              .join(c.select(F.col("main_id").alias("id"), "value_amount"), "id")
              .groupBy("province").agg(F.sum("value_amount").cast("decimal(38,2)").alias("contract_value")))
    return (counts.join(values, "province", "left")
            .select("province", "tender_count", "contract_value")
            .orderBy(F.desc("tender_count"), "province"))


def _bin(x: F.Column, lo: float, hi: float, bins: int) -> F.Column:
    if hi is None or lo is None or hi == lo:
        return F.lit(0)
    width = (hi - lo) / bins
    return F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")


def _histogram(spark: SparkSession, df: DataFrame, x: str, bins: int, lo, hi) -> DataFrame:
    counts = df.groupBy(_bin(F.col(x), lo, hi, bins).alias("bin")).agg(F.count("*").alias("n"))
    width = ((hi - lo) / bins) if lo is not None else 0.0
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).cast("double").alias("low"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).cast("double").alias("high"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def award_value_profile(a: DataFrame, bins: int = 50) -> DataFrame:
    """50-bin histogram of ln(1 + award value) plus summary statistics of the value."""
    spark = a.sparkSession
    pos = a.where(F.col("value_amount") > 0).select(
        F.col("value_amount").cast("double").alias("v"), F.log1p(F.col("value_amount").cast("double")).alias("x"))
    # One pass gives the histogram range and the moments (a single row).
    m = pos.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("*").cast("double").alias("count"),
                F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
                F.max("v").alias("max")).first()
    lo, hi = m["lo"], m["hi"]
    hist = _histogram(spark, pos, "x", bins, lo, hi).select(
        F.lit("bin").alias("row_kind"), "bin", F.col("low").alias("bin_low"),
        F.col("high").alias("bin_high"), "n", F.lit(None).cast("string").alias("stat_name"),
        F.lit(None).cast("double").alias("value"))
    moments = spark.createDataFrame([tuple(m[k] for k in ("count", "mean", "std", "min", "max"))],
                                    "count double, mean double, std double, min double, max double")
    qs = exact_quantiles(pos, "v", [p for p, _ in DESCRIBE_QUANTILES], [n for _, n in DESCRIBE_QUANTILES])
    one = combine_single_rows(moments, qs)
    names = ["count", "mean", "std", "min"] + [n for _, n in DESCRIBE_QUANTILES] + ["max"]
    stack = ", ".join(f"'{n}', CAST(`{n}` AS DOUBLE)" for n in names)
    stats = one.selectExpr(f"stack({len(names)}, {stack}) AS (stat_name, value)").select(
        F.lit("stat").alias("row_kind"), F.lit(None).cast("int").alias("bin"),
        F.lit(None).cast("double").alias("bin_low"), F.lit(None).cast("double").alias("bin_high"),
        F.lit(None).cast("long").alias("n"), "stat_name", "value")
    return hist.unionByName(stats)


def category_box_stats(a: DataFrame, m: DataFrame, top: int = 8) -> DataFrame:
    """Box-plot statistics of award values for the categories with most awards."""
    rows = (a.where(F.col("value_amount") > 0)
            .select(F.col("main_ocid").alias("ocid"), F.col("value_amount").cast("double").alias("v"))
            .join(m.select("ocid", F.col("tender_category").alias("category"))
                  .where(F.col("category").isNotNull()), "ocid"))
    leaders = (rows.groupBy("category").agg(F.count("*").alias("n"))
               .orderBy(F.desc("n"), "category").limit(top))
    # ``top`` categories at most: a bounded broadcast.
    chosen = rows.join(F.broadcast(leaders.select("category")), "category")
    qs = exact_quantiles(chosen, "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=["category"],
                         count_name="n")
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    box = (chosen.join(F.broadcast(qs), "category")
           .groupBy("category", "n", "q1", "median", "q3", "iqr")
           .agg(F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
                F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
                F.count_if((F.col("v") < lo) | (F.col("v") > hi)).alias("outliers")))
    return box.select("category", "n", "q1", "median", "q3", "iqr", "lower_whisker",
                      "upper_whisker", "outliers")


def top_categories(m: DataFrame, a: DataFrame, top: int = 10) -> DataFrame:
    """Top categories by tender count and by summed award value."""
    by_count = (m.where(F.col("tender_category").isNotNull())
                .groupBy(F.col("tender_category").alias("category"))
                .agg(F.count("*").cast("decimal(38,2)").alias("measure"))
                .orderBy(F.desc("measure"), "category").limit(top)
                .select(F.lit("by_count").alias("ranking"), "category", "measure"))
    by_value = (a.where(F.col("value_amount").isNotNull())
                .select(F.col("main_ocid").alias("ocid"), "value_amount")
                .join(m.select("ocid", F.col("tender_category").alias("category")), "ocid", "left")
                .where(F.col("category").isNotNull())
                .groupBy("category").agg(F.sum("value_amount").cast("decimal(38,2)").alias("measure"))
                .orderBy(F.desc("measure"), "category").limit(top)
                .select(F.lit("by_award_value").alias("ranking"), "category", "measure"))
    return by_count.unionByName(by_value)


def method_stats(m: DataFrame) -> DataFrame:
    """Tender count, mean and median estimated value per procurement method."""
    rows = m.where(F.col("tender_procurementmethod").isNotNull()).select(
        F.col("tender_procurementmethod").alias("method"), "tender_value_amount")
    stats = rows.groupBy("method").agg(
        F.count("*").alias("tender_count"),
        F.avg("tender_value_amount").cast("double").alias("mean_value"))
    medians = exact_quantiles(rows, "tender_value_amount", [0.5], ["median_value"], by=["method"])
    return stats.join(medians, "method", "left").select("method", "tender_count", "mean_value",
                                                        "median_value")


def top_supplier_frequency(s: DataFrame, top: int = 15) -> DataFrame:
    """Supplier names on most award-supplier links."""
    return (s.where(F.col("name").isNotNull()).groupBy(F.col("name").alias("supplier_name"))
            .agg(F.count("*").alias("award_links"))
            .orderBy(F.desc("award_links"), "supplier_name").limit(top))


def duration_profile(c: DataFrame, bins: int = 40, grid_bins: int = 20) -> DataFrame:
    """Histogram of positive durations and a duration × log-value binned grid."""
    spark = c.sparkSession
    pos = c.where(F.col("period_durationindays") > 0).select(
        F.col("period_durationindays").cast("double").alias("d"),
        F.col("value_amount").cast("double").alias("v"))
    # One pass gives both ranges: durations, and log values of positive amounts.
    y = F.when(F.col("v") > 0, F.log1p("v"))
    r = pos.agg(F.min("d").alias("lo"), F.max("d").alias("hi"), F.min(y).alias("ylo"),
                F.max(y).alias("yhi")).first()
    lo, hi, ylo, yhi = r["lo"], r["hi"], r["ylo"], r["yhi"]
    hist = _histogram(spark, pos, "d", bins, lo, hi).select(
        F.lit("duration").alias("row_kind"), F.col("bin").alias("x_bin"), F.col("low").alias("x_low"),
        F.lit(None).cast("int").alias("y_bin"), "n")
    valued = pos.where(F.col("v") > 0).withColumn("y", F.log1p("v"))
    width = ((hi - lo) / grid_bins) if lo is not None else 0.0
    grid = (valued.groupBy(_bin(F.col("d"), lo, hi, grid_bins).alias("x_bin"),
                           _bin(F.col("y"), ylo, yhi, grid_bins).alias("y_bin"))
            .agg(F.count("*").alias("n"))
            .select(F.lit("grid").alias("row_kind"), "x_bin",
                    (F.lit(lo) + F.col("x_bin") * F.lit(width)).cast("double").alias("x_low"),
                    "y_bin", "n"))
    return hist.unionByName(grid)


def simplify_category(c) -> F.Column:
    """Sector of a free-text category, by whole words."""
    words = F.split(F.lower(F.col(c) if isinstance(c, str) else c), r"[^\p{L}\p{N}]+")
    sector = F.coalesce(*[F.when(F.arrays_overlap(words, F.array(*map(F.lit, names))), F.lit(name))
                          for name, names in SECTORS.items()], F.lit(UNSORTED))
    return F.when(words.isNull(), F.lit(UNKNOWN)).otherwise(sector)


def feature_correlation(a: DataFrame, m: DataFrame, top: int = 15) -> DataFrame:
    """Pearson correlation of one-hot tender attributes and quarter with log award value.

    For a 0/1 indicator with share p and mean y1 of y where it is 1,
    corr = (y1 − ȳ)·sqrt(p / (1 − p)) / σ_y, so every indicator's correlation
    follows from one grouped aggregate instead of one column per value. As in
    one-hot encoding with the first level dropped, the alphabetically first
    value of each attribute is left out.
    """
    rows = (a.where(F.col("value_amount") > 0)
            .select(F.col("main_ocid").alias("ocid"), F.log1p(F.col("value_amount").cast("double")).alias("y"))
            .join(m.select("ocid", "tender_province", "tender_category", "tender_procurementmethod",
                           F.quarter("date").alias("quarter")), "ocid"))
    glob = rows.agg(F.count("*").alias("_N"), F.avg("y").alias("_mu"), F.stddev_pop("y").alias("_sd"),
                    F.corr(F.col("quarter").cast("double"), "y").alias("_cq")).first()
    if not glob["_N"] or not glob["_sd"]:
        return rows.sparkSession.createDataFrame([], "feature string, correlation double")
    attrs = rows.select("y", F.explode(F.array(
        F.struct(F.lit("tender_province").alias("attr"), F.col("tender_province").alias("val")),
        F.struct(F.lit("tender_category_simple").alias("attr"), simplify_category("tender_category").alias("val")),
        F.struct(F.lit("tender_procurementmethod").alias("attr"),
                 F.col("tender_procurementmethod").alias("val")))).alias("a"))
    groups = (attrs.where(F.col("a.val").isNotNull())
              .groupBy(F.col("a.attr").alias("attr"), F.col("a.val").alias("val"))
              .agg(F.count("*").alias("n1"), F.avg("y").alias("y1")))
    first = groups.groupBy("attr").agg(F.min("val").alias("_first"))
    p = F.col("n1") / F.lit(glob["_N"])
    corr = (F.col("y1") - F.lit(glob["_mu"])) * F.sqrt(p / (1 - p)) / F.lit(glob["_sd"])
    ind = (groups.join(first, "attr").where(F.col("val") != F.col("_first"))
           .where(F.col("n1") < glob["_N"])
           .select(F.concat_ws("_", "attr", "val").alias("feature"), corr.alias("correlation")))
    quarter = rows.sparkSession.createDataFrame([("quarter", glob["_cq"])], "feature string, correlation double")
    return (ind.unionByName(quarter).where(F.col("correlation").isNotNull())
            .orderBy(F.desc(F.abs("correlation")), "feature").limit(top))


def dashboard_overview(t: DataFrame) -> DataFrame:
    """Dashboard series: spend in billions per province and distinct tenders per month."""
    spend = (t.where(F.col("province").isNotNull()).groupBy("province")
             .agg(F.sum("contract_value").alias("_s"))
             .select(F.lit("province_spend").alias("series"), F.col("province").alias("label"),
                     F.lit(None).cast("int").alias("sort_key"), money_round("_s", 9, 3).alias("value")))
    names = F.create_map(*[x for i, n in enumerate(MONTH_ABBREVIATIONS, 1) for x in (F.lit(i), F.lit(n))])
    monthly = (t.where(F.col("tender_date").isNotNull())
               .groupBy(F.month("tender_date").alias("m"))
               .agg(F.countDistinct("ocid").alias("_n"))
               .select(F.lit("monthly_tenders").alias("series"), names[F.col("m")].alias("label"),
                       F.col("m").cast("int").alias("sort_key"), F.col("_n").cast("double").alias("value")))
    return spend.unionByName(monthly)


def data_summary(t: DataFrame) -> DataFrame:
    """One-row overview of the conformed rows."""
    totals = t.agg(F.count("*").alias("total_rows"), F.countDistinct("ocid").alias("distinct_tenders"),
                   F.countDistinct("supplier_name").alias("distinct_suppliers"),
                   F.min("tender_date").alias("first_tender_date"),
                   F.max("tender_date").alias("last_tender_date"))
    # One small province × category aggregate serves both count maps.
    cells = t.groupBy("province", "category").agg(F.count("*").alias("n")).persist()
    prov = (cells.where(F.col("province").isNotNull()).groupBy("province").agg(F.sum("n").alias("count"))
            .agg(F.map_from_entries(F.collect_list(F.struct("province", "count"))).alias("province_counts")))
    cat = (cells.where(F.col("category").isNotNull()).groupBy("category").agg(F.sum("n").alias("count"))
           .agg(F.map_from_entries(F.collect_list(F.struct("category", "count"))).alias("category_counts")))
    return combine_single_rows(totals, prov, cat)


def approx_distinct_counts(t: DataFrame, bids: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tenders, suppliers and bidders per province (HyperLogLog++)."""
    base = t.where(F.col("province").isNotNull())
    left = base.groupBy("province").agg(
        F.approx_count_distinct("ocid", rsd).alias("tenders"),
        F.approx_count_distinct("supplier_name", rsd).alias("suppliers"))
    tender_province = base.select("ocid", "province").distinct()
    bidders = (bids.select(F.col("main_ocid").alias("ocid"), "name").join(tender_province, "ocid")
               .groupBy("province").agg(F.approx_count_distinct("name", rsd).alias("bidders")))
    return left.join(bidders, "province", "left").select(
        "province", "tenders", "suppliers", F.coalesce("bidders", F.lit(0)).alias("bidders"))


def _features_sql() -> str:
    from tenderlens.operators.master import MASTER_FEATURES_SQL
    return MASTER_FEATURES_SQL


# DuckDB statement of the dashboard series over the raw tables (an independent check).
DASHBOARD_OVERVIEW_SQL = f"""
WITH f AS ({_features_sql()})
SELECT 'province_spend' AS series, province AS label, CAST(NULL AS INTEGER) AS sort_key,
       CAST(round(CAST(sum(contract_value) / 1000000000 AS DECIMAL(38,12)), 3) AS DOUBLE) AS value
FROM f WHERE province IS NOT NULL GROUP BY province
UNION ALL
SELECT 'monthly_tenders', strftime(min(tender_date), '%b'), CAST(month AS INTEGER),
       CAST(count(DISTINCT ocid) AS DOUBLE)
FROM f WHERE tender_date IS NOT NULL GROUP BY month"""


# DuckDB statements of the exploratory reports over the raw tables (independent checks).
def _staging(*names: str) -> str:
    from tenderlens.operators import clean
    sql = {"m": clean.CLEAN_TENDERS_SQL, "c": clean.CLEAN_CONTRACTS_SQL,
           "a": clean.CLEAN_AWARDS_SQL, "s": clean.CLEAN_AWARDS_SUPPLIERS_SQL}
    return "WITH " + ",\n".join(f"{n} AS ({sql[n]})" for n in names)


TENDERS_BY_PERIOD_SQL = f"""{_staging("m")}
SELECT 'month' AS grain, CAST(month(date) AS INTEGER) AS period, count(*) AS tender_count
FROM m WHERE date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'quarter', CAST(quarter(date) AS INTEGER), count(*) FROM m WHERE date IS NOT NULL GROUP BY 2"""

SPEND_BY_PROVINCE_SQL = f"""{_staging("m", "c")},
n AS (SELECT tender_province AS province, count(*) AS tender_count FROM m
      WHERE tender_province IS NOT NULL GROUP BY 1),
v AS (SELECT m.tender_province AS province, CAST(sum(c.value_amount) AS DECIMAL(38,2)) AS contract_value
      FROM m JOIN c ON m.id = c.main_id WHERE m.tender_province IS NOT NULL GROUP BY 1)
SELECT n.province, n.tender_count, v.contract_value FROM n LEFT JOIN v USING (province)"""

METHOD_STATS_SQL = f"""{_staging("m")}
SELECT tender_procurementmethod AS method, count(*) AS tender_count,
       CAST(avg(tender_value_amount) AS DOUBLE) AS mean_value,
       quantile_cont(CAST(tender_value_amount AS DOUBLE), 0.5) AS median_value
FROM m WHERE tender_procurementmethod IS NOT NULL GROUP BY 1"""

TOP_SUPPLIER_FREQUENCY_SQL = f"""{_staging("s")}
SELECT name AS supplier_name, count(*) AS award_links FROM s WHERE name IS NOT NULL
GROUP BY 1 ORDER BY award_links DESC, supplier_name LIMIT 15"""

TOP_CATEGORIES_SQL = f"""{_staging("m", "a")},
bc AS (SELECT 'by_count' AS ranking, tender_category AS category, CAST(count(*) AS DECIMAL(38,2)) AS measure
       FROM m WHERE tender_category IS NOT NULL GROUP BY 2 ORDER BY measure DESC, category LIMIT 10),
bv AS (SELECT 'by_award_value' AS ranking, m.tender_category AS category,
              CAST(sum(a.value_amount) AS DECIMAL(38,2)) AS measure
       FROM a LEFT JOIN m ON a.main_ocid = m.ocid
       WHERE m.tender_category IS NOT NULL AND a.value_amount IS NOT NULL
       GROUP BY 2 ORDER BY measure DESC, category LIMIT 10)
SELECT * FROM bc UNION ALL SELECT * FROM bv"""

CATEGORY_BOX_STATS_SQL = f"""{_staging("m", "a")},
r AS (SELECT m.tender_category AS category, CAST(a.value_amount AS DOUBLE) AS v
      FROM a JOIN m ON a.main_ocid = m.ocid WHERE a.value_amount > 0 AND m.tender_category IS NOT NULL),
top AS (SELECT category, count(*) AS n FROM r GROUP BY 1 ORDER BY n DESC, category LIMIT 8),
q AS (SELECT r.category, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3
      FROM r JOIN top USING (category) GROUP BY 1)
SELECT q.category, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN r USING (category) GROUP BY q.category, q.n, q.q1, q.median, q.q3"""

_DESCRIBE = ", ".join(f"('{name}', quantile_cont(v, {p}))" for p, name in DESCRIBE_QUANTILES)

AWARD_VALUE_PROFILE_SQL = f"""{_staging("a")},
p AS (SELECT CAST(value_amount AS DOUBLE) AS v, ln(1 + CAST(value_amount AS DOUBLE)) AS x
      FROM a WHERE value_amount > 0),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM p),
k AS (SELECT CASE WHEN b.hi = b.lo THEN 0 ELSE least(CAST(floor((p.x - b.lo) / b.w) AS INTEGER), 49) END AS bin
      FROM p, b),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(50))
SELECT 'bin' AS row_kind, bins.bin, b.lo + bins.bin * b.w AS bin_low, b.lo + (bins.bin + 1) * b.w AS bin_high,
       (SELECT count(*) FROM k WHERE k.bin = bins.bin) AS n, CAST(NULL AS VARCHAR) AS stat_name,
       CAST(NULL AS DOUBLE) AS value
FROM bins, b
UNION ALL
SELECT 'stat', NULL, NULL, NULL, NULL, s.name, s.value
FROM (SELECT unnest([('count', CAST(count(*) AS DOUBLE)), ('mean', avg(v)), ('std', stddev_samp(v)),
                     ('min', min(v)), {_DESCRIBE}, ('max', max(v))], recursive := true) FROM p) AS s(name, value)"""

DURATION_PROFILE_SQL = f"""{_staging("c")},
p AS (SELECT CAST(period_durationindays AS DOUBLE) AS d, CAST(value_amount AS DOUBLE) AS v
      FROM c WHERE period_durationindays > 0),
b AS (SELECT min(d) AS lo, max(d) AS hi FROM p),
y AS (SELECT min(ln(1 + v)) AS ylo, max(ln(1 + v)) AS yhi FROM p WHERE v > 0),
h AS (SELECT CASE WHEN b.hi = b.lo THEN 0 ELSE least(CAST(floor((p.d - b.lo) / ((b.hi - b.lo) / 40)) AS INTEGER), 39)
             END AS x_bin FROM p, b),
bins AS (SELECT CAST(range AS INTEGER) AS x_bin FROM range(40)),
g AS (SELECT CASE WHEN b.hi = b.lo THEN 0 ELSE least(CAST(floor((p.d - b.lo) / ((b.hi - b.lo) / 20)) AS INTEGER), 19)
             END AS x_bin,
             CASE WHEN y.yhi = y.ylo THEN 0
                  ELSE least(CAST(floor((ln(1 + p.v) - y.ylo) / ((y.yhi - y.ylo) / 20)) AS INTEGER), 19) END AS y_bin
      FROM p, b, y WHERE p.v > 0)
SELECT 'duration' AS row_kind, bins.x_bin, b.lo + bins.x_bin * ((b.hi - b.lo) / 40) AS x_low,
       CAST(NULL AS INTEGER) AS y_bin, (SELECT count(*) FROM h WHERE h.x_bin = bins.x_bin) AS n
FROM bins, b
UNION ALL
SELECT 'grid', g.x_bin, b.lo + g.x_bin * ((b.hi - b.lo) / 20), g.y_bin, count(*)
FROM g, b GROUP BY g.x_bin, g.y_bin, b.lo, b.hi"""

DATA_SUMMARY_SQL = f"""WITH f AS ({_features_sql()})
SELECT count(*) AS total_rows, count(DISTINCT ocid) AS distinct_tenders,
       count(DISTINCT supplier_name) AS distinct_suppliers, min(tender_date) AS first_tender_date,
       max(tender_date) AS last_tender_date,
       (SELECT map(list(province), list(n)) FROM (SELECT province, count(*) AS n FROM f
                                                  WHERE province IS NOT NULL GROUP BY 1)) AS province_counts,
       (SELECT map(list(category), list(n)) FROM (SELECT category, count(*) AS n FROM f
                                                  WHERE category IS NOT NULL GROUP BY 1)) AS category_counts
FROM f"""
