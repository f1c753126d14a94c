"""Profiling of raw tables: column nulls, repeated rows, empty and identifier columns.

Every profile of a table is one aggregation over it (all columns at once);
per-table results are stacked into one long frame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.functions.frames import combine_single_rows

# Substrings that mark a column name as an identifier.
ID_MARKERS = ("id", "code", "number", "reference", "ref", "key")


def is_identifier(name: str) -> bool:
    lower = name.lower()
    return any(marker in lower for marker in ID_MARKERS)


def _pct(part, whole) -> F.Column:
    return F.when(whole > 0, F.round(part.cast("decimal(38,6)") * 100 / whole, 2)).otherwise(
        F.lit(0)).cast("double")


def _union(frames) -> DataFrame:
    return reduce(lambda x, y: x.unionByName(y), frames)


def profile_columns_of(name: str, df: DataFrame) -> DataFrame:
    cols = df.columns
    counts = df.agg(F.count("*").alias("_rows"),
                    *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stack = ", ".join(f"'{c.lower()}', '{types[c]}', `_c{i}`" for i, c in enumerate(cols))
    long = counts.selectExpr("_rows", f"stack({len(cols)}, {stack}) AS (column_name, data_type, non_null)")
    return long.select(F.lit(name).alias("table_name"), "column_name", "data_type",
                       F.col("non_null").cast("long").alias("non_null"),
                       (F.col("_rows") - F.col("non_null")).cast("long").alias("null_count"),
                       _pct(F.col("_rows") - F.col("non_null"), F.col("_rows")).alias("null_pct"))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(profile_columns_of(n, df) for n, df in tables.items())


def _row_profile(df: DataFrame) -> DataFrame:
    """One row: total rows, distinct whole rows and null cells, from one pass.

    Rows are grouped by a 64-bit hash of all columns (carrying each row's
    null-cell count); a row whose hash occurs once is certainly unique, so
    full rows are compared only where a hash repeats. Counts stay exact.
    """
    cols = df.columns
    nulls = sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0).cast("long"))
    hashed = df.select(*cols, F.xxhash64(*[F.col(c) for c in cols]).alias("_h"), nulls.alias("_z"))
    per_hash = hashed.groupBy("_h").agg(F.count("*").alias("_k"), F.sum("_z").alias("_z"))
    singles = per_hash.agg(F.count_if(F.col("_k") == 1).alias("_single"),
                           F.coalesce(F.sum("_k"), F.lit(0)).alias("total_rows"),
                           F.coalesce(F.sum("_z"), F.lit(0)).alias("missing_cells"))
    repeated = hashed.join(per_hash.where(F.col("_k") > 1).select("_h"), "_h", "left_semi")
    distinct_repeated = repeated.groupBy("_h", *cols).agg(F.count("*").alias("_n")) \
        .agg(F.count("*").alias("_distinct_repeated"))
    one = combine_single_rows(singles, distinct_repeated)
    return one.select("total_rows", "missing_cells",
                      (F.col("_single") + F.coalesce(F.col("_distinct_repeated"), F.lit(0))).alias("_distinct"))


def profile_duplicates_of(name: str, df: DataFrame) -> DataFrame:
    """Rows beyond the first copy of each distinct whole row (nulls equal to nulls)."""
    one = _row_profile(df)
    dup = F.col("total_rows") - F.col("_distinct")
    return one.select(F.lit(name).alias("table_name"), F.col("total_rows").cast("long"),
                      dup.cast("long").alias("duplicate_rows"),
                      _pct(dup, F.col("total_rows")).alias("duplicate_pct"))


def profile_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(profile_duplicates_of(n, df) for n, df in tables.items())


def profile_empty_columns(tables: dict[str, DataFrame]) -> DataFrame:
    cols = profile_columns(tables)
    return cols.where(F.col("non_null") == 0).select("table_name", "column_name")


def profile_identifiers_of(name: str, df: DataFrame) -> DataFrame | None:
    ids = [c for c in df.columns if is_identifier(c)]
    if not ids:
        return None
    agg = df.agg(F.count("*").alias("_rows"),
                 *[F.countDistinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(ids)])
    stack = ", ".join(f"'{c.lower()}', `_d{i}`" for i, c in enumerate(ids))
    long = agg.selectExpr("_rows", f"stack({len(ids)}, {stack}) AS (column_name, distinct_values)")
    return long.select(F.lit(name).alias("table_name"), "column_name",
                       F.col("distinct_values").cast("long"), F.col("_rows").cast("long").alias("total_rows"),
                       _pct(F.col("distinct_values"), F.col("_rows")).alias("uniqueness_pct"))


def profile_identifiers(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(f for f in (profile_identifiers_of(n, df) for n, df in tables.items()) if f is not None)


def profile_dtypes(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Columns per data type of each table (from the schemas; no data scan)."""
    rows = []
    for name, df in tables.items():
        counts: dict[str, int] = {}
        for f in df.schema.fields:
            counts[f.dataType.simpleString()] = counts.get(f.dataType.simpleString(), 0) + 1
        rows.extend((name, t, n) for t, n in counts.items())
    return spark.createDataFrame(rows, "table_name string, data_type string, column_count int")


def profile_summary_of(name: str, df: DataFrame) -> DataFrame:
    cols = df.columns
    one = _row_profile(df)
    cells = F.col("total_rows") * F.lit(len(cols))
    dup = F.col("total_rows") - F.col("_distinct")
    return one.select(F.lit(name).alias("table_name"), F.col("total_rows").cast("long").alias("total_rows"),
                      F.lit(len(cols)).alias("total_columns"), dup.cast("long").alias("duplicate_rows"),
                      F.col("missing_cells").cast("long").alias("missing_cells"),
                      _pct(F.col("missing_cells"), cells).alias("missing_pct"),
                      F.lit(sum(1 for c in cols if is_identifier(c))).alias("id_columns"))


def profile_summary(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(profile_summary_of(n, df) for n, df in tables.items())


def profile_shape(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(df.agg(F.count("*").alias("rows")).select(
        F.lit(n).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))
        for n, df in tables.items())


# DuckDB statements of the profiles over the raw tables (independent checks),
# generated from the raw schemas.
def _profile_sql():
    from tenderlens.schemas import RAW_SCHEMAS, SOURCE_TABLES

    def pct(part: str, whole: str) -> str:
        return (f"CASE WHEN {whole} > 0 THEN CAST(round(CAST(({part}) * 100.0 / {whole} AS DECIMAL(38,12)), 2) "
                f"AS DOUBLE) ELSE 0.0 END")

    columns, identifiers, summary, duplicates = [], [], [], []
    for t in SOURCE_TABLES:
        fields = RAW_SCHEMAS[t].fields
        for f in fields:
            c = f.name
            columns.append(f"SELECT '{t}' AS table_name, '{c.lower()}' AS column_name, "
                           f"'{f.dataType.simpleString()}' AS data_type, count({c}) AS non_null, "
                           f"count(*) - count({c}) AS null_count, {pct(f'count(*) - count({c})', 'count(*)')} "
                           f"AS null_pct FROM {t}")
            if is_identifier(c):
                identifiers.append(f"SELECT '{t}' AS table_name, '{c.lower()}' AS column_name, "
                                   f"count(DISTINCT {c}) AS distinct_values, count(*) AS total_rows, "
                                   f"{pct(f'count(DISTINCT {c})', 'count(*)')} AS uniqueness_pct FROM {t}")
        dup = f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))"
        duplicates.append(f"SELECT '{t}' AS table_name, count(*) AS total_rows, {dup} AS duplicate_rows, "
                          f"{pct(dup, 'count(*)')} AS duplicate_pct FROM {t}")
        missing = " + ".join(f"(count(*) - count({f.name}))" for f in fields)
        ids = sum(1 for f in fields if is_identifier(f.name))
        summary.append(f"SELECT '{t}' AS table_name, count(*) AS total_rows, {len(fields)} AS total_columns, "
                       f"{dup} AS duplicate_rows, {missing} AS missing_cells, "
                       f"{pct(missing, f'(count(*) * {len(fields)})')} AS missing_pct, {ids} AS id_columns FROM {t}")
    union = "\nUNION ALL\n".join
    cols = union(columns)
    return (cols, union(identifiers), union(duplicates), union(summary),
            f"SELECT table_name, column_name FROM ({cols}) WHERE non_null = 0")


(PROFILE_COLUMNS_SQL, PROFILE_IDENTIFIERS_SQL, PROFILE_DUPLICATES_SQL, PROFILE_SUMMARY_SQL,
 PROFILE_EMPTY_COLUMNS_SQL) = _profile_sql()
