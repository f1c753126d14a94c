"""Cleaning of the raw tender tables into staging tables.

One function per source table; each returns a DataFrame with the cleaned
rows and never removes repeated rows (repeats are a profiling finding, not a
cleaning decision). Decisions that need statistics (which columns are too
sparse, which rows to drop under the null policy, fill medians) are taken from
small aggregates, never from collected rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DecimalType, NumericType, StringType,
                               TimestampType)

from tenderlens.functions.columns import NULL_TOKENS, null_tokens, parse_date_text, strip_float_suffix
from tenderlens.operators.quantiles import exact_quantiles

log = logging.getLogger(__name__)

# Null-policy thresholds (shares of rows): drop sparse columns above, drop
# rows below, fill between.
SPARSE_COLUMN_SHARE = 0.60
DROP_ROWS_BELOW = 0.01
FILL_FROM = 0.05

TENDER_ID_COLUMNS = ("buyer_id", "tender_id", "tender_procuringentity_id")
CONTRACT_PERIOD_COLUMNS = ("period_startdate", "period_enddate", "period_maxextentdate")
CONTRACT_DATE_COLUMNS = CONTRACT_PERIOD_COLUMNS + ("datesigned",)


@dataclass
class CleanReport:
    table: str
    rows_in: int = 0
    dropped_columns: list = field(default_factory=list)
    rows_dropped_by_column: dict = field(default_factory=dict)
    filled_columns: dict = field(default_factory=dict)
    untouched_columns: list = field(default_factory=list)

    def log(self) -> None:
        log.info("clean %s: %d rows in; dropped columns %s; rows dropped %s; filled %s; "
                 "left with nulls %s", self.table, self.rows_in, self.dropped_columns,
                 self.rows_dropped_by_column, self.filled_columns, self.untouched_columns)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name (exports differ in header case)."""
    return df.toDF(*[c.lower() for c in df.columns])


def tokens_to_null(df: DataFrame, trim: bool) -> DataFrame:
    """Turn 'nan', 'NaT' and '' into nulls in every text column."""
    return df.select(*[
        null_tokens(f.name, trim=trim).alias(f.name) if isinstance(f.dataType, StringType)
        else F.col(f.name) for f in df.schema.fields])


def _median_fill_value(df: DataFrame, column: str, dtype):
    """Exact median (mean of the middle pair) rounded half-up to the type's precision."""
    if isinstance(dtype, TimestampType):
        unit = F.unix_micros(F.col(column))
    elif isinstance(dtype, DecimalType):
        unit = (F.col(column) * F.lit(10 ** dtype.scale)).cast("long")
    else:
        unit = F.col(column).cast("double")
    probe = df.select(unit.alias("_u"))
    row = exact_quantiles(probe, "_u", [0.5], ["m"]).first()
    if row is None or row["m"] is None:
        return None
    m = row["m"]
    if isinstance(dtype, TimestampType):
        return F.timestamp_micros(F.lit(int(m + 0.5) if m >= 0 else -int(-m + 0.5)))
    if isinstance(dtype, DecimalType):
        cents = int(m + 0.5) if m >= 0 else -int(-m + 0.5)
        return (F.lit(cents).cast("decimal(38,0)") / F.lit(10 ** dtype.scale)).cast(dtype)
    if dtype.typeName() in ("integer", "long", "short", "byte"):
        return F.lit(int(m + 0.5) if m >= 0 else -int(-m + 0.5)).cast(dtype)
    return F.lit(float(m)).cast(dtype)


def drop_sparse_columns(df: DataFrame, max_null_share: float = SPARSE_COLUMN_SHARE) -> DataFrame:
    """Remove columns whose null share exceeds ``max_null_share`` (one aggregation decides)."""
    counts = df.agg(F.count("*").alias("_rows"),
                    *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)]).first()
    rows = counts["_rows"]
    if not rows:
        return df
    keep = [c for i, c in enumerate(df.columns) if (rows - counts[f"_nn{i}"]) / rows <= max_null_share]
    return df.select(*keep)


def apply_null_policy(df: DataFrame, table: str = "table",
                      sparse_share: float = SPARSE_COLUMN_SHARE,
                      drop_below: float = DROP_ROWS_BELOW,
                      fill_from: float = FILL_FROM) -> tuple[DataFrame, CleanReport]:
    """Drop sparse columns, then per column in order drop rows or fill nulls.

    A column more than ``sparse_share`` null is removed. Every other column
    with nulls is visited in table order and its null share is measured again
    on the rows still kept: below ``drop_below`` its null rows are dropped; from
    ``fill_from`` to below ``sparse_share`` nulls become 'Unknown' (text) or the
    exact median (numbers, timestamps); other shares and booleans stay.

    The sequential re-measuring is replayed from the counts of null patterns:
    one aggregation groups rows by which candidate columns are null, so the
    decisions need only that small table (at most 2^k patterns for k columns).
    """
    report = CleanReport(table)
    cols = df.columns
    counts = df.agg(F.count("*").alias("_rows"),
                    *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)]).first()
    rows = counts["_rows"]
    report.rows_in = rows
    if rows == 0:
        return df, report
    null_share = {c: (rows - counts[f"_nn{i}"]) / rows for i, c in enumerate(cols)}
    keep = [c for c in cols if null_share[c] <= sparse_share]
    report.dropped_columns = [c for c in cols if c not in keep]
    candidates = [c for c in keep if null_share[c] > 0]

    patterns = []
    if candidates:
        flags = [F.col(c).isNull().alias(f"_z{i}") for i, c in enumerate(candidates)]
        patterns = [(tuple(r[f"_z{i}"] for i in range(len(candidates))), r["_c"])
                    for r in df.groupBy(*flags).agg(F.count("*").alias("_c")).collect()]

    types = {f.name: f.dataType for f in df.schema.fields}
    drop_cols: list[str] = []
    fills: dict[str, object] = {}
    kept = list(patterns)
    for i, c in enumerate(candidates):
        total = sum(n for _, n in kept)
        nulls = sum(n for p, n in kept if p[i])
        share = nulls / total if total else 0.0
        if share == 0:
            continue
        if share < drop_below:
            drop_cols.append(c)
            report.rows_dropped_by_column[c] = nulls
            kept = [(p, n) for p, n in kept if not p[i]]
        elif fill_from <= share < sparse_share and not isinstance(types[c], BooleanType):
            if isinstance(types[c], StringType):
                fills[c] = F.lit("Unknown")
                report.filled_columns[c] = "Unknown"
            elif isinstance(types[c], (NumericType, TimestampType)):
                scope = df
                for d in drop_cols:
                    scope = scope.where(F.col(d).isNotNull())
                fills[c] = _median_fill_value(scope.select(c), c, types[c])
                report.filled_columns[c] = "median"
            else:
                report.untouched_columns.append(c)
        else:
            report.untouched_columns.append(c)

    out = df
    for d in drop_cols:
        out = out.where(F.col(d).isNotNull())
    out = out.select(*[
        (F.coalesce(F.col(c), fills[c]).alias(c) if fills.get(c) is not None else F.col(c))
        for c in keep])
    report.log()
    return out, report


def clean_tenders_with_report(tenders: DataFrame) -> tuple[DataFrame, CleanReport]:
    """Clean tender releases and return the decisions taken."""
    # Persisted while the policy's aggregations scan it several times.
    df = tokens_to_null(tenders, trim=False).persist()
    out, report = apply_null_policy(df, "tenders")
    df.unpersist()
    out = out.select(*[
        strip_float_suffix(c).alias(c) if c in TENDER_ID_COLUMNS else F.col(c)
        for c in out.columns])
    return out, report


def clean_tenders(tenders: DataFrame) -> DataFrame:
    """Tender releases: sparse columns dropped, null policy applied, ids normalised."""
    return clean_tenders_with_report(tenders)[0]


def clean_awards(awards: DataFrame) -> DataFrame:
    """Awards with a description; null tokens become nulls."""
    return tokens_to_null(awards, trim=True).where(F.col("description").isNotNull())


def clean_awards_suppliers(links: DataFrame) -> DataFrame:
    """Award-supplier links with null tokens turned into nulls; every row kept."""
    return tokens_to_null(links, trim=True)


def clean_contracts(contracts: DataFrame) -> DataFrame:
    """Titled contracts with parsed dates and complete periods."""
    df = contracts.where(F.col("title").isNotNull() & (F.col("title") != "nan"))
    df = df.select(*[parse_date_text(c).alias(c) if c in CONTRACT_DATE_COLUMNS else F.col(c)
                     for c in df.columns])
    return df.dropna(how="any", subset=list(CONTRACT_PERIOD_COLUMNS))


def contract_date_report(contracts: DataFrame) -> DataFrame:
    """Per date column of the raw contracts: missing text and unparseable text counts."""
    aggs = []
    for c in CONTRACT_DATE_COLUMNS:
        missing = F.col(c).isNull() | F.col(c).isin("NaT", "nan", "")
        parsed = parse_date_text(c)
        aggs.append(F.count_if(missing).alias(f"{c}__missing"))
        aggs.append(F.count_if(~missing & parsed.isNull()).alias(f"{c}__invalid"))
    wide = contracts.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__missing`, `{c}__invalid`" for c in CONTRACT_DATE_COLUMNS)
    return wide.selectExpr(
        f"stack({len(CONTRACT_DATE_COLUMNS)}, {stack}) AS (column_name, missing, invalid)")


def clean_parties(parties: DataFrame) -> DataFrame:
    """Parties with a contact name and telephone; fax column removed."""
    df = tokens_to_null(parties, trim=True).drop("contactpoint_faxnumber")
    return df.dropna(how="any", subset=["contactpoint_name", "contactpoint_telephone"])


def clean_tenderers(bids: DataFrame) -> DataFrame:
    """Bids with a bidder name; tender reference without the float suffix."""
    df = tokens_to_null(bids, trim=True).where(F.col("name").isNotNull())
    return df.withColumn("tender_id", strip_float_suffix("tender_id"))


def clean_tender_documents(docs: DataFrame) -> DataFrame:
    """Tender documents with publication and modification dates parsed."""
    return docs.withColumn("datepublished", parse_date_text("datepublished")) \
               .withColumn("datemodified", parse_date_text("datemodified"))


def clean_contract_documents(docs: DataFrame) -> DataFrame:
    """Contract documents with the publication date parsed; no modification date."""
    return docs.withColumn("datepublished", parse_date_text("datepublished")).drop("datemodified")


def datemodified_missing_share(docs: DataFrame) -> DataFrame:
    """Share of contract documents without a modification date (before removal)."""
    missing = F.col("datemodified").isNull() | F.col("datemodified").isin(*NULL_TOKENS)
    return docs.agg(F.try_divide(F.count_if(missing), F.count("*")).alias("missing_share"))


def remaining_nulls(df: DataFrame) -> DataFrame:
    """Rows and null cells left in a cleaned table (one aggregation)."""
    return df.agg(F.count("*").alias("rows"),
                  sum((F.count("*") - F.count(F.col(c)) for c in df.columns), F.lit(0)).alias("null_cells"))


CLEANERS = {
    "tenders": clean_tenders,
    "awards": clean_awards,
    "awards_suppliers": clean_awards_suppliers,
    "contracts": clean_contracts,
    "parties": clean_parties,
    "tender_tenderers": clean_tenderers,
    "tender_documents": clean_tender_documents,
    "contract_documents": clean_contract_documents,
}


def clean_and_report(name: str, raw: DataFrame) -> DataFrame:
    """Clean a raw table and log what the cleaning found: rules applied, dates that can't be read, values left out."""
    if name == "tenders":
        cleaned = clean_tenders_with_report(raw)[0]
        left = remaining_nulls(cleaned).first()
        log.info("tenders: %d rows kept, %d null cells left", left["rows"], left["null_cells"])
        return cleaned
    if name == "contracts":
        for row in contract_date_report(raw).collect():
            log.info("contracts.%s: %d missing, %d unparseable", row.column_name, row.missing, row.invalid)
    if name == "contract_documents":
        log.info("contract_documents: datemodified missing share %.4f before removal", datemodified_missing_share(raw).first()[0] or 0.0)
    return CLEANERS[name](raw)


# DuckDB statements of the simple cleaning jobs (independent checks).
def _tok(c: str) -> str:
    return f"CASE WHEN trim({c}) IN ('nan', 'NaT', '') THEN NULL ELSE {c} END"


CLEAN_AWARDS_SQL = f"""
SELECT id, main_ocid, CAST(timezone('UTC', date) AS TIMESTAMP) AS date, value_amount, {_tok('status')} AS status,
       {_tok('description')} AS description
FROM (SELECT {_tok('id')} AS id, {_tok('main_ocid')} AS main_ocid, date, value_amount, status, description
      FROM awards)
WHERE {_tok('description')} IS NOT NULL"""

CLEAN_AWARDS_SUPPLIERS_SQL = f"""
SELECT {_tok('awards_id')} AS awards_id, {_tok('id')} AS id, {_tok('name')} AS name FROM awards_suppliers"""

CLEAN_TENDERERS_SQL = f"""
SELECT {_tok('main_ocid')} AS main_ocid,
       regexp_replace(coalesce({_tok('tender_id')}, ''), '\\.0$', '') AS tender_id,
       {_tok('id')} AS id, {_tok('name')} AS name
FROM tender_tenderers WHERE {_tok('name')} IS NOT NULL"""

CLEAN_PARTIES_SQL = f"""
SELECT {_tok('id')} AS id, {_tok('main_ocid')} AS main_ocid, {_tok('name')} AS name,
       {_tok('roles')} AS roles, {_tok('contactpoint_name')} AS contactpoint_name,
       {_tok('contactpoint_email')} AS contactpoint_email,
       {_tok('contactpoint_telephone')} AS contactpoint_telephone
FROM parties
WHERE {_tok('contactpoint_name')} IS NOT NULL AND {_tok('contactpoint_telephone')} IS NOT NULL"""


def _date_sql(c: str) -> str:
    a = f"CAST(regexp_extract({c}, '^(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{4}})$', 1) AS INTEGER)"
    b = f"CAST(regexp_extract({c}, '^(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{4}})$', 2) AS INTEGER)"
    y = f"CAST(regexp_extract({c}, '^(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{4}})$', 3) AS INTEGER)"
    slash = (f"CASE WHEN regexp_matches({c}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') THEN "
             f"try_strptime(printf('%04d-%02d-%02d', {y}, CASE WHEN {a} <= 12 THEN {a} ELSE {b} END, "
             f"CASE WHEN {a} <= 12 THEN {b} ELSE {a} END), '%Y-%m-%d') END")
    ts = (f"coalesce(CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z$') "
          f"THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ') END, "
          f"CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') "
          f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END, "
          f"CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_strptime({c}, '%Y-%m-%d') END, "
          f"{slash})")
    return f"CASE WHEN year({ts}) = 1 THEN NULL ELSE CAST({ts} AS TIMESTAMP) END"


CLEAN_CONTRACTS_SQL = f"""
SELECT * FROM (
  SELECT id, main_ocid, main_id, awardid, title, value_amount, period_durationindays,
         {_date_sql('period_startdate')} AS period_startdate, {_date_sql('period_enddate')} AS period_enddate,
         {_date_sql('period_maxextentdate')} AS period_maxextentdate, {_date_sql('datesigned')} AS datesigned
  FROM contracts WHERE title IS NOT NULL AND title <> 'nan')
WHERE period_startdate IS NOT NULL AND period_enddate IS NOT NULL AND period_maxextentdate IS NOT NULL"""

CLEAN_TENDER_DOCUMENTS_SQL = f"""
SELECT id, main_ocid, documenttype, title, description, url, format,
       {_date_sql('datepublished')} AS datepublished, {_date_sql('datemodified')} AS datemodified
FROM tender_documents"""

CLEAN_CONTRACT_DOCUMENTS_SQL = f"""
SELECT id, main_ocid, contract_id, documenttype, title, description, url, format,
       {_date_sql('datepublished')} AS datepublished
FROM contract_documents"""


def _clean_tenders_sql() -> str:
    """DuckDB statement of clean_tenders, with the null policy unrolled per column.

    Column j's decision is taken on the rows kept by the decisions of the
    columns before it, exactly as the sequential policy reads.
    """
    from tenderlens.schemas import RAW_SCHEMAS

    fields = RAW_SCHEMAS["tenders"].fields
    cols = [f.name for f in fields]
    types = {f.name: f.dataType for f in fields}

    def first(c):
        if isinstance(types[c], StringType):
            return f"CASE WHEN {c} IN ('nan', 'NaT', '') THEN NULL ELSE {c} END AS {c}"
        if isinstance(types[c], TimestampType):
            return f"CAST(timezone('UTC', {c}) AS TIMESTAMP) AS {c}"
        return c

    ctes = [f"t0 AS (SELECT {', '.join(first(c) for c in cols)} FROM tenders)",
            "sh AS (SELECT count(*) AS n, " + ", ".join(
                f"CAST(count(*) - count({c}) AS DOUBLE) / nullif(count(*), 0) AS s_{c}" for c in cols) + " FROM t0)"]
    kept = ["TRUE"]
    for c in cols:
        cond = " AND ".join(kept)
        candidate = f"(SELECT s_{c} FROM sh) > 0 AND (SELECT s_{c} FROM sh) <= {SPARSE_COLUMN_SHARE}"
        share = f"CAST(count(*) - count({c}) AS DOUBLE) / nullif(count(*), 0)"
        ctes.append(f"d_{c} AS (SELECT coalesce({candidate} AND {share} < {DROP_ROWS_BELOW}, FALSE) AS d, "
                    f"coalesce({candidate} AND {share} >= {FILL_FROM} AND {share} < {SPARSE_COLUMN_SHARE}, FALSE) AS f, "
                    + _median_sql(c, types[c]) + f" AS m FROM t0 WHERE {cond})")
        kept.append(f"(NOT (SELECT d FROM d_{c}) OR {c} IS NOT NULL)")

    def final(c):
        t = types[c]
        if isinstance(t, BooleanType):
            value = c
        elif isinstance(t, StringType):
            value = f"CASE WHEN (SELECT f FROM d_{c}) THEN coalesce({c}, 'Unknown') ELSE {c} END"
        else:
            value = f"CASE WHEN (SELECT f FROM d_{c}) THEN coalesce({c}, (SELECT m FROM d_{c})) ELSE {c} END"
        if c in TENDER_ID_COLUMNS:
            value = f"regexp_replace(coalesce({value}, ''), '\\.0$', '')"
        return f"{value} AS {c}"

    keep_cols = ", ".join(final(c) for c in cols)
    return (f"WITH {', '.join(ctes)}\nSELECT {keep_cols} FROM t0 WHERE {' AND '.join(kept)}")


def _median_sql(c: str, dtype) -> str:
    if isinstance(dtype, TimestampType):
        return f"make_timestamp(CAST(floor(quantile_cont(epoch_us({c}), 0.5) + 0.5) AS BIGINT))"
    if isinstance(dtype, DecimalType):
        scale = 10 ** dtype.scale
        return (f"CAST(CAST(floor(quantile_cont(CAST({c} * {scale} AS BIGINT), 0.5) + 0.5) AS DECIMAL(38,0)) "
                f"/ {scale} AS DECIMAL({dtype.precision},{dtype.scale}))")
    if isinstance(dtype, NumericType):
        return f"quantile_cont({c}, 0.5)"
    return "NULL"


CLEAN_TENDERS_SQL = _clean_tenders_sql()
