"""Import of the raw tables from CSV exports.

An export holds one file or folder ``<table>.csv`` for each table: a header
line, commas between fields, double quotes around fields that hold commas,
quotes or line breaks, inner quotes doubled. An empty field is null, a pair of
quotes is an empty text. Timestamps are UTC, as 2024-05-01 08:30:00.000000.

The result has the layout that all jobs read, so any of them can start from an
import. Records that don't fit their table are set aside with the reason.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, IntegerType, StringType, TimestampType

from tenderlens.schemas import RAW_SCHEMAS, SOURCE_TABLES

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
REJECTED = "rejected_records"
# Stands for an empty field while a file is read; no export holds this text.
_MISSING = "\u0001missing\u0001"
_RECORD, _REASON = "_record", "_reason"


def csv_options() -> dict[str, str]:
    """How Spark reads and writes the export format."""
    return {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "timestampFormat": TIMESTAMP_FORMAT}


def _typed(name: str, kind) -> Column:
    """A field's text as its column's type; null where it doesn't fit exactly."""
    text = F.col(f"`{name}`")
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, TimestampType):
        return F.when(text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}$"), F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)))
    if isinstance(kind, DecimalType):
        fits = text.rlike(rf"^-?\d{{1,{kind.precision - kind.scale}}}(\.\d{{1,{kind.scale}}})?$")
    elif isinstance(kind, IntegerType):
        fits = text.rlike(r"^-?\d{1,10}$")
    elif isinstance(kind, BooleanType):
        fits = text.isin("true", "false")
    else:
        raise TypeError(f"no import of {kind} columns")
    return F.when(fits, text.try_cast(kind))


def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One exported table with its column types, the raw record and the reason why it doesn't fit (null: it does).

    White space, case, backslashes and line breaks survive. A file whose header
    names other columns fails. Fields may hold line breaks, so one task reads a
    whole file: large tables should come as several files.
    """
    fields = RAW_SCHEMAS[name].fields
    texts = ", ".join(f"`{f.name}` string" for f in fields)
    rows = (spark.read.schema(f"{texts}, {_RECORD} string").options(**csv_options())
            .option("multiLine", True).option("enforceSchema", False).option("mode", "PERMISSIVE")
            .option("columnPruning", False).option("columnNameOfCorruptRecord", _RECORD)
            .option("nullValue", _MISSING).option("emptyValue", "").csv(path))
    misfits = [F.when(F.col(f"`{f.name}`").isNotNull() & _typed(f.name, f.dataType).isNull(), F.lit(f"{f.name} is no {f.dataType.simpleString()}"))
               for f in fields if not isinstance(f.dataType, StringType)]
    reason = F.coalesce(F.when(F.col(_RECORD).isNotNull(), F.lit("wrong number of fields")), *misfits, F.lit(None).cast("string"))
    record = F.coalesce(_RECORD, F.to_json(F.struct(*[F.col(f"`{f.name}`") for f in fields]), {"ignoreNullFields": "false"}))
    return rows.select(*[_typed(f.name, f.dataType).alias(f.name) for f in fields],
                       F.when(reason.isNotNull(), record).alias(_RECORD), reason.alias(_REASON))


def import_exports(spark: SparkSession, export_dir: str, out_dir: str, tables=SOURCE_TABLES) -> DataFrame:
    """Import ``tables`` from ``export_dir`` into ``<out_dir>/<table>.parquet``; one row of counts for each.

    Each file is parsed once: the counts are taken while the table is written.
    Only where records were rejected is the export read again, to write them
    with their table and reason under ``<out_dir>/rejected_records``.
    """
    counts = []
    for name in tables:
        rows, seen, kept = read_export(spark, os.path.join(export_dir, f"{name}.csv"), name), Observation(), Observation()
        columns = RAW_SCHEMAS[name].fields
        filled = sum((F.col(f.name).isNotNull().cast("long") for f in columns), F.lit(0))
        letters = sum((F.coalesce(F.length(f.name), F.lit(0)) for f in columns if isinstance(f.dataType, StringType)), F.lit(0))
        total = lambda what: F.coalesce(F.sum(what), F.lit(0)).cast("long")
        rows = rows.observe(seen, F.count_if(F.col(_REASON).isNotNull()).alias("rejected"))
        good = rows.where(F.col(_REASON).isNull()).drop(_RECORD, _REASON)
        good = good.observe(kept, F.count(F.lit(1)).alias("rows"), total(filled).alias("filled"), total(letters).alias("letters"))
        good.write.mode("overwrite").parquet(os.path.join(out_dir, f"{name}.parquet"))
        rejected = seen.get["rejected"]
        if rejected:
            (read_export(spark, os.path.join(export_dir, f"{name}.csv"), name).where(F.col(_REASON).isNotNull())
             .select(F.col(_REASON).alias("reason"), F.col(_RECORD).alias("record"))
             .write.mode("overwrite").parquet(os.path.join(out_dir, REJECTED, f"table_name={name}")))
        counts.append((name, kept.get["rows"], rejected, kept.get["filled"], kept.get["letters"]))
    return spark.createDataFrame(counts, "table_name string, rows_imported bigint, rows_rejected bigint, "
                                         "filled_values bigint, text_characters bigint")
