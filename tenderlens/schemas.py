"""Fixed schemas of the raw source tables and shared parameter sets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (BooleanType, DecimalType, IntegerType, StringType,
                               StructField, StructType, TimestampType)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS = StringType(), TimestampType()

RAW_SCHEMAS: dict[str, StructType] = {
    "tenders": _schema(
        ("ocid", S), ("id", S), ("date", TS), ("buyer_name", S), ("buyer_id", S),
        ("tender_id", S), ("tender_title", S), ("tender_procuringentity_id", S),
        ("tender_province", S), ("tender_mainprocurementcategory", S),
        ("tender_procurementmethod", S), ("tender_category", S),
        ("tender_value_amount", MONEY), ("tender_tenderperiod_startdate", TS),
        ("tender_tenderperiod_enddate", TS), ("tender_briefingsession_date", TS),
        ("tender_briefingsession_issession", BooleanType())),
    "awards": _schema(
        ("id", S), ("main_ocid", S), ("date", TS), ("value_amount", MONEY),
        ("status", S), ("description", S)),
    "awards_suppliers": _schema(("awards_id", S), ("id", S), ("name", S)),
    "contracts": _schema(
        ("id", S), ("main_ocid", S), ("main_id", S), ("awardid", S), ("title", S),
        ("value_amount", MONEY), ("period_durationindays", IntegerType()),
        ("period_startdate", S), ("period_enddate", S), ("period_maxextentdate", S),
        ("datesigned", S)),
    "parties": _schema(
        ("id", S), ("main_ocid", S), ("name", S), ("roles", S), ("contactpoint_name", S),
        ("contactpoint_email", S), ("contactpoint_telephone", S),
        ("contactpoint_faxnumber", S)),
    "tender_tenderers": _schema(("main_ocid", S), ("tender_id", S), ("id", S), ("name", S)),
    "tender_documents": _schema(
        ("id", S), ("main_ocid", S), ("documenttype", S), ("title", S), ("description", S),
        ("url", S), ("format", S), ("datepublished", S), ("datemodified", S)),
    "contract_documents": _schema(
        ("id", S), ("main_ocid", S), ("contract_id", S), ("documenttype", S), ("title", S),
        ("description", S), ("url", S), ("format", S), ("datepublished", S),
        ("datemodified", S)),
    "bid_profiles": _schema(
        ("profile_id", S), ("sector", S), ("available_capital", MONEY),
        ("preferred_province", S), ("current_quarter", IntegerType()), ("top_n", IntegerType())),
    "estimate_requests": _schema(
        ("request_id", S), ("province", S), ("category", S), ("method", S),
        ("year", IntegerType()), ("month", IntegerType()), ("quarter", IntegerType()),
        ("duration_days", IntegerType()), ("supplier_prior_awards", IntegerType())),
}

# The eight source tables of a tender export, in load order.
SOURCE_TABLES = ("tenders", "awards", "awards_suppliers", "contracts", "parties",
                 "tender_tenderers", "tender_documents", "contract_documents")


class MissingColumnsError(ValueError):
    """Raised when an input frame lacks columns an operator needs."""


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Fail with the list of missing columns, naming them."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")


@dataclass(frozen=True)
class FlagThresholds:
    """Governance-rule thresholds in rand, plus the detector parameters."""

    restricted_above: float = 15_000_000
    nonopen_mega: float = 100_000_000
    new_supplier_large: float = 50_000_000
    mega_contract: float = 200_000_000
    zscore_cutoff: float = 3.0
    concentration_share: float = 0.30
    spike_multiplier: float = 2.0
    # Methods treated as restricted by the rule flags.
    restricted_methods: tuple[str, ...] = ("direct", "limited", "selective", "restricted")
