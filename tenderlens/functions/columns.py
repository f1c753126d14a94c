"""Pure Column functions: null tokens, text normalisation, dates, bands, formats.

Each function maps Columns to a Column, so it stays inside whole-stage codegen
and can be used from any DataFrame or SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that exports use for a missing value.
NULL_TOKENS = ("nan", "NaT", "")

# Procurement categories and their display names; anything else is 'Unknown'.
CATEGORY_NAMES = {"works": "Works", "goods": "Goods", "services": "Services"}

# Display label of each calendar quarter.
QUARTER_LABELS = {1: "Q1 (Jan-Mar)", 2: "Q2 (Apr-Jun)", 3: "Q3 (Jul-Sep)", 4: "Q4 (Oct-Dec)"}

# Short duration bands (upper bound in days inclusive) used as model features.
DURATION_BANDS = ((90, "<3mo"), (180, "3-6mo"), (365, "6-12mo"), (730, "1-2yr"),
                  (1095, "2-3yr"))
DURATION_BAND_OVER = ">3yr"
# Ordinal code of each short band.
DURATION_CODES = {"<3mo": 0, "3-6mo": 1, "6-12mo": 2, "1-2yr": 3, "2-3yr": 4, ">3yr": 5}

# Long duration bands as written in the market reports.
REPORT_DURATION_BANDS = ((90, "Under 3 months"), (180, "3-6 months"), (365, "6-12 months"),
                         (730, "1-2 years"), (1095, "2-3 years"))
REPORT_DURATION_OVER = "Over 3 years"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c, trim: bool = False) -> Column:
    """Null out the textual missing-value tokens ('nan', 'NaT', '')."""
    c = col_(c)
    probe = F.trim(c) if trim else c
    return F.when(probe.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_float_suffix(c) -> Column:
    """Identifier text: null becomes '' and one trailing '.0' is removed."""
    return F.regexp_replace(F.coalesce(col_(c), F.lit("")), r"\.0$", "")


def title_case(c) -> Column:
    """Capitalise the first letter of every run of letters, lower-case the rest.

    ``initcap`` only starts words after spaces, so every non-letter, non-space
    character is followed by a marker and a space first; ``initcap`` then sees
    a word start after it, and the marker is removed again.
    """
    padded = F.regexp_replace(col_(c), r"([^\p{L} ])", "$1\u0001 ")
    return F.regexp_replace(F.initcap(padded), "\u0001 ", "")


def normalize_province(c) -> Column:
    return title_case(F.trim(col_(c)))


def normalize_category(c) -> Column:
    key = F.lower(F.trim(col_(c)))
    expr = F.lit("Unknown")
    for raw, name in reversed(list(CATEGORY_NAMES.items())):
        expr = F.when(key == raw, F.lit(name)).otherwise(expr)
    return expr


def normalize_method(c) -> Column:
    return F.coalesce(F.lower(F.trim(col_(c))), F.lit("unknown"))


_SLASH_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def parse_date_text(c) -> Column:
    """Parse raw date text to a UTC timestamp; anything unparseable is null.

    Layouts: 'yyyy-MM-ddTHH:mm:ssZ', 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-dd' and
    'a/b/yyyy' (month/day when a <= 12, else day/month). Impossible dates and
    the year-1 sentinel give null.
    """
    s = col_(c)
    a = F.regexp_extract(s, _SLASH_DATE, 1)
    b = F.regexp_extract(s, _SLASH_DATE, 2)
    y = F.regexp_extract(s, _SLASH_DATE, 3)
    a_int = a.try_cast("int")
    month = F.when(a_int <= 12, a).otherwise(b)
    day = F.when(a_int <= 12, b).otherwise(a)
    slash = F.when(
        s.rlike(_SLASH_DATE),
        F.try_to_timestamp(F.concat_ws("-", y, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")),
                           F.lit("yyyy-MM-dd")))
    ts = F.coalesce(
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd")),
        slash)
    return F.when(F.year(ts) == 1, F.lit(None).cast("timestamp")).otherwise(ts)


def _band(days: Column, bands, over: str) -> Column:
    expr = F.lit(over)
    for upper, label in reversed(bands):
        expr = F.when(days <= upper, F.lit(label)).otherwise(expr)
    return F.when(days > 0, expr).otherwise(F.lit(None).cast("string"))


def duration_band(days) -> Column:
    """Short duration band; zero, negative or null days give null."""
    return _band(col_(days), DURATION_BANDS, DURATION_BAND_OVER)


def report_duration_band(days) -> Column:
    """Long duration band of the market reports (positive days only)."""
    return _band(col_(days), REPORT_DURATION_BANDS, REPORT_DURATION_OVER)


def duration_code(band) -> Column:
    """Ordinal code of a short band; null or unknown bands give -1."""
    mapping = F.create_map(*[x for k, v in DURATION_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(mapping[col_(band)], F.lit(-1)).cast("int")


def quarter_label(q) -> Column:
    mapping = F.create_map(*[x for k, v in QUARTER_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return mapping[col_(q)]


def money_round(c, scale_power: int, digits: int) -> Column:
    """round(value / 10^scale_power, digits) half-up in exact decimal arithmetic."""
    value = col_(c).cast("decimal(38,6)")
    divisor = F.lit(10 ** scale_power).cast("decimal(20,0)")
    return F.round(value / divisor, digits).cast("double")


def round_half_up(c, digits: int) -> Column:
    """Half-up rounding of a numeric value (decimal arithmetic, double result)."""
    return F.round(col_(c).cast("decimal(38,12)"), digits).cast("double")


def format_rand(v, space: bool = False) -> Column:
    """Short money text: R1.77B, R322.10M, R1.8K, R177 (null gives 'N/A')."""
    v = col_(v).cast("double")
    r = "R " if space else "R"
    return (F.when(v.isNull(), F.lit("N/A"))
            .when(v >= 1e9, F.format_string(r + "%.2fB", round_half_up(v / 1e9, 2)))
            .when(v >= 1e6, F.format_string(r + "%.2fM", round_half_up(v / 1e6, 2)))
            .when(v >= 1e3, F.format_string(r + "%.1fK", round_half_up(v / 1e3, 1)))
            .otherwise(F.format_string(r + "%,.0f", round_half_up(v, 0))))


def utc_text(ts) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss' text in UTC (for row-store exports)."""
    return F.date_format(F.to_utc_timestamp(col_(ts), "UTC"), "yyyy-MM-dd HH:mm:ss")
