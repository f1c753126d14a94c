"""Conformed-row features on made-up rows with a dominant supplier, ties and nulls."""

import datetime as dt
import random

import pandas as pd

from tenderlens.operators.master import _previous_supplier_dates


def _expected(pdf: pd.DataFrame) -> pd.Series:
    """Days since the supplier's latest earlier date, for one of tied rows; others, first rows and nulls give 0."""
    out = pd.Series(0, index=pdf.index)
    ok = pdf.supplier_name.notna() & pdf.tender_date.notna()
    sub = pdf[ok]
    for _, grp in sub.groupby("supplier_name"):
        dates = sorted(grp.tender_date.unique())
        for idx, d in grp.sort_values("ocid").drop_duplicates("tender_date").tender_date.items():
            earlier = [x for x in dates if x < d]
            out[idx] = int((d - earlier[-1]).total_seconds() // 86400) if earlier else 0
    return out


def test_supplier_gap_with_hot_supplier(spark):
    rng = random.Random(11)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(1500):
        supplier = "Hot" if i % 3 == 0 else (None if i % 97 == 0 else f"S{rng.randint(0, 40)}")
        when = None if i % 89 == 0 else base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 400) // 30 * 30)
        rows.append((f"o{i}", supplier, when))
    rows += rows[:20]  # exact repeats share a date with their original
    pdf = pd.DataFrame(rows, columns=["ocid", "supplier_name", "tender_date"])
    df = spark.createDataFrame(rows, "ocid string, supplier_name string, tender_date timestamp")
    got = _previous_supplier_dates(df).toPandas()
    expected = pdf.assign(days_since_supplier_last=_expected(pdf))
    key = ["ocid", "supplier_name", "tender_date", "days_since_supplier_last"]
    a = got[key].fillna({"supplier_name": ""}).sort_values(key[:3] + key[3:]).reset_index(drop=True)
    b = expected[key].fillna({"supplier_name": ""}).sort_values(key[:3] + key[3:]).reset_index(drop=True)
    assert a.astype(str).equals(b.astype(str))


def test_one_of_tied_rows_takes_the_gap(spark):
    rows = [("a", "S", dt.datetime(2024, 1, 1)), ("b", "S", dt.datetime(2024, 1, 11)), ("c", "S", dt.datetime(2024, 1, 11))]
    got = _previous_supplier_dates(spark.createDataFrame(rows, "ocid string, supplier_name string, tender_date timestamp"))
    assert sorted(r.days_since_supplier_last for r in got.collect()) == [0, 0, 10]
