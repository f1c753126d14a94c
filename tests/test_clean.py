"""Cleaning on a made-up 200-row table with chosen null shares."""

import datetime as dt
from decimal import Decimal


from tenderlens.operators import clean

DDL = ("ocid string, half string, tiny string, small string, mid decimal(18,2), "
       "when_ timestamp, flag boolean, sparse string")


def _table(spark):
    rows = []
    for i in range(200):
        rows.append((
            f"o{i}",
            None if i < 122 else "x",                    # 61% null: column dropped
            None if i == 0 else "t",                     # 0.5% null: rows dropped
            None if 1 <= i <= 6 else "s",                # 3% null: untouched
            None if i % 10 == 1 else Decimal(i) + Decimal("0.01"),   # 10% null: median fill
            None if i % 10 == 2 else dt.datetime(2020, 1, 1) + dt.timedelta(days=i),
            None if i % 5 == 0 else True,                # boolean: untouched
            "nan" if i % 2 else "v",                     # token nulls: 50%, filled with 'Unknown'
        ))
    return spark.createDataFrame(rows, DDL)


def test_null_policy(spark):
    df = clean.tokens_to_null(_table(spark), trim=False)
    out, report = clean.apply_null_policy(df, "t")
    assert report.dropped_columns == ["half"]
    assert report.rows_dropped_by_column == {"tiny": 1}
    assert set(report.filled_columns) == {"mid", "when_", "sparse"}
    rows = out.collect()
    assert len(rows) == 199 and "half" not in out.columns
    kept = [Decimal(i) + Decimal("0.01") for i in range(1, 200) if i % 10 != 1]
    kept.sort()
    n = len(kept)
    median = (kept[(n - 1) // 2] + kept[n // 2]) / 2
    assert {r.mid for r in rows if r.ocid == "o11"} == {median.quantize(Decimal("0.01"))}
    assert sum(1 for r in rows if r.small is None) == 6
    assert sum(1 for r in rows if r.flag is None) == 39
    assert all(r.sparse in ("v", "Unknown") for r in rows)


def test_tenderers_and_awards(spark):
    # Made-up bid rows for the test.
    bids = spark.createDataFrame(
        [("m1", "100512.0", "b1", "Acme"), ("m1", None, "b2", " nan "), ("m2", "7", "b3", "ACME ")],
        "main_ocid string, tender_id string, id string, name string")
    got = sorted((r.tender_id, r.name) for r in clean.clean_tenderers(bids).collect())
    assert got == [("100512", "Acme"), ("7", "ACME ")]
    awards = spark.createDataFrame(
        [("a1", "m1", None, Decimal("1.00"), "active", ""), ("a1", "m1", None, Decimal("1.00"), "active", "d"),
         ("a1", "m1", None, Decimal("1.00"), "active", "d")],
        "id string, main_ocid string, date timestamp, value_amount decimal(18,2), status string, "
        "description string")
    assert clean.clean_awards(awards).count() == 2


def test_contract_dates(spark):
    contracts = spark.createDataFrame(
        [("c1", "m", "m", "a", "T", None, 5, "2021-01-02", "02/03/2021", "2021-01-01T00:00:00Z", "NaT"),
         ("c2", "m", "m", "a", "nan", None, 5, "2021-01-02", "2021-01-03", "2021-01-04", None),
         ("c3", "m", "m", "a", "T", None, 5, "0001-01-01T00:00:00Z", "2021-01-03", "2021-01-04", None)],
        "id string, main_ocid string, main_id string, awardid string, title string, "
        "value_amount decimal(18,2), period_durationindays int, period_startdate string, "
        "period_enddate string, period_maxextentdate string, datesigned string")
    out = clean.clean_contracts(contracts).collect()
    assert [r.id for r in out] == ["c1"]
    assert out[0].period_enddate == dt.datetime(2021, 2, 3) and out[0].datesigned is None


def test_drop_sparse_columns(spark):
    df = clean.tokens_to_null(_table(spark), trim=False)
    assert clean.drop_sparse_columns(df).columns == [c for c in df.columns if c != "half"]
