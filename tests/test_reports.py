"""Market and exploratory reports: laws and brute-force checks on the sample tables."""

import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from tenderlens.plans import runs


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.01")


def test_province_ranking_laws(spark, sample):
    rows = runs.run_province_ranking(spark, sample).collect()
    assert sum(r.pct_of_national_spend for r in rows) == pytest.approx(100, abs=0.5)
    assert all(r.rank_gap == r.volume_rank - r.value_rank for r in rows)
    assert min(r.value_rank for r in rows) == 1


def test_supplier_concentration_against_pandas(spark, sample):
    got = runs.run_supplier_concentration(spark, sample).toPandas()
    s = runs.run_clean_awards_suppliers(spark, sample).toPandas()
    a = runs.run_clean_awards(spark, sample).toPandas()
    a = a[a.value_amount > 0]
    j = s.merge(a, left_on="awards_id", right_on="id")
    j["supplier"] = j["name"].fillna("\0")
    sums = j.groupby("supplier")["value_amount"].sum()
    tvm = {k: (v / Decimal(1_000_000)).quantize(Decimal("0.01"), ROUND_HALF_UP) for k, v in sums.items()}
    ordered = sorted(tvm.values(), reverse=True)
    cut = ordered[19]
    expected = {k for k, v in tvm.items() if v >= cut}
    assert {("\0" if x is None else x) for x in got.supplier} == expected
    assert list(got.cumulative_pct) == sorted(got.cumulative_pct)


def test_tenders_by_period_grains_agree(spark, sample):
    df = runs.run_tenders_by_period(spark, sample).toPandas()
    totals = df.groupby("grain").tender_count.sum()
    assert totals["month"] == totals["quarter"]


def test_duration_shares(spark, sample):
    df = runs.run_duration_analysis(spark, sample).toPandas()
    sums = df.groupby(df.sector.fillna("\0")).pct_within_sector.sum()
    assert all(abs(v - 100) < 0.1 for v in sums)


def test_award_histogram_covers_all_rows(spark, sample):
    df = runs.run_award_value_profile(spark, sample).toPandas()
    bins = df[df.row_kind == "bin"]
    stats = dict(zip(df[df.row_kind == "stat"].stat_name, df[df.row_kind == "stat"].value))
    assert len(bins) == 50 and bins.n.sum() == stats["count"]
    a = runs.run_clean_awards(spark, sample).toPandas()
    v = a[a.value_amount > 0].value_amount.astype(float)
    assert stats["p50"] == pytest.approx(v.quantile(0.5)) and stats["p99"] == pytest.approx(v.quantile(0.99))


def test_category_box_stats_against_pandas(spark, sample):
    got = runs.run_category_box_stats(spark, sample).toPandas().set_index("category")
    a = runs.run_clean_awards(spark, sample).toPandas()
    m = runs.run_clean_tenders(spark, sample).toPandas()
    j = a[a.value_amount > 0].merge(m, left_on="main_ocid", right_on="ocid")
    j = j[j.tender_category.notna()]
    j["v"] = j.value_amount.astype(float)
    for cat, row in got.iterrows():
        v = j[j.tender_category == cat].v
        q1, q3 = v.quantile(0.25), v.quantile(0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert row["n"] == len(v) and row["median"] == pytest.approx(v.median())
        assert row.outliers == ((v < lo) | (v > hi)).sum()
        assert row.lower_whisker == pytest.approx(v[v >= lo].min())


def test_data_summary_law(spark, sample):
    r = runs.run_data_summary(spark, sample).first()
    assert sum(r.category_counts.values()) == r.total_rows
