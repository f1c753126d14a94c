"""Approximate jobs stay within their stated error of the exact answer."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderlens.plans import runs


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_counts_within_tolerance(spark, sample):
    approx = {r.province: r for r in runs.run_approx_distinct_counts(spark, sample).collect()}
    t = runs.run_master_features(spark, sample)
    exact = {r.province: r for r in t.where(F.col("province").isNotNull()).groupBy("province").agg(
        F.countDistinct("ocid").alias("tenders"), F.countDistinct("supplier_name").alias("suppliers")).collect()}
    assert set(approx) == set(exact)
    for p, e in exact.items():
        for col in ("tenders", "suppliers"):
            got, want = approx[p][col], e[col]
            assert abs(got - want) <= (2 if want < 40 else 0.05 * want), (p, col, got, want)


def _rank_ok(values, q, got):
    n = len(values)
    tol = math.ceil(0.01 * n)
    exact_rank = q * (n - 1)
    ranks = [i for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - exact_rank) for r in ranks) <= tol + 1


def test_cell_quantiles_within_rank_error(spark, sample):
    approx = runs.run_approx_cell_quantiles(spark, sample).collect()
    rows = runs.run_master_features(spark, sample).where(
        "contract_value > 0 AND province IS NOT NULL AND quarter IS NOT NULL").select(
        "province", "category", "quarter", F.col("contract_value").cast("double").alias("v")).toPandas()
    groups = {k: np.sort(g.v.to_numpy()) for k, g in rows.groupby(["province", "category", "quarter"])}
    for r in approx:
        values = groups[(r.province, r.category, r.quarter)]
        assert r.n == len(values)
        for q, got in ((0.2, r.p20), (0.5, r.p50), (0.8, r.p80)):
            assert _rank_ok(list(values), q, got), (r, q)


def test_approx_matrix_matches_exact_counts(spark, sample):
    exact = {(r.province, r.category, r.quarter): r for r in runs.run_opportunity_matrix(spark, sample).collect()}
    approx = {(r.province, r.category, r.quarter): r
              for r in runs.run_approx_opportunity_matrix(spark, sample).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        a = approx[k]
        assert (a.contract_count, a.total_value, a.reliability_tier) == (e.contract_count, e.total_value,
                                                                          e.reliability_tier)
