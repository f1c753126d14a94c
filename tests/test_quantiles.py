"""The distributed exact quantiles against NumPy on made-up groups."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tenderlens.operators import quantiles
from tenderlens.operators.quantiles import exact_quantiles, exact_quantile_values

PROBS = [0.0, 0.2, 0.5, 0.8, 0.995, 1.0]
NAMES = ["p0", "p20", "p50", "p80", "p995", "p100"]


def _frame():
    rng = np.random.default_rng(7)
    rows = []
    for g, n in [("one", 1), ("two", 2), ("ties", 40), ("wide", 3000), (None, 9)]:
        for _ in range(n):
            v = 5.0 if g == "ties" else float(np.round(rng.lognormal(12, 3), 2))
            rows.append((g, v if rng.random() > 0.05 else None))
    return pd.DataFrame(rows, columns=["g", "v"])


@pytest.mark.parametrize("limit,buckets", [(1_000_000, 4096), (25, 8), (2, 3)])
def test_grouped_quantiles_match_numpy(spark, limit, buckets):
    pdf = _frame()
    got = exact_quantiles(spark.createDataFrame(pdf), "v", PROBS, NAMES, by=["g"],
                          exact_limit=limit, buckets=buckets, count_name="n").toPandas()
    assert len(got) == 5
    for _, row in got.iterrows():
        vals = pdf[(pdf.g.isna() if row.g is None else pdf.g == row.g)].v.dropna().to_numpy()
        assert row.n == len(vals)
        for p, name in zip(PROBS, NAMES):
            assert row[name] == pytest.approx(np.quantile(vals, p), rel=1e-12)


def test_global_quantile(spark):
    pdf = _frame()
    got = exact_quantile_values(spark.createDataFrame(pdf), "v", [0.5, 0.995])
    vals = pdf.v.dropna().to_numpy()
    assert got == pytest.approx([np.quantile(vals, 0.5), np.quantile(vals, 0.995)], rel=1e-12)


def test_all_null_group_is_absent(spark):
    df = spark.createDataFrame([("a", None), ("b", 1.0)], "g string, v double")
    got = exact_quantiles(df, "v", [0.5], ["m"], by=["g"]).collect()
    assert [(r.g, r.m) for r in got] == [("b", 1.0)]

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                          st.one_of(st.none(), st.integers(-1000, 1000).map(lambda v: v / 4))),
                min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, limit=st.sampled_from([1, 3, 1000]))
def test_property_matches_numpy(spark, rows, limit):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, "v", [0.1, 0.5, 0.9], ["a", "b", "c"], by=["g"],
                                           exact_limit=limit, buckets=4).collect()}
    for g in {g for g, _ in rows}:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        if len(vals) == 0:
            assert g not in got
            continue
        for p, name in ((0.1, "a"), (0.5, "b"), (0.9, "c")):
            assert got[g][name] == pytest.approx(np.quantile(vals, p), rel=1e-9, abs=1e-9)


def test_quantiles_of_a_whole_table_read_it_once_per_pass(spark):
    """As with a large table, no side is small enough to be sent to every task unasked."""
    rows = spark.range(1000).selectExpr("double(id) AS v")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = exact_quantiles(rows, "v", [0.5], ["median"], exact_limit=50, buckets=8)
        assert "CartesianProduct" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.first().median == 499.5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_passes_over_a_whole_table_keep_their_few_ranks_in_few_tasks(spark, monkeypatch):
    parts, materialize = [], quantiles.materialize
    monkeypatch.setattr(quantiles, "materialize", lambda df: parts.append(df.rdd.getNumPartitions()) or materialize(df))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert exact_quantile_values(spark.range(1000).selectExpr("double(id) AS v"), "v", [0.5], exact_limit=50, buckets=8) == [499.5]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert parts and max(parts) < 10
