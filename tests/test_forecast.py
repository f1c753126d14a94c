"""Forecasting pieces against brute-force NumPy on made-up rows."""

from collections import Counter

import numpy as np
import pytest

from tenderlens.operators import features as fx


def test_split_depends_on_content_only(spark):
    rows = [(f"o{i % 500}", i % 7) for i in range(5000)]
    a = fx.train_test_split(spark.createDataFrame(rows, "ocid string, k int"))
    b = fx.train_test_split(spark.createDataFrame(rows, "ocid string, k int").repartition(13))
    key = lambda df: sorted((r.ocid, r.k, r.split) for r in df.collect())
    assert key(a) == key(b)
    share = a.where("split = 'test'").count() / 5000
    assert 0.15 < share < 0.25


def test_sample_holds_no_row_too_often(spark):
    rows = [("hot", 1.0)] * 60 + [("hot", 2.0)] * 5 + [(None, None)] * 3 + [(f"k{k}", None) for k in range(32)]
    table = spark.createDataFrame(rows, "name string, mean double")
    for n in (0, 1, 50, 99, 100, 500):
        got = Counter(map(tuple, fx.sample_rows(table, n).collect()))
        assert got.total() == min(n, 100) and got <= Counter(rows)


def test_sample_rows_exact_size(spark):
    rows = [(f"o{i % 30}",) for i in range(100)]
    df = spark.createDataFrame(rows, "ocid string")
    assert fx.sample_rows(df, n=40).count() == 40
    assert fx.sample_rows(df, n=1000).count() == 100
    first = sorted(r.ocid for r in fx.sample_rows(df, n=40).collect())
    again = sorted(r.ocid for r in fx.sample_rows(df.repartition(5), n=40).collect())
    assert first == again
