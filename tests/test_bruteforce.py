"""Jobs without a SQL statement against brute-force pandas versions."""

import os

import numpy as np
import pandas as pd
import pytest

from tenderlens.operators.eda import simplify_category
from tenderlens.plans import runs


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.01")


def test_feature_correlation_matches_one_hot_pandas(spark, sample):
    got = {r.feature: r.correlation for r in runs.run_feature_correlation(spark, sample).collect()}
    a = runs.run_clean_awards(spark, sample).toPandas()
    m = runs.run_clean_tenders(spark, sample)
    m = m.withColumn("tender_category_simple", simplify_category("tender_category")).toPandas()
    m["quarter"] = pd.to_datetime(m["date"]).dt.quarter
    j = a[a.value_amount > 0].merge(m, left_on="main_ocid", right_on="ocid")
    y = np.log1p(j.value_amount.astype(float))
    frame = pd.get_dummies(j[["tender_province", "tender_category_simple", "tender_procurementmethod"]],
                           drop_first=True).astype(float)
    frame["quarter"] = j["quarter"].astype(float)
    corr = frame.apply(lambda col: np.corrcoef(col, y)[0, 1] if col.std() > 0 else np.nan)
    corr = corr.dropna()
    expected = corr.reindex(corr.abs().sort_values(ascending=False).index).head(15)
    for name, value in expected.items():
        assert got[name] == pytest.approx(value, abs=1e-9)


def test_anomaly_summary_matches_pandas(spark, sample):
    reg = runs.run_flag_register(spark, sample).toPandas()
    s = runs.run_anomaly_summary(spark, sample).first()
    flagged = reg[reg.anomaly_flag != "Normal"]
    assert s.total_records == len(reg) and s.total_flagged == len(flagged)
    assert s.high_severity_count == int((reg.anomaly_severity >= 3).sum())
    assert s.flag_counts == flagged.anomaly_flag.str[:6].value_counts().to_dict()
    top = flagged.contract_value.astype(float).sort_values(ascending=False).head(20).tolist()
    assert [float(t.contract_value) for t in s.top_flagged] == top
    by_prov = flagged.dropna(subset=["province"]).groupby("province").size().to_dict()
    assert {k: v.flag_count for k, v in s.by_province.items()} == by_prov


def test_data_summary_matches_pandas(spark, sample):
    t = runs.run_master_features(spark, sample).toPandas()
    s = runs.run_data_summary(spark, sample).first()
    assert s.total_rows == len(t) and s.distinct_tenders == t.ocid.nunique()
    assert s.distinct_suppliers == t.supplier_name.nunique()
    assert s.province_counts == t.province.value_counts().to_dict()
