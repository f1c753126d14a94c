"""Incremental jobs equal the batch result and survive a restart."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from tenderlens.operators.master import SOURCE_COLUMNS
from tenderlens.plans import context as ctx
from tenderlens.schemas import RAW_SCHEMAS
from tenderlens.streaming import incremental as inc


def _as_dict(df, key, *vals):
    return {tuple(r[k] for k in key): tuple(r[v] for v in vals) for r in df.collect()}


def test_rule_flag_counts_equal_batch_and_rerun(spark, data_root, out_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    first = inc.streaming_rule_flags(spark, data_dir, out_dir)
    batch = inc.rule_flag_counts(ctx.feature_rows(spark, data_dir))
    assert _as_dict(first, ["rule_flag"], "rows", "total_value") == \
        _as_dict(batch, ["rule_flag"], "rows", "total_value")
    again = inc.streaming_rule_flags(spark, data_dir, out_dir)
    assert _as_dict(again, ["rule_flag"], "rows") == _as_dict(first, ["rule_flag"], "rows")
    register = spark.read.parquet(os.path.join(out_dir, "flag_register"))
    flagged = batch.where(F.col("rule_flag") != "Normal").agg(F.sum("rows")).first()[0] or 0
    assert register.count() == flagged


def test_quarterly_spend_equals_batch(spark, data_root, out_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    got = inc.streaming_quarterly_spend(spark, data_dir, out_dir)
    batch = inc.quarterly_spend(ctx.feature_rows(spark, data_dir))
    assert _as_dict(got, ["province", "quarter"], "rows", "q_total") == \
        _as_dict(batch, ["province", "quarter"], "rows", "q_total")


def test_two_updates_with_late_rows_equal_batch(spark, data_root, out_dir):
    """Each table arrives in two parts; rows of the second part refer to tenders of the first."""
    data_dir = os.path.join(data_root, "sf0.001")
    source = os.path.join(out_dir, "source")
    state = os.path.join(out_dir, "state")
    tables = {n: ctx.raw(spark, data_dir, n) for n in inc.CONFORMED_SOURCES}

    def write_part(part: int) -> None:
        for name, df in tables.items():
            half = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == part)
            half.write.mode("append").parquet(os.path.join(source, f"{name}.parquet"))

    write_part(0)
    inc.streaming_quarterly_spend(spark, source, state)
    write_part(1)
    got = inc.streaming_quarterly_spend(spark, source, state)
    batch = inc.quarterly_spend(ctx.feature_rows(spark, data_dir))
    assert _as_dict(got, ["province", "quarter"], "rows", "q_total") == \
        _as_dict(batch, ["province", "quarter"], "rows", "q_total")
    flags_now = inc.streaming_rule_flags(spark, source, state)
    assert _as_dict(flags_now, ["rule_flag"], "rows") == \
        _as_dict(inc.rule_flag_counts(ctx.feature_rows(spark, data_dir)), ["rule_flag"], "rows")


def test_stop_between_ingest_and_update_loses_nothing(spark, data_root, out_dir):
    """Rows consumed by the streams but not yet folded in are picked up by the next run."""
    data_dir = os.path.join(data_root, "sf0.001")
    inc.SourceStore(spark, data_dir, out_dir).advance()
    got = inc.streaming_quarterly_spend(spark, data_dir, out_dir)
    batch = inc.quarterly_spend(ctx.feature_rows(spark, data_dir))
    assert _as_dict(got, ["province", "quarter"], "rows", "q_total") == \
        _as_dict(batch, ["province", "quarter"], "rows", "q_total")


def test_bucket_count_is_fixed_per_state(spark, data_root, out_dir):
    import pytest

    data_dir = os.path.join(data_root, "sf0.001")
    inc.SourceStore(spark, data_dir, out_dir, buckets=16)
    with pytest.raises(ValueError, match="16 buckets"):
        inc.SourceStore(spark, data_dir, out_dir, buckets=32)


def test_batches_follow_the_amount_of_data_not_the_number_of_files(spark, data_root, out_dir):
    """Several small files are taken in one batch, which holds one file per bucket."""
    source = os.path.join(out_dir, "source")
    for name in inc.CONFORMED_SOURCES:
        ctx.raw(spark, os.path.join(data_root, "sf0.001"), name).repartition(5).write.parquet(os.path.join(source, f"{name}.parquet"))
    store = inc.SourceStore(spark, source, os.path.join(out_dir, "state"), buckets=4)
    store.advance()
    for name in inc.CONFORMED_SOURCES:
        files = store.table(name).select("batch", F.input_file_name().alias("file")).distinct().collect()
        assert {r.batch for r in files} == {0}
        if name in inc.TENDER_KEYS:
            assert len(files) == 4


def test_store_keeps_the_columns_of_conformed_rows_only(spark, data_root, out_dir):
    store = inc.SourceStore(spark, os.path.join(data_root, "sf0.001"), out_dir, buckets=4)
    store.advance()
    for name, columns in SOURCE_COLUMNS.items():
        assert {*store.table(name).columns} - {"batch", "bucket"} == {*columns}


def test_bucket_that_loses_all_its_rows_is_emptied(spark, out_dir):
    """Made-up rows: an award counts by its large value until a contract of a small value without a period arrives."""
    source, state = os.path.join(out_dir, "source"), os.path.join(out_dir, "state")

    def arrive(name, rows):
        fields = RAW_SCHEMAS[name].fieldNames()
        spark.createDataFrame([[row.get(f) for f in fields] for row in rows], RAW_SCHEMAS[name]) \
            .write.mode("append").parquet(os.path.join(source, f"{name}.parquet"))

    arrive("awards", [{"id": "a", "main_ocid": "t", "value_amount": Decimal(600_000)}])
    arrive("awards_suppliers", [{"awards_id": "a", "name": "Acme"}])
    arrive("tenders", [{"ocid": "t", "tender_province": "Limpopo"}])
    arrive("contracts", [])
    assert _as_dict(inc.streaming_rule_flags(spark, source, state), ["rule_flag"], "rows") == {("Normal",): (1,)}
    arrive("contracts", [{"id": "c", "main_ocid": "t", "value_amount": Decimal(100), "period_durationindays": 0}])
    assert inc.streaming_rule_flags(spark, source, state).count() == 0
