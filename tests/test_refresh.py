import shutil

from tenderlens.operators import eda
from tenderlens.operators.quantiles import exact_quantiles
from tenderlens.plans import context, runs
from tenderlens.streaming.incremental import state_dir_for


def test_changed_files_are_read_again(spark, data_root, out_dir):
    source = f"{out_dir}/export"
    shutil.copytree(f"{data_root}/sf0.001", source, copy_function=shutil.copyfile)
    before = context.input_state(spark, source)
    assert context.input_state(spark, source) == before
    shutil.copyfile(f"{data_root}/sf0.01/awards.parquet", f"{source}/awards.parquet")
    assert context.input_state(spark, source) != before


def test_stream_state_is_kept_apart_for_paths_with_the_same_ending():
    end = "x" * 90
    assert state_dir_for("/s", "job", f"/a/{end}") != state_dir_for("/s", "job", f"/b/{end}")
    assert state_dir_for("/s", "job", "s3://bucket/a") == state_dir_for("/s", "job", "s3://bucket/a/")


def test_quantiles_have_the_same_bits_for_every_limit(spark):
    rows = spark.range(5000).selectExpr("id % 3 as g", "sin(id) * 1e6 / 7 as v")
    results = [sorted(map(tuple, exact_quantiles(rows, "v", [0.1, 0.5, 0.93], ["a", "b", "c"], ["g"], exact_limit=n).collect()))
               for n in (10, 300, 100_000)]
    assert results[0] == results[1] == results[2]


def test_categories_match_whole_words(spark):
    rows = spark.createDataFrame([("Security and guarding services",), ("Facility management",), ("IT support",), ("Other",), (None,)], "c string")
    got = [r[0] for r in rows.select(eda.simplify_category("c")).collect()]
    assert got == ["protection", "premises", "digital", "unsorted", "unknown"]


def test_single_jobs_write_their_outputs(spark, data_root, out_dir):
    source = f"{data_root}/sf0.001"
    spark.conf.set("tenderlens.output.dir", out_dir)
    try:
        rows = runs.run_build_master(spark, source).count()
        assert spark.read.parquet(f"{out_dir}/conformed_rows").count() == rows
        flagged = runs.run_flag_register(spark, source).where("anomaly_flag != 'Normal'").count()
        assert spark.read.parquet(f"{out_dir}/flagged_rows").count() == flagged
        summary = runs.run_anomaly_summary(spark, source).first()
        assert spark.read.json(f"{out_dir}/anomaly_summary").first().total_flagged == summary.total_flagged == flagged
        runs.run_policy_brief(spark, source)
        assert spark.read.json(f"{out_dir}/policy_brief").count() == 1
        cells = runs.run_opportunity_matrix(spark, source).count()
        assert spark.read.parquet(f"{out_dir}/opportunity_matrix").count() == cells
    finally:
        spark.conf.unset("tenderlens.output.dir")
