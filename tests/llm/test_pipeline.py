"""Corpus preparation on small invented tables with odd rows, and columns named like the operators' own."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, component_id string, copy int"


def sentence(rng, n):
    return " ".join("".join(rng.choices("aeioumnrst", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def item():
    return sentence(random.Random(4), 40)


@pytest.fixture(scope="module")
def docs(spark, item):
    rng = random.Random(8)
    texts = {i: sentence(rng, 120) for i in range(40)}
    texts[41] = texts[3]  # an exact copy
    texts[42] = f"{sentence(rng, 60)}\n{item}"
    texts[43], texts[44] = None, "x"
    rows = [(i, text, "en", "web", len(text or ""), "f", "c", 1) for i, text in texts.items()]
    without_id = [(None, sentence(rng, 90), None, None, None, None, None, None) for _ in range(3)]
    return spark.createDataFrame([*rows, rows[5], *without_id, without_id[0]], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, docs, item, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_near_duplicates_keep_one_of_each_group(spark, docs, folder):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert sorted(i for i in ids if i is not None) == [*range(40), 42, 43, 44]
    assert ids.count(None) == 3


def test_line_stage_keeps_rows_and_columns(spark, docs, folder):
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, folder)
    rows = {r.doc_id: r for r in kept.collect()}
    assert kept.dtypes == docs.dtypes and kept.count() == docs.count()
    assert rows[41].text == "" and rows[41].n_chars == 0 and rows[3].text and rows[3].found == "f"


def test_leak_stage_drops_benchmark_passages_only(spark, docs, folder):
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert docs.count() - kept.count() == 1 and 42 not in {r.doc_id for r in kept.collect()}


def test_all_stages(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    rows = out.collect()
    ids = {r.doc_id for r in rows}
    assert out.columns == ["doc_id", "n_pieces", "piece_ids", "restored"]
    assert len(ids & set(range(40))) >= 39 and 42 not in ids
    assert all(r.n_pieces == len(r.piece_ids) and r.restored for r in rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, docs, folder, stage):
    assert stage(spark, docs.limit(0), folder).count() == 0
