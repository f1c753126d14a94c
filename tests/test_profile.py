"""Profiles on made-up tables with repeats, nulls and near-duplicates."""

from tenderlens.operators import profile


def test_duplicates_count_whole_rows(spark):
    rows = [("a", None, 1), ("a", None, 1), ("a", None, 2), (None, None, None), (None, None, None), ("b", "x", 1)]
    got = profile.profile_duplicates_of("t", spark.createDataFrame(rows, "x string, y string, z int")).first()
    assert (got.total_rows, got.duplicate_rows, got.duplicate_pct) == (6, 2, 33.33)
    empty = profile.profile_duplicates_of("e", spark.createDataFrame([], "x string")).first()
    assert (empty.total_rows, empty.duplicate_rows, empty.duplicate_pct) == (0, 0, 0.0)


def test_columns_and_identifiers(spark):
    df = spark.createDataFrame([("1", None, ""), ("1", None, "nan")], "main_ocid string, fax string, note string")
    cols = {r.column_name: r for r in profile.profile_columns({"t": df}).collect()}
    assert cols["fax"].null_count == 2 and cols["note"].null_count == 0 and cols["note"].null_pct == 0.0
    empty = {(r.table_name, r.column_name) for r in profile.profile_empty_columns({"t": df}).collect()}
    assert empty == {("t", "fax")}
    ids = {r.column_name: r for r in profile.profile_identifiers({"t": df}).collect()}
    assert set(ids) == {"main_ocid"} and ids["main_ocid"].uniqueness_pct == 50.0


def test_skew_safe_left_join_equals_left_join(spark):
    from tenderlens.functions.frames import skew_safe_left_join

    left = spark.createDataFrame([("k1", 1), ("hot", 2), ("hot", 3), (None, 4), ("none", 5)], "k string, a int")
    right = spark.createDataFrame([("k1", "x")] + [("hot", f"h{i}") for i in range(30)] + [(None, "n")],
                                  "k string, b string")
    got = skew_safe_left_join(left, right, "k")
    want = left.join(right, "k", "left")
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
