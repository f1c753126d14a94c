"""Short operators on a few made-up rows."""

from tenderlens.operators import clean, features, profile


def test_table_shapes(spark):
    tables = {"a": spark.range(3).selectExpr("id", "id as b"), "empty": spark.range(0)}
    assert {tuple(r) for r in profile.profile_shape(tables).collect()} == {("a", 3, 2), ("empty", 0, 1)}


def test_column_names_and_indicators(spark):
    rows = clean.lowercase_columns(spark.createDataFrame([("x",), ("y",), (None,), ("new",)], "Kind string"))
    got = features.one_hot(rows, "kind", ["y", "x", None, "z"])
    assert got.columns == ["kind", "kind_y", "kind_z"]
    assert [tuple(r) for r in got.collect()] == [("x", 0, 0), ("y", 1, 0), (None, 0, 0), ("new", 0, 0)]
