"""Column functions on hand-made values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from tenderlens.functions import columns as C


def _one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_title_case_matches_python_title(spark):
    for text in [" KWAZULU-NATAL ", "kwazulu-natal", "north west", "o'neil", "3rd ward", "ÉCOLE-été", "a  b"]:
        assert _one(spark, C.normalize_province("s"), text) == text.strip().title()


def test_null_tokens(spark):
    for value, trim, expected in [("nan", False, None), ("NaT", False, None), ("", False, None),
                                  (" nan ", False, " nan "), (" nan ", True, None), ("x", True, "x")]:
        assert _one(spark, C.null_tokens("s", trim=trim), value) == expected


def test_strip_float_suffix(spark):
    for value, expected in [("12.0", "12"), ("12", "12"), (None, ""), ("12.00", "12.00"), ("7.0.0", "7.0"), ("1.05", "1.05")]:
        assert _one(spark, C.strip_float_suffix("s"), value) == expected


def test_parse_dates(spark):
    cases = {
        "2021-03-04T05:06:07Z": dt.datetime(2021, 3, 4, 5, 6, 7),
        "2021-03-04 05:06:07": dt.datetime(2021, 3, 4, 5, 6, 7),
        "2021-03-04": dt.datetime(2021, 3, 4),
        "04/03/2021": dt.datetime(2021, 4, 3),
        "13/03/2021": dt.datetime(2021, 3, 13),
        "31/02/2021": None, "2021-02-30": None, "0001-01-01T00:00:00Z": None,
        "NaT": None, "nan": None, "": None, "TBC": None, None: None,
    }
    for text, expected in cases.items():
        assert _one(spark, C.parse_date_text("s"), text) == expected, text


def test_duration_bands_and_codes(spark):
    cases = [(None, None, -1), (0, None, -1), (-5, None, -1), (1, "<3mo", 0), (90, "<3mo", 0),
             (91, "3-6mo", 1), (180, "3-6mo", 1), (181, "6-12mo", 2), (365, "6-12mo", 2),
             (366, "1-2yr", 3), (730, "1-2yr", 3), (731, "2-3yr", 4), (1095, "2-3yr", 4),
             (1096, ">3yr", 5)]
    df = spark.createDataFrame([(d,) for d, _, _ in cases], "d int")
    got = df.select(C.duration_band("d").alias("b")).select("b", C.duration_code("b").alias("c")).collect()
    assert [(r["b"], r["c"]) for r in got] == [(b, c) for _, b, c in cases]


def test_money_formats(spark):
    cases = [(None, "N/A"), (999.0, "R999"), (1000.0, "R1.0K"), (999999.0, "R1000.0K"),
             (1e6, "R1.00M"), (1769180076.0, "R1.77B"), (322100459.0, "R322.10M"), (177.4, "R177")]
    for value, expected in cases:
        assert _one(spark, C.format_rand("v"), value, "v double") == expected


def test_category_and_method(spark):
    for value, expected in [(" WORKS ", "Works"), ("goods", "Goods"), ("Services", "Services"),
                            ("", "Unknown"), (None, "Unknown"), ("other", "Unknown")]:
        assert _one(spark, C.normalize_category("s"), value) == expected
    for value, expected in [(" OPEN ", "open"), (None, "unknown")]:
        assert _one(spark, C.normalize_method("s"), value) == expected
    assert _one(spark, F.lit(1), None) == 1


def test_scale_settings():
    from tenderlens.session import scale_settings
    conf = scale_settings(100 * 1024 ** 4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409_600
    assert scale_settings(1024)["spark.sql.shuffle.partitions"] == "200"


def test_small_helpers(spark):
    import datetime as dt

    from tenderlens.functions.frames import select_present

    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert select_present(df, ["b", "missing", "a"]).columns == ["b", "a"]
    assert _one(spark, C.utc_text("t"), dt.datetime(2021, 3, 4, 5, 6, 7), "t timestamp") == "2021-03-04 05:06:07"
