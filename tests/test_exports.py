"""CSV imports: odd texts, records that don't fit, and jobs that start from an import. All rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from tenderlens.operators.clean import clean_tenderers
from tenderlens.sources.exports import REJECTED, import_exports, read_export
from tenderlens.sources.tables import read_table

BIDS = [("a\r\nb", " x ", "\\", "\\n"), ("", "nan", None, '"q"'), ("#c", "a,b", "'", '""'), ("\r", "\n", "tail\\", '\\"'),
        ("é ", "\t", " ", ","), (None, None, None, None), (" ", "😀", "NULL", "null"), ("", "", "", ""), ("x", None, "", "-"), ("x", None, "", "-")]


def field(text):
    if text is None:
        return ""
    return '"' + text.replace('"', '""') + '"' if text == "" or set(text) & set(',"\r\n') else text


def write(folder, name, lines):
    folder.mkdir(exist_ok=True)
    (folder / f"{name}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")


def test_texts_survive(spark, tmp_path):
    write(tmp_path / "in", "tender_tenderers", ["main_ocid,tender_id,id,name", *(",".join(map(field, row)) for row in BIDS)])
    counts = import_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"), ["tender_tenderers"]).first()
    table = read_table(spark, str(tmp_path / "out"), "tender_tenderers")
    key = lambda row: tuple((v is None, v or "") for v in row)
    assert sorted(map(tuple, table.collect()), key=key) == sorted(BIDS, key=key)
    texts = [v for row in BIDS for v in row if v is not None]
    assert tuple(counts) == ("tender_tenderers", len(BIDS), 0, len(texts), sum(map(len, texts)))
    assert clean_tenderers(table).count() > 0


def test_records_that_do_not_fit(spark, tmp_path):
    good = 'a1,o1,2024-05-01 08:30:00.000001,-12.50,active,"two\nlines"'
    bad = {"a2,o1,2024-05-01,1.00,,": "date is no timestamp", "a3,o1,2024-02-30 08:30:00.000000,1.00,,": "date is no timestamp",
           "a4,o1,,1.005,,": "value_amount is no decimal(18,2)", "a5,o1,,12345678901234567.00,,": "value_amount is no decimal(18,2)",
           'a6,o1,,"",,': "value_amount is no decimal(18,2)", "a7,o1,,1.00,": "wrong number of fields", "a8,o1,,1.00,,,x": "wrong number of fields"}
    write(tmp_path / "in", "awards", ["id,main_ocid,date,value_amount,status,description", good, *bad, "a9,o2,,,,"])
    counts = import_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"), ["awards"]).first()
    assert (counts.rows_imported, counts.rows_rejected) == (2, len(bad))
    rows = {row.id: row for row in read_table(spark, str(tmp_path / "out"), "awards").collect()}
    assert tuple(rows["a1"]) == ("a1", "o1", dt.datetime(2024, 5, 1, 8, 30, 0, 1), Decimal("-12.50"), "active", "two\nlines")
    assert tuple(rows["a9"]) == ("a9", "o2", None, None, None, None)
    rejected = spark.read.parquet(str(tmp_path / "out" / REJECTED)).collect()
    assert sorted(r.reason for r in rejected) == sorted(bad.values())
    assert {r.table_name for r in rejected} == {"awards"} and all(r.record for r in rejected)


def test_header_of_another_table(spark, tmp_path):
    write(tmp_path / "in", "awards_suppliers", ["awards_id,name,id", "1,2,3"])
    with pytest.raises(Exception, match="header"):
        read_export(spark, str(tmp_path / "in" / "awards_suppliers.csv"), "awards_suppliers").collect()
