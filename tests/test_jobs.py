"""Scheduled jobs: outputs, reruns and the run log."""

import os


def test_conformed_rows_round_trip(spark, data_root, out_dir):
    from tenderlens.operators.master import read_conformed_rows, write_conformed_rows
    from tenderlens.plans import context as ctx
    rows = ctx.master_rows(spark, os.path.join(data_root, "sf0.001"))
    path = os.path.join(out_dir, "conformed")
    write_conformed_rows(rows, path)
    back = read_conformed_rows(spark, path).select(*rows.columns)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
