import os

import pyarrow.parquet as pq

from ledgerlens.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    for expected in ("top_clv", "clean_invoice_lines", "demand_forecast", "insight_report", "workbook_ingest"):
        assert expected in names
    assert "run_cleaning" not in names


def test_runs_a_job_and_writes_its_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "top")
    assert main(["top_clv", os.path.join(data_dir, "sf0.001"), out]) == 0
    table = pq.read_table(out)
    assert table.column_names == ["rank", "client_name", "clv"] and 0 < table.num_rows <= 10
