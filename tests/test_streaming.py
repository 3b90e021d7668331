"""The streaming jobs equal their batch counterparts, across restarts (made-up rows)."""

import datetime as dt
from ledgerlens.operators import aggregates as A
from ledgerlens.streaming import monthly as SM
from tests.fixtures import SALES_ROWS, sales_frame


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _feed(df, landing, pieces):
    rows = df.collect()
    step = max(1, len(rows) // pieces)
    for i in range(0, len(rows), step):
        chunk = df.sparkSession.createDataFrame(rows[i : i + step], df.schema)
        yield chunk.coalesce(1).write.mode("append").parquet(landing)


def test_monthly_stream_equals_batch_with_late_lines(spark, scratch):
    # A late line for January arrives after February's lines.
    late = [("I9", dt.datetime(2024, 1, 2), "Ann Cafe", "Rice", "Each", 1.0, None)]
    sales = sales_frame(spark, SALES_ROWS + late)
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    for _ in _feed(sales, landing, 3):
        stream = SM.read_sales_stream(spark, landing, max_files_per_trigger=1)
        SM.start_monthly_stream(stream, out, checkpoint).awaitTermination()
    assert _bag(SM.read_monthly_sink(spark, out)) == _bag(A.monthly_totals(sales))
