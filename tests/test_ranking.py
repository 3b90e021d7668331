from pyspark.sql import functions as F

from ledgerlens.operators.ranking import global_positions


def test_positions_are_dense_and_ordered_without_exchange_reuse(spark):
    rows = spark.range(400_000).select(
        (F.xxhash64("id") % 1000).alias("amount"), "id", F.rand(3).alias("other"), F.lit("x").alias("row")
    )
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        placed = global_positions(rows, [F.col("amount").desc(), "id"]).toPandas()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
    placed = placed.sort_values(["amount", "id"], ascending=[False, True])
    assert placed["position"].tolist() == list(range(400_000))
    assert placed.columns.tolist() == ["amount", "id", "other", "row", "position"]


def test_positions_of_an_empty_table(spark):
    assert global_positions(spark.range(0), ["id"]).count() == 0
