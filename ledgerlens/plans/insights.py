"""From uploaded workbooks to customer insights in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators import aggregates as A
from ledgerlens.operators import baskets as B
from ledgerlens.operators import customers as C
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import upsell as U
from ledgerlens.plans.analytics import mine_rules
from ledgerlens.plans.workbooks import clean_workbook_files
from ledgerlens.session import new_work_folder
from ledgerlens.sources.publishing import published_together
from ledgerlens.sources.tables import read_workbook_files

UPSELL_TYPE = "array<struct<rank:bigint,product:string,amount:double,popularity:bigint>>"


def customer_insights(sales: DataFrame) -> DataFrame:
    """One row per customer: profile, lifetime value, high-value label and upsell list, empty without candidates."""
    lists = U.upsell_lists(U.recommend_upsell(A.customer_product_totals(sales)))
    upsell = F.coalesce("recommendations", F.array()).cast(UPSELL_TYPE)
    return (
        C.customer_scorecard(sales)
        .join(lists, S.CLIENT, "left")
        .select(S.CLIENT, "total_quantity", "total_amount", "purchase_frequency", "clv", "high_value", upsell.alias("upsell"))
    )


def publish_insights(files: DataFrame, out_folder: str) -> None:
    """Clean uploaded workbooks and write everything that follows from their rows to ``out_folder``.

    Tables: ``clean``, ``rejected`` (with reasons), ``report`` (counts per file and
    reason), ``monthly`` totals per customer and product, ``forecast`` of the next
    three months, ``cross_sell`` per product and ``customers``.  They are published
    together: when any step fails, such as on a kept amount that is not a number,
    there is no output at all.
    """
    spark = files.sparkSession
    with published_together(spark, out_folder) as staging:
        paths = clean_workbook_files(files, staging)
        clean = spark.read.schema(S.CLEAN_SCHEMA).parquet(paths["clean"])
        sales = clean.withColumn(S.AMOUNT, F.col(S.AMOUNT).cast("double"))
        A.monthly_totals(sales).write.parquet(f"{staging}/monthly")
        FC.forecast_demand(spark.read.parquet(f"{staging}/monthly")).write.parquet(f"{staging}/forecast")
        _, rules, _ = mine_rules(sales)
        B.cross_sell(rules).write.parquet(f"{staging}/cross_sell")
        customer_insights(sales).write.parquet(f"{staging}/customers")


def upload_to_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the insights of all uploaded workbooks; returns the table of customers."""
    out = new_work_folder(spark, "insights")
    publish_insights(read_workbook_files(spark, folder), out)
    return spark.read.parquet(f"{out}/customers")
