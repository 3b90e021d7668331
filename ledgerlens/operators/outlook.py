"""Which customers will buy again in the coming months, and for how much.

The history is cut at several months.  At each cut a customer's earlier months give
the features, and the months after it tell what happened.  A logistic regression
learns from these examples whether a customer buys again; it knows which of them
fall in the season to predict.  The amount is a run rate: of several, the one with the
smallest absolute error in that season of earlier years (in all seasons, if the history
is shorter).
Nothing after the month of prediction is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators.aggregates import EXACT
from ledgerlens.session import reliable_checkpoint

HORIZON = 3
# Past cuts to learn from, one horizon apart: three years.
CUTS = 12
SPANS = (3, 6, 12)
SCALES = (0.7, 0.8, 0.9, 1.0, 1.1, 1.2, 1.3)
# A run rate counts only for customers at least this likely to buy.
LIKELY = (0.0, 0.5)
FEATURES = ("log_invoices", "log_recent_invoices", "log_year_invoices", "log_gap", "log_tenure", "active_share", "same_season")


def month_number(c: Column | str) -> Column:
    """Months since year 0, so that months can be subtracted."""
    return F.year(c) * 12 + F.month(c) - 1


def next_month(sales: DataFrame) -> int:
    """Number of the month after that of the latest line; 0 for an empty table."""
    last: dt.datetime | None = sales.agg(F.max(S.SOLD_AT)).first()[0]
    return last.year * 12 + last.month if last else 0


def monthly_activity(sales: DataFrame) -> DataFrame:
    """Per customer and ``month`` number: exact ``amount`` (null as 0) and distinct ``invoices``."""
    named = sales.where(F.col(S.CLIENT).isNotNull() & F.col(S.SOLD_AT).isNotNull())
    return named.groupBy(S.CLIENT, month_number(S.SOLD_AT).alias("month")).agg(
        F.coalesce(F.sum(F.col(S.AMOUNT).cast(EXACT)), F.lit(0)).alias(S.AMOUNT),
        F.count_distinct(S.INVOICE).alias("invoices"),
    )


def examples(activity: DataFrame, cuts: list[int]) -> DataFrame:
    """Per customer and ``cut`` with earlier months: features of those, and what the next months brought."""
    # One short row per customer, with an entry for each month, meets the cuts: they multiply no group that memory must hold.
    entries = F.array_sort(F.collect_list(F.struct("month", S.AMOUNT, "invoices")))
    months = activity.groupBy(S.CLIENT).agg(entries.alias("months")).withColumn("cut", F.explode(F.array(*[F.lit(c) for c in cuts])))

    def aged(entries: str, oldest: int, youngest: int = 1) -> Column:
        return F.filter(entries, lambda m: (F.col("cut") - m["month"]).between(youngest, oldest))

    def total(column: str, entries: str) -> Column:
        exact = "decimal(38,4)" if column == S.AMOUNT else "long"
        return F.aggregate(entries, F.lit(0).cast(exact), lambda done, m: (done + m[column]).cast(exact)).cast("double")

    parts = months.select(
        S.CLIENT,
        "cut",
        F.filter("months", lambda m: m["month"] < F.col("cut")).alias("past"),
        aged("months", 0, 1 - HORIZON).alias("later"),
        *[aged("months", span).alias(f"last_{span}") for span in SPANS],
    )
    sums = parts.where(F.size("past") > 0).select(
        S.CLIENT,
        "cut",
        (F.col("cut") - F.col("past")[0]["month"]).alias("tenure"),
        (F.col("cut") - F.element_at("past", -1)["month"]).alias("gap"),
        F.size("past").cast("long").alias("active_months"),
        total("invoices", "past").alias("invoices"),
        total("invoices", f"last_{HORIZON}").alias("recent_invoices"),
        total("invoices", "last_12").alias("year_invoices"),
        total(S.AMOUNT, "past").alias("past_amount"),
        *[total(S.AMOUNT, f"last_{span}").alias(f"amount_{span}") for span in SPANS],
        (F.size("later") > 0).alias("bought_later"),
        total(S.AMOUNT, "later").alias("later_amount"),
    )
    return sums.withColumns(
        {f"log_{c}": F.log1p(c) for c in ("invoices", "recent_invoices", "year_invoices", "gap", "tenure")}
        | {"active_share": F.col("active_months") / F.col("tenure"), "baseline_amount": HORIZON * F.col("past_amount") / F.col("tenure")}
        | {f"rate_{s}": HORIZON * F.col(f"amount_{s}") / F.least(F.lit(s), F.col("tenure")) for s in SPANS}
    )


def _with_probability(rows: DataFrame, known: DataFrame) -> DataFrame:
    if known.isEmpty():
        # No earlier horizon to learn from: the share of months with a purchase.
        return rows.withColumn("probability", F.col("active_share"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    labelled = assembler.transform(known.withColumn("label", F.col("bought_later").cast("double")))
    model = LogisticRegression(regParam=1e-3, maxIter=100, tol=1e-7).fit(labelled.select("features", "label"))
    scored = model.transform(assembler.transform(rows))
    # Rounded, since the order of summation in training may differ from run to run.
    return scored.withColumn("probability", F.round(vector_to_array("probability").getItem(1), 4))


def _amount_estimates() -> list[Column]:
    rates = [F.col("baseline_amount"), *[F.col(f"rate_{span}") for span in SPANS]]
    return [
        F.when(F.col("probability") >= likely, scale * rate).otherwise(F.lit(0.0))
        for rate in rates
        for scale in sorted(SCALES, key=lambda s: abs(s - 1))
        for likely in LIKELY
    ]


def predict(activity: DataFrame, month: int) -> DataFrame:
    """Every customer with months before ``month``: predictions for the three months from it on, and what they brought.

    ``probability`` is that of any purchase, ``expected_amount`` the spend to expect,
    and ``baseline_amount`` three average months since the first purchase.
    """
    cuts = [month - HORIZON * i for i in range(CUTS + 1)]
    same_season = ((F.lit(month) - F.col("cut")) % 12 == 0).cast("double")
    rows = reliable_checkpoint(examples(activity, cuts).withColumn("same_season", same_season))
    scored = _with_probability(rows, rows.where(F.col("cut") < month))
    estimates = _amount_estimates()
    errors = [F.sum(F.abs(e - F.col("later_amount")).cast("decimal(28,4)")).alias(f"error_{i}") for i, e in enumerate(estimates)]
    found = scored.where(F.col("cut") < month).groupBy("same_season").agg(*errors).orderBy(F.desc("same_season")).first()
    # Without earlier cuts, the first estimate: the average of all months.
    best = min(range(len(estimates)), key=lambda i: found[f"error_{i}"]) if found else 0
    return scored.where(F.col("cut") == month).select(
        S.CLIENT, "probability", estimates[best].alias("expected_amount"), "bought_later", "later_amount", "baseline_amount"
    )
