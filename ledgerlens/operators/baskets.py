"""Market baskets, frequent itemsets, association rules and cross-sell.

A basket is the set of distinct products with a positive summed quantity on
one invoice.  Baskets are kept sparse (an array per invoice); the wide 0/1
matrix is only built on request.

Frequent itemsets come from MLlib's parallel FP-growth.  Association rules are
expanded here from the itemsets, because MLlib's own rules have only single
consequents: every split of a frequent set into two non-empty sides is one
rule, and the support of each side is looked up by an equi-join on the
sorted item array.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators.aggregates import invoice_product_quantity
from ledgerlens.operators.ranking import global_positions
from ledgerlens.session import reliable_checkpoint, staged_table
from ledgerlens.sources.publishing import published_together

MIN_SUPPORT = 0.05
MIN_LIFT = 1.0
TOP_N = 5

# Splits of one frequent set that a row expands into at once; a set of k items has 2^k - 2.
SPLIT_BITS = 12

# Up to so many item sets are sent to every task that counts them in the baskets; more are met by a shuffle.
SENT_SETS = 100_000

# Products in one table of the basket matrix; a plan with many more columns takes long to compile.
BLOCK_PRODUCTS = 1000


def baskets(sales: DataFrame) -> DataFrame:
    """One row per invoice with at least one named product: sorted distinct items bought."""
    per_item = invoice_product_quantity(sales)
    return per_item.groupBy(S.INVOICE).agg(
        F.array_sort(F.collect_list(F.when(F.col(S.QUANTITY) > 0, F.col(S.PRODUCT)))).alias("items")
    ).select(S.INVOICE, "items", F.size("items").cast("long").alias("n_items"))


def matrix_columns(products: list[str]) -> dict[str, str]:
    """Column name of each product in the basket matrix, ordered by product.

    Spark finds columns whatever their case, so a product whose name another
    column already has gets a number: ``Tofu``, then ``TOFU (2)``.
    """
    taken, names = {S.INVOICE.lower()}, {}
    for product in sorted(set(products)):
        name, n = product, 1
        while name.lower() in taken:
            n += 1
            name = f"{product} ({n})"
        taken.add(name.lower())
        names[product] = name
    return names


def _marked(bought: DataFrame, products: list[str]) -> DataFrame:
    """One row per invoice of ``bought`` with a 0/1 column for each of ``products``.

    A row of ``bought`` is a product on an invoice, or null to name the invoice only.
    Every row sets one bit of its invoice, so its products are not searched for each column.
    """
    columns = matrix_columns(products)
    places = bought.sparkSession.createDataFrame([(name, i // 64, i % 64) for i, name in enumerate(columns)], f"{S.PRODUCT} string, _word int, _bit int")
    flag = F.expr("shiftleft(1L, _bit)")
    words = [F.bit_or(F.when(F.col("_word") == k, flag)).alias(f"_word_{k}") for k in range(-(-len(columns) // 64))]
    marks = bought.join(F.broadcast(places), S.PRODUCT, "left").groupBy(S.INVOICE).agg(F.count(F.lit(1)).alias("_rows"), *words)
    bits = [F.shiftrightunsigned(F.coalesce(f"_word_{i // 64}", F.lit(0)), i % 64).bitwiseAND(F.lit(1)) for i in range(len(columns))]
    return marks.select(S.INVOICE, *[bit.cast("int").alias(column) for bit, column in zip(bits, columns.values())])


def basket_matrix(sales: DataFrame, products: list[str] | None = None) -> DataFrame:
    """The wide invoice x product 0/1 matrix, one integer column per product, by product name.

    The product list comes from the data unless given.  A column is named after
    its product by :func:`matrix_columns`, which also tells which column is whose.
    """
    if products is None:
        named = sales.where(F.col(S.PRODUCT).isNotNull()).select(S.PRODUCT).distinct()
        products = [row[0] for row in named.collect()]
    bought = F.when(F.col(S.QUANTITY) > 0, F.col(S.PRODUCT)).alias(S.PRODUCT)
    return _marked(invoice_product_quantity(sales).select(S.INVOICE, bought), products)


def write_basket_matrix(sales: DataFrame, folder: str, block_products: int = BLOCK_PRODUCTS) -> int:
    """Write the basket matrix of a catalogue of any size to a new folder, in tables of at most ``block_products`` columns.

    Every table ``block_00000``, ``block_00001``, ... has one row per invoice, as
    :func:`basket_matrix` for that block's products.  The table ``products`` tells each
    product's ``block``.  All tables appear together.  Returns the number of blocks; no
    more than one block's names are on Spark's driver at a time.
    """
    spark = sales.sparkSession
    catalogue = global_positions(sales.where(F.col(S.PRODUCT).isNotNull()).select(S.PRODUCT).distinct(), [S.PRODUCT])
    with published_together(spark, folder) as tables, staged_table(baskets(sales).select(S.INVOICE, "items"), "baskets") as all_baskets:
        catalogue.select(S.PRODUCT, F.floor(F.col("position") / block_products).alias("block")).write.parquet(f"{tables}/products")
        products = spark.read.parquet(f"{tables}/products")
        blocks = products.agg(F.coalesce(F.max("block") + 1, F.lit(0))).first()[0]
        bought = all_baskets.select(S.INVOICE, F.explode("items").alias(S.PRODUCT)).join(products, S.PRODUCT)
        parts = bought.groupBy("block", S.INVOICE).agg(F.collect_list(S.PRODUCT).alias("items"))
        # In order of blocks, so that each block reads its own files only.
        with staged_table(parts.repartitionByRange("block", S.INVOICE), "basket-blocks") as ordered:
            for block in range(blocks):
                names = [row[0] for row in products.where(F.col("block") == block).select(S.PRODUCT).collect()]
                rows = ordered.where(F.col("block") == block).select(S.INVOICE, F.explode("items").alias(S.PRODUCT))
                every = all_baskets.select(S.INVOICE, F.lit(None).cast("string").alias(S.PRODUCT))
                _marked(rows.unionByName(every), names).write.parquet(f"{tables}/block_{block:05d}")
    return blocks


def frequent_itemsets(basket_df: DataFrame, min_support: float = MIN_SUPPORT, n_baskets: int | None = None) -> DataFrame:
    """All item sets in at least ``min_support`` of the baskets (exact count test).

    FP-growth's own threshold rounds ``min_support * n`` in floating point, so
    it mines at a slightly lower support and the exact test
    ``count * 1e9 >= min_support * 1e9 * n`` on integers keeps the right sets.
    Columns: items (sorted), size, count, support.
    """
    n = basket_df.count() if n_baskets is None else n_baskets
    if n == 0:
        schema = "items array<string>, size bigint, count bigint, support double"
        return basket_df.sparkSession.createDataFrame([], schema)
    model = FPGrowth(itemsCol="items", minSupport=max(min_support * (1 - 1e-9), 0.0), minConfidence=1.0).fit(
        basket_df.select("items")
    )
    scale = 10**9
    threshold = int(round(min_support * scale))
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("count"))
    exact = F.col("count").cast("decimal(38,0)") * F.lit(scale) >= F.lit(threshold).cast("decimal(38,0)") * F.lit(n)
    return sets.where(exact).select(
        "items",
        F.size("items").cast("long").alias("size"),
        "count",
        (F.col("count") / F.lit(float(n))).alias("support"),
    )


def association_rules(itemsets: DataFrame, n_baskets: int, min_lift: float = MIN_LIFT) -> DataFrame:
    """Every split of a frequent set into antecedent and consequent, with lift >= ``min_lift``.

    ``itemsets`` is the output of :func:`frequent_itemsets` over ``n_baskets``
    baskets.  Lift is tested on exact counts when ``min_lift`` is 1.
    """
    sets = itemsets.where(F.col("size") >= 2).withColumn("_n", F.lit(n_baskets).cast("long"))
    # A large set has many splits: they are dealt out in chunks before they are written out.
    last = F.pow(F.lit(2), F.col("size")).cast("long") - 2
    chunks = sets.select("items", "count", "_n", last.alias("_last"), F.explode(F.sequence(F.lit(0), F.shiftright(last, SPLIT_BITS))).alias("_chunk"))
    start = F.col("_chunk") * (1 << SPLIT_BITS)
    masks = chunks.repartition("items", "_chunk").select(
        "items",
        "count",
        "_n",
        F.explode(F.sequence(F.greatest(start, F.lit(1)), F.least(start + ((1 << SPLIT_BITS) - 1), F.col("_last")))).alias("_mask"),
    )

    def in_side(x, i):
        return F.col("_mask").bitwiseAND(F.pow(F.lit(2), i).cast("long")) != 0

    splits = masks.select(
        F.filter("items", lambda x, i: in_side(x, i)).alias("antecedent"),
        F.filter("items", lambda x, i: ~in_side(x, i)).alias("consequent"),
        F.col("count").alias("_ac"),
        "_n",
    )
    counts = itemsets.select(F.col("items").alias("_set"), F.col("count").alias("_c"))
    joined = (
        splits.join(counts.withColumnRenamed("_c", "_a"), F.col("antecedent") == F.col("_set"))
        .drop("_set")
        .join(counts, F.col("consequent") == F.col("_set"))
        .drop("_set")
    )
    n = F.col("_n").cast("double")
    ant_sup = F.col("_a") / n
    con_sup = F.col("_c") / n
    sup = F.col("_ac") / n
    conf = F.col("_ac") / F.col("_a")
    rules = joined.select(
        "antecedent",
        "consequent",
        ant_sup.alias("antecedent_support"),
        con_sup.alias("consequent_support"),
        sup.alias("support"),
        conf.alias("confidence"),
        (F.col("_ac") * n / (F.col("_a") * F.col("_c"))).alias("lift"),
        (sup - ant_sup * con_sup).alias("leverage"),
        F.when(F.col("_ac") == F.col("_a"), F.lit(float("inf")))
        .otherwise((F.lit(1.0) - con_sup) / (F.lit(1.0) - conf))
        .alias("conviction"),
        "_ac",
        "_a",
        "_c",
        "_n",
    )
    if min_lift == 1.0:
        exact = F.col("_ac").cast("decimal(38,0)") * F.col("_n").cast("decimal(38,0)") >= (
            F.col("_a").cast("decimal(38,0)") * F.col("_c").cast("decimal(38,0)")
        )
        rules = rules.where(exact)
    else:
        rules = rules.where(F.col("lift") >= F.lit(min_lift))
    return rules.drop("_ac", "_a", "_c", "_n")


def cross_sell(rules: DataFrame, n: int = TOP_N, distinct_products: bool = False) -> DataFrame:
    """For every product in some antecedent: the best consequent sets by confidence.

    Rules whose antecedent holds the product, alone or with others, count.
    Each consequent set keeps its highest confidence; ties are ordered by
    consequent size and then the consequent array.  ``recommended`` is the
    set's smallest member, so a product can be shown under several sets
    (``distinct_products=True`` keeps only its best set).
    """
    per_product = rules.select(F.explode("antecedent").alias(S.PRODUCT), "consequent", "confidence")
    best = per_product.groupBy(S.PRODUCT, "consequent").agg(F.max("confidence").alias("confidence"))
    best = best.withColumn("recommended", F.array_min("consequent"))
    order = [F.col("confidence").desc(), F.size("consequent").asc(), F.col("consequent").asc()]
    if distinct_products:
        w1 = Window.partitionBy(S.PRODUCT, "recommended").orderBy(*order)
        best = best.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") == 1).drop("_r")
    w = Window.partitionBy(S.PRODUCT).orderBy(*order)
    ranked = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        S.PRODUCT, F.col("rank").cast("long").alias("rank"), "consequent", "recommended", "confidence"
    )


def basket_suggestions(basket_df: DataFrame, rules: DataFrame, n: int = TOP_N) -> DataFrame:
    """For every basket, the n products that rules suggest adding, by confidence, ties by product.

    A rule applies to a basket that holds its whole antecedent and lacks its one
    consequent.  Rules meet the baskets through one item of their antecedent.
    """
    single = rules.where(F.size("consequent") == 1).select(
        "antecedent", F.col("antecedent")[0].alias("_item"), F.col("consequent")[0].alias(S.PRODUCT), "confidence"
    )
    met = basket_df.select(S.INVOICE, "items", F.explode("items").alias("_item")).join(single, "_item")
    applies = (F.size(F.array_except("antecedent", "items")) == 0) & ~F.array_contains("items", F.col(S.PRODUCT))
    best = met.where(applies).groupBy(S.INVOICE, S.PRODUCT).agg(F.max("confidence").alias("confidence"))
    order = Window.partitionBy(S.INVOICE).orderBy(F.desc("confidence"), S.PRODUCT)
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= n)
    return ranked.select(S.INVOICE, "rank", S.PRODUCT, "confidence")


def cross_sell_labels(recommendations: DataFrame) -> DataFrame:
    """Display label ``<product>: Confidence = 0.67`` per recommendation."""
    label = F.concat(F.col("recommended"), F.lit(": Confidence = "), F.format_number(F.col("confidence"), 2))
    return recommendations.select(S.PRODUCT, "rank", label.alias("label"))


def product_rule_counts(rules: DataFrame) -> DataFrame:
    """Number of rules whose antecedent contains each product."""
    return (
        rules.select(F.explode("antecedent").alias(S.PRODUCT))
        .groupBy(S.PRODUCT)
        .agg(F.count(F.lit(1)).cast("long").alias("rules_from"))
    )


def _set_counts(basket_df: DataFrame, sets: DataFrame) -> DataFrame:
    """``year``, ``items`` and how many of the year's baskets hold all of ``items``, where any does.

    A basket is compared only with the sets whose rarest item it holds.  The baskets
    are never the side that is broadcast, however small Spark takes them to be.
    """
    per_item = basket_df.select("year", "items", F.explode("items").alias("item"))
    frequency = per_item.groupBy("item").agg(F.count(F.lit(1)).alias("frequency"))
    rarest = (
        sets.select(F.col("items").alias("wanted"), F.explode("items").alias("item"))
        .join(frequency, "item")
        .groupBy("wanted")
        .agg(F.min_by("item", F.struct("frequency", "item")).alias("item"))
    )
    few = sets.limit(SENT_SETS + 1).count() <= SENT_SETS
    met = per_item.join(F.broadcast(rarest), "item") if few else per_item.hint("merge").join(rarest, "item")
    held = met.where(F.size(F.array_except("wanted", "items")) == 0)
    return held.groupBy("year", F.col("wanted").alias("items")).agg(F.count(F.lit(1)).alias("count"))


def rule_stability(sales: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Rules found in any sale year, with their support and confidence in every year.

    Rules are mined from each year's baskets alone.  ``is_rule`` tells whether
    the rule is found in that year, ``years_found`` in how many years it is.
    """
    yearly = sales.withColumn("year", F.year(S.SOLD_AT)).where(F.col("year").isNotNull())
    per_item = (
        yearly.where(F.col(S.INVOICE).isNotNull() & F.col(S.PRODUCT).isNotNull())
        .groupBy("year", S.INVOICE, S.PRODUCT)
        .agg(F.sum(S.QUANTITY).alias(S.QUANTITY))
    )
    bought = F.when(F.col(S.QUANTITY) > 0, F.col(S.PRODUCT))
    basket_df = reliable_checkpoint(
        per_item.groupBy("year", S.INVOICE).agg(F.array_sort(F.collect_list(bought)).alias("items"))
    )
    sizes = {row["year"]: row["count"] for row in basket_df.groupBy("year").count().collect()}
    schema = "antecedent array<string>, consequent array<string>, year int"
    found = sales.sparkSession.createDataFrame([], schema)
    for year, n in sorted(sizes.items()):
        itemsets = reliable_checkpoint(frequent_itemsets(basket_df.where(F.col("year") == year), min_support, n))
        rules = association_rules(itemsets, n).select("antecedent", "consequent", F.lit(year).alias("year"))
        found = found.unionByName(rules)
    found = reliable_checkpoint(found)

    rules = found.groupBy("antecedent", "consequent").agg(
        F.count(F.lit(1)).alias("years_found"), F.collect_set("year").alias("years")
    )
    rules = rules.withColumn("together", F.array_sort(F.concat("antecedent", "consequent")))
    sets = reliable_checkpoint(rules.select(F.explode(F.array("antecedent", "together")).alias("items")).distinct())
    counts = reliable_checkpoint(_set_counts(basket_df, sets))
    years = sales.sparkSession.createDataFrame(sorted(sizes.items()), "year int, baskets long")
    both = counts.select("year", F.col("items").alias("together"), F.col("count").alias("both"))
    first = counts.select("year", F.col("items").alias("antecedent"), F.col("count").alias("first"))
    return (
        rules.crossJoin(F.broadcast(years))
        .join(both, ["year", "together"], "left")
        .join(first, ["year", "antecedent"], "left")
        .select(
            "antecedent",
            "consequent",
            "year",
            (F.coalesce("both", F.lit(0)) / F.col("baskets")).alias("support"),
            F.when(F.col("first") > 0, F.coalesce("both", F.lit(0)) / F.col("first")).alias("confidence"),
            F.array_contains("years", F.col("year")).alias("is_rule"),
            "years_found",
        )
    )
