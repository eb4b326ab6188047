"""Product rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, when, year

from tallyhouse.functions.money import total_cents, total_or_zero
from tallyhouse.operators.filters import drop_nulls
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.running import with_preceding_aggregates
from tallyhouse.sources.scratch import materialize

# A product qualifies for a class if higher-ranked products total under this percentage of sales.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def rank_products_by_profit(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most ('best') and least ('worst') profitable products per region and year."""
    products = (
        drop_nulls(lines, "product_id", "order_date")
        .groupBy("region", year("order_date").alias("order_year"), "product_id")
        .agg(
            total_or_zero("sales").alias("total_sales"),
            total_or_zero("profit").alias("total_profit"),
        )
        .withColumn("side", explode(lit(["best", "worst"])))
    )
    profit = col("total_profit")
    sort_key = when(col("side") == "best", -profit).otherwise(profit)
    group_cols = ["region", "order_year", "side"]
    return top_n_per_group(
        products, group_cols, [sort_key, "product_id"], top_n
    ).select(*group_cols, "position", "product_id", "total_sales", "total_profit")


def classify_products_abc(lines: DataFrame) -> DataFrame:
    """Rank products with positive sales and classify them as A, B or C by cumulative share."""
    products = materialize(
        lines.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(total_cents("sales").alias("cents"))
        .filter(col("cents") > 0)
    )
    ranked = with_preceding_aggregates(
        products,
        [desc("cents"), "product_id"],
        sums={"products_before": lit(1), "cents_before": "cents"},
    ).withColumn("whole", products.agg(F.sum("cents")).scalar())
    cents = col("cents")
    preceding_cents = col("cents_before")
    grand_total = col("whole")
    return ranked.select(
        "product_id",
        (cents / 100).alias("total_sales"),
        (col("products_before") + 1).alias("sales_rank"),
        ((preceding_cents + cents) / grand_total).alias("cumulative_share"),
        when(preceding_cents * 100 < grand_total * CLASS_A_PERCENT, "A")
        .when(preceding_cents * 100 < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
