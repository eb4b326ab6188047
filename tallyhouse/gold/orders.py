"""Order reports: totals, returns, discounts and shipping times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    try_divide,
    when,
    year,
    zeroifnull,
)

from tallyhouse.functions.money import Subtotal, exact_sum, total, total_or_zero
from tallyhouse.operators.ranking import percentile, with_cumulative_counts
from tallyhouse.silver.enrichment import flag_orders, flag_returns

SALES = Subtotal("sales")
PROFIT = Subtotal("profit")


def compute_order_subtotals(
    lines: DataFrame, group_cols: Sequence[str], returns: DataFrame | None
) -> DataFrame:
    """Return one row per group and order, with `is_returned`, `n_lines`, `SALES` and `PROFIT`.

    Silver lines already have `is_returned`. Other inputs are flagged from `returns` after
    aggregation to order level, which avoids shuffling individual lines.
    """
    flag_cols = ["is_returned"] if returns is None else []
    orders = lines.groupBy(*group_cols, "order_id", *flag_cols).agg(
        count("*").alias("n_lines"),
        exact_sum("sales").alias(SALES),
        exact_sum("profit").alias(PROFIT),
    )
    return orders if returns is None else flag_returns(orders, returns)


def summarize_orders(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Return one row per order, resolving conflicts with the earliest date and smallest ID."""
    orders = (
        lines.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.max("ship_date").alias("last_ship_date"),
            F.min("customer_id").alias("customer_id"),
            F.min("region").alias("region"),
            count("*").alias("n_lines"),
            count_distinct("product_id").alias("n_products"),
            F.sum("quantity").alias("units"),
            total("sales").alias("total_sales"),
            total("profit").alias("total_profit"),
        )
    )
    return flag_orders(orders, returns)


def compute_return_rates(
    lines: DataFrame, returns: DataFrame | None = None
) -> DataFrame:
    """Compute the order return rate, net sales and net profit per sub-category and year."""
    group_cols = ["category", "sub_category", "order_year"]
    orders = compute_order_subtotals(
        lines.withColumn("order_year", year("order_date")), group_cols, returns
    )
    return orders.groupBy(*group_cols).agg(
        count("order_id").alias("total_orders"),
        count_if("is_returned").alias("returned_orders_distinct"),
        try_divide(count_if("is_returned"), count("order_id")).alias("return_rate"),
        total_or_zero(SALES).alias("gross_sales"),
        total_or_zero(SALES, where="is_returned").alias("returned_sales"),
        total_or_zero(SALES, where="NOT is_returned").alias("net_sales"),
        total_or_zero(PROFIT, where="NOT is_returned").alias("net_profit"),
    )


def summarize_discount_bands(lines: DataFrame) -> DataFrame:
    """Summarize lines, loss-making lines, totals and margin per sub-category and discount band."""
    discount = col("discount")
    band = (
        when(discount.isNull() | ~discount.between(0, 1), "invalid")
        .when(discount == 0, "none")
        .when(discount <= 0.2, "low")
        .when(discount <= 0.4, "medium")
        .otherwise("high")
    )
    return (
        lines.groupBy("category", "sub_category", band.alias("band"))
        .agg(
            count("*").alias("n_lines"),
            count_if(col("profit") < 0).alias("loss_lines"),
            total("sales").alias("total_sales"),
            total("profit").alias("total_profit"),
        )
        .withColumn("margin", try_divide("total_profit", "total_sales"))
    )


def summarize_shipping_times(lines: DataFrame) -> DataFrame:
    """Compute the mean, median, p95 and maximum days to ship per region and ship mode.

    Lines with a null date, or a ship date before the order date, count only toward `n_lines`.
    Exact percentiles are computed from a histogram of days to avoid sorting each group's lines.
    """
    group_cols = ["region", "ship_mode"]
    days_to_ship = date_diff("ship_date", "order_date")
    histogram = lines.groupBy(
        *group_cols, when(days_to_ship >= 0, days_to_ship).alias("days")
    ).count()
    timed_lines = zeroifnull(F.sum(when(col("days").isNotNull(), col("count"))))
    return (
        with_cumulative_counts(histogram, group_cols, "days", "count")
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("n_lines"),
            timed_lines.alias("timed_lines"),
            try_divide(F.sum(col("days") * col("count")), timed_lines).alias(
                "mean_days"
            ),
            percentile("days", 50).alias("median_days"),
            percentile("days", 95).alias("p95_days"),
            F.max("days").alias("max_days"),
        )
    )
