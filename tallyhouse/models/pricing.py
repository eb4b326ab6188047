"""Models of how discounts affect profit and quantity ordered, both fitted by plain aggregation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from tallyhouse.functions.money import is_finite
from tallyhouse.operators.filters import with_pushdown_barrier
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.sources.scratch import materialize

# Ordered from coarse to fine. Each level uses the previous level's estimate as its prior.
_COST_LEVELS = (("category", "sub_category"), ("product_id",))


def estimate_profit(lines: DataFrame, train_until: date) -> DataFrame:
    """Estimate profit for lines that fall outside the training period or have a null profit.

    A discount lowers a line's revenue but not its cost, so profit is modelled as sales minus a
    fraction of the list price. This cost ratio is fitted per product. With few lines it shrinks
    towards the sub-category ratio, which in turn shrinks towards the global ratio.
    """
    sales_lines = with_pushdown_barrier(lines, "sales", "discount", "profit").dropna(
        subset="sales"
    )
    sales = col("sales")
    discount = col("discount")
    is_training = isnotnull("profit") & (col("order_date") < train_until).eqNullSafe(
        True
    )
    list_price = when((discount >= 0) & (discount < 1), sales / (1 - discount))
    cost = sales - col("profit")
    totals = materialize(
        sales_lines.filter(
            is_training & (sales > 0) & is_finite(list_price) & is_finite(cost)
        )
        .groupBy(*[name for level in _COST_LEVELS for name in level])
        .agg(
            count("*").alias("lines"),
            F.sum(sales).alias("sales"),
            F.sum(list_price).alias("list_price"),
            F.sum(cost).alias("cost"),
        )
    )
    cost_ratio = F.sum("cost") / F.sum("list_price")
    global_ratio, markup = totals.agg(
        cost_ratio, F.sum("list_price") / F.sum("sales")
    ).first()

    scored = sales_lines.filter(~is_training).withColumn(
        "share", lit(global_ratio or 1.0)
    )
    for level in _COST_LEVELS:
        stats = totals.groupBy(*level).agg(
            F.sum("lines").alias("n"), cost_ratio.alias("seen")
        )
        smoothed = (col("n") * col("seen") + col("share")) / (col("n") + 1)
        scored = null_safe_join(scored, stats, level).withColumn(
            "share", coalesce(smoothed, "share")
        )
        scored = scored.drop("n", "seen")
    estimate = sales - col("share") * coalesce(list_price, sales * (markup or 1.0))
    estimate = when(is_finite(estimate), estimate).otherwise(0.0)
    return scored.select(
        "row_id", "sales", "profit", estimate.alias("estimated_profit")
    )


def fit_discount_response(lines: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit quantity = intercept + slope * discount by least squares for each sub-category."""
    quantity = col("quantity")
    discount = col("discount")
    slope = regr_slope(quantity, discount)
    both_vary = (F.min(discount) < F.max(discount)) & (
        F.min(quantity) < F.max(quantity)
    )
    return (
        with_pushdown_barrier(lines, "discount", "quantity")
        .filter(discount.between(0, 1) & (quantity >= 1))
        .groupBy("category", "sub_category")
        .agg(
            count("*").alias("n_lines"),
            regr_intercept(quantity, discount).alias("intercept"),
            slope.alias("slope"),
            # Unlike regr_r2, this doesn't raise when a column has zero variance.
            (slope * regr_slope(discount, quantity)).alias("r_squared"),
            both_vary.alias("both_vary"),
        )
        .filter((col("n_lines") >= min_lines) & col("both_vary"))
        .drop("both_vary")
    )
