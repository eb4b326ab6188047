"""Year-ahead forecast of monthly sales per category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import order_period_columns
from tallyhouse.functions.money import is_finite, total
from tallyhouse.operators.filters import drop_nulls
from tallyhouse.sources.scratch import materialize

# Exponential decay factor: each year's weight relative to the following year.
YEARLY_WEIGHT = 0.8
MIN_MONTHS_SOLD = 24


def forecast_sales(lines: DataFrame, year: int) -> DataFrame:
    """Forecast each month of `year` from earlier years, alongside its actual sales.

    The seasonal baseline is each calendar month's recency-weighted mean over all years in which the
    category had sales. The trend is year-over-year growth within the same calendar month, so a
    strong December isn't mistaken for growth. A category needs sales in at least 24 earlier months.
    """
    keys = ["category", "order_year", "order_month"]
    monthly = materialize(
        drop_nulls(lines, "category", "order_date", "sales")
        .withColumns(order_period_columns())
        .groupBy(*keys)
        .agg(total("sales").alias("sales"))
    )
    order_year = col("order_year")
    by_category = Window.partitionBy("category")
    is_first_year = order_year == F.min(order_year).over(by_category)
    # Zero-fill missing months after the first sale, but only in years that have sales.
    history = (
        monthly.filter(order_year < year)
        .groupBy("category", "order_year")
        .agg(count("*").alias("months_sold"), F.min("order_month").alias("first_month"))
        .withColumns(
            {
                "months_sold": F.sum("months_sold").over(by_category),
                "first_month": when(is_first_year, col("first_month")).otherwise(1),
                "weight": F.pow(
                    YEARLY_WEIGHT, F.max(order_year).over(by_category) - order_year
                ),
                "age": year - order_year,
            }
        )
        .filter(col("months_sold") >= MIN_MONTHS_SOLD)
        .withColumn("order_month", explode(sequence("first_month", lit(12))))
        .join(monthly.filter(is_finite("sales")), keys, "left")
        .fillna({"sales": 0.0})
    )

    def weighted_mean(expr: str) -> Column:
        return F.expr(f"sum(weight * {expr}) / sum(weight)")

    covariance = weighted_mean("age * sales") - weighted_mean("age") * weighted_mean(
        "sales"
    )
    variance = weighted_mean("age * age") - weighted_mean("age") ** 2
    baseline = history.groupBy("category", "order_month").agg(
        weighted_mean("sales").alias("usual"),
        weighted_mean("age").alias("years_ahead"),
        when(variance > 1e-6, -covariance / variance).alias("yearly_rise"),
    )
    all_months = Window.partitionBy("category")
    growth = try_divide(
        avg("yearly_rise").over(all_months), avg("usual").over(all_months)
    )
    trend_factor = greatest(1 + zeroifnull(growth) * col("years_ahead"), lit(0))
    actuals = monthly.filter(col("order_year") == year)
    return baseline.join(actuals, ["category", "order_month"], "left").select(
        "category",
        "order_month",
        zeroifnull("sales").alias("actual_sales"),
        (col("usual") * trend_factor).alias("forecast_sales"),
    )
