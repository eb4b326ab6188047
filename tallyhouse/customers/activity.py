"""Customer activity metrics: cohort retention and rolling active customer counts.

Order lines are pre-aggregated to one row per customer and day or month, so the date range bounds
the size of every window partition, even for the skewed guest account.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_diff,
    desc,
    explode,
    lead,
    least,
    lit,
    months_between,
    row_number,
    sequence,
    when,
)

from tallyhouse.functions.dates import date_range, month_start
from tallyhouse.functions.money import Subtotal, exact_sum, total_or_zero
from tallyhouse.operators.filters import drop_nulls
from tallyhouse.sources.scratch import materialize

ROLLING_WINDOW_DAYS = (1, 30, 90)


def order_days(lines: DataFrame) -> DataFrame:
    """Return the distinct non-null (customer_id, order_date) pairs."""
    key_columns = ["customer_id", "order_date"]
    return drop_nulls(lines, *key_columns).select(*key_columns).distinct()


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute retention and sales by cohort (first order month) and months since that month."""
    customer_months = (
        drop_nulls(lines, "customer_id", "order_date")
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(exact_sum("sales").alias("sales"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = months_between("month", "cohort_month").cast("int")
    cohort_metrics = customer_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        count("*").alias("active_customers"),
        total_or_zero(Subtotal("sales")).alias("total_sales"),
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_metrics.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "total_sales",
    )


def count_rolling_active_customers(lines: DataFrame) -> DataFrame:
    """Count daily new customers and exact distinct customers over each trailing window.

    On any date, a customer is counted only through their latest order date, which turns a distinct
    count into a sum. `reach` is the number of days until the customer's next order, capped at the
    longest window. Counts are pre-aggregated by order date and reach before exploding into days.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    days_to_next_order = date_diff(
        lead("order_date").over(customer_window), "order_date"
    )
    customer_counts = materialize(
        order_days(lines)
        .withColumns(
            {
                "reach": least(days_to_next_order, lit(max(ROLLING_WINDOW_DAYS))),
                "is_first": row_number().over(customer_window) == 1,
            }
        )
        .groupBy("order_date", "reach")
        .agg(count("*").alias("customers"), count_if("is_first").alias("new"))
    )

    reach_desc_window = Window.partitionBy("order_date").orderBy(desc("reach"))
    day_offsets = sequence(
        lead("reach", default=0).over(reach_desc_window), col("reach") - 1
    )
    days_since_order = col("age")
    daily_counts = (
        customer_counts.select(
            "order_date",
            F.sum("customers").over(reach_desc_window).alias("customers"),
            F.sum("new").over(reach_desc_window).alias("new"),
            day_offsets.alias("ages"),
        )
        .withColumn("age", explode("ages"))
        .groupBy(date_add("order_date", days_since_order).alias("as_of_date"))
        .agg(
            F.sum(when(days_since_order == 0, col("new"))).alias("new_customers"),
            *[
                F.sum(when(days_since_order < days, col("customers"))).alias(
                    f"active_{days}d"
                )
                for days in ROLLING_WINDOW_DAYS
            ],
        )
    )
    date_span = customer_counts.agg(
        date_range(F.min("order_date"), F.max("order_date")).alias("days")
    )
    date_spine = date_span.select(explode("days").alias("as_of_date"))
    return date_spine.join(daily_counts, "as_of_date", "left").fillna(0)
