"""Consistency checks within and across feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    expr,
    isnull,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import order_period_columns
from tallyhouse.functions.money import Subtotal, exact_sum, total, total_or_zero
from tallyhouse.functions.text import equals_ignore_case
from tallyhouse.operators.filters import drop_nulls
from tallyhouse.operators.joins import semi_join, union_by_name
from tallyhouse.operators.ranking import percentile, with_cumulative_counts
from tallyhouse.schemas import INGESTED_AT, INGESTION_TIMESTAMP
from tallyhouse.silver.cleaning import deduplicate_managers, yes_notices

# Order-level fields, which should have the same value on every line of an order.
HEADER_FIELDS = [
    "order_date",
    "ship_mode",
    "customer_id",
    "segment",
    "postal_code",
    "region",
]


def reconcile_returns(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Assign a status to each order id in `returns`, flagging conflicts and unknown orders."""
    n_yes = count_if(equals_ignore_case("returned", "yes"))
    n_no = count_if(equals_ignore_case("returned", "no"))
    notices = returns.groupBy("order_id").agg(
        n_yes.alias("yes_notices"),
        n_no.alias("no_notices"),
        (count("*") - n_yes - n_no).alias("other_notices"),
    )
    orders = lines.groupBy("order_id").agg(count("*").alias("order_lines"))
    status = (
        when(isnull("order_id"), "no_order_id")
        .when(col("order_lines") == 0, "unknown_order")
        .when(col("yes_notices") == 0, "not_returned")
        .when(col("no_notices") > 0, "conflicting")
        .otherwise("returned")
    )
    joined = notices.join(orders, "order_id", "left").fillna({"order_lines": 0})
    return joined.withColumn("status", status)


def manager_coverage(lines: DataFrame, people: DataFrame) -> DataFrame:
    """Report managers, line count, sales and coverage status for each region in either table."""
    region_totals = lines.groupBy("region").agg(
        count("*").alias("n_lines"), exact_sum("sales").alias("sales")
    )
    status = (
        when(col("n_managers") > 1, "several_managers")
        .when(col("n_managers") == 0, "no_manager")
        .when(col("n_lines") == 0, "no_orders")
        .otherwise("ok")
    )
    return (
        union_by_name(
            [region_totals, deduplicate_managers(people), people.select("region")]
        )
        .groupBy("region")
        .agg(
            zeroifnull(F.max("n_managers")).alias("n_managers"),
            F.max("regional_manager").alias("regional_manager"),
            zeroifnull(F.max("n_lines")).alias("n_lines"),
            total(Subtotal("sales")).alias("total_sales"),
        )
        .withColumn("status", status)
    )


def find_header_conflicts(lines: DataFrame) -> DataFrame:
    """Return one row per order and header field with conflicting values, ignoring nulls."""
    headers = (
        lines.dropna(subset="order_id").select("order_id", *HEADER_FIELDS).distinct()
    )
    # Few orders have more than one distinct header, so filter to those before unpivoting.
    candidate_ids = (
        headers.groupBy("order_id").count().filter(col("count") > 1).select("order_id")
    )
    return (
        semi_join(headers, candidate_ids)
        .withColumn("order_date", col("order_date").cast("string"))
        .unpivot("order_id", HEADER_FIELDS, "field_name", "value")
        .distinct()
        .groupBy("order_id", "field_name")
        .agg(
            count("value").alias("distinct_values"),
            F.min("value").alias("lowest_value"),
            F.max("value").alias("highest_value"),
        )
        .filter(col("distinct_values") > 1)
    )


def late_arrivals(lines: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Report late-arriving lines and order-to-ingestion lag in days for each order month."""
    period_keys = ["order_year", "order_month"]
    lag = date_diff(col(INGESTION_TIMESTAMP).cast("date"), "order_date")
    histogram = (
        drop_nulls(lines, "order_date")
        .withColumns(order_period_columns())
        .groupBy(*period_keys, lag.alias("lag"))
        .agg(count("*").alias("lines"), exact_sum("sales").alias("sales"))
    )
    return (
        with_cumulative_counts(histogram, period_keys, "lag", "lines")
        .withColumn("is_late", col("lag") > late_after_days)
        .groupBy(*period_keys)
        .agg(
            F.sum("lines").alias("n_lines"),
            expr("sum(if(is_late, lines, 0))").alias("late_lines"),
            total_or_zero(Subtotal("sales"), where="is_late").alias("late_sales"),
            percentile("lag", 95).alias("p95_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )


def return_lags(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Report order counts and return lag statistics for each order month.

    The lag is the number of days from the order date to ingestion of the first "yes" return notice.
    An order's date is the earliest date on its lines; orders without a date are excluded.
    """
    period_keys = ["order_year", "order_month"]
    orders = (
        lines.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(F.min("order_date").alias("order_date"))
        .dropna(subset="order_date")
    )
    first_notices = (
        yes_notices(returns)
        .groupBy("order_id")
        .agg(F.min(INGESTED_AT).alias("noticed_at"))
    )
    lag = date_diff(col("noticed_at").cast("date"), "order_date")
    histogram = (
        orders.join(first_notices, "order_id", "left")
        .withColumns(order_period_columns())
        .groupBy(*period_keys, lag.alias("lag"))
        .count()
    )
    return (
        with_cumulative_counts(histogram, period_keys, "lag", "count")
        .groupBy(*period_keys)
        .agg(
            F.sum("count").alias("total_orders"),
            expr("sum(if(lag IS NULL, 0, count))").alias("returned_orders_distinct"),
            percentile("lag", 50).alias("median_lag_days"),
            percentile("lag", 95).alias("p95_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )
