"""Customer value metrics: RFM (recency, frequency, monetary) scores and order sequences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, date_diff, expr, lit, when

from tallyhouse.functions.money import total_cents, total_or_zero
from tallyhouse.operators.filters import drop_nulls
from tallyhouse.operators.running import with_preceding_aggregates
from tallyhouse.sources.scratch import materialize

SCORE_LEVELS = 5


def compute_rfm_metrics(lines: DataFrame) -> DataFrame:
    """Compute recency, order count and total sales per customer.

    Recency is the number of days from the customer's last order to the dataset's latest order.
    """
    customers = materialize(
        drop_nulls(lines, "customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            count_distinct("order_id").alias("total_orders"),
            total_or_zero("sales").alias("total_sales"),
        )
    )
    max_order_date = customers.agg(F.max("last_order_date")).first()[0]
    recency = date_diff(lit(max_order_date).cast("date"), "last_order_date")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "total_orders", "total_sales"
    )


def compute_rfm_scores(lines: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the fraction of customers who rank strictly lower.

    Instead of ranking individual customers, derive each score's lower bound from a histogram per
    metric and apply those few thresholds to all customers, so ties add no extra cost.
    """
    customers = compute_rfm_metrics(lines)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("total_orders"),
        "m_score": col("total_sales"),
    }
    histograms = (
        customers.select(
            [metric.cast("double").alias(name) for name, metric in metrics.items()]
        )
        .unpivot([], None, "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    score_expr = expr(f"{SCORE_LEVELS} * worse div {max(customers.count(), 1)}") + 1
    thresholds = (
        with_preceding_aggregates(
            histograms, ["merit"], ["measure"], sums={"worse": "count"}
        )
        .groupBy("measure", score_expr.alias("score"))
        .agg(F.min("merit").alias("from_merit"))
        .orderBy("score")
        .collect()
    )
    scores = dict.fromkeys(metrics, lit(1))
    for measure, score, lower_bound in thresholds:
        scores[measure] = when(metrics[measure] >= lower_bound, score).otherwise(
            scores[measure]
        )
    return customers.withColumns(scores)


def build_order_sequence(lines: DataFrame) -> DataFrame:
    """Number each customer's orders by date, adding days between orders and cumulative sales."""
    orders = (
        drop_nulls(lines, "customer_id", "order_id", "order_date")
        .groupBy("customer_id", "order_id")
        .agg(
            F.min("order_date").alias("order_date"), total_cents("sales").alias("cents")
        )
    )
    sequenced_orders = with_preceding_aggregates(
        orders,
        ["order_date", "order_id"],
        ["customer_id"],
        sums={"orders_before": lit(1), "cents_before": "cents"},
        maxima={"previous_date": "order_date"},
    )
    return sequenced_orders.select(
        "customer_id",
        "order_id",
        "order_date",
        (col("orders_before") + 1).alias("order_no"),
        (col("cents") / 100).alias("order_sales"),
        date_diff("order_date", "previous_date").alias("days_since_previous"),
        ((col("cents_before") + col("cents")) / 100).alias("lifetime_sales"),
    )
