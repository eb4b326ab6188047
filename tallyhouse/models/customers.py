"""Customer repurchase prediction and clustering."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    date_diff,
    expr,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tallyhouse.customers.activity import order_days
from tallyhouse.customers.value import compute_rfm_metrics
from tallyhouse.models.probability import with_probability
from tallyhouse.session import map_concurrently
from tallyhouse.sources.scratch import materialize


def predict_repurchase_probability(
    lines: DataFrame, start: date, end: date
) -> DataFrame:
    """Predict the probability that each customer seen before `start` orders in [`start`, `end`).

    The model trains on the equally long period ending at `start`, with features as of that period's
    beginning. The returned `ordered_again` is the actual outcome and doesn't affect the prediction.
    """
    customer_days = materialize(order_days(lines))
    horizon = end - start
    features = {
        "silence": log("days_silent"),
        "tenure": log("days_known"),
        "frequency": log("order_days"),
        "recent_frequency": log1p("recent_order_days"),
        "orders_missed": log1p(
            col("order_days") * col("days_silent") / col("days_known")
        ),
    }
    return with_probability(
        _customer_features_as_of(customer_days, start, horizon),
        _customer_features_as_of(customer_days, start - horizon, horizon),
        {name: F.round(feature, 1) for name, feature in features.items()},
        "ordered_again",
        "repurchase_probability",
    ).select(
        "customer_id", "last_order_date", "ordered_again", "repurchase_probability"
    )


def cluster_customers(
    lines: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return customer RFM metrics with a k-means cluster fitted on their standardised logarithms.

    The default k-means|| initialisation favours outliers such as the guest account and may give
    each its own cluster. Random initialisation is also tried, and the lower-cost model is kept.
    """
    customers = compute_rfm_metrics(lines)
    # An amount with hundreds of digits parses as infinity, which k-means rejects.
    log_metrics = [
        expr(f"log1p(least(greatest({x}, 0), 1e308))") for x in customers.columns[1:]
    ]
    moments = customers.agg(
        *[struct(avg(x), stddev_pop(x)) for x in log_metrics]
    ).first()
    standardised = [
        (x - mean) / stddev for x, (mean, stddev) in zip(log_metrics, moments) if stddev
    ]
    if not standardised:
        return customers.withColumn("cluster", lit(0))
    points = customers.withColumn("features", array_to_vector(array(*standardised)))

    def fit(init_mode: str) -> KMeansModel:
        return KMeans(
            k=n_clusters, initMode=init_mode, seed=seed, maxIter=50, tol=0.005
        ).fit(points)

    models = map_concurrently(lines.sparkSession, fit, ["k-means||", "random"])
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.setPredictionCol("cluster").transform(points).drop("features")


def _customer_features_as_of(
    customer_days: DataFrame, as_of: date, horizon: timedelta
) -> DataFrame:
    """Return each customer's features before `as_of`, and whether they ordered within `horizon`."""
    order_date = col("order_date")
    is_past = order_date < as_of
    last_order = F.max(when(is_past, order_date))
    return (
        customer_days.groupBy("customer_id")
        .agg(
            last_order.alias("last_order_date"),
            date_diff(lit(as_of), last_order).alias("days_silent"),
            date_diff(lit(as_of), F.min(order_date)).alias("days_known"),
            count_if(is_past).alias("order_days"),
            count_if(is_past & (order_date >= as_of - horizon)).alias(
                "recent_order_days"
            ),
            bool_or(~is_past & (order_date < as_of + horizon)).alias("ordered_again"),
        )
        .filter(col("order_days") > 0)
    )
