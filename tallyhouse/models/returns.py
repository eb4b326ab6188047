"""Order return risk prediction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_diff, log, when

from tallyhouse.functions.text import folded
from tallyhouse.models.probability import with_probability
from tallyhouse.silver.enrichment import flag_orders
from tallyhouse.sources.scratch import materialize

SLOW_SHIPPING_DAYS = 7


def predict_return_risk(
    lines: DataFrame, returned_ids: DataFrame, train_until: date
) -> DataFrame:
    """Score orders dated `train_until` or later with a model trained on earlier orders.

    The features are an order's size, discount, shipping delay, ship mode, segment, and product
    categories and sub-categories.
    """
    categorical_aggs = {
        "ship_mode": F.max("ship_mode"),
        "segment": F.max("segment"),
        "first_category": F.min("category"),
        "last_category": F.max("category"),
        "first_sub_category": F.min("sub_category"),
        "last_sub_category": F.max("sub_category"),
    }
    discount = col("discount")
    summaries = (
        lines.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            count("*").alias("n_lines"),
            avg(when(discount.between(0, 1), discount)).alias("discount"),
            F.max(date_diff("ship_date", "order_date")).alias("delay"),
            *[expr.alias(name) for name, expr in categorical_aggs.items()],
        )
    )
    orders = materialize(flag_orders(summaries, returned_ids))
    features = {
        "size": F.round(log("n_lines"), 1),
        "discount": F.round(discount, 1),
        "is_slow": (col("delay") > SLOW_SHIPPING_DAYS).cast("double"),
        **{name: folded(name) for name in categorical_aggs},
    }
    is_training = col("order_date") < train_until
    return with_probability(
        orders.filter(~is_training),
        orders.filter(is_training),
        features,
        "is_returned",
        "return_probability",
    ).select("order_id", "is_returned", "return_probability")
