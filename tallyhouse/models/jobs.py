"""Model jobs that run on the raw tables in a source directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, right

from tallyhouse.models.categories import predict_sub_categories
from tallyhouse.models.customers import (
    cluster_customers,
    predict_repurchase_probability,
)
from tallyhouse.models.forecast import forecast_sales
from tallyhouse.models.pricing import fit_discount_response, estimate_profit
from tallyhouse.models.recommendations import recommend_products
from tallyhouse.models.returns import predict_return_risk
from tallyhouse.silver.views import read_returned_order_ids, read_typed_lines
from tallyhouse.sources.tables import read_source

TRAIN_UNTIL = date(2024, 1, 1)


def return_risk_model(
    spark: SparkSession, source_dir: str, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Train a return risk model on orders before `train_until` and score the newer orders."""
    returned_ids = read_returned_order_ids(spark, source_dir)
    return predict_return_risk(
        read_typed_lines(spark, source_dir), returned_ids, train_until
    )


def profit_estimate_model(
    spark: SparkSession, source_dir: str, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Estimate line profit from sales, discount and product, for imputation and outlier checks."""
    return estimate_profit(read_typed_lines(spark, source_dir), train_until)


def discount_response_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress quantity ordered on discount for each sub-category."""
    return fit_discount_response(read_typed_lines(spark, source_dir))


def monthly_sales_forecast(
    spark: SparkSession, source_dir: str, year: int = TRAIN_UNTIL.year
) -> DataFrame:
    """Forecast a year's monthly sales per category, alongside actual sales."""
    return forecast_sales(read_typed_lines(spark, source_dir), year)


def customer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customers into five clusters by recency, order count and spending."""
    return cluster_customers(read_typed_lines(spark, source_dir))


def customer_repurchase_model(
    spark: SparkSession,
    source_dir: str,
    start: date = date(2024, 7, 1),
    end: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict which customers will order again in [`start`, `end`) and which may churn."""
    return predict_repurchase_probability(
        read_typed_lines(spark, source_dir), start, end
    )


def product_recommendations(
    spark: SparkSession, source_dir: str, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Recommend ten products that each customer hasn't purchased yet."""
    return recommend_products(read_typed_lines(spark, source_dir), train_until)


def product_category_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict products' sub-categories from their names; ids ending in 0 or 5 are held out."""
    held_out = right("product_id", lit(1)).isin("0", "5")
    return predict_sub_categories(
        read_source(spark, source_dir, "raw_orders"), held_out
    )
