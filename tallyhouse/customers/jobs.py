"""Customer analytics jobs that read raw tables from a source directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.customers import activity, identity, value
from tallyhouse.silver.views import read_typed_lines
from tallyhouse.sources.tables import read_source


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return value.compute_rfm_scores(read_typed_lines(spark, source_dir))


def customer_order_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number each customer's orders, adding days since the previous order and cumulative sales."""
    return value.build_order_sequence(read_typed_lines(spark, source_dir))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute customer retention and sales by cohort (first order month)."""
    return activity.compute_cohort_retention(read_typed_lines(spark, source_dir))


def active_customers_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct customers over trailing 1-, 30- and 90-day windows for each date."""
    return activity.count_rolling_active_customers(read_typed_lines(spark, source_dir))


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link accounts that belong to the same customer by matching on name and postal code."""
    return identity.resolve_customer_identities(
        read_source(spark, source_dir, "raw_orders")
    )
