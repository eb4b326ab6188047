"""Silver views over a source directory, for jobs that don't need a persisted silver table.

Spark's column pruning ensures that unused columns are neither read nor parsed.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.silver.cleaning import clean_orders, returned_orders
from tallyhouse.silver.enrichment import enrich_orders, flag_returns
from tallyhouse.sources.tables import read_source


def read_raw_tables(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the raw, untyped orders, returns and people tables."""
    return (
        read_source(spark, source_dir, "raw_orders"),
        read_source(spark, source_dir, "raw_returns"),
        read_source(spark, source_dir, "raw_people"),
    )


def read_typed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_orders(read_source(spark, source_dir, "raw_orders"))


def read_returned_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return returned_orders(read_source(spark, source_dir, "raw_returns"))


def read_flagged_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read typed order lines with `is_returned`."""
    return flag_returns(
        read_typed_lines(spark, source_dir), read_returned_order_ids(spark, source_dir)
    )


def read_silver_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read typed order lines with `is_returned` and `regional_manager`."""
    return enrich_orders(*read_raw_tables(spark, source_dir))
