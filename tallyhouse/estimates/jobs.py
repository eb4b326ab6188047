"""Estimation and sampling jobs over the raw tables of a source folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.estimates import sketches
from tallyhouse.estimates.sampling import sample_orders
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.silver.views import read_typed_lines
from tallyhouse.sources.tables import read_source
from tallyhouse.sources.warehouse import Warehouse

SKETCHES_TABLE = "monthly_sketches"
SAMPLED_ORDERS_TABLE = "sampled_orders"
EXTRACT_TABLE = "sampled_order_lines"


def approx_distinct_rollup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store HyperLogLog sketches per region and month and estimate distinct counts from them."""
    monthly_sketches = sketches.monthly_sketches(read_typed_lines(spark, source_dir))
    stored_sketches = Warehouse(spark, warehouse_dir).overwrite(
        SKETCHES_TABLE, monthly_sketches
    )
    return sketches.roll_up_distinct_counts(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate order value percentiles per segment and year."""
    return sketches.estimate_order_value_quantiles(read_typed_lines(spark, source_dir))


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the customers, products, orders and postal codes on at least 0.5% of the lines."""
    return sketches.find_heavy_hitters(read_source(spark, source_dir, "raw_orders"))


def sample_orders_extract(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample 5% of each region's orders and publish them and their lines with sampling weights."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines = read_typed_lines(spark, source_dir)
    with warehouse.publishing() as draft:
        draft.overwrite(SAMPLED_ORDERS_TABLE, sample_orders(lines, seed))
        weights = draft.read(SAMPLED_ORDERS_TABLE).select("order_id", "weight")
        draft.overwrite(
            EXTRACT_TABLE, null_safe_join(lines, weights, ["order_id"], "inner")
        )
    return warehouse.read(SAMPLED_ORDERS_TABLE)
