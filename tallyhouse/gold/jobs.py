"""Gold jobs over the raw tables of a source folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.gold import bridge, cubes, marts, orders, rankings, trends
from tallyhouse.gold.marts import CATEGORY_MART, MONTHLY_MART, REGIONAL_MART
from tallyhouse.gold.refresh import INCREMENTAL_REGIONAL_MART, refresh_regional_mart
from tallyhouse.silver.enrichment import write_silver
from tallyhouse.silver.incremental import load_increment
from tallyhouse.silver.views import (
    read_raw_tables,
    read_returned_order_ids,
    read_silver_lines,
    read_typed_lines,
)
from tallyhouse.sources.tables import read_source
from tallyhouse.sources.warehouse import Warehouse


def gold_sales_by_category(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish sales, profit, discount and orders per sub-category, most profitable first."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.overwrite(
        CATEGORY_MART, marts.sales_by_category(read_typed_lines(spark, source_dir))
    )
    return marts.read_mart(warehouse, CATEGORY_MART)


def gold_regional_performance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish sales, profit, orders and returns per region and month, newest first."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.overwrite(REGIONAL_MART, _build_regional_mart(spark, source_dir))
    return marts.read_mart(warehouse, REGIONAL_MART)


def gold_aggregation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish silver, then both marts together, and return control totals for all three."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.publishing() as draft:
        write_silver(draft, *read_raw_tables(spark, source_dir))
    with warehouse.publishing() as draft:
        marts.write_gold(draft)
    return marts.control_totals(warehouse)


def preview_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten rows of each mart."""
    combined_marts = marts.stacked_marts(
        marts.sales_by_category(read_typed_lines(spark, source_dir)),
        _build_regional_mart(spark, source_dir),
    )
    return marts.leading_rows(combined_marts.drop("returned_orders_distinct"))


def gold_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_build_until: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Build the regional mart up to a load-time cutoff, then refresh months affected by later rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    bronze_tables = read_raw_tables(spark, source_dir)
    for cutoff in (first_build_until, None):
        with warehouse.publishing() as draft:
            load_increment(draft, *bronze_tables, cutoff)
        refresh_regional_mart(warehouse)
    return warehouse.read(INCREMENTAL_REGIONAL_MART)


def gold_monthly_performance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the company-wide monthly mart, with year-to-date sales and comparisons."""
    returned_ids = read_returned_order_ids(spark, source_dir)
    monthly_mart = trends.monthly_performance(
        read_typed_lines(spark, source_dir), returned_ids
    )
    return Warehouse(spark, warehouse_dir).overwrite(MONTHLY_MART, monthly_mart)


def gold_manager_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the regional managers each quarter by profit net of returns."""
    return trends.manager_ranking(read_silver_lines(spark, source_dir))


def gold_daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a gap-filled daily sales series per region, with rolling totals and spike detection."""
    return trends.daily_trend(read_typed_lines(spark, source_dir))


def gold_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate order lines to one row per order."""
    returned_ids = read_returned_order_ids(spark, source_dir)
    return orders.summarize_orders(read_typed_lines(spark, source_dir), returned_ids)


def gold_return_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report return rates, and sales and profit net of returns, per sub-category and year."""
    returned_ids = read_returned_order_ids(spark, source_dir)
    return orders.compute_return_rates(
        read_typed_lines(spark, source_dir), returned_ids
    )


def gold_discount_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize discount bands to show where each sub-category becomes unprofitable."""
    return orders.summarize_discount_bands(read_typed_lines(spark, source_dir))


def gold_shipping_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report typical and worst-case days from order to shipment per region and ship mode."""
    return orders.summarize_shipping_times(read_typed_lines(spark, source_dir))


def gold_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precompute totals for every combination of region, segment, category and year filters."""
    return cubes.build_sales_cube(read_typed_lines(spark, source_dir))


def gold_geography_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute totals at the company, country, state and city levels."""
    return cubes.build_geography_rollup(read_typed_lines(spark, source_dir))


def gold_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the five most and five least profitable products per region and year."""
    return rankings.rank_products_by_profit(read_typed_lines(spark, source_dir))


def gold_product_abc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all products by sales and assign an ABC classification."""
    return rankings.classify_products_abc(read_typed_lines(spark, source_dir))


def gold_sales_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down each sub-category's year-over-year sales change by volume, price and assortment."""
    return bridge.build_sales_bridge(read_typed_lines(spark, source_dir))


def _build_regional_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.regional_performance_of_lines(
        read_typed_lines(spark, source_dir),
        read_returned_order_ids(spark, source_dir),
        read_source(spark, source_dir, "raw_people"),
    )
