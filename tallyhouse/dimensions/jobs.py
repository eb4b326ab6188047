"""Dimension jobs over the raw tables of a source folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.dimensions import current, histories, star
from tallyhouse.gold.marts import sales_by_category
from tallyhouse.silver.views import read_flagged_lines, read_typed_lines
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_source
from tallyhouse.sources.warehouse import Warehouse

PRODUCTS_TABLE = "product_dimension"
CUSTOMER_HISTORY_TABLE = "customer_history"
MANAGER_HISTORY_TABLE = "manager_history"


def dimension_spelling_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map case and spacing variants of dimension values to one standard spelling."""
    return current.build_spelling_map(read_source(spark, source_dir, "raw_orders"))


def conformed_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the category mart with standardized spellings so that variants are grouped together."""
    lines = read_typed_lines(spark, source_dir)
    columns = ["category", "sub_category"]
    spelling_map = materialize(current.build_spelling_map(lines, columns))
    return sales_by_category(
        current.standardize_spellings(lines, spelling_map, columns)
    )


def product_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish one current record per product, from lines with changing names and categories."""
    products = current.get_current_products(read_typed_lines(spark, source_dir))
    return Warehouse(spark, warehouse_dir).overwrite(PRODUCTS_TABLE, products)


def customer_segment_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a slowly changing dimension that tracks each customer's segment over time."""
    history = histories.build_segment_history(read_typed_lines(spark, source_dir))
    return Warehouse(spark, warehouse_dir).overwrite(CUSTOMER_HISTORY_TABLE, history)


def manager_tenure_performance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish manager tenures and attribute sales to the region's manager as of the order date."""
    tenures = histories.build_manager_tenures(
        read_source(spark, source_dir, "people_editions")
    )
    stored_tenures = Warehouse(spark, warehouse_dir).overwrite(
        MANAGER_HISTORY_TABLE, tenures
    )
    return histories.compute_tenure_performance(
        stored_tenures, read_typed_lines(spark, source_dir)
    )


def star_schema_export(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the order lines as a star schema and return the facts joined to their dimensions."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.publishing() as draft:
        star.write_star_schema(draft, read_flagged_lines(spark, source_dir))
    return star.read_star_schema(warehouse)
