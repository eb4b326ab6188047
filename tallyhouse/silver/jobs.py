"""Silver jobs that process the raw tables in a source directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.parsing import FEED_DATE_FORMAT, ISO_DATE_FORMAT
from tallyhouse.silver.backfill import (
    TYPED_LINES_TABLE,
    backfill,
    compare_monthly_totals,
    normalise_decimal_separators,
    write_typed_lines,
)
from tallyhouse.silver.changes import (
    deduplicate_deliveries,
    merge_changes,
    read_current_lines,
    init_current_lines,
)
from tallyhouse.silver.cleaning import clean_orders, deduplicate_managers
from tallyhouse.silver.enrichment import SILVER_TABLE, enrich_orders, write_silver
from tallyhouse.silver.filling import FILL_LOG_TABLE, write_filled_lines
from tallyhouse.silver.incremental import INCREMENTAL_SILVER_TABLE, load_increment
from tallyhouse.silver.preview import PREVIEW_COLUMNS, get_latest_lines
from tallyhouse.silver.views import (
    read_flagged_lines,
    read_raw_tables,
    read_returned_order_ids,
    read_typed_lines,
)
from tallyhouse.sources.tables import read_source
from tallyhouse.sources.warehouse import Warehouse


def silver_orders_cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast the date and numeric columns of raw order lines; unparseable values become null."""
    return read_typed_lines(spark, source_dir)


def silver_returns_cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate return notices to one row per returned order."""
    return read_returned_order_ids(spark, source_dir)


def silver_people_cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate managers to one per region, with the region's distinct manager count."""
    return deduplicate_managers(read_source(spark, source_dir, "raw_people"))


def silver_orders_with_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the `is_returned` flag to every typed order line."""
    return read_flagged_lines(spark, source_dir)


def silver_orders_enriched(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the silver table as a new version and read it back."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.publishing() as draft:
        write_silver(draft, *read_raw_tables(spark, source_dir))
    return warehouse.read(SILVER_TABLE)


def preview_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 20 latest order lines with their return flag and manager."""
    orders, returns, people = read_raw_tables(spark, source_dir)
    # The sort order doesn't depend on the joined columns, so apply the limit before joining.
    enriched = enrich_orders(get_latest_lines(clean_orders(orders)), returns, people)
    return get_latest_lines(enriched.select(*PREVIEW_COLUMNS))


def silver_latest_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate redelivered order lines, keeping the latest delivery of each."""
    return deduplicate_deliveries(read_source(spark, source_dir, "raw_orders"))


def silver_merge_changes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the current lines table as a single version."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.publishing() as draft:
        init_current_lines(draft, read_source(spark, source_dir, "raw_orders"))
    with warehouse.publishing() as draft:
        merge_changes(draft, read_source(spark, source_dir, "order_changes"))
    return read_current_lines(warehouse)


def silver_fill_dimensions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Impute missing locations and categories, publish the lines and return the fill log."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.publishing() as draft:
        write_filled_lines(draft, read_source(spark, source_dir, "raw_orders"))
    return warehouse.read(FILL_LOG_TABLE)


def silver_incremental_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cut_offs: Sequence[datetime] = (datetime(2024, 1, 1), datetime(2024, 10, 1)),
) -> DataFrame:
    """Load silver incrementally: one run per cut-off, then a final run for the remaining rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    bronze_tables = read_raw_tables(spark, source_dir)
    for until in (*cut_offs, None):
        with warehouse.publishing() as draft:
            load_increment(draft, *bronze_tables, until)
    return warehouse.read(INCREMENTAL_SILVER_TABLE).select(
        "row_id",
        "order_id",
        "order_date",
        "region",
        "regional_manager",
        "sales",
        "profit",
        "is_returned",
        "loaded_in",
        "flagged_in",
    )


def silver_backfill_dates(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start: datetime = datetime(2024, 10, 1),
    end: datetime = datetime(2024, 11, 1),
    date_formats: Sequence[str] = (FEED_DATE_FORMAT, ISO_DATE_FORMAT),
) -> DataFrame:
    """Backfill a load using additional date formats and compare monthly totals before and after."""
    orders = read_source(spark, source_dir, "raw_orders")
    return _reprocess(
        Warehouse(spark, warehouse_dir), orders, orders, start, end, date_formats
    )


def silver_backfill_amounts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start: datetime = datetime(2022, 8, 1),
    end: datetime = datetime(2022, 9, 1),
) -> DataFrame:
    """Backfill a load that used decimal commas and compare monthly totals before and after."""
    warehouse = Warehouse(spark, warehouse_dir)
    orders = read_source(spark, source_dir, "raw_orders")
    corrected_orders = normalise_decimal_separators(orders)
    return _reprocess(
        warehouse, orders, corrected_orders, start, end, [FEED_DATE_FORMAT]
    )


def _reprocess(
    warehouse: Warehouse,
    orders: DataFrame,
    corrected_orders: DataFrame,
    start: datetime,
    end: datetime,
    date_formats: Sequence[str],
) -> DataFrame:
    if TYPED_LINES_TABLE not in warehouse.tables():
        with warehouse.publishing() as draft:
            write_typed_lines(draft, orders)
    before = warehouse.read(TYPED_LINES_TABLE)
    with warehouse.publishing() as draft:
        backfill(draft, corrected_orders, start, end, date_formats)
    return compare_monthly_totals(before, warehouse.read(TYPED_LINES_TABLE))
