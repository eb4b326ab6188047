"""Streaming jobs that replay the feeds of a source folder into a warehouse.

For each delivery the stream resumes from its checkpoint, processes the available data and stops.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.bronze.feeds import ORDERS
from tallyhouse.schemas import INGESTED_AT, ORDER_COLUMNS
from tallyhouse.silver.changes import read_current_lines, init_current_lines
from tallyhouse.silver.enrichment import SILVER_TABLE
from tallyhouse.silver.views import read_raw_tables
from tallyhouse.sources.tables import read_source
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import lines, regional, returns, windows
from tallyhouse.streaming.replay import FileStreamReplay


def stream_bronze_ingestion(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest arriving order files into bronze exactly once and return per-file load statistics."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay = FileStreamReplay(warehouse, "bronze_ingestion")
    landing_dir = replay.of_files(read_source(spark, source_dir, ORDERS.archive))
    replay.run(lines.ingest_bronze_files(warehouse, landing_dir, ORDERS))
    non_null_count = sum(count(name) for name in ORDER_COLUMNS)
    order_stats = (
        warehouse.read(ORDERS.table)
        .groupBy("file_name", "order_id")
        .agg(count("*").alias("rows"), non_null_count.alias("filled"))
    )
    return order_stats.groupBy("file_name").agg(
        F.sum("rows").alias("loaded_rows"),
        count("order_id").alias("distinct_orders"),
        (F.sum("rows") * len(ORDER_COLUMNS) - F.sum("filled")).alias("null_fields"),
    )


def stream_silver_enrichment(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cast and enrich order lines as they arrive, and append them to silver."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay = FileStreamReplay(warehouse, "silver_enrichment")
    orders, return_notices, people = read_raw_tables(spark, source_dir)
    replay.run(
        lines.enrich_order_lines(
            warehouse, *replay.of_tables(orders), return_notices, people
        )
    )
    return warehouse.read(SILVER_TABLE)


def stream_drop_redeliveries(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate order lines from an at-least-once feed, even if redelivered months later."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay = FileStreamReplay(warehouse, "drop_redeliveries")
    orders = read_source(spark, source_dir, "raw_orders")
    replay.run(lines.drop_redeliveries(warehouse, *replay.of_tables(orders)))
    return warehouse.read(lines.FIRST_DELIVERIES_TABLE).select(*ORDER_COLUMNS)


def stream_merge_changes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply a stream of out-of-order corrections and cancellations to the stored order lines."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay = FileStreamReplay(warehouse, "merge_changes")
    with warehouse.publishing() as draft:
        init_current_lines(draft, read_source(spark, source_dir, "raw_orders"))
    changes = read_source(spark, source_dir, "order_changes")
    replay.run(lines.apply_changes(warehouse, *replay.of_tables(changes)))
    return read_current_lines(warehouse)


def stream_gold_regional_performance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the regional mart from streams of order lines and return notices."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay = FileStreamReplay(warehouse, "gold_regional_performance")
    orders, return_notices, people = read_raw_tables(spark, source_dir)
    streams = replay.of_tables(
        orders.select(*regional.LINE_COLUMNS, INGESTED_AT), return_notices
    )
    replay.run(regional.maintain_regional_mart(warehouse, *streams, people))
    return regional.read_live_mart(warehouse)


def stream_sliding_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate regional sales over sliding seven-day windows and route late data separately."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay = FileStreamReplay(warehouse, "sliding_sales")
    orders = read_source(spark, source_dir, "raw_orders")
    replay.run(*windows.maintain_sliding_sales(warehouse, *replay.of_tables(orders)))
    return warehouse.read(windows.WINDOW_TOTALS_TABLE)


def stream_returns_match(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join the return notice stream to the order line stream, including unmatched notices."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay = FileStreamReplay(warehouse, "returns_match")
    orders, return_notices, _ = read_raw_tables(spark, source_dir)
    streams = replay.of_tables(orders.select(*returns.LINE_COLUMNS), return_notices)
    replay.run(returns.match_returns(warehouse, *streams))
    return warehouse.read(returns.MATCHES_TABLE)
