"""Backfills for loads whose values arrived in an unexpected format."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, regexp_replace

from tallyhouse.functions.dates import order_period_columns, in_time_range
from tallyhouse.functions.money import total_or_zero
from tallyhouse.schemas import INGESTION_TIMESTAMP, ORDER_TYPES
from tallyhouse.silver.cleaning import clean_orders, with_load_time
from tallyhouse.silver.layout import BY_LOAD_MONTH
from tallyhouse.sources.pruning import select_loads
from tallyhouse.sources.warehouse import Draft, repartition_for_write, needs_repartition

TYPED_LINES_TABLE = "silver_orders_typed"


def write_typed_lines(draft: Draft, orders: DataFrame) -> None:
    """Overwrite the typed lines table, partitioned by load month to keep backfills cheap."""
    lines = _cluster_by_load_month(clean_orders(orders))
    draft.overwrite(TYPED_LINES_TABLE, lines, partition_by=BY_LOAD_MONTH)


def backfill(
    draft: Draft,
    orders: DataFrame,
    start: datetime,
    end: datetime,
    date_formats: Sequence[str],
) -> None:
    """Reprocess the bronze rows ingested from `start` until `end` and replace their stored lines.

    Only the monthly partitions in that range are read and rewritten. The operation is idempotent.
    """
    table = TYPED_LINES_TABLE
    in_range = in_time_range(INGESTION_TIMESTAMP, start, end)
    partitions = draft.partitions_of(table, draft.read(table).filter(in_range))
    unchanged = draft.read(table, partitions).filter(~in_range)
    reprocessed = clean_orders(
        select_loads(with_load_time(orders), in_range), date_formats
    )
    draft.replace_partitions(
        table, partitions, unchanged.unionByName(_cluster_by_load_month(reprocessed))
    )


def _cluster_by_load_month(lines: DataFrame) -> DataFrame:
    """Cluster lines by load month to avoid the sort a task needs when writing many months.

    Bronze data already clustered by load is not shuffled. Interleaved loads are shuffled once.
    """
    return (
        repartition_for_write(lines, BY_LOAD_MONTH)
        if needs_repartition(lines, BY_LOAD_MONTH)
        else lines
    )


def normalise_decimal_separators(orders: DataFrame) -> DataFrame:
    """Replace the decimal comma in raw amounts such as `12,50` with a point.

    Values such as `1,204` are left unchanged because the comma may be a thousands separator.
    """
    amount_columns = [name for name, dtype in ORDER_TYPES.items() if dtype == "double"]
    return orders.withColumns(
        {
            name: regexp_replace(name, r",(?=[0-9]{1,2} *\z)", ".")
            for name in amount_columns
        }
    )


def compare_monthly_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare line counts and sales per order month between two snapshots of the table."""
    is_after = col("is_after")
    return (
        before.withColumn("is_after", lit(False))
        .unionByName(after.withColumn("is_after", lit(True)))
        .withColumns(order_period_columns())
        .groupBy("order_year", "order_month")
        .agg(
            count_if(~is_after).alias("lines_before"),
            count_if(is_after).alias("lines_after"),
            total_or_zero("sales", where="NOT is_after").alias("sales_before"),
            total_or_zero("sales", where="is_after").alias("sales_after"),
        )
    )
