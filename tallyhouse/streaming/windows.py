"""Aggregate sales per region over a seven-day sliding window on order date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.money import total_or_zero
from tallyhouse.operators.filters import with_pushdown_barrier
from tallyhouse.operators.upsert import upsert
from tallyhouse.schemas import INGESTION_TIMESTAMP
from tallyhouse.silver.cleaning import clean_orders
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Draft, Warehouse
from tallyhouse.streaming.sink import create_idempotent_writer

WINDOW_TOTALS_TABLE = "gold_sliding_sales"
LATE_LINES_TABLE = "gold_sliding_sales_diverted"


def maintain_sliding_sales(
    warehouse: Warehouse,
    orders_df: DataFrame,
    window_days: int = 7,
    max_lag_days: int = 30,
) -> tuple[DataStreamWriter, DataStreamWriter]:
    """Return two writers: one upserts window totals, the other appends undated and late lines.

    Lateness is based on each line's own ingestion time. A watermark would base it on previously
    processed lines, making the totals depend on batch boundaries. The state holds one row per
    region and day, so it stays small without a watermark.
    """
    lines_df = with_pushdown_barrier(clean_orders(orders_df), "order_date")
    lag_days = date_diff(col(INGESTION_TIMESTAMP).cast("date"), "order_date")
    is_on_time = (lag_days <= max_lag_days).eqNullSafe(True)
    window = F.window(
        col("order_date").cast("timestamp_ntz"), f"{window_days} days", "1 day"
    )
    totals_df = (
        lines_df.filter(is_on_time)
        .groupBy("region", window)
        .agg(
            col("window.start").cast("date").alias("window_start"),
            count("*").alias("n_lines"),
            total_or_zero("sales").alias("total_sales"),
            total_or_zero("profit").alias("total_profit"),
        )
        .drop("window")
    )
    return (
        create_idempotent_writer(
            warehouse, WINDOW_TOTALS_TABLE, totals_df, _upsert_window_totals
        ).outputMode("update"),
        create_idempotent_writer(
            warehouse,
            LATE_LINES_TABLE,
            lines_df.filter(~is_on_time),
            _append_late_lines,
        ),
    )


def _upsert_window_totals(draft: Draft, batch: DataFrame) -> None:
    updates_df = materialize(batch)
    upsert(
        draft,
        WINDOW_TOTALS_TABLE,
        updates_df.select("region", "window_start"),
        updates_df,
    )


def _append_late_lines(draft: Draft, batch: DataFrame) -> None:
    draft.append(LATE_LINES_TABLE, batch)
