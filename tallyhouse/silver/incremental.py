"""Incremental loading of the silver table."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tallyhouse.functions.dates import in_time_range
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.upsert import rewrite_partitions
from tallyhouse.schemas import INGESTION_TIMESTAMP
from tallyhouse.silver.cleaning import returned_orders, with_load_time
from tallyhouse.silver.enrichment import enrich_orders
from tallyhouse.silver.layout import BY_ORDER_MONTH
from tallyhouse.sources.pruning import select_loads
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Draft, repartition_for_write

INCREMENTAL_SILVER_TABLE = "silver_orders_incremental"


def load_increment(
    draft: Draft,
    orders: DataFrame,
    returns: DataFrame,
    people: DataFrame,
    until: datetime | None = None,
) -> None:
    """Load the bronze rows ingested since the last run and before `until` (default: no limit).

    New lines are appended. Existing lines of newly returned orders are flagged, rewriting only the
    affected monthly partitions. `loaded_in` and `flagged_in` record the 1-based run number of each
    event.

    Watermarks are committed with the table, so retrying a committed run is a no-op. Orders and
    returns have separate watermarks, so one feed may lag behind the other. The row count before
    each watermark is also stored. If it changes, for example because a load was still arriving
    during the last run, the table is fully rebuilt.
    """
    table = INCREMENTAL_SILVER_TABLE
    state = draft.properties(table)
    orders = with_load_time(orders)
    returns = with_load_time(returns)
    orders_from, orders_until, order_counts = _get_load_window(
        orders, state.get("orders_until"), until
    )
    returns_from, returns_until, return_counts = _get_load_window(
        returns, state.get("returns_until"), until
    )
    start_counts, end_counts = map(list, zip(order_counts, return_counts))
    is_incremental = state.get("rows_counted") == start_counts
    if is_incremental and (orders_from, returns_from) == (orders_until, returns_until):
        return
    run = state.get("runs", 0) + 1
    if not is_incremental:
        orders_from = None

    new_orders = select_loads(
        orders, in_time_range(INGESTION_TIMESTAMP, orders_from, orders_until)
    )
    notices = returns.filter(in_time_range(INGESTION_TIMESTAMP, None, returns_until))
    new_lines = enrich_orders(new_orders, notices, people).withColumns(
        {"loaded_in": lit(run), "flagged_in": when(col("is_returned"), run)}
    )
    if is_incremental:
        new_notices = notices.filter(
            in_time_range(INGESTION_TIMESTAMP, returns_from, None)
        )
        to_flag = materialize(
            returned_orders(new_notices).withColumn("is_returned", lit(False))
        )
        rewrite_partitions(
            draft, table, to_flag, partial(_flag_new_returns, run=run), new_lines
        )
    else:
        draft.overwrite(
            table,
            repartition_for_write(new_lines, BY_ORDER_MONTH),
            partition_by=BY_ORDER_MONTH,
        )
    draft.set_properties(
        table,
        orders_until=str(orders_until),
        returns_until=str(returns_until),
        rows_counted=end_counts,
        runs=run,
    )


def _flag_new_returns(lines: DataFrame, to_flag: DataFrame, run: int) -> DataFrame:
    joined = null_safe_join(
        lines, to_flag.withColumn("noticed_in", lit(run)), to_flag.columns
    )
    flagged_in = coalesce("flagged_in", "noticed_in")
    return joined.withColumns(
        {"is_returned": flagged_in.isNotNull(), "flagged_in": flagged_in}
    ).drop("noticed_in")


def _get_load_window(
    df: DataFrame, watermark: str | None, until: datetime | None
) -> tuple[datetime, datetime, tuple[int, int]]:
    """Return the start and end of a feed's load window, and the row count before each bound.

    The window runs from `watermark` to `until`, or to just after the latest row by default.
    """
    start = datetime.fromisoformat(watermark) if watermark else datetime.min
    max_timestamp, count_before_start, count_before_end = df.agg(
        F.max(INGESTION_TIMESTAMP),
        count_if(in_time_range(INGESTION_TIMESTAMP, None, start)),
        count_if(in_time_range(INGESTION_TIMESTAMP, None, until and max(start, until))),
    ).first()
    if until is None:
        until = max_timestamp + timedelta(microseconds=1) if max_timestamp else start
    return start, max(start, until), (count_before_start, count_before_end)
