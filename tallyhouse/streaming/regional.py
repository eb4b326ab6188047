"""Incremental updates to the regional mart from streams of order lines and return notices.

Sums are additive across batches. Distinct and returned order counts aren't: an order may span
batches, and its return notice may arrive before or after its lines. So a state table keeps compact
aggregates per order and batch, and each batch computes deltas from the state of its own orders.
The state table is range-partitioned by order_id, so a late line only needs its own partition read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import order_period_columns
from tallyhouse.functions.money import Subtotal, exact_sum, round_subtotal
from tallyhouse.gold.marts import REGIONAL_KEY
from tallyhouse.operators.joins import null_safe_join, semi_join, union_by_name
from tallyhouse.operators.upsert import upsert
from tallyhouse.silver.cleaning import cast_columns, yes_notices
from tallyhouse.silver.enrichment import assign_managers
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Draft, Warehouse, repartition_for_write
from tallyhouse.streaming.sink import get_state_partitioning, create_idempotent_writer

LIVE_REGIONAL_MART = "gold_regional_live"
ORDER_STATE_TABLE = "gold_regional_live_ledger"
# The order line columns that the mart requires.
LINE_COLUMNS = ("order_id", "order_date", "region", "sales", "profit")

_COUNT_COLUMNS = ("total_orders", "returned_orders", "returned_orders_distinct")
# The mart also stores unrounded sums, so later batches can add to them without rounding error.
_EXACT_SUM_COLUMNS = (Subtotal("exact_sales"), Subtotal("exact_profit"))


def maintain_regional_mart(
    warehouse: Warehouse, orders: DataFrame, returns: DataFrame, people: DataFrame
) -> DataStreamWriter:
    """Upsert the mart rows affected by each batch of the two streams, never dropping late data."""
    lines = cast_columns(orders.select(*LINE_COLUMNS)).withColumns(
        order_period_columns()
    )
    events = union_by_name(
        [
            lines.selectExpr(
                "order_id", *REGIONAL_KEY, "sales", "profit", "false AS is_notice"
            ),
            yes_notices(returns).selectExpr("order_id", "true AS is_notice"),
        ]
    )

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        updates = materialize(_compute_mart_deltas(_update_order_state(draft, batch)))
        affected_keys = updates.select(*REGIONAL_KEY)
        if draft.has(LIVE_REGIONAL_MART):
            existing = semi_join(draft.read(LIVE_REGIONAL_MART), affected_keys)
            updates = updates.unionByName(existing.select(updates.columns))
        upsert(
            draft,
            LIVE_REGIONAL_MART,
            affected_keys,
            _aggregate_mart_rows(updates, people),
        )

    return create_idempotent_writer(warehouse, LIVE_REGIONAL_MART, events, upsert_batch)


def read_live_mart(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(LIVE_REGIONAL_MART).drop(*_EXACT_SUM_COLUMNS)


def _update_order_state(draft: Draft, batch: DataFrame) -> DataFrame:
    """Append the batch's state rows; return them (`is_new`) with their orders' prior state."""
    table = ORDER_STATE_TABLE
    order_ids = batch.select("order_id").dropna()
    partition_expr = get_state_partitioning(draft, table, order_ids, "order_id")
    prior_state = draft.read_near(table, order_ids) if draft.has(table) else None
    order_totals = batch.groupBy("order_id", *REGIONAL_KEY, "is_notice").agg(
        count("*").alias("n_lines"),
        exact_sum("sales").alias("exact_sales"),
        exact_sum("profit").alias("exact_profit"),
    )
    new_state = draft.append(
        table, repartition_for_write(order_totals, partition_expr), partition_expr
    )
    state_dfs = [new_state.withColumn("is_new", lit(True))]
    if prior_state is not None:
        prior_counts = prior_state.dropna(subset="order_id").drop(*_EXACT_SUM_COLUMNS)
        state_dfs.append(
            semi_join(prior_counts, new_state.select("order_id")).withColumn(
                "is_new", lit(False)
            )
        )
    return union_by_name(state_dfs)


def _compute_mart_deltas(order_state: DataFrame) -> DataFrame:
    """Compute the delta that the new state rows contribute to each mart row."""
    is_old = ~col("is_new")
    returns = (
        order_state.filter("is_notice")
        .groupBy("order_id")
        .agg(bool_or(is_old).alias("known"))
    )
    orders = (
        order_state.filter(~col("is_notice"))
        .groupBy("order_id", *REGIONAL_KEY)
        .agg(
            F.sum("n_lines").alias("lines"),
            F.sum(when(is_old, col("n_lines")).otherwise(0)).alias("old_lines"),
            *[exact_sum(name).alias(name) for name in _EXACT_SUM_COLUMNS],
        )
    )
    returned_lines = when(isnotnull("known"), col("lines")).otherwise(0)
    prior_returned_lines = when(col("known"), col("old_lines")).otherwise(0)
    is_newly_returned = (returned_lines > 0) & (prior_returned_lines == 0)
    return (
        null_safe_join(orders, returns, ["order_id"])
        .groupBy(*REGIONAL_KEY)
        .agg(
            *[exact_sum(name).alias(name) for name in _EXACT_SUM_COLUMNS],
            count_if(isnotnull("order_id") & (col("old_lines") == 0)).alias(
                "total_orders"
            ),
            F.sum(returned_lines - prior_returned_lines).alias("returned_orders"),
            count_if(is_newly_returned).alias("returned_orders_distinct"),
        )
    )


def _aggregate_mart_rows(partial_totals: DataFrame, people: DataFrame) -> DataFrame:
    agg_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    agg_exprs += [exact_sum(name).alias(name) for name in _EXACT_SUM_COLUMNS]
    return assign_managers(
        partial_totals.groupBy(*REGIONAL_KEY).agg(*agg_exprs), people
    ).select(
        "region",
        "regional_manager",
        "order_year",
        "order_month",
        round_subtotal("exact_sales").alias("total_sales"),
        round_subtotal("exact_profit").alias("total_profit"),
        *_COUNT_COLUMNS,
        *_EXACT_SUM_COLUMNS,
    )
