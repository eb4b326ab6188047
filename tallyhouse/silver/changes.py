"""Current state of order lines: delivery deduplication and change data capture (CDC) merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tallyhouse.operators.joins import semi_join, not_matching, union_by_name
from tallyhouse.operators.repeats import split_duplicate_candidates
from tallyhouse.operators.upsert import rewrite_partitions
from tallyhouse.schemas import (
    CONTENT_COLUMNS,
    INGESTED_AT,
    INGESTION_TIMESTAMP,
    ORDER_COLUMNS,
)
from tallyhouse.silver.cleaning import cast_columns
from tallyhouse.sources.pruning import range_partition_expr
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import (
    Draft,
    Warehouse,
    repartition_for_write,
    needs_repartition,
)

CURRENT_LINES_TABLE = "silver_current_lines"

# Sequence columns that order the changes to a line; greater values are more recent.
_CHANGE_ORDER = ("changed_at", "change_id")


def deduplicate_deliveries(
    raw_orders: DataFrame, partition_expr: str | None = None
) -> DataFrame:
    """Return the most recently ingested delivery per row_id, typed, with the delivery count.

    Ties are broken by comparing raw values column by column, so the result is deterministic.
    Using an aggregation reduces heavily duplicated keys map-side, before the shuffle.

    Given a `partition_expr` over row_id ranges, the result is clustered for writing to those
    partitions. Unique lines are only shuffled if their ids are scattered across the source files.
    """
    deliveries = raw_orders.withColumnRenamed(INGESTED_AT, INGESTION_TIMESTAMP)
    unique_rows, duplicate_candidates = split_duplicate_candidates(deliveries, "row_id")
    latest_delivery = F.max(struct(INGESTION_TIMESTAMP, *CONTENT_COLUMNS))
    deduplicated = (
        duplicate_candidates.groupBy("row_id")
        .agg(latest_delivery.alias("winner"), count("*").alias("deliveries"))
        .select("row_id", "winner.*", "deliveries")
    )
    if needs_repartition(raw_orders, partition_expr):
        unique_rows = repartition_for_write(unique_rows, partition_expr)
    latest = union_by_name(
        [
            unique_rows.withColumn("deliveries", lit(1)),
            repartition_for_write(deduplicated, partition_expr),
        ]
    )
    return cast_columns(latest).selectExpr(
        *ORDER_COLUMNS, INGESTION_TIMESTAMP, "deliveries"
    )


def init_current_lines(draft: Draft, raw_orders: DataFrame) -> None:
    """Create the current lines table from the latest deliveries if it does not exist.

    The table is range-partitioned by row_id. Each row records the last change applied to it, and
    cancelled lines are kept as tombstones (`is_delete`). The table therefore holds all merge
    state: after a restore, the rolled-back changes can be replayed.
    """
    if not draft.has(CURRENT_LINES_TABLE):
        partition_expr = range_partition_expr(raw_orders, "row_id")
        lines = deduplicate_deliveries(raw_orders, partition_expr).selectExpr(
            *ORDER_COLUMNS,
            "CAST(NULL AS timestamp_ntz) AS changed_at",
            "CAST(NULL AS bigint) AS change_id",
            "false AS is_delete",
        )
        draft.overwrite(CURRENT_LINES_TABLE, lines, partition_by=partition_expr)


def read_current_lines(warehouse: Warehouse) -> DataFrame:
    """Read the non-deleted lines with their `last_change_id`, which is null if never changed."""
    lines = warehouse.read(CURRENT_LINES_TABLE).filter("NOT is_delete")
    return lines.selectExpr(*ORDER_COLUMNS, "change_id AS last_change_id")


def merge_changes(draft: Draft, changes: DataFrame) -> None:
    """Apply inserts, updates and deletes, reading and rewriting only the affected partitions.

    Changes may be duplicated or arrive out of order; stale changes are ignored.
    """
    changes = changes.withColumn("changed_at", col("changed_at").cast("timestamp_ntz"))
    pending_changes = materialize(_latest_unapplied_changes(draft, changes))
    if not pending_changes.isEmpty():
        upserts = cast_columns(pending_changes).select(
            *ORDER_COLUMNS, *_CHANGE_ORDER, "is_delete"
        )
        keys = pending_changes.select("row_id")
        rewrite_partitions(
            draft, CURRENT_LINES_TABLE, keys, not_matching, upserts, by_key=True
        )


def _latest_unapplied_changes(draft: Draft, changes: DataFrame) -> DataFrame:
    """Return the latest change per line, unless it or a newer change is already applied."""
    keys = changes.select("row_id")
    changed_lines = draft.read_near(CURRENT_LINES_TABLE, keys).filter(
        "change_id IS NOT NULL"
    )
    applied = semi_join(changed_lines, keys).selectExpr(
        "row_id", *_CHANGE_ORDER, "true AS is_applied"
    )
    candidates = union_by_name([changes.withColumn("is_applied", lit(False)), applied])
    latest_change = F.max(
        struct(*_CHANGE_ORDER, "is_applied", "is_delete", *CONTENT_COLUMNS)
    )
    deduplicated = (
        candidates.groupBy("row_id")
        .agg(latest_change.alias("last"))
        .select("row_id", "last.*")
    )
    return deduplicated.filter("NOT is_applied")
