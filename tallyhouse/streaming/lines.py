"""Streaming pipelines that write order lines to bronze and silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.bronze.feeds import Feed
from tallyhouse.bronze.ingest import write_feed_lines
from tallyhouse.errors import TallyhouseError
from tallyhouse.functions.columns import prevent_recomputation
from tallyhouse.functions.dates import utc_now
from tallyhouse.functions.fingerprints import fingerprint
from tallyhouse.operators.joins import broadcast_if_small, semi_join, not_matching
from tallyhouse.operators.repeats import split_duplicate_candidates
from tallyhouse.schemas import ORDER_COLUMNS
from tallyhouse.silver.changes import CURRENT_LINES_TABLE, merge_changes
from tallyhouse.silver.cleaning import returned_orders
from tallyhouse.silver.enrichment import SILVER_TABLE, enrich_with
from tallyhouse.sources.csv_lines import from_text, stream_files
from tallyhouse.sources.pruning import range_partition_expr
from tallyhouse.sources.warehouse import Draft, Warehouse, repartition_for_write
from tallyhouse.streaming.sink import get_state_partitioning, create_idempotent_writer

FIRST_DELIVERIES_TABLE = "bronze_first_deliveries"


def ingest_bronze_files(
    warehouse: Warehouse, landing_dir: str, feed: Feed
) -> DataStreamWriter:
    """Append the CSV files under `landing_dir` to the feed's bronze tables as they arrive.

    Raises if the table was written by a full load, as the stream would ingest the same files again.
    """
    snapshot = warehouse.draft()
    if snapshot.has(feed.table) and not snapshot.properties(feed.table).get("streamed"):
        raise TallyhouseError(
            f"{feed.table} was loaded in full; stream into another warehouse"
        )

    def append_batch(draft: Draft, batch: DataFrame) -> None:
        write_feed_lines(
            draft, from_text(batch, [landing_dir]), feed, utc_now(), append=True
        )
        draft.set_properties(feed.table, streamed=True)

    return create_idempotent_writer(
        warehouse, feed.table, stream_files(warehouse.spark, landing_dir), append_batch
    )


def enrich_order_lines(
    warehouse: Warehouse, orders: DataFrame, returns: DataFrame, people: DataFrame
) -> DataStreamWriter:
    """Enrich arriving order lines with static returns and people, and append them to silver.

    Returned orders are written once, range-partitioned by order_id, so each batch reads only the
    partitions for its keys. Raises if the silver table exists but wasn't written by a stream, as
    appending would duplicate its rows.
    """
    snapshot = warehouse.draft()
    if snapshot.has(SILVER_TABLE) and SILVER_TABLE not in snapshot.base.batches:
        raise TallyhouseError(
            f"{SILVER_TABLE} was loaded in full; stream into another warehouse"
        )
    partition_expr = range_partition_expr(returns, "order_id")
    scratch = Warehouse(warehouse.spark).draft()
    scratch.overwrite(
        "returned",
        repartition_for_write(returned_orders(returns), partition_expr),
        partition_by=partition_expr,
    )

    def append_batch(draft: Draft, batch: DataFrame) -> None:
        draft.append(
            SILVER_TABLE,
            enrich_with(batch, scratch.read_near("returned", batch), people),
        )

    return create_idempotent_writer(warehouse, SILVER_TABLE, orders, append_batch)


def drop_redeliveries(warehouse: Warehouse, orders: DataFrame) -> DataStreamWriter:
    """Deduplicate raw order lines across batches, however late a duplicate arrives.

    Unbounded lateness rules out a watermark, so streaming state would grow indefinitely. Instead,
    the output table stores a SHA-256 `fingerprint` per line, which new batches are checked against.
    It is range-partitioned by row_id, so each batch reads only the partitions for its keys.
    """
    table = FIRST_DELIVERIES_TABLE
    row_hash = prevent_recomputation(fingerprint(ORDER_COLUMNS))

    def append_new_lines(draft: Draft, batch: DataFrame) -> None:
        unique_lines, candidates = split_duplicate_candidates(batch, "row_id")
        lines = unique_lines.union(candidates.distinct()).withColumn(
            "fingerprint", row_hash
        )
        if draft.has(table):
            existing = draft.read_near(table, batch)
            # Few ids repeat, so joining on ids first usually avoids shuffling hashes or wide rows.
            seen_ids = semi_join(
                existing.select("row_id"), batch.select("row_id").distinct()
            )
            seen_hashes = semi_join(
                existing, broadcast_if_small(seen_ids.distinct())
            ).select("fingerprint")
            lines = not_matching(lines, broadcast_if_small(seen_hashes))
        draft.append(
            table, lines, get_state_partitioning(draft, table, batch, "row_id")
        )

    return create_idempotent_writer(
        warehouse, table, orders.select(*ORDER_COLUMNS), append_new_lines
    )


def apply_changes(warehouse: Warehouse, changes: DataFrame) -> DataStreamWriter:
    """Merge corrections and cancellations, which may be out of order, into the current lines."""
    return create_idempotent_writer(
        warehouse, CURRENT_LINES_TABLE, changes, merge_changes
    )
