"""Write streaming micro-batches to the warehouse with exactly-once semantics."""

from collections.abc import Callable, Iterable
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.pruning import range_partition_expr
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.warehouse import Draft, Warehouse


def create_idempotent_writer(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[Draft, DataFrame], object],
) -> DataStreamWriter:
    """Create a writer that commits the output of `apply_batch` together with the batch ID.

    Spark replays the last batch on restart. It is skipped if already committed, so rows are
    neither lost nor duplicated. The checkpoint is stored in the warehouse under `name`.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark), warehouse.publishing() as draft:
            if draft.claim_batch(name, batch_id):
                apply_batch(draft, batch)
            else:
                # A stateful query must still execute the batch to update its state store.
                batch.write.format("noop").mode("append").save()

    checkpoint_path = warehouse.folder.path_of(f"_streams/{name}")
    return stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_path
    )


def get_state_partitioning(draft: Draft, table: str, batch: DataFrame, key: str) -> str:
    """Return the range partition expression for lookups by `key`; the first batch sets its bounds."""
    return (
        draft.version(table).partition_by
        if draft.has(table)
        else range_partition_expr(batch, key)
    )


def drain(*writers: DataStreamWriter) -> None:
    """Resume the streams from their checkpoints, process all available data, then stop."""
    queries = [writer.trigger(availableNow=True).start() for writer in writers]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def run_streams(
    spark: SparkSession,
    writers: Iterable[DataStreamWriter],
    trigger_interval: timedelta,
) -> None:
    """Run the streams with at most one batch per `trigger_interval` until any one terminates."""
    processing_time = f"{trigger_interval.total_seconds():f} seconds"
    spark.streams.resetTerminated()
    with ExitStack() as stack:
        for writer in writers:
            stack.callback(writer.trigger(processingTime=processing_time).start().stop)
        spark.streams.awaitAnyTermination()
