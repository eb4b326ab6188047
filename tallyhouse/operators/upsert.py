"""Upserts and partition-level rewrites of warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallyhouse.operators.joins import is_small, semi_join, not_matching
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Draft, repartition_for_write, partition_name


def upsert(
    draft: Draft,
    table: str,
    keys: DataFrame,
    new_rows: DataFrame,
    *,
    partition_by: str | None = None,
) -> None:
    """Delete the rows that match `keys` from the table, and insert `new_rows`.

    If the table doesn't exist, it is created and partitioned by `partition_by`.
    """
    if draft.has(table):
        rewrite_partitions(draft, table, keys, not_matching, new_rows)
    else:
        draft.overwrite(
            table,
            repartition_for_write(new_rows, partition_by),
            partition_by=partition_by,
        )


def rewrite_partitions(
    draft: Draft,
    table: str,
    keys: DataFrame,
    rewrite: Callable[[DataFrame, DataFrame], DataFrame],
    new_rows: DataFrame,
    *,
    by_key: bool = False,
) -> None:
    """Apply `rewrite(rows, keys)` to the partitions containing any of `keys`; append `new_rows`.

    Affected partitions are found by scanning the key columns; all others keep their files. If the
    keys are small enough to broadcast, existing rows are rewritten without a shuffle. `keys` is
    read several times, so it should be materialized.

    Set `by_key` if the keys determine the partition, which skips the scan. In that case, keys too
    large to broadcast are recursively split in half by partition, and each partition is still
    rewritten only once.
    """
    version = draft.version(table)
    affected_partitions = list(version.folders)
    partition_by = version.partition_by
    can_skip_shuffle = partition_by is not None and is_small(keys)
    if can_skip_shuffle:
        keys = broadcast(keys)
    if partition_by is not None:
        affected_partitions = draft.partitions_of(
            table, keys if by_key else semi_join(draft.read(table), keys)
        )
    if by_key and not can_skip_shuffle and len(affected_partitions) > 1:
        in_first_half = partition_name(partition_by).isin(
            affected_partitions[: len(affected_partitions) // 2]
        )
        for predicate in (in_first_half, ~in_first_half):
            batch_keys = materialize(keys.filter(predicate))
            batch_rows = materialize(new_rows.filter(predicate))
            rewrite_partitions(
                draft, table, batch_keys, rewrite, batch_rows, by_key=True
            )
        return
    rewritten_df = rewrite(draft.read(table, affected_partitions), keys)
    if can_skip_shuffle:
        output_df = rewritten_df.unionByName(
            repartition_for_write(new_rows, partition_by)
        )
    else:
        output_df = repartition_for_write(
            rewritten_df.unionByName(new_rows), partition_by
        )
    draft.replace_partitions(table, affected_partitions, output_df)
