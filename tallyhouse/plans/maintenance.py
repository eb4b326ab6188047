"""Compaction of the small files created by appends."""

from tallyhouse.sources.warehouse import Draft, repartition_for_write


def compact(draft: Draft, table: str) -> list[str]:
    """Compact the partitions that contain files from multiple writes, and return their names.

    Streams and incremental loads add a few small files on each write. Compaction leaves the data,
    the load checkpoint and earlier versions unchanged.
    """
    version = draft.version(table)
    fragmented_partitions = sorted(
        name for name, folders in version.folders.items() if len(folders) > 1
    )
    if fragmented_partitions:
        df = draft.read(table, fragmented_partitions)
        partition_by = version.partition_by
        rebalanced_df = (
            repartition_for_write(df, partition_by)
            if partition_by
            else df.hint("rebalance")
        )
        draft.replace_partitions(table, fragmented_partitions, rebalanced_df)
    return fragmented_partitions
