"""Splitting an ordered corpus into contiguous shards of nearly equal size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    least,
    lit,
    octet_length,
    zeroifnull,
)

from tallyhouse.llm.documents import make_temp_column_names, text_or_empty
from tallyhouse.llm.prefix_sums import compute_prefix_sums


def stored_size_bytes(text: str = "text") -> Column:
    """Return the UTF-8 byte length of the text plus one separator byte; null text has size 1."""
    return octet_length(text_or_empty(text)).cast("long") + 1


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    size_col: str = "size",
) -> DataFrame:
    """Add a zero-based `shard`, and the row's zero-based, gapless `slot` and `byte_offset` in it.

    The cumulative size of the sorted rows is split into equal ranges. Each row is assigned by its
    midpoint, so no shard deviates from the target size by more than the largest row. Shards may be
    empty if rows are few or very large. Nulls sort first, ties are broken by size, duplicate rows
    each get a slot, and a null size counts as 0.

    Rows are shuffled once, with all their columns; no shard has to go through a single task.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    rank_col, offset_col, start_col = make_temp_column_names(
        documents, "rank", "before", "first"
    )
    prefix_sums = compute_prefix_sums(
        documents, [*order_by, size_col], size_col, rank_col, offset_col
    )
    twice_midpoint = (2 * col(offset_col) + zeroifnull(size_col)).cast("decimal(20)")
    shard_index = call_function(
        "div", twice_midpoint * n_shards, lit(max(2 * prefix_sums.total, 1))
    )
    sharded_df = prefix_sums.rows.withColumn(
        "shard", least(shard_index, lit(n_shards - 1)).cast("int")
    )

    shard_starts_df = sharded_df.groupBy("shard").agg(
        array(F.min(rank_col), F.min(offset_col)).alias(start_col)
    )
    result_df = sharded_df.join(broadcast(shard_starts_df), "shard").withColumns(
        {
            "slot": col(rank_col) - col(start_col)[0],
            "byte_offset": col(offset_col) - col(start_col)[1],
        }
    )
    return result_df.drop(rank_col, offset_col, start_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new path, partitioned by shard with files sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
