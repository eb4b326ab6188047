"""Global prefix sums over a DataFrame, computed from the totals of its sorted partitions."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from tallyhouse.llm.documents import make_temp_column_names
from tallyhouse.sources.scratch import materialize


class PrefixSums(NamedTuple):
    rows: DataFrame
    n_rows: int
    total: int


def compute_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    size_col: str,
    rank_col: str,
    prefix_sum_col: str,
) -> PrefixSums:
    """Add a zero-based rank (`rank_col`) and an exclusive prefix sum (`prefix_sum_col`).

    The sum is over `size_col`, where null counts as 0. Nulls sort first, and ties keep their stored
    order. Each sorted partition computes local prefix sums; one total per partition is collected
    to derive the partition offsets, which are broadcast back. Tied rows can span partitions.
    """
    spark = df.sparkSession
    row_id_col, partition_col, local_col, offset_col = make_temp_column_names(
        df, "row", "part", "local", "start"
    )
    row_size = zeroifnull(col(size_col).cast("long"))
    # Range partitioning scans its input twice and samples its boundaries randomly, so materialize
    # both its input and its output.
    indexed_df = materialize(df.withColumn(row_id_col, monotonically_increasing_id()))
    partitioned_df = materialize(
        indexed_df.repartitionByRange(*order_by, row_id_col)
        .sortWithinPartitions(*order_by, row_id_col)
        .withColumn(
            local_col,
            arrow_udf(_partition_prefix_sums, "n_rows long, total long")(row_size),
        )
        .withColumn(partition_col, spark_partition_id())
        .drop(row_id_col)
    )

    offsets, n_rows, total = [], 0, 0
    partition_totals = (
        partitioned_df.groupBy(partition_col).agg(count("*"), F.sum(row_size)).collect()
    )
    for partition_id, partition_rows, partition_total in sorted(partition_totals):
        offsets.append(
            {
                partition_col: partition_id,
                offset_col: {"n_rows": n_rows, "total": total},
            }
        )
        n_rows = n_rows + partition_rows
        total = total + partition_total
    offset_type = pa.struct({"n_rows": pa.int64(), "total": pa.int64()})
    offsets_table = pa.Table.from_pylist(
        offsets, pa.schema({partition_col: pa.int32(), offset_col: offset_type})
    )

    result_df = partitioned_df.join(
        broadcast(spark.createDataFrame(offsets_table)), partition_col
    ).withColumns(
        {
            rank_col: col(offset_col).n_rows + col(local_col).n_rows,
            prefix_sum_col: col(offset_col).total + col(local_col).total,
        }
    )
    return PrefixSums(
        result_df.drop(partition_col, local_col, offset_col), n_rows, total
    )


def _partition_prefix_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each row's index and exclusive prefix sum within its partition."""
    n_rows = total = 0
    for batch in batches:
        sizes = batch.to_numpy()
        prefix_sums = [n_rows + np.arange(len(sizes)), total + np.cumsum(sizes) - sizes]
        yield pa.StructArray.from_arrays(prefix_sums, ["n_rows", "total"])
        n_rows = n_rows + len(sizes)
        total = total + sizes.sum()
