"""Running aggregates over groups of any size, up to the whole table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    zeroifnull,
)

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_GLOBAL_GROUP_COLUMN = "_everything"


def with_preceding_aggregates(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
    *,
    sums: Mapping[str, ColumnOrName] | None = None,
    maxima: Mapping[str, ColumnOrName] | None = None,
    minima: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    `sums`, `maxima` and `minima` map new column names to the values to aggregate. For a group's
    first row, sums are 0 and the other aggregates are null. Summing 1 gives a 0-based row number.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned
    into evenly sized slices, regardless of group boundaries. Each slice computes its own window
    and combines it with the carry-over from earlier slices. Only a slice's first group can have
    started in an earlier slice, so there is at most one carry-over row per slice.
    """
    aggregates = [
        (name, value, aggregate, combine)
        for values, aggregate, combine in (
            (sums, F.sum, _null_safe_add),
            (maxima, F.max, greatest),
            (minima, F.min, least),
        )
        for name, value in (values or {}).items()
    ]
    group_keys = [_GLOBAL_GROUP_COLUMN, *group_by]
    # Range boundaries are sampled, so materialize to ensure both reads see the same slices.
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {_SLICE_COLUMN: spark_partition_id(), _GLOBAL_GROUP_COLUMN: lit(0)}
        )
    )

    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_slices = preceding_frame.partitionBy(*group_keys).orderBy(_SLICE_COLUMN)
    carryover_df = (
        partitioned_df.groupBy(*group_keys, _SLICE_COLUMN)
        .agg(
            *[aggregate(value).alias(name) for name, value, aggregate, _ in aggregates]
        )
        .select(
            *group_keys,
            _SLICE_COLUMN,
            count("*").over(preceding_slices).alias("_earlier_slices"),
            *[
                aggregate(name).over(preceding_slices).alias(f"_carried_{name}")
                for name, _, aggregate, _ in aggregates
            ],
        )
        .filter(col("_earlier_slices") > 0)
    )

    preceding_rows = preceding_frame.partitionBy(_SLICE_COLUMN, *group_keys).orderBy(
        *order_by
    )
    return null_safe_join(
        partitioned_df, broadcast(carryover_df), [_SLICE_COLUMN, *group_keys]
    ).select(
        *df.columns,
        *[
            combine(
                col(f"_carried_{name}"), aggregate(value).over(preceding_rows)
            ).alias(name)
            for name, value, aggregate, combine in aggregates
        ],
    )


def _null_safe_add(carried: Column, local: Column) -> Column:
    return zeroifnull(carried) + zeroifnull(local)
