"""Sums over time ranges, computed without a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.running import with_preceding_aggregates

# Sort order for equal timestamps: range starts, then events, then range ends.
_OPENS, _EVENT, _CLOSES = range(3)


def with_range_sums(
    ranges: DataFrame,
    first: Column,
    last: Column,
    events: DataFrame,
    time: str,
    on: Sequence[str],
    amounts: Sequence[str],
) -> DataFrame:
    """Add to each range the sums of `amounts` over its events from `first` to `last`, inclusive.

    The rows of `ranges` must be distinct, and are matched to events by the key columns in `on`.
    Each total is the running sum at the range's end minus the running sum at its start, so the
    cost is linear even if one key has most of the ranges and most of the events.
    """
    boundaries = array(
        struct(first.alias("_at"), lit(_OPENS).alias("_step")),
        struct(last.alias("_at"), lit(_CLOSES).alias("_step")),
    )
    timeline = union_by_name(
        [
            ranges.select("*", inline(boundaries)),
            events.select(
                *on, *amounts, col(time).alias("_at"), lit(_EVENT).alias("_step")
            ),
        ]
    )
    step = col("_step")
    running_sum_columns = {amount: f"_{amount}_so_far" for amount in amounts}

    def negate_at_start(running_sum: Column) -> Column:
        return when(step == _CLOSES, running_sum).otherwise(-running_sum)

    return (
        with_preceding_aggregates(
            timeline,
            ["_at", step],
            on,
            sums={running_sum_columns[name]: name for name in amounts},
        )
        .filter(step != _EVENT)
        .groupBy(*ranges.columns)
        .agg(
            *[
                F.sum(negate_at_start(col(column))).alias(name)
                for name, column in running_sum_columns.items()
            ]
        )
    )
