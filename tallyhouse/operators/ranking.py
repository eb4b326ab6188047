"""Top-N rows, most frequent values and exact percentiles per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, when

from tallyhouse.functions.columns import ColumnOrName, as_column


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `position`.

    Spark applies the limit in each task before the shuffle, so large groups stay cheap.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def arg_max(value: ColumnOrName, score: ColumnOrName) -> Column:
    """Return an aggregate expression for the non-null value with the highest score.

    Ties resolve to the smallest value. Null scores rank last.
    """
    value, score = as_column(value), as_column(score)
    candidate = struct(score.isNull(), -score, value.alias("value"))
    return F.min(when(value.isNotNull(), candidate))["value"]


def with_cumulative_counts(
    histogram: DataFrame, group_by: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Add the cumulative and total counts that `percentile` needs, ignoring null values.

    `histogram` must have one row per group and value.
    """
    non_null_count = F.sum(when(col(value_column).isNotNull(), col(count_column)))
    window = Window.partitionBy(*group_by)
    return histogram.withColumns(
        {
            "_at_or_below": non_null_count.over(window.orderBy(value_column)),
            "_in_group": non_null_count.over(window),
        }
    )


def percentile(value_column: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile.

    This is the smallest observed value with at least `percent`% of the values at or below it.
    """
    meets_threshold = col("_at_or_below") * 100 >= col("_in_group") * percent
    return F.min(when(meets_threshold, col(value_column)))
