"""Column profiles and cast failure counts for bronze string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.text import is_blank, is_missing
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ranking import arg_max
from tallyhouse.schemas import CONTENT_COLUMNS, ORDER_TYPES
from tallyhouse.silver.cleaning import cast_column

TYPED_COLUMNS = [name for name in CONTENT_COLUMNS if ORDER_TYPES[name] != "string"]


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return null, blank and distinct counts, maximum length and mode for each string column."""
    columns = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted = df.unpivot([], columns, "column_name", "value")
    value, count = col("value"), col("count")
    return (
        _with_zero_counts(unpivoted.groupBy("column_name", "value").count(), columns)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(when(value.isNull(), count)).alias("null_values"),
            F.sum(when(is_blank(value), count).otherwise(0)).alias("blank_values"),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            arg_max(value, count).alias("top_value"),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )


def count_cast_failures(raw_orders: DataFrame, *, strict: bool = False) -> DataFrame:
    """Count missing values, successful casts and failed casts for each typed column.

    With `strict`, raise `DataQualityError` if any non-missing value fails to cast.
    """
    cast_results = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("text"),
            cast_column(name).isNotNull().alias("is_readable"),
        )
        for name in TYPED_COLUMNS
    ]
    # Group only the few values that cast to null; derive successful casts from the row count.
    failures = (
        raw_orders.select(inline(array(*cast_results)))
        .filter("NOT is_readable")
        .groupBy("column_name", when(~is_missing("text"), col("text")).alias("text"))
        .count()
    )
    count = col("count")
    n_rows = raw_orders.agg(F.count("*")).scalar()
    report = (
        _with_zero_counts(failures, TYPED_COLUMNS)
        .groupBy("column_name")
        .agg(
            F.sum(when(isnull("text"), count)).alias("missing_values"),
            (n_rows - F.sum(count)).alias("readable_values"),
            F.sum(when(isnotnull("text"), count).otherwise(0)).alias(
                "unreadable_values"
            ),
            arg_max("text", count).alias("commonest_unreadable"),
        )
    )
    if strict and (
        failed_columns := report.filter(col("unreadable_values") > 0).collect()
    ):
        raise DataQualityError(f"some values can't be read: {failed_columns}")
    return report


def _with_zero_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a zero-count row per column, so every column is reported even for an empty table."""
    column_names = counts.sparkSession.tvf.explode(lit(list(columns))).toDF(
        "column_name"
    )
    return union_by_name([counts, column_names.withColumn("count", lit(0))])
