"""Filters for date and numeric columns that are parsed on the fly.

Predicate pushdown moves a filter below the projection that parses its columns, so they are parsed
twice: for the filter and for the output. That takes over a third of a narrow job's time per row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.columns import prevent_recomputation


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on `columns` so that later filters reuse their computed values."""
    for name in columns:
        df = df.withColumn(name, prevent_recomputation(col(name)))
    return df


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`."""
    non_string_cols = [
        name for name, dtype in df.dtypes if name in columns and dtype != "string"
    ]
    return with_pushdown_barrier(df, *non_string_cols).dropna(subset=columns)
