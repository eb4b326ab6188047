"""Helpers for adding columns to a documents table while preserving its existing columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tallyhouse.operators.joins import null_safe_join


def text_or_empty(text: str) -> Column:
    return coalesce(col(text).cast("string"), lit(""))


def make_temp_column_names(documents: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that don't collide with any column of `documents`."""
    prefix = "_"
    while any(name.startswith(prefix) for name in documents.columns):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def document_key(key: str, text: str, *extra_cols: str) -> Column:
    """Build a key that distinguishes documents even when ids are null or duplicated.

    The key sorts by id, nulls last.
    """
    return struct(
        col(key).isNull().alias("anonymous"),
        col(key).alias("id"),
        xxhash64(text_or_empty(text), *extra_cols).alias("content"),
    )


def join_document_results(
    documents: DataFrame,
    join_key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add `build_columns(result)`, where `result` is the document's row in `results`, or null.

    `results` must have at most one row per join key, stored in its `document` column.
    """
    key_col, result_col = make_temp_column_names(documents, "document", "found")
    result_struct = struct(*results.drop("document").columns)
    keyed_results = results.select(
        col("document").alias(key_col), result_struct.alias(result_col)
    )
    joined = null_safe_join(
        documents.withColumn(key_col, join_key), keyed_results, [key_col]
    )
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        key_col, result_col
    )
