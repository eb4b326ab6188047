"""Partition pruning and data skipping helpers. They affect performance only, never results."""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    posexplode,
    struct,
    unix_micros,
)

from tallyhouse.functions.columns import quote_identifier

_NUMBER_CUTS = range(14, 64, 2)
_TEXT_CUTS = (*range(4, 65), 2**30)
_FEW_RANGES = 32
_ROWS_PER_RANGE = 2**22
_MAX_PARTITIONS = 2**15


def range_partition_expr(df: DataFrame, key: str) -> str:
    """Build a SQL expression that range-partitions data like `df` by an integer or string key.

    The key determines the partition, so a merge or a batch reads and rewrites only the ranges that
    contain its keys. Picks the narrowest width that splits `df` into at most a few dozen ranges,
    or into ranges averaging millions of rows. String keys are grouped by prefix, ignoring their
    last characters. Range ids are taken modulo a limit to cap the partition count as a table grows.
    """
    quoted_key = quote_identifier(key)
    if dict(df.dtypes)[key] == "string":
        range_exprs = [
            f"xxhash64(left({quoted_key}, length({quoted_key}) - {suffix_len}))"
            for suffix_len in _TEXT_CUTS
        ]
    else:
        range_exprs = [
            f"shiftright(bigint({quoted_key}), {bits})" for bits in _NUMBER_CUTS
        ]
    ranges = posexplode(expr(f"array({', '.join(range_exprs)})")).alias(
        "width", "range"
    )
    width_stats = (
        df.groupBy(expr(range_exprs[0]))
        .agg(F.min(key).alias(key), count("*").alias("n_rows"))
        .select(ranges, "n_rows")
        .groupBy("width")
        .agg(count_distinct("range").alias("n_ranges"), F.sum("n_rows").alias("n_rows"))
    )
    max_ranges = greatest(lit(_FEW_RANGES), col("n_rows") / _ROWS_PER_RANGE)
    best_index = (
        width_stats.filter(col("n_ranges") <= max_ranges).agg(F.min("width")).first()[0]
    )
    return f"pmod({range_exprs[best_index or 0]}, {_MAX_PARTITIONS})"


def select_loads(orders: DataFrame, load_time_filter: Column) -> DataFrame:
    """Filter bronze order lines by load time without a full scan.

    Spark can't push TIMESTAMP_NTZ filters down to Parquet. File modification times and row ids
    increase with load time and do support data skipping. A pass over these narrow columns finds
    their min/max bounds, so full rows are read only around the matching loads.
    """
    proxy_columns = [col("row_id")] if "row_id" in orders.columns else []
    # File metadata is only available on DataFrames read directly from files.
    with suppress(AnalysisException):
        proxy_columns.append(
            unix_micros(orders.metadataColumn("_metadata")["file_modification_time"])
        )
    filtered = orders.filter(load_time_filter)
    for column, in_bounds in zip(
        proxy_columns, _min_max_predicates(filtered, proxy_columns)
    ):
        filtered = filtered.filter(in_bounds | column.isNull())
    return filtered


def _min_max_predicates(df: DataFrame, columns: list[Column]) -> list[Column]:
    """Build a BETWEEN predicate for each column from its minimum and maximum in `df`."""
    if not columns:
        return []
    bounds = df.agg(
        *[struct(F.min(column), F.max(column)) for column in columns]
    ).first()
    return [
        column.between(lit(low), lit(high))
        for column, (low, high) in zip(columns, bounds)
    ]
