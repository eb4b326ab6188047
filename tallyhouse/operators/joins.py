"""Joins between a large, possibly skewed DataFrame and a lookup table with one row per key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyhouse.functions.columns import quote_identifier
from tallyhouse.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 64 * 2**20


def null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `lookup_df` using null-safe equality, preserving the columns of `rows`.

    Spark broadcasts `lookup_df` if it is small. Otherwise adaptive query execution splits the
    skewed keys of `rows` across tasks, but only if both sides come directly from a shuffle and no
    downstream step relies on their partitioning. A plain equi-join next to an aggregation on the
    same key prevents this and leaves a skewed key in one task. Null-safe join keys always get
    their own shuffle. If `rows` isn't skewed either, a plain join avoids that shuffle.

    To prevent nulls from matching, filter null keys out of `lookup_df`.
    """
    aliases = {key: f"_lookup_{key}" for key in on}
    join_condition = " AND ".join(
        f"{quote_identifier(key)} <=> {quote_identifier(alias)}"
        for key, alias in aliases.items()
    )
    joined = rows.join(lookup_df.withColumnsRenamed(aliases), expr(join_condition), how)
    return joined.drop(*aliases.values())


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a null-safe match in `keys`, joining on all columns of `keys`."""
    return null_safe_join(rows, keys, keys.columns, "left_semi")


def not_matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `rows` to `keys`, returning the rows that `semi_join` excludes."""
    return null_safe_join(rows, keys, keys.columns, "left_anti")


def is_small(
    materialized_df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> bool:
    """Return whether the data fits the broadcast limit, measured as uncompressed JSON."""
    (size_bytes,) = materialized_df.selectExpr(
        "sum(octet_length(to_json(struct(*))))"
    ).collect()[0]
    return (size_bytes or 0) <= limit_bytes


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its size is within the limit.

    Use this when avoiding a shuffle of the other side justifies a larger broadcast than Spark
    would choose. A DataFrame over the limit gets no hint and falls back to a shuffle join.
    """
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if is_small(materialized_df, limit_bytes)
        else materialized_df
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
