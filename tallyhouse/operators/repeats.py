"""Deduplication support that avoids shuffling wide rows when few keys are duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallyhouse.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    is_small,
    semi_join,
    not_matching,
)
from tallyhouse.sources.scratch import materialize


def split_duplicate_candidates(
    df: DataFrame, key: str, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` is known to be unique and potential duplicates.

    Only the latter need deduplicating. Duplicate keys are found by scanning just the key column.
    If there are too many to broadcast, every row is treated as a potential duplicate.
    """
    duplicate_keys = materialize(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    if not is_small(duplicate_keys, limit_bytes):
        return df.limit(0), df
    duplicate_keys = broadcast(duplicate_keys)
    return not_matching(df, duplicate_keys), semi_join(df, duplicate_keys)
