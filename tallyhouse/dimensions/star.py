"""Star schema for BI tools: an order line fact table with customer, product and place dimensions.

Surrogate keys are hashes of the natural keys, so they can be assigned without shuffling the fact
table and are stable across exports. With billions of dimension members, some hashes will collide.
A sequence number in the key's low bits resolves collisions, and only those keys need a lookup.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    row_number,
    shiftleft,
    shiftright,
    xxhash64,
)

from tallyhouse.errors import DataQualityError
from tallyhouse.operators.joins import null_safe_join, union_by_name
from tallyhouse.session import map_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Draft, Warehouse

FACT_TABLE = "fact_order_lines"
HASH_BITS = 56

_LINE_COLUMNS = ("row_id", "order_id", "order_date")
_MEASURES = ("sales", "quantity", "profit", "is_returned")


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per distinct combination of `columns`, including nulls."""

    table: str
    key: str
    columns: tuple[str, ...]


DIMENSIONS = (
    Dimension("dim_customer", "customer_key", ("customer_id",)),
    Dimension("dim_product", "product_key", ("product_id",)),
    Dimension(
        "dim_place", "place_key", ("country", "state", "city", "postal_code", "region")
    ),
)
_SURROGATE_KEYS = tuple(dimension.key for dimension in DIMENSIONS)


def write_star_schema(
    draft: Draft, flagged_lines: DataFrame, hash_bits: int = HASH_BITS
) -> None:
    """Overwrite the dimension and fact tables, then check referential integrity."""

    def write_dimension(dimension: Dimension) -> DataFrame:
        hash_key = _hash_surrogate_key(dimension, hash_bits)
        collision_rank = row_number().over(
            Window.partitionBy(hash_key).orderBy(*dimension.columns)
        )
        members = flagged_lines.select(*dimension.columns).distinct()
        key = (hash_key + (collision_rank - 1)).alias(dimension.key)
        draft.overwrite(dimension.table, members.select(key, *dimension.columns))
        return materialize(
            draft.read(dimension.table).filter(col(dimension.key) != hash_key)
        )

    facts = flagged_lines
    collision_lookups = map_concurrently(draft.spark, write_dimension, DIMENSIONS)
    for dimension, lookup in zip(DIMENSIONS, collision_lookups):
        key = coalesce(dimension.key, _hash_surrogate_key(dimension, hash_bits))
        facts = null_safe_join(facts, lookup, dimension.columns).withColumn(
            dimension.key, key
        )
    draft.overwrite(
        FACT_TABLE, facts.select(*_LINE_COLUMNS, *_SURROGATE_KEYS, *_MEASURES)
    )
    check_referential_integrity(draft)


def check_referential_integrity(draft: Draft) -> None:
    """Raise `DataQualityError` unless every surrogate key matches exactly one dimension row."""
    key_occurrences = union_by_name(
        draft.read(table).select(
            lit(dimension.table).alias("dimension"),
            col(dimension.key).alias("key"),
            lit(table == dimension.table).alias("is_member"),
        )
        for dimension in DIMENSIONS
        for table in (dimension.table, FACT_TABLE)
    )
    key_counts = key_occurrences.groupBy("dimension", "key").agg(
        count_if("is_member").alias("members")
    )
    if violations := key_counts.filter(col("members") != 1).head(5):
        raise DataQualityError(
            f"keys without exactly one member, for example {violations}"
        )


def read_star_schema(warehouse: Warehouse) -> DataFrame:
    """Read the fact table joined to its dimensions, with one row per order line."""
    lines = warehouse.read(FACT_TABLE)
    for dimension in DIMENSIONS:
        lines = null_safe_join(lines, warehouse.read(dimension.table), [dimension.key])
    dimension_columns = [name for dimension in DIMENSIONS for name in dimension.columns]
    return lines.select(
        *_LINE_COLUMNS, *_SURROGATE_KEYS, *dimension_columns, *_MEASURES
    )


def _hash_surrogate_key(dimension: Dimension, hash_bits: int) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    full_hash = xxhash64(*dimension.columns, *map(isnull, dimension.columns))
    collision_bits = 64 - hash_bits
    return shiftleft(shiftright(full_hash, collision_bits), collision_bits)
