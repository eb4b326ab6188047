"""Resolve conflicting dimension attributes in the order lines to canonical values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, unix_date

from tallyhouse.functions.text import folded, is_missing
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ranking import arg_max

CONFORMED_COLUMNS = (
    "ship_mode",
    "segment",
    "country",
    "state",
    "city",
    "region",
    "category",
    "sub_category",
)
PRODUCT_ATTRIBUTES = ("product_name", "category", "sub_category")


def build_spelling_map(
    lines: DataFrame, columns: Sequence[str] = CONFORMED_COLUMNS
) -> DataFrame:
    """Map each value in `columns` to its most frequent case and whitespace variant."""
    spelling_counts = (
        lines.unpivot([], list(columns), "column_name", "raw_value")
        .filter(~is_missing("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("n_lines"))
        .withColumn("meaning", folded("raw_value"))
    )
    group_keys = ["column_name", "meaning"]
    standard_values = spelling_counts.groupBy(*group_keys).agg(
        arg_max("raw_value", "n_lines").alias("standard_value")
    )
    return null_safe_join(spelling_counts, standard_values, group_keys).select(
        "column_name", "raw_value", "standard_value", "n_lines"
    )


def standardize_spellings(
    lines: DataFrame, spelling_map: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply a mapping from `build_spelling_map` to `columns`, leaving unmapped values unchanged."""
    for name in columns:
        column_map = spelling_map.filter(col("column_name") == name)
        lookup = column_map.select(col("raw_value").alias(name), "standard_value")
        lines = (
            null_safe_join(lines, lookup, [name])
            .withColumn(name, coalesce("standard_value", name))
            .drop("standard_value")
        )
    return lines


def get_current_products(lines: DataFrame) -> DataFrame:
    """Return one record per product, with each attribute's latest non-null value by order date."""
    variants = (
        lines.dropna(subset="product_id")
        .groupBy("product_id", *PRODUCT_ATTRIBUTES)
        .agg(
            F.min("order_date").alias("first_sold"),
            F.max("order_date").alias("last_sold"),
        )
    )
    return variants.groupBy("product_id").agg(
        *[
            arg_max(name, unix_date("last_sold")).alias(name)
            for name in PRODUCT_ATTRIBUTES
        ],
        count_distinct("product_name").alias("distinct_names"),
        F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"),
    )
