"""Per-file schema inference report for string columns.

Bronze deliberately stores everything as strings. This report shows why: inferred types drift
between files, and casting codes to numbers would drop their leading zeros.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, get, lit, when

from tallyhouse.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    matches_pattern,
)

# Narrowest to widest: each type can hold all values of the preceding types.
TYPE_WIDENING_ORDER = ["int", "bigint", "double", "string"]


def infer_column_types(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits all values, per file_name and column."""
    value = col("value")
    is_integer = matches_pattern(value, INTEGER_PATTERN)
    type_rank = (
        when(
            ~matches_pattern(value, DECIMAL_PATTERN),
            TYPE_WIDENING_ORDER.index("string"),
        )
        .when(
            is_integer & value.try_cast("int").isNotNull(),
            TYPE_WIDENING_ORDER.index("int"),
        )
        .when(
            is_integer & value.try_cast("bigint").isNotNull(),
            TYPE_WIDENING_ORDER.index("bigint"),
        )
        .when(value.isNotNull(), TYPE_WIDENING_ORDER.index("double"))
    )
    has_leading_zero = value.startswith("0") & matches_pattern(value, "0[0-9]++")
    widest_type = get(lit(TYPE_WIDENING_ORDER), F.max(type_rank))
    return (
        records.unpivot("file_name", list(columns), "column_name", "value")
        .groupBy("file_name", "column_name")
        .agg(
            coalesce(widest_type, lit("string")).alias("inferred_type"),
            count(value).alias("filled_values"),
            count_if(has_leading_zero).alias("leading_zero_values"),
        )
    )
