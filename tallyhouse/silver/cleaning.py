"""Column name normalisation, type casting and deduplication for the three bronze tables."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from tallyhouse.errors import SchemaMismatchError
from tallyhouse.functions.parsing import (
    FEED_DATE_FORMAT,
    parse_date,
    parse_decimal,
    parse_integer,
)
from tallyhouse.functions.text import equals_ignore_case
from tallyhouse.schemas import (
    INGESTED_AT,
    INGESTION_TIMESTAMP,
    ORDER_COLUMNS,
    ORDER_TYPES,
)

_SEPARATORS_TO_UNDERSCORES = str.maketrans(" -", "__")


def normalise_column_names(table: DataFrame) -> DataFrame:
    """Rename all columns to snake case, so `Sub-Category` becomes `sub_category`."""
    names = [
        name.lower().translate(_SEPARATORS_TO_UNDERSCORES) for name in table.columns
    ]
    duplicate_names = sorted(
        name for name, count in Counter(names).items() if count > 1
    )
    if duplicate_names:
        raise SchemaMismatchError(
            f"several columns would be named {', '.join(duplicate_names)}"
        )
    return table if names == table.columns else table.toDF(*names)


def with_load_time(table: DataFrame) -> DataFrame:
    """Rename a source table's ingestion timestamp column to its warehouse name."""
    return table.withColumnRenamed(INGESTED_AT, INGESTION_TIMESTAMP)


def cast_column(name: str, date_formats: Sequence[str] = (FEED_DATE_FORMAT,)) -> Column:
    """Cast an order line's string column to its declared type; unparseable values become null."""
    match ORDER_TYPES[name]:
        case "date":
            return parse_date(name, date_formats)
        case "double":
            return parse_decimal(name)
        case "int" | "bigint" as integer_type:
            return parse_integer(name, integer_type)
        case _:
            return col(name)


def cast_columns(
    lines: DataFrame, date_formats: Sequence[str] = (FEED_DATE_FORMAT,)
) -> DataFrame:
    """Cast the date and numeric order columns that are still strings, preserving column order."""
    return lines.withColumns(
        {
            name: cast_column(name, date_formats)
            for name, dtype in lines.dtypes
            if dtype == "string" and ORDER_TYPES.get(name, dtype) != dtype
        }
    )


def clean_orders(
    orders: DataFrame, date_formats: Sequence[str] = (FEED_DATE_FORMAT,)
) -> DataFrame:
    """Return one typed line per bronze row, with its ingestion timestamp.

    Unparseable dates and numbers become null instead of failing the job; parsed values are not
    range-checked. String columns are unchanged, so postal codes keep their leading zeros.
    """
    renamed = with_load_time(normalise_column_names(orders))
    return cast_columns(
        renamed.selectExpr(*ORDER_COLUMNS, INGESTION_TIMESTAMP), date_formats
    )


def yes_notices(returns: DataFrame) -> DataFrame:
    """Filter to return notices with an order_id where `returned` is "yes" (case-insensitive)."""
    notices = normalise_column_names(returns)
    return notices.filter("order_id IS NOT NULL").filter(
        equals_ignore_case("returned", "yes")
    )


def returned_orders(returns: DataFrame) -> DataFrame:
    """Return one (order_id, is_returned) row per order with a "yes" notice, ignoring any "no"."""
    return (
        yes_notices(returns)
        .select("order_id")
        .distinct()
        .withColumn("is_returned", lit(True))
    )


def deduplicate_managers(people: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return one (region, regional_manager, n_managers) row per non-null region and `per` group.

    If a region has multiple managers, the first in code point order is used, so that joins on
    region never duplicate order lines.
    """
    return (
        normalise_column_names(people)
        .filter(col("region").isNotNull())
        .groupBy(*per, "region")
        .agg(
            F.min("person").alias("regional_manager"),
            count_distinct("person").alias("n_managers"),
        )
    )
