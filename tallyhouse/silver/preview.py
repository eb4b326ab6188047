"""Deterministic preview of the latest order lines, used as a sanity check after a load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

PREVIEW_COLUMNS = (
    "order_id",
    "order_date",
    "category",
    "region",
    "regional_manager",
    "sales",
    "profit",
    "is_returned",
)
_TIE_BREAKERS = ("order_id", "category", "region", "sales", "profit")


def get_latest_lines(lines: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest `limit` lines by order date, breaking ties for a deterministic preview."""
    sort_order = [desc_nulls_last("order_date"), *map(asc_nulls_last, _TIE_BREAKERS)]
    return lines.orderBy(*sort_order).limit(limit)
