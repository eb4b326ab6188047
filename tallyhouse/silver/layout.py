"""Partition expressions for the silver tables that are updated in place.

Returns affect recent orders and a backfill affects a single load, so monthly
partitions limit each rewrite to a small part of the table.
"""

from tallyhouse.schemas import INGESTION_TIMESTAMP

BY_ORDER_MONTH = "trunc(order_date, 'month')"
BY_LOAD_MONTH = f"trunc(CAST({INGESTION_TIMESTAMP} AS date), 'month')"
