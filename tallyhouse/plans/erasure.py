"""PII erasure for long-inactive customers."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tallyhouse.bronze.feeds import ORDERS
from tallyhouse.functions.dates import in_time_range
from tallyhouse.operators.joins import broadcast_if_small, null_safe_join, not_matching
from tallyhouse.schemas import INGESTION_TIMESTAMP
from tallyhouse.session import map_concurrently
from tallyhouse.sources.warehouse import Draft, Warehouse, repartition_for_write

PII_COLUMNS = ("customer_id", "customer_name", "city", "postal_code")

log = logging.getLogger(__name__)


def erase_inactive_customers(warehouse: Warehouse, active_since: datetime) -> list[str]:
    """Null out `PII_COLUMNS` for customers with no bronze order ingested since `active_since`.

    Every table with those columns is handled in a single commit. No rows are deleted and no
    amounts change, so the marts are unaffected. If any version of a table contains an inactive
    customer, its earlier versions are expired so that a rollback can't restore the PII. Other
    tables are left unchanged, which makes the erasure idempotent.

    Returns the paths of the expired versions, which storage cleanup must still delete.
    Raw files and quarantined records are unparsed text and aren't covered.
    """
    warehouse.version(ORDERS.table)
    recent_orders = _read_all_versions(warehouse, ORDERS.table).filter(
        in_time_range(INGESTION_TIMESTAMP, active_since, None)
    )
    active_customers = broadcast_if_small(
        recent_orders.select("customer_id").dropna().distinct()
    )

    with warehouse.publishing() as draft:
        pii_columns = set(PII_COLUMNS)
        table_versions = draft.base.tables
        pii_tables = [
            name
            for name, version in table_versions.items()
            if pii_columns <= set(version.columns)
        ]
        paths_per_table = map_concurrently(
            draft.spark,
            lambda table: _erase_from_table(draft, table, active_customers),
            pii_tables,
        )
    expired_paths = sorted(path for paths in paths_per_table for path in paths)
    log.info("folders with erased details, to be removed: %s", expired_paths)
    return expired_paths


def _erase_from_table(
    draft: Draft, table: str, active_customers: DataFrame
) -> set[str]:
    customer_ids = (
        _read_all_versions(draft.warehouse, table).select("customer_id").dropna()
    )
    if not_matching(customer_ids, active_customers).isEmpty():
        return set()
    version = draft.version(table)
    flagged_df = null_safe_join(
        draft.read(table),
        active_customers.withColumn("_active", lit(True)),
        ["customer_id"],
    )
    retain_pii = isnull("customer_id") | isnotnull("_active")
    erased_df = flagged_df.withColumns(
        {name: when(retain_pii, col(name)) for name in PII_COLUMNS}
    )
    output_df = repartition_for_write(erased_df.drop("_active"), version.partition_by)
    draft.replace_partitions(table, list(version.folders), output_df)
    draft.retire_history(table)
    return _all_paths(draft.warehouse, table)


def _all_paths(warehouse: Warehouse, table: str) -> set[str]:
    return {
        path
        for version in warehouse.history(table)
        for path in warehouse.paths(version)
    }


def _read_all_versions(warehouse: Warehouse, table: str) -> DataFrame:
    """Read customer IDs and ingestion timestamps from all versions, scanning shared paths once."""
    reader = warehouse.spark.read.schema(
        f"customer_id string, {INGESTION_TIMESTAMP} timestamp_ntz"
    )
    return reader.parquet(*_all_paths(warehouse, table), recursiveFileLookup=True)
