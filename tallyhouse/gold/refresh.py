"""Refresh the regional mart from the incrementally loaded silver table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.gold.marts import regional_performance
from tallyhouse.silver.incremental import INCREMENTAL_SILVER_TABLE
from tallyhouse.sources.warehouse import Warehouse, partition_name

INCREMENTAL_REGIONAL_MART = "gold_regional_incremental"

# The month of a mart row, matching the silver partition that contains its source lines.
_MART_MONTH_SQL = "make_date(order_year, order_month, 1)"


def rebuild_months(mart: DataFrame, months: list[str], lines: DataFrame) -> DataFrame:
    """Return the regional mart with the rows for `months` recomputed from their `lines`."""
    unchanged_df = mart.filter(~partition_name(_MART_MONTH_SQL).isin(months))
    return unchanged_df.unionByName(regional_performance(lines))


def refresh_regional_mart(warehouse: Warehouse) -> None:
    """Update the mart to the current silver version, recomputing only the months that changed.

    Silver is partitioned by order month, and a partition's files change exactly when a line is
    inserted or flagged. Comparing the directories of two versions therefore finds the changed
    months without reading any data. `refreshed` marks the rows replaced by the last refresh.
    """
    mart_table = INCREMENTAL_REGIONAL_MART
    with warehouse.publishing() as transaction:
        silver_version = transaction.version(INCREMENTAL_SILVER_TABLE)
        last_processed_version = transaction.properties(mart_table).get(
            "silver_version"
        )
        if last_processed_version == silver_version.number:
            return
        if last_processed_version is None:
            mart_df = regional_performance(warehouse.rows(silver_version))
            is_refreshed = lit(False)
        else:
            changed_months = silver_version.changed_since(
                warehouse.version(INCREMENTAL_SILVER_TABLE, last_processed_version)
            )
            is_refreshed = partition_name(_MART_MONTH_SQL).isin(changed_months)
            existing_df = transaction.read(mart_table).drop("refreshed")
            mart_df = rebuild_months(
                existing_df,
                changed_months,
                warehouse.rows(silver_version, changed_months),
            )
        transaction.overwrite(mart_table, mart_df.withColumn("refreshed", is_refreshed))
        transaction.set_properties(mart_table, silver_version=silver_version.number)
