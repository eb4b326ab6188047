"""Silver enrichment: join returns and managers to order lines without fan-out."""

import logging
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.errors import DataQualityError
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.schemas import INGESTION_TIMESTAMP, ORDER_COLUMNS
from tallyhouse.session import run_concurrently
from tallyhouse.silver.cleaning import (
    clean_orders,
    deduplicate_managers,
    returned_orders,
)
from tallyhouse.sources.warehouse import Draft

SILVER_TABLE = "silver_orders_enriched"
_JOIN_KEYS = ("region", "order_id")
SILVER_COLUMNS = (
    *_JOIN_KEYS,
    *(name for name in ORDER_COLUMNS if name not in _JOIN_KEYS),
    INGESTION_TIMESTAMP,
    "is_returned",
    "regional_manager",
)
MANAGER_CONFLICTS_TABLE = "silver_manager_conflicts"
_REGIONS_PER_MESSAGE = 100

log = logging.getLogger(__name__)


def flag_returns(lines: DataFrame, returned_ids: DataFrame) -> DataFrame:
    """Add a non-null `is_returned` flag by joining the output of `returned_orders` on order_id."""
    return null_safe_join(lines, returned_ids, ["order_id"]).fillna(
        {"is_returned": False}
    )


def flag_orders(orders: DataFrame, returned_ids: DataFrame) -> DataFrame:
    """Add `is_returned` to order-level aggregates; the join reuses the aggregation's shuffle."""
    return orders.join(returned_ids, "order_id", "left").fillna({"is_returned": False})


def assign_managers(lines: DataFrame, people: DataFrame) -> DataFrame:
    """Add `regional_manager` by joining on region; null if the region is null or has no manager."""
    return null_safe_join(
        lines, deduplicate_managers(people).drop("n_managers"), ["region"]
    )


def enrich_orders(
    orders: DataFrame, returns: DataFrame, people: DataFrame
) -> DataFrame:
    """Build silver lines from the three bronze tables, exactly one per row of `orders`."""
    return enrich_with(orders, returned_orders(returns), people)


def enrich_with(
    orders: DataFrame, returned_ids: DataFrame, people: DataFrame
) -> DataFrame:
    """Build silver lines like `enrich_orders`, using the precomputed `returned_orders` output."""
    flagged = flag_returns(clean_orders(orders), returned_ids)
    return assign_managers(flagged, people).selectExpr(*SILVER_COLUMNS)


def find_manager_conflicts(people: DataFrame) -> DataFrame:
    """Return regions with multiple managers, with the selected manager and the manager count."""
    return deduplicate_managers(people).filter(col("n_managers") > 1)


def report_manager_conflicts(people: DataFrame, *, strict: bool = False) -> None:
    """Warn about regions with multiple managers; if `strict`, also raise `DataQualityError`."""
    _report_conflicts(find_manager_conflicts(people), strict)


def write_manager_conflicts(draft: Draft, people: DataFrame) -> None:
    """Write regions with multiple managers to the conflicts table and warn about them."""
    draft.overwrite(MANAGER_CONFLICTS_TABLE, find_manager_conflicts(people))
    _report_conflicts(draft.read(MANAGER_CONFLICTS_TABLE))


def write_silver(
    draft: Draft, orders: DataFrame, returns: DataFrame, people: DataFrame
) -> None:
    """Overwrite the silver table from the three bronze tables, with schema evolution enabled."""
    silver = enrich_orders(orders, returns, people)
    run_concurrently(
        draft.spark,
        lambda: draft.overwrite(SILVER_TABLE, silver, merge_schema=True),
        lambda: write_manager_conflicts(draft, people),
    )


def _report_conflicts(conflicts: DataFrame, strict: bool = False) -> None:
    regions = (row.region for row in conflicts.toLocalIterator())
    n_regions = 0
    last_region = None
    while batch := list(islice(regions, _REGIONS_PER_MESSAGE)):
        log.warning(
            "regions with several managers, of whom the first is used: %s",
            sorted(batch),
        )
        n_regions = n_regions + len(batch)
        last_region = batch[-1]
    if n_regions and strict:
        raise DataQualityError(
            f"{n_regions} region(s) with several managers, such as {last_region}; the log names them all"
        )
