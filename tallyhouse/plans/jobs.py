"""Jobs that run the medallion pipeline or operate on versions of the silver table.

The versioning jobs use the silver table in the given warehouse. If it doesn't exist, they first
build its history from the ingestion timestamps in the source directory.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.bronze.feeds import FEEDS, PEOPLE
from tallyhouse.bronze.jobs import simulate_feed_arrivals, unpack_feeds
from tallyhouse.errors import TallyhouseError
from tallyhouse.functions.dates import in_time_range
from tallyhouse.gold.marts import (
    CATEGORY_MART,
    MONTHLY_MART,
    REGIONAL_MART,
    regional_performance,
    stacked_marts,
    write_gold,
)
from tallyhouse.gold.trends import monthly_performance
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.access import figures_by_name, register_audiences
from tallyhouse.plans.erasure import erase_inactive_customers
from tallyhouse.plans.medallion import build_medallion_stages, run_medallion
from tallyhouse.plans.rollback import (
    audit_silver,
    line_differences,
    regional_differences,
    roll_back,
    silver_history,
)
from tallyhouse.plans.runner import RetryPolicy, PipelineRun, Stage, run_stages
from tallyhouse.plans.update import update_medallion
from tallyhouse.schemas import INGESTED_AT
from tallyhouse.session import map_concurrently, run_concurrently
from tallyhouse.silver.cleaning import clean_orders, with_load_time
from tallyhouse.silver.enrichment import SILVER_TABLE, write_silver
from tallyhouse.silver.views import read_flagged_lines, read_raw_tables
from tallyhouse.sources.pruning import select_loads
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Draft, Warehouse

EVOLVING_TABLE = "silver_order_sales"


@dataclass(frozen=True)
class Deployment:
    """A full rebuild of silver from bronze rows ingested before `loaded_until` (all if None)."""

    published_at: datetime
    loaded_until: datetime | None


# Silver deployment history. The last deployment included the corrupt October 2024 load.
DEPLOYMENTS = (
    Deployment(published_at=datetime(2023, 1, 1), loaded_until=datetime(2023, 1, 1)),
    Deployment(published_at=datetime(2024, 10, 1), loaded_until=datetime(2024, 10, 1)),
    Deployment(published_at=datetime(2025, 4, 1), loaded_until=None),
)
STABLE_VERSION = 1
# The archived files arrived in three batches, split at these cutoffs.
DELIVERY_CUT_OFFS = (datetime(2024, 2, 1), datetime(2024, 10, 1))


def medallion_full_run(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run bronze, silver and gold on the archived CSV files, and return the union of both marts."""
    warehouse = run_medallion(spark, unpack_feeds(spark, source_dir), warehouse_dir)
    return stacked_marts(warehouse.read(CATEGORY_MART), warehouse.read(REGIONAL_MART))


def medallion_incremental_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cut_offs: Sequence[datetime] = DELIVERY_CUT_OFFS,
) -> DataFrame:
    """Process each batch of CSV files incrementally, and return both marts as of each run."""
    warehouse = Warehouse(spark, warehouse_dir)
    snapshots = []
    for run_number, raw_dir in enumerate(
        simulate_feed_arrivals(spark, source_dir, cut_offs), start=1
    ):
        new_files = lit(update_medallion(warehouse, raw_dir)).cast("bigint")
        marts = stacked_marts(
            warehouse.read(CATEGORY_MART), warehouse.read(REGIONAL_MART)
        )
        snapshots.append(
            marts.select(
                lit(run_number).alias("run_no"), new_files.alias("new_files"), "*"
            )
        )
    return union_by_name(snapshots)


def medallion_restart(
    spark: SparkSession, source_dir: str, failing: str = "silver"
) -> DataFrame:
    """Test recovery by failing one stage until the run aborts, then resuming the run.

    Returns each stage's outcome in both runs, and the row count visible to readers after each run.
    """
    warehouse = Warehouse(spark)
    stages = build_medallion_stages(spark, unpack_feeds(spark, source_dir))
    faulty_stages = [
        _inject_failures(stage) if stage.name == failing else stage for stage in stages
    ]
    no_wait_policy = RetryPolicy(wait=timedelta(0))
    return union_by_name(
        _build_run_report(
            warehouse, run_stages(warehouse, pipeline, no_wait_policy), stages
        )
        for pipeline in (faulty_stages, stages)
    )


def publish_snapshot(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    loaded_until: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Publish and return a snapshot of silver as of an ingestion cutoff, such as a year end."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.publishing() as draft:
        _write_silver_until(draft, source_dir, loaded_until)
    return warehouse.read(SILVER_TABLE)


def snapshot_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    restore: int = STABLE_VERSION,
) -> DataFrame:
    """List silver's versions, including restores, with metrics for choosing a stable one.

    An existing silver table isn't modified. Otherwise its history is built first, ending with a
    rollback to version `restore`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if SILVER_TABLE not in warehouse.tables():
        roll_back(
            deploy_silver(spark, source_dir, warehouse.folder.path),
            SILVER_TABLE,
            restore,
        )
    return silver_history(warehouse).drop("committed_at")


def snapshot_as_of(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    number: int = 0,
    time: datetime = datetime(2024, 12, 31),
) -> DataFrame:
    """Read silver using time travel, once by version number and once by timestamp."""
    warehouse = deploy_silver(spark, source_dir, warehouse_dir)
    versions_by_request = {
        "by_version": warehouse.version(SILVER_TABLE, number),
        "by_time": warehouse.version(SILVER_TABLE, as_of=time),
    }
    return union_by_name(
        warehouse.rows(version).select(
            lit(request).alias("request"),
            lit(version.number).cast("bigint").alias("version"),
            "row_id",
            "order_id",
            "order_date",
            "region",
            "regional_manager",
            "sales",
            "profit",
            "is_returned",
        )
        for request, version in versions_by_request.items()
    )


def snapshot_diff(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    current: int | None = None,
    target: int = STABLE_VERSION,
) -> DataFrame:
    """Preview the order lines that a rollback would remove or change."""
    warehouse = deploy_silver(spark, source_dir, warehouse_dir)
    return line_differences(
        warehouse.read(SILVER_TABLE, current), warehouse.read(SILVER_TABLE, target)
    )


def rollback_silver(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    number: int = STABLE_VERSION,
) -> DataFrame:
    """Roll silver back to a stable version and return the restored table."""
    warehouse = deploy_silver(spark, source_dir, warehouse_dir)
    roll_back(warehouse, SILVER_TABLE, number)
    return warehouse.read(SILVER_TABLE)


def snapshot_restore(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    time: datetime = datetime(2024, 12, 31),
) -> DataFrame:
    """Restore silver to a point in time, for when the version number isn't known."""
    warehouse = deploy_silver(spark, source_dir, warehouse_dir)
    roll_back(
        warehouse, SILVER_TABLE, warehouse.version(SILVER_TABLE, as_of=time).number
    )
    return warehouse.read(SILVER_TABLE)


def snapshot_row_count(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    number: int = STABLE_VERSION,
) -> DataFrame:
    """Verify a restore by counting silver's rows before it, in the target version, and after it."""
    warehouse = deploy_silver(spark, source_dir, warehouse_dir)
    versions_by_state = {
        "before": warehouse.version(SILVER_TABLE).number,
        "target": number,
        "after": roll_back(warehouse, SILVER_TABLE, number).version,
    }
    return union_by_name(
        warehouse.read(SILVER_TABLE, version).agg(
            lit(state).alias("state"),
            lit(version).cast("bigint").alias("version"),
            F.count("*").alias("n_rows"),
        )
        for state, version in versions_by_state.items()
    )


def rollback_gold_impact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    number: int = STABLE_VERSION,
) -> DataFrame:
    """Rebuild the regional mart after a silver rollback and return the metrics that changed."""
    warehouse = deploy_silver(spark, source_dir, warehouse_dir)
    before = warehouse.overwrite(
        REGIONAL_MART, regional_performance(warehouse.read(SILVER_TABLE))
    )
    roll_back(warehouse, SILVER_TABLE, number)
    after = warehouse.overwrite(
        REGIONAL_MART, regional_performance(warehouse.read(SILVER_TABLE))
    )
    return regional_differences(before, after)


def warehouse_rollback_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each silver version's metrics, and how restoring it affects order lines and marts.

    If no warehouse is given, one is built first with a full run per batch, followed by a rollback.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        for raw_dir in simulate_feed_arrivals(
            spark, source_dir, DELIVERY_CUT_OFFS, at_once=[PEOPLE]
        ):
            run_medallion(spark, raw_dir, warehouse.folder.path)
        roll_back(warehouse, SILVER_TABLE, STABLE_VERSION)
    return audit_silver(warehouse)


def serve_catalog_tables(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deploy silver and the marts, roll back, and report what each audience reads at every step.

    A temporary warehouse gets its own databases, so it never replaces a real warehouse's views.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    prefix = "" if warehouse_dir else f"trial_{uuid.uuid4().hex[:8]}_"
    register_audiences(warehouse, prefix)

    def publish_marts_and_read() -> DataFrame:
        with warehouse.publishing() as draft:
            monthly_df = monthly_performance(draft.read(SILVER_TABLE))
            run_concurrently(
                spark,
                lambda: write_gold(draft),
                lambda: draft.overwrite(MONTHLY_MART, monthly_df),
            )
        silver_version = lit(warehouse.version(SILVER_TABLE).number).cast("bigint")
        metrics = figures_by_name(spark, prefix)
        return materialize(metrics.select(silver_version.alias("silver_version"), "*"))

    snapshots = []
    for staged_draft in _build_deployments(warehouse, source_dir):
        with warehouse.publishing() as draft:
            draft.take_over(staged_draft)
        snapshots.append(publish_marts_and_read())
    roll_back(warehouse, SILVER_TABLE, STABLE_VERSION)
    return union_by_name([*snapshots, publish_marts_and_read()])


def customer_data_erasure(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    active_since: datetime = datetime(2023, 4, 1),
) -> DataFrame:
    """Permanently erase long-inactive customers' PII from bronze and silver, and return silver.

    An empty warehouse is first populated from the source directory.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.tables():
        bronze = dict(
            zip(FEEDS, map(with_load_time, read_raw_tables(spark, source_dir)))
        )
        with warehouse.publishing() as draft:
            map_concurrently(
                spark, lambda feed: draft.overwrite(feed.table, bronze[feed]), FEEDS
            )
            write_silver(draft, *(draft.read(feed.table) for feed in FEEDS))
    erase_inactive_customers(warehouse, active_since)
    return warehouse.read(SILVER_TABLE)


def schema_evolution(
    spark: SparkSession, source_dir: str, changed_at: datetime = datetime(2023, 1, 1)
) -> DataFrame:
    """Overwrite a table with schema merging, adding the new column and retaining the old one."""
    warehouse = Warehouse(spark)
    orders, _, _ = read_raw_tables(spark, source_dir)
    initial_df = clean_orders(
        select_loads(orders, in_time_range(INGESTED_AT, None, changed_at))
    )
    base_columns = ["row_id", "order_id", "order_date"]
    warehouse.overwrite(
        EVOLVING_TABLE, initial_df.select(*base_columns, "postal_code", "sales")
    )
    evolved_df = read_flagged_lines(spark, source_dir).select(
        *base_columns, "sales", "is_returned"
    )
    return warehouse.overwrite(EVOLVING_TABLE, evolved_df, merge_schema=True)


def deploy_silver(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> Warehouse:
    """Return the warehouse, first publishing one version per deployment if silver doesn't exist."""
    warehouse = Warehouse(spark, warehouse_dir)
    if SILVER_TABLE not in warehouse.tables():
        for deployment, staged_draft in zip(
            DEPLOYMENTS, _build_deployments(warehouse, source_dir)
        ):
            with warehouse.publishing(at=deployment.published_at) as draft:
                draft.take_over(staged_draft)
    return warehouse


def _build_deployments(warehouse: Warehouse, source_dir: str) -> list[Draft]:
    """Concurrently build an unpublished draft for each deployment."""

    def build_draft(deployment: Deployment) -> Draft:
        draft = warehouse.draft()
        _write_silver_until(draft, source_dir, deployment.loaded_until)
        return draft

    return map_concurrently(warehouse.spark, build_draft, DEPLOYMENTS)


def _write_silver_until(
    draft: Draft, source_dir: str, loaded_until: datetime | None
) -> None:
    orders, returns, people = read_raw_tables(draft.spark, source_dir)
    if loaded_until:
        before_cutoff = in_time_range(INGESTED_AT, None, loaded_until)
        orders = select_loads(orders, before_cutoff)
        returns = returns.filter(before_cutoff)
    write_silver(draft, orders, returns, people)
    draft.set_properties(
        SILVER_TABLE, loaded_until=loaded_until and loaded_until.isoformat()
    )


def _inject_failures(stage: Stage) -> Stage:
    """Return a copy of the stage that always fails.

    The first attempt fails after writing its files but before publishing; retries fail immediately.
    """
    attempts = count(1)

    def build_and_fail(draft: Draft) -> None:
        if next(attempts) == 1:
            stage.build(draft)
        raise TallyhouseError("stopped on purpose by the recovery drill")

    return replace(stage, build=build_and_fail)


def _build_run_report(
    warehouse: Warehouse, run: PipelineRun, stages: Sequence[Stage]
) -> DataFrame:
    published_tables = warehouse.tables()
    empty_df = warehouse.spark.range(0).select()
    return union_by_name(
        union_by_name(
            [
                empty_df,
                *(
                    warehouse.read(t).select()
                    for t in stage.tables
                    if t in published_tables
                ),
            ]
        ).agg(
            lit(run.number).alias("run_no"),
            lit(outcome.stage).alias("stage"),
            lit(outcome.status).alias("status"),
            lit(outcome.attempts).alias("attempts"),
            F.count("*").alias("visible_rows"),
        )
        for stage, outcome in zip(stages, run.outcomes)
    )
