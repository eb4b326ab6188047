"""The medallion pipeline: a full refresh of bronze, silver and the marts from raw CSV files."""

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.bronze.feeds import FEEDS, ORDERS, PEOPLE, RETURNS
from tallyhouse.bronze.ingest import (
    fingerprint_raw_files,
    resolve_feed_paths,
    load_bronze,
)
from tallyhouse.gold.marts import CATEGORY_MART, REGIONAL_MART, write_gold
from tallyhouse.plans.runner import RetryPolicy, Stage, run_stages
from tallyhouse.quality.profiles import count_cast_failures
from tallyhouse.silver.enrichment import (
    SILVER_TABLE,
    report_manager_conflicts,
    write_silver,
)
from tallyhouse.sources.warehouse import Draft, Warehouse
from tallyhouse.streaming.lines import ingest_bronze_files

BRONZE, SILVER, GOLD = STAGE_NAMES = ("bronze", "silver", "gold")


def build_medallion_stages(
    spark: SparkSession, raw_dir: str, *, strict: bool = False
) -> list[Stage]:
    """Build the bronze, silver and gold stages.

    Stages share only persisted tables and overwrite their outputs, so each is safe to rerun.
    """
    build_bronze = partial(load_bronze, raw_dir=raw_dir)
    build_silver = partial(_write_silver_from_bronze, strict=strict)
    return [
        Stage(
            BRONZE,
            tuple(feed.table for feed in FEEDS),
            build_bronze,
            fingerprint_raw_files(spark, raw_dir),
        ),
        Stage(SILVER, (SILVER_TABLE,), build_silver, "strict" if strict else "lenient"),
        Stage(GOLD, (CATEGORY_MART, REGIONAL_MART), write_gold),
    ]


def run_medallion(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    policy: RetryPolicy = RetryPolicy(),
    *,
    only: Collection[str] = STAGE_NAMES,
    resume: bool = True,
    strict: bool = False,
) -> Warehouse:
    """Rebuild the tables from the CSV files under `raw_dir`, or resume an interrupted run.

    An interrupted run resumes only if the input files are unchanged; otherwise it starts over.
    `only` selects the stages to run, such as just gold after a silver rollback. With `strict`,
    an unparseable date or number, or a region with multiple managers, fails the silver stage.
    """
    if unknown := set(only) - set(STAGE_NAMES):
        raise ValueError(f"there are no stages {sorted(unknown)}, only {STAGE_NAMES}")
    warehouse = Warehouse(spark, warehouse_dir)
    stages = [
        stage
        for stage in build_medallion_stages(spark, raw_dir, strict=strict)
        if stage.name in only
    ]
    run_stages(warehouse, stages, policy, resume=resume).raise_for_failure()
    return warehouse


def build_feed_streams(warehouse: Warehouse, raw_dir: str) -> list[DataStreamWriter]:
    """Build bronze stream writers for the `orders` and `returns` directories under `raw_dir`.

    The manager list is overwritten rather than appended to, so it is reloaded here as a batch.
    """
    spark, writers = warehouse.spark, []
    for feed in (ORDERS, RETURNS):
        feed_dir, *_ = resolve_feed_paths(
            spark, raw_dir, replace(feed, locations=(feed.name,))
        )
        writers.append(ingest_bronze_files(warehouse, feed_dir, feed))
    with warehouse.publishing() as draft:
        load_bronze(draft, raw_dir, [PEOPLE])
    return writers


def _write_silver_from_bronze(draft: Draft, strict: bool) -> None:
    orders, returns, people = (draft.read(feed.table) for feed in FEEDS)
    if strict:
        report_manager_conflicts(people, strict=True)
        count_cast_failures(orders, strict=True)
    write_silver(draft, orders, returns, people)
