"""Bronze jobs that read the feeds' CSV files from line archives in a source directory."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.bronze.feeds import FEEDS, ORDERS, PEOPLE, RETURNS, Feed
from tallyhouse.bronze.inference import infer_column_types
from tallyhouse.bronze.ingest import (
    count_lines_by_file,
    load_bronze,
    read_quarantined_records,
)
from tallyhouse.bronze.records import get_valid_records, build_header_report
from tallyhouse.functions.dates import in_time_range
from tallyhouse.operators.joins import null_safe_join, union_by_name
from tallyhouse.schemas import INGESTION_TIMESTAMP
from tallyhouse.session import map_concurrently
from tallyhouse.sources.csv_lines import NAMES_FOLDER, from_archive, unpack_archive
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.tables import read_source
from tallyhouse.sources.warehouse import Warehouse


def unpack_feeds(
    spark: SparkSession, source_dir: str, feeds: Sequence[Feed] = FEEDS
) -> str:
    """Unpack the feeds' line archives into a new raw directory and return its path."""
    raw_dir = scratch_path(spark, "raw")

    def unpack_feed(feed: Feed) -> None:
        unpack_archive(
            read_source(spark, source_dir, feed.archive), f"{raw_dir}/{feed.name}"
        )

    map_concurrently(spark, unpack_feed, feeds)
    return raw_dir


def simulate_feed_arrivals(
    spark: SparkSession,
    source_dir: str,
    cutoffs: Sequence[datetime],
    at_once: Sequence[Feed] = (),
) -> Iterator[str]:
    """Add files to a new raw directory in batches, yielding its path after each batch.

    Each cutoff's batch adds the files that landed before it, and a final batch adds the rest.
    A file lands whole, at its latest `landed_at`. Feeds in `at_once` arrive in the first batch.
    """
    folder = Folder(spark, scratch_path(spark, "deliveries"))

    def stage_feed(feed: Feed) -> None:
        archive = read_source(spark, source_dir, feed.archive)
        feed_cutoffs = () if feed in at_once else cutoffs
        cutoff_flags = (
            in_time_range(F.max("landed_at"), cutoff, None).cast("int")
            for cutoff in feed_cutoffs
        )
        file_batches = archive.groupBy("file_name").agg(
            sum(cutoff_flags, lit(0)).alias("delivery")
        )
        staging_dir = folder.path_of(f"waiting/{feed.name}")
        unpack_archive(
            null_safe_join(archive, file_batches, ["file_name"]),
            staging_dir,
            ["delivery"],
        )
        folder.move(
            f"waiting/{feed.name}/{NAMES_FOLDER}", f"raw/{feed.name}/{NAMES_FOLDER}"
        )

    map_concurrently(spark, stage_feed, FEEDS)
    for batch_id in range(len(cutoffs) + 1):
        for feed in FEEDS:
            if folder.has(batch_dir := f"waiting/{feed.name}/delivery={batch_id}"):
                folder.move(batch_dir, f"raw/{feed.name}/{batch_id}")
        yield folder.path_of("raw")


def bronze_ingestion(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all three feeds into bronze and count loaded, rejected and skipped lines per file."""
    warehouse = _load_feeds(spark, source_dir, warehouse_dir, FEEDS)
    return union_by_name(count_lines_by_file(warehouse, feed) for feed in FEEDS)


def bronze_quarantine(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all three feeds and return the quarantined records with file name and reason."""
    warehouse = _load_feeds(spark, source_dir, warehouse_dir, FEEDS)
    return union_by_name(read_quarantined_records(warehouse, feed) for feed in FEEDS)


def bronze_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the order files as raw strings, handling variations in quoting and header spelling."""
    return _load_and_read_feed(spark, source_dir, warehouse_dir, ORDERS)


def bronze_returns(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the return notice files as raw strings."""
    return _load_and_read_feed(spark, source_dir, warehouse_dir, RETURNS)


def bronze_people(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the regional manager files as raw strings."""
    return _load_and_read_feed(spark, source_dir, warehouse_dir, PEOPLE)


def bronze_schema_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer each order file's column types to report schema drift and codes with leading zeros."""
    files = from_archive(read_source(spark, source_dir, ORDERS.archive))
    return infer_column_types(get_valid_records(files, ORDERS), ORDERS.columns)


def silver_header_normalise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each header field's snake_case name in silver and flag name collisions."""
    return union_by_name(
        build_header_report(
            from_archive(read_source(spark, source_dir, feed.archive)).headers
        ).select(lit(feed.name).alias("feed"), "*")
        for feed in FEEDS
    )


def _load_feeds(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    feeds: Sequence[Feed],
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.publishing() as draft:
        load_bronze(draft, unpack_feeds(spark, source_dir, feeds), feeds)
    return warehouse


def _load_and_read_feed(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, feed: Feed
) -> DataFrame:
    warehouse = _load_feeds(spark, source_dir, warehouse_dir, [feed])
    return warehouse.read(feed.table).drop(INGESTION_TIMESTAMP)
