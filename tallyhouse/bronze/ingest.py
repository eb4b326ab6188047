"""The bronze stage: load the feeds' CSV files into tables and account for every line."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    col,
    count_distinct,
    count_if,
    lit,
    when,
    xxhash64,
)

from tallyhouse.bronze.feeds import FEEDS, Feed
from tallyhouse.bronze.records import LOADED, SKIPPED, classify_lines
from tallyhouse.errors import MissingFeedError
from tallyhouse.functions.dates import timestamp_literal, utc_now
from tallyhouse.operators.joins import union_by_name
from tallyhouse.schemas import INGESTION_TIMESTAMP
from tallyhouse.session import map_concurrently
from tallyhouse.sources.csv_lines import CsvLines, list_files, read_files
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.warehouse import Draft, Warehouse

PREVIEW_ROWS = 10

log = logging.getLogger(__name__)


def load_bronze(draft: Draft, raw_dir: str, feeds: Sequence[Feed] = FEEDS) -> None:
    """Overwrite the feeds' tables from files in `raw_dir`, using a shared ingestion timestamp."""
    ingested_at = utc_now()

    def load_feed(feed: Feed) -> None:
        files = read_files(draft.spark, resolve_feed_paths(draft.spark, raw_dir, feed))
        write_feed_lines(draft, files, feed, ingested_at)
        preview = draft.read(feed.table).head(PREVIEW_ROWS)
        log.info("%s reads back, starting with %s", feed.table, preview)

    map_concurrently(draft.spark, load_feed, feeds)


def resolve_feed_paths(spark: SparkSession, raw_dir: str, feed: Feed) -> list[str]:
    """Return a feed's input paths. Raise if none exist, since loading would empty its table."""
    raw_folder = Folder(spark, raw_dir)
    paths = [
        raw_folder.path_of(name)
        for name in raw_folder.names()
        if name.lower() in feed.locations
    ]
    if not paths:
        raise MissingFeedError(f"{raw_dir} holds none of {', '.join(feed.locations)}")
    return paths


def fingerprint_raw_files(spark: SparkSession, raw_dir: str) -> str:
    """Return the raw directory URI and a hash of its feed files' names, sizes and timestamps."""
    raw_folder = Folder(spark, raw_dir)
    locations = {name for feed in FEEDS for name in feed.locations}
    paths = [
        raw_folder.path_of(name)
        for name in raw_folder.names()
        if name.lower() in locations
    ]
    (digest,) = list_files(spark, paths).agg(F.hex(bit_xor(xxhash64("*")))).first()
    return f"{raw_folder.uri()} {digest}"


def write_feed_lines(
    draft: Draft,
    files: CsvLines,
    feed: Feed,
    ingested_at: datetime,
    *,
    append: bool = False,
) -> None:
    """Parse the lines once and route each to the feed's main, quarantine or skipped table."""
    lines = classify_lines(files, feed).withColumns(
        {"reason": col("outcome"), INGESTION_TIMESTAMP: timestamp_literal(ingested_at)}
    )
    target_table = (
        when(col("outcome") == LOADED, feed.table)
        .when(col("outcome") == SKIPPED, feed.skipped_table)
        .otherwise(feed.quarantine_table)
    )
    columns_by_table = {
        feed.table: ["file_name", *feed.columns, INGESTION_TIMESTAMP],
        feed.quarantine_table: [
            "file_name",
            "line_text",
            "reason",
            INGESTION_TIMESTAMP,
        ],
        feed.skipped_table: [
            "file_name",
            "source",
            "line_text",
            "header_ok",
            INGESTION_TIMESTAMP,
        ],
    }
    draft.route(lines, target_table, columns_by_table, append=append)


def count_lines_by_file(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Count loaded, rejected and skipped lines per file from the stored tables."""
    lines = union_by_name(
        warehouse.read(table).withColumn("stored_in", lit(table))
        for table in (feed.table, feed.quarantine_table, feed.skipped_table)
    )
    stored_in = col("stored_in")
    # The skipped table also holds each physical file's header line; exclude those from the count.
    header_count = count_distinct("source")
    return lines.groupBy(lit(feed.name).alias("feed"), "file_name").agg(
        bool_and("header_ok").alias("header_ok"),
        count_if(stored_in == feed.table).alias("loaded_rows"),
        count_if(stored_in == feed.quarantine_table).alias("rejected_rows"),
        (count_if(stored_in == feed.skipped_table) - header_count).alias(
            "skipped_lines"
        ),
    )


def read_quarantined_records(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the feed's raw quarantined lines with their rejection reasons."""
    quarantine = warehouse.read(feed.quarantine_table)
    return quarantine.select(
        lit(feed.name).alias("feed"), "file_name", "line_text", "reason"
    )
