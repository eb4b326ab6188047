"""Incremental medallion pipeline: load only new CSV files into bronze, silver and the marts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, regexp_replace

from tallyhouse.bronze.feeds import FEEDS, ORDERS, PEOPLE, RETURNS, Feed
from tallyhouse.bronze.ingest import write_feed_lines
from tallyhouse.errors import MissingFeedError
from tallyhouse.functions.dates import utc_now
from tallyhouse.gold.marts import (
    CATEGORY_MART,
    REGIONAL_MART,
    sales_by_category,
    write_gold,
)
from tallyhouse.gold.refresh import rebuild_months
from tallyhouse.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    semi_join,
    union_by_name,
)
from tallyhouse.session import map_concurrently, run_concurrently
from tallyhouse.silver.cleaning import deduplicate_managers, returned_orders
from tallyhouse.silver.enrichment import (
    SILVER_TABLE,
    assign_managers,
    enrich_orders,
    write_manager_conflicts,
)
from tallyhouse.silver.layout import BY_ORDER_MONTH
from tallyhouse.sources.csv_lines import list_files, read_files, with_file_names
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Draft, Warehouse, repartition_for_write

INGESTED_FILES_TABLE = "bronze_files"

_SYNCED_TABLES = (
    *(feed.table for feed in FEEDS),
    SILVER_TABLE,
    CATEGORY_MART,
    REGIONAL_MART,
)


def update_medallion(warehouse: Warehouse, raw_dir: str) -> int:
    """Ingest the files under `raw_dir` that no earlier update loaded, and return their count.

    Afterwards, silver and both marts match a full run over all files ingested so far: new return
    notices and manager lists also apply to existing order lines. Files are identified by their path
    relative to the raw folder, regardless of modification time, so each delivery needs a new file
    name. A feed without files is treated as empty.

    All tables and the list of ingested files are published atomically, so an interrupted update is
    safe to retry, and an update without new files is a no-op. The first update after a full run
    reloads all files. After a rollback, the next update rebuilds silver and the marts from bronze.
    """
    spark = warehouse.spark
    raw = Folder(warehouse.spark, raw_dir)
    if not raw.has(""):
        raise MissingFeedError(f"there is no raw folder {raw_dir}")
    paths = {
        feed: [
            raw.path_of(name) for name in raw.names() if name.lower() in feed.locations
        ]
        for feed in FEEDS
    }
    with warehouse.publishing() as draft:
        is_incremental = all(
            draft.properties(feed.table).get("updated") for feed in FEEDS
        )
        files = _list_feed_files(warehouse, raw, paths)
        if is_incremental:
            files = files.join(draft.read(INGESTED_FILES_TABLE), "path", "left_anti")
        # Safe to collect: Spark already holds the names of all input files in driver memory.
        files = materialize(files)
        new_files = files.collect()
        if is_incremental and not new_files:
            return 0

        in_sync = is_incremental and _are_published_together(
            draft, [INGESTED_FILES_TABLE, *_SYNCED_TABLES]
        )
        ingested_at = utc_now()

        def ingest_new_files(feed: Feed) -> None:
            sources = [file.source for file in new_files if file.feed == feed.name]
            lines = read_files(spark, paths[feed], only=sources)
            write_feed_lines(draft, lines, feed, ingested_at, append=is_incremental)
            draft.set_properties(feed.table, updated=True)

        map_concurrently(spark, ingest_new_files, FEEDS)
        ingested_files = files.select("feed", "path", "file_name")
        (draft.append if is_incremental else draft.overwrite)(
            INGESTED_FILES_TABLE, ingested_files
        )
        run_concurrently(
            spark,
            lambda: _update_incrementally(draft) if in_sync else _rebuild(draft),
            lambda: write_manager_conflicts(draft, draft.read(PEOPLE.table)),
        )
    return len({(file.feed, file.file_id) for file in new_files})


def _list_feed_files(
    warehouse: Warehouse, raw: Folder, paths: dict[Feed, list[str]]
) -> DataFrame:
    """Return one row per file, with its `feed` and its `path` relative to the raw folder."""
    depth = len([segment for segment in raw.uri().split("/") if segment])
    relative_path = regexp_replace("source", f"^(?:[^/]+/+){{{depth}}}", "")
    return union_by_name(
        with_file_names(
            list_files(warehouse.spark, feed_paths), feed_paths
        ).withColumns({"feed": lit(feed.name), "path": relative_path})
        for feed, feed_paths in paths.items()
    )


def _are_published_together(draft: Draft, tables: list[str]) -> bool:
    return len({draft.version(table).entry for table in tables}) == 1


def _rebuild(draft: Draft) -> None:
    lines = repartition_for_write(
        enrich_orders(*(draft.read(feed.table) for feed in FEEDS)), BY_ORDER_MONTH
    )
    draft.overwrite(SILVER_TABLE, lines, partition_by=BY_ORDER_MONTH, merge_schema=True)
    write_gold(draft)


def _update_incrementally(draft: Draft) -> None:
    """Update silver and the marts with the rows appended to bronze in this draft.

    The regional mart is recomputed for the changed months. The category mart counts distinct orders
    across all months, so any new order lines force a full recompute from six silver columns.
    """
    previous_version = draft.version(SILVER_TABLE)
    _update_silver(draft)
    changed_months = draft.version(SILVER_TABLE).changed_since(previous_version)
    changed_lines = draft.read(SILVER_TABLE, changed_months)
    marts = {
        REGIONAL_MART: rebuild_months(
            draft.read(REGIONAL_MART), changed_months, changed_lines
        ),
        CATEGORY_MART: draft.read(CATEGORY_MART),
    }
    if not draft.read_added(ORDERS.table).isEmpty():
        marts[CATEGORY_MART] = sales_by_category(draft.read(SILVER_TABLE))
    map_concurrently(
        draft.spark, lambda mart: draft.overwrite(mart, marts[mart]), marts
    )


def _update_silver(draft: Draft) -> None:
    """Append new order lines, and rewrite month partitions with stale return flags or managers."""
    people = draft.read(PEOPLE.table)
    existing = draft.read(SILVER_TABLE)
    new_returns = broadcast_if_small(returned_orders(draft.read_added(RETURNS.table)))
    stale_lines = semi_join(
        existing.filter("NOT is_returned"), new_returns.select("order_id")
    )
    if not draft.read_added(PEOPLE.table).isEmpty():
        managers = deduplicate_managers(people).selectExpr(
            "region", "regional_manager AS listed"
        )
        reassigned = null_safe_join(existing, managers, ["region"]).filter(
            "NOT regional_manager <=> listed"
        )
        stale_lines = stale_lines.union(reassigned.drop("listed"))
    stale_partitions = draft.partitions_of(SILVER_TABLE, stale_lines)

    lines = draft.read(SILVER_TABLE, stale_partitions)
    with_returns = null_safe_join(
        lines, new_returns.toDF("order_id", "new"), ["order_id"]
    )
    flagged = with_returns.withColumn("is_returned", coalesce("new", "is_returned"))
    updates = assign_managers(flagged.drop("new", "regional_manager"), people)
    inserts = enrich_orders(
        draft.read_added(ORDERS.table), draft.read(RETURNS.table), people
    )
    rows = repartition_for_write(
        union_by_name([updates, inserts]), BY_ORDER_MONTH
    ).select(*existing.columns)
    draft.replace_partitions(SILVER_TABLE, stale_partitions, rows)
