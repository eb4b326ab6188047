"""Partitioned writes of wide order lines must avoid sorts and shuffles."""

import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from tallyhouse.operators.joins import not_matching
from tallyhouse.operators.upsert import rewrite_partitions
from tallyhouse.quality.jobs import load_quality_gate, silver_quarantine
from tallyhouse.session import map_concurrently
from tallyhouse.silver.backfill import TYPED_LINES_TABLE
from tallyhouse.silver.jobs import silver_backfill_dates
from tallyhouse.sources.partitioned import MAX_CONCURRENT_WRITERS, write_partitioned
from tallyhouse.sources.warehouse import Warehouse, needs_repartition
from tallyhouse.streaming import jobs as streams
from tests.costs import measured
from tests.support import make_change_record, line, table, values, write_source

N_LINES, NAME_BYTES = 600, 2000
TOTAL_NAME_BYTES = N_LINES * NAME_BYTES


@pytest.fixture(scope="module")
def wide_source(tmp_path_factory):
    """Three monthly loads. The long random names and the bad amount are made up for the test."""
    rng = random.Random(8)
    lines = [
        line(
            row_id=i,
            order_date=f"{i % 3 + 1}/1/2024",
            product_name=rng.randbytes(NAME_BYTES // 2).hex(),
            sales="1" if i else "unreadable",
            ingested_at=datetime(2024, i % 3 + 1, 2),
        )
        for i in range(N_LINES)
    ]
    changes = [make_change_record(1, datetime(2024, 4, 1), is_delete=True, row_id=0)]
    return write_source(
        tmp_path_factory.mktemp("wide"), raw_orders=lines, order_changes=changes
    )


def test_writes_more_partitions_than_writer_limit_without_changing_session_conf(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    df = spark.range(0, 200, 1, 1).selectExpr(
        "id", f"int(id % {MAX_CONCURRENT_WRITERS + 5}) AS part"
    )
    paths = [str(tmp_path / name) for name in "ab"]
    map_concurrently(spark, lambda path: write_partitioned(df, "part", path), paths)
    assert [values(spark.read.parquet(path)) for path in paths] == [values(df)] * 2
    assert spark.conf.getAll == original_conf


def test_needs_repartition_only_if_a_task_writes_many_partitions(spark):
    df = spark.range(0, 1000, 1, 10)
    assert needs_repartition(df, "id % 100") and not needs_repartition(df, "id div 10")


def test_streaming_merge_does_not_sort_or_shuffle_existing_lines(spark, wide_source):
    with measured(spark) as metrics:
        merged_df = streams.stream_merge_changes(spark, wide_source)
    assert values(merged_df, "row_id") == list(range(1, N_LINES))
    assert (
        not metrics.sorted_to_write and metrics.shuffled_bytes < TOTAL_NAME_BYTES / 10
    )


def test_streaming_deduplication_does_not_shuffle_lines(spark, wide_source, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with measured(spark) as metrics:
        deduplicated_df = streams.stream_drop_redeliveries(spark, wide_source)
    assert values(deduplicated_df, "row_id") == list(range(N_LINES))
    assert metrics.shuffled_bytes < TOTAL_NAME_BYTES / 10


def test_sliding_sales_replay_writes_without_sorting(spark, wide_source):
    with measured(spark) as metrics:
        windows_df = streams.stream_sliding_sales(spark, wide_source)
    assert values(windows_df, "n_lines") == [N_LINES // 3] * 21
    assert not metrics.sorted_to_write


def test_backfill_writes_without_sorting(spark, wide_source):
    february = {"start": datetime(2024, 2, 1), "end": datetime(2024, 3, 1)}
    with measured(spark) as metrics:
        months_df = silver_backfill_dates(spark, wide_source, **february)
    assert values(months_df, "lines_after") == [N_LINES // 3] * 3
    assert not metrics.sorted_to_write


@pytest.mark.usefixtures("many_tasks")
def test_write_and_backfill_of_mixed_loads_limit_partitions_per_task(spark, tmp_path):
    loads = [
        datetime(2020 + month // 12, month % 12 + 1, 2)
        for month in range(MAX_CONCURRENT_WRITERS + 8)
    ]
    lines = [
        line(order_date="2019-12-24", ingested_at=ingested_at)
        for ingested_at in loads * 2
    ]
    source = write_source(tmp_path, raw_orders=lines)
    root = str(tmp_path / "warehouse")
    months_df = silver_backfill_dates(
        spark, source, root, start=loads[0], end=loads[-1]
    )
    assert values(months_df, "lines_before", "lines_after") == [
        (0, len(lines) - 2),
        (len(lines), 2),
    ]
    for version in (0, 1):
        files = Warehouse(spark, root).read(TYPED_LINES_TABLE, version).inputFiles()
        files_per_task = Counter(Path(file).name.split(".")[0] for file in files)
        assert (
            len(files) == len(loads)
            and max(files_per_task.values()) < MAX_CONCURRENT_WRITERS
        )


def test_backfill_of_few_months_does_not_shuffle_lines(spark, wide_source):
    with measured(spark) as metrics:
        silver_backfill_dates(spark, wide_source, start=datetime(2024, 2, 1))
    assert metrics.shuffled_bytes < TOTAL_NAME_BYTES / 10


def test_keys_over_broadcast_limit_do_not_shuffle_existing_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        "tallyhouse.operators.upsert.is_small", lambda df: df.count() <= 2
    )
    existing_df = spark.range(4000).selectExpr("id AS key", "'old' AS state")
    warehouse.overwrite("t", existing_df, partition_by="key div 1000")
    keys = [1, 2, 1001, 3001, 9000]
    upsert_keys = [2, 3001, 9000]
    upserts_df = table(spark, key=upsert_keys, state=["new"] * 3)
    with measured(spark) as metrics, warehouse.publishing() as txn:
        rewrite_partitions(
            txn, "t", table(spark, key=keys), not_matching, upserts_df, by_key=True
        )

    unchanged_rows = [(key, "old") for key in range(4000) if key not in keys]
    assert values(warehouse.read("t")) == sorted(unchanged_rows + values(upserts_df))
    assert warehouse.version("t", 1).changed_since(warehouse.version("t", 0)) == list(
        "0139"
    )
    assert metrics.shuffled_rows < 100


def test_quality_gate_writes_without_sorting(spark, wide_source):
    with measured(spark) as metrics:
        audit_df = load_quality_gate(spark, wide_source)
    assert values(audit_df, "verdict") == ["published"] * 3
    assert not metrics.sorted_to_write


def test_quarantine_writes_without_sorting(spark, wide_source):
    with measured(spark) as metrics:
        quarantined_df = silver_quarantine(spark, wide_source)
    assert values(quarantined_df.filter("reasons LIKE '%bad_sales%'"), "row_id") == [0]
    assert not metrics.sorted_to_write
