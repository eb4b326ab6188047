"""Test that streaming jobs produce the same tables regardless of interruptions."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.catalog import discover_jobs
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import lines, regional, returns, windows
from tallyhouse.streaming.replay import FileStreamReplay
from tallyhouse.streaming.sink import drain, run_streams, create_idempotent_writer
from tests.support import (
    assert_same_table,
    run_reference_query,
    make_source_df,
    line,
    make_return_notice,
    values,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


@pytest.fixture
def crashes(monkeypatch):
    """Crash each stream just after it publishes batch 1, and just before it publishes batch 2."""
    crashed_batches = set()
    original_publish = Warehouse._publish

    def crash_once(draft, batch_id):
        for batch in draft.batches.items():
            if batch[1] == batch_id and batch not in crashed_batches:
                crashed_batches.add(batch)
                raise OSError("lost the cluster")

    def publish_with_failures(self, draft, at):
        crash_once(draft, 2)
        original_publish(self, draft, at)
        crash_once(draft, 1)

    def drain_with_restart(*writers):
        for writer in writers:
            try:
                drain(writer)
            except StreamingQueryException:
                drain(writer)

    monkeypatch.setattr(Warehouse, "_publish", publish_with_failures)
    monkeypatch.setattr("tallyhouse.streaming.replay.drain", drain_with_restart)
    return crashed_batches


class FileStreamSource:
    """A streaming source backed by a Parquet directory that tests append rows to."""

    def __init__(self, spark, base_dir, source):
        self._spark = spark
        self._path = base_dir / source
        self._source = source
        self._path.mkdir()
        self.stream = spark.readStream.schema(
            make_source_df(spark, source).schema
        ).parquet(str(self._path))

    def send(self, *rows):
        make_source_df(self._spark, self._source, rows).coalesce(1).write.parquet(
            str(self._path), "append"
        )


@pytest.fixture
def orders(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "raw_orders")


@pytest.fixture
def notices(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "raw_returns")


def test_enrichment_flags_returns_without_broadcast_join(
    spark, awkward_source, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    actual = STREAMING_JOBS["stream_silver_enrichment"](spark, awkward_source).toArrow()
    assert_same_table(
        actual, run_reference_query(awkward_source, "silver_orders_enriched")
    )


def test_batch_with_very_old_id_reads_only_matching_partitions(
    spark, warehouse, orders, notices, partitions_read
):
    def make_line_in_partition(number):
        return line(row_id=number * 2**14, order_id=f"O-{number}0000")

    people_df = make_source_df(spark, "raw_people")
    returns_df = make_source_df(
        spark,
        "raw_returns",
        [make_return_notice(f"O-{number}0000") for number in range(8)],
    )
    writers = [
        lines.drop_redeliveries(warehouse, orders.stream),
        lines.enrich_order_lines(warehouse, orders.stream, returns_df, people_df),
        regional.maintain_regional_mart(
            warehouse, orders.stream, notices.stream, people_df
        ),
    ]
    for batch in (range(8), (0, 7)):
        partitions_read.clear()
        orders.send(*map(make_line_in_partition, batch))
        drain(*writers)
    for table_name in (
        lines.FIRST_DELIVERIES_TABLE,
        regional.ORDER_STATE_TABLE,
        "returned",
    ):
        assert len(partitions_read[table_name]) == 2
    assert warehouse.read(lines.FIRST_DELIVERIES_TABLE).count() == 8


def test_replay_splits_backlog_into_batches_and_is_idempotent(spark, warehouse):
    df = spark.range(0, 40, 1, 4).selectExpr(
        "id", "timestamp_ntz'2024-01-01' AS ingested_at"
    )
    for _ in range(2):
        replay = FileStreamReplay(warehouse, "backlog", deliveries=1, bytes_per_batch=1)
        (stream,) = replay.of_tables(df)
        replay.run(
            create_idempotent_writer(
                warehouse,
                "t",
                stream,
                lambda draft, batch_df: draft.append("t", batch_df),
            )
        )
    assert warehouse.version("t").number >= 3
    assert values(warehouse.read("t"), "id") == list(range(40))


def test_large_sales_are_matched_without_precision_loss_in_other_matches(
    warehouse, orders, notices
):
    timestamps = [datetime(year, 1, 1) for year in (2021, 2022, 2023)]
    amounts = [str(10**40), str(2 * 10**18), "0.005"]
    orders.send(
        *[line(sales=amount, ingested_at=ts) for amount, ts in zip(amounts, timestamps)]
    )
    orders.send(*[line(ingested_at=ts) for ts in timestamps])
    notices.send(*[make_return_notice("O-1", "yes", ts) for ts in timestamps])
    drain(returns.match_returns(warehouse, orders.stream, notices.stream))
    assert values(warehouse.read(returns.MATCHES_TABLE), "matched_sales") == [
        10.01,
        2e18,
        1e40,
    ]


def test_live_mart_is_correct_after_each_batch(spark, warehouse, orders, notices):
    people_df = make_source_df(spark, "raw_people")
    writer = regional.maintain_regional_mart(
        warehouse, orders.stream, notices.stream, people_df
    )

    def drain_and_read_metrics():
        drain(writer)
        return [row[4:] for row in values(regional.read_live_mart(warehouse))]

    notices.send(make_return_notice("early"))
    assert drain_and_read_metrics() == []
    orders.send(
        line(order_id="early", sales="0.004"), line(order_id="late", sales=None)
    )
    assert drain_and_read_metrics() == [(0.0, 4.0, 2, 1, 1)]
    orders.send(line(order_id="late", sales="0.001"), line(order_id=None, sales=None))
    notices.send(make_return_notice("late"), make_return_notice("early"))
    assert drain_and_read_metrics() == [(0.01, 8.0, 2, 3, 2)]


def test_return_match_is_updated_by_lines_on_window_boundaries(
    warehouse, orders, notices
):
    writer = returns.match_returns(warehouse, orders.stream, notices.stream)
    notice_time = datetime(2024, 4, 1)
    epsilon = timedelta(microseconds=1)
    window_start = notice_time - timedelta(days=60)
    window_end = notice_time + timedelta(days=7)

    def drain_and_read_matches():
        drain(writer)
        return values(
            warehouse.read(returns.MATCHES_TABLE), "matched_lines", "matched_sales"
        )

    notices.send(make_return_notice("O-1", "yes", notice_time))
    assert drain_and_read_matches() == [(0, 0.0)]
    orders.send(line(ingested_at=window_end), line(ingested_at=window_end + epsilon))
    assert drain_and_read_matches() == [(1, 10.0)]
    orders.send(
        line(ingested_at=window_start), line(ingested_at=window_start - epsilon)
    )
    assert drain_and_read_matches() == [(2, 20.0)]


def test_late_and_undated_lines_are_routed_to_late_lines_table(warehouse, orders):
    orders.send(
        line(row_id=1, order_date="3/7/2023", ingested_at=datetime(2023, 4, 6, 23, 59)),
        line(row_id=2, order_date="3/7/2023", ingested_at=datetime(2023, 4, 7)),
        line(row_id=3, order_date=None),
    )
    drain(*windows.maintain_sliding_sales(warehouse, orders.stream))
    assert values(warehouse.read(windows.LATE_LINES_TABLE), "row_id") == [2, 3]
    assert values(warehouse.read(windows.WINDOW_TOTALS_TABLE)) == [
        ("East", date(2023, 3, day), 1, 10.0, 2.0) for day in range(1, 8)
    ]


def test_run_streams_processes_new_rows_until_any_query_fails(
    spark, warehouse, orders, notices
):
    def append_once_then_fail(draft, batch_df):
        if draft.has("stored"):
            raise OSError("lost the cluster")
        draft.append("stored", batch_df)
        orders.send(line(row_id=2))

    orders.send(line(row_id=1))
    writers = [
        create_idempotent_writer(
            warehouse, "busy", orders.stream, append_once_then_fail
        ),
        create_idempotent_writer(
            warehouse, "idle", notices.stream, append_once_then_fail
        ),
    ]
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        run_streams(spark, writers, timedelta(seconds=0.2))
    assert not spark.streams.active
    assert values(warehouse.read("stored"), "row_id") == [1]
