from datetime import date, datetime

import pytest

from tallyhouse.errors import DataQualityError, SchemaMismatchError
from tallyhouse.functions.parsing import FEED_DATE_FORMAT, ISO_DATE_FORMAT
from tallyhouse.gold.refresh import INCREMENTAL_REGIONAL_MART, refresh_regional_mart
from tallyhouse.silver.backfill import (
    TYPED_LINES_TABLE,
    backfill,
    normalise_decimal_separators,
    write_typed_lines,
)
from tallyhouse.silver.changes import (
    CURRENT_LINES_TABLE,
    deduplicate_deliveries,
    merge_changes,
    read_current_lines,
    init_current_lines,
)
from tallyhouse.silver.cleaning import clean_orders, normalise_column_names
from tallyhouse.silver.enrichment import (
    MANAGER_CONFLICTS_TABLE,
    enrich_orders,
    report_manager_conflicts,
    write_manager_conflicts,
)
from tallyhouse.silver.filling import (
    FILL_LOG_TABLE,
    FILLED_LINES_TABLE,
    write_filled_lines,
)
from tallyhouse.silver.incremental import INCREMENTAL_SILVER_TABLE, load_increment
from tests.support import (
    ORDERS_HEADER,
    make_change_record,
    make_source_df,
    line,
    make_manager,
    make_return_notice,
    table,
    values,
)

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))


def test_normalise_column_names_converts_to_snake_case_and_rejects_collisions(spark):
    df = table(spark, a=[1], b=[2])
    renamed_df = normalise_column_names(df.toDF("Sub-Category", "Unit No."))
    assert renamed_df.columns == ["sub_category", "unit_no."]
    with pytest.raises(SchemaMismatchError, match="order_id"):
        normalise_column_names(df.toDF("Order ID", "Order-ID"))


def test_clean_orders_accepts_original_feed_headers(spark):
    raw_df = make_source_df(spark, "raw_orders", [line(row_id=2**40)])
    feed_df = raw_df.withColumn("row_id", raw_df.row_id.cast("string"))
    feed_df = feed_df.toDF(*ORDERS_HEADER.split(","), "_ingestion_timestamp")
    assert values(clean_orders(feed_df)) == values(clean_orders(raw_df))


def test_enrichment_does_not_duplicate_or_drop_lines(spark):
    join_keys = [("O-1", "East"), ("O-2", "east"), ("O-3", "West"), (None, None)]
    lines = [line(order_id=order, region=region) for order, region in join_keys]
    notices = [make_return_notice("O-1", status) for status in ("Yes", "yes", "No")]
    notices += [
        make_return_notice("O-2", " yes"),
        make_return_notice("o-3"),
        make_return_notice(None),
    ]
    people = [make_manager(name, "East") for name in ("Zoe", "Abe", None)] + [
        make_manager("Nobody", None)
    ]

    silver_df = enrich_orders(
        make_source_df(spark, "raw_orders", lines),
        make_source_df(spark, "raw_returns", notices),
        make_source_df(spark, "raw_people", people),
    )
    assert values(silver_df, "order_id", "is_returned", "regional_manager") == [
        (None, False, None),
        ("O-1", True, "Abe"),
        ("O-2", False, None),
        ("O-3", False, None),
    ]


def test_manager_conflicts_are_logged_or_raise_in_strict_mode(spark, caplog):
    assignments = [("Zoe", "East"), ("Abe", "East"), ("Mo", "West"), ("Mo", "West")]
    people_df = make_source_df(
        spark, "raw_people", [make_manager(*entry) for entry in assignments]
    )
    report_manager_conflicts(people_df)
    assert "['East']" in caplog.text
    with pytest.raises(DataQualityError, match="East"):
        report_manager_conflicts(people_df, strict=True)


def test_deduplication_keeps_entire_latest_row_and_breaks_ties_by_raw_text(spark):
    deliveries = [
        line(row_id=1, sales="5", ingested_at=JANUARY),
        line(row_id=1, sales=None, ingested_at=MARCH),
        *(line(row_id=2, sales=sales) for sales in ("10", "9", None)),
    ]
    latest_df = deduplicate_deliveries(make_source_df(spark, "raw_orders", deliveries))
    assert values(latest_df, "row_id", "sales", "deliveries") == [
        (1, None, 2),
        (2, 9.0, 3),
    ]


def test_stale_changes_do_not_overwrite_or_undelete_rows(spark, warehouse):
    def merge_and_read(*changes):
        with warehouse.publishing() as draft:
            merge_changes(draft, make_source_df(spark, "order_changes", changes))
        return values(
            read_current_lines(warehouse), "row_id", "sales", "last_change_id"
        )

    lines = [line(row_id=1), line(row_id=2), line(row_id=2**20)]
    with warehouse.publishing() as draft:
        init_current_lines(draft, make_source_df(spark, "raw_orders", lines))

    newer_changes = [
        make_change_record(10, FEBRUARY, row_id=1, sales="11"),
        make_change_record(11, FEBRUARY, True, row_id=2),
    ]
    expected = [(1, 11.0, 10), (2**20, 10.0, None)]
    assert merge_and_read(*newer_changes) == expected
    merged_version = warehouse.version(CURRENT_LINES_TABLE)
    assert merged_version.changed_since(warehouse.version(CURRENT_LINES_TABLE, 0)) == [
        "0"
    ]

    assert (
        merge_and_read(
            make_change_record(99, JANUARY, row_id=1),
            make_change_record(9, FEBRUARY, row_id=2),
            *newer_changes,
        )
        == expected
    )
    assert warehouse.version(CURRENT_LINES_TABLE) == merged_version
    assert (2, 10.0, 1) in merge_and_read(make_change_record(1, MARCH, row_id=2))

    with warehouse.publishing() as draft:
        draft.restore(CURRENT_LINES_TABLE, 0)
    assert merge_and_read(*newer_changes) == expected


def test_single_row_merge_reads_only_one_partition(spark, warehouse, partitions_read):
    with warehouse.publishing() as draft:
        lines = [line(row_id=i * 2**14) for i in range(8)]
        init_current_lines(draft, make_source_df(spark, "raw_orders", lines))
        merge_changes(
            draft,
            make_source_df(
                spark, "order_changes", [make_change_record(1, MARCH, row_id=3 * 2**14)]
            ),
        )
    assert partitions_read[CURRENT_LINES_TABLE] == {"3"}


def test_all_manager_conflicts_are_written_and_logged(spark, warehouse, caplog):
    regions = [f"Region {number:03}" for number in range(125)]
    managers = [
        make_manager(person, region) for region in regions for person in ("Abe", "Zoe")
    ]
    with warehouse.publishing() as draft:
        write_manager_conflicts(draft, make_source_df(spark, "raw_people", managers))
    assert values(warehouse.read(MANAGER_CONFLICTS_TABLE), "region") == regions
    assert all(region in caplog.text for region in regions)


def test_missing_values_are_imputed_with_most_frequent_value_per_key(spark, warehouse):
    cities = ["Zed", "Zed", "Abel", "Abel", "Mid", " "]
    lines = [line(row_id=row_id, city=city) for row_id, city in enumerate(cities)]
    lines += [line(row_id=6, city="", postal_code="")]
    lines += [line(row_id=7, postal_code="", category=None)]
    with warehouse.publishing() as draft:
        write_filled_lines(draft, make_source_df(spark, "raw_orders", lines))
    assert values(warehouse.read(FILL_LOG_TABLE)) == [
        (5, "city", "Abel", 2, 5),
        (6, "city", None, 0, 0),
        (7, "category", "Furniture", 7, 7),
    ]
    filled_rows = values(
        warehouse.read(FILLED_LINES_TABLE), "row_id", "city", "category", "sales"
    )
    expected = [*cities[:5], "Abel", "", "Testville"]
    assert filled_rows == [
        (row_id, city, "Furniture", 10.0) for row_id, city in enumerate(expected)
    ]


def test_incremental_load_picks_up_remaining_rows_of_partial_batch(spark, warehouse):
    lines = [line(row_id=row_id, ingested_at=JANUARY) for row_id in (1, 2)]
    for ingested_lines in (lines[:1], lines):
        with warehouse.publishing() as draft:
            lookup_dfs = make_source_df(spark, "raw_returns"), make_source_df(
                spark, "raw_people"
            )
            load_increment(
                draft, make_source_df(spark, "raw_orders", ingested_lines), *lookup_dfs
            )
    assert values(warehouse.read(INCREMENTAL_SILVER_TABLE), "row_id") == [1, 2]


def test_incremental_load_updates_only_partitions_with_new_lines_or_returns(
    spark, warehouse
):
    lines = [
        line(order_id="quiet", order_date="9/1/2023", ingested_at=JANUARY),
        line(order_id="returned early", order_date="10/1/2023", ingested_at=JANUARY),
        line(order_id="returned late", order_date="11/1/2023", ingested_at=JANUARY),
        line(order_id="noticed first", order_date="N/A", ingested_at=FEBRUARY),
    ]
    notices = [
        make_return_notice(order, "yes", JANUARY)
        for order in ("returned early", "noticed first")
    ]
    notices += [
        make_return_notice(order, "yes", FEBRUARY)
        for order in ("returned early", "returned late")
    ]
    bronze_dfs = (
        make_source_df(spark, "raw_orders", lines),
        make_source_df(spark, "raw_returns", notices),
        make_source_df(spark, "raw_people"),
    )
    for cutoff in (FEBRUARY, FEBRUARY, None, None, FEBRUARY):
        with warehouse.publishing() as draft:
            load_increment(draft, *bronze_dfs, cutoff)
        refresh_regional_mart(warehouse)

    second_version, first_version = warehouse.history(INCREMENTAL_SILVER_TABLE)
    assert second_version.changed_since(first_version) == ["2023-11-01", "none"]
    assert values(
        warehouse.rows(second_version), "order_id", "loaded_in", "flagged_in"
    ) == [
        ("noticed first", 2, 2),
        ("quiet", 1, None),
        ("returned early", 1, 1),
        ("returned late", 1, 2),
    ]
    refreshed_version, _ = warehouse.history(INCREMENTAL_REGIONAL_MART)
    assert values(
        warehouse.rows(refreshed_version), "order_month", "returned_orders", "refreshed"
    ) == [
        (None, 1, True),
        (9, 0, False),
        (10, 1, False),
        (11, 1, True),
    ]


def test_incremental_load_does_not_skip_rows_from_lagging_feed(spark, warehouse):
    lines = [line(row_id=1, ingested_at=JANUARY), line(row_id=2, ingested_at=FEBRUARY)]
    returns_df = make_source_df(
        spark, "raw_returns", [make_return_notice("O-1", "yes", MARCH)]
    )
    for ingested_lines in (lines[:1], lines):
        with warehouse.publishing() as draft:
            orders_df = make_source_df(spark, "raw_orders", ingested_lines)
            load_increment(
                draft, orders_df, returns_df, make_source_df(spark, "raw_people")
            )
    silver_df = warehouse.read(INCREMENTAL_SILVER_TABLE)
    assert values(silver_df, "row_id", "flagged_in") == [(1, 1), (2, 2)]


def test_backfill_reparses_only_requested_range_and_is_idempotent(spark, warehouse):
    load_times = [JANUARY, FEBRUARY, datetime(2024, 2, 10)]
    lines = [line(order_date="2023-12-24", ingested_at=ts) for ts in load_times]
    orders_df = make_source_df(spark, "raw_orders", lines)
    with warehouse.publishing() as draft:
        write_typed_lines(draft, orders_df)
    for _ in range(2):
        with warehouse.publishing() as draft:
            backfill(
                draft,
                orders_df,
                load_times[1],
                load_times[2],
                [FEED_DATE_FORMAT, ISO_DATE_FORMAT],
            )

    latest_version, _, first_version = warehouse.history(TYPED_LINES_TABLE)
    assert latest_version.changed_since(first_version) == ["2024-02-01"]
    dates = values(warehouse.rows(latest_version), "_ingestion_timestamp", "order_date")
    assert dates == list(zip(load_times, [None, date(2023, 12, 24), None]))


def test_only_unambiguous_decimal_commas_are_normalised(spark):
    # These malformed amounts are synthetic test data.
    expected = {
        "12,50": 12.5,
        " -3,1 ": -3.1,
        "7.25": 7.25,
        "1,204": None,
        "1.204,50": None,
    }
    orders_df = make_source_df(
        spark, "raw_orders", [line(order_id=text, profit=text) for text in expected]
    )
    cleaned_df = clean_orders(normalise_decimal_separators(orders_df))
    assert dict(values(cleaned_df, "order_id", "profit")) == expected
