"""Test reports on small inputs with hand-computed results, covering ties, nulls and boundaries."""

from datetime import date, datetime

import pytest

from tallyhouse.catalog import discover_jobs
from tests.support import (
    LOADED_AT,
    line,
    make_manager,
    make_return_notice,
    values,
    write_source,
)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, lines=(), notices=(), people=(), **extra_tables):
        tables = {
            "raw_orders": lines,
            "raw_returns": notices,
            "raw_people": people,
            **extra_tables,
        }
        return discover_jobs()[name](spark, write_source(tmp_path, **tables))

    return run_report


def test_silver_preview_returns_latest_twenty_rows_with_nulls_last(report):
    latest_lines = [
        line(order_id=order, order_date="3/2/2023") for order in (None, "b", "B")
    ]
    lines = [line(order_date="N/A"), line(sales=None), *[line()] * 17, *latest_lines]
    rows = report(
        "preview_silver",
        lines,
        [make_return_notice("b")],
        [make_manager("Abe", "East")],
    ).collect()
    assert [(row.order_id, row.is_returned) for row in rows[:3]] == [
        ("B", False),
        ("b", True),
        (None, False),
    ]
    assert (
        rows[3:]
        == [("O-1", date(2023, 3, 1), "Furniture", "East", "Abe", 10, 2, False)] * 17
    )


def test_gold_preview_ties_on_rounded_profit(report):
    lines = [
        line(category="b", region="West", profit="1.004"),
        line(category="a", region="East", profit="1.001"),
        line(category="c", region=None, profit=None, order_date="4/1/2023"),
    ]
    assert values(
        report("preview_gold", lines), "mart", "position", "category", "region"
    ) == [
        ("category", 1, "a", None),
        ("category", 2, "b", None),
        ("category", 3, "c", None),
        ("regional", 1, None, None),
        ("regional", 2, None, "East"),
        ("regional", 3, None, "West"),
    ]


def test_monthly_performance_compares_calendar_months_and_sums_before_rounding(report):
    sales = {
        "3/1/2022": "0",
        "12/31/2022": "4",
        "1/1/2023": "2.004",
        "3/9/2023": "1.004",
        "x": "9",
    }
    lines = [
        line(order_id=day, order_date=day, sales=amount)
        for day, amount in sales.items()
    ]
    lines += [line(order_id=None, order_date="12/1/2023", sales="6")]
    assert values(
        report("gold_monthly_performance", lines, [make_return_notice("1/1/2023")])
    ) == [
        (2022, 3, 0, 2, 1, 0, 0, None, None),
        (2022, 12, 4, 2, 1, 0, 4, None, None),
        (2023, 1, 2, 2, 1, 1, 2, 0.5, None),
        (2023, 3, 1, 2, 1, 0, 3.01, None, None),
        (2023, 12, 6, 2, 0, 0, 9.01, None, 1.5),
    ]


def test_large_amount_is_included_without_precision_loss_in_later_totals(report):
    lines = [
        line(sales=str(2 * 10**18)),
        line(),
        line(order_date="3/9/2023", sales="0.07"),
    ]
    assert values(report("gold_monthly_performance", lines), "sales_ytd") == [2e18]
    daily_rows = values(report("gold_daily_trend", lines))
    assert (daily_rows[0][2:5], daily_rows[-1][2:5]) == (
        (2e18, 2e18, 0),
        (0.07, 0.07, 2e18),
    )


def test_tied_managers_share_rank_and_previous_rank_is_null_after_skipped_quarter(
    report,
):
    people = [
        make_manager("Abe", "A"),
        make_manager("Abe", "AA"),
        make_manager("Bo", "B"),
        make_manager("Cy", "C"),
    ]
    lines = [
        *[line(region=region, profit="1") for region in ("A", "AA", "nobody's")],
        line(region="B"),
        line(region="C", order_id="returned"),
        line(region="C", order_date="4/1/2023"),
        line(region="B", order_date="7/1/2023"),
    ]
    assert values(
        report("gold_manager_ranking", lines, [make_return_notice("returned")], people)
    ) == [
        (2023, 1, "Abe", 20, 2, 1, None),
        (2023, 1, "Bo", 10, 2, 1, None),
        (2023, 1, "Cy", 0, 0, 3, None),
        (2023, 2, "Cy", 10, 2, 1, 3),
        (2023, 3, "Bo", 10, 2, 1, None),
    ]


def test_order_summary_aggregates_conflicting_lines(report):
    lines = [
        line(profit=None),
        line(
            profit=None,
            order_date="2/28/2023",
            customer_id="B",
            product_id=None,
            region=None,
        ),
        line(profit="x", ship_date="3/9/2023", quantity="3 pcs", sales="0.005"),
        line(order_id=None),
    ]
    assert values(
        report("gold_order_summary", lines, [make_return_notice("O-1", "YES")])
    ) == [
        (
            "O-1",
            date(2023, 2, 28),
            date(2023, 3, 9),
            "B",
            "East",
            3,
            1,
            2,
            20.01,
            None,
            True,
        )
    ]


def test_return_rates_count_distinct_non_null_order_ids(report):
    lines = [line(), line(), line(order_id="kept")]
    lines += [line(order_id=None, order_date=None, sales=None)]
    assert values(
        report("gold_return_rates", lines, [make_return_notice("O-1")] * 2)
    ) == [
        ("Furniture", "Chairs", None, 0, 0, None, 0, 0, 0, 2),
        ("Furniture", "Chairs", 2023, 2, 1, 0.5, 30, 20, 10, 2),
    ]


def test_discount_band_upper_bounds_are_inclusive(report):
    lines = [
        line(discount=text) for text in ("0.2", "0.21", "0.4", "1.01", "-0.1", None)
    ]
    lines += [
        line(discount="0", sales="0", profit="0"),
        line(discount="1", profit="-5"),
    ]
    bands_df = report("gold_discount_bands", lines)
    assert values(bands_df, "band", "n_lines", "loss_lines", "margin") == [
        ("high", 1, 1, -0.5),
        ("invalid", 3, 0, 0.2),
        ("low", 1, 0, 0.2),
        ("medium", 2, 0, 0.2),
        ("none", 1, 0, None),
    ]


def test_shipping_percentiles_are_not_interpolated(report):
    lines = [line(ship_date=f"3/{day}/2023") for day in (1, 2, 4, 11)]
    lines += [line(ship_date="2/28/2023"), line(ship_mode=None, ship_date=None)]
    assert values(report("gold_shipping_times", lines)) == [
        ("East", None, 1, 0, None, None, None, None),
        ("East", "Ground", 5, 4, 3.5, 1, 10, 10),
    ]


def test_geography_rollup_separates_same_named_cities_by_state(report):
    lines = [
        line(country="T", state=state, city="X") for state in ("A", "A", "A", None)
    ]
    assert values(report("gold_geography_rollup", lines)) == [
        (0, None, None, None, 40, 8, 1, None),
        (1, "T", None, None, 40, 8, 1, 1),
        (2, "T", None, None, 10, 2, 1, 0.25),
        (2, "T", "A", None, 30, 6, 1, 0.75),
        (3, "T", None, "X", 10, 2, 1, 1),
        (3, "T", "A", "X", 30, 6, 1, 1),
    ]


def test_top_and_bottom_products_break_ties_by_lowest_product_id(report):
    profits = {
        "a": "1",
        "b": "1.004",
        "c": None,
        "d": "-1",
        "e": "7",
        "f": "8",
        None: "99",
    }
    lines = [
        line(product_id=product, profit=profit) for product, profit in profits.items()
    ]
    ranked = values(
        report("gold_top_products", lines), "side", "position", "product_id"
    )
    assert "".join(product for *_, product in ranked) == "feabc" + "dcabe"


def test_column_profile_counts_blanks_as_non_null(report):
    notices = [
        make_return_notice(None, status)
        for status in ("", "  ", "yes", "yes", "😀😀😀😀", "  ", None)
    ]
    profile_df = report("bronze_column_profile", notices=notices)
    assert values(
        profile_df.filter("table_name = 'raw_returns'").drop("table_name")
    ) == [
        ("order_id", 7, 7, 0, 0, None, None, 0),
        ("returned", 7, 1, 3, 4, 4, "  ", 2),
    ]


def test_returns_reconciliation_applies_first_matching_rule(report):
    records = [
        (None, "yes"),
        ("A", "yes"),
        ("a", "YES"),
        ("a", "no"),
        ("b", "Yes"),
        ("c", " yes"),
    ]
    lines = [line(order_id=order) for order in ("a", "b", "b", "c", None)]
    assert values(
        report(
            "returns_reconciliation",
            lines,
            [make_return_notice(*record) for record in records],
        )
    ) == [
        (None, 1, 0, 0, 0, "no_order_id"),
        ("A", 1, 0, 0, 0, "unknown_order"),
        ("a", 1, 1, 0, 1, "conflicting"),
        ("b", 1, 0, 0, 2, "returned"),
        ("c", 0, 0, 1, 1, "not_returned"),
    ]


def test_manager_coverage_includes_regions_from_both_tables(report):
    assignments = [
        ("Zoe", "A"),
        ("Abe", "A"),
        ("Mo", "B"),
        ("Mo", "B"),
        ("Mo", "C"),
        ("Mo", None),
    ]
    lines = [line(region="B"), line(region=None, sales=None)]
    people = [make_manager(*entry) for entry in assignments]
    assert values(report("manager_coverage_check", lines, people=people)) == [
        (None, 0, None, 1, None, "no_manager"),
        ("A", 2, "Abe", 0, None, "several_managers"),
        ("B", 1, "Mo", 1, 10, "ok"),
        ("C", 1, "Mo", 0, None, "no_orders"),
    ]


def test_header_conflicts_compare_parsed_dates_and_ignore_nulls(report):
    lines = [line(), line(order_date="03/01/2023", region="east", segment=None)]
    lines += [line(order_id="O-2", order_date=day) for day in ("10/1/2023", "9/1/2023")]
    assert values(report("order_header_conflicts", lines)) == [
        ("O-1", "region", 2, "East", "east"),
        ("O-2", "order_date", 2, "2023-09-01", "2023-10-01"),
    ]


def test_late_arrival_threshold_is_fifteen_days(report):
    ingestion_times = [
        datetime(2023, 2, 1),
        *[datetime(2023, 3, 15, 23)] * 18,
        datetime(2023, 3, 16),
    ]
    lines = [*(line(ingested_at=ts) for ts in ingestion_times), line(order_date=None)]
    assert values(report("late_arrival_report", lines)) == [
        (2023, 3, 20, 1, 10, 14, 15)
    ]


def test_return_lag_spans_earliest_order_date_to_first_confirmed_return(report):
    lines = [line(order_id=order) for order in "abc"] + [
        line(order_id="a", order_date="4/1/2023")
    ]
    records = [("a", "no", 2), ("a", "yes", 4), ("a", "yes", 30), ("b", "yes", 11)]
    notices = [
        make_return_notice(order, status, datetime(2023, 3, day))
        for order, status, day in records
    ]
    assert values(report("return_lag_report", lines, notices)) == [
        (2023, 3, 3, 2, 3, 10, 10)
    ]


def test_cohort_offsets_use_calendar_months(report):
    orders = [
        ("a", "12/31/2022"),
        ("a", "1/1/2023"),
        ("b", "12/1/2022"),
        (None, "1/1/2023"),
    ]
    lines = [line(customer_id=customer, order_date=day) for customer, day in orders]
    lines += [line(customer_id="b", sales=None)]
    assert values(report("customer_cohorts", lines)) == [
        (date(2022, 12, 1), 0, 2, 2, 1, 20),
        (date(2022, 12, 1), 1, 2, 1, 0.5, 10),
        (date(2022, 12, 1), 3, 2, 1, 0.5, 0),
    ]


def test_returning_to_previous_segment_creates_new_history_record(report):
    segments_by_day = {1: ["B", "A"], 2: ["A", None], 5: ["A", "B", "B"], 9: ["A"]}
    lines = [
        line(order_date=f"3/{day}/2023", segment=segment)
        for day in segments_by_day
        for segment in segments_by_day[day]
    ]
    assert values(report("customer_segment_history", lines)) == [
        ("C-1", 1, "A", date(2023, 3, 1), date(2023, 3, 5), False),
        ("C-1", 2, "B", date(2023, 3, 5), date(2023, 3, 9), False),
        ("C-1", 3, "A", date(2023, 3, 9), None, True),
    ]


NAME_VARIANTS = ["É b", " é  B", " é  B", "E b", "e b", " ", None]


def test_spelling_map_uses_most_frequent_variant_and_is_accent_sensitive(report):
    mapping_df = report(
        "dimension_spelling_map", [line(category=text) for text in NAME_VARIANTS]
    )
    assert values(
        mapping_df.filter("column_name = 'category'").drop("column_name")
    ) == [
        (" é  B", " é  B", 2),
        ("E b", "E b", 1),
        ("e b", "E b", 1),
        ("É b", " é  B", 1),
    ]


def test_conformed_category_sales_aggregate_spelling_variants(report):
    mart_df = report(
        "conformed_category_sales", [line(category=text) for text in NAME_VARIANTS]
    )
    assert values(mart_df, "category", "total_sales", "total_orders") == [
        (None, 10, 1),
        (" ", 10, 1),
        (" é  B", 30, 1),
        ("E b", 20, 1),
    ]


def test_product_dimension_uses_latest_non_null_value_per_attribute(report):
    def make_product_line(order_date, name, category):
        return line(
            order_date=order_date,
            product_name=name,
            category=category,
            sub_category=None,
        )

    lines = [
        make_product_line("1/1/2023", "Old", "Toys"),
        make_product_line("2/1/2023", "Z", None),
        make_product_line("2/1/2023", "N", None),
        make_product_line(None, "A", "Art"),
    ]
    assert values(report("product_dimension", lines)) == [
        ("P-1", "N", "Toys", None, 4, date(2023, 1, 1), date(2023, 2, 1))
    ]


def test_rollback_excludes_lines_and_notices_ingested_after_cutoff(report):
    after_cutoff = datetime(2024, 10, 1)
    lines = [
        line(),
        line(order_id="b", region="West"),
        line(region=None, ingested_at=after_cutoff),
    ]
    assert values(
        report(
            "rollback_gold_impact",
            lines,
            [make_return_notice("O-1", "yes", after_cutoff)],
        )
    ) == [
        (None, 2023, 3, "removed", 10, None, 1, None, 1, None),
        ("East", 2023, 3, "altered", 10, 10, 1, 1, 1, 0),
    ]


def test_header_normalisation_flags_name_collisions(report):
    headers = {
        "a": '\N{BYTE ORDER MARK}Order ID,"order-id",, No.',
        "broken": '"Order ID',
    }
    files = [
        {"file_name": name, "line_no": 1, "line_text": text, "landed_at": LOADED_AT}
        for name, text in headers.items()
    ]
    assert values(report("silver_header_normalise", people_csv=files)) == [
        ("people", "a", 1, "Order ID", "order_id", True),
        ("people", "a", 2, "order-id", "order_id", True),
        ("people", "a", 3, "", "", False),
        ("people", "a", 4, " No.", "_no.", False),
    ]
