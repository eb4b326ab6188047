"""Validation, gates and drift. The damaged values are made up for the tests."""

from datetime import date, datetime

import pytest

from tallyhouse.errors import DataQualityError
from tallyhouse.quality import validation
from tallyhouse.quality.drift import compute_load_drift
from tallyhouse.quality.profiles import count_cast_failures
from tests.support import make_source_df, line, values


def test_strict_casting_accepts_missing_values_and_rejects_malformed_values(spark):
    missing = [line(sales=None), line(ship_date="  ")]
    assert (
        count_cast_failures(
            make_source_df(spark, "raw_orders", missing), strict=True
        ).count()
        == 6
    )
    with pytest.raises(DataQualityError, match="3 pcs"):
        count_cast_failures(
            make_source_df(spark, "raw_orders", [line(quantity="3 pcs")]), strict=True
        )


def test_quarantine_preserves_raw_values_and_all_failure_reasons(spark, warehouse):
    lines = [
        line(row_id=1, ship_date=None, sales="0", discount="1"),
        line(
            row_id=2, order_id=" ", ship_date="2/28/2023", sales="12,50", discount="20"
        ),
    ]
    with warehouse.publishing() as txn:
        validation.validate_and_quarantine(
            txn, make_source_df(spark, "raw_orders", lines)
        )

    valid_df = warehouse.read(validation.VALID_LINES_TABLE)
    assert values(valid_df, "row_id", "order_date") == [(1, date(2023, 3, 1))]
    assert values(
        warehouse.read(validation.QUARANTINE_TABLE), "raw.sales", "reasons"
    ) == [("12,50", "no_order_id,ships_before_order,bad_sales,bad_discount")]


def test_quality_gate_holds_entire_load_above_five_percent_invalid_rows(
    spark, warehouse
):
    def make_load(month, size):
        ingested_at = datetime(2024, month, 15)
        return [
            line(ingested_at=ingested_at, profit="2" if n else "n/a")
            for n in range(size)
        ]

    with warehouse.publishing() as txn:
        raw_df = make_source_df(
            spark, "raw_orders", make_load(1, 19) + make_load(2, 20) + make_load(3, 2)
        )
        validation.apply_load_quality_gate(txn, raw_df)

    assert values(warehouse.read(validation.LOAD_AUDIT_TABLE)) == [
        (date(2024, 1, 1), 19, 1, "held", 0),
        (date(2024, 2, 1), 20, 1, "published", 20),
        (date(2024, 3, 1), 2, 1, "held", 20),
    ]
    passed_df = warehouse.read(validation.PASSED_LOADS_TABLE)
    assert values(passed_df, "ingested_at") == [datetime(2024, 2, 15)] * 20
    held_df = warehouse.read(validation.HELD_LOADS_TABLE)
    assert values(held_df, "raw.profit") == ["2"] * 19 + ["n/a"] * 2


def test_drift_measures_distribution_shift_from_previous_month(spark):
    regions_by_month = {
        1: ["East", "West"],
        2: ["East", "East", "WEST", None],
        4: ["East"],
    }
    lines = [
        line(region=region, ingested_at=datetime(2024, month, 9))
        for month, regions in regions_by_month.items()
        for region in regions
    ]
    assert values(
        compute_load_drift(make_source_df(spark, "raw_orders", lines), ["region"])
    ) == [("region", date(2024, 2, 1), 4, 2, 0.5, "West")]
