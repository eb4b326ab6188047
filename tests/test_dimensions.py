from datetime import date

import pytest

from tallyhouse.dimensions import star
from tallyhouse.dimensions.histories import build_manager_tenures
from tallyhouse.errors import DataQualityError
from tallyhouse.silver.views import read_flagged_lines
from tests.support import assert_same_table, make_source_df, query_source, values


def test_tenure_ends_when_region_is_missing_from_snapshot(spark):
    assignments = [
        (1, "Abe", "East"),
        (2, "Abe", "East"),
        (2, "Zoe", "East"),
        (3, "Mo", None),
    ]
    assignments += [(5, "Abe", "East"), (6, "Zoe", "East")]
    snapshots = [
        {"edition_date": date(2023, month, 1), "person": person, "region": region}
        for month, person, region in assignments
    ]
    assert values(
        build_manager_tenures(make_source_df(spark, "people_editions", snapshots))
    ) == [
        ("East", date(2023, 1, 1), date(2023, 3, 1), "Abe"),
        ("East", date(2023, 5, 1), date(2023, 6, 1), "Abe"),
        ("East", date(2023, 6, 1), None, "Zoe"),
    ]


@pytest.mark.parametrize(
    "hash_bits", [star.HASH_BITS, 3], ids=["usual", "colliding hashes"]
)
def test_star_schema_round_trip_preserves_all_lines(
    spark, warehouse, awkward_source, hash_bits
):
    with warehouse.publishing() as txn:
        star.write_star_schema(
            txn, read_flagged_lines(spark, awkward_source), hash_bits
        )
    joined = star.read_star_schema(warehouse).toArrow()

    actual = joined.drop_columns([dimension.key for dimension in star.DIMENSIONS])
    expected = query_source(
        awkward_source, f"SELECT {', '.join(actual.column_names)} FROM lines"
    )
    assert_same_table(actual, expected)
    for dimension in star.DIMENSIONS:
        surrogate_keys = joined[dimension.key].to_pylist()
        members = list(zip(*joined.select(dimension.columns).to_pydict().values()))
        assert None not in surrogate_keys
        assert (
            len(set(surrogate_keys))
            == len(set(members))
            == len(set(zip(surrogate_keys, members)))
        )


def test_integrity_check_rejects_missing_or_duplicate_members(
    spark, warehouse, awkward_source
):
    with warehouse.publishing() as txn:
        star.write_star_schema(txn, read_flagged_lines(spark, awkward_source))
    products_df = warehouse.read("dim_product")
    for invalid_df in (products_df.dropna(), products_df.union(products_df)):
        with pytest.raises(
            DataQualityError, match="dim_product"
        ), warehouse.publishing() as txn:
            txn.overwrite("dim_product", invalid_df)
            star.check_referential_integrity(txn)
