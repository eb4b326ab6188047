import math
from collections import Counter

import pytest

from tallyhouse.estimates import jobs
from tallyhouse.estimates.sampling import sample_orders
from tallyhouse.estimates.sketches import KEY_COLUMNS, PERCENTILES
from tallyhouse.silver.views import read_typed_lines
from tallyhouse.sources.warehouse import Warehouse
from tests.support import query_source_rows, values


@pytest.fixture(params=["medium_source", "awkward_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_distinct_estimates_are_within_five_percent(spark, source):
    exact = query_source_rows(
        source,
        """SELECT ['month', 'year', 'region', 'total'][1 + bit_count(grouping(region, order_year,
                order_month))], region, order_year, order_month,
            count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM lines WHERE order_date IS NOT NULL
        GROUP BY ROLLUP (region, order_year, order_month)""",
    )
    for actual, expected in zip(
        values(jobs.approx_distinct_rollup(spark, source)), exact, strict=True
    ):
        assert actual[:5] == expected[:5]
        assert actual[5:] == pytest.approx(expected[5:], rel=0.05)


def test_rollup_total_is_zero_for_empty_input(spark, empty_source):
    rollup_df = jobs.approx_distinct_rollup(spark, empty_source)
    assert values(rollup_df) == [("total", None, None, None, 0, 0, 0)]


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, source):
    groups = query_source_rows(
        source,
        """SELECT segment, order_year, list(value) FROM (
            SELECT segment, order_year, round(sum(exact_sales), 2)::DOUBLE AS value FROM lines
            WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND sales IS NOT NULL
            GROUP BY segment, order_year, order_id
        ) GROUP BY ALL""",
    )
    order_values = {(segment, year): amounts for segment, year, amounts in groups}
    quantiles = values(jobs.approx_order_value_quantiles(spark, source))
    assert [row[:3] for row in quantiles] == [
        (*key, p) for key in order_values for p in PERCENTILES
    ]
    for segment, year, percentile, n_orders, value in quantiles:
        amounts = order_values[segment, year]
        assert n_orders == len(amounts) and value in amounts
        assert (
            sum(amount <= value for amount in amounts) * 100
            >= (percentile - 0.5) * n_orders
        )
        assert (
            sum(amount < value for amount in amounts) * 100
            <= (percentile + 0.5) * n_orders
        )


def test_heavy_hitters_match_exact_counts_at_half_percent_threshold(spark, source):
    lines = query_source_rows(
        source, f"SELECT {', '.join(KEY_COLUMNS)} FROM raw_orders"
    )
    key_counts = Counter(key for line in lines for key in zip(KEY_COLUMNS, line))
    assert values(jobs.approx_heavy_keys(spark, source)) == sorted(
        (column, value, n, len(lines))
        for (column, value), n in key_counts.items()
        if value is not None and n * 200 >= len(lines)
    )


def test_stratified_sample_fills_region_quotas_with_complete_orders(
    spark, source, tmp_path
):
    orders = query_source_rows(
        source,
        "SELECT order_id, min(region), min(order_date), count(*) FROM lines"
        " WHERE order_id IS NOT NULL GROUP BY order_id",
    )
    sample = values(jobs.sample_orders_extract(spark, source, str(tmp_path)))

    assert len({row[:4] for row in sample} & set(orders)) == len(sample)
    stratum_sizes = Counter(region for _, region, *_ in orders)
    quotas = {region: math.ceil(size / 20) for region, size in stratum_sizes.items()}
    assert Counter(region for _, region, *_ in sample) == quotas
    assert all(
        weight == stratum_sizes[region] / quotas[region]
        for _, region, _, _, weight in sample
    )
    extract_df = Warehouse(spark, str(tmp_path)).read(jobs.EXTRACT_TABLE)
    assert Counter(values(extract_df, "order_id")) == {row[0]: row[3] for row in sample}


def test_sample_is_deterministic_per_seed_and_unbiased_by_year(spark, medium_source):
    lines_df = read_typed_lines(spark, medium_source)
    sample = values(sample_orders(lines_df, seed=1))
    assert values(sample_orders(lines_df.repartition(5), seed=1)) == sample
    assert (
        len(set(values(sample_orders(lines_df, seed=2))) & set(sample))
        < len(sample) / 5
    )

    dates = query_source_rows(
        medium_source, "SELECT min(order_date) FROM lines GROUP BY order_id"
    )
    sample_counts = Counter(day and day.year for _, _, day, *_ in sample)
    for year, n in Counter(day and day.year for (day,) in dates).items():
        assert sample_counts[year] / len(sample) == pytest.approx(
            n / len(dates), abs=0.07
        )
