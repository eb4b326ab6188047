"""Distinct counts, quantiles and heavy hitters from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from tallyhouse.functions.columns import quote_identifier
from tallyhouse.functions.dates import order_period_columns
from tallyhouse.functions.money import total
from tallyhouse.operators.filters import drop_nulls
from tallyhouse.operators.joins import union_by_name

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14
# The quantile rank error is at most 1 / 10,000 of a group's order count.
QUANTILE_ACCURACY = 10_000
PERCENTILES = (25, 50, 75, 90, 99)
KEY_COLUMNS = ("customer_id", "product_id", "order_id", "postal_code")

_COUNTERS_PER_HEAVY_KEY = 20
_GROUP_COLUMNS = ("region", "order_year", "order_month")
# Grain names, indexed by how many of `_GROUP_COLUMNS` are rolled up.
_GRAINS = ["month", "year", "region", "total"]


def monthly_sketches(lines: DataFrame) -> DataFrame:
    """Build line counts and HyperLogLog sketches of orders and customers per region and month."""
    return (
        drop_nulls(lines, "order_date")
        .withColumns(order_period_columns())
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            count("*").alias("n_lines"),
            _build_hll_sketch("order_id").alias("orders"),
            _build_hll_sketch("customer_id").alias("customers"),
        )
    )


def roll_up_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct orders and customers at every rollup grain."""
    grain = get(lit(_GRAINS), bit_count(grouping_id()))
    metrics = [
        zeroifnull(F.sum("n_lines")).alias("n_lines"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    ]
    subtotals = (
        sketches.rollup(*_GROUP_COLUMNS)
        .agg(grain.alias("grain"), *metrics)
        .filter("grain != 'total'")
    )
    # Unlike a rollup, a global aggregate returns a row even for empty input (no dated lines).
    grand_total = sketches.agg(lit("total").alias("grain"), *metrics)
    return union_by_name([subtotals, grand_total]).select(
        "grain", *_GROUP_COLUMNS, "n_lines", "approx_orders", "approx_customers"
    )


def estimate_order_value_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate order value percentiles per segment and year, without interpolation."""
    group_columns = ["segment", "order_year"]
    orders = (
        drop_nulls(lines, "order_id", "order_date", "sales")
        .withColumn("order_year", year("order_date"))
        .groupBy(*group_columns, "order_id")
        .agg(total("sales").alias("value"))
    )
    quantiles = percentile_approx(
        "value", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "values")
    return (
        orders.groupBy(*group_columns)
        .agg(count("*").alias("n_orders"), quantiles.alias("values"))
        .select("*", explode(percentile_map).alias("percentile", "order_value"))
        .select(*group_columns, "percentile", "n_orders", "order_value")
    )


def find_heavy_hitters(
    lines: DataFrame, columns: Sequence[str] = KEY_COLUMNS, inverse_support: int = 200
) -> DataFrame:
    """Find and count each column's values that occur in at least 1 / `inverse_support` of lines.

    The first pass builds a frequent-items sketch per column, with an error well below half the
    threshold. The second pass counts only candidates estimated at half the threshold or more, so
    the other keys are never shuffled.
    """
    sketch_exprs = [
        f"approx_top_k({quote_identifier(name)}, {2 * inverse_support + 1}, {_COUNTERS_PER_HEAVY_KEY * inverse_support})"
        for name in columns
    ]
    n_lines, *estimates = lines.selectExpr("count(*)", *sketch_exprs).first()
    candidate_columns = []
    for name, top_items in zip(columns, estimates):
        candidates = [
            value
            for value, estimate in top_items
            if estimate * 2 * inverse_support >= n_lines
        ]
        candidate_columns.append(
            when(col(name).isin(candidates), col(name)).alias(name)
        )
    return (
        lines.select(candidate_columns)
        .unpivot([], None, "column_name", "key_value")
        .dropna(subset="key_value")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("approx_lines"))
        .withColumn("total_lines", lit(n_lines).cast("bigint"))
        .filter(col("approx_lines") * inverse_support >= col("total_lines"))
    )


def _build_hll_sketch(column: str) -> Column:
    # Hash the value first, because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_PRECISION)
