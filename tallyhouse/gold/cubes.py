"""Cube and rollup aggregations with exact distinct counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_set,
    count,
    count_distinct,
    grouping_id,
    inline,
    sort_array,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from tallyhouse.functions.money import Subtotal, exact_sum, total
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.sources.scratch import materialize

CUBE_DIMENSIONS = ("region", "segment", "category", "order_year")
GEOGRAPHY_LEVELS = ("country", "state", "city")


def build_sales_cube(lines: DataFrame) -> DataFrame:
    """Aggregate line count, sales, profit and distinct orders for every subset of the dimensions.

    `rolled_up` is the grouping ID: one bit per rolled-up dimension, with region as the most
    significant. It distinguishes subtotal rows from actual null dimension values.
    """
    lines = lines.withColumn("order_year", year("order_date"))
    base_cells = lines.groupBy(*CUBE_DIMENSIONS).agg(
        count("*").alias("n_lines"),
        exact_sum("sales").alias("sales"),
        exact_sum("profit").alias("profit"),
    )
    totals = base_cells.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("n_lines").alias("n_lines"),
        total(Subtotal("sales")).alias("total_sales"),
        total(Subtotal("profit")).alias("total_profit"),
    )
    join_keys = ["rolled_up", *CUBE_DIMENSIONS]
    return null_safe_join(totals, _count_orders_per_cell(lines), join_keys).select(
        *join_keys,
        "n_lines",
        "total_sales",
        "total_profit",
        zeroifnull("total_orders").alias("total_orders"),
    )


def _count_orders_per_cell(lines: DataFrame) -> DataFrame:
    """Count distinct orders per cube cell without shuffling each order once per grouping set.

    Orders with the same set of base cells contribute identically to every count, so only one
    representative per set is rolled up, weighted by its order count. The collected sets contain
    cells rather than lines, so their size is bounded by the number of base cells.
    """
    order_groups = (
        lines.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(sort_array(collect_set(struct(*CUBE_DIMENSIONS))).alias("cells"))
        .groupBy("cells")
        .agg(F.min("order_id").alias("stand_in"), count("*").alias("orders"))
    )
    grouping_sets = [
        [
            "stand_in",
            *(name for bit, name in enumerate(CUBE_DIMENSIONS) if mask >> bit & 1),
        ]
        for mask in range(2 ** len(CUBE_DIMENSIONS))
    ]
    return (
        order_groups.select("stand_in", "orders", inline("cells"))
        .groupingSets(grouping_sets, "stand_in", *CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.max("orders").alias("orders"),
        )
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(F.sum("orders").alias("total_orders"))
    )


def build_geography_rollup(lines: DataFrame) -> DataFrame:
    """Roll up totals from city to company level (depth 0), with each node's share of parent sales."""
    customer_totals = lines.groupBy(*GEOGRAPHY_LEVELS, "customer_id").agg(
        exact_sum("sales").alias("sales"), exact_sum("profit").alias("profit")
    )
    nodes = materialize(
        customer_totals.rollup(*GEOGRAPHY_LEVELS).agg(
            (len(GEOGRAPHY_LEVELS) - bit_count(grouping_id())).alias("depth"),
            total(Subtotal("sales")).alias("total_sales"),
            total(Subtotal("profit")).alias("total_profit"),
            count_distinct("customer_id").alias("customers"),
        )
    )
    depth = col("depth")
    path = array(*GEOGRAPHY_LEVELS)
    parents = nodes.filter(depth < len(GEOGRAPHY_LEVELS)).select(
        F.slice(path, 1, depth).alias("parent"),
        col("total_sales").alias("parent_sales"),
    )
    children = nodes.withColumn("parent", when(depth > 0, F.slice(path, 1, depth - 1)))
    return null_safe_join(children, parents, ["parent"]).select(
        "depth",
        *GEOGRAPHY_LEVELS,
        "total_sales",
        "total_profit",
        "customers",
        try_divide("total_sales", "parent_sales").alias("share_of_parent"),
    )
