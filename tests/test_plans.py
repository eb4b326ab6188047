"""Properties of the physical plans that the jobs depend on at scale."""

import os
import re
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from tallyhouse.dimensions.star import DIMENSIONS, FACT_TABLE, read_star_schema
from tallyhouse.functions.dates import in_time_range
from tallyhouse.gold.orders import compute_return_rates
from tallyhouse.models.recommendations import generate_candidates
from tallyhouse.silver.cleaning import returned_orders
from tallyhouse.silver.enrichment import flag_returns
from tallyhouse.silver.views import read_silver_lines
from tallyhouse.sources.pruning import range_partition_expr, select_loads
from tests.support import get_executed_plan, count_scanned_rows, values


@pytest.fixture
def nothing_is_small(settings):
    """Lower Spark's size thresholds so small inputs get the same plans as large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def test_silver_broadcasts_small_lookup_tables(spark, small_source):
    plan = get_executed_plan(read_silver_lines(spark, small_source))
    assert plan.count("BroadcastHashJoin") == 2 and "Python" not in plan


def test_flag_returns_uses_skew_join_for_hot_order_key(spark, nothing_is_small):
    id_col = col("id")
    order_id = (
        when(id_col % 3 == 0, 0).otherwise(id_col).cast("string").alias("order_id")
    )
    lines_df = spark.range(0, 90_000, 1, 8).select(
        order_id, xxhash64(id_col).alias("payload")
    )
    returned_df = returned_orders(
        spark.range(1000).select(order_id, lit("yes").alias("returned"))
    )

    orders_df = (
        flag_returns(lines_df, returned_df)
        .groupBy("order_id", "is_returned")
        .max("payload")
    )
    assert "skew=true" in get_executed_plan(orders_df)


def test_star_schema_uses_skew_joins_for_hot_dimension_keys(
    spark, warehouse, nothing_is_small
):
    keys = {dim.key: expr("if(id % 3 = 0, 0, id)") for dim in DIMENSIONS}
    fact_cols = "row_id order_id order_date sales quantity profit is_returned".split()
    fact_df = spark.range(0, 60_000, 1, 8).withColumns(
        keys | dict.fromkeys(fact_cols, xxhash64("id"))
    )
    warehouse.overwrite(FACT_TABLE, fact_df)
    for dim in DIMENSIONS:
        dim_cols = [col("id").alias(name) for name in (dim.key, *dim.columns)]
        warehouse.overwrite(dim.table, spark.range(1000).select(*dim_cols))
    assert get_executed_plan(read_star_schema(warehouse)).count("skew=true") == len(
        DIMENSIONS
    )


def test_candidate_generation_uses_skew_join_for_best_sellers(
    spark, nothing_is_small, many_tasks
):
    purchases_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "xxhash64(id) AS customer_id", "id % 50 AS product_id", "id % 2 AS shelf"
    )
    assert "skew=true" in get_executed_plan(generate_candidates(purchases_df, count=2))


@pytest.mark.parametrize(
    "key", ["id * 40", "xxhash64(id)", "sha1(string(id))", "string(id * 40)"]
)
def test_range_partition_count_is_bounded_for_any_key_distribution(spark, key):
    df = spark.range(20_000).selectExpr(f"{key} AS key")
    assert 4 <= df.selectExpr(range_partition_expr(df, "key")).distinct().count() <= 32


def read_second_of_three_loads(spark, path):
    in_range = in_time_range("ingested_at", datetime(2024, 2, 1), datetime(2024, 3, 1))
    return select_loads(spark.read.parquet(str(path)), in_range)


def test_select_loads_prunes_row_groups_when_row_ids_increase(spark, tmp_path):
    timestamps = [datetime(2024, month, 1) for month in (1, 1, 2, 2, 3, 3)]
    lines = pa.table({"row_id": [1, 2, 3, None, 5, 6], "ingested_at": timestamps})
    pq.write_table(lines, tmp_path / "all.parquet", row_group_size=2)
    load_df = read_second_of_three_loads(spark, tmp_path)
    assert (values(load_df, "row_id"), count_scanned_rows(load_df)) == ([None, 3], 2)


def test_select_loads_prunes_files_regardless_of_row_ids(spark, tmp_path):
    for month in (1, 2, 3):
        lines = pa.table(
            {"row_id": [1, 9], "ingested_at": [datetime(2024, month, 1)] * 2}
        )
        pq.write_table(lines, tmp_path / f"{month}.parquet")
        os.utime(tmp_path / f"{month}.parquet", (month, month))
    load_df = read_second_of_three_loads(spark, tmp_path)
    assert (values(load_df, "row_id"), count_scanned_rows(load_df)) == ([1, 9], 2)
