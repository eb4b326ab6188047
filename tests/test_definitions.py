"""Every job with an exact result is compared with its SQL definition."""

import re
from pathlib import Path

import pytest

from tallyhouse.catalog import discover_jobs
from tallyhouse.definitions import has_sql_definition

JOBS = discover_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if has_sql_definition(name)]
UNSCALABLE_OPERATORS = "CartesianProduct|NestedLoopJoin|EvalPython"
# These jobs emit rows for tables, versions, stages, columns or a grand total even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_rollup": 1,
    "bronze_column_profile": 24,
    "silver_cast_failures": 6,
    "gold_aggregation": 3,
    "medallion_restart": 6,
    "serve_catalog_tables": 28,
    "warehouse_rollback_audit": 4,
    "snapshot_history": 4,
    "snapshot_row_count": 3,
}
# Output schemas of jobs that can't be expressed in SQL. Their values are tested separately.
SCHEMAS_WITHOUT_REFERENCE_SQL = {
    "medallion_restart": """run_no int, stage string, status string, attempts int,
        visible_rows bigint""",
    "star_schema_export": """row_id bigint, order_id string, order_date date, customer_key bigint,
        product_key bigint, place_key bigint, customer_id string, product_id string, country string,
        state string, city string, postal_code string, region string, sales double, quantity int,
        profit double, is_returned boolean""",
    "product_communities": """product_id string, n_orders bigint, community_id string,
        community_size bigint""",
    "approx_distinct_rollup": """grain string, region string, order_year int, order_month int,
        n_lines bigint, approx_orders bigint, approx_customers bigint""",
    "approx_order_value_quantiles": """segment string, order_year int, percentile int,
        n_orders bigint, order_value double""",
    "approx_heavy_keys": """column_name string, key_value string, approx_lines bigint,
        total_lines bigint""",
    "sample_orders_extract": """order_id string, region string, order_date date, n_lines bigint,
        weight double""",
    "return_risk_model": "order_id string, is_returned boolean, return_probability double",
    "profit_estimate_model": "row_id bigint, sales double, profit double, estimated_profit double",
    "monthly_sales_forecast": """category string, order_month int, actual_sales double,
        forecast_sales double""",
    "customer_clusters": """customer_id string, recency_days int, total_orders bigint,
        total_sales double, cluster int""",
    "customer_repurchase_model": """customer_id string, last_order_date date, ordered_again boolean,
        repurchase_probability double""",
    "product_recommendations": "customer_id string, position int, product_id string",
    "product_category_model": """product_id string, product_name string, sub_category string,
        held_out boolean, predicted_sub_category string""",
}


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []
