"""Slowly changing dimensions. A row is valid from `valid_from` up to but excluding `valid_to`.

Each window partition has at most one row per day for a customer or region, which bounds its size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnull,
    lag,
    lead,
    max_by,
    row_number,
    when,
)

from tallyhouse.functions.money import total
from tallyhouse.operators.filters import drop_nulls
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ranking import arg_max
from tallyhouse.operators.running import with_preceding_aggregates
from tallyhouse.silver.cleaning import deduplicate_managers


def build_segment_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's most frequent segment per order date."""
    daily_segments = (
        drop_nulls(lines, "customer_id", "order_date", "segment")
        .groupBy("customer_id", col("order_date").alias("valid_from"), "segment")
        .count()
        .groupBy("customer_id", "valid_from")
        .agg(arg_max("segment", "count").alias("segment"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    is_change = ~col("segment").eqNullSafe(lag("segment").over(customer_window))
    return (
        daily_segments.withColumn("is_change", is_change)
        .filter("is_change")
        .select(
            "customer_id",
            row_number().over(customer_window).alias("version_no"),
            "segment",
            "valid_from",
            lead("valid_from").over(customer_window).alias("valid_to"),
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def build_manager_tenures(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots with the same manager for a region into tenures.

    Each edition of the manager list is a full snapshot, so a tenure also ends when a snapshot
    omits the region.
    """
    snapshot_dates = with_preceding_aggregates(
        snapshots.select("edition_date").distinct(),
        [desc("edition_date")],
        minima={"next_edition": "edition_date"},
    )
    managers = deduplicate_managers(snapshots, per=["edition_date"]).dropna(
        subset="regional_manager"
    )
    manager_window = Window.partitionBy("region", "regional_manager").orderBy(
        "edition_date"
    )
    is_consecutive = (
        lag("next_edition").over(manager_window).eqNullSafe(col("edition_date"))
    )
    return (
        null_safe_join(managers, snapshot_dates, ["edition_date"])
        .withColumn("starts", when(~is_consecutive, col("edition_date")))
        .withColumn("valid_from", F.max("starts").over(manager_window))
        .groupBy("region", "valid_from", "regional_manager")
        .agg(max_by("next_edition", "edition_date").alias("valid_to"))
        .select("region", "valid_from", "valid_to", "regional_manager")
    )


def compute_tenure_performance(tenures: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each tenure with metrics for the lines ordered in its region during that period."""
    order_date = col("order_date")
    on_or_after_start = order_date >= col("valid_from")
    before_end = isnull("valid_to") | (order_date < col("valid_to"))
    metrics = {
        "n_lines": count("*"),
        "total_orders": count_distinct("order_id"),
        "total_sales": total("sales"),
        "total_profit": total("profit"),
    }
    tenure_totals = (
        null_safe_join(drop_nulls(lines, "order_date"), tenures, ["region"], "inner")
        .filter(on_or_after_start & before_end)
        .groupBy("region", "valid_from")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    return null_safe_join(tenures, tenure_totals, ["region", "valid_from"]).fillna(
        0, subset=list(metrics)
    )
