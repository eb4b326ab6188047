"""Deterministic stratified sampling at the order level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, xxhash64

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.running import with_preceding_aggregates


def sample_orders(lines: DataFrame, seed: int, inverse_rate: int = 20) -> DataFrame:
    """Uniformly sample exactly 1 / `inverse_rate` of each region's orders, rounded up.

    Orders are ranked within each region by a hash of the seed and order ID, and the first are
    selected, so the sample depends only on the data and the seed. The `weight` column scales the
    sample up to the region's population.
    """
    orders = (
        lines.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            F.min("region").alias("region"),
            F.min("order_date").alias("order_date"),
            count("*").alias("n_lines"),
        )
    )
    sort_key = xxhash64(lit(seed).cast("bigint"), "order_id")
    ranked = with_preceding_aggregates(
        orders, [sort_key, "order_id"], ["region"], sums={"ahead": lit(1)}
    )
    strata = ranked.groupBy("region").agg(
        count("*").alias("size"), ceil(count("*") / inverse_rate).alias("quota")
    )
    return (
        null_safe_join(ranked, strata, ["region"])
        .filter(col("ahead") < col("quota"))
        .select(*orders.columns, (col("size") / col("quota")).alias("weight"))
    )
