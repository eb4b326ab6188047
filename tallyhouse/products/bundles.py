"""Frequent itemset mining: product bundles of any size that recur across orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
)

from tallyhouse.operators.joins import semi_join, union_by_name
from tallyhouse.sources.scratch import materialize


def mine_frequent_itemsets(
    lines: DataFrame, min_orders: int = 5, inverse_min_support: int = 1000
) -> DataFrame:
    """Return all frequent itemsets of two or more products.

    An itemset is frequent if it occurs in at least `min_orders` baskets and its support is at least
    `1 / inverse_min_support`.

    Itemsets grow by one product per level, in id order. Each intermediate row represents `n_orders`
    baskets that share a frequent `prefix` and a suffix (`tail`) of candidate extensions. Suffixes
    are pruned to products that are frequent together with the prefix, so no rows remain after the
    last level. Even the initial suffixes are short: at most `inverse_min_support` times the mean
    basket size products can be frequent, regardless of the size of the catalog or any one basket.
    """
    items = materialize(lines.select("order_id", "product_id").dropna().distinct())
    n_baskets = items.agg(count_distinct("order_id")).first()[0]
    is_frequent = (col("n_orders") >= min_orders) & (
        col("n_orders") * inverse_min_support >= n_baskets
    )

    support_counts = items.groupBy("product_id").agg(count("*").alias("n_orders"))
    frequent_products = materialize(
        support_counts.filter(is_frequent).select("product_id")
    )
    empty_prefix = array().cast("array<string>")
    suffixes = _group_suffixes(
        semi_join(items, frequent_products).withColumns(
            {"basket": col("order_id"), "prefix": empty_prefix, "n_orders": lit(1)}
        )
    )
    itemset_keys = ["prefix", "product_id"]
    levels = []
    while not levels or not suffixes.isEmpty():
        candidates = _extend_prefixes(suffixes)
        support_counts = candidates.groupBy(*itemset_keys).agg(
            F.sum("n_orders").alias("n_orders")
        )
        levels.append(materialize(support_counts.filter(is_frequent)))
        suffixes = _group_suffixes(
            semi_join(candidates, levels[-1].select(*itemset_keys))
        )

    itemset = array_append("prefix", col("product_id"))
    return union_by_name(levels).select(
        array_join(itemset, "|").alias("products"),
        array_size(itemset).alias("set_size"),
        "n_orders",
        (col("n_orders") / n_baskets).alias("support"),
    )


def _group_suffixes(extensions: DataFrame) -> DataFrame:
    """Collect frequent extensions into a suffix per basket and prefix, then merge duplicates."""
    return materialize(
        extensions.groupBy("basket", "prefix", "n_orders")
        .agg(sort_array(collect_list("product_id")).alias("tail"))
        .filter(array_size("tail") > 1)
        .groupBy("prefix", "tail")
        .agg(F.sum("n_orders").alias("n_orders"))
        .withColumn("basket", monotonically_increasing_id())
    )


def _extend_prefixes(suffixes: DataFrame) -> DataFrame:
    """Extend the prefix with each suffix product, and emit the later products as candidates."""
    remaining_suffix = F.slice("tail", col("index") + 2, array_size("tail"))
    return suffixes.select("*", posexplode("tail").alias("index", "chosen")).select(
        "basket",
        "n_orders",
        array_append("prefix", col("chosen")).alias("prefix"),
        explode(remaining_suffix).alias("product_id"),
    )
