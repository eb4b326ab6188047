"""Order baskets, product co-occurrence counts and pairwise association rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.operators.joins import (
    null_safe_join,
    semi_join,
    not_matching,
    union_by_name,
)
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.sources.scratch import materialize

# Baskets with more products than this are considered large. They count like any other, but are
# processed without enumerating all their pairs. The threshold affects performance, never results.
LARGE_BASKET_THRESHOLD = 256

PAIR_COLUMNS = ("product_a", "product_b")


def basket_items(lines: DataFrame) -> DataFrame:
    """Materialize each order's distinct products as (order_id, product_id, basket_size)."""
    items = lines.select("order_id", "product_id").dropna().distinct()
    sizes = items.groupBy("order_id").agg(count("*").alias("basket_size"))
    return materialize(null_safe_join(items, sizes, ["order_id"]))


def largest_baskets(items: DataFrame, n: int) -> DataFrame:
    """Return the rows of `items` for each product's `n` largest baskets; order_id breaks ties."""
    order_by = [desc("basket_size"), "order_id"]
    return top_n_per_group(items, ["product_id"], order_by, n).drop("position")


def join_within_baskets(
    left: DataFrame, right: DataFrame, block_size: int, n_partitions: int | None = None
) -> DataFrame:
    """Join on order_id, salting large baskets into blocks to avoid skew.

    Both sides need a basket_size column. Each `right` row is replicated to every block of its
    basket and matches about `block_size` `left` rows per block. If `n_partitions` is omitted, Spark
    chooses the partition count from the input sizes.
    """
    n_blocks = ceil(col("basket_size") / block_size)
    salted = left.withColumn("block", pmod(xxhash64("product_id"), n_blocks))
    replicated = right.withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
    join_keys = ["order_id", "block"]
    replicated = replicated.drop("basket_size")
    if n_partitions:
        salted = salted.repartition(n_partitions, *join_keys)
        replicated = replicated.repartition(n_partitions, *join_keys)
    return salted.join(replicated, join_keys)


def count_frequent_pairs(
    items: DataFrame, min_orders: int, bulk_size: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return exact (product_a, product_b, pair_orders) for pairs in at least `min_orders` baskets.

    Uses prefix filtering. A product's suffix is its `min_orders - 1` largest baskets with more than
    `bulk_size` products; its other baskets form its prefix. A frequent pair shares at least
    `min_orders` baskets, so the smallest of them is in both prefixes and generates the pair as a
    candidate. Suffix baskets are only probed for those candidates, so even an order containing the
    entire catalog generates no pairs itself.
    """
    is_large = col("basket_size") > bulk_size
    large_items = items.filter(is_large)
    if large_items.isEmpty():
        counts = _count_pairs(items, bulk_size)
    else:
        suffix = materialize(largest_baskets(large_items, min_orders - 1))
        prefix = items.filter(~is_large).unionByName(not_matching(large_items, suffix))
        counts = _add_suffix_basket_counts(
            materialize(_count_pairs(prefix, bulk_size)), suffix, large_items
        )
    return counts.filter(col("pair_orders") >= min_orders)


def mine_pair_rules(
    lines: DataFrame, min_orders: int = 3, bulk_size: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return product pairs that share at least `min_orders` baskets, with confidence and lift."""
    items = basket_items(lines)
    product_counts = items.groupBy("product_id").count()
    pairs = count_frequent_pairs(items, min_orders, bulk_size)
    pairs = null_safe_join(
        pairs, product_counts.toDF("product_a", "orders_a"), ["product_a"]
    )
    pairs = null_safe_join(
        pairs, product_counts.toDF("product_b", "orders_b"), ["product_b"]
    )
    n_baskets = items.agg(count_distinct("order_id")).scalar()
    pair_orders, orders_a, orders_b = (
        col(name).cast("double") for name in ("pair_orders", "orders_a", "orders_b")
    )
    return pairs.withColumns(
        {
            "confidence_a_to_b": pair_orders / orders_a,
            "confidence_b_to_a": pair_orders / orders_b,
            "lift": pair_orders * n_baskets / (orders_a * orders_b),
        }
    )


def _count_pairs(items: DataFrame, block_size: int) -> DataFrame:
    items_a = items.filter(col("basket_size") > 1)
    items_b = items_a.withColumnRenamed("product_id", "product_b")
    return (
        join_within_baskets(items_a, items_b, block_size)
        .filter(col("product_id") < col("product_b"))
        .groupBy(col("product_id").alias("product_a"), "product_b")
        .agg(count("*").alias("pair_orders"))
    )


def _add_suffix_basket_counts(
    counts: DataFrame, suffix: DataFrame, large_items: DataFrame
) -> DataFrame:
    """Add to each pair's count the shared baskets that are in either product's suffix."""
    shared_baskets = union_by_name(
        semi_join(
            counts.join(suffix.withColumnRenamed("product_id", join_key), join_key),
            large_items.select("order_id", col("product_id").alias(probe_key)),
        ).select(*PAIR_COLUMNS, "order_id")
        for join_key, probe_key in (PAIR_COLUMNS, reversed(PAIR_COLUMNS))
    )
    increments = shared_baskets.distinct().selectExpr(*PAIR_COLUMNS, "1 AS pair_orders")
    return (
        counts.unionByName(increments)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("pair_orders").alias("pair_orders"))
    )
