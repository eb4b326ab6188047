"""Degree centrality and weighted PageRank of products in the co-purchase graph.

The graph has an edge between two products for every basket that contains both. The edge list is
never built: both measures are computed directly from the baskets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    when,
    zeroifnull,
)

from tallyhouse.operators.joins import null_safe_join, not_matching, union_by_name
from tallyhouse.operators.tasks import task_count
from tallyhouse.products.baskets import (
    LARGE_BASKET_THRESHOLD,
    basket_items,
    join_within_baskets,
    largest_baskets,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

# Broadcast scores for up to this many products: about 50 MB at two numbers per product.
MAX_BROADCAST_PRODUCTS = 2_000_000

_ITERATIONS_PER_PLAN = 5
# Number of a product's large baskets unioned once per cohort; the rest are unioned per product.
_SHARED_BASKETS = 16


def compute_copurchase_rank(
    lines: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    bulk_size: int = LARGE_BASKET_THRESHOLD,
    broadcast_products: int = MAX_BROADCAST_PRODUCTS,
) -> DataFrame:
    """Return the degree (`neighbours`) and weighted PageRank of each non-isolated product."""
    order_products = lines.selectExpr("order_id", "product_id AS name").dropna()
    # Integer ids shuffle faster than strings, and dense ids pack well into bitmasks.
    id_mapping = materialize(
        order_products.select("name")
        .distinct()
        .withColumn("product_id", monotonically_increasing_id())
    )
    items = basket_items(null_safe_join(order_products, id_mapping, ["name"])).filter(
        "basket_size > 1"
    )
    degrees, scores = run_concurrently(
        lines.sparkSession,
        lambda: materialize(_count_neighbours(items, bulk_size)),
        lambda: _page_rank(
            items, iterations, damping, bulk_size**2, broadcast_products
        ),
    )
    ranked = id_mapping.join(degrees, "product_id").join(scores, "product_id")
    return ranked.selectExpr("name AS product_id", "neighbours", "score")


def _page_rank(
    items: DataFrame,
    iterations: int,
    damping: float,
    skew_threshold: int,
    broadcast_products: int,
) -> DataFrame:
    """Compute weighted PageRank by summing rank contributions per basket.

    From each of its baskets, a product receives the total (`pot`) minus its own contribution
    (`pay`), so an iteration is linear in the number of basket items. If the scores can be
    broadcast, the items are partitioned by basket once and never reshuffled. Baskets with more than
    `skew_threshold` products are summed with an aggregation instead of a window, so they need not
    fit in a single partition.
    """
    total_weight = expr("sum(basket_size - 1) AS total_weight")
    products = materialize(items.groupBy("product_id").agg(total_weight))
    n_products = products.count()
    uniform_score = 1 / max(n_products, 1)
    new_score = (
        (1 - damping) * uniform_score + damping * expr("sum(pot - pay)")
    ).alias("score")

    is_skewed = col("basket_size") > skew_threshold
    regular = items.filter(~is_skewed)
    skewed = items.filter(is_skewed)
    has_skew = not skewed.isEmpty()
    can_broadcast = n_products <= broadcast_products
    if can_broadcast:
        n_partitions = max(len(items.inputFiles()), 1)
        regular = (
            regular.repartition(n_partitions, "order_id")
            .sortWithinPartitions("order_id")
            .persist()
        )

    scores = products.withColumn("score", lit(uniform_score))
    try:
        for remaining_iterations in reversed(range(iterations)):
            contributions = scores.selectExpr(
                "product_id", "score / total_weight AS pay"
            )
            contributions = broadcast(contributions) if can_broadcast else contributions
            totals = _basket_totals_by_window(regular, contributions)
            if has_skew:
                totals = totals.unionByName(
                    _basket_totals_by_aggregation(skewed, contributions)
                )
            scores = totals.groupBy("product_id").agg(total_weight, new_score)
            # With skew, the plan references the scores three times and would triple each iteration.
            if has_skew or remaining_iterations % _ITERATIONS_PER_PLAN == 0:
                scores = materialize(scores)
    finally:
        regular.unpersist()
    return scores


def _basket_totals_by_window(items: DataFrame, contributions: DataFrame) -> DataFrame:
    joined = null_safe_join(items, contributions, ["product_id"], "inner")
    return joined.selectExpr("*", "sum(pay) OVER (PARTITION BY order_id) AS pot")


def _basket_totals_by_aggregation(
    items: DataFrame, contributions: DataFrame
) -> DataFrame:
    joined = null_safe_join(items, contributions, ["product_id"], "inner")
    return null_safe_join(
        joined, joined.groupBy("order_id").agg(F.sum("pay").alias("pot")), ["order_id"]
    )


def _count_neighbours(items: DataFrame, bulk_size: int) -> DataFrame:
    """Return each product's exact degree: the size of the union of its baskets, excluding itself.

    Baskets are encoded as 64-bit masks, so a union is a bitwise OR. Products with the same top
    large baskets form a `cohort`. The union of those baskets is computed once per cohort, and each
    product only adds the extra neighbours from its other baskets. The join yields one row per
    product and basket mask, so the partition count is based on the estimated join output rather
    than the number of items.
    """
    spark = items.sparkSession
    word_index = shiftright("product_id", 6)
    product_bit = expr("shiftleft(1L, CAST(product_id & 63 AS int))")
    is_large = col("basket_size") > bulk_size
    n_items, n_words = items.agg(count("*"), count_distinct(word_index)).first()
    masks = (
        items.withColumn("word", word_index)
        .repartition(task_count(spark, n_items), "order_id", "word")
        .groupBy("order_id", "basket_size", "word")
        .agg(bit_or(product_bit).alias("mask"))
    )

    shared = materialize(largest_baskets(items.filter(is_large), _SHARED_BASKETS))
    members = materialize(_assign_cohorts(shared))
    cohort_baskets = shared.join(members.filter("product_id = cohort"), "product_id")
    unshared = items.filter(~is_large).unionByName(
        not_matching(items.filter(is_large), shared)
    )
    # A product with no large baskets forms a singleton cohort, which has no cohort masks.
    unshared = null_safe_join(unshared, members, ["product_id"]).withColumn(
        "cohort", coalesce("cohort", "product_id")
    )
    estimated_rows = F.sum(least("basket_size", lit(n_words))).alias("meetings")
    workloads = materialize(
        unshared.unionByName(cohort_baskets).groupBy("cohort").agg(estimated_rows)
    )
    n_join_rows = workloads.agg(F.sum("meetings")).first()[0] or 1
    n_partitions = task_count(spark, n_join_rows)
    salt_counts = workloads.select(
        "cohort", ceil(col("meetings") / n_join_rows * n_partitions).alias("lanes")
    )
    keys = ["cohort", "lane", "word"]

    def repartition_by_cohort(df: DataFrame) -> DataFrame:
        """Repartition by cohort, salting each into `lanes` buckets in proportion to its workload."""
        return (
            df.join(broadcast(salt_counts.filter("lanes > 1")), "cohort", "left")
            .select(
                *df.columns, expr("zeroifnull(pmod(xxhash64(word), lanes)) AS lane")
            )
            .repartition(n_partitions, "cohort", "lane")
        )

    cohort_masks = (
        cohort_baskets.repartition(n_partitions, "order_id")
        .join(masks.filter(is_large).repartition(n_partitions, "order_id"), "order_id")
        .select("cohort", "word", "mask")
    )
    mask_without_self = col("mask").bitwiseXOR(
        when(col("word") == word_index, product_bit).otherwise(0)
    )
    product_masks = (
        join_within_baskets(unshared, masks, bulk_size, n_partitions)
        .select("cohort", "word", "product_id", mask_without_self.alias("mask"))
        .filter("mask != 0")
    )
    # The cohort mask has a null product_id, so it sorts first among the masks for its word.
    preceding_window = Window.partitionBy(*keys).orderBy("product_id")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    cohort_mask = F.max(when(isnull("product_id"), col("mask"))).over(preceding_window)
    bit_counts = materialize(
        repartition_by_cohort(union_by_name([product_masks, cohort_masks]))
        .groupBy(*keys, "product_id")
        .agg(bit_or("mask").alias("mask"))
        .withColumn(
            "beyond", col("mask").bitwiseAND(bitwise_not(zeroifnull(cohort_mask)))
        )
        .groupBy("cohort", "lane", "product_id")
        .agg(F.sum(bit_count("beyond")).alias("found"))
    )
    count_without_self = (F.sum("found") - 1).alias("found")
    cohort_degrees = (
        bit_counts.filter("product_id IS NULL")
        .groupBy("cohort")
        .agg(count_without_self)
    )
    return (
        union_by_name(
            [
                bit_counts.filter("product_id IS NOT NULL"),
                null_safe_join(members, cohort_degrees, ["cohort"]),
            ]
        )
        .groupBy("product_id")
        .agg(F.sum("found").alias("neighbours"))
    )


def _assign_cohorts(shared: DataFrame) -> DataFrame:
    """Return (product_id, cohort), where cohort is the lowest product_id with the same baskets."""
    baskets = sort_array(collect_list("order_id")).alias("baskets")
    products = shared.groupBy("product_id").agg(baskets)
    cohort_ids = products.groupBy("baskets").agg(F.min("product_id").alias("cohort"))
    return null_safe_join(products, cohort_ids, ["baskets"]).drop("baskets")
