"""Product recommendations based on co-purchase communities."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.operators.communities import find_communities
from tallyhouse.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    semi_join,
    not_matching,
    union_by_name,
)
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.running import with_preceding_aggregates
from tallyhouse.operators.tasks import task_count
from tallyhouse.sources.scratch import materialize

# Customers with more products than this are split across tasks. Affects performance only.
HEAVY_BUYER_THRESHOLD = 500

# Popularity prior: each customer gets this many pseudo-purchases that follow overall demand.
_AVERAGE_PURCHASES = 5
_RANKS_PER_ROW = 10_000


def recommend_products(
    lines: DataFrame,
    train_until: date,
    count: int = 10,
    resolution: float = 1.0,
    many_purchases: int = HEAVY_BUYER_THRESHOLD,
) -> DataFrame:
    """Recommend up to `count` products that each customer didn't purchase before `train_until`.

    Products are grouped into communities by co-occurrence in orders. Candidates are scored by the
    customer's purchase frequency in a community and the product's popularity within it. The full
    catalogue acts as an extra community, so overall best sellers fill any remaining slots. Product
    pairs are never generated, so cost scales with the number of purchases regardless of order size.
    """
    training = lines.dropna(subset=["customer_id", "product_id"]).filter(
        col("order_date") < train_until
    )
    training = materialize(training.select("customer_id", "order_id", "product_id"))
    order_items = materialize(training.drop("customer_id").dropna().distinct())
    n_partitions = task_count(lines.sparkSession, training.count())
    purchases = (
        training.drop("order_id")
        .repartition(n_partitions, "customer_id", "product_id")
        .distinct()
    )
    communities = broadcast_if_small(
        find_communities(order_items, resolution).toDF("product_id", "shelf")
    )
    # The `shelf` column holds the community id, or null for the full catalogue.
    community_and_global = expr("explode(array_distinct(array(shelf, NULL)))")
    community_purchases = materialize(
        null_safe_join(purchases, communities, ["product_id"]).withColumn(
            "shelf", community_and_global
        )
    )
    ranking = materialize(_rank_best_sellers(community_purchases))

    purchased = community_purchases.filter("shelf IS NULL").withColumn(
        "bought", lit(True)
    )
    heavy_buyers = (
        purchased.groupBy("customer_id").count().filter(col("count") > many_purchases)
    )
    heavy_buyers = broadcast_if_small(heavy_buyers.select("customer_id"))
    heavy_buyer_candidates = (
        union_by_name(
            [
                generate_candidates(
                    semi_join(community_purchases, heavy_buyers), count, ranking
                ),
                semi_join(purchased, heavy_buyers),
            ]
        )
        .groupBy("customer_id", "product_id")
        .agg(F.sum("affinity").alias("affinity"), F.count("bought").alias("bought"))
        .filter(col("bought") == 0)
    )
    best_sellers = broadcast_if_small(
        ranking.filter(col("rank") < many_purchases + count)
    )
    regular_candidates = _unpurchased_candidates(
        not_matching(community_purchases, heavy_buyers), count, best_sellers
    )
    recommendations = union_by_name(
        top_n_per_group(
            candidates, ["customer_id"], [desc("affinity"), "product_id"], count
        )
        for candidates in (regular_candidates, heavy_buyer_candidates)
    )
    return recommendations.select("customer_id", "position", "product_id")


def generate_candidates(
    community_purchases: DataFrame, count: int, ranking: DataFrame | None = None
) -> DataFrame:
    """Return each community's top n + `count` products for a customer with n purchases in it.

    This leaves `count` candidates even if all n purchases are among them. Long lists are generated
    in chunks. If `ranking` is omitted, it is computed from `community_purchases`.
    """
    ranking = _rank_best_sellers(community_purchases) if ranking is None else ranking
    chunk_start = col("first")
    max_rank = col("n_bought") + count - 1
    ranks = (
        community_purchases.groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("n_bought"))
        .withColumn("first", explode(sequence(lit(0), max_rank, lit(_RANKS_PER_ROW))))
        .repartition("customer_id", "shelf", "first")
        .withColumn(
            "rank",
            explode(
                sequence(chunk_start, least(chunk_start + _RANKS_PER_ROW - 1, max_rank))
            ),
        )
    )
    candidates = null_safe_join(ranks, ranking, ["shelf", "rank"], "inner")
    return candidates.select("customer_id", "product_id", _affinity().alias("affinity"))


def _unpurchased_candidates(
    community_purchases: DataFrame, count: int, best_sellers: DataFrame
) -> DataFrame:
    """Return the unpurchased subset of `generate_candidates`, summing affinity over communities.

    Intended for customers whose purchases fit in one row. Purchases are shuffled once; candidates,
    which are several times as numerous, are generated and ranked within each customer's partition.
    """
    n_lists = approx_count_distinct(xxhash64("customer_id", "shelf"))
    n_candidates = community_purchases.agg(n_lists * count + F.count("*")).first()[0]
    ranks = (
        community_purchases.repartition(
            task_count(community_purchases.sparkSession, n_candidates), "customer_id"
        )
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("n_bought"), collect_list("product_id").alias("bought"))
        .withColumn("rank", explode(sequence(lit(0), col("n_bought") + count - 1)))
    )
    return (
        null_safe_join(ranks, best_sellers, ["shelf", "rank"], "inner")
        .filter("NOT array_contains(bought, product_id)")
        .groupBy("customer_id", "product_id")
        .agg(F.sum(_affinity()).alias("affinity"))
    )


def _rank_best_sellers(community_purchases: DataFrame) -> DataFrame:
    """Rank each community's products by `buyers` (zero-based) and add its total as `sold`."""
    buyer_counts = materialize(
        community_purchases.groupBy("shelf", "product_id").agg(
            F.count("*").alias("buyers")
        )
    )
    ranking = with_preceding_aggregates(
        buyer_counts, [desc("buyers"), "product_id"], ["shelf"], sums={"rank": lit(1)}
    )
    return null_safe_join(
        ranking,
        buyer_counts.groupBy("shelf").agg(F.sum("buyers").alias("sold")),
        ["shelf"],
    )


def _affinity() -> Column:
    weight = when(isnull("shelf"), _AVERAGE_PURCHASES).otherwise(col("n_bought"))
    return weight * (col("buyers") / col("sold"))
