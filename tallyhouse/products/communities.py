"""Community detection on the co-purchase graph, as an alternative to the category hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallyhouse.operators.communities import find_communities
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ranking import arg_max
from tallyhouse.sources.scratch import materialize


def find_copurchase_communities(lines: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each ordered product with its order count, community id and community size.

    Each basket connects its products, with higher edge weights for smaller baskets. A product that
    is only ever ordered alone forms a singleton community. A community's id is the id of its most
    frequently ordered product.
    """
    items = materialize(lines.select("order_id", "product_id").dropna().distinct())
    assignments = find_communities(items, resolution).toDF("product_id", "community")
    product_counts = items.groupBy("product_id").agg(count("*").alias("n_orders"))
    members = materialize(product_counts.join(assignments, "product_id"))
    communities = members.groupBy("community").agg(
        arg_max("product_id", "n_orders").alias("community_id"),
        count("*").alias("community_size"),
    )
    return null_safe_join(members, communities, ["community"]).drop("community")
