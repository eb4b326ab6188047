"""Market basket analysis jobs over the raw tables of a source folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.products.baskets import mine_pair_rules
from tallyhouse.products.bundles import mine_frequent_itemsets
from tallyhouse.products.centrality import compute_copurchase_rank
from tallyhouse.products.communities import find_copurchase_communities
from tallyhouse.sources.tables import read_source


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find frequently co-purchased product pairs, with confidence and lift."""
    return mine_pair_rules(read_source(spark, source_dir, "raw_orders"))


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find frequent itemsets: product bundles of any size that recur across orders."""
    return mine_frequent_itemsets(read_source(spark, source_dir, "raw_orders"))


def product_copurchase_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each product's centrality in the co-purchase graph to identify anchor products."""
    return compute_copurchase_rank(read_source(spark, source_dir, "raw_orders"))


def product_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect product communities in the co-purchase graph."""
    return find_copurchase_communities(read_source(spark, source_dir, "raw_orders"))
