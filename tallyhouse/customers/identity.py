"""Identity resolution: link accounts that belong to the same customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tallyhouse.functions.text import folded, is_missing
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.sources.scratch import materialize


def resolve_customer_identities(lines: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared name and postal code.

    The cluster ID is its smallest customer_id. Accounts with the same match key are linked to the
    smallest ID among them rather than pairwise, avoiding a quadratic edge count for common names.
    """
    identity_records = materialize(
        lines.select("customer_id", "customer_name", "postal_code")
        .dropna(subset="customer_id")
        .distinct()
        .withColumn("customer_name", folded("customer_name"))
    )
    match_keys = ["customer_name", "postal_code"]
    valid_records = identity_records.filter(
        ~is_missing("customer_name") & ~is_missing("postal_code")
    )
    hubs = valid_records.groupBy(*match_keys).agg(F.min("customer_id").alias("hub"))
    components = find_connected_components(
        null_safe_join(valid_records, hubs, match_keys).select("customer_id", "hub")
    )

    cluster_map = components.toDF("customer_id", "cluster_id")
    cluster_sizes = cluster_map.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    accounts = (
        identity_records.select("customer_id")
        .distinct()
        .join(cluster_map, "customer_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "customer_id"))
    )
    return null_safe_join(accounts, cluster_sizes, ["cluster_id"]).fillna(
        {"cluster_size": 1}
    )
