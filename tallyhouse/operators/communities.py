"""Louvain community detection (Blondel et al., 2008) for nodes that co-occur in groups.

Each group member distributes one unit of edge weight over the others, so a large group yields weak
but non-zero edges. Pairwise edges are never materialized. A node's edge weight to a community is
derived from that community's member count in each of the node's groups. Early sweeps, which merge
most nodes, run in time linear in the number of memberships. Later sweeps evaluate each membership
against every community remaining in its group.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, lit, struct, zeroifnull

from tallyhouse.operators.groups import Groups
from tallyhouse.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from tallyhouse.operators.running import with_preceding_aggregates
from tallyhouse.operators.tasks import task_count
from tallyhouse.sources.scratch import materialize

SWEEPS_PER_LEVEL = 2
# Groups with more members than this are split across tasks.
LARGE_GROUP_THRESHOLD = 10_000
# At four numbers per node, this is about 100 MB, which is small enough to broadcast.
MAX_BROADCAST_NODES = 2_500_000
# Early sweeps consider only this many of each group's top communities as candidates.
_N_CANDIDATE_COMMUNITIES = 3
_TO_HEAVIER = "option_total > total OR option_total = total AND option < community"
_TO_LIGHTER = f"NOT ({_TO_HEAVIER})"


def find_communities(
    memberships: DataFrame,
    resolution: float = 1.0,
    giant_size: int = LARGE_GROUP_THRESHOLD,
    broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return (node, community) assignments for the distinct (group, node) rows of `memberships`.

    Nodes move to a community that increases modularity, then each community is collapsed into one
    node and the process repeats. Candidates start as the top communities in a node's groups. Once
    that converges, all neighbouring communities are considered until no move helps. A final
    refinement lets each original node move to its best community. A higher `resolution` gives
    smaller communities. Each community is labelled with a node id, and an isolated node forms its
    own. The result is deterministic. `giant_size` and `broadcast_nodes` affect performance only.
    `memberships` is read several times, so it should be materialized.
    """
    pairs = memberships.toDF("group", "name")
    # Index nodes in id order to break ties deterministically.
    names = materialize(pairs.select("name").distinct())
    node_index = broadcast_if_small(
        with_preceding_aggregates(names, ["name"], sums={"node": lit(1)})
    )
    groups = original_groups = Groups.of(pairs, node_index, giant_size, broadcast_nodes)
    nodes = materialize(
        union_by_name([groups.strengths(), node_index.select("node")])
        .groupBy("node")
        .agg(
            zeroifnull(F.sum("strength")).alias("strength"),
            col("node").alias("community"),
        )
    )
    all_strength = nodes.agg(F.sum("strength")).first()[0] or 1
    sweep = partial(_move_nodes, resolution=resolution, all_strength=all_strength)
    levels = []
    max_candidates = _N_CANDIDATE_COMMUNITIES
    while True:
        nodes = sweep(nodes, groups, invitations=max_candidates)
        if nodes.filter(col("community") != col("node")).isEmpty():
            if max_candidates is None:
                break
            max_candidates = None
            continue
        for _ in range(SWEEPS_PER_LEVEL - 1):
            nodes = sweep(nodes, groups, invitations=max_candidates)
        levels.append(nodes)
        groups = groups.merged(nodes)
        nodes = nodes.groupBy("community").agg(
            col("community").alias("node"), F.sum("strength").alias("strength")
        )

    for finer_level in reversed(levels):
        nodes = _relabel(finer_level, "community", nodes)
    nodes = materialize(nodes)
    for direction in (_TO_LIGHTER, _TO_HEAVIER):
        nodes = sweep(nodes, original_groups, direction=direction)
    ids = node_index.withColumnRenamed("name", "community")
    return _relabel(_relabel(nodes, "community", ids), "node", ids).select(
        "node", "community"
    )


def _relabel(df: DataFrame, column: str, nodes: DataFrame) -> DataFrame:
    """Replace each node in `column` with its community."""
    labels = nodes.select(col("node").alias(column), col("community").alias("label"))
    return (
        null_safe_join(df, labels, [column])
        .withColumn(column, col("label"))
        .drop("label")
    )


def _move_nodes(
    nodes: DataFrame,
    groups: Groups,
    resolution: float,
    all_strength: int,
    direction: str = _TO_HEAVIER,
    invitations: int | None = None,
) -> DataFrame:
    """Run one synchronous sweep in which each node stays or moves to its best candidate community.

    A node moves only if its best candidate satisfies the `direction` predicate. This prevents
    neighbours from oscillating and ensures that a level with any move ends with fewer nodes.
    `invitations` limits the candidate communities per group; None considers all of them.
    """
    totals = nodes.groupBy("community").agg(F.sum("strength").alias("total"))
    nodes = materialize(null_safe_join(nodes, totals, ["community"]))
    # The current community is always a candidate, even for a node with no remaining groups.
    current = nodes.selectExpr(
        "node", "community AS option", "total AS option_total", "0L AS tie"
    )
    edge_weights = groups.ties(nodes, invitations).unionByName(current)
    # Partition candidates by node, salting nodes that belong to too many groups for one task.
    n_partitions = task_count(nodes.sparkSession, 2 * groups.n_members)
    salt_counts = nodes.select(
        "node", ceil(col("strength") / all_strength * n_partitions).alias("lanes")
    )
    summed_weights = (
        edge_weights.join(broadcast(salt_counts.filter("lanes > 1")), "node", "left")
        .select(*edge_weights.columns, expr("zeroifnull(option % lanes) AS lane"))
        .repartition(n_partitions, "node", "lane")
        .groupBy("node", "lane", "option", "option_total")
        .agg(F.sum("tie").alias("tie"))
    )
    candidates = groups.with_nodes(summed_weights, nodes)

    penalty = resolution / all_strength
    strength_without_node = expr("option_total - if(option = community, strength, 0)")
    loss = strength_without_node * (col("strength") * penalty) - col("tie")
    next_community = expr(f"if({direction}, option, community) AS outcome")
    best = F.min(struct(loss, expr("option != community"), "option", next_community))
    agg_exprs = F.max("strength").alias("strength"), best["outcome"].alias("community")
    return materialize(candidates.groupBy("node").agg(*agg_exprs))
