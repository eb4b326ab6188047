"""Group memberships of graph nodes, and the node-to-community link weights derived from them.

Each group is packed into one row, so its members are co-located and aggregate without a shuffle.
Only oversized groups use one row per member and go through joins, so none must fit in one task.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    try_divide,
    zeroifnull,
)

from tallyhouse.operators.joins import broadcast_if_small, null_safe_join, not_matching
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.tasks import task_count
from tallyhouse.sources.scratch import materialize

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Weights are fixed-point integers (millionths), so their sums don't depend on row order.
_WEIGHT_SCALE = 10**6
_MEMBERS_AT_ONCE = 2**18
_OFFERS_AT_ONCE = 2**20
_LINK_WEIGHT_COLUMNS = ("node", "option", "option_total", "tie")


@dataclass(frozen=True)
class Groups:
    """Groups of nodes with zero-based IDs; a node may represent `n` of a group's members.

    `packed` has the schema (nodes, counts, weight). `giants` holds the oversized groups, with the
    schema (group, node, n, size, weight).
    """

    packed: DataFrame
    giants: DataFrame | None
    n_nodes: int
    broadcast_nodes: int

    @classmethod
    def of(
        cls,
        memberships: DataFrame,
        node_ids: DataFrame,
        max_packed_size: int,
        broadcast_nodes: int,
    ) -> "Groups":
        """Build groups from distinct (group, name) rows and a (name, node) ID mapping."""
        sizes = memberships.groupBy("group").agg(count("*").alias("size"))
        oversized_groups = broadcast_if_small(
            sizes.filter(col("size") > max_packed_size)
        )
        members = null_safe_join(memberships, node_ids, ["name"]).select(
            "group", "node"
        )
        oversized_members = None
        if not oversized_groups.isEmpty():
            oversized_members = materialize(
                null_safe_join(
                    members, oversized_groups, ["group"], "inner"
                ).withColumns({"n": lit(1), "weight": _edge_weight(col("size"))})
            )
            members = not_matching(members, oversized_groups.select("group"))
        size = F.size("nodes")
        packed = (
            members.repartition(
                task_count(memberships.sparkSession, memberships.count()), "group"
            )
            .groupBy("group")
            .agg(collect_list("node").alias("nodes"))
            .filter(size > 1)
            .select("nodes", array_repeat(lit(1), size), _edge_weight(size))
            .toDF("nodes", "counts", "weight")
        )
        return cls(
            materialize(packed), oversized_members, node_ids.count(), broadcast_nodes
        )

    @cached_property
    def n_members(self) -> int:
        n_oversized_members = 0 if self.giants is None else self.giants.count()
        return n_oversized_members + (
            self.packed.agg(F.sum(F.size("counts"))).first()[0] or 0
        )

    def strengths(self) -> DataFrame:
        """Return (node, strength): each unmerged node's weighted degree in each of its groups."""
        packed_strengths = self.packed.selectExpr(
            "explode(nodes) AS node", "weight * (size(nodes) - 1) AS strength"
        )
        if self.giants is None:
            return packed_strengths
        return packed_strengths.union(
            self.giants.selectExpr("node", "weight * (size - 1)")
        )

    def ties(self, nodes: DataFrame, invitations: int | None) -> DataFrame:
        """Return partial node-to-community link weights as (node, option, option_total, tie).

        The caller must sum the partial weights. `nodes` provides each node's `community` and that
        community's `total`. A group links each member to its own community and to the group's top
        `invitations` communities by member count, or to all of them if no limit is given.
        """
        labels = nodes.select("node", "community", "total")
        schema = ", ".join(f"{name} long" for name in _LINK_WEIGHT_COLUMNS)
        link_weights = self._placed(labels).mapInArrow(
            partial(_compute_link_weights, invitations=invitations), schema
        )
        if self.giants is None:
            return link_weights
        labeled_members = materialize(self.with_nodes(self.giants, labels))
        return link_weights.unionByName(
            _link_weights_by_joins(labeled_members, invitations)
        )

    def merged(self, nodes: DataFrame) -> "Groups":
        """Contract each community into a single node, and merge groups that become identical."""
        labels = nodes.select("node", "community")
        oversized_members = self.giants
        packed = (
            self._placed(labels)
            .mapInArrow(
                _merge_members, "nodes array<long>, counts array<long>, weight long"
            )
            .groupBy("nodes", "counts")
            .agg(F.sum("weight").alias("weight"))
        )
        if oversized_members is not None:
            oversized_members = materialize(
                self.with_nodes(oversized_members, labels)
                .groupBy("group", col("community").alias("node"), "size", "weight")
                .agg(F.sum("n").alias("n"))
                .filter("n < size")
            )
        n_nodes = labels.select("community").distinct().count()
        return replace(
            self, packed=materialize(packed), giants=oversized_members, n_nodes=n_nodes
        )

    def with_nodes(self, df: DataFrame, nodes: DataFrame) -> DataFrame:
        """Join node attributes onto `df`, broadcasting them if there are few enough nodes."""
        if self.n_nodes <= self.broadcast_nodes:
            return df.join(broadcast(nodes), "node")
        return null_safe_join(df, nodes, ["node"], "inner")

    def _placed(self, labels: DataFrame) -> DataFrame:
        """Explode the packed groups into labeled member rows, keeping each group contiguous."""
        members = self.packed.withColumn(
            "group", monotonically_increasing_id()
        ).selectExpr(
            "group", "weight", "inline(arrays_zip(nodes, counts)) AS (node, n)"
        )
        labeled_members = self.with_nodes(members, labels)
        if self.n_nodes <= self.broadcast_nodes:
            return labeled_members
        n_partitions = task_count(labels.sparkSession, self.n_members)
        return labeled_members.repartition(n_partitions, "group").sortWithinPartitions(
            "group"
        )


def _edge_weight(size: Column) -> Column:
    return zeroifnull(ceil(try_divide(lit(_WEIGHT_SCALE), size - 1)))


def _link_weights_by_joins(members: DataFrame, invitations: int | None) -> DataFrame:
    subgroups = members.groupBy("group", "community", "total").agg(
        F.sum("n").alias("n_present")
    )
    order_by = [desc("n_present"), desc("total"), "community"]
    top_subgroups = (
        top_n_per_group(subgroups, ["group"], order_by, invitations)
        if invitations
        else subgroups
    )
    candidates = top_subgroups.selectExpr(
        "group", "community AS option", "total AS option_total", "n_present"
    )
    external_links = null_safe_join(members, candidates, ["group"], "inner").filter(
        "option != community"
    )
    internal_links = null_safe_join(
        members, subgroups.drop("total"), ["group", "community"]
    ).withColumns(
        {
            "option": col("community"),
            "option_total": col("total"),
            "n_present": col("n_present") - col("n"),
        }
    )
    link_weights = external_links.unionByName(internal_links).withColumn(
        "tie", expr("weight * n * n_present")
    )
    return link_weights.select(*_LINK_WEIGHT_COLUMNS)


def _compute_link_weights(
    batches: Iterable[pa.RecordBatch], invitations: int | None
) -> Iterator[pa.RecordBatch]:
    for members in _iter_complete_groups(batches):
        node = members["node"]
        n = members["n"]
        group = members["group"]
        own_subgroup, first_rows, subgroup_sizes = _community_subgroups(members)
        parent_group = group[first_rows]
        community = members["community"][first_rows]
        total = members["total"][first_rows]
        candidates = np.arange(len(first_rows))
        if invitations:
            rank = candidates - _run_starts(parent_group)[parent_group]
            candidates = np.lexsort((-total, -subgroup_sizes, parent_group))[
                rank < invitations
            ]
        n_per_group = np.bincount(parent_group[candidates])
        first_candidate = (n_per_group.cumsum() - n_per_group)[group]
        n_candidates = n_per_group[group]

        split_points = _run_starts(n_candidates.cumsum() // _OFFERS_AT_ONCE)[1:]
        for chunk in np.split(np.arange(len(node)), split_points):
            counts = n_candidates[chunk]
            member = np.repeat(chunk, counts)
            offsets = np.repeat(
                first_candidate[chunk] - (counts.cumsum() - counts), counts
            )
            subgroup = candidates[np.arange(len(member)) + offsets]
            is_external = subgroup != own_subgroup[member]
            members_with_peers = chunk[subgroup_sizes[own_subgroup[chunk]] > n[chunk]]
            member = np.concatenate([member[is_external], members_with_peers])
            subgroup = np.concatenate(
                [subgroup[is_external], own_subgroup[members_with_peers]]
            )
            n_neighbors = subgroup_sizes[subgroup] - n[member] * (
                subgroup == own_subgroup[member]
            )
            link_weights = members["weight"][member] * n[member] * n_neighbors
            _, unique_rows, sums = _sums_by_pair(
                node[member], community[subgroup], link_weights
            )
            columns = [
                node[member[unique_rows]],
                community[subgroup[unique_rows]],
                total[subgroup[unique_rows]],
                sums,
            ]
            yield pa.record_batch(columns, names=_LINK_WEIGHT_COLUMNS)


def _merge_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for members in _iter_complete_groups(batches):
        _, first_rows, subgroup_sizes = _community_subgroups(members)
        group = members["group"][first_rows]
        # Drop groups contained in a single community, as they can no longer link it to another.
        spans_communities = np.bincount(group)[group] > 1
        first_rows = first_rows[spans_communities]
        group_starts = _run_starts(group[spans_communities])
        offsets = np.append(group_starts, len(first_rows)).astype(np.int32)
        yield pa.record_batch(
            {
                "nodes": pa.ListArray.from_arrays(
                    offsets, members["community"][first_rows]
                ),
                "counts": pa.ListArray.from_arrays(
                    offsets, subgroup_sizes[spans_communities]
                ),
                "weight": members["weight"][first_rows[group_starts]],
            }
        )


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict[str, np.ndarray]]:
    """Yield bounded chunks of members as column arrays, split only at group boundaries.

    Groups are renumbered from 0 within each chunk.
    """

    def to_arrays(table: pa.Table) -> dict[str, np.ndarray]:
        arrays = {
            name: table[name].to_numpy().astype(np.int64) for name in table.column_names
        }
        return arrays | {
            "group": (np.diff(arrays["group"], prepend=-1) != 0).cumsum() - 1
        }

    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _MEMBERS_AT_ONCE:
            table = pa.Table.from_batches(buffer)
            if last_group_start := int(_run_starts(table["group"].to_numpy())[-1]):
                yield to_arrays(table[:last_group_start])
                buffer = table[last_group_start:].to_batches()
                n_buffered = n_buffered - last_group_start
    if n_buffered:
        yield to_arrays(pa.Table.from_batches(buffer))


def _community_subgroups(
    members: dict[str, np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each member's subgroup index, and each subgroup's first row index and size.

    A subgroup consists of the members of one group that belong to the same community.
    """
    return _sums_by_pair(members["group"], members["community"], members["n"])


def _sums_by_pair(
    major_keys: np.ndarray, minor_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum `values` by key pair.

    Returns each row's index into the sorted distinct pairs, and each pair's first row and sum.
    """
    shape = major_keys.max(initial=0) + 1, minor_keys.max(initial=0) + 1
    pairs = np.ravel_multi_index((major_keys, minor_keys), shape)
    unique_pairs, inverse = np.unique(pairs, return_inverse=True)
    first_rows = np.full(len(unique_pairs), len(pairs))
    sums = np.zeros(len(unique_pairs), np.int64)
    np.minimum.at(first_rows, inverse, np.arange(len(pairs)))
    np.add.at(sums, inverse, values)
    return inverse, first_rows, sums


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))
