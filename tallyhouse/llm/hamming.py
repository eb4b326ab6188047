"""Connect all fingerprints within a Hamming distance, using overlapping vantage-point shards."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.llm.vantage import (
    HammingMetric,
    Tree,
    forest_metrics,
    build_tree,
    route,
    find_spanning_edges,
)
from tallyhouse.sources.scratch import materialize

_SAMPLES_PER_SHARD = 128
_BATCHES_PER_CHUNK = 100


@dataclass(frozen=True)
class ForestConfig:
    """Partitioning settings for the search. They don't affect which fingerprints are connected.

    The top levels of each of the `n_trees` trees are built from at most `max_sample` sampled
    fingerprints, until each leaf (shard) covers about `shard_rows` rows. Tasks build the subtrees.
    """

    n_trees: int = 3
    shard_rows: int = 2**14
    max_sample: int = 2**20


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, config: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return edges that span the connected components of all pairs within `max_distance`.

    `fingerprints` must be a materialized table with distinct values in its `fingerprint` column.
    Each shard emits fewer edges than it has rows, so a large cluster of near-duplicates is never
    enumerated pairwise.
    """
    metrics = forest_metrics(max_distance, config.n_trees)
    points = fingerprints.select("fingerprint")
    n_points = points.count()
    # Once the sample reaches its cap, increase the shard size instead of the tree size.
    shard_rows = max(
        config.shard_rows, n_points * _SAMPLES_PER_SHARD // config.max_sample
    )
    route_batches = partial(
        _route_to_shards,
        _build_routing_trees(points, metrics, shard_rows, config.max_sample),
    )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        values = shard["fingerprint"].to_numpy().view(np.uint64)
        endpoints = find_spanning_edges(values, metrics[shard["tree"][0].as_py()])
        return pa.table(
            [endpoint.view(np.int64) for endpoint in endpoints], ["one", "other"]
        )

    routed = materialize(
        points.mapInArrow(route_batches, "tree long, leaf string, fingerprint long")
    )
    shards = _split_oversized_leaves(routed, 2 * shard_rows).groupBy(
        "tree", "leaf", "low", "high"
    )
    return shards.applyInArrow(find_shard_edges, "one long, other long")


def _build_routing_trees(
    points: DataFrame,
    metrics: list[tuple[HammingMetric, HammingMetric]],
    shard_rows: int,
    max_sample: int,
) -> list[Tree]:
    rows_per_sample = max(shard_rows // _SAMPLES_PER_SHARD, 1)
    sample_df = points.filter(pmod(xxhash64("fingerprint"), lit(rows_per_sample)) == 0)
    sample_df = sample_df.orderBy(xxhash64("fingerprint")).limit(max_sample)
    sample = np.array([row.fingerprint for row in sample_df.collect()], np.int64).view(
        np.uint64
    )
    return [
        build_tree(sample, tree_metrics, shard_rows / rows_per_sample)
        for tree_metrics in metrics
    ]


def _route_to_shards(
    trees: list[Tree], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        points = pa.Table.from_batches(chunk)["fingerprint"].to_numpy().view(np.uint64)
        for tree_id, tree in enumerate(trees):
            for leaf, leaf_points in route(tree, points):
                key_columns = [
                    pa.repeat(key, len(leaf_points)) for key in (tree_id, leaf)
                ]
                columns = [*key_columns, leaf_points.view(np.int64)]
                yield pa.record_batch(columns, ["tree", "leaf", "fingerprint"])


def _split_oversized_leaves(routed: DataFrame, block_rows: int) -> DataFrame:
    """Hash leaves that no vantage point could split into blocks, replicating rows per block pair.

    Adds `low` and `high`, the block ids of each pair. The capped sample bounds the number of
    leaves, so their sizes are safe to broadcast.
    """
    n_blocks = ceil(count("*") / block_rows).alias("n_blocks")
    with_counts = routed.join(
        broadcast(routed.groupBy("tree", "leaf").agg(n_blocks)), ["tree", "leaf"]
    )
    block_id = pmod(F.hash("fingerprint"), col("n_blocks"))
    replicated = with_counts.withColumn(
        "other", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    return replicated.withColumns(
        {"low": least(block_id, "other"), "high": greatest(block_id, "other")}
    ).drop("n_blocks", "other")
