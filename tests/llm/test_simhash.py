import re

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tallyhouse.llm import jobs
from tallyhouse.llm.hamming import ForestConfig, find_hamming_edges
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tallyhouse.llm.vantage import (
    find_close_pairs,
    forest_metrics,
    build_tree,
    route,
    find_spanning_edges,
)
from tests.llm.support import (
    collect_ordered_by_id,
    make_documents_df,
    generate_text,
    make_df,
)
from tests.support import table, values


def generate_clustered_points(n_seeds, n_variants, max_flips=6):
    """Generate random 64-bit points, plus variants made by flipping bits of earlier points."""
    rng = np.random.default_rng(0)
    points = rng.integers(0, 2**64, n_seeds, np.uint64).tolist()
    for _ in range(n_variants):
        flipped_bits = rng.choice(
            64, rng.integers(1, max_flips + 1), replace=False
        ).tolist()
        points.append(
            points[rng.integers(len(points))] ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(points, np.uint64))


def pairs_by_brute_force(points, max_distance):
    low, high = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )
    return set(zip(points[low].tolist(), points[high].tolist()))


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def test_fingerprints_and_groups_match_brute_force_with_spark_xxhash64(
    spark, odd_corpus
):
    texts = dict(
        values(jobs.read_table(spark, odd_corpus, "documents"), "doc_id", "text")
    )
    shingles = []
    for doc_id, text in texts.items():
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        starts = range(max(len(words) - 3, 1) if words else 0)
        shingles += [(doc_id, " ".join(words[start : start + 4])) for start in starts]
    shingle_hashes = (
        spark.createDataFrame(shingles).select("_1", xxhash64("_2")).collect()
    )
    fingerprints = {}
    for doc_id in texts:
        hashes = [
            value
            for shingle_doc_id, value in shingle_hashes
            if shingle_doc_id == doc_id
        ]
        bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
        fingerprints[doc_id] = sum(
            1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes)
        )

    edges = [
        (a, b)
        for a in texts
        for b in texts
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = find_connected_components(texts, edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in texts
    ]
    assert values(jobs.simhash_groups(spark, odd_corpus)) == expected


def test_simhash_counts_all_shingles_of_long_text():
    assert simhash(b"x " * 70_000 + b"y " * 70_100) == simhash(b"y y y y")


@pytest.mark.parametrize(
    ("max_distance", "n_trees"), [(4, 1), (4, 2), (4, 3), (0, 3), (7, 3)]
)
def test_sharded_tree_search_matches_brute_force_pairs(max_distance, n_trees):
    points = generate_clustered_points(1500, 2500)
    actual_pairs = set()
    for metrics in forest_metrics(max_distance, n_trees):
        shards = dict(route(build_tree(points[::10], metrics, 100), points))
        assert len(shards) > 3 and max(map(len, shards.values())) < len(points) / 2
        for shard in shards.values():
            for low, high in find_close_pairs(shard, metrics):
                actual_pairs |= set(zip(low.tolist(), high.tolist()))
    assert actual_pairs == pairs_by_brute_force(points, max_distance)


def test_dense_cluster_produces_fewer_edges_than_points():
    cluster = np.unique(
        np.array([1 << a | 1 << b for a in range(64) for b in range(64)], np.uint64)
    )
    nodes, roots = find_spanning_edges(cluster, forest_metrics(4, 1)[0])
    assert len(nodes) == len(cluster) - 1 and set(roots) == {1}


@pytest.mark.parametrize(
    "forest", [ForestConfig(shard_rows=256), ForestConfig(1, 400, max_sample=4000)]
)
def test_components_from_sharded_edges_match_brute_force(spark, forest):
    # The cluster is too dense for any vantage point to split, and larger than a shard.
    cluster = np.array(
        [1 << a | 1 << b for a in range(64) for b in range(a)], np.uint64
    )
    points = np.union1d(generate_clustered_points(300, 900), cluster)
    edges = find_hamming_edges(
        table(spark, fingerprint=points.view(np.int64)), 4, forest
    ).collect()
    edges = [(src % 2**64, dst % 2**64) for src, dst in edges]
    expected = find_connected_components(
        points.tolist(), pairs_by_brute_force(points, 4)
    )
    assert find_connected_components(points.tolist(), edges) == expected
    assert len(edges) < 20 * len(points)


def test_edited_long_text_is_grouped_with_original(spark):
    original = generate_text("original", 3000)
    texts = [
        generate_text("other", 3000),
        original + " footer",
        original.upper(),
        None,
        " ",
    ]
    assert collect_ordered_by_id(
        find_near_duplicate_groups(make_documents_df(spark, texts)), "component_id"
    ) == [0, 1, 1, 3, 3]


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    text_c = generate_text(3)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (6, text_a),
        (6, text_a),
        (6, text_b),
        (None, text_c),
    ] * 2
    deduplicated_df = drop_near_duplicates(make_df(spark, "documents", rows))
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, text_c),
        (5, text_a),
        (6, text_b),
    ]
