"""Tests that community detection is independent of group storage layout and join strategy."""

import random

from tallyhouse.operators.communities import find_communities
from tests.costs import measured
from tests.support import table, values


def test_iterations_do_not_reshuffle_memberships(spark):
    num_rows = 40_000
    memberships_df = spark.range(num_rows).selectExpr(
        "id div 4 AS group", "id % 12 AS node"
    )
    with measured(spark) as metrics:
        communities = values(find_communities(memberships_df))
    assert communities == [(node, node - node % 4) for node in range(12)]
    assert metrics.shuffled_rows < 1.5 * num_rows


def test_communities_match_across_group_size_and_broadcast_thresholds(
    spark, monkeypatch
):
    rng = random.Random(7)
    clusters = [[f"N-{i}" for i in range(start, start + 16)] for start in (0, 14, 28)]
    membership_rows = [
        (group, node)
        for group in range(90)
        for node in rng.sample(rng.choice(clusters), rng.randint(1, 9))
    ]
    groups, nodes = zip(*membership_rows, (-1, "alone"))
    memberships_df = table(spark, group=groups, node=nodes)
    join_result = values(find_communities(memberships_df, giant_size=0))

    monkeypatch.setattr("tallyhouse.operators.groups._MEMBERS_AT_ONCE", 20)
    monkeypatch.setattr("tallyhouse.operators.groups._OFFERS_AT_ONCE", 7)
    assert values(find_communities(memberships_df)) == join_result
    assert (
        values(find_communities(memberships_df, giant_size=6, broadcast_nodes=10))
        == join_result
    )
