import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, zeroifnull

from tallyhouse.operators.communities import find_communities
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    semi_join,
    not_matching,
)
from tallyhouse.operators.ranges import with_range_sums
from tallyhouse.operators.ranking import (
    arg_max,
    percentile,
    top_n_per_group,
    with_cumulative_counts,
)
from tallyhouse.operators.repeats import split_duplicate_candidates
from tallyhouse.operators.running import with_preceding_aggregates
from tests.support import get_executed_plan, table, values


def test_joins_are_null_safe(spark):
    df = table(spark, key=[1, 2, None])
    lookup_df = table(spark, key=[1, None], name=["one", "none"])
    assert values(null_safe_join(df, lookup_df, ["key"])) == [
        (None, "none"),
        (1, "one"),
        (2, None),
    ]
    assert values(semi_join(df, lookup_df.select("key")), "key") == [None, 1]
    assert values(not_matching(df, lookup_df.select("key")), "key") == [2]


def test_broadcasts_only_tables_within_size_limit(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df, keys_df = spark.range(10), spark.range(100)
    assert "Broadcast" in get_executed_plan(
        semi_join(df, broadcast_if_small(keys_df, 10_000))
    )
    assert "Broadcast" not in get_executed_plan(
        semi_join(df, broadcast_if_small(keys_df, 100))
    )


def test_unique_rows_are_split_off_only_when_duplicate_keys_fit_size_limit(spark):
    df = table(spark, key=[1, 2, 2, None, None])

    def split(limit_bytes):
        return [
            values(part, "key")
            for part in split_duplicate_candidates(df, "key", limit_bytes)
        ]

    assert split(100) == [[1], [None, None, 2, 2]]
    assert split(0) == [[], [None, None, 1, 2, 2]]


@pytest.mark.parametrize("group_by", [[], ["group"]])
def test_running_aggregates_match_window_functions(spark, many_tasks, group_by):
    rng = random.Random(1)
    df = table(
        spark,
        group=[
            rng.choice(["hot", "hot", None, f"g{rng.randrange(30)}"])
            for _ in range(600)
        ],
        time=rng.sample(range(600), 600),
        amount=[rng.choice([None, rng.randrange(-50, 50)]) for _ in range(600)],
    )
    actual = with_preceding_aggregates(
        df,
        [desc("time")],
        group_by,
        sums={"ahead": lit(1), "sum": "amount"},
        maxima={"max": "amount"},
        minima={"previous": "time"},
    )
    window = Window.partitionBy(*group_by).orderBy(desc("time")).rowsBetween(-1000, -1)
    expected = df.select(
        "*",
        count("*").over(window),
        zeroifnull(F.sum("amount").over(window)),
        F.max("amount").over(window),
        F.min("time").over(window),
    )
    assert values(actual) == values(expected)


def test_range_sums_use_inclusive_bounds(spark, many_tasks):
    rng = random.Random(2)
    events = [
        (rng.choice("aaab"), rng.randrange(40), rng.randrange(9)) for _ in range(300)
    ]
    ranges = [(key, start) for key in "abc" for start in range(-8, 45, 3)]
    actual = with_range_sums(
        table(spark, **dict(zip(["key", "start"], zip(*ranges)))),
        first=col("start"),
        last=col("start") + 6,
        events=table(spark, **dict(zip(["key", "time", "amount"], zip(*events)))),
        time="time",
        on=["key"],
        amounts=["amount"],
    )
    assert values(actual) == [
        (
            key,
            start,
            sum(n for k, time, n in events if k == key and start <= time <= start + 6),
        )
        for key, start in ranges
    ]


def test_arg_max_breaks_ties_by_smallest_value(spark):
    df = table(spark, value=[None, "c", "b", "a", "0"], score=[9, 2, 2, 1, None])
    assert df.agg(arg_max("value", "score")).first()[0] == "b"


def test_percentiles_are_not_interpolated(spark):
    histogram_df = table(
        spark, group=["g"] * 4, value=[None, 1, 5, 9], n=[100, 10, 9, 1]
    )
    cumulative_df = with_cumulative_counts(histogram_df, ["group"], "value", "n")
    actual = cumulative_df.agg(
        *[percentile("value", percent) for percent in (50, 51, 95, 96)]
    )
    assert actual.first() == (1, 5, 5, 9)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(1000).withColumn("group", col("id") % 2), ["group"], ["id"], 2
    )
    assert values(top_df, "id", "position") == [(0, 1), (1, 1), (2, 2), (3, 2)]
    assert "Partial" in get_executed_plan(top_df)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [*pairwise(rng.sample(range(300), 300)), (5000, 5000)]
    edges += [(1150, leaf) for leaf in range(1000, 1300)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(130)
    ]

    components = []
    for edge in map(set, edges):
        merged = edge.union(*(comp for comp in components if comp & edge))
        components = [merged, *(comp for comp in components if not comp & edge)]
    expected = sorted(
        (node, min(comp)) for comp in components for node in comp - {min(comp)}
    )

    src, dst = zip(*edges)
    assert (
        values(find_connected_components(table(spark, one=src, other=dst))) == expected
    )


def test_nodes_form_a_community_even_if_other_communities_dominate_all_their_groups(
    spark,
):
    pairs = [(node, node + 1) for node in range(2, 38, 2)]
    mixed = [(0, 1, *range(start, start + 6)) for start in range(2, 38, 6)]
    memberships = [
        (group, node)
        for group, node_ids in enumerate(pairs * 30 + mixed)
        for node in node_ids
    ]
    groups, nodes = zip(*memberships)

    members = defaultdict(tuple)
    for node, community in values(
        find_communities(table(spark, group=groups, node=nodes))
    ):
        members[community] += (node,)
    assert sorted(members.values()) == [(0, 1), *pairs]


def test_community_detection_recovers_planted_partition(spark):
    rng = random.Random(4)
    weights = Counter()
    for src, dst in combinations(range(90), 2):
        if rng.random() < (0.5 if src % 3 == dst % 3 else 0.01):
            weights[src, dst] = rng.randint(2, 4) if src % 3 == dst % 3 else 1
    memberships = [
        (group, node) for group, pair in enumerate(weights.elements()) for node in pair
    ]
    groups, nodes = zip(*memberships)

    members = defaultdict(list)
    for node, community in values(
        find_communities(table(spark, group=groups, node=nodes))
    ):
        members[community].append(node)
    assert sorted(members.values()) == [list(range(start, 90, 3)) for start in range(3)]
