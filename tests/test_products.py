"""Compare market basket analyses with brute-force results at several bulk order thresholds."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit

from tallyhouse.models.recommendations import recommend_products
from tallyhouse.products.baskets import basket_items, count_frequent_pairs
from tallyhouse.products.bundles import mine_frequent_itemsets
from tallyhouse.products.centrality import compute_copurchase_rank
from tallyhouse.products.communities import find_copurchase_communities
from tallyhouse.products.jobs import product_communities
from tests.costs import measured
from tests.support import query_source, table, values


def order_lines(spark, baskets):
    """Build order lines from baskets, adding duplicates and two lines with null keys."""
    rows = [
        (f"O-{n}", product) for n, basket in enumerate(baskets) for product in basket
    ]
    orders, products = zip(*rows, *rows[::3], (None, "P-0"), ("O-0", None))
    return table(spark, order_id=orders, product_id=products)


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(5)
    products = [f"P-{i}" for i in range(150)]
    sizes = [140, 90, 90, 40, *(rng.randint(1, 12) for _ in range(120))]
    return [
        sorted({*rng.sample(products, size), rng.choice(products[:3])})
        for size in sizes
    ]


@pytest.mark.parametrize("bulk_size", [2, 30, 1000])
def test_pair_counts_are_exact(spark, baskets, bulk_size):
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    actual = count_frequent_pairs(
        basket_items(order_lines(spark, baskets)), 3, bulk_size
    )
    assert values(actual) == sorted((*pair, n) for pair, n in counts.items() if n >= 3)


@pytest.mark.parametrize(
    "bulk_size, broadcast_products", [(2, 1000), (30, 1000), (30, 0)]
)
def test_neighbour_counts_and_pagerank_are_exact(
    spark, baskets, bulk_size, broadcast_products
):
    weights = defaultdict(Counter)
    for src, dst in (pair for basket in baskets for pair in permutations(basket, 2)):
        weights[src][dst] += 1
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(6):
        contribs = {
            product: scores[product] / weights[product].total() for product in weights
        }
        scores = {
            product: 0.15 / len(weights)
            + 0.85 * sum(contribs[p] * n for p, n in neighbours.items())
            for product, neighbours in weights.items()
        }

    lines_df = order_lines(spark, [*baskets, ["alone"]])
    ranked_df = compute_copurchase_rank(
        lines_df, 6, bulk_size=bulk_size, broadcast_products=broadcast_products
    )
    assert values(ranked_df) == [
        (product, len(weights[product]), pytest.approx(scores[product], rel=1e-11))
        for product in sorted(weights)
    ]


def test_full_catalog_order_avoids_pair_explosion(spark):
    size = 100_000
    bulk_order_df = spark.range(size).select(lit("bulk"), format_string("P-%d", "id"))
    lines_df = order_lines(spark, [["P-1", "P-2"], ["P-1", "P-2", "P-3"]]).union(
        bulk_order_df
    )

    assert values(count_frequent_pairs(basket_items(lines_df), 3)) == [
        ("P-1", "P-2", 3)
    ]
    assert values(mine_frequent_itemsets(lines_df, min_orders=3), "products") == [
        "P-1|P-2"
    ]
    ranked_df = (
        compute_copurchase_rank(lines_df, iterations=1)
        .groupBy("neighbours")
        .agg(F.sum("score"))
    )
    assert values(ranked_df) == [(size - 1, pytest.approx(1))]


def test_finds_frequent_itemsets_of_any_size(spark):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample("abcdefghijkl", rng.randint(1, 6))) for _ in range(200)
    ]
    baskets += [list("abcdefg")] * 5
    counts = Counter(
        "|".join(itemset)
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for itemset in combinations(basket, size)
    )
    actual = mine_frequent_itemsets(order_lines(spark, baskets))
    assert values(actual, "products", "n_orders", "support") == sorted(
        (products, n, n / len(baskets)) for products, n in counts.items() if n >= 5
    )


def test_rare_products_join_a_community_named_after_its_most_ordered_product(spark):
    baskets = (
        [list("abc")] * 3 + [list("xy")] * 3 + [["b"], list("cx"), list("az"), ["q"]]
    )
    assert values(find_copurchase_communities(order_lines(spark, baskets))) == [
        ("a", 4, "a", 4),
        ("b", 4, "a", 4),
        ("c", 4, "a", 4),
        ("q", 1, "q", 1),
        ("x", 4, "x", 2),
        ("y", 3, "x", 2),
        ("z", 1, "a", 4),
    ]


def test_finds_communities_in_large_baskets(spark):
    groups = [[f"{prefix}-{i:03}" for i in range(120)] for prefix in "AB"]
    actual = find_copurchase_communities(order_lines(spark, groups * 10))
    assert set(values(actual, "community_id", "community_size")) == {
        ("A-000", 120),
        ("B-000", 120),
    }


def test_identical_full_catalog_orders_avoid_pair_explosion(spark):
    size = 100_000
    lines_df = spark.range(3 * size).selectExpr(
        f"string(id div {size}) AS order_id",
        f"format_string('P-%05d', id % {size}) AS product_id",
        "if(id = 0, 'small', 'bulk') AS customer_id",
        "date'2023-01-01' AS order_date",
    )
    communities_df = find_copurchase_communities(lines_df.filter("order_id != '2'"))
    assert values(communities_df.select("community_size").distinct()) == [(size,)]
    recommended_df = recommend_products(lines_df, date(2024, 1, 1))
    assert values(recommended_df) == [("small", n, f"P-{n:05}") for n in range(1, 11)]


def test_communities_have_high_modularity(spark, small_source):
    community = dict(
        values(product_communities(spark, small_source), "product_id", "community_id")
    )
    baskets = query_source(
        small_source,
        "SELECT list(DISTINCT product_id) FROM lines"
        " WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id",
    )[0].to_pylist()
    edges = [
        (community[a], community[b])
        for basket in baskets
        for a, b in permutations(basket, 2)
    ]
    internal_fraction = sum(a == b for a, b in edges) / len(edges)
    expected_fraction = sum(
        (n / len(edges)) ** 2 for n in Counter(a for a, _ in edges).values()
    )
    assert internal_fraction - expected_fraction > 0.4


def test_recommendations_are_ranked_without_shuffle_except_for_high_volume_customers(
    spark,
):
    n_customers, count = 2000, 40
    lines_df = spark.range(2 * n_customers).selectExpr(
        "string(id div 2) AS order_id",
        "string(id div 2) AS customer_id",
        "string(id % 60) AS product_id",
        "date'2023-01-01' AS order_date",
    )
    with measured(spark) as metrics:
        recommended = values(recommend_products(lines_df, date(2024, 1, 1), count))
    assert metrics.shuffled_rows < len(recommended) == n_customers * count
    shuffled_df = recommend_products(
        lines_df, date(2024, 1, 1), count, many_purchases=1
    )
    assert values(shuffled_df) == recommended


def test_neighbours_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.tasks.ROWS_PER_TASK", 10_000)
    rng = random.Random(9)
    baskets = [rng.sample([f"P-{i}" for i in range(2000)], 200) for _ in range(40)]
    neighbours = defaultdict(set)
    for basket in baskets:
        for product in basket:
            neighbours[product].update(basket)

    with measured(spark) as metrics:
        ranked_df = compute_copurchase_rank(order_lines(spark, baskets), iterations=1)
    expected = sorted(
        (product, len(adjacent) - 1) for product, adjacent in neighbours.items()
    )
    assert values(ranked_df, "product_id", "neighbours") == expected
    assert metrics.most_rows_to_a_task < 20_000
