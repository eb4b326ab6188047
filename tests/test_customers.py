"""Tests for customer analytics on data skewed by account or name. All names are synthetic."""

from datetime import date

from tallyhouse.customers.activity import count_rolling_active_customers
from tallyhouse.customers.identity import resolve_customer_identities
from tallyhouse.customers.value import build_order_sequence, compute_rfm_scores
from tests.support import line, make_clean_orders_df, values


def test_identity_resolution_links_accounts_transitively_with_skewed_name(spark):
    customers = [(f"C-{i:04}", "Ann Bo", "1") for i in range(2000)]
    customers += [("C-1999", " ann  BO", "2"), ("B", "ANN BO", "2"), ("B", "Cy", "3")]
    customers += [
        ("A", "cy", "3"),
        ("X", "Ann Bo", " "),
        ("Y", "Ann Bo", " "),
        ("Z", None, "1"),
    ]
    lines = [
        line(customer_id=customer_id, customer_name=name, postal_code=postal_code)
        for customer_id, name, postal_code in customers
    ]
    clusters_df = (
        resolve_customer_identities(make_clean_orders_df(spark, lines))
        .groupBy("cluster_id", "cluster_size")
        .count()
    )
    assert values(clusters_df) == [
        ("A", 2002, 2002),
        ("X", 1, 1),
        ("Y", 1, 1),
        ("Z", 1, 1),
    ]


def test_sequences_skewed_customer_orders_across_tasks(spark, many_tasks):
    lines = [line(order_id=f"O-{i:03}", sales="0.105") for i in range(500)]
    sequence_df = build_order_sequence(make_clean_orders_df(spark, lines))
    assert values(
        sequence_df, "order_id", "order_no", "days_since_previous", "lifetime_sales"
    ) == [
        (f"O-{i:03}", i + 1, 0 if i else None, 11 * (i + 1) / 100) for i in range(500)
    ]


def test_rfm_ties_share_lowest_score(spark):
    sales_amounts = ["1", "2", "2", "2", "3"]
    lines = [
        line(customer_id=f"C-{i}", sales=amount)
        for i, amount in enumerate(sales_amounts)
    ]
    scores_df = compute_rfm_scores(make_clean_orders_df(spark, lines))
    assert values(scores_df, "m_score") == [1, 2, 2, 2, 5]
    assert values(scores_df, "r_score", "f_score") == [(1, 1)] * 5


def test_customer_is_active_for_30_days_including_order_date(spark):
    lines = [line(order_date="1/1/2023"), line(order_date="2/1/2023")]
    assert values(count_rolling_active_customers(make_clean_orders_df(spark, lines)))[
        -3:
    ] == [
        (date(2023, 1, 30), 0, 0, 1, 1),
        (date(2023, 1, 31), 0, 0, 0, 1),
        (date(2023, 2, 1), 0, 1, 1, 1),
    ]
