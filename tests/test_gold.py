"""Tests for the most error-prone gold report rules, using manually calculated results."""

from tallyhouse.gold.bridge import build_sales_bridge
from tallyhouse.gold.cubes import build_sales_cube
from tallyhouse.gold.rankings import classify_products_abc
from tests.support import line, make_clean_orders_df, values


def test_abc_class_changes_when_preceding_cumulative_share_reaches_threshold(spark):
    product_sales = {"P-1": "80", "P-2": "15", "P-3": "5", "P-4": "0", "P-5": "-7"}
    lines = [
        line(product_id=product, sales=amount)
        for product, amount in product_sales.items()
    ]
    assert values(classify_products_abc(make_clean_orders_df(spark, lines))) == [
        ("P-1", 80.0, 1, 0.8, "A"),
        ("P-2", 15.0, 2, 0.95, "B"),
        ("P-3", 5.0, 3, 1.0, "C"),
    ]


def test_cube_total_counts_multi_category_order_once(spark):
    lines = [
        line(category="Office"),
        line(category=None),
        line(order_id="O-2", category=None),
    ]
    by_category_df = build_sales_cube(make_clean_orders_df(spark, lines)).filter(
        "rolled_up IN (13, 15)"
    )
    assert values(by_category_df, "rolled_up", "category", "total_orders") == [
        (13, None, 2),
        (13, "Office", 1),
        (15, None, 2),
    ]


def test_sales_bridge_reconciles_year_over_year_change(spark):
    sales = [("kept", 2022, "3", "10"), ("kept", 2023, "4", "16")]
    sales += [
        ("dropped", 2022, "1", "5"),
        ("new", 2023, "1", "7"),
        ("no units", 2023, "0", "99"),
    ]
    lines = [
        line(
            product_id=product,
            order_date=f"6/1/{year}",
            quantity=quantity,
            sales=amount,
        )
        for product, year, quantity, amount in sales
    ]
    assert values(build_sales_bridge(make_clean_orders_df(spark, lines))) == [
        ("Furniture", "Chairs", 2023, 15.0, 3.33, 2.67, 7.0, -5.0, 23.0)
    ]
