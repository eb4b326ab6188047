"""Each model must outperform a simple baseline on held-out data, without data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.models import jobs
from tallyhouse.models.categories import predict_sub_categories
from tallyhouse.models.customers import (
    cluster_customers,
    predict_repurchase_probability,
)
from tallyhouse.models.forecast import forecast_sales
from tallyhouse.models.pricing import fit_discount_response, estimate_profit
from tallyhouse.models.recommendations import recommend_products
from tallyhouse.models.returns import predict_return_risk
from tallyhouse.silver.views import read_returned_order_ids, read_typed_lines
from tests.support import (
    assert_same_table,
    run_reference_query,
    line,
    query_source,
    query_source_rows,
    make_clean_orders_df,
    values,
)

NEW_YEAR = date(2024, 1, 1)


@pytest.fixture
def awkward_lines(spark, awkward_source):
    return read_typed_lines(spark, awkward_source)


def area_under_roc(labels, scores):
    labels = np.asarray(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    ranks = pd.Series(np.asarray(scores)).rank()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_same_probabilities(expected_df, actual_df, key_col, score_col):
    scores = dict(values(expected_df, key_col, score_col))
    assert scores and all(0 <= value <= 1 for value in scores.values())
    assert dict(values(actual_df, key_col, score_col)) == pytest.approx(
        scores, abs=1e-6
    )


def test_return_risk_ranks_orders_and_is_calibrated(spark, medium_source):
    scored = jobs.return_risk_model(spark, medium_source).toArrow()
    orders_sql = """SELECT order_id, bool_or(is_returned) AS is_returned FROM lines
        WHERE order_id IS NOT NULL GROUP BY order_id HAVING min(order_date) >= '2024-01-01'"""
    assert_same_table(scored.select([0, 1]), query_source(medium_source, orders_sql))
    labels = scored["is_returned"].to_numpy()
    scores = scored["return_probability"].to_numpy()
    assert area_under_roc(labels, scores) > 0.72
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_return_risk_has_no_label_leakage(spark, awkward_source, awkward_lines):
    returned_df = read_returned_order_ids(spark, awkward_source)
    scored_df = predict_return_risk(awkward_lines, returned_df, NEW_YEAR)
    masked_df = predict_return_risk(
        awkward_lines, returned_df.join(scored_df, "order_id", "left_anti"), NEW_YEAR
    )
    assert_same_probabilities(scored_df, masked_df, "order_id", "return_probability")


def test_repurchase_probability_ranks_customers(spark, medium_source):
    scored = jobs.customer_repurchase_model(spark, medium_source).toArrow()
    customers_sql = """SELECT customer_id,
            max(order_date) FILTER (order_date < '2024-07-01') AS last_order_date,
            bool_or(order_date BETWEEN '2024-07-01' AND '2024-12-31') AS ordered_again
        FROM lines WHERE customer_id IS NOT NULL GROUP BY ALL HAVING last_order_date IS NOT NULL"""
    assert_same_table(
        scored.select([0, 1, 2]), query_source(medium_source, customers_sql)
    )
    assert (
        area_under_roc(scored["ordered_again"], scored["repurchase_probability"]) > 0.87
    )


def test_repurchase_probability_ignores_lines_after_cutoff(awkward_lines):
    period = date(2024, 7, 1), date(2025, 1, 1)
    history_df = awkward_lines.where(col("order_date") < period[0])
    scored_df, masked_df = (
        predict_repurchase_probability(df, *period)
        for df in (awkward_lines, history_df)
    )
    assert_same_probabilities(
        scored_df, masked_df, "customer_id", "repurchase_probability"
    )


def test_clusters_are_compact_and_converged(spark, medium_source):
    clustered = jobs.customer_clusters(spark, medium_source).toArrow()
    rfm_indices = range(4)
    expected = run_reference_query(medium_source, "customer_rfm").select(rfm_indices)
    assert_same_table(clustered.select(rfm_indices), expected)

    points = np.log1p(np.column_stack(clustered.columns[1:4]).clip(0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = clustered["cluster"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert ((points - centroids[labels]) ** 2).sum() < 0.31 * (points**2).sum()
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() > 0.98


@pytest.mark.parametrize(
    "sales", [["5"], ["5"] * 3, ["5", "5", "-9", None], ["5", "9" * 400]]
)
def test_identical_customers_share_a_cluster_in_small_datasets(spark, sales):
    lines = [line(customer_id=f"C-{n}", sales=amount) for n, amount in enumerate(sales)]
    clustered = values(
        cluster_customers(make_clean_orders_df(spark, lines)), "total_sales", "cluster"
    )
    distinct_totals = {max(total, 0) for total, _ in clustered}
    assert len({(max(total, 0), cluster) for total, cluster in clustered}) == len(
        distinct_totals
    )


def test_profit_estimates_beat_constant_margin_baseline(spark, medium_source):
    scored = jobs.profit_estimate_model(spark, medium_source).toArrow()
    train_filter = "profit IS NOT NULL AND order_date < '2024-01-01'"
    scoring_sql = f"""SELECT row_id, sales, profit FROM lines
        WHERE sales IS NOT NULL AND ({train_filter}) IS NOT TRUE"""
    assert_same_table(
        scored.select([0, 1, 2]), query_source(medium_source, scoring_sql)
    )

    margin_sql = f"SELECT sum(profit) / sum(sales) FROM lines WHERE sales IS NOT NULL AND {train_filter}"
    ((margin,),) = query_source_rows(medium_source, margin_sql)
    labeled = scored.to_pandas().dropna(subset="profit")
    mae = (labeled.profit - labeled.estimated_profit).abs().mean(skipna=False)
    assert mae < 0.2 * (labeled.profit - labeled.sales * margin).abs().mean()


def test_profit_estimates_ignore_profits_after_cutoff(awkward_lines):
    masked_profit = when(col("order_date") < NEW_YEAR, col("profit"))
    estimates, masked_estimates = (
        values(estimate_profit(df, NEW_YEAR), "estimated_profit")
        for df in (awkward_lines, awkward_lines.withColumn("profit", masked_profit))
    )
    assert all(map(math.isfinite, estimates))
    assert masked_estimates == pytest.approx(estimates)


def test_regression_is_skipped_when_discount_is_constant(spark):
    lines = [
        line(category=str(size), discount="0.1", quantity=str(1 + i % 3))
        for size in range(30, 60)
        for i in range(size)
    ]
    assert fit_discount_response(
        make_clean_orders_df(spark, lines).repartition(11)
    ).isEmpty()


def test_forecast_beats_prior_year_monthly_average(spark, medium_source):
    baseline_sql = "SELECT category, sum(sales) / 12 FROM lines WHERE order_year = 2023 GROUP BY ALL"
    baseline = dict(query_source_rows(medium_source, baseline_sql))
    rows = values(jobs.monthly_sales_forecast(spark, medium_source))
    error = sum(abs(forecast - actual) for _, _, actual, forecast in rows)
    assert error < 0.7 * sum(
        abs(baseline[category] - actual) for category, _, actual, _ in rows
    )


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark):
    def make_sale(category, year, month, amount):
        return line(
            category=category, order_date=f"{month}/9/{year}", sales=str(amount)
        )

    months = [(year, month) for year in (2021, 2022, 2023) for month in range(1, 13)]
    lines = [
        make_sale("steady", year, month, month * (year - 2019))
        for year, month in months
    ]
    lines += [make_sale("young", year, month, 5) for year, month in months[-23:]]
    lines += [
        make_sale(category, 2024, 2, 9999.995) for category in ("steady", "young")
    ]
    assert values(forecast_sales(make_clean_orders_df(spark, lines), 2024)) == [
        ("steady", month, 10_000 if month == 2 else 0, pytest.approx(month * 5))
        for month in range(1, 13)
    ]


def test_forecast_trains_on_full_history(spark):
    def run_forecast(sales_by_year):
        lines = [
            line(order_date=f"{month}/9/{year}", sales=str(amount))
            for year, amount in sales_by_year.items()
            for month in range(1, 13)
        ]
        return values(
            forecast_sales(make_clean_orders_df(spark, lines), 2024), "forecast_sales"
        )

    assert run_forecast({2018: 50, 2019: 50, 2020: 50}) == pytest.approx([50] * 12)
    assert min(run_forecast({2017: 10, 2021: 50, 2022: 50, 2023: 50})) > 51


def purchases(source, comparison_op):
    products_by_customer = defaultdict(set)
    sql = f"""SELECT customer_id, product_id FROM lines
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
            AND order_date {comparison_op} '{NEW_YEAR}'"""
    for customer, product in query_source_rows(source, sql):
        products_by_customer[customer].add(product)
    return products_by_customer


def test_recommendations_beat_popularity_baseline(spark, medium_source):
    history = purchases(medium_source, "<")
    holdout = purchases(medium_source, ">=")
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = sum(
        len(
            holdout[customer].intersection(
                [p for p in best_sellers if p not in purchased][:10]
            )
        )
        for customer, purchased in history.items()
    )
    recommended = values(jobs.product_recommendations(spark, medium_source))
    assert (
        sum(product in holdout[customer] for customer, _, product in recommended)
        > 1.7 * baseline
    )


def test_recommends_unpurchased_products_until_catalog_is_exhausted(
    awkward_source, awkward_lines
):
    history = purchases(awkward_source, "<")
    catalog = set.union(*history.values())
    count = len(catalog) - 2
    recommended = values(recommend_products(awkward_lines, NEW_YEAR, count))
    for customer, purchased in history.items():
        by_rank = {
            rank: product
            for customer_id, rank, product in recommended
            if customer_id == customer
        }
        assert list(by_rank) == list(range(1, min(count, len(catalog - purchased)) + 1))
        assert len(set(by_rank.values()) & (catalog - purchased)) == len(by_rank)
    history_df = awkward_lines.where(col("order_date") < NEW_YEAR)
    assert values(recommend_products(history_df, NEW_YEAR, count)) == recommended


def test_sub_category_model_is_accurate_on_held_out_products(spark, medium_source):
    products = jobs.product_category_model(spark, medium_source).toPandas()
    assert list(products.held_out) == [
        product_id[-1] in "05" for product_id in products.product_id
    ]
    held_out = products[products.held_out].dropna(subset="sub_category")
    assert (held_out.sub_category == held_out.predicted_sub_category).mean() > 0.8


def test_products_are_classified_by_name_only(spark):
    rows = [
        ("1", "Red Stapler", "Tools"),
        ("2", "Red Lamp", "Light"),
        ("3", "Tall Lamp", "Light"),
    ]
    rows += [
        ("3", "Tall Lamp", None),
        ("3", "Old Lamp", "Tools"),
        ("4", "stapler 9", None),
    ]
    rows += [
        ("x1", "Tall Stapler", "Secret"),
        ("x2", "???", "Secret"),
        ("5", None, "Tools"),
    ]
    lines = [
        line(product_id=id_, product_name=name, sub_category=sub)
        for id_, name, sub in rows
    ]
    predictions_df = predict_sub_categories(
        make_clean_orders_df(spark, lines), col("product_id").startswith("x")
    )
    assert values(predictions_df)[2:] == [
        ("3", "Tall Lamp", "Light", False, "Light"),
        ("4", "stapler 9", None, False, "Tools"),
        ("x1", "Tall Stapler", "Secret", True, "Light"),
        ("x2", "???", "Secret", True, "Light"),
    ]
