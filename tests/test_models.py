"""Test that models beat their baselines on holdout data without data leakage."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import query_rows, make_extract, rows
from tillhouse.models import categories, customers, forecasts
from tillhouse.models.recommendations import recommend_products
from tillhouse.plans.inputs import read_first_extract, build_first_mart
from tillhouse.sources.store import read_release
from tillhouse.warehouse.mart import ExtractMart

SALES_WITH_AGE_SQL = (
    "(SELECT *, max(order_date) OVER () - order_date AS age FROM sales)"
)


def table(df):
    return pd.DataFrame(rows(df), columns=df.columns)


def log_scale(values):
    return np.log1p(np.maximum(np.asarray(values, dtype=float), 0))


def test_daily_forecast_beats_recent_mean_baseline(spark, large_dir):
    revenue = [
        row[1]
        for row in query_rows(large_dir, "FROM calendar_revenue ORDER BY full_date")
    ]
    baseline_mae = np.mean(
        np.abs(np.array(revenue[-28:], float) - float(sum(revenue[-84:-28]) / 56))
    )

    result_df, metrics = forecasts.forecast_daily_sales(
        build_first_mart(spark, large_dir)
    )

    forecast_pdf = table(result_df)
    model_mae = (forecast_pdf.forecast - forecast_pdf.actual.astype(float)).abs().mean()
    assert list(forecast_pdf.actual) == revenue[-28:]
    assert model_mae <= 0.8 * baseline_mae
    assert metrics.pop("training_rows") == sum(amount > 0 for amount in revenue[:-28])
    assert metrics == pytest.approx(
        {"model_mae": model_mae, "baseline_mae": baseline_mae}
    )


def test_daily_forecast_learns_weekly_seasonality_from_two_weeks(spark, root):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(42)]
    extract = make_extract(
        spark,
        products=[(1, "Hub", 1)],
        orders=[(n, None, day) for n, day in enumerate(days)],
        order_items=[
            (n, 1, 300 if day.weekday() == 5 else 100) for n, day in enumerate(days)
        ],
    )
    result = forecasts.forecast_daily_sales(ExtractMart(extract))

    assert result.metrics["training_rows"] == 14
    assert result.metrics["model_mae"] < 0.3 * result.metrics["baseline_mae"]
    assert rows(result.publish(root)) == rows(result.rows)
    metrics_df = spark.read.parquet(*read_release(spark, root).paths("metrics"))
    assert dict(rows(metrics_df)) == result.metrics


def test_daily_forecast_predicts_annual_promotion(spark):
    days = [date(2021, 1, 1) + timedelta(n) for n in range(930)]
    extract = make_extract(
        spark,
        products=[(1, "Hub", 1)],
        orders=[(n, None, day) for n, day in enumerate(days)],
        order_items=[
            (n, 1, 300 if f"{d:%m%d}" == "0704" else 100) for n, d in enumerate(days)
        ],
    )
    forecast_pdf = table(forecasts.forecast_daily_sales(ExtractMart(extract)).rows)

    assert forecast_pdf.actual.max() == 300
    np.testing.assert_allclose(
        forecast_pdf.forecast, forecast_pdf.actual.astype(float), rtol=0.1
    )


def test_models_handle_single_sale(spark):
    extract = make_extract(
        spark,
        products=[(1, "Hub", 5)],
        orders=[(1, 1, date(2024, 1, 1))],
        order_items=[(1, 1, 2)],
    )
    mart = ExtractMart(extract)

    forecast_df, metrics = forecasts.forecast_daily_sales(mart)
    assert rows(forecast_df, "actual", "forecast") == [(0, 0.0)] * 27 + [(10, 0.0)]
    assert metrics["training_rows"] == 0
    assert rows(customers.segment_customers(mart)) == [(1, 0, 1, 10, 0)]
    suggestions_df = categories.suggest_categories(extract.products).rows
    assert rows(suggestions_df) == [(1, "Hubs", "train", "Hubs", 1.0)]


def test_demand_forecast_beats_previous_period_baseline(spark, medium_dir):
    result_df, metrics = forecasts.forecast_product_demand(
        build_first_mart(spark, medium_dir)
    )

    assert rows(result_df.drop("forecast")) == query_rows(
        medium_dir,
        f"""SELECT product_id, sum(if(age BETWEEN 28 AND 55, units, 0)), sum(if(age < 28, units, 0))
            FROM {SALES_WITH_AGE_SQL} GROUP BY ALL HAVING max(age) >= 28 ORDER BY ALL""",
    )
    demand_pdf = table(result_df)
    model_rmsle, baseline_rmsle = (
        np.sqrt(
            np.mean(
                (log_scale(demand_pdf[column]) - log_scale(demand_pdf.actual_units))
                ** 2
            )
        )
        for column in ("forecast", "previous_units")
    )
    assert demand_pdf.forecast.min() >= 0
    assert model_rmsle <= 0.9 * baseline_rmsle
    assert metrics.pop("training_rows") > 0
    assert metrics == pytest.approx(
        {"model_rmsle": model_rmsle, "baseline_rmsle": baseline_rmsle}
    )


@pytest.mark.parametrize(
    "model", [forecasts.forecast_daily_sales, forecasts.forecast_product_demand]
)
def test_forecasts_do_not_leak_holdout_data(spark, sample_dir, model):
    extract = read_first_extract(spark, sample_dir)
    [(holdout_ids,)] = query_rows(
        sample_dir, f"SELECT list(order_id) FROM {SALES_WITH_AGE_SQL} WHERE age < 28"
    )
    inflated_qty = F.when(F.col("order_id").isin(holdout_ids), 50).otherwise(
        F.col("quantity")
    )
    altered = extract.replacing(
        order_items=extract.order_items.withColumn("quantity", inflated_qty)
    )

    original_pdf, altered_pdf = (
        table(model(ExtractMart(source)).rows) for source in (extract, altered)
    )

    assert not original_pdf.drop(columns="forecast").equals(
        altered_pdf.drop(columns="forecast")
    )
    np.testing.assert_allclose(altered_pdf.forecast, original_pdf.forecast, rtol=1e-9)


def test_repeat_purchase_meets_auc_and_calibration_thresholds(spark, medium_dir):
    result_df, metrics = customers.predict_repeat_purchase(
        read_first_extract(spark, medium_dir).orders
    )

    assert rows(result_df.drop("probability")) == query_rows(
        medium_dir,
        """SELECT customer_id, min(age) FILTER (age >= 0), min(age) < 0
           FROM (SELECT *, max(order_date) OVER () - 90 - order_date AS age
                 FROM src_orders WHERE customer_id IS NOT NULL)
           GROUP BY ALL HAVING max(age) >= 0 ORDER BY ALL""",
    )
    scored_pdf = table(result_df)

    def compute_auc(scores):
        diffs = np.subtract.outer(
            *(
                scores[scored_pdf.bought_again == label].values
                for label in (True, False)
            )
        )
        return np.mean((np.sign(diffs) + 1) / 2)

    model_auc = compute_auc(scored_pdf.probability)
    baseline_auc = compute_auc(-scored_pdf.recency_days)
    assert model_auc >= baseline_auc - 0.03
    assert abs(scored_pdf.probability.mean() - scored_pdf.bought_again.mean()) <= 0.1
    assert (metrics["model_auc"], metrics["baseline_auc"]) == pytest.approx(
        (model_auc, baseline_auc), 1e-3
    )


def test_repeat_purchase_does_not_leak_holdout_labels(spark, sample_dir):
    orders_df = read_first_extract(spark, sample_dir).orders.dropna()
    cutoff = orders_df.agg(F.max("order_date")).first()[0] - timedelta(90)
    masked_customer_id = F.when(F.col("order_date") > cutoff, -1).otherwise(
        F.col("customer_id")
    )

    original_pdf, masked_pdf = (
        table(customers.predict_repeat_purchase(df).rows)
        for df in (orders_df, orders_df.withColumn("customer_id", masked_customer_id))
    )

    assert original_pdf.bought_again.any() and not masked_pdf.bought_again.any()
    np.testing.assert_allclose(
        masked_pdf.probability, original_pdf.probability, rtol=1e-6
    )


def test_segments_form_compact_clusters(spark, medium_dir):
    result_df = customers.segment_customers(build_first_mart(spark, medium_dir))

    assert rows(result_df.drop("segment")) == query_rows(
        medium_dir,
        f"""SELECT customer_id, min(age), count(DISTINCT order_id), sum(amount)
            FROM {SALES_WITH_AGE_SQL} WHERE customer_id IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    segments_pdf = table(result_df)
    log_rfm = log_scale(segments_pdf[["recency_days", "orders", "total_spent"]])
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    segments = segments_pdf.segment.values
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest_centroid == segments) >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_recommendations_exclude_past_purchases_and_beat_best_sellers(
    spark, medium_dir
):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    basket_counts = defaultdict(int)
    sales = query_rows(
        medium_dir, f"SELECT customer_id, product_id, age FROM {SALES_WITH_AGE_SQL}"
    )
    for customer, product, age in sales:
        (train_items if age >= 90 else holdout_items)[customer].add(product)
        basket_counts[product] += age >= 90
    del train_items[None]
    best_sellers = sorted(
        filter(basket_counts.get, basket_counts), key=lambda p: (-basket_counts[p], p)
    )

    result_df, metrics = recommend_products(build_first_mart(spark, medium_dir))

    recs_pdf = table(result_df).groupby("customer_id").agg(list)
    assert set(recs_pdf.index) == set(train_items)
    model_hits = baseline_hits = 0
    for customer, ranks, products, scores in recs_pdf.itertuples():
        eligible = [
            product for product in best_sellers if product not in train_items[customer]
        ]
        assert ranks == list(range(1, 11))
        assert scores == sorted(scores, reverse=True)
        assert len(set(products) & set(eligible)) == 10
        model_hits += not holdout_items[customer].isdisjoint(products)
        baseline_hits += not holdout_items[customer].isdisjoint(eligible[:10])
    assert model_hits > baseline_hits
    assert metrics == {"model_hits": model_hits, "baseline_hits": baseline_hits}


def test_recommends_remaining_products_when_customer_bought_nearly_all(spark):
    catalogue = range(1500)
    train_date = date(2024, 1, 1)
    extract = make_extract(
        spark,
        products=[(product, None, None) for product in [*catalogue, 9999]],
        orders=[(1, 1, train_date), (2, None, train_date), (3, 2, date(2025, 1, 1))],
        order_items=[(3, 9999, 1), *((1 if p < 1497 else 2, p, 1) for p in catalogue)],
    )
    recs_df = recommend_products(ExtractMart(extract)).rows
    assert rows(recs_df.drop("score")) == [(1, 1, 1497), (1, 2, 1498), (1, 3, 1499)]


def brute_force_recommendation_scores(baskets, num_products):
    """Yield each customer's scores for unpurchased products, given (customer, products) baskets."""
    basket_matrix = np.array(
        [np.isin(range(num_products), list(items)) for _, items in baskets], float
    )
    cooccurrence = basket_matrix.T @ basket_matrix
    support = basket_matrix.sum(axis=0)
    uplift = cooccurrence / (support[:, None] + 5) - support / len(baskets)
    uplift[(cooccurrence < 3) | (uplift < 0.05)] = 0
    for customer in {customer for customer, _ in baskets} - {None}:
        purchase_counts = basket_matrix[
            [buyer == customer for buyer, _ in baskets]
        ].sum(axis=0)
        scores = support / len(baskets) + purchase_counts @ uplift / (
            purchase_counts.sum() + 3
        )
        yield customer, np.where(
            (purchase_counts == 0) & (support > 0), scores, -np.inf
        )


def test_recommendation_scores_include_pairs_found_only_in_bulk_orders(spark):
    rng = np.random.default_rng(5)
    baskets = (
        [(None, range(600))] * 3 + [(None, range(300, 900))] * 3 + [(0, range(20, 620))]
    )
    # Some bulk-order products also appear in small orders; a few are too popular to reach
    # the uplift threshold.
    retail_products = rng.permutation(range(0, 960, 12))
    weights = 1 / np.arange(1, 81)
    baskets += [
        (
            1 + n % 60,
            set(rng.choice(retail_products, 4, p=weights / weights.sum()).tolist()),
        )
        for n in range(150)
    ]
    baskets += [
        (100, [1]),
        (101, [301, 899]),
        (102, range(0, 300, 12)),
        (103, range(40)),
    ]
    orders = [
        (order, customer, date(2024, 1, 1))
        for order, (customer, _) in enumerate(baskets)
    ]
    lines = [
        (order, item, 1) for order, (_, items) in enumerate(baskets) for item in items
    ]
    extract = make_extract(
        spark,
        products=[(product, None, None) for product in range(960)],
        orders=[*orders, (999, 1, date(2025, 1, 1))],
        order_items=[*lines, (999, 0, 1)],
    )

    recs_pdf = (
        table(recommend_products(ExtractMart(extract)).rows)
        .groupby("customer_id")
        .agg(list)
    )

    mismatch_count = 0
    for customer, scores in brute_force_recommendation_scores(baskets, 960):
        customer_recs = recs_pdf.loc[customer]
        expected = [scores[customer_recs.product_id], np.sort(scores)[::-1][:10]]
        mismatch_count += not np.allclose(
            customer_recs.score, expected, rtol=1e-9, atol=0
        )
    assert (mismatch_count, len(recs_pdf)) == (0, 65)


def test_category_classifier_learns_without_rule_keywords(spark, medium_dir):
    products_df = read_first_extract(spark, medium_dir).products
    result_df, metrics = categories.suggest_categories(products_df)

    result_pdf = table(result_df)
    test_pdf = result_pdf[result_pdf.split == "test"]
    accuracy = np.mean(test_pdf.suggested_category == test_pdf.rule_category)
    assert accuracy >= 0.8
    assert metrics == pytest.approx(
        {"test_accuracy": accuracy, "test_rows": len(test_pdf)}
    )
    assert (test_pdf.product_id % 5 == 0).all()
    assert (
        (result_pdf.split == "unlabelled") == (result_pdf.rule_category == "Other")
    ).all()
    assert result_pdf.confidence.between(0, 1).all()

    mislabelled_name = F.expr(
        "if(product_id % 5 = 0, concat(name, ' Mousetrap'), name)"
    )
    altered_pdf = table(
        categories.suggest_categories(
            products_df.withColumn("name", mislabelled_name)
        ).rows
    )
    assert altered_pdf.suggested_category.equals(result_pdf.suggested_category)
