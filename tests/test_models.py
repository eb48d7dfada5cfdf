"""Tests for model accuracy on a holdout year, data leakage and edge-case inputs."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystar import Star, models, ordered_between, period_close
from tallystar.period_close import CLOSING_DATE
from tallystar.sources.star import open_star
from tests.support import assert_matches_sql, connect_duckdb, collect_rows, make_sale

KNOWN_CUSTOMERS_SQL = """
    FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_key
"""
EARLIER_CUSTOMERS_SQL = KNOWN_CUSTOMERS_SQL + "HAVING min(year(order_date)) < 2024"

# Maps each model to its prediction column and the reference SQL for its remaining columns.
MODEL_CASES = {
    "repeat_purchase_model": (
        "probability",
        """SELECT customer_key,
                  count(DISTINCT order_number) FILTER (year(order_date) < 2024) AS total_orders,
                  date_diff('month', max(order_date) FILTER (year(order_date) < 2024), '2024-01-01')::INT AS recency,
                  bool_or(year(order_date) = 2024) AS bought_again"""
        + EARLIER_CUSTOMERS_SQL,
    ),
    "customer_spend_forecast": (
        "predicted_sales",
        """SELECT customer_key,
                  coalesce(sum(sales_amount) FILTER (year(order_date) = 2023), 0)::BIGINT AS previous_sales,
                  coalesce(sum(sales_amount) FILTER (year(order_date) = 2024), 0)::BIGINT AS actual_sales"""
        + EARLIER_CUSTOMERS_SQL,
    ),
    "category_sales_forecast": (
        "forecast_sales",
        """SELECT category, order_month,
                  coalesce(sum(sales_amount) FILTER (date_trunc('month', order_date) = order_month), 0)::BIGINT
                      AS actual_sales,
                  coalesce(sum(sales_amount) FILTER (year(order_date) = 2023), 0) / 12 AS baseline_sales
           FROM (SELECT *, make_date(2024, unnest(range(1, 13)), 1) AS order_month FROM fact_sales)
           LEFT JOIN dim_products USING (product_key)
           GROUP BY category, order_month
           HAVING min(year(order_date)) < 2024""",
    ),
}


@pytest.mark.parametrize("name", MODEL_CASES)
@pytest.mark.parametrize("data", ["odd_folder", "empty_folder"])
def test_predictions_are_valid_and_other_columns_match_sql(request, spark, name, data):
    folder = request.getfixturevalue(data)
    prediction_col, sql = MODEL_CASES[name]
    result_df = getattr(period_close, name)(spark, folder)
    assert_matches_sql(result_df.drop(prediction_col), folder, sql)
    assert all(
        np.isfinite(value) and value >= 0
        for (value,) in collect_rows(result_df, prediction_col)
    )


@pytest.mark.parametrize("name", models.__all__)
def test_models_handle_single_sale(spark, tables, name):
    rows = (
        getattr(period_close, name)(spark, tables(sales=[make_sale(on="2023-05-05")]))
        .drop("category")
        .collect()
    )
    assert len(rows) == {
        "category_sales_forecast": 12,
        "product_recommendations": 0,
    }.get(name, 1)
    assert all(None not in tuple(row) for row in rows)


@pytest.mark.parametrize(
    ("name", "key", "learned"),
    [
        ("repeat_purchase_model", ["customer_key"], "probability"),
        ("customer_spend_forecast", ["customer_key"], "predicted_sales"),
        ("category_sales_forecast", ["category", "order_month"], "forecast_sales"),
        ("product_recommendations", ["customer_key", "list_position"], "score"),
    ],
)
def test_predictions_are_independent_of_holdout_data_and_partitioning(
    spark, sample_tables, request, name, key, learned
):
    star = open_star(spark, sample_tables)
    with_holdout = (
        getattr(period_close, name)(spark, star).orderBy(key).toPandas()[learned]
    )
    request.getfixturevalue("as_on_a_cluster")
    training_star = Star(
        star.sales.where(F.year("order_date") < 2024), star.customers, star.products
    )
    without_holdout = (
        getattr(period_close, name)(spark, training_star)
        .orderBy(key)
        .toPandas()[learned]
    )
    np.testing.assert_allclose(with_holdout, without_holdout, rtol=1e-6)


def test_customer_models_beat_constant_baseline_with_one_training_year(
    spark, sample_tables
):
    recent_star = ordered_between(open_star(spark, sample_tables), date(2023, 1, 1))
    customers = models.repeat_purchase_model(spark, recent_star).toPandas()
    assert (
        (customers.probability - customers.bought_again) ** 2
    ).mean() < customers.bought_again.var(ddof=0)
    log_values = np.log1p(
        models.customer_spend_forecast(spark, recent_star).toPandas().clip(lower=0)
    )
    assert (
        (log_values.predicted_sales - log_values.actual_sales) ** 2
    ).mean() < log_values.actual_sales.var(ddof=0)


def test_repeat_purchase_model_separates_customers_in_small_dataset(spark, tables):
    months = [f"2023-{month:02d}-01" for month in range(1, 13)]
    repeat_sales = [
        make_sale(f"R{key}{month}", customer=key, on=month)
        for key in (1, 2)
        for month in months
    ]
    one_time_sales = [
        make_sale(f"P{key}", customer=key, on="2023-01-15") for key in (3, 4, 5)
    ]
    result_df = models.repeat_purchase_model(
        spark, tables(sales=repeat_sales + one_time_sales), 2024
    )
    probabilities = dict(collect_rows(result_df, "customer_key", "probability"))
    assert probabilities[1] > 0.5 > probabilities[3]


def test_insufficient_training_data_is_logged(spark, tables, caplog):
    result_df = models.repeat_purchase_model(
        spark, tables(sales=[make_sale(on="2023-12-31")]), 2024
    )
    assert collect_rows(result_df, "probability") == [(0.5,)]
    assert "all customers score alike" in caplog.text


def test_forecast_defaults_to_latest_year(spark, tables):
    forecast_df = models.category_sales_forecast(
        spark, tables(sales=[make_sale(on="2030-03-01"), make_sale(on="2031-02-01")])
    )
    assert {month.year for (month,) in collect_rows(forecast_df, "order_month")} == {
        2031
    }


def test_category_forecast_uses_earliest_year(spark, sample_tables):
    star = open_star(spark, sample_tables)
    amount = F.col("sales_amount") * F.when(F.year("order_date") == 2019, 2).otherwise(
        1
    )
    modified_star = Star(
        star.sales.withColumn("sales_amount", amount), star.customers, star.products
    )
    totals = [
        models.category_sales_forecast(spark, source).toPandas().forecast_sales.sum()
        for source in (star, modified_star)
    ]
    assert totals[1] != pytest.approx(totals[0], rel=1e-3)


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(
    spark, sample_tables
):
    customers = models.repeat_purchase_model(spark, sample_tables).toPandas()
    labels = customers.bought_again
    ranks = customers.probability.rank()
    roc_auc = (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert roc_auc >= 0.8
    assert abs(customers.probability.mean() - labels.mean()) <= 0.1


def test_spend_forecast_beats_prior_year_and_constant_baselines(spark, sample_tables):
    log_values = np.log1p(
        models.customer_spend_forecast(spark, sample_tables).toPandas().clip(lower=0)
    )
    msle = ((log_values.predicted_sales - log_values.actual_sales) ** 2).mean()
    assert msle < ((log_values.previous_sales - log_values.actual_sales) ** 2).mean()
    assert msle < log_values.actual_sales.var(ddof=0)


def test_category_forecast_beats_monthly_average_baseline(spark, sample_tables):
    monthly_sales = models.category_sales_forecast(spark, sample_tables).toPandas()
    errors = (
        monthly_sales[["forecast_sales", "baseline_sales"]]
        .sub(monthly_sales.actual_sales, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_sales < errors.baseline_sales


def test_category_forecast_extrapolates_trend_and_seasonality(spark, tables):
    months = [
        (year_offset, month) for year_offset in (1, 2, 3) for month in range(1, 13)
    ]
    sales = [
        make_sale(on=f"{2020 + year_offset}-{month:02d}-01", amount=year_offset * month)
        for year_offset, month in months
    ]
    forecast_df = models.category_sales_forecast(
        spark, tables(sales=sales), 2024
    ).orderBy("order_month")
    assert [
        value for (value,) in collect_rows(forecast_df, "forecast_sales")
    ] == pytest.approx(range(4, 52, 4))


def test_clusters_have_low_within_cluster_variance(spark, sample_tables):
    customers = models.customer_clusters(spark, sample_tables, CLOSING_DATE).toPandas()
    log_values = np.log1p(customers[["total_orders", "total_sales"]].clip(lower=0))
    features = np.column_stack([log_values, customers.lifespan, customers.recency])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers.cluster) == {0, 1, 2, 3}
    centroids = np.array(
        [features[customers.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == customers.cluster) >= 0.95
    assert ((features - centroids[customers.cluster]) ** 2).sum() <= 0.5 * (
        features**2
    ).sum()


@pytest.mark.parametrize("data", ["odd_folder", "empty_folder"])
def test_cluster_features_match_sql(request, spark, data):
    folder = request.getfixturevalue(data)
    sql = """SELECT customer_key,
                    count(DISTINCT order_number) AS total_orders,
                    coalesce(sum(sales_amount), 0)::BIGINT AS total_sales,
                    date_diff('month', min(order_date), max(order_date))::INT AS lifespan,
                    date_diff('month', max(order_date), '2025-07-01')::INT AS recency"""
    features_df = models.customer_clusters(spark, folder, CLOSING_DATE).drop("cluster")
    assert_matches_sql(features_df, folder, sql + KNOWN_CUSTOMERS_SQL)


def get_purchases(folder, condition):
    purchases = defaultdict(set)
    with connect_duckdb(folder) as connection:
        lines = connection.sql(
            f"SELECT customer_key, product_key FROM fact_sales WHERE {condition}"
        )
        for customer, product in lines.fetchall():
            if customer is not None and product is not None:
                purchases[customer].add(product)
    return purchases


def collect_recommendations(spark, folder, **options):
    recommendations = defaultdict(list)
    for row in (
        models.product_recommendations(spark, folder, 2024, **options)
        .orderBy("list_position")
        .collect()
    ):
        recommendations[row.customer_key].append(row)
    return recommendations


def test_recommends_top_unpurchased_products_per_customer(
    spark, odd_folder, as_on_a_cluster
):
    history = get_purchases(odd_folder, "year(order_date) < 2024")
    catalog = set().union(*history.values())
    top_n = collect_recommendations(spark, odd_folder)
    full_rankings = collect_recommendations(spark, odd_folder, n=len(catalog))
    assert min(len(catalog - purchased) for purchased in history.values()) < 5
    for customer, purchased in history.items():
        rows = full_rankings[customer]
        assert sorted(row.product_key for row in rows) == sorted(catalog - purchased)
        assert [row.list_position for row in rows] == list(range(1, len(rows) + 1))
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert [row.product_key for row in top_n[customer]] == [
            row.product_key for row in rows[:5]
        ]


def test_recommendations_reflect_preferences_not_only_popularity(spark, tables):
    majority_purchases = [
        (customer, product)
        for customer in range(60)
        for product in range(6)
        if product != customer % 6
    ]
    minority_purchases = [
        (customer, key)
        for customer in range(100, 130)
        for key in range(10, 16)
        if key != 10 + customer % 6
    ]
    sales = [
        make_sale(customer=customer, product=product, on="2023-06-01")
        for customer, product in majority_purchases + minority_purchases
    ]
    folder = tables(sales=sales)
    top_products = {
        customer: rows[0].product_key
        for customer, rows in collect_recommendations(spark, folder, groups=2).items()
    }
    assert top_products == {
        customer: customer % 6 + (10 if customer >= 100 else 0)
        for customer, _ in majority_purchases + minority_purchases
    }


def test_recommendation_hits_are_comparable_to_popularity_baseline(
    spark, sample_tables
):
    history = get_purchases(sample_tables, "year(order_date) < 2024")
    holdout = get_purchases(sample_tables, "year(order_date) = 2024")
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    candidates = {
        customer: [key for key in popular if key not in purchased]
        for customer, purchased in history.items()
    }
    baseline = {
        customer: set(products[:5]) for customer, products in candidates.items()
    }
    predictions = collect_recommendations(spark, sample_tables)
    recommended = {
        customer: {row.product_key for row in rows}
        for customer, rows in predictions.items()
    }

    def count_hits(recommendations):
        return sum(
            len(products & holdout[customer])
            for customer, products in recommendations.items()
        )

    assert any(
        products != baseline[customer] for customer, products in recommended.items()
    )
    assert count_hits(recommended) >= 0.8 * count_hits(baseline)
