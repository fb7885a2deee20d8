"""Tests that the models beat simple baselines on held-out data and have no target leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr

from shopwright.plans.models.cancellations import cancellation_risk
from shopwright.plans.models.demand import (
    forecast_daily_shares,
    day_weights,
    forecast_category_demand,
)
from shopwright.plans.models.ratings import estimate_ratings
from shopwright.plans.models.recommendations import recommend_products
from shopwright.plans.models.segments import customer_segments
from shopwright.shop import ORDER_ITEMS, LISTINGS, ORDERS
from shopwright.sources.tables import read_shop, read_table
from tests import scoring
from tests.building import make_customer, make_order_item, make_order, make_product
from tests.comparing import (
    assert_matches_sql,
    connect_duckdb,
    collect_rows,
    collect_values,
)

MODELS = [
    cancellation_risk,
    estimate_ratings,
    customer_segments,
    recommend_products,
    forecast_category_demand,
]


def source_with_replaced_column(spark, shop_dir, table, column, expression):
    """Return the shop's DataFrames by table name, with one column replaced by a SQL expression."""
    modified_df = read_table(spark, shop_dir, table).withColumn(
        column, expr(expression)
    )
    return {**read_shop(spark, shop_dir), table.name: modified_df}


def test_cancellation_risk_auc_and_calibration_on_held_out_orders(spark, medium_shop):
    risk_df = cancellation_risk(spark, medium_shop)
    auc, error, baseline_error = scoring.cancellation_scores(risk_df, medium_shop)
    assert auc >= 0.65
    assert error < baseline_error


def test_cancellation_risk_ignores_status_of_scored_orders(spark, awkward_shop):
    masked_status = "if(year(order_date) >= 2025, 'Cancelled', status)"
    original_scores, masked_scores = (
        dict(
            collect_rows(
                cancellation_risk(spark, source), "order_id", "cancel_probability"
            )
        )
        for source in (
            awkward_shop,
            source_with_replaced_column(
                spark, awkward_shop, ORDERS, "status", masked_status
            ),
        )
    )
    holdout_df = read_table(spark, awkward_shop, ORDERS).where(
        "year(order_date) >= 2025"
    )
    assert list(original_scores) == collect_values(holdout_df, "order_id")
    assert all(0 <= probability <= 1 for probability in original_scores.values())
    assert masked_scores == pytest.approx(original_scores, abs=1e-9)


def test_rating_estimates_beat_mean_baseline(spark, medium_shop):
    assert scoring.rating_normalized_rmse(estimate_ratings(spark, medium_shop)) <= 0.9


def test_listing_estimate_ignores_its_own_ratings(spark, awkward_shop):
    estimates_df = estimate_ratings(spark, awkward_shop)
    known_ratings_sql = """
        SELECT listing_id, avg(DISTINCT rating) FILTER (abs(rating - 3) <= 2) AS known_rating
        FROM raw_listings WHERE listing_id IS NOT NULL GROUP BY listing_id
    """
    assert_matches_sql(
        estimates_df.drop("estimated_rating"), known_ratings_sql, awkward_shop
    )

    low_rating_source = source_with_replaced_column(
        spark, awkward_shop, LISTINGS, "rating", "if(listing_id = 3, 1.0D, rating)"
    )
    before, after = (
        dict(collect_rows(df, "listing_id", "estimated_rating"))
        for df in (estimates_df, estimate_ratings(spark, low_rating_source))
    )
    assert all(1 <= estimate <= 5 for estimate in before.values())
    assert after[3] == pytest.approx(before[3], abs=1e-9)
    assert after != pytest.approx(before)


def test_segments_are_compact(spark, medium_shop):
    segments_df = customer_segments(spark, medium_shop)
    nearest_centroid_rate, within_variance_ratio = scoring.segment_scores(segments_df)
    assert set(collect_values(segments_df, "segment")) == set(range(5))
    assert nearest_centroid_rate >= 0.95
    assert within_variance_ratio <= 0.35


def test_segments_include_rfm_features_for_every_buyer(spark, awkward_shop):
    rfm_sql = """
        SELECT customer_id,
            ((SELECT max(order_date) FROM shop_orders) - max(order_date))::INT AS recency_days,
            count(*) AS order_count, sum(total_amount)::DOUBLE AS total_spent
        FROM shop_orders SEMI JOIN shop_customers USING (customer_id)
        WHERE status != 'Cancelled' GROUP BY customer_id
    """
    assert_matches_sql(
        customer_segments(spark, awkward_shop).drop("segment"), rfm_sql, awkward_shop
    )


def test_recommendations_beat_best_seller_baseline(spark, medium_shop):
    hit_rate, baseline_hit_rate = scoring.hit_rates(
        recommend_products(spark, medium_shop), medium_shop
    )
    assert hit_rate > baseline_hit_rate


def test_recommends_up_to_ten_unpurchased_products_per_buyer(
    spark, awkward_shop, as_if_large
):
    eligible = connect_duckdb(awkward_shop).sql(
        f"WITH {scoring.PURCHASES_CTE} SELECT customer_id, list(product_id) FROM eligible GROUP BY 1"
    )
    candidates = dict(eligible.fetchall())
    assert min(map(len, candidates.values())) < 10 < max(map(len, candidates.values()))

    actual = collect_rows(recommend_products(spark, awkward_shop))
    expected_ranks = [
        (buyer, n + 1)
        for buyer in sorted(candidates)
        for n in range(min(10, len(candidates[buyer])))
    ]
    assert [row[:2] for row in actual] == expected_ranks
    assert all(item in candidates[buyer] for buyer, _, item in actual)
    assert len({(buyer, item) for buyer, _, item in actual}) == len(actual)


def test_forecast_beats_seasonal_naive_baseline(spark, medium_shop):
    forecast_df = forecast_category_demand(spark, medium_shop)
    error, naive_error = scoring.forecast_errors(forecast_df, medium_shop)
    assert error < naive_error


def test_forecast_ignores_actuals_within_horizon(spark, awkward_shop):
    last_day_orders_df = read_table(spark, awkward_shop, ORDERS).where(
        "order_date = '2025-03-31'"
    )
    inflated_quantity = f"if(order_id IN {tuple(collect_values(last_day_orders_df, 'order_id'))}, 1000, quantity)"
    original_df, inflated_df = (
        forecast_category_demand(spark, source)
        for source in (
            awkward_shop,
            source_with_replaced_column(
                spark, awkward_shop, ORDER_ITEMS, "quantity", inflated_quantity
            ),
        )
    )
    assert collect_rows(original_df) != collect_rows(inflated_df)
    assert collect_rows(original_df.drop("actual_units")) == collect_rows(
        inflated_df.drop("actual_units")
    )
    assert set(collect_values(original_df.groupBy("category").count(), "count")) == {28}


def test_forecast_uses_full_sales_history(spark, shop_with):
    days = [date(2022, 1, 3), date(2024, 9, 2), date(2025, 3, 31)]
    source = shop_with(
        shop_products=[make_product(1)],
        shop_orders=[make_order(n, order_date=day) for n, day in enumerate(days)],
        shop_order_items=[make_order_item(0, 0, 1), make_order_item(1, 1, 1)],
    )
    inflated_source = source_with_replaced_column(
        spark, source, ORDER_ITEMS, "quantity", "if(order_id = 0, 1000, quantity)"
    )
    original_min, inflated_min = (
        min(collect_values(forecast_category_demand(spark, tables), "forecast_units"))
        for tables in (source, inflated_source)
    )
    assert 0 < original_min < inflated_min


def test_listing_estimate_uses_all_of_its_reviews(spark, shop_with):
    reviews = [(n, *[(1.0, "awful"), (5.0, "lovely")][n % 2]) for n in range(60)]
    reviews += [(-1, None, "awful"), (-1, None, "lovely")]
    columns = ("listing_id", "rating", "what_customers_said")
    source = shop_with(raw_listings=[dict(zip(columns, row)) for row in reviews])
    estimates = dict(
        collect_rows(estimate_ratings(spark, source), "listing_id", "estimated_rating")
    )
    assert estimates[0] + 1 < estimates[-1] < estimates[1] - 1


def test_daily_shares_follow_trend_and_seasonality_but_ignore_spikes():
    days = np.arange(528)
    demand = (500 + days) * np.array([1, 1, 1, 1, 1, 2, 2])[days % 7]
    history = demand[:500] * np.where((days[:500] > 300) & (days[:500] < 320), 3, 1)
    forecast = np.array(forecast_daily_shares(history, 28)) * (
        day_weights(500) @ history
    )
    assert forecast == pytest.approx(demand[500:], rel=0.01)


@pytest.mark.parametrize("model", MODELS)
def test_model_returns_no_rows_for_empty_input(spark, empty_shop, model):
    assert model(spark, empty_shop).isEmpty()


@pytest.mark.parametrize(("model", "rows"), list(zip(MODELS, [1, 4, 1, 0, 28])))
def test_model_handles_minimal_input(spark, shop_with, model, rows):
    source = shop_with(
        shop_customers=[make_customer(1)],
        shop_products=[make_product(1)],
        shop_orders=[make_order(1), make_order(2, order_date=date(2025, 2, 1))],
        shop_order_items=[make_order_item(1, 1, 1)],
        raw_listings=[
            {"listing_id": n, "rating": r} for n, r in enumerate([4, 2, 2, None])
        ],
    )
    last_column = [row[-1] for row in collect_rows(model(spark, source))]
    assert len(last_column) == rows
    assert np.isfinite(last_column).all()
