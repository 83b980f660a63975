"""Tests that models outperform simple baselines on holdout data, without data leakage."""

import math
import random
from datetime import date
from statistics import fmean

import pytest

from tallygrid import Shop
from tallygrid.models.corrections import (
    DEFAULT_SCORING_PERIOD,
    correction_risk_model,
    score_correction_risk,
)
from tallygrid.models.forecast import (
    DEFAULT_HISTORY_PERIOD,
    demand_forecast,
    forecast_week,
)
from tallygrid.models.prices import estimate_prices, missing_price_estimate
from tallygrid.models.recommendations import (
    recommend_related,
    related_product_recommendations,
)
from tallygrid.models.weekdays import (
    DEFAULT_PROFILE_PERIOD,
    cluster_by_weekday,
    weekday_demand_clusters,
)
from tallygrid.schemas import PRODUCTS_SCHEMA
from tests import scores
from tests.compare import assert_same_rows
from tests.rows import (
    utc_timestamp,
    make_df,
    with_ingest_seq,
    ingestions,
    jan,
    products,
    collect_tuples,
)
from tests.scores import evaluate

MODELS = {
    demand_forecast: scores.FORECAST_ERROR_SQL,
    weekday_demand_clusters: scores.CLUSTER_SPREAD_SQL,
    related_product_recommendations: scores.RECOMMENDATION_HITS_SQL,
    correction_risk_model: scores.RISK_QUALITY_SQL,
    missing_price_estimate: scores.PRICE_ERROR_SQL,
}


def score(model, spark, data_dir: str) -> list[float]:
    mismatch_count, *metrics = evaluate(MODELS[model], model(spark, data_dir), data_dir)
    assert mismatch_count == 0
    return metrics


@pytest.mark.parametrize("model", MODELS)
def test_models_return_expected_rows_for_edge_case_and_empty_input(
    spark, awkward_shop, empty_shop, model
):
    score(model, spark, awkward_shop)
    assert collect_tuples(model(spark, empty_shop)) == []


def test_forecast_beats_seasonal_naive_and_zero_baselines(spark, medium_shop):
    error_vs_naive, error_vs_zero = score(demand_forecast, spark, medium_shop)
    assert error_vs_naive <= 0.9 and error_vs_zero < 1


def test_future_sales_do_not_leak_into_forecast(spark, small_shop):
    shop = Shop(spark, small_shop)
    history_only_forecast_df = forecast_week(
        shop.products,
        shop.ingestions.where(DEFAULT_HISTORY_PERIOD.contains("orderdate_utc")),
        DEFAULT_HISTORY_PERIOD,
    )
    assert_same_rows(
        history_only_forecast_df.drop("actual_units"),
        demand_forecast(spark, small_shop).drop("actual_units"),
    )


def test_forecast_is_robust_to_single_outlier(spark):
    rows = [
        (1, "a", 3_000_000_000 if day == jan(27) else 20, day, None)
        for day in DEFAULT_HISTORY_PERIOD.dates()
    ]
    forecast_df = forecast_week(
        products(spark, [(1, 1.0)]), ingestions(spark, rows), DEFAULT_HISTORY_PERIOD
    )
    assert [15 < units < 30 for *_, units in collect_tuples(forecast_df)] == [True] * 7


def test_clustering_reduces_dispersion(spark, medium_shop):
    assert score(weekday_demand_clusters, spark, medium_shop)[0] <= 0.6


def test_identical_profiles_share_cluster_on_small_input(spark):
    sales_df = ingestions(
        spark,
        [
            (1, "a", 20, jan(6), None),
            (2, "a", 70, jan(13), None),
            (3, "a", 25, jan(7), None),
        ],
    )
    first, second, third = collect_tuples(
        cluster_by_weekday(sales_df, DEFAULT_PROFILE_PERIOD)
    )
    assert first[2] == second[2] != third[2] and first[3] == second[3] == third[3] == 0


def test_recommendations_beat_best_seller_baseline(spark, medium_shop):
    assert score(related_product_recommendations, spark, medium_shop)[0] >= 1.5


def test_recommendations_rank_co_purchases_before_best_seller_fallback(spark):
    baskets = {"a": [1, 2], "b": [1, 2], "c": [3], "d": [3], "e": [3]}
    sales_df = ingestions(
        spark,
        [
            (sku, order_id, 1, jan(1), None)
            for order_id, skus in baskets.items()
            for sku in skus
        ],
    )
    recommendations = [row[:3] for row in collect_tuples(recommend_related(sales_df))]
    assert recommendations == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 1),
        (3, 2, 2),
    ]


def test_recommendations_downweight_large_baskets(spark):
    baskets = {"a": [1, 2], "b": [1, 2]} | {
        f"c{n}": [1, 3, *range(1000 * n, 1000 * n + 200)] for n in (1, 2, 3)
    }
    sales_df = ingestions(
        spark,
        [
            (sku, order_id, 1, jan(1), None)
            for order_id, skus in baskets.items()
            for sku in skus
        ],
    )
    assert [
        row[:3]
        for row in collect_tuples(recommend_related(sales_df, 2).where("sku_id = 1"))
    ] == [(1, 1, 2), (1, 2, 3)]


def test_risk_model_meets_auc_and_calibration_thresholds(spark, medium_shop):
    auc, bias = score(correction_risk_model, spark, medium_shop)
    assert auc >= 0.72 and abs(bias) <= 0.03


def test_correction_does_not_leak_into_its_own_risk_score(spark):
    original_rows = [
        (sku, "B-1", 1, day, None)
        for sku in (1, 2)
        for day in (date(2024, 1, 1), jan(25))
    ]
    corrections = [
        (1, "B-1", 50, day, utc_timestamp("2025-02-20"))
        for day in (date(2024, 1, 1), jan(25))
    ]
    corrected, uncorrected = collect_tuples(
        score_correction_risk(
            ingestions(spark, original_rows + corrections), DEFAULT_SCORING_PERIOD
        )
    )
    assert (corrected[3], uncorrected[3]) == (True, False) and corrected[
        4
    ] == uncorrected[4]


def test_risk_is_zero_without_corrections(spark):
    sales_df = ingestions(
        spark, [(1, "W-1", 1, day, None) for day in (jan(2), jan(25))]
    )
    assert collect_tuples(score_correction_risk(sales_df, DEFAULT_SCORING_PERIOD)) == [
        (1, "W-1", jan(25), False, 0.0)
    ]


def test_price_estimates_halve_mean_baseline_error(spark, medium_shop):
    assert score(missing_price_estimate, spark, medium_shop)[0] <= 0.5


def test_price_estimates_ignore_holdout_prices_and_letter_case(spark):
    holdout_rows = [(5, "OAK Shelf", 1e9), (10, "oak shelf", 0.01)]
    product_rows = [
        (1, "oak shelf", 200.0),
        (2, "felt hanger", 2.0),
        (3, None, None),
        *holdout_rows,
    ]
    products_df = make_df(
        spark, with_ingest_seq((*row, None) for row in product_rows), PRODUCTS_SCHEMA
    )
    no_description_estimate, high_price_estimate, low_price_estimate = (
        estimate for *_, estimate in collect_tuples(estimate_prices(products_df))
    )
    assert (
        2 < no_description_estimate < high_price_estimate == low_price_estimate <= 200
    )
    assert (
        collect_tuples(
            estimate_prices(products_df.where("sku_id > 2")).select("est_price")
        )
        == [(None,)] * 3
    )


def test_price_model_learns_high_cardinality_brands(spark):
    # Synthetic catalog in which price depends only on brand.
    rng = random.Random(1)
    brands = [(f"brand{i}", rng.lognormvariate(3, 1)) for i in range(4000)]
    sku_brands = enumerate(rng.choices(brands, k=40_000))
    product_rows = [
        (sku, f"{brand} rake {sku % 7}", price, None)
        for sku, (brand, price) in sku_brands
    ]
    estimates = collect_tuples(
        estimate_prices(make_df(spark, with_ingest_seq(product_rows), PRODUCTS_SCHEMA))
    )
    mean_log_price = fmean(
        math.log(price) for sku, _, price, _ in product_rows if sku % 5
    )
    log_mae = fmean(abs(math.log(price / estimate)) for _, price, estimate in estimates)
    assert len(estimates) == 8000 and log_mae <= 0.25 * fmean(
        abs(math.log(price) - mean_log_price) for _, price, _ in estimates
    )
