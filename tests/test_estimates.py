"""Test that approximate queries stay within their documented error bounds."""

import pytest

from tallygrid import Shop
from tallygrid.estimates.preview import sample_orders, sampled_revenue_estimate
from tallygrid.estimates.sketches import (
    approx_basket_value_quantiles,
    approx_distinct_orders,
    approx_hot_skus,
)
from tests import scores
from tests.rows import with_ingest_seq, jan, collect_tuples, write_shop
from tests.scores import evaluate


@pytest.fixture(params=["medium_shop", "awkward_shop", "empty_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_orders_within_tolerance(spark, shop):
    n_days, max_error_ratio = evaluate(
        scores.ORDER_COUNT_ERROR_SQL, approx_distinct_orders(spark, shop), shop
    )
    assert n_days == 31 and max_error_ratio <= 1


def test_basket_value_percentiles_within_rank_tolerance(spark, shop):
    assert evaluate(
        scores.PERCENTILE_MISSES_SQL, approx_basket_value_quantiles(spark, shop), shop
    ) == (0,)


def test_hot_skus_match_exact_counts(spark, shop):
    assert evaluate(scores.HOT_SKU_MISSES_SQL, approx_hot_skus(spark, shop), shop) == (
        0,
    )


def test_detects_hot_sku_at_threshold_in_high_cardinality_data(spark, tmp_path):
    skus = [-7] * 10 + [-8] * 9 + list(range(9981))
    data_dir = write_shop(
        tmp_path,
        sales_ingestions=with_ingest_seq((sku, "a", 1, jan(1), None) for sku in skus),
    )
    assert collect_tuples(approx_hot_skus(spark, data_dir)) == [(-7, 10, 10_000)]


def test_sampled_revenue_estimate_within_error_bounds(spark, shop):
    n_days, days_in_bounds = evaluate(
        scores.SAMPLE_DAYS_IN_BOUNDS_SQL, sampled_revenue_estimate(spark, shop), shop
    )
    assert n_days == 31 and days_in_bounds >= 26


def test_sampling_keeps_complete_orders_regardless_of_partitioning(spark, small_shop):
    df = Shop(spark, small_shop).ingestions.select("ingest_seq", "order_id")
    sampled_order_ids = {
        order_id for _, order_id in collect_tuples(sample_orders(df, 0.1))
    }
    assert sampled_order_ids
    assert collect_tuples(sample_orders(df.repartition(7), 0.1)) == [
        row for row in collect_tuples(df) if row[1] in sampled_order_ids
    ]
