"""Tests for generic operators against brute-force results, with low thresholds to exercise the hot-key paths."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from tallygrid import Shop
from tallygrid.audits.ingestions import explain_ingestions
from tallygrid.definitions import load_sql_definition
from tallygrid.history.versions import build_version_history
from tallygrid.operators.graph import connected_components, page_rank
from tallygrid.operators.itemsets import frequent_pairs, frequent_sets
from tallygrid.operators.running import (
    with_preceding_aggregates,
    exact_percentiles,
    with_range_slices,
)
from tallygrid.operators.skew import join_lookup, split_hot_keys
from tallygrid.period import JANUARY_2025
from tests.compare import assert_matches_sql, assert_same_rows
from tests.plans import physical_plan
from tests.rows import make_df, collect_tuples

MEMBERS_SCHEMA = "basket STRING, item BIGINT"


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, [(None,), (0,)], "key INT")
    lookup_df = make_df(spark, [(None, "x")], "key INT, value STRING")
    assert collect_tuples(join_lookup(df, lookup_df, ["key"])) == [
        (None, None),
        (0, None),
    ]
    assert collect_tuples(join_lookup(df, lookup_df, ["key"], nulls_match=True)) == [
        (None, "x"),
        (0, None),
    ]


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", least("id", lit(1000))
    )
    min_ids_df = skewed_df.groupBy("key").agg(F.min("id").alias("first"))
    id_ranges_df = (
        join_lookup(skewed_df, min_ids_df, ["key"])
        .groupBy("key")
        .agg(F.max(col("id") - col("first")))
    )
    assert max(id_ranges_df.collect()) == (1000, 58_999)
    assert "skew=true" in physical_plan(id_ranges_df)


def test_split_hot_keys_isolates_all_rows_of_hot_key(spark):
    df = make_df(spark, [(None,)] * 4 + [(1,)] * 3, "key INT")
    regular_df, hot_df = split_hot_keys(df, ["key"], max_rows=3)
    assert (collect_tuples(regular_df), collect_tuples(hot_df)) == (
        [(1,)] * 3,
        [(None,)] * 4,
    )
    assert split_hot_keys(df, ["key"], max_rows=4)[1] is None


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_sliced_running_aggregates_match_window_functions(spark, many_partitions, keys):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 1, 1, 1, 2]), position, rng.choice([None, -2, 5, position]))
        for position in range(300)
    ]
    df = make_df(spark, rows, "key INT, place INT, value BIGINT")
    sliced_df = with_range_slices(df, [*keys, "place"])
    assert len(set(collect_tuples(sliced_df.select("range_slice")))) == 5

    value = col("value")
    preceding_window = (
        Window.partitionBy(keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = with_preceding_aggregates(
        sliced_df,
        keys,
        ["place"],
        col("range_slice"),
        sum=(F.sum, value),
        max=(F.max, value),
    )
    expected_df = df.withColumns(
        {
            "sum": F.sum(value).over(preceding_window),
            "max": F.max(value).over(preceding_window),
        }
    )
    assert_same_rows(actual_df.drop("range_slice"), expected_df)


def test_exact_percentiles_use_nearest_rank(spark):
    histogram_df = make_df(
        spark,
        [(1, -9000, 10), (1, 5, 9), (1, 10**9, 1), (None, 7, 1)],
        "key INT, lag BIGINT, n BIGINT",
    )
    percentiles = {f"p{percent}": percent for percent in (50, 51, 95, 96)}
    assert collect_tuples(
        exact_percentiles(histogram_df, ["key"], "lag", "n", percentiles)
    ) == [
        (None, 7, 7, 7, 7),
        (1, -9000, 5, 5, 10**9),
    ]


def test_hot_key_paths_match_sql_definitions(spark, awkward_shop, many_partitions):
    shop = Shop(spark, awkward_shop)
    history_df = build_version_history(shop.ingestions, hot_key_rows=3)
    assert_matches_sql(
        history_df, load_sql_definition("history/sale_version_history"), awkward_shop
    )
    dispositions_df = explain_ingestions(
        shop.products, shop.ingestions, JANUARY_2025, hot_key_rows=3
    )
    assert_matches_sql(
        dispositions_df,
        load_sql_definition("audits/ingestion_disposition"),
        awkward_shop,
    )


@pytest.mark.parametrize(("min_baskets", "block_size"), [(1, 4), (3, 4), (3, 100)])
def test_frequent_itemsets_match_brute_force(spark, min_baskets, block_size):
    rng = random.Random(min_baskets)
    baskets = [
        sorted(rng.sample(range(-2, 12), rng.choice([1, 2, 3, 4, 4, 6, 9])))
        for _ in range(24)
    ]
    basket_items_df = make_df(
        spark,
        [(f"b{i}", item) for i, items in enumerate(baskets) for item in items],
        MEMBERS_SCHEMA,
    )
    max_size = min_baskets + 1
    for size, itemsets_df in enumerate(
        frequent_sets(basket_items_df, min_baskets, max_size, block_size), start=2
    ):
        counts = Counter(
            itemset for items in baskets for itemset in combinations(items, size)
        )
        expected = sorted(
            (*itemset, count)
            for itemset, count in counts.items()
            if count >= min_baskets
        )
        assert expected and collect_tuples(itemsets_df) == expected


def test_frequent_pairs_counts_large_basket_without_self_join(spark):
    large_basket_df = spark.range(200_000).select(
        lit("giant").alias("basket"), col("id").alias("item")
    )
    small_baskets_df = make_df(
        spark,
        [("a", 5), ("a", 199_999), ("a", -1), ("b", 5), ("b", 199_999), ("b", 6)],
        MEMBERS_SCHEMA,
    )
    assert collect_tuples(
        frequent_pairs(large_basket_df.union(small_baskets_df), 2)
    ) == [(5, 6, 2), (5, 199_999, 3), (6, 199_999, 2)]


def test_connected_components_handles_long_chains(spark):
    expected_components = [
        list(range(150)),
        [-(2**63), 2**63 - 1],
        list(range(1000, 1040)),
    ]
    edges = [
        *pairwise(expected_components[0]),
        *pairwise(expected_components[1]),
        *((1039, leaf) for leaf in expected_components[2][:-1]),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_tuples(
        connected_components(make_df(spark, edges, "source BIGINT, target BIGINT"))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(expected_components)


def test_page_rank_with_sharded_hub_matches_power_iteration(spark):
    edges = [*((0, leaf, leaf) for leaf in range(1, 12)), (1, 2, 5), (20, 21, 1)]
    directed_edges = edges + [
        (target, source, weight) for source, target, weight in edges
    ]
    weighted_degree, degree = Counter(), Counter()
    for source, _, weight in directed_edges:
        weighted_degree[source] += weight
        degree[source] += 1
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(7):
        contributions = Counter()
        for source, target, weight in directed_edges:
            contributions[target] += scores[source] * weight / weighted_degree[source]
        scores = {
            node: 0.2 / len(scores) + 0.8 * contributions[node] for node in scores
        }

    edges_df = make_df(spark, edges, "source BIGINT, target BIGINT, weight BIGINT")
    assert collect_tuples(
        page_rank(edges_df, iterations=7, damping=0.8, links_per_shard=3)
    ) == [(node, degree[node], pytest.approx(scores[node])) for node in sorted(scores)]
