"""Tests that the adaptive nearest-neighbour scan achieves high recall and returns exact scores."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallygrid.llm.dimension_scan import DimensionScan
from tallygrid.llm.neighbours import VectorIndex, nearest_embeddings
from tests.llm.texts import sorted_tuples


def embeddings(spark, rows: list[tuple]):
    schema = "vec_id long, embedding array<float>, score string, list string"
    return spark.createDataFrame([(*row, "clash", None) for row in rows], schema)


def exact_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    scores = np.cumsum(np.array(list(vectors.values())) * vectors[query_id], axis=1)[
        :, -1
    ]
    candidates = [pair for pair in zip(vectors, scores.tolist()) if pair[0] != query_id]
    return sorted(candidates, key=lambda pair: (-pair[1], pair[0]))[:k]


def recall_at_k(results: list, vectors: dict[int, list[float]], k: int) -> float:
    true_positives = 0
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    for query_id in query_ids:
        ranked = sorted(row[1:] for row in results if row.query_id == query_id)
        assert [rank for rank, *_ in ranked] == list(range(1, k + 1))
        exact_ranking, hits = exact_neighbours(vectors, query_id, len(vectors)), [
            row[1:] for row in ranked
        ]
        assert hits == [pair for pair in exact_ranking if pair in hits]
        true_positives += len(set(hits) & set(exact_ranking[:k]))
    return true_positives / (k * len(query_ids))


def test_scan_prunes_most_candidates_early_with_high_recall():
    rng = np.random.default_rng(1)
    scan = DimensionScan.draw(60, 0.002, rng)
    vectors = rng.normal(size=(2050, 60))
    scores = vectors[:50] @ vectors[50:].T
    thresholds = np.sort(scores, axis=1)[:, -10]
    queries = scan.rotate(vectors[:50])
    candidates = scan.rotate(vectors[50:])
    rows, columns = scan.survivors(queries, candidates, thresholds)
    assert 495 <= np.sum(scores[rows, columns] >= thresholds[rows]) <= len(rows) <= 505
    partial_scans = (
        DimensionScan(scan.rotation, scan.plausible_shares[:n_blocks])
        for n_blocks in (1, 2, 3)
    )
    n_remaining = [
        len(partial.survivors(queries, candidates, thresholds)[0])
        for partial in partial_scans
    ]
    assert (
        scores.size > n_remaining[0] > n_remaining[1] > n_remaining[2]
        and n_remaining[2] < scores.size / 4
    )


def test_recall_with_varying_norms_and_heavily_duplicated_vector(
    spark, many_partitions
):
    rng = np.random.default_rng(2)
    matrix = (rng.normal(size=(1500, 24)) * rng.lognormal(0, 0.5, (1500, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = embeddings(spark, list(vectors.items()))
    queries = df.where("vec_id % 20 = 0")
    index = VectorIndex.build(df, max_training_vectors=600, shard_vectors=200)
    shard_sizes = [len(row.ids) for row in index.shards.select("ids").collect()]
    assert sum(shard_sizes) == 1500 and max(shard_sizes) < 250
    results = index.search(queries, k=10).cache()
    assert index.recall(results, queries, k=10) == pytest.approx(
        recall_at_k(results.collect(), vectors, 10)
    )
    assert recall_at_k(results.collect(), vectors, 10) >= 0.95


def test_recall_on_generated_embeddings(spark, large_corpus):
    table = pq.read_table(f"{large_corpus}/embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    assert (
        recall_at_k(nearest_embeddings(spark, large_corpus).collect(), vectors, 20)
        >= 0.95
    )


def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    duplicate_id_rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [-3.0]), (1, [-4.0])]
    other_rows = [
        (3, [2.0, 0.0]),
        (2, [0.0, 1.0]),
        (-5, [2.0**100, 0.0]),
        (None, [9.0, 9.0]),
    ]
    df = embeddings(
        spark,
        [
            *duplicate_id_rows,
            *other_rows,
            *((20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
        ],
    )
    results = VectorIndex.build(df).search(df.where("vec_id % 20 = 0"), k=20)
    assert results.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted_tuples(results) == [
        (0, 1, -5, 2.0**100),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
        (0, 4, 1, -3.0),
    ]


def test_handles_squared_norm_overflow_and_underflow(spark):
    vectors = {
        0: [1.0, 2.0],
        1: [1e200, 1.0],
        2: [1e-200, 3e-200],
        3: [-1e200, 0.0],
        4: [2.0, 1.0],
        20: [1e-170, 0.0],
    }
    df = spark.createDataFrame(
        list(vectors.items()), "vec_id long, embedding array<double>"
    )
    results = VectorIndex.build(df).search(df.where("vec_id % 20 = 0"), k=5)
    assert recall_at_k(results.collect(), vectors, 5) == 1


def test_empty_table(spark):
    df = embeddings(spark, [])
    assert VectorIndex.build(df).search(df, k=5).collect() == []
