"""Approximate nearest neighbour search by inner product, using an IVF index with adaptive dimension pruning.

Each vector is assigned to the inverted list of its nearest centroid. Lists are stored in shards of
bounded size, and a large list is split across several. Queries are routed in batches to the shards
of the lists they probe. A first pass over the nearest lists sets a score threshold per query, so the
scan of the remaining lists prunes most candidates after a few blocks of dimensions.

The number of lists to probe is calibrated against brute-force search on a sample of the queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    forall,
    get,
    lit,
    pmod,
    row_number,
    size,
)

from tallygrid.llm.corpus import (
    Columns,
    bounded_sample,
    iter_rows,
    map_groups,
    map_partitions,
    read_corpus_table,
    stage,
)
from tallygrid.llm.dimension_scan import (
    TopKAccumulator,
    DimensionScan,
    inner_products,
    l2_norms,
)
from tallygrid.llm.words import Ragged

_HIT_SCHEMA = "query_id long, vec_id long, score double"
_SHARD_SCHEMA = "bundle int, part int, ids array<long>, lists array<int>, copy_nos array<int>, vectors binary, blocks binary"
_REQUEST_SCHEMA = "bundle int, part int, query_ids array<long>, to_beat array<double>, queries binary, probed binary"
_QUERIES_PER_BATCH = 512
_CANDIDATES_PER_STEP = 128
_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class _IndexLayout:
    """Shard layout: list ``i`` belongs to bundle ``i % len(n_parts)``, and each part of a bundle is one shard."""

    scan: DimensionScan
    centroids: np.ndarray
    n_parts: list[int]

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        return _to_matrix(vectors, self.centroids.shape[1])

    def probe_ranks(self, queries: np.ndarray) -> np.ndarray:
        """Return the zero-based rank of every list for each query, nearest centroid first."""
        return np.argsort(
            np.argsort(-queries @ self.centroids.T, axis=1, kind="stable"), axis=1
        )


@dataclass(frozen=True)
class VectorIndex:
    """IVF index over the valid rows of a ``vec_id``, ``embedding`` table; see :func:`filter_valid_vectors`."""

    vectors: DataFrame
    shards: DataFrame
    layout: _IndexLayout

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        max_training_vectors: int = 32_768,
        shard_vectors: int = 4096,
        risk: float = 0.002,
    ) -> "VectorIndex":
        """Fit centroids on a sample of at most ``max_training_vectors``, then index every valid vector."""
        vectors = stage(filter_valid_vectors(embeddings), "vectors")
        n_vectors, n_dimensions = vectors.agg(
            count("*"), coalesce(F.max(size("embedding")), lit(1))
        ).first()
        sample = _to_matrix(
            bounded_sample(vectors, max_training_vectors, "vec_id").toArrow()[
                "embedding"
            ],
            n_dimensions,
        )
        rng = np.random.default_rng(0)
        centroids = _spherical_kmeans(
            sample, max(1, min(math.isqrt(n_vectors), len(sample) // 16)), rng
        )
        n_bundles = max(
            1, min(len(centroids), math.ceil(2 * n_vectors / shard_vectors))
        )

        assign = partial(_assign_lists, centroids)
        assigned = map_partitions(
            vectors, assign, "vec_id long, embedding array<double>, list int"
        )
        assigned = stage(
            assigned.withColumn("bundle", col("list") % n_bundles), "listed-vectors"
        )
        bundle_sizes = dict(assigned.groupBy("bundle").count().collect())
        n_parts = [
            math.ceil(bundle_sizes.get(bundle, 0) / shard_vectors)
            for bundle in range(n_bundles)
        ]
        layout = _IndexLayout(
            DimensionScan.draw(n_dimensions, risk, rng), centroids, n_parts
        )

        partitioned = assigned.withColumn(
            "part", pmod(F.hash("vec_id"), get(lit(n_parts), "bundle"))
        )
        shards = map_groups(
            partitioned,
            ["bundle", "part"],
            partial(_build_shard, layout),
            _SHARD_SCHEMA,
        )
        return cls(assigned, stage(shards, "vector-shards"), layout)

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.98,
        max_calibration_queries: int = 200,
    ) -> DataFrame:
        """Return the approximate top ``k`` per valid query: ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

        Ties are broken by the smaller id, and a vector with the same id as the query is excluded. A query
        with fewer than ``k`` hits after the first pass probes every list.
        """
        queries = stage(filter_valid_vectors(queries), "queries")
        n_probes = self._probes_needed(
            bounded_sample(queries, max_calibration_queries, "vec_id"), k, target_recall
        )
        n_initial_probes = math.ceil(n_probes / 16)
        initial_hits = self._probe(
            queries.withColumn("to_beat", lit(-math.inf)), k, 0, n_initial_probes
        )
        initial_hits = stage(_rank_top_k(initial_hits, k), "first-neighbours")
        thresholds = (
            initial_hits.where(col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "to_beat")
        )
        remaining_hits = self._probe(
            queries.join(thresholds, "vec_id", "left"), k, n_initial_probes, n_probes
        )
        return _rank_top_k(initial_hits.drop("rank").unionByName(remaining_hits), k)

    def brute_force(self, query_sample: DataFrame, k: int) -> DataFrame:
        """Return the exact top ``k`` as ground truth for recall. The caller must limit the number of queries."""
        queries = filter_valid_vectors(query_sample).toArrow()
        search_partition = partial(
            _brute_force_search,
            self.layout,
            queries["vec_id"].to_numpy(),
            queries["embedding"],
            k,
        )
        return _rank_top_k(
            map_partitions(self.vectors, search_partition, _HIT_SCHEMA), k
        )

    def recall(
        self, results: DataFrame, queries: DataFrame, k: int, max_queries: int = 200
    ) -> float:
        """Estimate recall@k of ``results`` on a sample of the queries."""
        ground_truth = self.brute_force(
            bounded_sample(queries, max_queries, "vec_id"), k
        ).select("query_id", "vec_id")
        n_true, n_found = (
            ground_truth.join(results, ground_truth.columns, "left")
            .agg(count("*"), count("rank"))
            .first()
        )
        return n_found / n_true if n_true else 1.0

    def _probes_needed(
        self, query_sample: DataFrame, k: int, target_recall: float
    ) -> int:
        ground_truth = (
            broadcast(self.brute_force(query_sample, k))
            .join(self.vectors, "vec_id")
            .select("query_id", "list")
        )
        ground_truth = ground_truth.toArrow()
        queries = query_sample.toArrow().sort_by("vec_id")
        ranks = self.layout.probe_ranks(self.layout.matrix(queries["embedding"]))
        required_probes = (
            ranks[
                np.searchsorted(queries["vec_id"], ground_truth["query_id"]),
                ground_truth["list"].to_numpy(),
            ]
            + 1
        )
        return int(
            np.quantile(np.append(required_probes, 1), target_recall, method="higher")
        )

    def _probe(
        self, queries: DataFrame, k: int, first_rank: int, end_rank: int
    ) -> DataFrame:
        requests = map_partitions(
            queries,
            partial(_route_queries, self.layout, first_rank, end_rank),
            _REQUEST_SCHEMA,
        )
        return map_partitions(
            requests.join(self.shards, ["bundle", "part"]),
            partial(_scan_shards, self.layout, k),
            _HIT_SCHEMA,
        )


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for the rows that can be indexed or queried.

    Drops null ids and vectors that are null, all zero, or contain a null or non-finite component.
    Deduplicates by id, keeping the lexicographically largest vector. Short vectors are treated as zero-padded.
    """
    typed = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    ).dropna()
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    valid = typed.where(
        is_finite & exists("embedding", lambda component: component != 0)
    )
    return valid.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dimensions: int) -> np.ndarray:
    components = Ragged.from_arrow(pa.chunked_array(vectors).combine_chunks())
    if components.sizes.max(initial=0) > n_dimensions:
        raise ValueError(
            f"The index holds vectors of at most {n_dimensions} components"
        )
    matrix = np.zeros((len(vectors), n_dimensions))
    matrix[np.arange(n_dimensions) < components.sizes[:, None]] = components.values
    return matrix


def _slice_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, n_rows)
        for batch in batches
        for start in range(0, len(batch), n_rows)
    )


def _spherical_kmeans(
    sample: np.ndarray, n_lists: int, rng: np.random.Generator
) -> np.ndarray:
    if not len(sample):
        return np.ones((1, sample.shape[1]))
    unit_vectors = np.unique(sample / l2_norms(sample)[:, None], axis=0)
    centroids = rng.permutation(unit_vectors)[:n_lists]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                (chunk @ centroids.T).argmax(axis=1)
                for chunk in np.array_split(unit_vectors, 16)
            ]
        )
        sums = np.column_stack(
            [
                np.bincount(assignments, column, len(centroids))
                for column in unit_vectors.T
            ]
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids.copy()


def _assign_lists(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in _slice_batches(batches, 2048):
        list_ids = (
            _to_matrix(batch["embedding"], centroids.shape[1]) @ centroids.T
        ).argmax(axis=1)
        yield {
            "vec_id": batch["vec_id"],
            "embedding": batch["embedding"],
            "list": list_ids,
        }


def _build_shard(layout: _IndexLayout, members: pa.Table) -> Columns:
    members = members.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    vectors = layout.scan.rotate(layout.matrix(members["embedding"]))
    duplicates = Ragged.grouping(
        np.unique(vectors.originals, axis=0, return_inverse=True)[1].ravel()
    )
    duplicate_ranks = (np.arange(len(members)) - duplicates.bounds[duplicates.rows])[
        np.argsort(duplicates.values)
    ]
    return {
        "bundle": members["bundle"][:1],
        "part": members["part"][:1],
        "ids": [members["vec_id"].to_numpy()],
        "lists": [members["list"].to_numpy()],
        "copy_nos": [duplicate_ranks.astype(np.int32)],
        "vectors": [vectors.originals.tobytes()],
        "blocks": [vectors.blocks.tobytes()],
    }


def _route_queries(
    layout: _IndexLayout,
    first_rank: int,
    end_rank: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield one request per query batch and probed shard, with a mask of the lists each query probes there."""
    for batch in _slice_batches(batches, _QUERIES_PER_BATCH):
        queries = layout.matrix(batch["embedding"])
        ranks = layout.probe_ranks(queries)
        needs_full_scan = batch["to_beat"].is_null().to_numpy(zero_copy_only=False)
        is_probed = (ranks >= first_rank) & (
            (ranks < end_rank) | needs_full_scan[:, None]
        )
        for bundle, n_parts in enumerate(layout.n_parts):
            probe_mask = is_probed[:, bundle :: len(layout.n_parts)]
            query_mask = probe_mask.any(axis=1)
            request = {
                "bundle": [bundle],
                "query_ids": [batch["vec_id"].to_numpy()[query_mask]],
                "to_beat": [
                    batch["to_beat"].fill_null(-math.inf).to_numpy()[query_mask]
                ],
                "queries": [queries[query_mask].tobytes()],
                "probed": [probe_mask[query_mask].tobytes()],
            }
            yield from (
                {**request, "part": [part]}
                for part in range(n_parts)
                if query_mask.any()
            )


def _scan_shards(
    layout: _IndexLayout, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    return (_scan_shard(layout, k, request) for request in iter_rows(batches))


def _scan_shard(layout: _IndexLayout, k: int, row: dict[str, pa.Scalar]) -> Columns:
    """Scan each list in a shard for the queries that probe it, raising the pruning thresholds as hits accumulate."""
    ids, list_ids, query_ids, thresholds = (
        row[name].values.to_numpy() for name in ("ids", "lists", "query_ids", "to_beat")
    )
    queries = layout.scan.rotate(
        np.frombuffer(row["queries"].as_py()).reshape(len(query_ids), -1)
    )
    shard = layout.scan.restore(
        np.frombuffer(row["vectors"].as_py()).reshape(len(ids), -1),
        row["blocks"].as_py(),
    )
    is_probed = np.frombuffer(row["probed"].as_py(), bool).reshape(len(query_ids), -1)
    top_k = TopKAccumulator(len(query_ids), k)
    # Among duplicate vectors, only the k + 1 smallest ids can reach the top k (one may be the query itself).
    by_list = Ragged.grouping(list_ids // len(layout.n_parts))
    by_list = by_list.where(row["copy_nos"].values.to_numpy()[by_list.values] <= k)
    for members, query_rows in zip(by_list, map(np.flatnonzero, is_probed.T)):
        list_queries = queries[query_rows]
        for start in range(
            0, len(members) if len(query_rows) else 0, _CANDIDATES_PER_STEP
        ):
            chunk = members[start : start + _CANDIDATES_PER_STEP]
            rows, columns = layout.scan.survivors(
                list_queries,
                shard[chunk],
                np.maximum(thresholds, top_k.scores[:, -1])[query_rows],
            )
            is_not_self = query_ids[query_rows[rows]] != ids[chunk[columns]]
            rows = query_rows[rows[is_not_self]]
            columns = chunk[columns[is_not_self]]
            top_k.offer(
                rows,
                ids[columns],
                inner_products(queries.originals[rows], shard.originals[columns]),
            )
    return top_k.to_columns(query_ids)


def _brute_force_search(
    layout: _IndexLayout,
    query_ids: np.ndarray,
    embeddings: pa.Array,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    queries = layout.matrix(embeddings)
    top_k = TopKAccumulator(len(query_ids), k)
    for batch in _slice_batches(batches, _CANDIDATES_PER_STEP):
        ids = batch["vec_id"].to_numpy()
        vectors = layout.matrix(batch["embedding"])
        tolerance = 1e-12 * np.abs(queries) @ np.abs(vectors).T
        is_candidate = queries @ vectors.T + tolerance >= top_k.scores[:, -1:]
        rows, columns = np.nonzero(is_candidate & (query_ids[:, None] != ids))
        top_k.offer(rows, ids[columns], inner_products(queries[rows], vectors[columns]))
    yield top_k.to_columns(query_ids)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.where(col("vec_id") % 20 == 0), k=20
    )
