"""Scan candidates one block of dimensions at a time, pruning those unlikely to reach the top k.

After a random rotation, the first ``d`` of ``D`` coordinates account for a Beta(d/2, (D-d)/2) fraction
of any squared distance. A hypothesis test on the partial distance can therefore prune a candidate with
a known error rate (Gao and Long, "High-dimensional approximate nearest neighbor search with reliable
and efficient distance comparison operations", 2023). Directions and norms are stored separately, which
turns the inner product threshold into a distance threshold between unit vectors.
"""

from dataclasses import dataclass

import numpy as np

_BLOCK_DIMENSIONS = 16
# Allow for float32 rounding error in distances, so that it never causes an exact tie to be pruned.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class RotatedVectors:
    """Vectors, their L2 norms, and their rotated unit vectors as one contiguous array per block of dimensions."""

    originals: np.ndarray
    lengths: np.ndarray
    blocks: np.ndarray

    def __getitem__(self, rows: np.ndarray | slice) -> "RotatedVectors":
        return RotatedVectors(
            self.originals[rows], self.lengths[rows], self.blocks[:, rows]
        )


@dataclass(frozen=True)
class DimensionScan:
    """A random rotation and, per block, a probabilistic upper bound on the cumulative fraction of squared distance."""

    rotation: np.ndarray
    plausible_shares: np.ndarray

    @classmethod
    def draw(
        cls, n_dimensions: int, error_rate: float, rng: np.random.Generator
    ) -> "DimensionScan":
        """Create a randomly rotated scan. Each test prunes a borderline match with probability ``error_rate``."""
        padded_dims = -(-n_dimensions // _BLOCK_DIMENSIONS) * _BLOCK_DIMENSIONS
        rotation = np.linalg.qr(rng.standard_normal((padded_dims, padded_dims)))[0][
            :n_dimensions
        ]
        block_ends = range(_BLOCK_DIMENSIONS, padded_dims, _BLOCK_DIMENSIONS)
        max_fractions = [
            _beta_quantile(n_scanned / 2, (padded_dims - n_scanned) / 2, 1 - error_rate)
            for n_scanned in block_ends
        ]
        return cls(rotation, np.array([*max_fractions, 1], np.float32))

    def rotate(self, vectors: np.ndarray) -> RotatedVectors:
        unit_vectors = vectors / l2_norms(vectors)[:, None]
        blocks_by_vector = (unit_vectors @ self.rotation).reshape(
            len(vectors), -1, _BLOCK_DIMENSIONS
        )
        return self.restore(
            vectors, blocks_by_vector.swapaxes(0, 1).astype(np.float32).tobytes()
        )

    def restore(self, vectors: np.ndarray, block_bytes: bytes) -> RotatedVectors:
        blocks = np.frombuffer(block_bytes, np.float32).reshape(
            -1, len(vectors), _BLOCK_DIMENSIONS
        )
        return RotatedVectors(vectors, l2_norms(vectors), blocks)

    def survivors(
        self,
        queries: RotatedVectors,
        candidates: RotatedVectors,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of pairs whose inner product may reach the query's threshold."""
        with np.errstate(over="ignore"):
            min_cosines = (thresholds / queries.lengths)[:, None] / candidates.lengths
        radii = (2 - 2 * min_cosines.clip(-1e3, 2)).astype(np.float32)
        query_block = queries.blocks[0]
        candidate_block = candidates.blocks[0]
        distances = (
            np.square(query_block).sum(axis=1)[:, None]
            + np.square(candidate_block).sum(axis=1)
            - 2 * query_block @ candidate_block.T
        )
        pairs = np.flatnonzero(
            distances <= radii * self.plausible_shares[0] + _TOLERANCE
        )
        distances, radii = distances.take(pairs), radii.take(pairs)
        rows, columns = np.divmod(pairs, len(candidate_block))
        for query_block, candidate_block, max_fraction in zip(
            queries.blocks[1:], candidates.blocks[1:], self.plausible_shares[1:]
        ):
            diffs = query_block.take(rows, axis=0) - candidate_block.take(
                columns, axis=0
            )
            distances += np.einsum("ij,ij->i", diffs, diffs)
            remaining = np.flatnonzero(distances <= radii * max_fraction + _TOLERANCE)
            rows, columns, distances, radii = (
                values[remaining] for values in (rows, columns, distances, radii)
            )
        return rows, columns


class TopKAccumulator:
    """Track the top ``k`` scores for each query; ties go to the smaller id."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.scores = np.full((n_queries, k), -np.inf)
        self.ids = np.zeros((n_queries, k), np.int64)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        k = self.ids.shape[1]
        unique_queries = np.unique(queries)
        queries = np.append(queries, np.repeat(unique_queries, k))
        ids = np.append(ids, self.ids[unique_queries])
        scores = np.append(scores, self.scores[unique_queries])
        order = np.lexsort((ids, -scores, queries))
        top_k = order[
            np.searchsorted(queries[order], unique_queries)[:, None] + np.arange(k)
        ]
        self.ids[unique_queries], self.scores[unique_queries] = (
            ids[top_k],
            scores[top_k],
        )

    def to_columns(self, query_ids: np.ndarray) -> dict[str, np.ndarray]:
        rows, ranks = np.nonzero(self.scores > -np.inf)
        return {
            "query_id": query_ids[rows],
            "vec_id": self.ids[rows, ranks],
            "score": self.scores[rows, ranks],
        }


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norms of nonzero vectors, scaling first to avoid overflow and underflow when squaring."""
    scales = np.abs(vectors).max(axis=1)
    return scales * np.linalg.norm(vectors / scales[:, None], axis=1)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute inner products, summing left to right in double precision so that equal vectors tie exactly."""
    return np.cumsum(left * right, axis=-1)[..., -1]


def _beta_quantile(a: float, b: float, probability: float) -> float:
    grid = np.linspace(0, 1, 10_001)[1:-1]
    log_density = (a - 1) * np.log(grid) + (b - 1) * np.log1p(-grid)
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return float(
        np.append(grid, 1)[
            np.searchsorted(
                cumulative_mass, probability * cumulative_mass[-1], side="right"
            )
        ]
    )
