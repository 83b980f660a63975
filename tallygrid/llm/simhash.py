"""SimHash fingerprints of sliding windows, and exact Hamming search using multi-index hashing.

If two fingerprints differ in at most ``r`` bits and are split into ``m`` blocks, some block differs
in at most ``r // m``. Probing that neighbourhood of every block therefore finds every fingerprint
within the radius (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing", 2012).
"""

import numpy as np

from tallygrid.llm.words import Ragged, bounds_of

_BLOCKS = 8


def compute_window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the 64-bit SimHash of each window of weighted shingles, using prefix sums of the per-bit votes."""
    bits = np.unpackbits(_split_blocks(hashes), axis=1).astype(np.int64)
    votes = np.zeros((len(hashes) + 1, 64), np.int64)
    np.cumsum((2 * bits - 1) * weights[:, None], axis=0, out=votes[1:])
    return (
        np.packbits(votes[starts + window_size] > votes[starts], axis=1)
        .view(np.uint64)
        .ravel()
    )


class HammingIndex:
    """An inverted index of fingerprints, keyed by each of their eight bytes."""

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._flips = np.flatnonzero(
            np.bitwise_count(np.arange(256)) <= radius // _BLOCKS
        )
        keys = _block_keys(fingerprints).ravel()
        self._lists = Ragged(
            np.argsort(keys) // _BLOCKS,
            bounds_of(np.bincount(keys, minlength=256 * _BLOCKS)),
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the Hamming radius."""
        probes = _block_keys(queries)[:, :, None] ^ self._flips
        candidates = self._lists.take(probes.ravel())
        query_indices = candidates.rows // (_BLOCKS * len(self._flips))
        is_match = (
            np.bitwise_count(
                queries[query_indices] ^ self._fingerprints[candidates.values]
            )
            <= self._radius
        )
        pairs = np.unique(
            query_indices[is_match] * len(self._fingerprints)
            + candidates.values[is_match]
        )
        return np.divmod(pairs, len(self._fingerprints))


def _split_blocks(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, _BLOCKS)


def _block_keys(values: np.ndarray) -> np.ndarray:
    return _split_blocks(values) + 256 * np.arange(_BLOCKS)
