"""Rows of a token-group matrix (a few token sets and their union), with exact Jaccard matching between groups."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallygrid.llm.token_sets import meets_jaccard_threshold
from tallygrid.llm.words import Ragged, bounds_of

GROUP_FIELDS = (
    "signatures array<binary>, copies array<long>, sizes array<long>,"
    " token_union binary, places binary, bounds array<long>"
)
# Maximum number of cells per dense binary matrix in a single multiplication.
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class TokenGroup:
    """A group of token sets with their ``signatures``, row counts (``copies``) and set ``sizes``.

    ``members`` holds each member's tokens as indices into ``union``, excluding tokens unique to one text.
    """

    signatures: list[bytes]
    copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    members: Ragged

    @classmethod
    def of(
        cls,
        signatures: Sequence[bytes],
        copies: Sequence[int],
        sizes: Sequence[int],
        tokens: Sequence[bytes],
    ) -> "TokenGroup":
        union, indices = np.unique(
            np.frombuffer(b"".join(tokens), np.uint64), return_inverse=True
        )
        members = Ragged(
            indices.astype(np.int32),
            bounds_of([len(token_bytes) // 8 for token_bytes in tokens]),
        )
        return cls(list(signatures), np.array(copies), np.array(sizes), union, members)

    @classmethod
    def from_row(cls, row: dict) -> "TokenGroup":
        copies, sizes, bounds = (
            np.array(row[name]) for name in ("copies", "sizes", "bounds")
        )
        members = Ragged(np.frombuffer(row["places"], np.int32), bounds)
        return cls(
            row["signatures"],
            copies,
            sizes,
            np.frombuffer(row["token_union"], np.uint64),
            members,
        )

    def to_row(self) -> dict:
        return {
            "signatures": self.signatures,
            "copies": self.copies,
            "sizes": self.sizes,
            "token_union": self.union.tobytes(),
            "places": self.members.values.tobytes(),
            "bounds": self.members.bounds,
        }

    def qualifying(self, is_shared: np.ndarray, min_percent: int) -> np.ndarray:
        """Return indices of members that overlap enough with another group's union (the ``is_shared`` mask) to match."""
        overlaps = Ragged(is_shared[self.members.values], self.members.bounds).sums()
        return np.flatnonzero(100 * overlaps >= min_percent * self.sizes)

    def links(self, other: "TokenGroup", min_percent: int) -> np.ndarray:
        """Return a boolean matrix of matches between the two groups. Only qualifying members are compared.

        In a self-join, each member is prefiltered against the union of the others and never matches itself.
        """
        matches = np.zeros((len(self.sizes), len(other.sizes)), bool)
        if other is self:
            left_mask = right_mask = np.bincount(self.members.values) > 1
        else:
            left_mask = _isin_sorted(self.union, other.union)
            right_mask = _isin_sorted(other.union, self.union)
        rows = self.qualifying(left_mask, min_percent)
        columns = other.qualifying(right_mask, min_percent)
        if len(rows) and len(columns):
            n_shared = _intersection_sizes(
                self._open(rows, left_mask),
                other._open(columns, right_mask),
                int(left_mask.sum()),
            )
            matches[np.ix_(rows, columns)] = meets_jaccard_threshold(
                min_percent, n_shared, self.sizes[rows, None], other.sizes[columns]
            )
        if other is self:
            np.fill_diagonal(matches, False)
        return matches

    def linked_members(
        self, other: "TokenGroup", min_percent: int
    ) -> list[tuple[bytes, bytes, int]]:
        """Return (signature, component root signature, matching row count) for each matched member of either group."""
        matches = self.links(other, min_percent)
        if not matches.any():
            return []
        match_counts = matches @ other.copies
        if other is self:
            # A member's row and its column are the same node.
            np.fill_diagonal(matches, True)
        else:
            match_counts = np.append(match_counts, self.copies @ matches)
        signatures = self.signatures + other.signatures
        roots = _find_component_roots(matches)
        return [
            (signatures[member], signatures[roots[member]], match_counts[member])
            for member in np.flatnonzero(match_counts)
        ]

    def _open(self, member_indices: np.ndarray, is_shared: np.ndarray) -> Ragged:
        """Return the selected members' tokens as indices into the intersection of the two unions."""
        selected = self.members.take(member_indices)
        shared_tokens = selected.where(is_shared[selected.values])
        return Ragged(
            np.cumsum(is_shared)[shared_tokens.values] - 1, shared_tokens.bounds
        )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a bipartite graph (rows, then columns) with the lowest index in its connected component."""
    n_rows, n_columns = adjacency.shape
    labels = np.arange(n_rows + n_columns, dtype=np.int32)
    sentinel = np.int32(n_rows + n_columns)
    while True:
        row_labels = np.where(adjacency, labels[n_rows:], sentinel).min(axis=1)
        column_labels = np.where(adjacency, labels[:n_rows, None], sentinel).min(axis=0)
        new_labels = np.minimum(labels, np.concatenate([row_labels, column_labels]))
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _intersection_sizes(left: Ragged, right: Ragged, n_tokens: int) -> np.ndarray:
    block_size = max(_MAX_MATRIX_CELLS // max(len(left.sizes), len(right.sizes)), 1)

    def to_dense(sets: Ragged, start: int) -> np.ndarray:
        block = sets.where((sets.values >= start) & (sets.values < start + block_size))
        matrix = np.zeros(
            (len(sets.sizes), min(block_size, n_tokens - start)), np.float32
        )
        matrix[block.rows, block.values - start] = 1
        return matrix

    return sum(
        (to_dense(left, start) @ to_dense(right, start).T).astype(np.int64)
        for start in range(0, n_tokens, block_size)
    )
