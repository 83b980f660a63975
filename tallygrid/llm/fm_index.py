"""A compressed FM-index over the words of one shard, with vectorized search across many positions.

It stores the Burrows-Wheeler transform in a wavelet tree, without keeping the text or its suffix array
(Ferragina and Manzini, "Opportunistic data structures with applications", 2000).
"""

import numpy as np

from tallygrid.llm.words import bounds_of

SEPARATOR = 0
_DIGIT_BITS = 6


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = bounds_of(np.bitwise_count(self._words)).astype(np.int32)
        self.n_zeros = len(bits) - int(self._ones_before[-1])
        self.nbytes = self._words.nbytes + self._ones_before.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        remaining_bits = self._words[word_indices] >> (positions & 63).view(np.uint64)
        return self._ones_before[1:][word_indices] - np.bitwise_count(remaining_bits)


class WaveletTree:
    """A sequence of symbols stored level by level, with shorter codes for smaller symbols.

    Each level stably partitions the symbols by one bit, zeros first. After six bits, a seventh level
    stores a continuation bit, and only symbols with more bits go on to the next subtree. When symbols
    are numbered by descending frequency, the size therefore tracks the sequence's entropy.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(_DIGIT_BITS + 1):
            bits = _bit_at_level(symbols, level)
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        self._n_finished = self._levels[-1].n_zeros
        high_bits = symbols[self._n_finished :] >> _DIGIT_BITS
        self._subtree = WaveletTree(high_bits) if len(high_bits) else None
        self.nbytes = sum(
            part.nbytes for part in (*self._levels, self._subtree) if part
        )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the count of smaller symbols plus the count of equal symbols before each position.

        The levels form a stable radix sort, so tracing a position through them gives both counts at once.
        """
        for level, bit_vector in enumerate(self._levels):
            bits = _bit_at_level(symbols, level)
            n_ones = bit_vector.rank(positions)
            positions = np.where(bits, bit_vector.n_zeros + n_ones, positions - n_ones)
        if len(continuing := np.flatnonzero(bits)):
            subtree_positions = positions[..., continuing] - self._n_finished
            subtree_positions = (
                self._subtree.sorted_rank(
                    symbols[continuing] >> _DIGIT_BITS, subtree_positions
                )
                if self._subtree
                else 0
            )
            positions[..., continuing] = self._n_finished + subtree_positions
        return positions


class FMIndex:
    """An FM-index over texts encoded as positive symbols, each terminated by ``SEPARATOR``.

    ``has_duplicates`` flags the positions of deduplicated texts that represent multiple identical copies.
    """

    def __init__(self, symbols: np.ndarray, has_duplicates: np.ndarray) -> None:
        suffixes = _sort_suffixes(symbols)
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._has_copies = BitVector(has_duplicates[suffixes])
        self.nbytes = self._preceding.nbytes + self._has_copies.nbytes

    def matching_statistics(
        self, stream: np.ndarray, ends: np.ndarray, enough: int
    ) -> np.ndarray:
        """Return the length of the longest repeated substring ending just before each end, capped at ``enough``.

        ``stream`` contains indexed texts, so a substring always matches itself and must occur at least
        twice to count. Backward search narrows each substring's suffix array range one symbol at a time.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        ranges = np.array([np.zeros_like(active), np.full_like(active, self._size)])
        for length in range(1, enough + 1):
            symbols = stream[ends[active] - length]
            ranges = self._preceding.sorted_rank(symbols, ranges)
            low, high = ranges + self._has_copies.rank(ranges)
            repeated = np.flatnonzero((high - low > 1) & (symbols != SEPARATOR))
            active = active[repeated]
            ranges = ranges.take(repeated, axis=1)
            if not len(active):
                break
            lengths[active] = length
        return lengths


def _bit_at_level(symbols: np.ndarray, level: int) -> np.ndarray:
    return (
        symbols >= 1 << _DIGIT_BITS
        if level == _DIGIT_BITS
        else symbols & 1 << level != 0
    )


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only ties. Separators are distinct and sort first."""
    size = len(symbols)
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = np.where(symbols == SEPARATOR, suffixes - size, symbols)
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = reordered = suffixes[tied[order]]
        is_boundary = np.concatenate([[True], np.diff(keys[order]) != 0, [True]])
        ranks[reordered] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes
