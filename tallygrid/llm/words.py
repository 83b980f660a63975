"""Vectorised word splitting and shingling on flat numpy arrays, avoiding a Python object per word."""

from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 40


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def bounds_of(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = bounds_of(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit each text."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Ragged:
    """Ragged array with one row per text, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self):
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def sums(self) -> np.ndarray:
        sums = np.zeros(len(self.sizes), np.int64)
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=np.int64
        )
        return sums

    def view(self, dtype: type) -> "Ragged":
        return Ragged(self.values.view(dtype), self.bounds)

    def take(self, rows: np.ndarray) -> "Ragged":
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        return Ragged(
            self.values[concat_ranges(self.bounds[rows], sizes)], bounds_of(sizes)
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], bounds_of(Ragged(mask, self.bounds).sums()))

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets in ``values`` of each run of true values. Runs never span rows."""
        padded = np.concatenate([[False], self.values, [False]])
        before, after = padded[:-1], padded[1:]
        is_boundary = before != after
        is_boundary[self.bounds] = True
        return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)

    def distinct(self) -> "Ragged":
        """Return the distinct values of each row in ascending order."""
        sorted_rows = Ragged(self.values.copy(), self.bounds)
        for values in sorted_rows:
            values.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.bounds] = True
        return sorted_rows.where(is_first[:-1])

    def to_arrow(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.bounds, self.values)

    @classmethod
    def grouping(cls, group_ids: np.ndarray) -> "Ragged":
        """Group indices by value, so that row ``i`` holds the indices where ``group_ids`` equals ``i``."""
        return cls(
            np.argsort(group_ids, kind="stable"), bounds_of(np.bincount(group_ids))
        )

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> "Ragged":
        return cls(
            lists.flatten().to_numpy(),
            bounds_of(lists.value_lengths().fill_null(0).to_numpy()),
        )


@dataclass(frozen=True)
class Words:
    """Word spans in a byte buffer. Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` starts at word ``bounds[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        data, offsets = utf8_bytes(texts)
        return cls._runs(
            data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Split texts into runs of Unicode letters and digits."""
        data, offsets = utf8_bytes(texts)
        return cls._runs(data, offsets, _alphanumeric_byte_mask(data))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Words":
        """Split texts into non-empty lines, treating each line as one word."""
        data, offsets = utf8_bytes(texts)
        return cls._runs(data, offsets, data != 0x0A)

    @classmethod
    def _runs(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        starts, ends = Ragged(word_mask, offsets).runs()
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        """Return all words as a flat Arrow string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word. Short words are hashed in vectorised eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            lengths.view(np.uint64) * _HASH_MULTIPLIER
            ^ uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return Ragged(hashes, self.bounds)


def hash_terms(texts: pa.Array) -> Ragged:
    """Hash every word of each text, ignoring case and surrounding punctuation."""
    casefolded = pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), "ς", "σ"
    )
    return Words.alphanumeric(casefolded).hashes()


def shingles(word_hashes: Ragged, width: int, keep_short: bool = False) -> Ragged:
    """Hash every shingle of ``width`` consecutive words in each text, in order.

    With ``keep_short``, a text with at least one word but fewer than ``width`` yields a single shingle.
    """
    padded = np.concatenate([word_hashes.values, np.zeros(width, np.uint64)])
    starts = word_hashes.bounds[:-1]
    n_words = word_hashes.sizes
    rolling_hashes = np.zeros(len(word_hashes.values), np.uint64)
    text_hashes = np.zeros(len(n_words), np.uint64)
    for offset in range(width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        text_hashes[n_words == offset + 1] = rolling_hashes[
            starts[n_words == offset + 1]
        ]
    counts = np.maximum(n_words - width + 1, 0)
    if keep_short:
        is_short = (n_words > 0) & (n_words < width)
        rolling_hashes[starts[is_short]] = text_hashes[is_short]
        counts += is_short
    return Ragged(
        mix64(rolling_hashes[concat_ranges(starts, counts)]), bounds_of(counts)
    )


def _alphanumeric_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to alphanumeric characters."""
    lowercased = data | 0x20
    is_alnum = (lowercased >= ord("a")) & (lowercased <= ord("z")) | (
        data >= ord("0")
    ) & (data <= ord("9"))
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    is_alnum[non_ascii] = np.repeat(
        _build_alphanumeric_table(int(code_points.max(initial=0)) >> 16)[code_points],
        widths,
    )
    return is_alnum


@cache
def _build_alphanumeric_table(last_plane: int) -> np.ndarray:
    return np.array(
        [chr(code_point).isalnum() for code_point in range((last_plane + 1) << 16)]
    )
