"""Fast, exact encoding with a ``tokenizers`` file, caching token ids so each distinct word is tokenized once.

This is only correct if no token can span a split point, so the tokenizer's configuration is
validated first. Incompatible tokenizers receive each text unsplit.
"""

import json
import os
import zlib
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallygrid.llm.words import Ragged, Words, bounds_of, utf8_bytes
from tallygrid.llm.worker import get_or_create_cached

# Bytes of text to encode per batch. Gathering the token ids takes about 30x as much memory.
ENCODING_BYTES = 1 << 20
_CACHE_BYTES = 64 << 20
_PIECES_PER_CALL = 64

# Normalisers that need no context across the start of whitespace or punctuation.
_LOCAL_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Pre-tokenizer that splits into contractions, runs of letters, single digits and runs of other symbols.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Lookup table of the bytes that can end a UTF-8 encoded whitespace character.
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [chr(point).encode()[-1] for point in range(0x3001) if chr(point).isspace()],
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. The path must be the same on every node."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def compute_checksums(ids: Ragged) -> list[int]:
    """Return the CRC-32 of each row of token ids, encoded as little-endian uint32."""
    return [zlib.crc32(row.astype("<u4")) for row in ids]


def load_encoder(path: str) -> "Encoder":
    """Return the per-process encoder for a tokenizer file, so its token cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return get_or_create_cached(
        (Encoder, path), lambda: Encoder(Tokenizer.from_file(path))
    )


class Encoder:
    """Caching encoder that matches ``tokenizers`` output without added special tokens, truncation or padding."""

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = _CACHE_BYTES) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.cuts_words = _preserves_word_boundaries(tokenizer)
        self._memory = _TokenCache(memory_bytes)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Return the token ids of each text, followed by ``end_id`` if one is given."""
        cache_indices = self._look_up(texts)
        ids_by_piece = self._memory.ids.take(cache_indices.values)
        ids = ids_by_piece.values
        bounds = ids_by_piece.bounds[cache_indices.bounds]
        if end_id is None:
            return Ragged(ids, bounds)
        return Ragged(
            np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        cache_indices = self._look_up(texts)
        bounds = self._memory.ids.bounds
        return Ragged(
            bounds[cache_indices.values + 1] - bounds[cache_indices.values],
            cache_indices.bounds,
        ).sums()

    def _look_up(self, texts: pa.Array) -> Ragged:
        """Split the texts into pieces, tokenize any cache misses, and return each piece's cache index."""
        data, offsets = utf8_bytes(texts)
        is_boundary = (
            _word_end_mask(data) if self.cuts_words else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = _to_string_array(Ragged(data, boundaries)).dictionary_encode()
        cache_indices = self._memory.places(dict_encoded.dictionary, self._ask_library)
        return Ragged(
            cache_indices[dict_encoded.indices.to_numpy()],
            np.searchsorted(boundaries, offsets),
        )

    def _ask_library(self, pieces: pa.Array) -> Ragged:
        ids, bounds = array("i"), array("q", [0])
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            texts = pieces.slice(start, _PIECES_PER_CALL).to_pylist()
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                bounds.append(len(ids))
        return Ragged(np.array(ids, np.int32), np.array(bounds, np.int64))


class _TokenCache:
    """Cache of token ids by piece. Hash lookups are verified against the text, so a collision is only a miss."""

    def __init__(self, max_bytes: int) -> None:
        self._max_bytes = max_bytes
        self._spellings = _RaggedBuffer(np.uint8)
        self._ids = _RaggedBuffer(np.int32)
        self._hashes = np.empty(0, np.uint32)
        self._places = np.empty(0, np.int32)

    @property
    def ids(self) -> Ragged:
        return self._ids.arrays

    def places(
        self, pieces: pa.Array, encode: Callable[[pa.Array], Ragged]
    ) -> np.ndarray:
        """Return the cache index of each piece, encoding and inserting misses. ``pieces`` must be distinct."""
        self._make_room()
        hashes = _short_hashes(pieces)
        order = np.argsort(hashes)
        insertion_points = np.searchsorted(self._hashes, hashes[order])
        cache_indices = np.full(len(pieces), -1)
        if len(self._places):
            cache_indices[order] = self._places.take(insertion_points, mode="clip")
            candidates = _to_string_array(self._spellings.arrays).take(cache_indices)
            cache_indices[
                pc.not_equal(candidates, pieces).to_numpy(zero_copy_only=False)
            ] = -1

        is_miss = cache_indices[order] < 0
        miss_indices = order[is_miss]
        new_pieces = pieces.take(miss_indices)
        self._ids.extend(encode(new_pieces))
        self._spellings.extend(Ragged(*utf8_bytes(new_pieces)))
        cache_indices[miss_indices] = len(self._places) + np.arange(len(miss_indices))
        self._hashes = np.insert(
            self._hashes, insertion_points[is_miss], hashes[miss_indices]
        )
        self._places = np.insert(
            self._places, insertion_points[is_miss], cache_indices[miss_indices]
        )
        return cache_indices

    def _make_room(self) -> None:
        """Evict the newest half of the cache until it fits; frequent words tend to be inserted first."""
        while (
            len(self._places)
            and self._spellings.n_bytes + self._ids.n_bytes > self._max_bytes
        ):
            n_kept = self._spellings.n_arrays = self._ids.n_arrays = (
                len(self._places) // 2
            )
            self._hashes, self._places = (
                values[self._places < n_kept] for values in (self._hashes, self._places)
            )


class _RaggedBuffer:
    """Growable ragged array that over-allocates to amortise the cost of appends."""

    def __init__(self, dtype: type) -> None:
        self.n_arrays = 0
        self._values = np.empty(0, dtype)
        self._bounds = np.zeros(1, np.int64)

    @property
    def arrays(self) -> Ragged:
        return Ragged(
            self._values[: self._bounds[self.n_arrays]],
            self._bounds[: self.n_arrays + 1],
        )

    @property
    def n_bytes(self) -> int:
        return self.arrays.values.nbytes + self.arrays.bounds.nbytes

    def extend(self, other: Ragged) -> None:
        end = self._bounds[self.n_arrays]
        self._values = _write_to_buffer(self._values, end, other.values)
        self._bounds = _write_to_buffer(self._bounds, self.n_arrays, end + other.bounds)
        self.n_arrays += len(other.bounds) - 1


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at offset ``start`` and return the buffer, reallocating it if it is too small."""
    end = start + len(values)
    if end > len(buffer):
        resized = np.empty(2 * end, buffer.dtype)
        resized[:start] = buffer[:start]
        buffer = resized
    buffer[start:end] = values
    return buffer


def _to_string_array(utf8: Ragged) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(utf8.bounds) - 1, pa.py_buffer(utf8.bounds), pa.py_buffer(utf8.values)
    )


def _short_hashes(pieces: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(pieces)
    return (
        Words(data, offsets[:-1], offsets[1:], np.array([0, len(pieces)]))
        .hashes()
        .values.astype(np.uint32)
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Mark the byte offsets where whitespace follows non-whitespace, or punctuation follows an ASCII letter."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    lowercased = prev_bytes | 0x20
    starts_space = (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    ) & ~_MAY_END_SPACE[prev_bytes]
    is_punctuation = (next_bytes >= ord("!")) & (next_bytes <= ord("/"))
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:-1] = starts_space | is_punctuation & (lowercased >= ord("a")) & (
        lowercased <= ord("z")
    )
    return is_end


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    def get_steps(component: object, sequence_key: str) -> list[dict]:
        config = (
            json.loads(component.__getstate__())
            if component is not None
            else {sequence_key: []}
        )
        return config.get(sequence_key, [config])

    pre_tokenizers = get_steps(tokenizer.pre_tokenizer, "pretokenizers")
    return (
        all(
            step in _LOCAL_NORMALISERS
            for step in get_steps(tokenizer.normalizer, "normalizers")
        )
        and any(
            step == _WORD_SPLIT or step.get("use_regex") for step in pre_tokenizers[:1]
        )
        and all(
            step == _WORD_SPLIT or step["type"] == "ByteLevel"
            for step in pre_tokenizers
        )
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and not any(
            token.rstrip
            or token.single_word
            or token.normalized
            or _has_word_end(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _has_word_end(text: str) -> bool:
    return bool(_word_end_mask(np.frombuffer(f"a{text}".encode(), np.uint8)).any())
