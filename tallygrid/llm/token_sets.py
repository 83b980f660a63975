"""Represent documents as shingle sets and use corpus frequencies to narrow down candidate matches.

Prefix filtering: with tokens sorted by ascending frequency, two matching sets share a token among the
first few of each, their *probes*. Boilerplate sorts last, so it generates no candidate pairs.

Tokens unique to one text only contribute to its set size. A text with too many of them cannot match
any other. Texts of equal size that differ only in such tokens, such as a template with a serial
number, have the same matches and share a *signature*.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tallygrid.llm.census import Block, map_with_global_counts, store_blocks
from tallygrid.llm.corpus import Columns, rows_to_columns, select_id_and_text, text_key
from tallygrid.llm.words import Ragged, Words, shingles

_PROFILE_SCHEMA = (
    "key binary, doc_ids array<long>, n_shingles long, clique binary, signature binary, family long,"
    " n_edits long, tokens binary, probes binary, hot_probes array<long>"
)
_HOT_PROBES = 4


class Profile(NamedTuple):
    """Rows in the same ``clique`` all match each other. The other fields are null if no different text can match."""

    clique: bytes
    signature: bytes | None = None
    # A token shared by near-duplicates, and the number of tokens that are much rarer than it.
    family: int | None = None
    n_edits: int | None = None
    tokens: bytes | None = None
    probes: bytes | None = None
    hot_probes: np.ndarray | None = None


def token_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's distinct shingle hashes in ascending order."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    return shingles(words.hashes(), shingle_words, keep_short=True).distinct()


def meets_jaccard_threshold(
    min_percent: int, n_shared: np.ndarray, size: np.ndarray, other_size: np.ndarray
) -> np.ndarray:
    """Check whether Jaccard similarity is at least ``min_percent``, given the intersection and set sizes."""
    return 100 * n_shared >= min_percent * (size + other_size - n_shared)


@dataclass(frozen=True)
class Profiler:
    """Builds text profiles. A probe is hot if it is not an edit and occurs in more texts than fit in one group."""

    shingle_words: int
    min_percent: int
    group_members: int
    group_tokens: int

    def profiles(self, docs: DataFrame) -> DataFrame:
        """Return one row per distinct text in each block, with its ``key``, ``doc_ids``, ``n_shingles`` and profile."""
        blocks = store_blocks(select_id_and_text(docs).withColumn("key", text_key()))
        return map_with_global_counts(
            blocks,
            lambda batch: self._distinct_texts(batch)[1].values,
            self._of_block,
            _PROFILE_SCHEMA,
        )

    def _distinct_texts(self, docs: pa.RecordBatch) -> tuple[Ragged, Ragged]:
        """Return the row indices and token set of each distinct text in a block."""
        rows = Ragged.grouping(docs["key"].dictionary_encode().indices.to_numpy())
        return rows, token_sets(
            docs["text"].take(rows.values[rows.bounds[:-1]]), self.shingle_words
        )

    def _of_block(self, block: Block) -> Iterator[Columns]:
        rows, shingle_sets = self._distinct_texts(block.docs)
        freq_levels = Ragged(block.levels(shingle_sets.values), shingle_sets.bounds)
        keys = block.docs["key"].take(rows.values[rows.bounds[:-1]])
        yield {
            "key": keys,
            "doc_ids": pa.LargeListArray.from_arrays(
                rows.bounds, block.docs["doc_id"].take(rows.values)
            ),
            "n_shingles": shingle_sets.sizes,
            **rows_to_columns(
                list(map(self._of_text, keys.to_pylist(), shingle_sets, freq_levels)),
                *Profile._fields
            ),
        }

    def _of_text(
        self, key: bytes, tokens: np.ndarray, freq_levels: np.ndarray
    ) -> Profile:
        size = len(tokens)
        n_shared = np.count_nonzero(freq_levels)
        if not size or 100 * n_shared < self.min_percent * size:
            return Profile(key)
        shared_tokens = tokens[freq_levels > 0].tobytes()
        freq_order = np.argsort(freq_levels, kind="stable")
        signature = xxhash.xxh3_128_digest(shared_tokens, seed=size)
        probe_indices = freq_order[
            size - n_shared : size * (100 - self.min_percent) // 100 + 1
        ]
        # Edits are rarer than most of a text and boilerplate is more frequent, so near-duplicates share a median level.
        median_level = freq_levels[freq_order[max(size // 2, size - n_shared)]]
        is_edit = freq_levels < median_level - 1
        is_hot = ~is_edit & (
            freq_levels > np.log2(min(self.group_members, self.group_tokens / size))
        )
        return Profile(
            clique=(
                signature
                if meets_jaccard_threshold(self.min_percent, n_shared, size, size)
                else key
            ),
            signature=signature,
            family=tokens[freq_levels == median_level].view(np.int64)[0],
            n_edits=np.count_nonzero(is_edit),
            tokens=shared_tokens,
            probes=tokens[probe_indices].tobytes(),
            hot_probes=tokens[probe_indices[is_hot[probe_indices]][:_HOT_PROBES]].view(
                np.int64
            ),
        )
