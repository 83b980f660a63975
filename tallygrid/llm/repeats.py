"""Exact substring deduplication: remove every repeated passage in the corpus, using an FM-index per shard.

Searching every shard for every document would be quadratic, so text is partitioned by content. Each
window of words is routed by its *anchor* (minimiser), the smallest hash among its short shingles:
identical windows share an anchor and land in the same shard. Consecutive windows with the same anchor
are shuffled together as a *piece*, and pieces whose anchor occurs only once are skipped.

Each shard indexes its distinct pieces and queries the index with them. Backward search computes their
matching statistics, and intervals at least one window long are joined back to the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sha2, size, struct

from tallygrid.llm.census import (
    Block,
    map_with_global_counts,
    deserialise_block,
    store_blocks,
)
from tallygrid.llm.corpus import (
    Columns,
    iter_rows,
    select_id_and_text,
    map_partitions,
    read_corpus_table,
    stage,
)
from tallygrid.llm.fm_index import SEPARATOR, FMIndex
from tallygrid.llm.words import Ragged, Words, bounds_of, mix64, concat_ranges, shingles
from tallygrid.operators.skew import join_lookup

# ``places`` holds the word offsets within the block at which the piece starts.
_PIECE_SCHEMA = "block_id long, route long, digest long, n_words int, places array<int>, text string"
_INTERVAL_SCHEMA = "route long, digest long, first int, end int"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<first: long, end: long>>, kept_text string"
_PIECES_PER_BATCH = 32_768


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Removes every word covered by a window of ``window_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalisation. The other settings affect
    only performance, never the result. An anchor that occurs more than ``hot_anchor_count`` times would
    skew its shard, so its windows are routed individually by a hash of their full content.
    """

    window_words: int = 35
    shard_words: int = 1 << 20
    hot_anchor_count: int = 4096

    def __post_init__(self) -> None:
        if self.window_words < 1:
            raise ValueError("A window needs at least one word")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word intervals and ``kept_text`` per row.

        All occurrences are removed, including repeats within one document, and the remaining words are
        joined by single spaces. Null text has no words. Duplicate rows count as repeats of each other.
        """
        blocks = store_blocks(select_id_and_text(docs))
        pieces = stage(
            map_with_global_counts(
                blocks, self._anchors_to_count, self._cut_pieces, _PIECE_SCHEMA
            ),
            "pieces",
        )
        has_duplicates = (F.sum(size("places")) > 1).alias("has_copies")
        distinct_pieces = pieces.groupBy("route", "digest", "n_words", "text").agg(
            has_duplicates
        )
        partitioned = distinct_pieces.repartition("route").sortWithinPartitions("route")
        intervals = map_partitions(
            partitioned,
            lambda batches: map(self._search_shard, self._shards(batches)),
            _INTERVAL_SCHEMA,
        )

        matches = join_lookup(
            pieces.drop("text"),
            stage(intervals, "intervals"),
            ["route", "digest"],
            "inner",
        )
        matches = matches.groupBy("block_id").agg(
            collect_list(struct("places", "first", "end")).alias("found")
        )
        blocks_with_matches = blocks.join(matches, "block_id", "left")
        return map_partitions(
            blocks_with_matches,
            lambda batches: map(_remove_duplicate_spans, iter_rows(batches)),
            _RESULT_SCHEMA,
        )

    @property
    def _anchor_words(self) -> int:
        return self.window_words // 3 + 1

    @property
    def _choices(self) -> int:
        """Number of candidate anchor shingles in a window."""
        return self.window_words - self._anchor_words + 1

    def _anchors(self, word_hashes: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return each window's anchor, and the hash of every shingle occurrence that anchors a window."""
        hashes = shingles(word_hashes, self._anchor_words)
        n_windows = np.maximum(hashes.sizes - self._choices + 1, 0)
        window_starts = concat_ranges(hashes.bounds[:-1], n_windows)
        anchors = _sliding_extreme(np.minimum, hashes.values, self._choices)[
            window_starts
        ]
        by_last_shingle = np.zeros(len(hashes.values) + self._choices - 1, np.uint64)
        by_last_shingle[window_starts + self._choices - 1] = anchors
        is_anchor = hashes.values == _sliding_extreme(
            np.maximum, by_last_shingle, self._choices
        )
        return Ragged(anchors, bounds_of(n_windows)), hashes.values[is_anchor]

    def _anchors_to_count(self, docs: pa.RecordBatch) -> np.ndarray:
        """Return the anchor keys to count globally, rehashed to avoid skew because minimum hashes are all small."""
        return mix64(self._anchors(Words.between_spaces(docs["text"]).hashes())[1])

    def _cut_pieces(self, block: Block) -> Iterator[Columns]:
        words = Words.between_spaces(block.docs["text"])
        hashes = words.hashes()
        anchors = self._anchors(hashes)[0]
        window_hashes = shingles(hashes, self.window_words).values
        is_boundary = np.ones(len(window_hashes) + 1, bool)
        is_boundary[1:-1] = anchors.values[1:] != anchors.values[:-1]
        is_boundary[anchors.bounds] = True
        run_bounds = np.flatnonzero(is_boundary)
        log_counts = block.levels(mix64(anchors.values[run_bounds[:-1]]))

        # Cap the windows per piece, since a run with the same anchor can be arbitrarily long in repetitive text.
        is_hot = log_counts > np.log2(self.hot_anchor_count)
        strides = np.where(is_hot, 1, self._choices)
        n_pieces = -(-np.diff(run_bounds) // strides) * (log_counts > 0)
        run_ids = np.repeat(np.arange(len(log_counts)), n_pieces)
        starts = run_bounds[run_ids] + strides[run_ids] * concat_ranges(
            np.zeros_like(n_pieces), n_pieces
        )
        ends = np.minimum(starts + strides[run_ids], run_bounds[run_ids + 1])

        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(window_hashes)])
        digests = mix64(prefix_sums[ends] - prefix_sums[starts]) + window_hashes[starts]
        routing_keys = anchors.values[starts] + digests * is_hot[run_ids]
        word_offsets = concat_ranges(words.bounds[:-1], anchors.sizes)[starts]
        n_words = ends - starts + self.window_words - 1
        by_digest = Ragged.grouping(np.unique(digests, return_inverse=True)[1])
        for batch_start in range(0, len(by_digest.sizes), _PIECES_PER_BATCH):
            batch = by_digest.take(
                np.arange(
                    batch_start,
                    min(batch_start + _PIECES_PER_BATCH, len(by_digest.sizes)),
                )
            )
            unique_idx = batch.values[batch.bounds[:-1]]
            byte_spans = zip(
                words.starts[word_offsets[unique_idx]],
                words.ends[word_offsets[unique_idx] + n_words[unique_idx] - 1],
            )
            yield {
                "block_id": np.full(len(unique_idx), block.block_id),
                "route": routing_keys[unique_idx].view(np.int64),
                "digest": digests[unique_idx].view(np.int64),
                "n_words": n_words[unique_idx],
                "places": Ragged(word_offsets[batch.values], batch.bounds).to_arrow(),
                "text": [words.data[start:end].tobytes() for start, end in byte_spans],
            }

    def _shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Group pieces sorted by ``route`` into shards of about ``shard_words`` words, never splitting a routing key."""
        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*(buffer.to_batches() if buffer else ()), batch]
            )
            while len(buffer):
                routing_keys = buffer["route"].to_numpy()
                cumulative_words = np.cumsum(buffer["n_words"])
                last_key = routing_keys[
                    min(
                        np.searchsorted(cumulative_words, self.shard_words),
                        len(routing_keys) - 1,
                    )
                ]
                if last_key == routing_keys[-1]:
                    break
                end = np.searchsorted(routing_keys, last_key, side="right")
                yield buffer[:end]
                buffer = buffer[end:]
        if buffer:
            yield buffer

    def _search_shard(self, pieces: pa.Table) -> Columns:
        symbols = _encode_symbols(pieces["text"].combine_chunks())
        index = FMIndex(
            symbols.values, np.repeat(pieces["has_copies"].to_numpy(), symbols.sizes)
        )

        # Most pieces are duplicated in full, which one search from the end detects. Then check the remaining windows.
        starts = symbols.bounds[:-1]
        ends = symbols.bounds[1:] - 1
        lengths = index.matching_statistics(
            symbols.values, ends, enough=symbols.sizes.max()
        )
        n_unchecked = ends - starts - np.maximum(lengths, self.window_words)
        inner_ends = concat_ranges(starts + self.window_words, n_unchecked)
        inner_lengths = index.matching_statistics(
            symbols.values, inner_ends, enough=self.window_words
        )

        ends = np.append(ends, inner_ends)
        lengths = np.append(lengths, inner_lengths)
        is_duplicate = lengths >= self.window_words
        rows, span_starts, ends = _runs(
            _coverage_mask(
                (ends - lengths)[is_duplicate], ends[is_duplicate], symbols.bounds
            )
        )
        return {
            "first": span_starts,
            "end": ends,
            **{name: pieces[name].take(rows) for name in ("route", "digest")},
        }


def _encode_symbols(texts: pa.Array) -> Ragged:
    """Encode words by frequency rank (1 is the most frequent) and append a separator to each text."""
    words = Words.between_spaces(texts)
    codes = words.to_arrow().dictionary_encode().indices.to_numpy()
    ranks = np.argsort(np.argsort(-np.bincount(codes))).astype(np.int32) + 1
    return Ragged(
        np.insert(ranks[codes], words.bounds[1:], SEPARATOR),
        words.bounds + np.arange(len(words.bounds)),
    )


def _remove_duplicate_spans(block: dict[str, pa.Scalar]) -> Columns:
    docs = deserialise_block(block["payload"])
    words = Words.between_spaces(docs["text"])
    matches = (
        block["found"].values
        if block["found"].is_valid
        else pa.array([], block["found"].type.value_type)
    )
    word_offsets = Ragged.from_arrow(matches.field("places"))
    starts, ends = (
        word_offsets.values + matches.field(name).to_numpy()[word_offsets.rows]
        for name in ("first", "end")
    )
    is_removed = _coverage_mask(starts, ends, words.bounds)

    rows, starts, ends = _runs(is_removed)
    intervals = pa.StructArray.from_arrays([starts, ends], ["first", "end"])
    n_removed = is_removed.sums()
    kept_words = words.to_arrow().filter(~is_removed.values)
    kept_words_by_doc = pa.LargeListArray.from_arrays(
        bounds_of(words.counts - n_removed), kept_words
    )
    return {
        "doc_id": docs["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": pa.LargeListArray.from_arrays(
            bounds_of(np.bincount(rows, minlength=len(docs))), intervals
        ),
        "kept_text": pc.binary_join(
            kept_words_by_doc, pa.scalar(" ", pa.large_string())
        ),
    }


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``width`` values by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> Ragged:
    """Return a mask per text of the positions covered by at least one interval."""
    deltas = np.bincount(starts, minlength=bounds[-1] + 1) - np.bincount(
        ends, minlength=bounds[-1] + 1
    )
    return Ragged(np.cumsum(deltas[:-1]) > 0, bounds)


def _runs(mask: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and row-relative start and end offsets of each maximal run of true values."""
    starts, ends = mask.runs()
    rows = np.searchsorted(mask.bounds, starts, side="right") - 1
    return rows, starts - mask.bounds[rows], ends - mask.bounds[rows]


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35+ words and return per-document word counts and a SHA-256 of the remaining text."""
    deduplicated = SubstringDeduplicator(window_words=35).remove(
        read_corpus_table(spark, data_dir)
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )
