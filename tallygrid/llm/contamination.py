"""Detect benchmark items in documents, including copies with changed case, punctuation or minor edits.

For each distinct item length, a window of that length slides over the document word by word; a
shorter document is a single window. Each window's SimHash is looked up with multi-index hashing,
which returns every item within the Hamming radius. Candidates are then verified with the exact
weighted Dice coefficient: twice the weight of the shared shingles, divided by the combined shingle
weight of the window and the item. Shingles that occur in more items get lower weights, so benchmark
boilerplate contributes little to a match.

Windows with too few benchmark shingles to pass verification against any item are pruned before
fingerprinting. This does not affect the result and skips nearly all the work for clean text.
"""

import math
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallygrid.llm.corpus import (
    read_corpus_table,
    stage,
    apply_text_udf,
    text_key,
    total,
    valid_utf8_text,
)
from tallygrid.llm.simhash import HammingIndex, compute_window_fingerprints
from tallygrid.llm.words import Ragged, bounds_of, hash_terms, shingles
from tallygrid.operators.skew import broadcast_if_small, join_lookup

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, first_word: long, n_words: int, similarity: double>>"
)
_WINDOWS_PER_BATCH = 1024
_FILTER_BITS = 22


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a window to an item. Exact copies always match; edited ones must be within the radius.

    At a similarity of 0.8, fingerprints differ in 13 of their 64 bits on average and rarely in more than 20.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 20

    def shingles(self, texts: pa.Array) -> Ragged:
        return shingles(hash_terms(texts), self.shingle_words)


class BenchmarkIndex:
    """A search index over benchmark items, with one Hamming index per item length.

    When ``items`` is one partition of a benchmark, ``common_shingles`` provides the benchmark-wide
    item count (``n_holders``) of each ``shingle`` that occurs in multiple items.
    """

    def __init__(
        self,
        items: pa.Table,
        config: MatchConfig,
        common_shingles: pa.Table | None = None,
    ) -> None:
        self._likeness = config
        self._item_ids = items["item_id"].to_pylist()
        self._items = config.shingles(items["text"].combine_chunks())
        distinct = self._items.distinct()
        self._known, item_counts = np.unique(distinct.values, return_counts=True)
        self._holder_sizes = Ragged(
            self._items.sizes[distinct.rows[np.argsort(distinct.values)]],
            bounds_of(item_counts),
        )
        if common_shingles is not None:
            item_counts[
                np.searchsorted(
                    self._known, common_shingles["shingle"].to_numpy().view(np.uint64)
                )
            ] = common_shingles["n_holders"]
        # The last entry is the weight of shingles that do not occur in any item.
        self._weights = np.rint(64 / np.log2(1 + np.append(item_counts, 1))).astype(
            np.int64
        )
        self._may_be_known = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_known[self._known >> 64 - _FILTER_BITS] = True
        self._by_size = {
            size: self._index_items_of(size)
            for size in set(self._items.sizes.tolist()) - {0}
        }

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the most similar window for each item found in each text. Ties go to the earliest window."""
        hashes = self._likeness.shingles(texts)
        shingle_ids = Ragged(self._places(hashes.values), hashes.bounds)
        known_ids = shingle_ids.where(shingle_ids.values >= 0)
        results = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(known_ids.sizes):
            for size in np.unique(
                self._holder_sizes.take(np.unique(known_ids[row])).values
            ).tolist():
                for item, (similarity, neg_start) in self._best_windows(
                    hashes[row], shingle_ids[row], size
                ).items():
                    n_words = (
                        min(size, len(hashes[row])) + self._likeness.shingle_words - 1
                    )
                    results[row].append(
                        (self._item_ids[item], -neg_start, n_words, similarity)
                    )
        return results

    def _best_windows(
        self, hashes: np.ndarray, shingle_ids: np.ndarray, size: int
    ) -> dict[int, tuple[float, int]]:
        """Map each item of ``size`` shingles found in one text to its best window's ``(similarity, -start)``."""
        items, index, min_item_weight = self._by_size[size]
        weights = self._weights[shingle_ids]
        width = min(size, len(hashes))
        total_weights, known_weights = (
            sums[width:] - sums[:-width]
            for sums in map(bounds_of, (weights, weights * (shingle_ids >= 0)))
        )
        upper_bounds = np.minimum(
            2 * known_weights / (total_weights + min_item_weight), 1
        )
        candidate_starts = np.flatnonzero(upper_bounds >= self._likeness.min_similarity)
        batch_offsets = np.flatnonzero(
            np.diff(candidate_starts // _WINDOWS_PER_BATCH, prepend=-1, append=-1)
        )
        best = {}
        threshold = (self._likeness.min_similarity, -math.inf)
        for starts in (
            candidate_starts[first:end] for first, end in pairwise(batch_offsets)
        ):
            span = slice(starts[0], starts[-1] + width)
            # Check the highest upper bounds first so that most remaining windows can skip verification.
            starts = starts[np.argsort(-upper_bounds[starts], kind="stable")]
            windows, neighbors = index.search(
                compute_window_fingerprints(
                    hashes[span], weights[span], starts - span.start, width
                )
            )
            for start, item in zip(starts[windows].tolist(), items[neighbors].tolist()):
                if (upper_bounds[start], -start) > best.get(item, threshold):
                    verified = (
                        self._similarity(item, shingle_ids[start : start + width]),
                        -start,
                    )
                    best[item] = max(best.get(item, threshold), verified)
        return {item: window for item, window in best.items() if window != threshold}

    def _similarity(self, item: int, window_shingles: np.ndarray) -> float:
        item_shingles = self._places(self._items[item])
        shared = list(
            (
                Counter(item_shingles.tolist()) & Counter(window_shingles.tolist())
            ).elements()
        )
        return float(
            2
            * self._weights[shared].sum()
            / (
                self._weights[item_shingles].sum()
                + self._weights[window_shingles].sum()
            )
        )

    def _index_items_of(self, size: int) -> tuple[np.ndarray, HammingIndex, int]:
        """Return the items with ``size`` shingles, an index of their fingerprints, and their minimum total weight."""
        items = np.flatnonzero(self._items.sizes == size)
        weighted_shingles = [
            (self._items[item], self._weights[self._places(self._items[item])])
            for item in items
        ]
        fingerprints = np.concatenate(
            [
                compute_window_fingerprints(*pair, np.array([0]), size)
                for pair in weighted_shingles
            ]
        )
        return (
            items,
            HammingIndex(fingerprints, self._likeness.radius),
            min(weights.sum() for _, weights in weighted_shingles),
        )

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the items' shingle vocabulary, or -1 if it is absent."""
        shingle_ids = np.full(len(hashes), -1)
        candidates = np.flatnonzero(
            self._may_be_known[(hashes >> 64 - _FILTER_BITS).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(self._known, hashes[candidates]), len(self._known) - 1
        )
        shingle_ids[candidates] = np.where(
            self._known[positions] == hashes[candidates], positions, -1
        )
        return shingle_ids


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    part_bytes: int = 16 << 20,
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``matches``: item id, first word, word count and similarity.

    The benchmark (``item_id``, ``text``) is broadcast in partitions of about ``part_bytes``, one per pass
    over the documents; the result does not depend on the partition count. Items are deduplicated by
    text, keeping the smallest id. Items that are null or shorter than a shingle never match.
    """
    spark = docs.sparkSession
    items = benchmark.groupBy(valid_utf8_text().alias("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    n_parts = total(items, octet_length("text")) // part_bytes + 1
    items = items.withColumn("part", pmod(xxhash64("text"), lit(n_parts)))
    common_shingles = (
        stage(_find_common_shingles(items, config), "stock-phrases")
        if n_parts > 1
        else None
    )

    def match_partition(part: int) -> Column:
        part_items, part_shingles = (
            df and df.where(col("part") == part).toArrow()
            for df in (items, common_shingles)
        )
        index = spark.sparkContext.broadcast(
            BenchmarkIndex(part_items, config, part_shingles)
        )
        return apply_text_udf(
            spark,
            lambda texts: index.value.matches(texts),
            _MATCHES_SCHEMA,
            valid_utf8_text("row.text"),
        )

    keyed_docs, matches = docs.select(
        struct("*").alias("row"), text_key().alias("key")
    ), match_partition(0)
    if n_parts > 1:
        part_matches = (
            stage(keyed_docs.select("key", explode(match_partition(part))), "matches")
            for part in range(1, n_parts)
        )
        extra_matches = reduce(DataFrame.union, part_matches).toDF("key", "match")
        matches_by_key = stage(
            extra_matches.groupBy("key").agg(collect_set("match").alias("more")),
            "matches",
        )
        keyed_docs = join_lookup(
            keyed_docs,
            broadcast_if_small(matches_by_key, total(matches_by_key, F.size("more"))),
            ["key"],
        )
        matches = concat(matches, coalesce("more", array()))
    return keyed_docs.select("row", sort_array(matches).alias("matches"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, the highest ``similarity`` and ``matches`` per document.

    Null and empty texts are reported as uncontaminated, with similarity 0.
    """
    return with_benchmark_matches(
        docs.select("doc_id", "text"), benchmark, config
    ).select(
        "row.doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").alias("n_items"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        "matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    return (
        with_benchmark_matches(docs, benchmark, config)
        .where(F.size("matches") == 0)
        .select("row.*")
    )


def _find_common_shingles(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each ``shingle`` found in multiple items with its item count, once per ``part`` that contains it."""

    def extract_distinct_shingles(texts: pa.Array) -> pa.Array:
        return config.shingles(texts).distinct().view(np.int64).to_arrow()

    item_shingles = apply_text_udf(
        items.sparkSession, extract_distinct_shingles, "array<long>", items.text
    )
    by_shingle = items.select("part", explode(item_shingles).alias("shingle")).groupBy(
        "shingle"
    )
    shingle_counts = by_shingle.agg(
        count("*").alias("n_holders"), collect_set("part").alias("parts")
    )
    return shingle_counts.where("n_holders > 1").select(
        "shingle", "n_holders", explode("parts").alias("part")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document would leak into the training data."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
