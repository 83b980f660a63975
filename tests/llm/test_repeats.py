"""Tests that the FM-index and substring deduplication match brute-force reference implementations."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrid.llm.fm_index import FMIndex, WaveletTree
from tallygrid.llm.repeats import SubstringDeduplicator, repeated_passage_removal
from tests.llm.texts import (
    Rows,
    documents,
    apply_random_edits,
    sorted_tuples,
    make_edge_case_rows,
    prose,
    read_document_rows,
)


def brute_force_repeats(rows: Rows, window_words: int) -> list[tuple]:
    tokenised = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    windows = [
        [
            tuple(words[i : i + window_words])
            for i in range(len(words) - window_words + 1)
        ]
        for words in tokenised
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, _), words, doc_windows in zip(rows, tokenised, windows):
        removed = {
            i + offset
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(window_words)
        }
        starts, ends = (
            sorted(i for i in removed if i + direction not in removed)
            for direction in (-1, 1)
        )
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [(start, end + 1) for start, end in zip(starts, ends)],
                kept_text,
            )
        )
    return results


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 63, 64, 65, 4095, 4096, 300_000]),
        min_size=1,
        max_size=200,
    ),
    st.data(),
)
def test_wavelet_tree_rank_matches_brute_force(sequence, data):
    symbol = data.draw(st.sampled_from([*sequence, 2, 10**6]))
    position = data.draw(st.integers(0, len(sequence)))
    rank = WaveletTree(np.array(sequence)).sorted_rank(
        np.array([symbol]), np.array([position])
    )
    assert rank == sum(other < symbol for other in sequence) + sequence[
        :position
    ].count(symbol)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("abÿ", min_size=1, max_size=20), st.booleans()),
        min_size=1,
        max_size=6,
    )
)
def test_matching_statistics(texts):
    joined = "".join(f"{text}\0" for text, _ in texts)
    with_duplicates = joined + "\0".join(
        text for text, has_duplicates in texts if has_duplicates
    )
    symbols = np.array([ord(character) for character in joined])
    index = FMIndex(
        symbols,
        np.array(
            [has_duplicates for text, has_duplicates in texts for _ in f"{text}\0"]
        ),
    )

    def get_max_repeat_length(end: int) -> int:
        suffixes = (
            joined[start:end] for start in range(joined.rfind("\0", 0, end) + 1, end)
        )
        return max(
            (
                len(suffix)
                for suffix in suffixes
                if len(re.findall(f"(?={suffix})", with_duplicates)) > 1
            ),
            default=0,
        )

    ends = np.arange(len(joined))
    assert index.matching_statistics(symbols, ends, enough=12).tolist() == [
        min(get_max_repeat_length(end), 12) for end in ends
    ]


def test_fm_index_is_smaller_than_input():
    symbols = np.append(
        np.random.default_rng(1).zipf(1.3, 100_000) % 60_000 + 1, 0
    ).astype(np.int32)
    assert FMIndex(symbols, np.zeros(len(symbols), bool)).nbytes < 0.55 * symbols.nbytes


@pytest.mark.parametrize(
    "remover",
    [
        SubstringDeduplicator(),
        SubstringDeduplicator(8, shard_words=500, hot_anchor_count=4),
        SubstringDeduplicator(1),
    ],
)
def test_deduplication_matches_brute_force(spark, many_partitions, remover):
    boilerplate = prose(60, "stock")
    passage = prose(40, "own")
    rng = random.Random(1)
    texts = [
        *(
            f"{prose(size, size)} {boilerplate} {prose(30 - size, -size)}"
            for size in range(30)
        ),
        *(apply_random_edits(prose(300, "family"), 3, seed) for seed in range(5)),
        *(
            f"{delimiter} {prose(size, 'edge' * size)} {delimiter}"
            for size in (34, 35, 36)
            for delimiter in "AB"
        ),
        *(" ".join(rng.choices("ab", [9, 1], k=120)) for _ in range(5)),
        f"{passage} between {passage}",
        boilerplate.replace(" ", "\t\n"),
        boilerplate.upper(),
        *("de " * 35, "da " * 36, "tick tock " * 200),
        # Two documents that would duplicate a third only if windows crossed document boundaries.
        *(prose(40, "border"), *re.split(r"(?<=^.{90})", prose(40, "border"))),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(5000)]
    deduplicated_rows = remover.remove(documents(spark, rows)).collect()
    result = [
        (*row[:3], list(map(tuple, row.removed)), row.kept_text)
        for row in deduplicated_rows
    ]
    assert sorted_tuples(result) == sorted_tuples(
        brute_force_repeats(rows, remover.window_words)
    )


def test_matches_brute_force_on_generated_corpus(spark, medium_shop):
    rows = read_document_rows(medium_shop)
    expected = [
        (*row[:3], hashlib.sha256(row[4].encode()).hexdigest())
        for row in brute_force_repeats(rows, 35)
    ]
    assert sorted_tuples(repeated_passage_removal(spark, medium_shop)) == sorted_tuples(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_or_null_text(spark, rows):
    assert sorted_tuples(
        SubstringDeduplicator().remove(documents(spark, rows))
    ) == brute_force_repeats(rows, 35)
