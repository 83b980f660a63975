"""Tests that chunked token counts match the counts from encoding each text in a single call."""

import random

import pytest

from tallygrid.llm import token_counts
from tallygrid.llm.token_counts import count_tokens
from tests.llm.test_words import FRAGMENTS
from tests.llm.texts import documents, sorted_tuples, make_edge_case_rows, prose

ALIGNMENT_EDGE_CASES = [
    "a" * 700 + " tail",
    " " * 900 + "word" + "\n" * 500,
    "'s" * 400,
    "<|endoftext|>" * 60,
    "12345" * 150,
    "e" + "̖" * 600 + "́ end",
    "İstanbul ǅ ﬃ 각 " * 60,
    "漢字" * 500,
    "é" * 150,
    *("".join(random.Random(seed).choices(FRAGMENTS, k=400)) for seed in range(150)),
]


@pytest.mark.parametrize("name", ["byte_bpe", "word_bpe"])
def test_counts_are_exact_across_chunk_boundaries(spark, request, name):
    tokenizer = request.getfixturevalue(name)
    boundary_texts = [
        prose(200, "seam")[:length] for length in (163, 164, 165, 263, 264, 265)
    ]
    rows = [
        *enumerate(ALIGNMENT_EDGE_CASES + boundary_texts),
        *make_edge_case_rows(5000),
    ]
    result = count_tokens(
        documents(spark, rows), tokenizer.path, chunk_chars=100, overlap_chars=64
    )
    assert result.columns == ["doc_id", "n_bytes", "n_tokens"]
    assert sorted_tuples(result) == sorted_tuples(
        (doc_id, len((text or "").encode()), len(tokenizer.ids(text)))
        for doc_id, text in rows
    )


def test_retries_only_unaligned_texts_with_larger_overlap(spark, word_bpe, monkeypatch):
    passes, original_stage = [], token_counts.stage
    monkeypatch.setattr(
        token_counts,
        "stage",
        lambda *args: passes.append(original_stage(*args)) or passes[-1],
    )
    count_tokens(
        documents(spark, [(1, prose(2000, 1)), (2, "a" * 1500)]),
        word_bpe.path,
        1000,
        128,
    )
    assert [sorted(row.aligned for row in counts.collect()) for counts in passes] == [
        [False, True],
        [True],
    ]


def test_empty_table(spark, word_bpe):
    assert count_tokens(documents(spark, []), word_bpe.path).collect() == []
