"""Test that each block receives the global log2 count levels of its keys, with single-hop and multi-hop routing."""

import math
from collections import Counter

import pytest

from tallygrid.llm import census
from tallygrid.llm.words import Words
from tests.llm.texts import documents, sorted_tuples, prose


@pytest.mark.parametrize(
    ("fan_out", "n_tasks"),
    [(census.MAX_FAN_OUT, 1), (2, 1), (3, 5)],
    ids=["1", "2", "3 hops"],
)
def test_levels_match_exact_global_counts(spark, monkeypatch, fan_out, n_tasks):
    monkeypatch.setattr(census, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(census, "task_count", lambda *_: n_tasks)
    texts = [f"hot {prose(size, size)}" for size in range(30)] + [""] * 30

    def hash_words(docs):
        return Words.between_spaces(docs["text"]).hashes().values

    def emit_word_levels(block):
        yield {
            "word": Words.between_spaces(block.docs["text"]).to_arrow(),
            "level": block.levels(hash_words(block.docs)),
        }

    blocks = census.store_blocks(
        documents(spark, list(enumerate(texts))).select("text").repartition(12, "text")
    )
    word_counts = Counter(" ".join(texts).split())
    assert sorted_tuples(
        census.map_with_global_counts(
            blocks, hash_words, emit_word_levels, "word string, level int"
        )
    ) == sorted_tuples(
        (word, math.ceil(math.log2(word_counts[word])))
        for word in word_counts.elements()
    )
