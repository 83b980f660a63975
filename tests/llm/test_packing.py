"""Tests that sequence packing follows the sum-of-squares heuristic and packs every token exactly once."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallygrid.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
    packed_sequences,
)
from tests.llm.texts import documents, make_edge_case_rows, prose


def make_piece(doc_id: int, length: int) -> Piece:
    return Piece(doc_id, length, 0, np.arange(length))


def test_each_placement_minimises_sum_of_squares():
    capacity, rng = 20, random.Random(1)
    packer, level_counts = SumOfSquaresPacker(capacity), Counter()

    def simulate_placement(level: int, length: int) -> Counter:
        return (
            level_counts
            - Counter([level])
            + Counter([level + length] * (level + length < capacity))
        )

    for doc_id in range(500):
        length = rng.randint(1, capacity)
        candidates = [
            level for level in {0, *level_counts} if level + length <= capacity
        ]
        best_level = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, length).values()),
                -level,
            ),
        )
        assert packer.best_level(length) == best_level
        assert len(list(packer.add(make_piece(doc_id, length)))) == (
            best_level + length == capacity
        )
        level_counts = simulate_placement(best_level, length)


@pytest.mark.parametrize(
    ("allowed_padding", "n_windows"), [(1000, 50), (100, 40), (0, 30)]
)
def test_finish_repacks_only_enough_windows_to_meet_padding_budget(
    allowed_padding, n_windows
):
    packer = SumOfSquaresPacker(10)
    assert not [
        window for doc_id in range(50) for window in packer.add(make_piece(doc_id, 6))
    ]
    windows = packer.finish(allowed_padding)
    assert len(windows) == n_windows
    assert all(sum(len(piece.ids) for piece in window) <= 10 for window in windows)
    packed_tokens = sorted(
        (piece.doc_id, token)
        for window in windows
        for piece in window
        for token in piece.ids
    )
    assert packed_tokens == [
        (doc_id, token) for doc_id in range(50) for token in range(6)
    ]


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(spark, word_bpe):
    rows = [
        *((doc_id, prose(doc_id % 70, doc_id)) for doc_id in range(150)),
        *make_edge_case_rows(3000),
    ]
    packed = pack_documents(
        documents(spark, rows), word_bpe.path, end_id=2, capacity=128
    )
    pieces = packed.collect()

    encoded = [(doc_id, [*word_bpe.ids(text), 2]) for doc_id, text in rows]
    packed_tokens = Counter(
        (row.doc_id, row.doc_tokens, *pair)
        for row in pieces
        for pair in enumerate(row.ids, row.start)
    )
    assert packed_tokens == Counter(
        (doc_id, len(ids), *pair) for doc_id, ids in encoded for pair in enumerate(ids)
    )
    sequences = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == len(sequences[row.sequence_id])
        assert 0 < row.length == len(row.ids) and row.ids_crc32 == zlib.crc32(
            np.array(row.ids, "<u4")
        )
        sequences[row.sequence_id] += row.ids
    assert max(map(len, sequences.values())) == 128
    assert {
        row.sequence_id: row.ids
        for row in assemble_sequences(packed, 128, pad_id=0).collect()
    } == {
        sequence_id: ids + [0] * (128 - len(ids))
        for sequence_id, ids in sequences.items()
    }
    assert (
        pack_documents(documents(spark, rows[::-1], 1), word_bpe.path, 2, 128).collect()
        == pieces
    )


def test_padding_is_under_one_percent_on_generated_corpus(spark, medium_shop):
    lengths = [
        row[1]
        for row in packed_sequences(spark, medium_shop)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    ]
    assert max(lengths) == 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)


def test_empty_table(spark, word_bpe):
    assert pack_documents(documents(spark, []), word_bpe.path, end_id=2).collect() == []
