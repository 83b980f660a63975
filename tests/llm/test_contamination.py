"""Tests that injected benchmark items are detected, clean text is preserved, and Hamming search has full recall."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallygrid.llm.contamination import (
    BenchmarkIndex,
    MatchConfig,
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
    with_benchmark_matches,
)
from tallygrid.llm.simhash import HammingIndex, compute_window_fingerprints
from tests.llm.texts import (
    documents,
    apply_random_edits,
    sorted_tuples,
    make_edge_case_rows,
    prose,
)

BENCHMARK_ITEMS = {
    item_id: prose(size, f"item {item_id}")
    for item_id, size in enumerate([5, 14, 40, 40, 120])
}
CONTAMINATED_ROWS = [
    (0, BENCHMARK_ITEMS[0]),
    (1, f"{prose(20_000, 1)} {BENCHMARK_ITEMS[1]}"),
    (
        2,
        f"{prose(7, 2)} “{BENCHMARK_ITEMS[2].upper().replace(' ', ', ')}” {BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[3]}",
    ),
    (
        None,
        f"{prose(3, 3)} {apply_random_edits(BENCHMARK_ITEMS[4], 1, 3)} {prose(50, 3)}",
    ),
]
CLEAN_ROWS = [
    (4, f"{BENCHMARK_ITEMS[4][:200]} {prose(200, 4)}"),
    (5, " ".join(BENCHMARK_ITEMS[2].split()[::-1])),
    *make_edge_case_rows(2000),
]


@pytest.fixture
def benchmark(spark):
    edge_case_items = [
        (7, None),
        (8, ""),
        (9, "one"),
        (10, BENCHMARK_ITEMS[1]),
        (None, prose(30, "unnamed item")),
    ]
    return spark.createDataFrame(
        [*BENCHMARK_ITEMS.items(), *edge_case_items], "item_id long, text string"
    )


@pytest.mark.parametrize("radius", [0, 7, 15, 20])
def test_hamming_search_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(radius)
    hashes = rng.integers(0, 2**64, 200, np.uint64)
    noise = (
        np.packbits(rng.random((200, 64)) < np.linspace(0, 0.4, 200)[:, None], axis=1)
        .view(np.uint64)
        .ravel()
    )
    expected = np.nonzero(
        np.bitwise_count((hashes ^ noise)[:, None] ^ hashes) <= radius
    )
    assert len(expected[0]) and np.array_equal(
        HammingIndex(hashes, radius).search(hashes ^ noise), expected
    )


def test_window_fingerprint_is_weighted_bitwise_majority():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 40, np.uint64)
    weights = rng.integers(1, 64, 40)
    for start, fingerprint in enumerate(
        compute_window_fingerprints(hashes, weights, np.arange(31), 10).tolist()
    ):
        window = list(zip(hashes.tolist(), weights.tolist()))[start : start + 10]
        votes = [
            sum(weight if value >> bit & 1 else -weight for value, weight in window)
            for bit in range(64)
        ]
        assert fingerprint == sum(
            1 << bit for bit, vote in enumerate(votes) if vote > 0
        )


def test_full_radius_search_matches_brute_force():
    def build_shingles(words: list[str]) -> set[tuple]:
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    index = BenchmarkIndex(
        pa.table({"item_id": [2], "text": [BENCHMARK_ITEMS[2]]}),
        MatchConfig(5, 0.7, radius=64),
    )
    texts = [
        f"{prose(seed, seed)} {apply_random_edits(BENCHMARK_ITEMS[2], seed % 5, seed)} {prose(9, -seed)}"
        for seed in range(40)
    ]
    expected = []
    for words in map(str.split, texts):
        windows = (build_shingles(words[i : i + 40]) for i in range(len(words) - 39))
        overlaps = [
            len(window & build_shingles(BENCHMARK_ITEMS[2].split())) / 36
            for window in windows
        ]
        expected.append(
            [(2, overlaps.index(max(overlaps)), 40, max(overlaps))]
            * (max(overlaps) >= 0.7)
        )
    assert index.matches(pa.array(texts)) == expected
    assert 10 < sum(map(len, expected)) < 35


def test_text_shorter_than_item_is_treated_as_single_window():
    index = BenchmarkIndex(
        pa.table({"item_id": [2], "text": [BENCHMARK_ITEMS[2]]}), MatchConfig()
    )
    item_words = BENCHMARK_ITEMS[2].split()
    texts = pa.array(
        [
            " ".join(part)
            for part in (
                item_words[:-1],
                item_words[3:-2],
                item_words[:20],
                item_words[:5],
            )
        ]
    )
    assert index.matches(texts) == [
        [(2, 0, 39, 2 * 35 / (36 + 35))],
        [(2, 0, 35, 2 * 31 / (36 + 31))],
        [],
        [],
    ]


def test_benchmark_boilerplate_alone_does_not_match():
    instructions = prose(60, "instructions")
    items = pa.table(
        {
            "item_id": range(50),
            "text": [f"{instructions} {prose(8, seed)}" for seed in range(50)],
        }
    )
    texts = pa.array([f"{instructions} {prose(8, 'other')}", items["text"][3].as_py()])
    assert BenchmarkIndex(items, MatchConfig()).matches(texts) == [
        [],
        [(3, 0, 68, 1.0)],
    ]


def test_locates_injected_benchmark_items(spark, benchmark):
    results = find_contamination(
        documents(spark, CONTAMINATED_ROWS + CLEAN_ROWS), benchmark
    ).collect()
    assert len(results) == len(CONTAMINATED_ROWS + CLEAN_ROWS)
    assert {
        row.doc_id: [match[:3] for match in row.matches]
        for row in results
        if row.contaminated
    } == {
        0: [(0, 0, 5)],
        1: [(1, 20_000, 14)],
        2: [(2, 7, 40), (3, 47, 40)],
        None: [(4, 3, 120)],
    }
    assert all(
        (row.similarity >= 0.8) == row.contaminated == (row.n_items > 0)
        for row in results
    )


def test_drop_contaminated_preserves_clean_rows(spark, benchmark):
    filtered_docs = drop_contaminated(
        documents(spark, CONTAMINATED_ROWS + CLEAN_ROWS), benchmark
    )
    assert sorted_tuples(filtered_docs) == sorted_tuples(documents(spark, CLEAN_ROWS))


def test_matches_benchmark_split_across_multiple_broadcasts(spark, benchmark):
    annotated_docs = with_benchmark_matches(
        documents(spark, CONTAMINATED_ROWS), benchmark, part_bytes=500
    )
    assert dict(annotated_docs.select("row.doc_id", "matches.item_id").collect()) == {
        0: [0],
        1: [1],
        2: [2, 3],
        None: [4],
    }


def test_weights_are_independent_of_benchmark_partitioning(spark):
    texts = [f"{prose(30, 'instructions')} {prose(40, seed)}" for seed in range(8)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = documents(
        spark,
        [
            (doc_id, apply_random_edits(text, 1, doc_id))
            for doc_id, text in enumerate(texts)
        ],
    )
    unsplit, split = (
        sorted_tuples(with_benchmark_matches(docs, items, part_bytes=size))
        for size in (10**6, 2000)
    )
    assert unsplit == split and any(
        0.8 < match.similarity < 1 for _, matches in unsplit for match in matches
    )


def test_flags_verbatim_matches_in_generated_corpus(spark, medium_shop):
    items = pq.read_table(f"{medium_shop}/benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(f"{medium_shop}/documents.parquet").to_pylist()
    verbatim_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, medium_shop)
        .where("contaminated")
        .collect()
    }
    assert verbatim_ids and flagged_ids == verbatim_ids


def test_empty_tables(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    for unusable_benchmark in (benchmark.limit(0), benchmark.where("item_id = 9")):
        assert drop_contaminated(
            documents(spark, CONTAMINATED_ROWS), unusable_benchmark
        ).count() == len(CONTAMINATED_ROWS)
