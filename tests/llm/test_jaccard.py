"""Tests that the token-group similarity join finds exactly the same links as a brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallygrid.llm import jaccard, token_groups
from tallygrid.llm.jaccard import JaccardJoin, near_duplicate_components
from tallygrid.llm.token_groups import TokenGroup
from tallygrid.llm.token_sets import token_sets
from tests.llm.texts import (
    Rows,
    documents,
    apply_random_edits,
    sorted_tuples,
    make_edge_case_rows,
    prose,
    read_document_rows,
    words,
)


def brute_force_jaccard_clusters(
    rows: Rows, shingle_words: int, min_percent: int
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(tokens[i : i + shingle_words])
                for i in range(max(len(tokens) - shingle_words + 1, bool(tokens)))
            }
        )
    labels, n_links = list(range(len(rows))), [0] * len(rows)
    for (left, left_set), (right, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if left_set and 100 * len(left_set & right_set) >= min_percent * (
            len(left_set) + len(right_set) - len(left_set & right_set)
        ):
            n_links[left] += 1
            n_links[right] += 1
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    labelled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    ]
    min_id_by_label = dict(sorted(labelled_ids, reverse=True))
    return [
        (row[0], len(shingles), min_id_by_label.get(label), n)
        for row, shingles, label, n in zip(rows, shingle_sets, labels, n_links)
    ]


def corpus() -> Rows:
    original = prose(200, "family")
    boilerplate = prose(80, "stock")
    chain = words(400, "chain")
    texts = [
        *(apply_random_edits(original, seed % 5, seed) for seed in range(60)),
        *(f"{boilerplate} {prose(size, size)}" for size in range(0, 60, 2)),
        *(" ".join(chain[start : start + 100]) for start in range(120, 0, -4)),
        # Templates with serial numbers: variants match each other, only the unnumbered template, or nothing.
        *(
            f"{prose(size, -size)} no.{serial}"
            for size in (8, 10, 12, 16, 19, 90)
            for serial in (1, 2, 3, 3)
        ),
        *(prose(size, -size) for size in (10, 16)),
        # Exactly at the 90% similarity threshold, and just below it.
        *(" ".join(words(12, "edge")[:length]) for length in (12, 11, 10)),
        *("Two Words", "two\twords", "two words more", "ÉTÉ", "été", "", None),
    ]
    return [
        *enumerate(texts),
        *make_edge_case_rows(5000),
        (None, original),
        (None, "no name"),
        (None, "NO NAME"),
    ]


@pytest.fixture
def staged(monkeypatch) -> dict:
    """Capture the join's intermediate DataFrames, keyed by stage label."""
    tables, original_stage = {}, jaccard.stage
    monkeypatch.setattr(
        jaccard,
        "stage",
        lambda rows, label: tables.setdefault(label, original_stage(rows, label)),
    )
    return tables


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(3, 90, group_members=7), JaccardJoin(), JaccardJoin(1, 55, 64, 500)],
)
def test_components_and_link_counts_match_brute_force(spark, many_partitions, join):
    expected = brute_force_jaccard_clusters(
        corpus(), join.shingle_words, join.min_percent
    )
    assert sorted_tuples(
        join.components(documents(spark, corpus()), count_links=True)
    ) == sorted_tuples(expected)


@pytest.mark.parametrize(
    "join", [JaccardJoin(3, 90, group_members=2), JaccardJoin(5, 80, group_members=16)]
)
def test_skipping_connected_groups_preserves_components(
    spark, many_partitions, staged, join
):
    expected = [
        row[:3]
        for row in brute_force_jaccard_clusters(
            corpus(), join.shingle_words, join.min_percent
        )
    ]
    assert sorted_tuples(join.components(documents(spark, corpus()))) == sorted_tuples(
        expected
    )
    assert not staged["centres"].isEmpty() and not staged["links"].isEmpty()


def test_skips_cross_group_comparisons_within_large_cluster(spark, staged):
    rows = [
        (doc_id, apply_random_edits(prose(150, "huge"), doc_id % 3, doc_id))
        for doc_id in range(3000)
    ]
    result = JaccardJoin(3, 90, group_members=128).components(documents(spark, rows))
    assert sorted_tuples(result.groupBy("component_id").count()) == [(0, 3000)]
    assert staged["token-groups"].count() > 10 and staged["links"].isEmpty()


def test_matches_brute_force_on_generated_corpus(spark, small_shop):
    rows = read_document_rows(small_shop)
    expected = [row[:3] for row in brute_force_jaccard_clusters(rows, 3, 90)]
    assert sorted_tuples(near_duplicate_components(spark, small_shop)) == sorted_tuples(
        expected
    )


def test_template_variants_collapse_to_single_group_member(spark, staged):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", f"'{prose(60, 1)} no.' || id AS text"
    )
    assert sorted_tuples(
        JaccardJoin().components(docs, count_links=True).drop("doc_id").distinct()
    ) == [(57, 0, 4999)]
    assert [row.group.copies for row in staged["token-groups"].collect()] == [[5000]]


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    text = prose(300, "kept")
    duplicate_rows = [
        (5, text),
        (None, text),
        (9, apply_random_edits(text, 1, 9)),
        (907, prose(60, "twice")),
    ]
    expected_rows = [
        (3, apply_random_edits(text, 1, 3)),
        (901, ""),
        *dict.fromkeys(make_edge_case_rows(2000)),
    ]
    result = JaccardJoin().drop_near_duplicates(
        documents(spark, duplicate_rows + expected_rows)
    )
    assert result.columns == documents(spark, []).columns
    assert sorted_tuples(result) == sorted_tuples(documents(spark, expected_rows))


def test_prunes_group_below_overlap_bound(monkeypatch):
    def make_group(*texts: str) -> TokenGroup:
        sets = token_sets(pa.array(texts), 1)
        return TokenGroup.of(
            list(map(str.encode, texts)),
            [1] * len(texts),
            sets.sizes,
            list(map(bytes, sets)),
        )

    queries = make_group("a b c d e", "a b x y z")
    assert queries.links(make_group("a b c d", "q r"), 80).tolist() == [
        [True, False],
        [False, False],
    ]
    monkeypatch.delattr(token_groups, "_intersection_sizes")
    assert not np.any(queries.links(make_group("a b c", "a b x"), 80))


def test_empty_table(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []
