"""Tests for the held-out accuracy and edge case handling of the quality and toxicity classifiers."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tallygrid.llm.boosting import BoostedTrees
from tallygrid.llm.quality import (
    compute_document_statistics,
    quality_score,
    quality_scores,
    train_quality_model,
)
from tallygrid.llm.toxicity import (
    drop_toxic,
    toxicity_score,
    toxicity_scores,
    train_toxicity_model,
)
from tallygrid.llm.training import sample_labelled_documents
from tests.llm.texts import documents, sorted_tuples, make_edge_case_rows, prose, words

# Synthetic toxic words, built from the same syllables as the non-toxic vocabulary.
TOXIC_WORDS = ["kalomineru", "sasavibe", "drapolkalo", "ñañamilo"]
MODELS = [(train_quality_model, quality_score), (train_toxicity_model, toxicity_score)]


def insulting(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(TOXIC_WORDS) if i % 25 == 3 else word
        for i, word in enumerate(words(n_words, seed))
    )


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        [(*row, row[1]) for row in rows], "doc_id long, quality int, toxic int"
    )


def test_vectorised_prediction_matches_recursive_traversal():
    features = np.random.default_rng(1).normal(size=(3000, 3)).round(1)
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0)).astype(float)
    model = BoostedTrees.fit(
        features[:2000], labels[:2000], n_trees=30, depth=3, rate=0.3
    )
    assert np.mean((model.predict(features[2000:]) > 0.5) == labels[2000:]) > 0.98

    def traverse(tree: int, row: np.ndarray, node: int = 0) -> float:
        if node >= 7:
            return model.leaves[tree, node - 7]
        return traverse(
            tree,
            row,
            2 * node
            + 1
            + int(row[model.features[tree, node]] > model.thresholds[tree, node]),
        )

    log_odds = np.array(
        [
            model.prior + sum(traverse(tree, row) for tree in range(30))
            for row in features[:50]
        ]
    )
    assert model.predict(features[:50]) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_document_statistics_match_known_values():
    statistics = compute_document_statistics(
        pa.array([None, "Go go go!\n\nGo go go!\n42", "42"])
    )
    assert not any(values[0] for values in statistics.values())
    expected = {
        "n_words": 7,
        "n_lines": 3,
        "digit_bytes": 2 / 23,
        "repeated_words": 3 / 7,
        "finished_lines": 2 / 3,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)
    assert statistics["echoed_words"][2] == 0


@pytest.mark.parametrize(
    ("query", "label", "least_f1"),
    [(quality_scores, "quality", 0.98), (toxicity_scores, "toxic", 0.9)],
)
def test_held_out_f1_meets_threshold(spark, large_corpus, query, label, least_f1):
    scores = query(spark, large_corpus)
    labels = spark.read.parquet(f"{large_corpus}/labels.parquet")
    y_pred, y_true = np.array(
        scores.where("held_out")
        .join(labels, "doc_id")
        .select("predicted", label)
        .collect()
    ).T
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) >= least_f1


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, medium_shop, tmp_path, query):
    scores = query(spark, medium_shop).collect()
    is_held_out = col("doc_id").isin([row.doc_id for row in scores if row.held_out])
    flipped = {
        name: when(is_held_out, 1 - col(name)).otherwise(col(name))
        for name in ("quality", "toxic")
    }
    spark.read.parquet(f"{medium_shop}/labels.parquet").withColumns(
        flipped
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_shop}/documents.parquet")
    assert sorted_tuples(query(spark, str(tmp_path))) == sorted_tuples(scores)


def test_drops_toxic_rows_including_long_text_with_toxic_suffix(spark):
    training_rows = [
        (n, (insulting if n % 5 == 0 else prose)(40 + n, n)) for n in range(300)
    ]
    labels = make_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    model = train_toxicity_model(documents(spark, training_rows), labels)
    toxic_rows = [
        (1, insulting(80, 1001).upper()),
        (None, f"{prose(5000, 2)} {' '.join(TOXIC_WORDS * 50)}"),
    ]
    filtered_docs = drop_toxic(
        documents(spark, toxic_rows + make_edge_case_rows()), model
    )
    assert sorted_tuples(filtered_docs) == sorted_tuples(
        documents(spark, make_edge_case_rows())
    )


def test_sample_is_bounded_and_deduplicated_by_id(spark):
    docs = documents(
        spark,
        [
            (1, "b"),
            (1, "a"),
            (2, None),
            (3, "c"),
            (None, "d"),
            *((n, "e") for n in range(10, 99)),
        ],
    )
    labels = make_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (4, 1)]
    )
    assert sorted_tuples(sample_labelled_documents(docs, labels, "toxic", 10)) == [
        (1, True, "a"),
        (2, False, ""),
    ]
    assert (
        10
        < sample_labelled_documents(
            docs, make_labels_df(spark, [(n, 1) for n in range(10, 99)]), "toxic", 20
        ).count()
        <= 20
    )


@pytest.mark.parametrize(("train", "score"), MODELS)
@pytest.mark.parametrize(
    "labels",
    [[], [(900, 1)], [(900, 0), (901, None), (907, 1), (907, 0), (908, 0), (None, 1)]],
)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, train, score, labels):
    docs = documents(spark, make_edge_case_rows())
    score_col = score(spark, train(docs, make_labels_df(spark, labels)))
    scores = docs.select("text", score_col).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= value <= 1 for _, value in scores
    )
    assert dict(scores)[None] == dict(scores)[""]
    assert labels or {value for _, value in scores} == {0.5}
    assert documents(spark, []).select(score_col).collect() == []
