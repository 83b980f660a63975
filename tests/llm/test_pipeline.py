"""Tests that each pipeline stage applies its transformation, preserves clean documents, and handles edge cases."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallygrid.llm.corpus import read_corpus_table, stage
from tests.llm.test_classifiers import insulting
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    Rows,
    documents,
    apply_random_edits,
    sorted_tuples,
    make_edge_case_rows,
    prose,
)

BENCHMARK_ITEM = prose(30, "item")
CLEAN_ROWS = [
    *((n, prose(40 + n, n)) for n in range(200) if n % 5),
    *dict.fromkeys(make_edge_case_rows(5000)),
]
TOXIC_ROWS = [(n, insulting(80 + n, n)) for n in range(0, 200, 5)]
DUPLICATE_ROWS = [
    (300, apply_random_edits(prose(239, 199), 2, 1)),
    (301, prose(41, 1)),
    (907, prose(60, "twice")),
]
CONTAMINATED_ROWS = [
    (302, f"{prose(50, 'before')} {BENCHMARK_ITEM} {prose(50, 'after')}")
]
# The email address is synthetic.
PRIVATE, MASKED = (
    [(303, f"write to {address} today")]
    for address in ("someone@example.org", "[EMAIL]")
)


def write_corpus(corpus_dir, rows: Rows) -> str:
    doc_ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    n_chars = pa.array([text and len(text) or None for _, text in rows], pa.int64())
    extra_columns = dict.fromkeys(
        ["lang", "source", *CONFLICTING_COLUMN_NAMES], pa.nulls(len(rows), pa.string())
    )
    tables = {
        "documents": {
            "doc_id": doc_ids,
            "text": texts,
            "n_chars": n_chars,
            **extra_columns,
        },
        "labels": {
            "doc_id": doc_ids,
            "toxic": pa.array([int(row in TOXIC_ROWS) for row in rows], pa.int32()),
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, word_bpe, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, CLEAN_ROWS + TOXIC_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS + PRIVATE
    )
    docs = source_docs = read_corpus_table(spark, corpus_dir)
    expected_by_stage = [
        CLEAN_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS + PRIVATE,
        CLEAN_ROWS + CONTAMINATED_ROWS + PRIVATE,
        CLEAN_ROWS + PRIVATE,
        CLEAN_ROWS + MASKED,
    ]
    for (name, transform), expected_rows in zip(
        corpus_pipeline.STAGES, expected_by_stage
    ):
        docs = stage(transform(spark, docs, corpus_dir), name)
        assert docs.dtypes == source_docs.dtypes
        assert sorted_tuples(docs.select("doc_id", "text")) == sorted_tuples(
            expected_rows
        ), name
    assert docs.where("n_chars != length(text)").collect() == []

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(word_bpe.ids(text)) + 1 for _, text in CLEAN_ROWS + MASKED
    )


def test_remove_toxic_handles_batch_ids_colliding_with_labelled_ids(spark, tmp_path):
    non_toxic_rows = [(n, prose(90, f"new {n}")) for n, _ in TOXIC_ROWS]
    batch = documents(spark, [*non_toxic_rows, (1, insulting(90, 1001))])
    filtered_docs = corpus_pipeline.remove_toxic(
        spark, batch, write_corpus(tmp_path, CLEAN_ROWS + TOXIC_ROWS)
    )
    assert sorted_tuples(filtered_docs.select("doc_id", "text")) == sorted_tuples(
        non_toxic_rows
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_or_all_null_corpus(spark, tmp_path, rows):
    pieces = corpus_pipeline.run(spark, write_corpus(tmp_path, rows))
    assert sorted_tuples(pieces.select("doc_id", "ids")) == [(None, [2])] * len(rows)
