"""Shared helpers for the document classifiers: holdout split, training sample and score report."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32

from tallygrid.llm.corpus import bounded_sample, select_id_and_text


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Sample at most ``max_docs`` documents, returning ``doc_id``, ``text`` and a boolean ``label``.

    Null ids and labels are dropped. Rows are deduplicated by id, keeping the maximum label and minimum text.
    """
    typed_labels = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col(label_col).cast("boolean").alias("label"),
    )
    sampled_labels = bounded_sample(
        typed_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label")),
        max_docs,
        "doc_id",
    )
    labelled_docs = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    return labelled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def build_score_report(
    docs: DataFrame, score: Column, held_out: Column, threshold: float
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and the ``predicted`` label (0 or 1) for each document."""
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
