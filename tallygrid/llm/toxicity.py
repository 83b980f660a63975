"""Toxicity classification by compression distance.

One zstandard dictionary is trained per class (toxic and ordinary), and every window of a text is
compressed with both. Two techniques reduce noise in the difference between the compressed sizes:

- Each word is first replaced by an eight-byte hash, so only whole words match. On raw bytes, a
  harmless word that shares a stem with an insult saves as many bytes as a short insult does.
- Toxic documents are mostly ordinary text, so the most frequent substrings, which zstandard's own
  trainer picks, carry little signal. Instead, each dictionary holds the words that are significantly
  more frequent in its class, followed by the common vocabulary, which compresses equally in both.

The byte savings needed to flag a window, and the mapping from flagged windows to a probability,
are calibrated on out-of-fold documents.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, xxhash64

from tallygrid.llm.corpus import (
    Columns,
    map_texts,
    read_corpus_table,
    stage,
    apply_text_udf,
    valid_utf8_text,
)
from tallygrid.llm.training import (
    in_fold,
    sample_labelled_documents,
    build_score_report,
    sigmoid,
)
from tallygrid.llm.words import Ragged, bounds_of, hash_terms, shingles

REJECTION_THRESHOLD = 0.7
WINDOW_WORDS = 32

_COMMON_WORDS = 256
_CLASS_WORDS = 8192
# Frequency ratio and log-likelihood ratio that a word must exceed to be discriminative for a class.
_MIN_RATE_RATIO, _MIN_EVIDENCE = 8, 7
_CALIBRATION_FOLDS = 4
_MIN_SAVING_CANDIDATES = (3, 4, 2, 6, 8)
_WINDOWS_PER_SEGMENT = 24
# zstandard stores a window uncompressed unless compression saves a few bytes; this prefix ensures it does.
_COMPRESSION_PREFIX = b"\x01" * 24


@dataclass(frozen=True)
class Dictionaries:
    ordinary: bytes
    toxic: bytes

    @classmethod
    def train(
        cls, words: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray
    ) -> "Dictionaries":
        """Build the dictionaries from word hashes and their ordinary and toxic document frequencies."""
        discriminative = [
            _select_discriminative_words(ordinary, toxic),
            _select_discriminative_words(toxic, ordinary),
        ]
        common = np.setdiff1d(
            np.argsort(-ordinary - toxic, kind="stable")[:_COMMON_WORDS],
            np.concatenate(discriminative),
        )
        size = 8 * (1 + len(common) + max(map(len, discriminative)))
        return cls(
            *(
                words[np.concatenate([indices, common])].tobytes().rjust(size, b"\0")
                for indices in discriminative
            )
        )

    def savings(self, word_hashes: Ragged) -> Ragged:
        """Return the bytes saved by the toxic dictionary over the ordinary one for each window of each text."""
        compress_ordinary, compress_toxic = (
            _build_compressor(content).compress
            for content in (self.ordinary, self.toxic)
        )
        step = 8 * WINDOW_WORDS
        texts = (row.tobytes() for row in word_hashes)
        windows = (
            _COMPRESSION_PREFIX + text[start : start + step]
            for text in texts
            for start in range(0, len(text), step)
        )
        bytes_saved = [
            len(compress_ordinary(window)) - len(compress_toxic(window))
            for window in windows
        ]
        return Ragged(
            np.array(bytes_saved, np.int64),
            bounds_of(-(-word_hashes.sizes // WINDOW_WORDS)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    min_saving: int
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _extract_features(
                self.dictionaries.savings(hash_terms(texts)), self.min_saving
            )
            @ self.weights
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_training_docs: int = 10_000,
    max_example_bytes: int = 8192,
) -> ToxicityModel:
    """Train on a sample of at most ``max_training_docs`` labelled documents, skipping any over ``max_example_bytes``.

    Null labels are ignored. If there are no labels, every document scores 0.5.
    """
    sample = sample_labelled_documents(docs, labels, label, max_training_docs).where(
        octet_length("text") <= max_example_bytes
    )
    fold = pmod(xxhash64("doc_id"), lit(_CALIBRATION_FOLDS))
    examples = stage(
        _drop_near_duplicates(sample).withColumn("fold", fold), "toxicity-examples"
    )

    words, counts = _compute_document_frequencies(examples)
    out_of_fold_dicts = [
        Dictionaries.train(words, *(counts.sum(axis=0) - fold_counts))
        for fold_counts in counts
    ]
    cv_results = map_texts(
        examples,
        partial(_compute_out_of_fold_savings, out_of_fold_dicts),
        "doc_id long, label boolean, savings array<int>",
    )
    cv_results = cv_results.toArrow().sort_by("doc_id")
    savings = Ragged.from_arrow(cv_results["savings"].combine_chunks())
    is_toxic = cv_results["label"].to_numpy()
    fits = {
        saving: _fit_logistic_regression(_extract_features(savings, saving), is_toxic)
        for saving in _MIN_SAVING_CANDIDATES
    }
    best_min_saving = min(fits, key=lambda saving: fits[saving][0])
    return ToxicityModel(
        Dictionaries.train(words, *counts.sum(axis=0)),
        best_min_saving,
        fits[best_min_saving][1],
    )


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return the probability that the ``text`` column is toxic. Null or empty text has no flagged windows."""
    return apply_text_udf(spark, model.score, "double", valid_utf8_text())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECTION_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.where(toxicity_score(docs.sparkSession, model) < threshold)


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate by MinHash. Duplicates would make every word of a toxic document look discriminative."""

    def compute_minhashes(texts: pa.Array) -> list[int]:
        hashes = shingles(hash_terms(texts), 5, keep_short=True).view(np.int64)
        return [row.min() if len(row) else 0 for row in hashes]

    hashed = sample.withColumn(
        "least",
        apply_text_udf(sample.sparkSession, compute_minhashes, "long", sample.text),
    )
    return (
        hashed.groupBy("least")
        .agg(F.min(struct(*sample.columns)).alias("first"))
        .select("first.*")
    )


def _compute_document_frequencies(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of words found in multiple documents, and document frequencies by fold, class and word."""
    count_cols = [f"cell_{i}" for i in range(2 * _CALIBRATION_FOLDS)]

    def count_batch(batch: pa.RecordBatch) -> Columns:
        doc_words = hash_terms(batch["text"]).view(np.int64).distinct()
        col_idx = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy(
            zero_copy_only=False
        )
        words, word_idx = np.unique(doc_words.values, return_inverse=True)
        counts = np.bincount(
            col_idx[doc_words.rows] * len(words) + word_idx,
            minlength=len(count_cols) * len(words),
        )
        return {
            "word": words,
            **dict(zip(count_cols, counts.reshape(len(count_cols), len(words)))),
        }

    by_word = map_texts(
        examples,
        count_batch,
        ", ".join(f"{name} long" for name in ["word", *count_cols]),
    ).groupBy("word")
    doc_freqs = by_word.agg(*(F.sum(name).alias(name) for name in count_cols)).where(
        sum(map(col, count_cols)) > 1
    )
    table = doc_freqs.toArrow().sort_by("word")
    counts = np.array([table[name].to_numpy() for name in count_cols])
    return table["word"].to_numpy(), counts.reshape(_CALIBRATION_FOLDS, 2, len(table))


def _compute_out_of_fold_savings(
    blind_to: list[Dictionaries], batch: pa.RecordBatch
) -> Columns:
    """Compute each example's savings with ``blind_to[fold]``, the dictionaries trained without its fold."""
    folds = [
        batch.filter(batch["fold"].to_numpy() == fold) for fold in range(len(blind_to))
    ]
    savings = [
        dictionaries.savings(hash_terms(fold["text"])).to_arrow()
        for dictionaries, fold in zip(blind_to, folds)
    ]
    examples = pa.Table.from_batches(folds)
    return {
        "doc_id": examples["doc_id"],
        "label": examples["label"],
        "savings": pa.concat_arrays(savings),
    }


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        ),
        compression_params=zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=6,
            search_log=4,
            window_log=17,
            hash_log=17,
            chain_log=17,
        ),
    )


def _select_discriminative_words(
    class_counts: np.ndarray, other_counts: np.ndarray
) -> np.ndarray:
    """Return the indices of words over-represented in a class, by descending log-likelihood ratio."""
    prior = (class_counts.sum() + 1) / (class_counts.sum() + other_counts.sum() + 2)
    candidates = np.flatnonzero(
        class_counts * (1 - prior) > _MIN_RATE_RATIO * other_counts * prior
    )
    class_counts, other_counts = class_counts[candidates], other_counts[candidates]
    llr = sum(
        count
        * np.log(
            np.maximum(count, 1) / ((class_counts + other_counts) * expected_share)
        )
        for count, expected_share in ((class_counts, prior), (other_counts, 1 - prior))
    )
    return candidates[
        np.argsort(-llr, kind="stable")[
            : min(_CLASS_WORDS, (llr > _MIN_EVIDENCE).sum())
        ]
    ]


def _extract_features(savings: Ragged, min_saving: int) -> np.ndarray:
    """Build each text's features: an intercept, and the scaled rate and count of flagged windows.

    Only the segment with the most flagged windows is used, so a long harmless text cannot dilute a toxic passage.
    """
    cum_flagged = bounds_of(savings.values >= min_saving)
    rows = savings.rows
    segment_ends = np.minimum(
        np.arange(len(rows)) + _WINDOWS_PER_SEGMENT, savings.bounds[rows + 1]
    )
    max_flagged = np.zeros(len(savings.sizes), np.int64)
    np.maximum.at(max_flagged, rows, cum_flagged[segment_ends] - cum_flagged[:-1])
    flagged_rate = max_flagged / (np.minimum(savings.sizes, _WINDOWS_PER_SEGMENT) + 1)
    return np.column_stack(
        [np.ones(len(max_flagged)), 4 * np.sqrt(flagged_rate), np.log1p(max_flagged)]
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, penalty: float = 0.3
) -> tuple[float, np.ndarray]:
    """Fit an L2-regularised logistic regression with damped Newton steps and return its log loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(60):
        predicted = sigmoid(features @ weights)
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + penalty * np.eye(len(weights))
        weights += 0.5 * np.linalg.solve(
            hessian, features.T @ (labels - predicted) - penalty * weights
        )
    return (
        float(np.logaddexp(0, np.where(labels, -1, 1) * (features @ weights)).sum()),
        weights,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(3, 1)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return build_score_report(
        docs, toxicity_score(spark, model), held_out, REJECTION_THRESHOLD
    )
