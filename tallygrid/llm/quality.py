"""Classify document quality with gradient-boosted trees over vocabulary-independent text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tallygrid.llm.boosting import BoostedTrees
from tallygrid.llm.corpus import (
    Columns,
    map_texts,
    read_corpus_table,
    apply_text_udf,
    valid_utf8_text,
)
from tallygrid.llm.training import (
    in_fold,
    sample_labelled_documents,
    build_score_report,
)
from tallygrid.llm.words import Ragged, Words, shingles, utf8_bytes

_SENTENCE_ENDS = list(b".!?")
_BYTE_CLASSES = {
    "lower_case": range(ord("a"), ord("z") + 1),
    "upper_case": range(ord("A"), ord("Z") + 1),
    "digit": b"0123456789",
    "punctuation": b".,;:?'\"()-",
    "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": range(0x80, 0x100),
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        255,
    )
    for byte in range(256)
)


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute size, character class, word shape and repetition features per text. Ratios over empty input are 0."""
    data, offsets = utf8_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    words = Words.between_spaces(texts)
    lines = Words.lines(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    first_bytes = data[words.starts]
    repeats_previous = hashes.values == np.roll(hashes.values, 1)
    repeats_previous[words.bounds[:-1][words.counts > 0]] = False

    def mean(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return Ragged(values, bounds).sums() / np.maximum(np.diff(bounds), 1)

    def duplicate_ratio(items: Ragged) -> np.ndarray:
        return (items.sizes - items.distinct().sizes) / np.maximum(items.sizes, 1)

    return {
        "n_bytes": np.diff(offsets),
        "n_words": words.counts,
        "n_lines": lines.counts,
        **{
            f"{name}_bytes": mean(byte_classes == class_id, offsets)
            for class_id, name in enumerate(_BYTE_CLASSES)
        },
        "word_length": mean(lengths, words.bounds),
        "short_words": mean(lengths <= 3, words.bounds),
        "long_words": mean(lengths >= 15, words.bounds),
        "capitalised_words": mean(
            (first_bytes >= ord("A")) & (first_bytes <= ord("Z")), words.bounds
        ),
        "sentence_ends": mean(
            np.isin(data[words.ends - 1], _SENTENCE_ENDS), words.bounds
        ),
        "echoed_words": mean(repeats_previous, words.bounds),
        "repeated_words": duplicate_ratio(hashes),
        "repeated_phrases": duplicate_ratio(shingles(hashes, 4)),
        "line_length": mean(lines.ends - lines.starts, lines.bounds),
        "finished_lines": mean(
            np.isin(data[lines.ends - 1], _SENTENCE_ENDS), lines.bounds
        ),
        "repeated_lines": duplicate_ratio(lines.hashes()),
    }


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_training_docs: int = 20_000,
    n_trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
) -> BoostedTrees:
    """Train on at most ``max_training_docs`` labelled documents, computing features on the executors.

    Null labels are ignored. If there are no labels, the model scores every document 0.5.
    """
    feature_names = list(compute_document_statistics(pa.array([""])))

    def extract_features(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            **compute_document_statistics(batch["text"]),
        }

    schema = ", ".join(
        ["doc_id long", "label double", *(f"{name} double" for name in feature_names)]
    )
    sample = map_texts(
        sample_labelled_documents(docs, labels, label, max_training_docs),
        extract_features,
        schema,
    )
    examples = sample.toArrow().sort_by("doc_id")
    features = np.column_stack([examples[name].to_numpy() for name in feature_names])
    return BoostedTrees.fit(
        features, examples["label"].to_numpy(), n_trees, depth, rate
    )


def quality_score(spark: SparkSession, model: BoostedTrees) -> Column:
    """Return the probability that the ``text`` column is high quality. Null text is scored as an empty string."""

    def score(texts: pa.Array) -> np.ndarray:
        return model.predict(
            np.column_stack(list(compute_document_statistics(texts).values()))
        )

    return apply_text_udf(spark, score, "double", valid_utf8_text())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality using a model trained with one of five folds held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return build_score_report(
        docs, quality_score(spark, model), held_out, threshold=0.3
    )
