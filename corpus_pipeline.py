"""Pipeline from raw documents to packed training sequences; part of the ``tallygrid.llm`` subpackage.

Each stage takes the Spark session, the previous stage's output and the corpus directory, which
also contains ``labels`` and ``benchmark``. All stages except the last preserve the input columns.
Rows with a null id or null or empty text pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.llm.contamination import drop_contaminated
from tallygrid.llm.corpus import read_corpus_table, stage
from tallygrid.llm.jaccard import JaccardJoin
from tallygrid.llm.packing import pack_documents
from tallygrid.llm.sanitisation import sanitise
from tallygrid.llm.tokenizer import resolve_tokenizer_path
from tallygrid.llm.toxicity import drop_toxic, train_toxicity_model
from tallygrid.llm.training import in_fold


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. ``toxicity_scores`` reports the same model's held-out accuracy.

    The model is trained on the labeled documents in ``sf_dir``, so ``docs`` can be any new batch.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").where(~in_fold(3, 1))
    return drop_toxic(
        docs, train_toxicity_model(read_corpus_table(spark, sf_dir), labels)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per connected component, at 80% Jaccard similarity on five-word shingles."""
    return JaccardJoin(shingle_words=5, min_percent=80).drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers (PII) and terms that reveal them. No rows are dropped."""
    return sanitise(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with their ids, into 4,096-token sequences."""
    return pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2, capacity=4096
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory and reading it back."""
    docs = read_corpus_table(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
