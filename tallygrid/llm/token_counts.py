"""Exact token counts, with large documents encoded in parallel as overlapping chunks.

A chunk's first and last tokens may differ from those of the full text, so adjacent chunks are
merged inside their overlap, at a boundary where both encodings

- start a new pre-token at the same offset, away from either chunk's edge, and
- have the same ids for the complete pre-tokens before and after it.

Such a boundary is stable: the model never merges across pre-tokens, and the pre-tokeniser has no
lookbehind past a boundary, so from there the right chunk is encoded the same way as the full text.
If any overlap has no such boundary, the document is re-encoded with a larger overlap.
"""

import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    every,
    lead,
    map_keys,
    octet_length,
    try_element_at,
    when,
)
from tokenizers import Encoding

from tallygrid.llm.corpus import (
    Columns,
    rows_to_columns,
    select_id_and_text,
    map_texts,
    read_corpus_table,
    stage,
    apply_text_udf,
    text_key,
)
from tallygrid.llm.tokenizer import load_encoder, resolve_tokenizer_path
from tallygrid.operators.skew import join_lookup
from tallygrid.session import get_shuffle_partitions

_OVERLAP_GROWTH_FACTOR = 8
# ``head`` and ``tail`` map each boundary in a chunk's two overlaps to the number of preceding tokens in the chunk.
_ENCODED_CHUNK_SCHEMA = (
    "key binary, chunk int, n_tokens long, head map<long, int>, tail map<long, int>"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, as if each text were encoded in one call.

    A null or empty text has no tokens. A text that fits in one chunk is counted without a shuffle;
    one without any stable boundary falls back to a single chunk. Duplicate rows are preserved.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and at most a chunk")
    docs = select_id_and_text(docs).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    needs_chunking = col("n_bytes") > chunk_chars + overlap_chars
    token_count = apply_text_udf(
        docs.sparkSession,
        lambda texts: load_encoder(tokenizer_path).count(texts),
        "long",
        docs.text,
    )
    small_doc_counts = docs.where(~needs_chunking).select(
        "doc_id", "n_bytes", token_count.alias("n_tokens")
    )

    large_docs = docs.where(needs_chunking).withColumn("key", text_key())
    aligned_counts = _count_until_aligned(
        large_docs.select("key", "text"), tokenizer_path, chunk_chars, overlap_chars
    )
    large_doc_counts = join_lookup(
        large_docs.drop("text"), reduce(DataFrame.union, aligned_counts), ["key"]
    )
    return small_doc_counts.unionByName(large_doc_counts.drop("key"))


def _count_until_aligned(
    texts: DataFrame, tokenizer_path: str, stride: int, overlap: int
) -> Iterator[DataFrame]:
    """Yield token counts for texts whose chunks align, retrying the rest with a larger overlap."""
    while True:
        chunks = map_texts(
            texts,
            partial(_split_into_chunks, stride, overlap),
            "key binary, chunk int, text string",
        )
        repartitioned = chunks.repartition(get_shuffle_partitions(texts.sparkSession))
        encoded = map_texts(
            repartitioned,
            partial(_encode_chunks, tokenizer_path, stride, overlap),
            _ENCODED_CHUNK_SCHEMA,
        )
        counts = stage(_merge_chunk_counts(encoded), "spliced-counts")
        yield counts.where("aligned").select("key", "n_tokens")
        unaligned = counts.where("NOT aligned").select("key")
        if unaligned.isEmpty():
            return
        texts = join_lookup(texts, unaligned, ["key"], "left_semi")
        overlap *= _OVERLAP_GROWTH_FACTOR
        stride = max(stride, overlap)


def _split_into_chunks(stride: int, overlap: int, batch: pa.RecordBatch) -> Columns:
    chunks = [
        (key, chunk_index, text[start : start + stride + overlap])
        for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist())
        for chunk_index, start in enumerate(
            range(0, max(len(text) - overlap, 1), stride)
        )
    ]
    return rows_to_columns(chunks, "key", "chunk", "text")


def _encode_chunks(
    tokenizer_path: str, stride: int, overlap: int, batch: pa.RecordBatch
) -> Columns:
    tokenizer = load_encoder(tokenizer_path).tokenizer
    # A chunk edge may split a special token, whose fragments are then encoded as ordinary words.
    margin = max(
        (len(token.content) for token in tokenizer.get_added_tokens_decoder().values()),
        default=1,
    )
    rows = []
    for text in batch["text"].to_pylist():
        encoding = tokenizer.encode(text, add_special_tokens=False)
        head, tail = (
            _find_boundaries(encoding, origin, margin, overlap - margin)
            for origin in (0, stride)
        )
        rows.append((len(encoding), head, tail))
    return {
        "key": batch["key"],
        "chunk": batch["chunk"],
        **rows_to_columns(rows, "n_tokens", "head", "tail"),
    }


def _find_boundaries(
    encoding: Encoding, origin: int, low: int, high: int
) -> list[tuple[int, int]]:
    """Find the boundaries between complete pre-tokens located ``low`` to ``high`` characters after ``origin``.

    Returns (key, token index) pairs. Each key packs the boundary's offset and a checksum of the ids on both sides.
    """
    token_indices = range(len(encoding))
    start, end = (
        bisect_left(token_indices, (origin + bound,), key=encoding.token_to_chars)
        for bound in (low, high)
    )
    token_to_word = encoding.token_to_word
    token_to_chars = encoding.token_to_chars
    ids = encoding.ids
    word_starts = [
        index
        for index in token_indices[max(start, 1) : end]
        if token_to_word(index) != token_to_word(index - 1)
    ]
    boundaries = {}
    for prev_start, index, next_start in zip(
        word_starts, word_starts[1:], word_starts[2:]
    ):
        offset = token_to_chars(index)[0]
        if token_to_chars(index - 1)[1] <= offset:
            boundaries[
                (offset - origin) << 32
                | zlib.crc32(
                    np.array([index - prev_start, *ids[prev_start:next_start]])
                )
            ] = index
    return list(boundaries.items())


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum the chunk token counts for each text without double-counting the overlaps."""
    next_head = lead("head").over(Window.partitionBy("key").orderBy("chunk"))
    chunk_pairs = chunks.dropDuplicates(["key", "chunk"]).withColumn(
        "next_head", next_head
    )
    boundary = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    net_tokens = try_element_at("tail", boundary) - try_element_at(
        "next_head", boundary
    )
    contribution = when(col("next_head").isNull(), col("n_tokens")).otherwise(
        net_tokens
    )
    return chunk_pairs.groupBy("key").agg(
        F.sum(contribution).alias("n_tokens"),
        every(contribution.isNotNull()).alias("aligned"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds a 2,048-token context window."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir), resolve_tokenizer_path("word_bpe_49k.json")
    )
    return counts.withColumn("over_limit", col("n_tokens") > 2048)
