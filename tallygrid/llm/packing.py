"""Pack documents into training sequences using online sum-of-squares bin packing.

The algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin
packing", 2006) counts the partially filled sequences at each fill level and places each document so as
to minimise the sum of the squared counts. This keeps a wide range of remaining capacities available,
so most sequences are eventually filled exactly by a whole document.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from tallygrid.llm.corpus import (
    Columns,
    select_id_and_text,
    map_partitions,
    read_corpus_table,
    split_batches,
    task_count,
    total,
)
from tallygrid.llm.tokenizer import (
    ENCODING_BYTES,
    compute_checksums,
    load_encoder,
    resolve_tokenizer_path,
)
from tallygrid.llm.words import Ragged, bounds_of

_PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_UNAVAILABLE = 1 << 30


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SumOfSquaresPacker:
    """Online bin packer for one document stream that tracks partially filled sequences by fill level."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)
        # Change in the sum of squares when a sequence leaves or enters each fill level.
        # Empty and full sequences are not counted.
        self._leaving = np.full(capacity + 1, _UNAVAILABLE, np.int32)
        self._entering = np.ones(capacity + 1, np.int32)
        self._leaving[0] = self._entering[capacity] = 0

    def best_level(self, length: int) -> int:
        """Return the lowest-cost fill level at which to add ``length`` tokens, preferring the highest on ties."""
        cost_deltas = (
            self._leaving[: self.capacity - length + 1] + self._entering[length:]
        )
        return self.capacity - length - int(cost_deltas[::-1].argmin())

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a document, splitting it only if it exceeds ``capacity``, and yield any completed sequences."""
        while len(piece.ids) > self.capacity:
            head, piece = piece.cut(self.capacity)
            yield [head]
        level = self.best_level(len(piece.ids))
        sequence = self._windows[level].pop() if level else []
        # Copy the ids so that a buffered piece does not keep its whole batch in memory.
        sequence.append(piece._replace(ids=piece.ids.copy()))
        self._recount(level)
        level += len(piece.ids)
        if level == self.capacity:
            yield sequence
        else:
            self._windows[level].append(sequence)
            self._recount(level)

    def finish(self, allowed_padding: float) -> list[list[Piece]]:
        """Return the sequences still buffered at the end of the stream.

        While total padding exceeds ``allowed_padding`` and is at least ``capacity``, the emptiest sequence
        is redistributed into those with the most free space, which minimises splits.
        """
        sequences = [
            sequence
            for level in sorted(self._windows, reverse=True)
            for sequence in self._windows[level]
        ]
        padding = sum(map(self._gap, sequences))
        completed = []
        while padding > allowed_padding and padding >= self.capacity:
            padding -= self.capacity
            for piece in sequences.pop():
                while len(piece.ids):
                    head, piece = piece.cut(self._gap(sequences[-1]))
                    sequences[-1].append(head)
                    if not self._gap(sequences[-1]):
                        completed.append(sequences.pop())
        return completed + sequences

    def _gap(self, sequence: list[Piece]) -> int:
        return self.capacity - sum(len(piece.ids) for piece in sequence)

    def _recount(self, level: int) -> None:
        if level:
            count = len(self._windows[level])
            self._leaving[level] = 1 - 2 * count if count else _UNAVAILABLE
            self._entering[level] = 1 + 2 * count


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.005,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``, ``start`` in its document, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` (unique but not consecutive), ``offset`` in the sequence and, if
    ``with_ids`` is set, ``ids``. Documents are hashed into partitions of bounded size, each packed
    independently in a deterministic order so that task retries give the same result. Padding per
    partition is less than one sequence, or at most ``max_padding`` times its token count. Null or
    empty text encodes to just ``end_id``. Rows are not deduplicated.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one id")
    docs = select_id_and_text(docs)
    n_partitions = task_count(docs.sparkSession, total(docs, octet_length("text")))
    partitioned = docs.withColumn("turn", xxhash64("doc_id", "text")).repartition(
        n_partitions, "turn"
    )
    pack = partial(_pack_stream, tokenizer_path, end_id, capacity, max_padding)
    return map_partitions(
        partitioned.sortWithinPartitions("turn", "doc_id"),
        pack,
        _PIECE_SCHEMA + ", ids array<int>" * with_ids,
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and the ``piece_lengths`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("filled")
    )
    padding = array_repeat(lit(pad_id), (capacity - col("filled")).cast("int"))
    return sequences.select(
        "sequence_id",
        concat(flatten("pieces.ids"), padding).alias("ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def _pack_stream(
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    max_padding: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    packer = SumOfSquaresPacker(capacity)
    next_id = TaskContext.get().partitionId() << 32
    n_tokens = 0
    for batch in split_batches(batches, ENCODING_BYTES):
        encoded = load_encoder(tokenizer_path).encode(batch["text"], end_id)
        n_tokens += len(encoded.values)
        documents = (
            Piece(doc_id, len(ids), 0, ids)
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded)
        )
        if sequences := [
            sequence for document in documents for sequence in packer.add(document)
        ]:
            yield _windows_to_columns(sequences, next_id)
            next_id += len(sequences)
    if sequences := packer.finish(max_padding * n_tokens):
        yield _windows_to_columns(sequences, next_id)


def _windows_to_columns(sequences: list[list[Piece]], first_id: int) -> Columns:
    doc_ids, doc_tokens, starts, id_arrays = zip(
        *(piece for sequence in sequences for piece in sequence)
    )
    ids = Ragged(
        np.concatenate(id_arrays), bounds_of([len(array) for array in id_arrays])
    )
    positions = Ragged(
        ids.bounds[:-1], bounds_of([len(sequence) for sequence in sequences])
    )
    return {
        "doc_id": doc_ids,
        "start": starts,
        "length": ids.sizes,
        "ids_crc32": compute_checksums(ids),
        "doc_tokens": doc_tokens,
        "sequence_id": first_id + positions.rows,
        "offset": positions.values - positions.values[positions.bounds[positions.rows]],
        "ids": ids.to_arrow(),
    }


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 4,096-token sequences and return the position of each document piece."""
    docs = read_corpus_table(spark, data_dir)
    return pack_documents(
        docs,
        resolve_tokenizer_path("word_bpe_49k.json"),
        end_id=2,
        capacity=4096,
        with_ids=False,
    )
