"""On-disk token id storage, with each document compressed separately using a shared zstandard dictionary.

Short documents compress poorly on their own, and compressing many together makes random access expensive.
A dictionary trained on serialised id arrays captures patterns shared across documents, so a
reader can seek to one document and decompress nothing else. A store is a folder containing:

- ``dictionary.zstd``: the dictionary; empty if there was too little training data.
- ``shards/*.bin``: a header (``TGID``, bytes per id, the dictionary's SHA-256), then one zstandard
  frame of little-endian ids per document, in ascending ``doc_id`` order.
- ``index/``: Parquet with each document's ``shard``, byte ``offset``, ``n_bytes``, ``n_tokens`` and
  token offset within the shard (``tokens_before``).
- ``manifest/``: Parquet with each shard's ``first_token`` and ``dictionary_sha256``; written last.

Every task attempt writes a uniquely named shard and only committed attempts appear in the index, so
orphaned files from failed or speculative attempts are never read.
"""

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from tallygrid.llm.corpus import (
    Columns,
    bounded_sample,
    select_id_and_text,
    map_partitions,
    map_texts,
    read_corpus_table,
    split_batches,
)
from tallygrid.llm.tokenizer import (
    ENCODING_BYTES,
    compute_checksums,
    load_encoder,
    resolve_tokenizer_path,
)
from tallygrid.llm.words import Ragged, bounds_of
from tallygrid.operators.skew import join_lookup
from tallygrid.scratch import new_scratch_path
from tallygrid.storage import FileSystem, resolve_uri

_HEADER = struct.Struct("<4sB32s")
_MAGIC = b"TGID"
_COMPRESSION_LEVEL = 3
# Longer documents compress well on their own and gain little from a dictionary, so they are excluded from training.
_SHORT_TEXT_BYTES = 8192
_TOKENS_PER_BATCH = 2 << 20
_INDEX_SCHEMA = "doc_id long, shard string, offset long, n_bytes long, n_tokens long, tokens_before long"
_MANIFEST_SCHEMA = "shard string, first_token long, dictionary_sha256 string"
_DOCUMENT_SCHEMA = (
    "doc_id long, start long, n_tokens long, ids_crc32 long, stored_bytes long"
)


@dataclass(frozen=True)
class TokenStore:
    """A token store in ``folder``, on a file system accessible to both Spark and Arrow."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        dictionary_bytes: int = 64 << 10,
        max_training_docs: int = 1000,
    ) -> None:
        """Encode every document, append ``end_id`` and store the ids. The folder must not exist yet.

        The dictionary is trained on at most ``max_training_docs`` documents. A null or empty text
        is stored as just ``end_id``. Rows are sorted by ``doc_id`` with nulls last, and ties are broken
        by a hash of the text. Duplicate rows are preserved.
        """
        fs = FileSystem(self.spark, self.folder)
        if fs.exists(self.folder):
            raise FileExistsError(f"{self.folder} exists already")
        fs.make_folder(f"{self.folder}/shards")
        docs = select_id_and_text(docs)
        vocab_size = max(
            load_encoder(tokenizer_path).tokenizer.get_vocab_size(), end_id + 1
        )
        serialiser = _Serialiser(
            tokenizer_path, end_id, id_bytes=2 if vocab_size <= 1 << 16 else 4
        )

        sample = bounded_sample(
            docs, max_training_docs, "doc_id", octet_length("text") <= _SHORT_TEXT_BYTES
        )
        dictionary = _train_dictionary(sample, serialiser, dictionary_bytes)
        with _open_output_stream(f"{self._uri}/dictionary.zstd") as file:
            file.write(dictionary)

        sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
        sorted_docs = docs.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        index = map_partitions(
            sorted_docs,
            partial(_write_shard, self._uri, serialiser, dictionary),
            _INDEX_SCHEMA,
        )
        index.write.parquet(f"{self.folder}/index")

        shard_sizes = self.index().groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        shard_sizes.select(
            "shard",
            (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias(
                "first_token"
            ),
            lit(hashlib.sha256(dictionary).hexdigest()).alias("dictionary_sha256"),
        ).write.parquet(f"{self.folder}/manifest")

    def index(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read(
        self, doc_ids: list[int] | None = None, with_ids: bool = True
    ) -> DataFrame:
        """Read and decompress all documents, or only those in ``doc_ids``.

        Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens``, ``ids_crc32``, ``stored_bytes``
        and, if ``with_ids`` is set, ``ids``. Fails if a shard was written with a different dictionary.
        """
        index = (
            self.index()
            if doc_ids is None
            else self.index().where(col("doc_id").isin(doc_ids))
        )
        manifest = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )
        start = (col("first_token") + col("tokens_before")).alias("start")
        entries = join_lookup(index, manifest, ["shard"]).select(
            "doc_id", "shard", "offset", "n_bytes", start
        )
        # The index is much smaller than the shard data, so its size must not determine the number of tasks.
        entries = entries.repartitionByRange(
            max(manifest.count(), 1), "start"
        ).sortWithinPartitions("start")
        return map_partitions(
            entries,
            partial(_read_frames, self._uri),
            _DOCUMENT_SCHEMA + ", ids array<int>" * with_ids,
        )

    @property
    def _uri(self) -> str:
        return FileSystem(self.spark, self.folder).qualified(self.folder)


@dataclass(frozen=True)
class _Serialiser:
    tokenizer_path: str
    end_id: int
    id_bytes: int

    def __call__(self, texts: pa.Array) -> Ragged:
        ids = load_encoder(self.tokenizer_path).encode(texts, self.end_id)
        return Ragged(ids.values.astype(f"<u{self.id_bytes}"), ids.bounds)


def _train_dictionary(
    sample: DataFrame, serialise: _Serialiser, dictionary_bytes: int
) -> bytes:
    serialised_ids = map_texts(
        sample,
        lambda batch: {"ids": [ids.tobytes() for ids in serialise(batch["text"])]},
        "ids binary",
    )
    samples = serialised_ids.toArrow()["ids"].to_pylist()
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=64, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_shard(
    folder: str,
    serialise: _Serialiser,
    dictionary: bytes,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return
    task_context = TaskContext.get()
    shard = f"{task_context.partitionId():08d}-{task_context.taskAttemptId()}.bin"
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    with _open_output_stream(f"{folder}/shards/{shard}") as file:
        file.write(
            _HEADER.pack(
                _MAGIC, serialise.id_bytes, hashlib.sha256(dictionary).digest()
            )
        )
        n_tokens = 0
        for batch in split_batches(chain([first_batch], batches), ENCODING_BYTES):
            id_arrays = serialise(batch["text"])
            frames = [compressor.compress(ids) for ids in id_arrays]
            frame_sizes = np.array([len(frame) for frame in frames])
            yield {
                "doc_id": batch["doc_id"],
                "shard": [shard] * len(frames),
                "offset": file.tell() + bounds_of(frame_sizes)[:-1],
                "n_bytes": frame_sizes,
                "n_tokens": id_arrays.sizes,
                "tokens_before": n_tokens + id_arrays.bounds[:-1],
            }
            file.write(b"".join(frames))
            n_tokens += len(id_arrays.values)


def _read_frames(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    with _open(f"{folder}/dictionary.zstd") as file:
        dictionary = file.read()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    index = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (shard, _), group in groupby(
        index, lambda entry: (entry["shard"], entry["start"] // _TOKENS_PER_BATCH)
    ):
        entries = list(group)
        with _open(f"{folder}/shards/{shard}") as file:
            magic, id_bytes, digest = _HEADER.unpack(file.read(_HEADER.size))
            if (magic, digest) != (_MAGIC, hashlib.sha256(dictionary).digest()):
                raise ValueError(
                    f"Shard {shard} was not written with the dictionary of {folder}"
                )
            id_arrays = [
                np.frombuffer(decompressor.decompress(frame), f"<u{id_bytes}")
                for frame in _fetch_frames(file, entries)
            ]
        ids = Ragged(
            np.concatenate(id_arrays).astype(np.int32),
            bounds_of([len(array) for array in id_arrays]),
        )
        yield {
            "doc_id": [entry["doc_id"] for entry in entries],
            "start": [entry["start"] for entry in entries],
            "n_tokens": ids.sizes,
            "ids_crc32": compute_checksums(ids),
            "stored_bytes": [entry["n_bytes"] for entry in entries],
            "ids": ids.to_arrow(),
        }


def _fetch_frames(file: pa.NativeFile, entries: list[dict]) -> Iterator[bytes]:
    """Yield the frame for each index entry, coalescing adjacent frames into a single read."""
    offsets, sizes = (
        np.array([entry[name] for entry in entries]) for name in ("offset", "n_bytes")
    )
    split_points = np.flatnonzero(offsets[1:] != (offsets + sizes)[:-1]) + 1
    for run_offsets, run_sizes in zip(
        np.split(offsets, split_points), np.split(sizes, split_points)
    ):
        yield from Ragged(
            file.read_at(run_sizes.sum(), run_offsets[0]), bounds_of(run_sizes)
        )


def _open_output_stream(uri: str) -> pa.NativeFile:
    fs, path = resolve_uri(uri)
    return fs.open_output_stream(path, compression=None)


def _open(uri: str) -> pa.NativeFile:
    fs, path = resolve_uri(uri)
    return fs.open_input_file(path)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the token ids of all documents, then read back each document's offset, length and checksum."""
    store = TokenStore(spark, new_scratch_path(spark, "token-store"))
    store.write(
        read_corpus_table(spark, data_dir),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
    )
    return store.read(with_ids=False)
