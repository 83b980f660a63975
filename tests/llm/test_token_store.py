"""Tests that token IDs from the tokenizer round-trip through the token store unchanged."""

import zlib
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from tallygrid.llm.token_store import TokenStore
from tests.llm.texts import documents, sorted_tuples, make_edge_case_rows, prose

ROWS = [
    *((doc_id, prose(30, doc_id)) for doc_id in range(400, 0, -1)),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def store(spark, byte_bpe, tmp_path_factory) -> TokenStore:
    store = TokenStore(spark, str(tmp_path_factory.mktemp("tokens") / "a store"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    store.write(documents(spark, ROWS), byte_bpe.path, end_id=2, dictionary_bytes=4096)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return store


def test_round_trip_across_multiple_shards(store, byte_bpe):
    rows = sorted(store.read().collect(), key=lambda row: row.start)
    assert len(list(Path(store.folder, "shards").glob("*.bin"))) > 1
    assert sorted_tuples((row.doc_id, row.ids) for row in rows) == sorted_tuples(
        (doc_id, [*byte_bpe.ids(text), 2]) for doc_id, text in ROWS
    )
    assert [row.doc_id for row in rows] == [
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]
    assert all(
        (row.n_tokens, row.ids_crc32)
        == (len(row.ids), zlib.crc32(np.array(row.ids, "<u4")))
        for row in rows
    )


def test_random_access_reads_and_dictionary_compression(store, byte_bpe):
    # Simulate an orphaned partial shard from a failed task attempt.
    Path(store.folder, "shards", "00000000-999999.bin").write_bytes(b"half a shard")
    rows = store.read([7, 8, 300]).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        n: [*byte_bpe.ids(prose(30, n)), 2] for n in (7, 8, 300)
    }
    assert all(
        row.stored_bytes < 0.8 * len(zstandard.compress(np.array(row.ids, "<u2")))
        for row in rows
    )


def test_write_raises_if_directory_exists(spark, store, byte_bpe):
    with pytest.raises(FileExistsError):
        store.write(documents(spark, []), byte_bpe.path, end_id=2)


def test_supports_ids_above_uint16_and_rejects_mismatched_dictionary(
    spark, byte_bpe, tmp_path
):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, [(1, "hi")]), byte_bpe.path, end_id=70_000)
    assert store.read().first().ids == [*byte_bpe.ids("hi"), 70_000]
    (tmp_path / "store" / "dictionary.zstd").write_bytes(b"some other dictionary")
    with pytest.raises(PythonException, match="not written with the dictionary"):
        store.read().collect()


def test_empty_table(spark, byte_bpe, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, []), byte_bpe.path, end_id=2)
    assert store.read().collect() == []
