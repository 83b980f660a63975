"""Compute corpus-wide key frequencies for each block of documents.

Shuffling one row per shingle would move many times the corpus size. Instead, each block sends one request
row per bucket with its distinct keys and pre-aggregated counts, and receives one byte per key in the same order.

With very many buckets, each request would hold only a key or two, and a hot key's bucket would receive a
row from every block. Above ``MAX_FAN_OUT`` buckets, requests therefore use multi-stage aggregation. Each
intermediate node merges the requests from one *lane* (group of blocks) for one coarse bucket and forwards
them to finer buckets. This keeps many keys per row and bounds each task's input without changing the results.

Frequencies are returned as *levels*: 0 for a key that occurs once, otherwise ``ceil(log2(count))``.
The final bucket compares only 32 bits of each key. A collision can only increase a level, so level 0
guarantees that a key is unique, and all blocks receive the same level for the same key.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallygrid.llm.corpus import (
    Columns,
    iter_rows,
    map_groups,
    map_partitions,
    split_batches,
    stage,
    task_count,
    total,
)
from tallygrid.llm.words import Ragged, bounds_of

MAX_FAN_OUT = 8192
# Approximate upper bound on the source text whose keys go to one bucket or intermediate node.
_BUCKET_BYTES = 16 << 20
_REQUEST_SCHEMA = "node long, asker long, keys binary, counts binary"
_RESPONSE_SCHEMA = "node long, asker long, levels binary"


@dataclass(frozen=True)
class Block:
    """A batch of documents and the frequency levels of its distinct keys, in ascending key order."""

    block_id: int
    docs: pa.RecordBatch
    answers: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the frequency level of each key. ``keys`` must be the keys that were counted for this block."""
        return self.answers[np.unique(keys, return_inverse=True)[1]]


def store_blocks(docs: DataFrame) -> DataFrame:
    """Stage the rows as compressed blocks of bounded size: ``block_id``, ``n_bytes`` and ``payload``."""
    return stage(
        map_partitions(
            docs, _serialise_blocks, "block_id long, n_bytes long, payload binary"
        ),
        "blocks",
        "none",
    )


def deserialise_block(payload: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload.as_buffer()).read_next_batch()


def map_with_global_counts(
    blocks: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    process_block: Callable[[Block], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Count keys across all blocks, then apply ``process_block`` to each block.

    ``extract_keys`` must return unsigned 64-bit keys, at most one per word.
    """
    n_bytes = total(blocks, "n_bytes")
    hop = _Hop.first_towards(
        max(4 * task_count(blocks.sparkSession, n_bytes), n_bytes // _BUCKET_BYTES)
    )
    blocks_with_lane = blocks.withColumn(
        "lane", pmod(xxhash64("block_id"), lit(hop.n_lanes))
    )

    def build_requests(row: dict[str, pa.Scalar]) -> Columns:
        keys, counts = np.unique(
            extract_keys(deserialise_block(row["payload"])), return_counts=True
        )
        return hop.ask(row["block_id"].as_py(), row["lane"].as_py(), keys, counts)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in iter_rows(batches):
            levels = _concat_from_bytes(row["answers"].as_py() or [], np.uint8)
            yield from process_block(
                Block(
                    row["block_id"].as_py(), deserialise_block(row["payload"]), levels
                )
            )

    responses = hop.answers(
        map_partitions(
            blocks_with_lane,
            lambda batches: map(build_requests, iter_rows(batches)),
            _REQUEST_SCHEMA,
        )
    )
    ordered_levels = sort_array(collect_list(struct("node", "levels")))["levels"]
    block_levels = responses.groupBy(col("asker").alias("block_id")).agg(
        ordered_levels.alias("answers")
    )
    return map_partitions(
        blocks.join(block_levels, "block_id", "left"), process_partition, schema
    )


@dataclass(frozen=True)
class _Hop:
    """A shuffle stage that routes requests to one node per bucket and lane. The final hop has a single lane."""

    fan_out: int
    n_buckets: int
    n_lanes: int

    @classmethod
    def first_towards(cls, n_buckets: int) -> "_Hop":
        n_hops = math.ceil(math.log(n_buckets, MAX_FAN_OUT))
        fan_out = math.ceil(n_buckets ** (1 / n_hops))
        return cls(fan_out, fan_out, fan_out ** (n_hops - 1))

    def ask(
        self, asker: int, lane: int, keys: np.ndarray, counts: np.ndarray
    ) -> Columns:
        """Build requests for ascending distinct keys. Buckets are key ranges, so each gets a contiguous slice."""
        buckets, sizes = np.unique(
            (keys >> 32) * np.uint64(self.n_buckets) >> 32, return_counts=True
        )
        return {
            "node": buckets.view(np.int64) * self.n_lanes + lane,
            "asker": np.full(len(buckets), asker),
            "keys": _split_to_bytes(keys.astype(self._key_type), sizes),
            "counts": _split_to_bytes(
                np.minimum(counts, 1 << 31).astype(np.uint32), sizes
            ),
        }

    def answers(self, requests: DataFrame) -> DataFrame:
        if self.n_lanes == 1:
            return map_groups(requests, ["node"], self._count, _RESPONSE_SCHEMA)
        next_hop = replace(
            self,
            n_buckets=self.n_buckets * self.fan_out,
            n_lanes=self.n_lanes // self.fan_out,
        )
        responses = next_hop.answers(
            map_groups(
                requests, ["node"], partial(self._pass_on, next_hop), _REQUEST_SCHEMA
            )
        )
        messages = requests.unionByName(
            responses.toDF("replier", "node", "levels"), allowMissingColumns=True
        )
        return map_groups(messages, ["node"], self._pass_back, _RESPONSE_SCHEMA)

    @property
    def _key_type(self) -> type:
        return np.uint32 if self.n_lanes == 1 else np.uint64

    def _merge(self, requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct keys, their total counts and each requested key's index into the distinct keys."""
        keys, inverse_indices = np.unique(
            _concat_from_bytes(requests["keys"].to_pylist(), self._key_type),
            return_inverse=True,
        )
        return (
            keys,
            np.bincount(
                inverse_indices,
                _concat_from_bytes(requests["counts"].to_pylist(), np.uint32),
            ),
            inverse_indices,
        )

    def _count(self, requests: pa.Table) -> Columns:
        _, counts, inverse_indices = self._merge(requests)
        return _build_responses(
            requests, np.ceil(np.log2(counts)).astype(np.uint8)[inverse_indices]
        )

    def _pass_on(self, next_hop: "_Hop", requests: pa.Table) -> Columns:
        node, (keys, counts, _) = requests["node"][0].as_py(), self._merge(requests)
        return next_hop.ask(node, node % self.n_lanes // self.fan_out, keys, counts)

    def _pass_back(self, messages: pa.Table) -> Columns:
        is_response = pc.field("replier").is_valid()
        requests = messages.filter(~is_response)
        responses = messages.filter(is_response).sort_by("replier")
        *_, inverse_indices = self._merge(requests)
        return _build_responses(
            requests,
            _concat_from_bytes(responses["levels"].to_pylist(), np.uint8)[
                inverse_indices
            ],
        )


def _serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for block_id, batch in enumerate(
        split_batches(batches), TaskContext.get().partitionId() << 32
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield {
            "block_id": [block_id],
            "n_bytes": [batch.nbytes],
            "payload": [sink.getvalue().to_pybytes()],
        }


def _build_responses(requests: pa.Table, levels: np.ndarray) -> Columns:
    sizes = pc.binary_length(requests["counts"]).to_numpy() // 4
    return {
        "node": requests["node"],
        "asker": requests["asker"],
        "levels": _split_to_bytes(levels, sizes),
    }


def _split_to_bytes(values: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    return [part.tobytes() for part in Ragged(values, bounds_of(sizes))]


def _concat_from_bytes(parts: list[bytes], dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts), dtype)
