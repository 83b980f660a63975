"""Helpers to read a corpus, process it in size-bounded Arrow batches, and materialize intermediate results."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallygrid.llm.worker import cleanup_after_task, release_freed_memory
from tallygrid.scratch import new_scratch_path
from tallygrid.session import add_package_to_worker_path, get_shuffle_partitions

# Bytes of text that a task processes at once. Its working arrays use about twenty times as much memory.
BATCH_BYTES = 4 << 20
_TASK_BYTES = (2 << 20, 128 << 20)
_LARGE_INPUT_BYTES = 1 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A batch of results that maps column names to lists, NumPy arrays or Arrow arrays.
Columns = dict[str, object]


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def valid_utf8_text(column: str = "text") -> Column:
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_key() -> Column:
    """Return a 128-bit digest of the text, used as a join key because ids may be null or duplicated."""
    return unhex(substring(sha2(valid_utf8_text(), 256), 1, 32))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), valid_utf8_text().alias("text")
    )


def total(rows: DataFrame, column: Column | str) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the shuffle partition count, clamped so that tasks get neither too little nor too much text."""
    max_tasks, min_tasks = (math.ceil(n_bytes / size) for size in _TASK_BYTES)
    return max(1, min_tasks, min(max_tasks, get_shuffle_partitions(spark)))


def bounded_sample(
    rows: DataFrame, max_rows: int, key: str, condition: Column | None = None
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by hashing ``key``."""
    fraction = 1.25 * max_rows / max(rows.count(), 1)
    uniform_hash = pmod(xxhash64(lit("sample"), key), lit(1 << 52)) / (1 << 52)
    sampled = rows.where(
        uniform_hash < fraction
        if condition is None
        else (uniform_hash < fraction) & condition
    )
    return sampled.orderBy(uniform_hash, xxhash64(*rows.columns)).limit(max_rows)


def stage(rows: DataFrame, label: str, compression: str = "zstd") -> DataFrame:
    """Materialize ``rows`` as Parquet in shared scratch storage and let Spark clean up upstream shuffle files."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a batch into slices that exceed ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_slices(batch["text"], max_bytes)
    )


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``func`` with ``mapInArrow``, converting the column dicts it yields to ``schema``."""
    add_package_to_worker_path(rows.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches):
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        cleanup_after_task()

    return rows.mapInArrow(run, schema)


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    return map_partitions(rows, lambda batches: map(func, batches), schema)


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches that are split to limit the size of their ``text`` column."""
    return map_partitions(
        rows, lambda batches: map(func, split_batches(batches)), schema
    )


def map_groups(
    rows: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must choose keys that bound the group size."""
    add_package_to_worker_path(rows.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(group):
        result = pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])
        if group.nbytes > _LARGE_INPUT_BYTES:
            release_freed_memory()
        return result

    return rows.groupBy(*keys).applyInArrow(run, schema)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[..., object],
    return_type: str,
    *input_columns: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF over size-bounded batches. The first input column must be the text."""
    add_package_to_worker_path(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        outputs = (
            func(*(column[chunk] for column in columns))
            for chunk in text_slices(columns[0])
        )
        result = pa.chunked_array(
            [_to_arrow_array(output, arrow_type) for output in outputs], arrow_type
        ).combine_chunks()
        if columns[0].nbytes > _LARGE_INPUT_BYTES:
            release_freed_memory()
        return result

    return arrow_udf(run, return_type)(*input_columns)


def rows_to_columns(rows: list[tuple], *names: str) -> Columns:
    return {
        name: [row[position] for row in rows] for position, name in enumerate(names)
    }


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """Iterate over rows as dicts of Arrow scalars. Intended for rows that each carry a large payload."""
    return (
        dict(zip(batch.schema.names, values))
        for batch in batches
        for values in zip(*batch.columns)
    )


def _to_arrow_array(values: object, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )
