"""List the files in a delivery and divide them into byte-range input splits."""

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tallygrid.session import get_shuffle_partitions
from tallygrid.sources.csv_scan import COMPRESSED_SUFFIXES
from tallygrid.storage import FileSystem, resolve_uri

_MIN_SPLIT_BYTES = 8 << 20
_MAX_SPLIT_BYTES = 128 << 20
_SPLITS_SCHEMA = pa.schema(
    {"split": pa.int64(), "file": pa.string(), "start": pa.int64(), "end": pa.int64()}
)


class ListedFile(NamedTuple):
    uri: str
    # None if the path does not exist.
    size: int | None


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> list[ListedFile]:
    """Recursively list the files at or under ``paths``, without duplicates.

    Paths are literal, not globs, and explicitly named files are always included. Within a directory,
    names starting with ``_`` or ``.`` are skipped as marker files or incomplete uploads. Input order is
    preserved, and each directory is listed in natural sort order, so ``9.csv`` precedes ``10.csv``.
    """
    uris = (
        FileSystem(spark, path).qualified(path)
        for path in ([paths] if isinstance(paths, str) else paths)
    )
    return list(dict.fromkeys(file for uri in uris for file in _walk_files(uri)))


def split_files(
    spark: SparkSession, files: Sequence[ListedFile], split_bytes: int | None
) -> tuple[DataFrame, int]:
    """Return a DataFrame of byte ranges, numbered by ``split`` and distributed across tasks, and the split count."""
    shuffle_partitions = get_shuffle_partitions(spark)
    total_bytes = sum(file.size or 0 for file in files)
    split_size = split_bytes or min(
        max(total_bytes // shuffle_partitions, _MIN_SPLIT_BYTES), _MAX_SPLIT_BYTES
    )
    splits = [
        (file.uri, *bounds)
        for file in files
        for bounds in _byte_ranges(file, split_size)
    ]
    rows = [
        dict(zip(_SPLITS_SCHEMA.names, (split_id, *split)))
        for split_id, split in enumerate(splits)
    ]
    num_tasks = max(
        1,
        min(
            len(splits),
            max(shuffle_partitions, math.ceil(total_bytes / _MAX_SPLIT_BYTES)),
        ),
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, _SPLITS_SCHEMA)
    ).repartition(num_tasks), len(splits)


def _byte_ranges(file: ListedFile, split_size: int) -> list[tuple[int, int | None]]:
    if not file.size or file.uri.endswith(COMPRESSED_SUFFIXES):
        return [(0, None)]
    return [(start, start + split_size) for start in range(0, file.size, split_size)]


def _walk_files(uri: str) -> Iterator[ListedFile]:
    filesystem, path = resolve_uri(uri)
    file_info = filesystem.get_file_info(path)
    if file_info.type != fs.FileType.Directory:
        yield ListedFile(uri, file_info.size)
        return
    entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    sizes = {
        entry.path.removeprefix(path): entry.size for entry in entries if entry.is_file
    }
    for relative_path in sorted(sizes, key=natural_order):
        if not re.search("/[_.]", relative_path):
            yield ListedFile(uri + relative_path, sizes[relative_path])


def natural_order(path: str) -> tuple:
    """Return a natural sort key. Digit sequences, and negative numbers at the start of a name, sort numerically."""
    parts = re.split("((?:(?<=/)-)?[0-9]+)", path)
    return [int(part) if index % 2 else part for index, part in enumerate(parts)], path
