"""Restore the original CSV files from an archive table of raw records."""

import shutil
import uuid
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from tallygrid.schemas import BIGINT, STRING, build_schema
from tallygrid.scratch import new_scratch_path
from tallygrid.session import add_package_to_worker_path, get_shuffle_partitions
from tallygrid.sources.csv_files import natural_order
from tallygrid.storage import FileSystem, resolve_uri

# One row per record, without its line terminator. The lowest record_no in each file is the header.
ARCHIVE_SCHEMA = build_schema(file_id=BIGINT, record_no=BIGINT, csv_text=STRING)


def restore_files(
    archive_df: DataFrame,
    output_dir: str,
    name_of: Callable[[int], str] = "{}.csv".format,
) -> None:
    """Restore each archived file byte for byte into a new directory, naming it ``name_of(file_id)``.

    Records are sorted and written in evenly sized range partitions, regardless of their source file.
    The only per-file work is concatenating the resulting part files.
    """
    spark = archive_df.sparkSession
    dst_fs = FileSystem(archive_df.sparkSession, output_dir)
    if dst_fs.exists(output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    dst_fs.make_folder(output_dir)
    parts_dir = new_scratch_path(spark, "file-parts")
    sorted_df = archive_df.orderBy("file_id", "record_no").select("file_id", "csv_text")
    sorted_df.write.partitionBy("file_id").text(
        parts_dir, compression="none", lineSep="\n"
    )

    add_package_to_worker_path(spark)
    concat = partial(
        _concatenate_part_files,
        FileSystem(spark, parts_dir).qualified(parts_dir),
        dst_fs.qualified(output_dir),
        name_of,
    )
    file_ids_df = (
        archive_df.select("file_id")
        .distinct()
        .repartition(get_shuffle_partitions(spark))
    )
    file_ids_df.mapInArrow(concat, file_ids_df.schema).write.format("noop").mode(
        "append"
    ).save()


def _concatenate_part_files(
    parts_uri: str,
    folder_uri: str,
    name_of: Callable[[int], str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    (src_fs, parts_dir), (dst_fs, output_dir) = resolve_uri(parts_uri), resolve_uri(
        folder_uri
    )
    for batch in batches:
        for file_id in batch["file_id"].to_pylist():
            entries = src_fs.get_file_info(
                fs.FileSelector(f"{parts_dir}/file_id={file_id}")
            )
            part_paths = [
                entry.path for entry in entries if entry.base_name.startswith("part-")
            ]
            # Write to a temporary path and rename, so a failed task never exposes a partial file to readers.
            temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
            with dst_fs.open_output_stream(temp_path) as output_stream:
                for path in sorted(part_paths, key=natural_order):
                    with src_fs.open_input_stream(path) as input_stream:
                        shutil.copyfileobj(input_stream, output_stream, 1 << 22)
            dst_fs.move(temp_path, f"{output_dir}/{name_of(file_id)}")
        yield batch
