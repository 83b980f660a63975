"""Parse CSV records from an arbitrary byte range of a file.

Parsing follows Python's ``csv`` module with strict UTF-8 decoding. Fields are comma-delimited. A quote
opens a quoted field only at the start of the field, and quoted fields may contain commas, line breaks
and doubled quotes. Records end in LF, CRLF or CR, which may be mixed within a file. Nothing is trimmed,
not even a byte order mark.

Spark's reader cannot split files with multiline fields, and it infers one line terminator per file.
Here each task finds the record boundaries of its split independently, so file size only affects the
number of tasks.
"""

import csv
import io
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa

from tallygrid.storage import resolve_uri

# Exceeding either limit makes a file unreadable. Without them, an unclosed quote could exhaust a task's memory.
MAX_FIELD_CHARS = 1 << 20
MAX_LINE_CHARS = 16 * MAX_FIELD_CHARS
COMPRESSED_SUFFIXES = (".gz", ".bz2", ".lz4", ".zst")

_PROBE_BYTES = 1 << 14
_STRETCH_CHARS = 1 << 20
_LINE_END = re.compile(rb"[\r\n]")
_QUOTED_TEXT = re.compile(rb'(?:[^"]++|"")*+')
# Matches unquoted text, mid-field quotes and complete quoted fields; stops at an unclosed quoted field.
_UP_TO_OPEN_FIELD = re.compile(rb'(?:[^"]++|(?<![,\r\n])"|"(?:[^"]++|"")*+")*+')


def read_records(
    uri: str, start: int = 0, end: int | None = None
) -> Iterator[list[str]]:
    """Yield the records that start in a byte range, including empty ones. If ``end`` is None, read the whole file."""
    filesystem, path = resolve_uri(uri)
    if end is None:
        with filesystem.open_input_stream(path) as stream:
            yield from _parse_records(stream)
    else:
        with filesystem.open_input_file(path) as file:
            aligned_start = _find_record_start(file, start)
            aligned_end = _find_record_start(file, end)
            yield from _parse_records(
                file.get_stream(aligned_start, max(aligned_end - aligned_start, 0))
            )


def _parse_records(stream: pa.NativeFile) -> Iterator[list[str]]:
    csv.field_size_limit(MAX_FIELD_CHARS)
    chunks = _iter_line_aligned_chunks(io.TextIOWrapper(stream, "utf-8", newline=""))
    return csv.reader(
        chain.from_iterable(io.StringIO(chunk, newline="") for chunk in chunks)
    )


def _iter_line_aligned_chunks(text: io.TextIOBase) -> Iterator[str]:
    """Yield chunks of text that end on line boundaries."""
    while chunk := text.read(_STRETCH_CHARS):
        rest_of_line = text.readline(MAX_LINE_CHARS + 1)
        line_start = max(chunk.rfind("\n"), chunk.rfind("\r")) + 1
        if len(chunk) - line_start + len(rest_of_line) > MAX_LINE_CHARS:
            raise csv.Error(f"line longer than {MAX_LINE_CHARS} characters")
        yield chunk + rest_of_line


def _find_record_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first record boundary at or after ``offset``, or the file size if there is none."""
    line_start = _find_line_start(file, offset)
    while 0 < line_start < file.size() and _is_inside_quotes(file, line_start):
        rest_of_field = _QUOTED_TEXT.match(
            file.read_at(4 * MAX_FIELD_CHARS, line_start)
        )
        line_start = _find_line_start(file, line_start + rest_of_field.end() + 1)
    return line_start


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    if not offset:
        return 0
    for probe_offset in range(offset - 1, file.size(), _PROBE_BYTES):
        if line_end := _LINE_END.search(file.read_at(_PROBE_BYTES, probe_offset)):
            return probe_offset + line_end.end()
    return file.size()


def _is_inside_quotes(file: pa.NativeFile, line_start: int) -> bool:
    """Return whether the line at ``line_start`` continues a quoted field.

    An earlier line either starts a record or continues a quoted field. Parse forward under both
    assumptions, increasing the lookback until they agree or one exceeds the field size limit.
    """
    lookback_bytes = _PROBE_BYTES
    while True:
        scan_start = _find_line_start(file, max(line_start - lookback_bytes, 0))
        chunk = file.read_at(line_start - scan_start, scan_start)
        candidates = [b"\n" + chunk, b'\n"' + chunk] if scan_start else [b"\n" + chunk]
        unclosed_lengths = (
            len(text) - _UP_TO_OPEN_FIELD.match(text).end() for text in candidates
        )
        quote_states = {
            num_bytes > 0
            for num_bytes in unclosed_lengths
            if num_bytes <= 4 * MAX_FIELD_CHARS + 1
        }
        if len(quote_states) < 2:
            return True in quote_states
        lookback_bytes *= 17
