"""Decode Arrow batches of files into Arrow batches of parsed rows."""

import csv
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched
from urllib.parse import quote
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyarrow.fs import FileSystem

from katauti.sources.formats.documents import iter_document_blocks
from katauti.sources.formats.grids import (
    Layout,
    MissingHeadersError,
    iter_csv_rows,
    iter_sheet_rows,
    select_layout_columns,
)

# Exceptions the standard library raises for corrupt archives, and for malformed XML or text.
ARCHIVE_ERRORS = (BadZipFile, zlib.error, EOFError, OSError, RuntimeError)
CONTENT_ERRORS = (ParseError, csv.Error, LookupError, ValueError)

ROWS_PER_BATCH = 10_000
MAX_BATCHES_PER_MERGE = 500

# Each file produces one status row, plus data rows that have a null status and populate the last four columns.
DECODED_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("book", pa.string()),
        ("format", pa.string()),
        ("kind", pa.string()),
        ("status", pa.string()),
        ("cause", pa.string()),
        ("position", pa.int64()),
        ("row_no", pa.int32()),
        ("text", pa.string()),
        ("cells", pa.list_(pa.string())),
    ]
)
PLACEHOLDER_ROWS = [(None, None, None, None)]

# Layouts keyed by (file format, file kind).
Layouts = Mapping[tuple[str, str], Layout]


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path for a fully qualified location."""
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _read_bytes(file: Mapping) -> bytes:
    """Read a file from its ``location`` if set, otherwise from ``content``. Empty files are invalid in every format."""
    content = file.get("content")
    if file.get("location"):
        filesystem, path = resolve_filesystem(file["location"])
        with filesystem.open_input_file(path) as stream:
            content = stream.read()
    if not content:
        raise ValueError("the file is empty")
    return content


def _parse_rows(file: Mapping, layouts: Layouts) -> Iterator[tuple]:
    if file["format"] == "docx":
        return iter_document_blocks(_read_bytes(file))
    layout = layouts.get((file["format"], file["kind"]))
    if layout is None:
        raise ValueError(
            f"no {file['format']} file is expected to be of kind {file['kind']}"
        )
    if file["format"] == "xlsx":
        rows = select_layout_columns(
            iter_sheet_rows(_read_bytes(file), layout.sheet), 1, layout
        )
    else:
        rows = select_layout_columns(iter_csv_rows(_read_bytes(file)), 0, layout)
    return ((row_number, None, None, cells) for row_number, cells in rows)


def get_header_status(file: Mapping, layouts: Layouts) -> str:
    """Validate a file's header against the layout for its kind and return the resulting status."""
    try:
        next(_parse_rows(file, layouts), None)
    except MissingHeadersError:
        return "bad_header"
    except (*ARCHIVE_ERRORS, *CONTENT_ERRORS):
        return "unreadable"
    return "ok"


def _build_record_batch(
    file: Mapping,
    rows: Sequence[tuple],
    status: str | None = None,
    cause: str | None = None,
) -> pa.RecordBatch:
    metadata = file["path"], file["book"], file["format"], file["kind"], status, cause
    return pa.record_batch(
        [*([value] * len(rows) for value in metadata), *zip(*rows, strict=True)],
        schema=DECODED_SCHEMA,
    )


def _decode_file(file: Mapping, layouts: Layouts) -> list[pa.RecordBatch]:
    """Decode one file, buffering its rows until it is fully read so that a corrupt file emits no partial data."""
    try:
        data_batches = [
            _build_record_batch(file, rows)
            for rows in batched(_parse_rows(file, layouts), ROWS_PER_BATCH)
        ]
    except MissingHeadersError as error:
        return [_build_record_batch(file, PLACEHOLDER_ROWS, "bad_header", str(error))]
    except (*ARCHIVE_ERRORS, *CONTENT_ERRORS) as error:
        return [
            _build_record_batch(
                file, PLACEHOLDER_ROWS, "unreadable", f"{type(error).__name__}: {error}"
            )
        ]
    return [*data_batches, _build_record_batch(file, PLACEHOLDER_ROWS, "ok")]


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge small batches into larger ones to reduce Spark's per-batch overhead."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= ROWS_PER_BATCH or len(buffer) >= MAX_BATCHES_PER_MERGE:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def decode_batches(
    batches: Iterable[pa.RecordBatch], layouts: Layouts
) -> Iterator[pa.RecordBatch]:
    """Decode the files one at a time."""
    files = (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(batch.num_rows)
    )
    return coalesce_batches(
        decoded_batch for file in files for decoded_batch in _decode_file(file, layouts)
    )
