"""List the files in folders and detect the kind of each.

Spark's built-in listing skips empty files and names that start with ``_`` or ``.``. An audit must account for every
file, so tasks list the folders directly and skip only the lock files of open documents.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType

from katauti.sources.formats.batches import (
    ROWS_PER_BATCH,
    Layouts,
    get_header_status,
    resolve_filesystem,
)

LOCK_FILE_PREFIX = "~$"

ENTRIES_SCHEMA = pa.schema({"path": pa.string(), "is_folder": pa.bool_()})
FILE_LISTING_SCHEMA = pa.schema(
    dict.fromkeys(
        ("path", "book", "format", "kind", "location", "version"), pa.string()
    )
)

# File name regexes keyed by (file format, file kind).
NamePatterns = Mapping[tuple[str, str], str]


def top_entries(_: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """List the files and subfolders directly under ``folder``."""
    filesystem, root = resolve_filesystem(folder)
    for entries in batched(
        filesystem.get_file_info(FileSelector(root)), ROWS_PER_BATCH
    ):
        columns = [entry.base_name for entry in entries], [
            entry.type == FileType.Directory for entry in entries
        ]
        yield pa.record_batch(list(columns), schema=ENTRIES_SCHEMA)


def _detect_file_kind(
    file: Mapping, name: str, patterns: NamePatterns, layouts: Layouts
) -> str | None:
    """Infer a file's kind from a whole-word match on its name, checking headers if there is no unique match."""
    format_patterns = {
        kind: pattern
        for (file_format, kind), pattern in patterns.items()
        if file_format == file["format"]
    }
    word_matches = [
        kind
        for kind, pattern in format_patterns.items()
        if not pattern or re.search(rf"(?<![a-z])({pattern})(?![a-z])", name)
    ]
    if len(word_matches) == 1:
        return word_matches[0]
    candidates = word_matches or [
        kind for kind, pattern in format_patterns.items() if re.search(pattern, name)
    ]
    statuses = {
        kind: get_header_status({**file, "kind": kind}, layouts) for kind in candidates
    }
    compatible_kinds = [kind for kind in candidates if statuses[kind] != "bad_header"]
    return next(iter(compatible_kinds or word_matches), None)


def list_entries(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    patterns: NamePatterns,
    layouts: Layouts,
    other_kind: str,
) -> Iterator[pa.RecordBatch]:
    """Recursively list the files in the given entries of ``folder``, keeping only the formats in ``patterns``."""
    filesystem, root = resolve_filesystem(folder)
    formats = {file_format for file_format, _ in patterns}

    def list_file_infos(entry: Mapping) -> list[FileInfo]:
        path = f"{root}/{entry['path']}"
        return filesystem.get_file_info(
            FileSelector(path, recursive=True) if entry["is_folder"] else [path]
        )

    def build_file_record(info: FileInfo) -> dict | None:
        path, (name, _, extension) = info.path[
            len(root) + 1 :
        ], info.base_name.lower().rpartition(".")
        if (
            not info.is_file
            or extension not in formats
            or name.startswith(LOCK_FILE_PREFIX)
        ):
            return None
        file = {
            "path": path,
            "book": (
                path.partition("/")[0] if "/" in path else folder.rpartition("/")[2]
            ),
            "format": extension,
            "location": f"{folder}/{path}",
            "version": f"{info.size} bytes at {info.mtime_ns}",
        }
        return {
            **file,
            "kind": _detect_file_kind(file, name, patterns, layouts) or other_kind,
        }

    file_infos = (
        info
        for batch in batches
        for entry in batch.to_pylist()
        for info in list_file_infos(entry)
    )
    for files in batched(
        filter(None, map(build_file_record, file_infos)), ROWS_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist(files, FILE_LISTING_SCHEMA)
