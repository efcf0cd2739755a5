"""Executor-side Parquet I/O for tables with a very large number of partitions, one directory per partition."""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

from katauti.sources.formats.batches import (
    ROWS_PER_BATCH,
    coalesce_batches,
    resolve_filesystem,
)

FOLDER, HAS_ROW = "_folder", "_has_row"
FILE_NAME = "part-00000.parquet"

# Below this row count, dictionary encoding and statistics cost more time and space than they save.
FEW_ROWS = 100


def can_open(location: str) -> bool:
    """Return whether Arrow can resolve a filesystem for this fully qualified location."""
    try:
        resolve_filesystem(location)
    except (pa.ArrowException, OSError):
        return False
    return True


def _split_batches_by_folder(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield ``(folder, rows)`` per contiguous folder run in each batch, without placeholder rows or helper columns."""
    for batch in batches:
        folder_runs = pc.run_end_encode(batch[FOLDER])
        end_offsets = (
            batch[HAS_ROW]
            .to_numpy(zero_copy_only=False)
            .cumsum()[folder_runs.run_ends.to_numpy() - 1]
        )
        data_rows = batch.filter(batch[HAS_ROW]).drop_columns([FOLDER, HAS_ROW])
        for folder, (start, end) in zip(
            folder_runs.values.to_pylist(),
            pairwise([0, *end_offsets.tolist()]),
            strict=True,
        ):
            yield folder, data_rows[start:end]


def _replace(
    fs: FileSystem, folder: str, partition_batches: Iterator[pa.RecordBatch]
) -> None:
    """Overwrite a partition atomically by writing a temporary file and moving it into place once complete."""
    first_batch = next(partition_batches)
    path = f"{folder}/{FILE_NAME}"
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    if not first_batch.num_rows and not fs.get_file_info(path).is_file:
        return
    fs.create_dir(folder)
    head = [first_batch, *islice(partition_batches, 1)]
    writer_options = dict.fromkeys(
        ("use_dictionary", "write_statistics"), sum(map(len, head)) >= FEW_ROWS
    )
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        with pq.ParquetWriter(
            stream, first_batch.schema, store_schema=False, **writer_options
        ) as writer:
            for batch in filter(len, chain(head, partition_batches)):
                writer.write_batch(batch)
    fs.move(temp_path, path)


def write_parts(
    batches: Iterable[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    """Overwrite each partition's file. Rows must be sorted by folder, with each folder's placeholder rows last."""
    fs, root = resolve_filesystem(location)
    for folder, group in groupby(_split_batches_by_folder(batches), itemgetter(0)):
        _replace(fs, f"{root}/{folder}", map(itemgetter(1), group))
    return iter(())


def _read_part_batches(
    fs: FileSystem, path: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's batches cast to ``schema``, with nulls for columns added since the file was written."""
    if not fs.get_file_info(path).is_file:
        return
    with fs.open_input_file(path) as stream:
        parquet_file = pq.ParquetFile(stream, pre_buffer=False)
        for batch in parquet_file.iter_batches(
            ROWS_PER_BATCH, columns=schema.names, use_threads=False
        ):
            if batch.schema != schema:
                file_columns = dict(zip(batch.column_names, batch.columns, strict=True))
                columns = [
                    file_columns.get(field.name, pa.nulls(batch.num_rows)).cast(
                        field.type
                    )
                    for field in schema
                ]
                batch = pa.record_batch(columns, schema=schema)
            yield batch


def read_parts(
    folder_batches: Iterable[pa.RecordBatch], location: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Read the partition directories listed in the ``path`` column, coalescing small batches."""
    (fs, root), folder_names = resolve_filesystem(location), chain.from_iterable(
        batch["path"].to_pylist() for batch in folder_batches
    )
    return coalesce_batches(
        batch
        for folder in folder_names
        for batch in _read_part_batches(fs, f"{root}/{folder}/{FILE_NAME}", schema)
    )
