"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always true."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def split_runs(
    starts: np.ndarray, lengths: np.ndarray, max_length: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Split runs into chunks of at most ``max_length`` and return each chunk's run index, start and length."""
    chunk_counts = -(-lengths // max_length)
    run_indices = np.repeat(np.arange(len(starts)), chunk_counts)
    max_length = np.broadcast_to(max_length, len(starts))[run_indices]
    offsets = concat_ranges(0, chunk_counts) * max_length
    return (
        run_indices,
        starts[run_indices] + offsets,
        np.minimum(lengths[run_indices] - offsets, max_length),
    )


def find_true_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true at every position covered by a span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum or maximum over a sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width += step
    return values


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that all but the last have at least ``min_rows`` rows. Never yields an empty batch."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def listed(values: pa.Array) -> list:
    """Convert nested Arrow lists and structs to Python lists and dicts, column by column.

    Only lists may be null, and null lists are converted to empty lists.
    """
    if pa.types.is_struct(values.type):
        names = values.type.names
        return [
            dict(zip(names, row, strict=True))
            for row in zip(*map(listed, values.flatten()), strict=True)
        ]
    if pa.types.is_list(values.type):
        items = listed(values.flatten())
        offsets = lengths_to_offsets(values.value_lengths().fill_null(0).to_numpy())
        return [items[start:end] for start, end in pairwise(offsets.tolist())]
    return values.to_numpy(zero_copy_only=False).tolist()
