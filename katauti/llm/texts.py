"""Bytes, words and word hashes of a batch of texts, for the code that runs inside tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from katauti.llm.arrays import (
    count_per_segment,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

# Texts are handled about this many bytes at a time, which keeps the working arrays small and in the CPU's cache.
CHUNK_BYTES = 1 << 18
MIN_BYTES_PER_TEXT = 512

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def byte_class(members: Iterable[int]) -> bytes:
    """A translation table that maps the given bytes to 1 and all others to 0."""
    chosen = set(members)
    return bytes(value in chosen for value in range(256))


NOT_SPACE = byte_class(set(range(256)) - set(b" \t\n\v\f\r"))


class TextBuffer:
    """A column of texts as one run of UTF-8 bytes. ``fold`` lower-cases A to Z."""

    def __init__(self, column: pa.Array, fold: bool = False):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, content = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        data = content[bounds[0] : bounds[-1]].to_pybytes() if content else b""
        self.data = data.lower() if fold else data
        self.offsets = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def values(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def mask(self, members: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(members), bool)

    def count(self, members: bytes) -> np.ndarray:
        """How many bytes of a class each text holds."""
        return count_per_segment(self.mask(members), self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def eights(self) -> np.ndarray:
        """The eight bytes from each position on, as one number."""
        return np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))


class WordSpans:
    """The maximal runs of ``letters`` in each text: their byte spans, and which text owns each."""

    def __init__(self, texts: TextBuffer, letters: bytes = NOT_SPACE):
        inside = texts.mask(letters)
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[:-1] & inside[1:]
        joined[texts.offsets] = False
        self.texts = texts
        self.starts = np.flatnonzero(inside > joined[:-1])
        self.ends = np.flatnonzero(inside > joined[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        eights = self.texts.eights()
        lengths = self.ends - self.starts
        hashes = mix64(
            eights[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = concat_ranges(1, further) * 8
        rest = (
            eights[self.starts[word] + skipped]
            & LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
        )
        hashes[long] += np.add.reduceat(
            mix64(mix64(rest) + skipped.view(np.uint64)),
            lengths_to_offsets(further)[:-1],
        )
        return hashes


def hash_shingles(
    hashes: np.ndarray, owners: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The first word and a 64-bit hash of every ``width`` consecutive words that have one owner."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, width):
        combined *= GOLDEN_RATIO
        combined += hashes[step : step + count]
    first = np.flatnonzero(owners[:count] == owners[width - 1 :])
    return first, mix64(combined[first])


def extract_substrings(
    texts: TextBuffer, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """The given stretches of bytes, which may overlap."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(texts.values()[concat_ranges(starts, lengths)]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def _chunk_slices(column: pa.Array) -> list[slice]:
    sizes = np.maximum(
        pc.binary_length(column).fill_null(0).to_numpy(), MIN_BYTES_PER_TEXT
    )
    starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES)
    return [
        slice(start, end)
        for start, end in pairwise([0, *starts[1:].tolist(), len(column)])
    ]


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of batches that have a ``text``, a few at a time."""
    for batch in batches:
        yield from (batch[part] for part in _chunk_slices(batch["text"]))


def text_udf(measure: Callable[..., Mapping], fields: str) -> Callable[..., Column]:
    """A column function that returns a struct. ``measure`` maps a chunk of texts, and of further columns, to fields."""

    def apply(*columns: pa.Array) -> pa.Array:
        measured = (
            measure(*(column[part] for column in columns))
            for part in _chunk_slices(columns[0])
        )
        return pa.concat_arrays(
            [pa.record_batch(part).to_struct_array() for part in measured]
        )

    # The mark keeps the optimiser from copying the call into each filter on its result.
    return arrow_udf(apply, fields).asNondeterministic()
