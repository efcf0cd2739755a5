"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Like Spark's own spill files, these live in the executor's local directories and belong to a single task attempt. They
are anonymous temporary files, so they are deleted when the attempt ends and a retried task never depends on them.
"""

import os
import tempfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

from katauti.llm.arrays import lengths_to_offsets, concat_ranges, find_runs


def _create_spill_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)


@dataclass(frozen=True)
class MemoryBudget:
    """Per-task memory limits: up to ``array_bytes`` per in-memory array, and ``block`` entries processed at a time."""

    array_bytes: int = 16 << 20
    block: int = 1 << 17

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        if size * np.dtype(dtype).itemsize <= self.array_bytes:
            return np.zeros(size, dtype)
        with _create_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def blocks(self, size: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        )


class SpillArray:
    """An append-only, disk-backed array whose length is not known in advance."""

    def __init__(self, dtype: DTypeLike):
        self._dtype = np.dtype(dtype)
        self._file = _create_spill_file()
        self.size = 0

    def append(self, values: np.ndarray) -> None:
        self._file.write(values.astype(self._dtype, copy=False).tobytes())
        self.size += len(values)

    def finish(self) -> np.ndarray:
        with self._file as file:
            file.flush()
            return (
                np.asarray(np.memmap(file, self._dtype, "r"))
                if self.size
                else np.zeros(0, self._dtype)
            )


class BucketQueue:
    """A priority queue of tuples with one FIFO bucket per priority, each written and read sequentially."""

    def __init__(
        self, capacities: np.ndarray, dtypes: Sequence[DTypeLike], memory: MemoryBudget
    ):
        offsets = lengths_to_offsets(capacities)
        self._heads = offsets[:-1].copy()
        self._tails = offsets[:-1].copy()
        self._fields = [memory.zeros(int(offsets[-1]), dtype) for dtype in dtypes]

    def push(self, priorities: np.ndarray, *fields: np.ndarray) -> None:
        """Enqueue tuples, which must already be sorted by priority."""
        starts, lengths = find_runs(priorities)
        unique_priorities = priorities[starts]
        positions = concat_ranges(self._tails[unique_priorities], lengths)
        self._tails[unique_priorities] += lengths
        for buffer, values in zip(self._fields, fields, strict=True):
            buffer[positions] = values

    def waiting(self, priority: int) -> int:
        return int(self._tails[priority] - self._heads[priority])

    def pop(self, priority: int, limit: int) -> list[np.ndarray]:
        """Dequeue up to ``limit`` tuples with the given priority, oldest first."""
        start = self._heads[priority]
        self._heads[priority] = end = min(start + limit, self._tails[priority])
        return [buffer[start:end] for buffer in self._fields]
