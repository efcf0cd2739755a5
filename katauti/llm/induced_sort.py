"""Build suffix and LCP arrays by external induced sorting, after Bingmann, Fischer and Osipov (ALENEX 2013).

An *LMS* (leftmost S-type) suffix is smaller than both of its neighbours in the text. Once the LMS suffixes are sorted,
an ascending scan and then a descending one *induce* the order of all other suffixes: each scanned suffix pushes the
one that starts a symbol earlier onto a priority queue, with its longest common prefix (LCP) with the previous entry.
The LMS suffixes are sorted by naming the LMS substrings and recursively sorting the resulting reduced text.

Queues and arrays spill to disk beyond a fixed size and are processed in blocks, so a shard may be far larger than
memory. Only the text and the tables indexed by LMS suffix or symbol need random access.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from katauti.llm.arrays import run_start_mask
from katauti.llm.spill import BucketQueue, MemoryBudget, SpillArray

# Scan order of suffixes with the same first symbol: those induced from earlier buckets, then those induced within
# the bucket, and then the seeds that the scan started from.
QUEUED, CHAINED, SEED = range(3)

# Rare symbols share a queue bucket. Keep enough buckets that most inducing still happens across buckets.
MIN_BUCKETS = 48
MIN_BUCKET_SIZE = 2048


class SuffixBatch(NamedTuple):
    """Consecutive suffixes of a scan. ``keys`` are their first symbols, ranked in scan order; ``common`` is the LCP."""

    positions: np.ndarray
    keys: np.ndarray
    common: np.ndarray
    origins: np.ndarray


def _stable_order(keys: np.ndarray) -> np.ndarray:
    if keys.max(initial=0) < 1 << 16:
        return np.argsort(keys.astype(np.uint16, copy=False), kind="stable")
    index_bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range from ``first`` to ``last``, using a sparse table."""
    levels = np.frexp((last - first + 1).astype(np.float32))[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + first),
        table.take(row_offsets + last + 1 - (1 << levels)),
    )


def _common_prefix(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray | int
) -> np.ndarray:
    """Compute the LCP of each pair of distinct suffixes by direct comparison, up to ``limits`` symbols."""
    limits = np.broadcast_to(limits, len(left))
    lcp = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limits > 0)
    num_compared = 0
    while len(active):
        width = min(3 * num_compared + 4, 32)
        offsets = np.arange(num_compared, num_compared + width)[:, None]
        equal = text.take(left[active] + offsets, mode="clip") == text.take(
            right[active] + offsets, mode="clip"
        )
        equal = np.logical_and.accumulate(equal)
        lcp[active] += equal.sum(axis=0)
        num_compared += width
        active = active[equal[-1] & (limits[active] > num_compared)]
    return np.minimum(lcp, limits)


class _RecursionLevel:
    """The text at one recursion level, with its symbols grouped into queue buckets.

    A bucket is a single symbol of any frequency, or consecutive symbols that together fill less than two blocks.
    """

    def __init__(
        self, text: np.ndarray, alphabet_size: int, max_lcp: int, memory: MemoryBudget
    ):
        self.text = text
        self.alphabet = alphabet_size
        self.cap = max_lcp
        self.memory = memory
        self.index_type = np.int32 if len(text) < 2**31 else np.int64
        self.common_type = np.min_scalar_type(max_lcp + 1)
        counts = memory.zeros(alphabet_size, np.int64)
        for block in memory.blocks(len(text)):
            np.add.at(counts, text[block], 1)

        bucket_size = min(memory.block, max(len(text) // MIN_BUCKETS, MIN_BUCKET_SIZE))
        self.bucket_of = memory.zeros(alphabet_size, np.int32)
        capacities: list[int] = []
        self.single: list[bool] = []
        for block in memory.blocks(alphabet_size):
            block_counts = counts[block]
            is_start = run_start_mask(
                (np.cumsum(block_counts) - block_counts) // bucket_size
            ) | (block_counts > bucket_size)
            self.bucket_of[block] = len(capacities) + np.cumsum(is_start) - 1
            capacities += np.add.reduceat(
                block_counts, np.flatnonzero(is_start)
            ).tolist()
            self.single += (block_counts[is_start] > bucket_size).tolist()
        self.capacities = np.array(capacities)

    def valleys(self) -> np.ndarray:
        """Return the LMS positions in text order: those after a decrease whose next change, if any, is an increase."""
        lms_positions = SpillArray(self.index_type)
        pending = np.zeros(0, np.int64)
        for block in self.memory.blocks(len(self.text) - 1):
            symbols = self.text[block]
            next_symbols = self.text[1:][block]
            changes = np.flatnonzero(symbols != next_symbols)
            run_starts = np.concatenate((pending, changes + block.start + 1))
            is_decrease = np.concatenate(
                (np.ones(len(pending), bool), (symbols > next_symbols)[changes])
            )
            lms_positions.append(run_starts[:-1][is_decrease[:-1] & ~is_decrease[1:]])
            pending = run_starts[-1:][is_decrease[-1:]]
        lms_positions.append(pending)
        return lms_positions.finish()


class _InductionPass:
    """A single induction pass. If ``measure`` is false, it only sorts the suffixes and leaves the LCP values at 0."""

    def __init__(self, level: _RecursionLevel, descending: bool, measure: bool):
        self._level = level
        self._descending = descending
        self._measure = measure
        dtypes = level.index_type, level.text.dtype, level.common_type
        self._seeds, self._induced = (
            BucketQueue(level.capacities, dtypes, level.memory) for _ in range(2)
        )
        self._time = 0
        self._previous = (0, -1, SEED)
        self._last_induced = level.memory.zeros(level.alphabet, np.int64)
        self._last_at_most = np.zeros(level.cap + 1, np.int64)

    def run(
        self, seeds: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[SuffixBatch]:
        """Scan the seeds, given as positions and LCP values, and all the suffixes that they induce."""
        for positions, lcp in seeds:
            keys = self._keys(positions)
            order = _stable_order(keys)
            keys = keys.take(order)
            self._seeds.push(self._buckets(keys), positions[order], keys, lcp[order])
        buckets = range(len(self._level.capacities))
        for bucket in reversed(buckets) if self._descending else buckets:
            fits_in_memory = not self._level.single[bucket]
            while self._induced.waiting(bucket) or self._seeds.waiting(bucket):
                batch = (
                    self._whole_bucket(bucket)
                    if fits_in_memory
                    else self._next_of_symbol(bucket)
                )
                if self._measure:
                    self._close_seams(batch)
                self._induce_from(batch, bucket if fits_in_memory else -1)
                yield batch

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        symbols = self._level.text.take(positions)
        return self._level.alphabet - 1 - symbols if self._descending else symbols

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return self._level.bucket_of.take(
            self._level.alphabet - 1 - keys if self._descending else keys
        )

    def _inducers(self, batch: SuffixBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the suffixes that induce the suffix one symbol earlier, and the induced keys."""
        prev_keys = self._keys(batch.positions - 1)
        inducers = np.flatnonzero(
            (prev_keys > batch.keys)
            | (prev_keys == batch.keys) & (batch.origins != SEED)
        )
        return inducers, prev_keys[inducers]

    def _pop(self, origin: int, bucket: int) -> SuffixBatch:
        fields = (self._seeds if origin == SEED else self._induced).pop(
            bucket, 2 * self._level.memory.block
        )
        return SuffixBatch(*fields, np.full(len(fields[0]), origin, np.int8))

    def _next_of_symbol(self, bucket: int) -> SuffixBatch:
        return self._pop(QUEUED if self._induced.waiting(bucket) else SEED, bucket)

    def _whole_bucket(self, bucket: int) -> SuffixBatch:
        """Return the sorted suffixes of a bucket that fits in memory, including those induced within it."""
        generations = [
            SuffixBatch(
                *map(
                    np.concatenate,
                    zip(self._pop(QUEUED, bucket), self._pop(SEED, bucket)),
                )
            )
        ]
        parent_chunks, offset = [], 0
        while len((latest := generations[-1]).keys):
            inducers, keys = self._inducers(latest)
            in_bucket = np.flatnonzero(self._buckets(keys) == bucket)
            inducers = inducers[in_bucket]
            origins = np.full(len(in_bucket), CHAINED, np.int8)
            generations.append(
                SuffixBatch(
                    latest.positions[inducers] - 1,
                    keys[in_bucket],
                    latest.common[inducers],
                    origins,
                )
            )
            parent_chunks.append(inducers + offset)
            offset += len(latest.keys)
        batch = SuffixBatch(*map(np.concatenate, zip(*generations)))
        order = _stable_order(
            (batch.keys - batch.keys.min()) * np.int64(3) + batch.origins
        )

        # Chained suffixes with the same key follow their parents' order, which converges one generation at a time.
        num_roots = len(generations[0].keys)
        parents = np.concatenate(parent_chunks)
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        slots = np.sort(ranks[num_roots:])
        while True:
            children = num_roots + np.argsort(
                batch.keys[num_roots:] * np.int64(len(order)) + ranks[parents]
            )
            if np.array_equal(order[slots], children):
                return SuffixBatch(*(field.take(order) for field in batch))
            order[slots], ranks[children] = children, slots

    def _close_seams(self, batch: SuffixBatch) -> None:
        """Recompute the LCP of each suffix whose predecessor in the scan was not its predecessor in the queue."""
        boundaries = np.flatnonzero(
            run_start_mask(batch.keys, batch.origins) | (batch.origins == CHAINED)
        )
        positions = batch.positions[boundaries - 1]
        keys = batch.keys[boundaries - 1]
        origins = batch.origins[boundaries - 1]
        keys = keys.astype(np.int64)
        positions[0], keys[0], origins[0] = self._previous
        batch.common[boundaries[keys != batch.keys[boundaries]]] = 0
        unknown = (keys == batch.keys[boundaries]) & (
            (origins != batch.origins[boundaries]) | (origins == CHAINED)
        )
        text, max_lcp = self._level.text, self._level.cap
        batch.common[boundaries[unknown]] = _common_prefix(
            text, positions[unknown], batch.positions[boundaries[unknown]], max_lcp
        )
        self._previous = batch.positions[-1], batch.keys[-1], batch.origins[-1]

    def _induce_from(self, batch: SuffixBatch, finished_bucket: int) -> None:
        inducers, keys = self._inducers(batch)
        order = _stable_order(keys)
        keys = keys.take(order)
        buckets = self._buckets(keys)
        remaining = slice(np.count_nonzero(buckets == finished_bucket), None)
        inducers = inducers.take(order[remaining])
        keys = keys[remaining]
        buckets = buckets[remaining]
        lcp = self._induced_common(batch.common, inducers, keys) if self._measure else 0
        self._induced.push(buckets, batch.positions[inducers] - 1, keys, lcp)

    def _induced_common(
        self, lcp: np.ndarray, inducers: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return each induced suffix's LCP: one plus the minimum LCP scanned since its symbol was last induced."""
        run_starts = np.flatnonzero(run_start_mask(keys))
        range_starts = np.roll(inducers, 1) + 1
        range_starts[run_starts] = 0
        min_lcp = _range_minima(lcp, range_starts, inducers)
        prev_batches_min = np.searchsorted(
            self._last_at_most, self._last_induced[keys[run_starts]], "right"
        )
        min_lcp[run_starts] = np.minimum(min_lcp[run_starts], prev_batches_min)

        self._last_induced[keys[run_starts - 1]] = self._time + inducers[run_starts - 1]
        running_min = np.minimum.accumulate(lcp[::-1])
        min_changes = np.flatnonzero(run_start_mask(running_min))
        self._time += len(lcp)
        self._last_at_most[running_min[min_changes]] = self._time - 1 - min_changes
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        return np.minimum(min_lcp + 1, self._level.cap)


def _induce(
    level: _RecursionLevel,
    lms_seeds: Iterable[tuple[np.ndarray, np.ndarray]],
    measure: bool,
) -> Iterator[SuffixBatch]:
    """Induce all suffixes from the LMS seeds, in descending order. The last is the sentinel, at position -1."""
    positions = level.memory.zeros(len(level.text), level.index_type)
    lcp = level.memory.zeros(len(level.text) + 1, level.common_type)
    size = 0
    for batch in _InductionPass(level, False, measure).run(lms_seeds):
        induced = np.flatnonzero(batch.origins != SEED)
        block = slice(size, size + len(induced))
        positions[block], lcp[block], size = (
            batch.positions[induced],
            batch.common[induced],
            block.stop,
        )
    positions, lcp = positions[:size][::-1], lcp[: size + 1][::-1]
    return _InductionPass(level, True, measure).run(
        (positions[block], lcp[block]) for block in level.memory.blocks(size)
    )


def _name_lms_substrings(
    level: _RecursionLevel, lms_positions: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the dense rank (name) of each LMS substring, and the number of distinct LMS substrings."""
    text, memory = level.text, level.memory
    lms_index_at = memory.zeros(len(text) // 2 + 1, level.index_type)
    for block in memory.blocks(len(lms_positions)):
        lms_index_at[lms_positions[block] // 2] = np.arange(block.start, block.stop)

    names = memory.zeros(len(lms_positions), level.index_type)
    num_distinct, previous = 0, (0, 0)
    seeds = (
        (lms_positions[block], np.zeros_like(lms_positions[block]))
        for block in memory.blocks(len(lms_positions))
    )
    for batch in _induce(level, seeds, measure=False):
        s_type_positions = batch.positions[
            (batch.origins != SEED) & (batch.positions > 0)
        ]
        starts = s_type_positions[
            text.take(s_type_positions - 1) > text.take(s_type_positions)
        ]
        lms_indices = lms_index_at.take(starts // 2)
        lengths = np.concatenate(
            (previous[1:], lms_positions.take(lms_indices + 1) - starts + 1)
        )
        starts = np.concatenate((previous[:1], starts))
        compare_limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
        is_new = (
            _common_prefix(text, starts[:-1], starts[1:], compare_limits) < lengths[1:]
        )
        names[lms_indices] = num_distinct + np.cumsum(is_new)
        num_distinct = num_distinct + int(is_new.sum())
        previous = (starts[-1], lengths[-1])
    names[-1] = num_distinct = num_distinct + 1
    np.subtract(num_distinct, names, out=names)
    return names, num_distinct


def _sort_lms_suffixes(
    level: _RecursionLevel,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the LMS suffixes in ascending order with their LCPs, found by extending the LCPs of the reduced text."""
    memory = level.memory
    lms_positions = level.valleys()
    names, num_distinct = _name_lms_substrings(level, lms_positions)
    if num_distinct < len(names):
        order, reduced_lcp = sort_suffixes(names, num_distinct, level.cap, memory)
    else:
        order = memory.zeros(num_distinct, level.index_type)
        reduced_lcp = memory.zeros(num_distinct, level.common_type)
        for block in memory.blocks(num_distinct):
            order[names[block]] = np.arange(block.start, block.stop)

    for block in memory.blocks(len(order)):
        starts = lms_positions.take(order[block])
        prev_starts = np.concatenate(
            ([lms_positions[order[block.start - 1]]], starts[:-1])
        )
        known_lcp = np.minimum(
            lms_positions.take(order[block] + reduced_lcp[block]) - starts, level.cap
        )
        yield starts, known_lcp + _common_prefix(
            level.text,
            prev_starts + known_lcp,
            starts + known_lcp,
            level.cap - known_lcp,
        )


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, memory: MemoryBudget
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``text`` and its LCP array (each entry against the previous), capped at ``max_lcp``.

    ``text`` must have at least two symbols, all below ``alphabet_size``, and end with its only 0. The LCP array has
    an extra trailing 0, so that the two arrays can be reversed together.
    """
    level = _RecursionLevel(text, alphabet_size, max_lcp, memory)
    descending_batches = _induce(level, _sort_lms_suffixes(level), measure=True)
    suffix_array = memory.zeros(len(text), level.index_type)
    lcp = memory.zeros(len(text) + 1, level.common_type)
    offset = 0
    for batch in descending_batches:
        block = slice(offset, offset + len(batch.keys))
        suffix_array[::-1][block], lcp[::-1][block], offset = (
            batch.positions,
            batch.common,
            block.stop,
        )
    suffix_array[0] = len(text) - 1
    return suffix_array, lcp
