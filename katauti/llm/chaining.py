"""Chain exact matches between two texts and align the surrounding words. Runs on executors."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import compress
from operator import ne
from typing import NamedTuple

# Penalty for each word a chain skips in either text. Each matched word scores 1.
GAP_COST = 0.2

# X-drop threshold: abandon an alignment once its score falls more than this many edits below the best so far.
MAX_STALLED_EDITS = 6


class Match(NamedTuple):
    """An exact match of ``length`` words, at ``start`` in the text and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    start: int
    end: int
    edits: int


class _PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries over (score, match index) entries."""

    def __init__(self, size: int):
        self._nodes = [(float("-inf"), -1)] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        position += 1
        while position < len(self._nodes) and self._nodes[position] < entry:
            self._nodes[position] = entry
            position += position & -position

    def best(self, prefix_length: int) -> tuple[float, int]:
        best = self._nodes[0]
        while prefix_length:
            best = max(best, self._nodes[prefix_length])
            prefix_length -= prefix_length & -prefix_length
        return best


def chain_matches(matches: Sequence[Match]) -> Iterator[list[int]]:
    """Group matches into collinear chains and yield each as a list of match indices, highest score first.

    Sweeps over the text and, after passing the end of a match, inserts it into the tree keyed by its source end. The
    gap cost separates into one term per match, so finding the best predecessor is a prefix maximum query and the
    total running time is O(n log n).
    """
    source_ends = sorted({match.source_start + match.length for match in matches})
    pending = sorted(
        range(len(matches)),
        key=lambda index: matches[index].start + matches[index].length,
        reverse=True,
    )
    tree = _PrefixMaxTree(len(source_ends))
    scores = {}
    predecessors = {}
    for index in sorted(range(len(matches)), key=matches.__getitem__):
        start, source_start, length = matches[index]
        while (ended := matches[pending[-1]]).start + ended.length <= start:
            gap_offset = GAP_COST * (
                ended.start + ended.source_start + 2 * ended.length
            )
            position = bisect_left(source_ends, ended.source_start + ended.length)
            tree.offer(position, (scores[pending[-1]] + gap_offset, pending.pop()))
        best_score, predecessor = tree.best(bisect_right(source_ends, source_start))
        gain = best_score - GAP_COST * (start + source_start)
        scores[index], predecessors[index] = (
            (length + gain, predecessor) if gain > 0 else (length, -1)
        )

    for index in sorted(scores, key=scores.__getitem__, reverse=True):
        chain = []
        while index in predecessors:
            chain.append(index)
            index = predecessors.pop(index)
        if chain:
            yield chain[::-1]


def _extend_alignment(
    words: Sequence, source: Sequence, edit_cost: float
) -> tuple[int, int, int | None]:
    """Align two sequences from their starts, tracking the furthest-reaching point per diagonal for each edit count.

    Returns the number of words covered and the number of edits at the best score, followed by the edit distance
    between the full sequences, or None if the alignment was abandoned early.
    """
    prefix_length = next(
        compress(range(len(words)), map(ne, words, source)),
        min(len(words), len(source)),
    )
    # Exit early if no further word is shared before this position, as the X-drop threshold would be exceeded.
    cutoff = prefix_length + int(MAX_STALLED_EDITS * edit_cost / (edit_cost - 1)) + 2
    if max(len(words), len(source)) > cutoff and set(
        words[prefix_length:cutoff]
    ).isdisjoint(source[prefix_length:cutoff]):
        return prefix_length, 0, None
    best = (0.0, 0, 0)
    frontier = {0: prefix_length - 1}
    edits = -1
    while frontier:
        edits += 1
        next_frontier = {}
        for diagonal in range(min(frontier) - 1, max(frontier) + 2) if edits else (0,):
            candidates = (
                frontier.get(diagonal, -2) + 1,
                frontier.get(diagonal - 1, -2) + 1,
                frontier.get(diagonal + 1, -1),
            )
            limit = min(len(words), len(source) + diagonal)
            position = min(max(candidates), limit)
            if position < max(diagonal, 0):
                continue
            while position < limit and words[position] == source[position - diagonal]:
                position += 1
            score = position - edit_cost * edits
            if score > best[0]:
                best = score, position, edits
            if score >= best[0] - MAX_STALLED_EDITS * edit_cost:
                next_frontier[diagonal] = position
        if next_frontier.get(len(words) - len(source)) == len(words):
            return best[1], best[2], edits
        frontier = next_frontier
    return best[1], best[2], None


def align(
    words: Sequence, source: Sequence, matches: Sequence[Match], max_edit_share: float
) -> Iterator[Alignment]:
    """Extend a chain into spans of ``words`` that match ``source`` with at most ``max_edit_share`` edits per word.

    Gaps between matches are bridged while the edit rate stays within the limit, and each span is extended at both ends.
    """
    edit_cost = 1 / max_edit_share
    current, end, source_end = None, 0, 0
    for start, source_start, length in matches:
        if (
            words[start : start + length]
            != source[source_start : source_start + length]
        ):
            continue
        source_gap = source[source_end:source_start]
        gap = words[end if current else max(start - 2 * len(source_gap), 0) : start]
        end = start + length
        source_end = source_start + length
        if current:
            covered, edits, distance = _extend_alignment(gap, source_gap, edit_cost)
            if (
                distance is not None
                and (current.edits + distance) * edit_cost <= end - current.start
            ):
                current = Alignment(current.start, end, current.edits + distance)
                continue
            yield Alignment(current.start, current.end + covered, current.edits + edits)
        covered, edits, _ = _extend_alignment(gap[::-1], source_gap[::-1], edit_cost)
        current = Alignment(start - covered, end, edits)
    if current:
        source_tail = source[source_end:]
        covered, edits, _ = _extend_alignment(
            words[end : end + 2 * len(source_tail)], source_tail, edit_cost
        )
        yield Alignment(current.start, end + covered, current.edits + edits)
