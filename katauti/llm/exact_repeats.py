"""Exact substring deduplication: use suffix arrays to remove bytes that also appear in an earlier document.

A single suffix array over the whole corpus cannot be distributed across tasks, and arrays over arbitrary partitions
miss duplicates across partitions, so the corpus is sharded by content. The *anchor* of a ``min_bytes`` window is its
minimizer: the smallest hash among its shorter substrings. Identical windows have the same anchor, so a window is only
a candidate if its anchor appears in multiple documents. Candidates are partitioned by the location of the anchor's
first occurrence. Consecutive windows with the same partition key are shuffled as one *piece*, so a copied passage
arrives intact in the same shard as its original. Each shard's suffix array is then built by external-memory induced
sorting, and adjacent suffixes with a common prefix of ``min_bytes`` are duplicates.

Hashes are only used for partitioning. Every removal is verified by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    when,
)

from katauti.llm.arrays import (
    run_start_mask,
    coalesce_batches,
    concat_ranges,
    find_runs,
    sliding_extreme,
    split_runs,
    find_true_spans,
)
from katauti.llm.documents import (
    DOC_KEY,
    MAX_DOC_ID,
    select_keyed_text,
    materialize,
    unwrap_documents,
    count_text_bytes,
    join_document_attributes,
)
from katauti.llm.induced_sort import sort_suffixes
from katauti.llm.seeds import find_shared_seeds
from katauti.llm.spans import remove_spans
from katauti.llm.spill import MemoryBudget, SpillArray
from katauti.llm.texts import (
    GOLDEN_RATIO,
    LOW_BYTE_MASKS,
    TextBuffer,
    iter_chunks,
    extract_substrings,
)
from katauti.operators.joins import lookup

SHARD_BYTES = 4 << 20
WINDOWS_PER_BATCH = 1 << 16
PIECES_PER_BATCH = 20_000
WINDOWS_PER_PIECE = 1024

# All copies of a *cell* (a byte range of the original) go to one shard, so frequent anchors use smaller cells to limit
# skew. If an anchor's count exceeds every threshold, each of its windows is partitioned by its own hash.
CELL_BYTES_BY_COPIES = {16: 65_536, 256: 4096, 4096: 256, 65_536: 16}

SPAN_SCHEMA = "id long, variant int, start int, end int"
SPAN_COLUMNS = ["id", "variant", "start", "end"]

# A shard's text concatenates its pieces, with byte values offset by 2, a separator after each, and a final sentinel.
SENTINEL, SEPARATOR, FIRST_BYTE = range(3)
NO_WINDOW = 0


def _anchor_bytes(min_bytes: int) -> int:
    return max(min_bytes * 16 // 25, 1)


def _compute_minimizers(packed_bytes: np.ndarray, min_bytes: int) -> np.ndarray:
    """Compute the anchor of every window. ``packed_bytes`` holds the eight bytes starting at each text position."""
    width = _anchor_bytes(min_bytes)
    hashes, scratch = np.zeros((2, max(len(packed_bytes) - width + 1, 0)), np.uint64)
    for offset in range(0, width, 8):
        hashes ^= np.bitwise_and(
            packed_bytes[offset:][: len(hashes)],
            LOW_BYTE_MASKS[min(width - offset, 8)],
            out=scratch,
        )
        hashes *= GOLDEN_RATIO
        hashes ^= np.right_shift(hashes, 32, out=scratch)
    hashes |= 1
    return sliding_extreme(np.minimum, hashes, min_bytes - width + 1)


def _find_anchor_runs(docs: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return each run of consecutive windows that share an anchor, with its ``start`` and number of ``windows``."""
    texts = TextBuffer(docs["text"])
    packed_bytes = texts.eights()
    tail_lengths = np.minimum(np.diff(texts.offsets), min_bytes - 1)
    crosses_doc_end = np.zeros(len(packed_bytes), bool)
    crosses_doc_end[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = (
        True
    )

    def find_batch_runs(offset: int) -> pa.RecordBatch:
        anchors = _compute_minimizers(
            packed_bytes[offset : offset + WINDOWS_PER_BATCH + min_bytes - 1].copy(),
            min_bytes,
        )
        anchors[crosses_doc_end[offset : offset + len(anchors)]] = NO_WINDOW
        starts, window_counts = find_runs(anchors)
        doc_indices = texts.owners(offset + starts)
        columns = {
            "seed": anchors[starts].view(np.int64),
            **{name: docs[name].take(doc_indices) for name in DOC_KEY},
            "start": (offset + starts - texts.offsets[doc_indices]).astype(np.int32),
            "windows": window_counts.astype(np.int32),
        }
        return pa.record_batch(columns).filter(anchors[starts] != NO_WINDOW)

    return pa.concat_batches(
        [
            find_batch_runs(offset)
            for offset in range(0, len(packed_bytes) + 1, WINDOWS_PER_BATCH)
        ]
    )


def _anchor_partition_key() -> Column:
    """Build a shared anchor's partition key. It depends only on the anchor, so identical windows are co-located."""
    size_cases = (
        when(col("count") <= max_copies, cell_size)
        for max_copies, cell_size in CELL_BYTES_BY_COPIES.items()
    )
    cell_size = coalesce(*size_cases)
    return when(
        cell_size.isNotNull(),
        F.hash(
            "first.id",
            "first.variant",
            cell_size,
            floor(col("first.start") / cell_size),
        ),
    )


def _build_pieces(docs: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Merge each document's adjacent ``runs`` with the same partition key (``route``) into pieces.

    Runs with a null partition key are split into one piece per window.
    """
    texts = TextBuffer(docs["text"])
    runs = docs["runs"].flatten()
    starts = runs.field("start").to_numpy() + np.repeat(
        texts.offsets[:-1], pc.list_value_length(docs["runs"])
    )
    starts, unique_indices = np.unique(starts, return_index=True)
    window_counts = runs.field("windows").to_numpy()[unique_indices]
    partition_keys = runs.field("route").take(unique_indices)
    has_key = partition_keys.is_valid().to_numpy(zero_copy_only=False)
    group_starts = np.flatnonzero(
        run_start_mask(
            starts + window_counts - np.cumsum(window_counts),
            has_key,
            partition_keys.fill_null(0).to_numpy(),
        )
    )

    max_windows = np.where(has_key[group_starts], WINDOWS_PER_PIECE, 1)
    group_indices, starts, window_counts = split_runs(
        starts[group_starts], np.add.reduceat(window_counts, group_starts), max_windows
    )
    doc_indices = texts.owners(starts)
    lengths = window_counts + min_bytes - 1
    relative_starts = starts - texts.offsets[doc_indices]
    return pa.record_batch(
        {
            "id": docs["id"].take(doc_indices),
            "variant": docs["variant"].take(doc_indices),
            "start": relative_starts.astype(np.int32),
            "end": (relative_starts + lengths).astype(np.int32),
            "route": partition_keys.take(group_starts[group_indices]),
            "piece": extract_substrings(texts, starts, lengths),
        }
    )


def _deduplicate_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Set ``piece`` to null if an earlier document in the batch has the same piece, as only that copy is searched."""
    codes = pc.dictionary_encode(pieces["piece"]).indices.to_numpy()
    ids = pieces["id"].to_numpy()
    min_ids = np.full(len(codes), MAX_DOC_ID)
    np.minimum.at(min_ids, codes, ids)
    content = pc.if_else(pa.array(ids == min_ids[codes]), pieces["piece"], None)
    return pieces.set_column(pieces.column_names.index("piece"), "piece", content)


class _Shard:
    """Pieces concatenated into one disk-backed text, along with the source location of each piece."""

    def __init__(self, min_bytes: int, memory: MemoryBudget):
        self._min_bytes, self._memory = min_bytes, memory
        self._text = SpillArray(np.uint16)
        self._origins = {
            name: SpillArray(np.int64) for name in ("offset", *SPAN_COLUMNS)
        }

    def add(self, pieces: pa.RecordBatch) -> None:
        texts = TextBuffer(pieces["piece"])
        self._origins["offset"].append(
            self._text.size + texts.offsets[:-1] + np.arange(len(texts))
        )
        for name in SPAN_COLUMNS:
            self._origins[name].append(pieces[name].to_numpy())
        self._text.append(
            np.insert(
                texts.values() + np.uint16(FIRST_BYTE), texts.offsets[1:], SEPARATOR
            )
        )

    def repeated_spans(self) -> Iterator[pa.RecordBatch]:
        self._text.append(np.array([SEPARATOR, SENTINEL]))
        text = self._text.finish()
        origins = {
            name: spill_array.finish() for name, spill_array in self._origins.items()
        }
        order, lcp = sort_suffixes(
            text, 256 + FIRST_BYTE, self._min_bytes, self._memory
        )
        is_duplicate = self._memory.zeros(len(text), bool)
        for direction in (1, -1):
            for positions in self._later_windows(
                order[::direction], lcp[::direction], origins
            ):
                is_duplicate[positions] = True

        for block in self._memory.blocks(len(text)):
            starts, ends = find_true_spans(is_duplicate[block])
            piece_indices = (
                np.searchsorted(origins["offset"], block.start + starts, "right") - 1
            )
            shift = (
                block.start
                + origins["start"][piece_indices]
                - origins["offset"][piece_indices]
            )
            spans = (
                origins["variant"][piece_indices],
                starts + shift,
                ends - 1 + shift + self._min_bytes,
            )
            yield pa.record_batch(
                [
                    origins["id"][piece_indices],
                    *(field.astype(np.int32) for field in spans),
                ],
                SPAN_COLUMNS,
            )

    def _later_windows(
        self, order: np.ndarray, lcp: np.ndarray, origins: dict
    ) -> Iterator[np.ndarray]:
        """Yield positions of windows that duplicate one with a smaller id in this or an earlier suffix array block."""
        carried_min_id = MAX_DOC_ID
        for block in self._memory.blocks(len(order)):
            matches_previous = lcp[block.start : block.stop + 1] == self._min_bytes
            match_indices = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
            positions = order[block][match_indices]
            groups = np.cumsum(~matches_previous[match_indices])
            piece_indices = (
                np.searchsorted(origins["offset"], positions.astype(np.int64), "right")
                - 1
            )
            ids = origins["id"][piece_indices]
            min_ids = np.full(groups.max(initial=0) + 1, MAX_DOC_ID)
            min_ids[0] = carried_min_id
            np.minimum.at(min_ids, groups, ids)
            carried_min_id = min_ids[-1]
            remaining_bytes = (
                origins["offset"][piece_indices]
                + origins["end"][piece_indices]
                - origins["start"][piece_indices]
                - positions
            )
            yield positions[
                (ids > min_ids[groups]) & (remaining_bytes >= self._min_bytes)
            ]


def _search_shard(
    batches: Iterable[pa.RecordBatch], min_bytes: int, memory: MemoryBudget
) -> Iterator[pa.RecordBatch]:
    shard = _Shard(min_bytes, memory)
    for pieces in map(_deduplicate_pieces, coalesce_batches(batches, PIECES_PER_BATCH)):
        shard.add(pieces.filter(pieces["piece"].is_valid()))
        yield pieces.filter(pieces["piece"].is_null()).select(SPAN_COLUMNS)
    yield from shard.repeated_spans()


def repeated_spans(
    docs: DataFrame, min_bytes: int = 50, memory: MemoryBudget = MemoryBudget()
) -> DataFrame:
    """Return byte spans covering every window that also appears in a document with a smaller id. Spans may overlap."""
    texts = select_keyed_text(docs)
    estimated_anchors = (
        2 * count_text_bytes(texts) // (min_bytes - _anchor_bytes(min_bytes) + 2)
    )
    fields = {"variant": "int", "start": "int", "windows": "int"}
    anchors = find_shared_seeds(
        texts,
        partial(_find_anchor_runs, min_bytes=min_bytes),
        fields,
        estimated_anchors,
    )
    run = struct("start", "windows", _anchor_partition_key().alias("route"))
    runs_by_doc = materialize(
        anchors.groupBy(DOC_KEY).agg(collect_set(run).alias("runs")), "routes"
    )

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _deduplicate_pieces,
            coalesce_batches(
                (_build_pieces(chunk, min_bytes) for chunk in iter_chunks(batches)),
                PIECES_PER_BATCH,
            ),
        )

    pieces = lookup(texts, runs_by_doc, DOC_KEY, "inner").mapInArrow(
        extract_pieces, f"{SPAN_SCHEMA}, route int, piece binary"
    )
    pieces = materialize(pieces, "pieces")
    candidate_pieces = pieces.where(col("piece").isNotNull())
    total_bytes = candidate_pieces.agg(F.sum(octet_length("piece"))).first()[0] or 0
    duplicate_spans = (
        candidate_pieces.withColumn("route", coalesce("route", F.hash("piece")))
        .repartition(
            max(
                total_bytes // SHARD_BYTES,
                docs.sparkSession.sparkContext.defaultParallelism,
            ),
            "route",
        )
        .sortWithinPartitions("route")
        .mapInArrow(
            partial(_search_shard, min_bytes=min_bytes, memory=memory), SPAN_SCHEMA
        )
    )
    return duplicate_spans.unionByName(
        pieces.where(col("piece").isNull()).select(SPAN_COLUMNS)
    )


def remove_exact_repeats(
    docs: DataFrame, min_bytes: int = 50, memory: MemoryBudget = MemoryBudget()
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also appear in a document with a smaller ``doc_id``.

    Matches are computed on the original input, never cross document boundaries, and may overlap. Repeats within a
    single document are kept. Adds ``n_bytes``, ``n_removed``, the merged ``removed_spans`` and ``kept_bytes``, and
    replaces ``text`` with the kept bytes. A multi-byte character split by a removal becomes U+FFFD. Null text counts
    as zero bytes and stays null. See :mod:`katauti.llm` for how duplicate rows, null ids, column name collisions and
    empty input are handled.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    spans = repeated_spans(docs, min_bytes, memory)
    spans = materialize(
        spans.groupBy(DOC_KEY).agg(collect_set(struct("start", "end")).alias("spans")),
        "spans",
    )
    text = col("document.text")
    return unwrap_documents(
        join_document_attributes(docs, spans).withColumn(
            "cut", remove_spans(text, col("spans"))
        ),
        {
            "text": when(
                text.isNotNull(), make_valid_utf8(col("cut.rest").cast("string"))
            ),
            "n_bytes": coalesce(octet_length(text), lit(0)).cast("long"),
            "n_removed": col("cut.n_removed"),
            "removed_spans": col("cut.spans"),
            "kept_bytes": col("cut.rest"),
        },
    )
