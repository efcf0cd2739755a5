"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated first. The HyperMinHash registers of the rest are split into LSH
bands, and documents that match in any band become candidates. Candidates are compared in cells of bounded size, where
the collision-corrected estimate filters out most dissimilar pairs and every edge is verified on the full sets.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
    xxhash64,
)

from katauti.llm.arrays import run_start_mask, mix64, lengths_to_offsets, concat_ranges
from katauti.llm.documents import (
    DOC_KEY,
    MAX_DOC_ID,
    wrap_documents,
    select_keyed_text,
    materialize,
    unwrap_documents,
    join_document_attributes,
)
from katauti.llm.hyperminhash import (
    NUM_BUCKETS,
    REGISTER_BYTES,
    estimate_jaccard,
    build_sketches,
)
from katauti.llm.linking import BucketSearch
from katauti.llm.texts import TextBuffer, WordSpans, hash_shingles, text_udf
from katauti.operators.joins import semi_join, lookup

# Maximum probability that a pair exactly at the threshold shares no band. Its Jaccard estimate is about as unlikely
# to fall STANDARD_ERRORS standard errors below the threshold.
FALSE_NEGATIVE_RATE = 1e-5
STANDARD_ERRORS = 6

FIRST_PIVOTS, PIVOT_GROWTH = 64, 64

# Approximate size limit, in shingles, applied separately to a cell's pivots and to its other documents.
BLOCK_WEIGHT = 300_000

CELL_KEY = ["hub", "row", "column"]
SIGNATURE_SCHEMA = "n_shingles long, digest binary, registers binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    @cached_property
    def band_width(self) -> int:
        """The maximum number of registers per band that satisfies :data:`FALSE_NEGATIVE_RATE`."""
        widths = range(1, NUM_BUCKETS + 1)
        return max(
            (
                w
                for w in widths
                if (1 - self.threshold**w) ** (NUM_BUCKETS // w) <= FALSE_NEGATIVE_RATE
            ),
            default=1,
        )

    @cached_property
    def least_estimate(self) -> float:
        return self.threshold - STANDARD_ERRORS * math.sqrt(
            self.threshold * (1 - self.threshold) / NUM_BUCKETS
        )

    def holds(self, shared: np.ndarray, union_size: np.ndarray) -> np.ndarray:
        exact_threshold = Fraction(str(self.threshold))
        return (
            shared * exact_threshold.denominator
            >= union_size * exact_threshold.numerator
        )


def _build_shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and their sorted row indices. A text below ``width`` is one shingle."""
    words = WordSpans(TextBuffer(column, fold=True))
    word_hashes = words.hashes()
    starts, hashes = hash_shingles(word_hashes, words.owners, width)
    row_indices = words.owners[starts]
    for word_count in np.unique(
        words.counts[(words.counts > 0) & (words.counts < width)]
    ).tolist():
        short_mask = words.counts[words.owners] == word_count
        starts, short_hashes = hash_shingles(
            word_hashes[short_mask], words.owners[short_mask], word_count
        )
        hashes = np.append(hashes, short_hashes)
        row_indices = np.append(row_indices, words.owners[short_mask][starts])
    order = np.argsort(hashes)
    order = order[
        np.argsort(
            row_indices.astype(np.min_scalar_type(len(column)))[order], kind="stable"
        )
    ]
    distinct = order[run_start_mask(hashes[order], row_indices[order])]
    return hashes[distinct], row_indices[distinct]


def _to_binary_rows(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _compute_signatures(column: pa.Array, width: int) -> dict:
    hashes, row_indices = _build_shingle_sets(column, width)
    digests = np.zeros((2, len(column)), np.uint64)
    np.add.at(digests[0], row_indices, hashes)
    np.add.at(digests[1], row_indices, mix64(~hashes))
    return {
        "n_shingles": np.bincount(row_indices, minlength=len(column)),
        "digest": _to_binary_rows(digests.T),
        "registers": _to_binary_rows(build_sketches(hashes, row_indices, len(column))),
    }


class _ShingleSets:
    """The shingle sets of a cell's documents, used to compute exact intersection sizes."""

    def __init__(self, column: pa.Array, width: int):
        hashes, row_indices = _build_shingle_sets(column, width)
        distinct_hashes, self._codes = np.unique(hashes, return_inverse=True)
        self._sizes = np.bincount(row_indices, minlength=len(column))
        self._offsets = lengths_to_offsets(self._sizes)
        self._marks = np.zeros(len(distinct_hashes), bool)

    def shared(self, pivot: int, candidates: np.ndarray) -> np.ndarray:
        pivot_codes = self._codes[self._offsets[pivot] : self._offsets[pivot + 1]]
        self._marks[pivot_codes] = True
        is_shared = self._marks[
            self._codes[
                concat_ranges(self._offsets[candidates], self._sizes[candidates])
            ]
        ]
        self._marks[pivot_codes] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )


def _find_cell_edges(cell: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return enough edges to merge all components in the cell that are connected by a pivot and a similar candidate."""
    registers = (
        TextBuffer(cell["registers"].combine_chunks())
        .values()
        .view(np.uint16)
        .reshape(-1, NUM_BUCKETS)
    )
    sizes = cell["n_shingles"].to_numpy()
    initial_components = cell["component"].to_numpy()
    components = initial_components.copy()
    pending = np.ones(len(cell), bool)
    shingle_sets = None
    for pivot in np.flatnonzero(cell["pivot"].to_numpy()):
        pending[pivot] = False
        passes_size_filter = similarity.holds(
            np.minimum(sizes, sizes[pivot]), np.maximum(sizes, sizes[pivot])
        )
        candidates = np.flatnonzero(
            pending & passes_size_filter & (components != components[pivot])
        )
        register_matches = np.count_nonzero(
            registers[candidates] == registers[pivot], axis=1
        )
        candidates = candidates[
            estimate_jaccard(register_matches, sizes[candidates], sizes[pivot])
            >= similarity.least_estimate
        ]
        if len(candidates):
            shingle_sets = shingle_sets or _ShingleSets(
                cell["text"].combine_chunks(), similarity.shingle_words
            )
            shared = shingle_sets.shared(pivot, candidates)
            matches = candidates[
                similarity.holds(shared, sizes[candidates] + sizes[pivot] - shared)
            ]
            components[np.isin(components, components[matches])] = components[pivot]
    _, first_indices = np.unique(initial_components, return_index=True)
    merged = first_indices[
        initial_components[first_indices] != components[first_indices]
    ]
    return pa.table({"left": initial_components[merged], "right": components[merged]})


def _assign_cells(members: DataFrame) -> DataFrame:
    """Assign each node to the cells, keyed by ``hub``, ``row`` and ``column``, that contain its buckets' pivots.

    Near duplicates share many buckets. Buckets with the same hub are processed together, so that a text is shuffled a
    few times rather than once per bucket. A hub that is too large for one cell is partitioned into a grid: its pivots
    are split across the rows, and all its nodes across the columns.
    """
    hub_nodes = members.groupBy("hub", "node", "component", "n_shingles").agg(
        bool_or("pivot").alias("pivot")
    )
    hub_nodes = materialize(hub_nodes, "seats")
    weight = col("n_shingles") + NUM_BUCKETS
    grid_sizes = hub_nodes.groupBy("hub").agg(
        ceil(F.sum(when(col("pivot"), weight)) / BLOCK_WEIGHT).alias("rows"),
        ceil(F.sum(weight) / BLOCK_WEIGHT).alias("columns"),
    )
    cells_expr = """inline(array_union(
        transform(sequence(0L, rows - 1), each -> named_struct('row', each, 'column', own_column)),
        IF(pivot, transform(sequence(0L, columns - 1), each -> named_struct('row', own_row, 'column', each)), array())
    ))"""
    return (
        lookup(hub_nodes, grid_sizes.where("rows > 0"), ["hub"], "inner")
        .selectExpr(
            "*",
            "pmod(hash(node), rows) AS own_row",
            "pmod(hash(node), columns) AS own_column",
        )
        .selectExpr("*", cells_expr)
        .selectExpr(
            *CELL_KEY,
            "node",
            "component",
            "n_shingles",
            "pivot AND `row` = own_row AS pivot",
        )
    )


def _lsh_band_hashes(similarity: SimilarityConfig) -> Column:
    band_bytes = similarity.band_width * REGISTER_BYTES
    bands = range(NUM_BUCKETS // similarity.band_width)
    return array(
        *(
            xxhash64(
                lit(band), substring("registers", band * band_bytes + 1, band_bytes)
            )
            for band in bands
        )
    )


def _select_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document that has words, with its ``n_shingles`` and its component's minimum key as ``keeper``."""
    signature_udf = text_udf(
        partial(_compute_signatures, width=similarity.shingle_words), SIGNATURE_SCHEMA
    )
    texts = select_keyed_text(docs)
    sketches = texts.select(*DOC_KEY, signature_udf("text").alias("set")).select(
        *DOC_KEY, "set.*"
    )
    sketches = materialize(
        sketches.withColumn("node", monotonically_increasing_id()), "sketches"
    )
    sketches = sketches.where("n_shingles > 0")
    distinct_sets = (
        sketches.groupBy("digest")
        .agg(F.min(struct(*DOC_KEY, "node")).alias("first"))
        .select("digest", "first.*")
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")

    nodes = sketches.join(distinct_sets, "node", "left_semi")
    bucket_members = nodes.select(
        explode(_lsh_band_hashes(similarity)).alias("bucket"), "node", "n_shingles"
    )
    search = BucketSearch(bucket_members, FIRST_PIVOTS, PIVOT_GROWTH)
    candidates = semi_join(sketches, search.members, ["node"]).select(
        *DOC_KEY, "node", "registers"
    )
    candidates = (
        lookup(texts, candidates, DOC_KEY, "inner")
        .dropDuplicates(["node"])
        .select("node", "registers", "text")
    )
    candidates = materialize(candidates, "candidates")
    while not search.done:
        cells = lookup(
            _assign_cells(search.members), candidates, ["node"], "inner"
        ).groupBy(CELL_KEY)
        search.merge(
            cells.applyInArrow(
                lambda cell: _find_cell_edges(cell, similarity), "left long, right long"
            )
        )

    distinct_sets = search.with_components(distinct_sets)
    representatives = distinct_sets.groupBy("component").agg(
        F.min(struct(*DOC_KEY)).alias("keeper")
    )
    representatives = lookup(
        distinct_sets.select("digest", "component"), representatives, ["component"]
    )
    doc_attributes = lookup(
        sketches.select(*DOC_KEY, "n_shingles", "digest").distinct(),
        representatives,
        ["digest"],
    )
    return materialize(
        doc_attributes.select(*DOC_KEY, "n_shingles", "keeper"), "keepers"
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's minimum ``doc_id``) and ``kept`` (true for that document).

    Words are split on ASCII whitespace, with A to Z lower-cased. A text with fewer words than a shingle counts as one
    shingle; a null or blank text has none and matches nothing. If different texts in a component share its minimum id,
    only one is kept. Duplicate rows, null ids, other columns and empty tables are handled as described in
    :mod:`katauti.llm`.
    """
    representative = coalesce("keeper", struct(*DOC_KEY))
    return unwrap_documents(
        join_document_attributes(docs, _select_representatives(docs, similarity)),
        {
            "n_shingles": coalesce("n_shingles", lit(0)),
            "component_id": when(
                representative["id"] < MAX_DOC_ID, representative["id"]
            ).otherwise(col("document.doc_id")),
            "kept": representative == struct(*DOC_KEY),
        },
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row for each document that :func:`find_near_duplicates` marks as ``kept``."""
    duplicates = _select_representatives(docs, similarity).where(
        col("keeper") != struct(*DOC_KEY)
    )
    return unwrap_documents(
        wrap_documents(docs)
        .dropDuplicates(DOC_KEY)
        .join(duplicates, DOC_KEY, "left_anti"),
        {},
    )
