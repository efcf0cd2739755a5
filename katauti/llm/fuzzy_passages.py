"""Remove long passages that duplicate an earlier document, allowing word substitutions, insertions and deletions.

Uses seed-chain-align. Seeds are word n-grams: all short ones, sized to fit between the allowed edits, plus long ones
sampled by winnowing, which selects the same seeds from identical text. Each later occurrence of a seed is joined only
to its first occurrence, so the number of matches is linear rather than quadratic in the number of copies. Matches
between a document and each source are chained in order, and each chain is aligned word by word against the source.

The first document with a seed may contain only part of the passage, so two more searches improve recall. First, every
window of the minimum passage length in shared text is also a seed. Its first occurrence contains the whole window, so
no exact duplicate is missed. Second, a chain that is too short to be a passage is retried against earlier documents
that share its source segment and a seed outside the chain, unless the surrounding text is already removed. Candidates
with the same seeds in that region are deduplicated to the earliest, and a run of consecutive seeds shared by two
documents is joined only once, on its first seed.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    expr,
    lag,
    least,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from katauti.llm.arrays import (
    run_start_mask,
    spans_to_mask,
    listed,
    mix64,
    concat_ranges,
    find_runs,
    sliding_extreme,
    split_runs,
)
from katauti.llm.chaining import Alignment, Match, align, chain_matches
from katauti.llm.documents import (
    DOC_KEY,
    select_keyed_text,
    materialize,
    materialize_with_cleanup,
    unwrap_documents,
    count_text_bytes,
    join_document_attributes,
)
from katauti.llm.first_holders import POSITION_FIELDS, find_packed_hits, unpack_hits
from katauti.llm.seeds import estimate_bucket_count, find_shared_occurrences
from katauti.llm.spans import cut_texts
from katauti.llm.texts import (
    TextBuffer,
    WordSpans,
    iter_chunks,
    hash_shingles,
    text_udf,
)
from katauti.operators.joins import lookup, bloom_prefilter, union_by_name

# Short seeds tolerate edits. Long seeds find a passage's source when each of its phrases first occurs in some other,
# earlier document. Winnowing keeps at least one of every LONG_SEED_SPAN consecutive long seeds.
MAX_SHORT_SEED_WORDS = 5
LONG_SEED_WORDS, LONG_SEED_SPAN = 24, 24
BYTES_PER_WORD = 6

# Seeds and hits are larger than the text, so they are shuffled in this many parts, each freed before the next.
NUM_SEED_PARTS = 3

# A seed that recurs within this many words is treated as part of a consecutively repeated phrase.
MAX_REPEAT_PERIOD = 24

# A duplicate passage may extend this many words past its outermost seeds.
SLACK_WORDS = 8

# Bytes of source context included on each side of a chain for alignment.
MARGIN_BYTES = 600

# Maximum number of consecutive seeds per run. Longer matches are split across runs and merged again afterwards.
STRETCH_SEEDS = 64

SOURCE_KEY = ["source_id", "source_variant"]
PAIR_KEY = [*DOC_KEY, *SOURCE_KEY]
MATCH_TYPE = pa.struct(
    {"start": pa.int32(), "source_start": pa.int32(), "length": pa.int32()}
)
CHAIN_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "variant": pa.int32(),
        "source_id": pa.int64(),
        "source_variant": pa.int32(),
        "source_word": pa.int32(),
        "first_byte": pa.int32(),
        "end_byte": pa.int32(),
        "matches": pa.list_(MATCH_TYPE),
    }
)
PASSAGE_TYPE = pa.struct(
    {name: pa.int64() for name in ("source_id", "start", "end", "n_words", "n_edits")}
)
EXTENT_COLUMNS = ["start", "end", "source_word", "source_end"]


def _winnow(seeds: np.ndarray, doc_indices: np.ndarray, span: int) -> np.ndarray:
    """Return the indices of the minimum seed in each window of ``span``, plus each document's first and last seed."""
    is_doc_start = run_start_mask(doc_indices)
    selected = is_doc_start | np.roll(is_doc_start, -1)
    if len(seeds) >= span:
        window_min = sliding_extreme(np.minimum, seeds, span)
        window_min = np.pad(
            window_min * (doc_indices[: len(window_min)] == doc_indices[span - 1 :]),
            span - 1,
        )
        # In a run of one repeated word every seed is a minimum, so downsample those runs too.
        _, sampled, _ = split_runs(*find_runs(seeds, doc_indices), span)
        selected[sampled] |= (sliding_extreme(np.maximum, window_min, span) == seeds)[
            sampled
        ]
    return np.flatnonzero(selected)


def _number_repeated_seeds(
    seeds: np.ndarray, starts: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Number the seeds of a consecutively repeated phrase so that its nth repeat matches another document's nth."""
    # Most seeds are unique. An unstable sort on the high bits filters them out much faster than a stable sort.
    packed = np.sort(seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64))
    is_run_start = run_start_mask(packed >> 32)
    duplicate_indices = (
        packed[~(is_run_start & np.roll(is_run_start, -1))] & 0xFFFFFFFF
    ).view(np.int64)
    order = duplicate_indices[np.argsort(seeds[duplicate_indices], kind="stable")]
    group_ids = np.cumsum(np.diff(starts[order], prepend=0) > MAX_REPEAT_PERIOD)
    numbered = seeds.view(np.int64).copy()
    numbered[order] += concat_ranges(
        0, find_runs(seeds[order], doc_indices[order], group_ids)[1]
    )
    return numbered


def _short_seed_words(min_words: int, max_edit_share: float) -> int:
    """Return a seed length that fits in some unedited run of a passage, however the edits are distributed."""
    max_edits = min_words * max_edit_share
    return min(ceil((min_words - max_edits) / (max_edits + 1)), MAX_SHORT_SEED_WORDS)


def _select_seeds(
    _: pa.RecordBatch, words: WordSpans, short: int, part: int = 0, parts: int = 1
) -> Iterator[tuple]:
    """Yield each seed length with the start positions and hashes of the seeds selected for ``part``.

    Short seeds are hash-partitioned across the parts. Long seeds are few, so they all go in the first part.
    """
    hashes, doc_indices = words.hashes(), words.owners
    for length in (short,) if part else (short, LONG_SEED_WORDS):
        starts, seeds = hash_shingles(hashes, doc_indices, length)
        if length == short:
            selected = np.flatnonzero((seeds >> 32) * parts >> 32 == part)
        else:
            selected = _winnow(seeds, doc_indices[starts], LONG_SEED_SPAN)
        yield length, starts[selected], _number_repeated_seeds(
            seeds[selected], starts[selected], doc_indices[starts[selected]]
        )


def _select_anchors(
    _: pa.RecordBatch, words: WordSpans, length: int, span: int
) -> Iterator[tuple]:
    """Yield all minimizers of ``span`` consecutive seeds, unsampled and unnumbered so that equal windows share one."""
    starts, seeds = hash_shingles(words.hashes(), words.owners, length)
    if len(seeds) >= span:
        selected = (
            sliding_extreme(
                np.maximum,
                np.pad(sliding_extreme(np.minimum, seeds, span), span - 1),
                span,
            )
            == seeds
        )
        starts, seeds = starts[selected], seeds[selected]
    yield length, starts, seeds.view(np.int64)


def _select_anchored_windows(
    docs: pa.RecordBatch, words: WordSpans, length: int, span: int
) -> Iterator[tuple]:
    """Yield every window of ``length`` words with one of its document's ``anchors`` in the first ``span`` words."""
    doc_indices = pc.list_parent_indices(docs["anchors"]).to_numpy()
    anchors = words.offsets[doc_indices] + docs["anchors"].flatten().to_numpy()
    starts, seeds = hash_shingles(words.hashes(), words.owners, length)
    selected = spans_to_mask(
        np.maximum(anchors - span + 1, 0), anchors + 1, len(words.owners)
    )[starts]
    yield length, starts[selected], seeds[selected].view(np.int64)


def _seeds(
    docs: pa.RecordBatch, pick: Callable[[pa.RecordBatch, WordSpans], Iterator[tuple]]
) -> pa.RecordBatch:
    texts = TextBuffer(docs["text"], fold=True)
    words, seed_batches = WordSpans(texts), []
    for length, starts, seeds in pick(docs, words):
        doc_indices = words.owners[starts]
        positions = {
            "word": starts - words.offsets[doc_indices],
            "length": np.full(len(starts), length),
            "first_byte": words.starts[starts] - texts.offsets[doc_indices],
            "n_bytes": words.ends[starts + length - 1] - words.starts[starts],
        }
        keys = {
            "seed": seeds,
            **{name: docs[name].take(doc_indices) for name in DOC_KEY},
        }
        seed_batches.append(
            pa.record_batch(
                {
                    **keys,
                    **{
                        name: values.astype(np.int32)
                        for name, values in positions.items()
                    },
                }
            )
        )
    return pa.concat_batches(seed_batches)


def _merge_hits(hits: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping hits on the same diagonal of each document-source pair. The output is grouped by pair."""
    pair_keys = [hits[name].to_numpy() for name in PAIR_KEY]
    starts, source_starts, lengths = (
        hits[name].to_numpy() for name in ("word", "source_word", "source_length")
    )
    first_bytes = hits["source_first_byte"].to_numpy()
    byte_lengths = hits["source_n_bytes"].to_numpy()
    order = np.argsort((starts - source_starts).astype(np.int64) << 32 | starts)
    order = order[np.lexsort([column[order] for column in pair_keys[::-1]])]
    diagonals = (
        np.cumsum(
            run_start_mask(
                *(column[order] for column in (*pair_keys, starts - source_starts))
            )
        )
        << 32
    )
    starts, ends = starts[order], (starts + lengths)[order]
    running_max_end = np.maximum.accumulate(diagonals + ends)
    group_starts = np.flatnonzero(
        diagonals + starts > np.concatenate(([0], running_max_end[:-1]))
    )
    merged = {
        "source_length": np.maximum.reduceat(ends, group_starts) - starts[group_starts],
        "source_n_bytes": np.maximum.reduceat(
            (first_bytes + byte_lengths)[order], group_starts
        )
        - first_bytes[order[group_starts]],
    }
    return pa.record_batch(
        {name: hits[name].take(order[group_starts]) for name in hits.column_names}
        | merged,
        hits.schema,
    )


def _build_chains(merged_hits: pa.RecordBatch, min_span: int) -> pa.RecordBatch:
    """Chain the matches from :func:`_merge_hits` for each document-source pair."""
    columns = {name: merged_hits[name].to_numpy() for name in merged_hits.column_names}
    starts = columns["word"]
    lengths = columns["source_length"]
    first_bytes = columns["source_first_byte"]
    end_bytes = columns["source_first_byte"] + columns["source_n_bytes"]
    pair_offsets, counts = find_runs(*(columns[name] for name in PAIR_KEY))
    spans = np.maximum.reduceat(starts + lengths, pair_offsets) - np.minimum.reduceat(
        starts, pair_offsets
    )
    match_array = np.column_stack((starts, columns["source_word"], lengths))
    rows = []
    for offset, count in zip(
        pair_offsets[spans >= min_span].tolist(),
        counts[spans >= min_span].tolist(),
        strict=True,
    ):
        matches = list(map(Match._make, match_array[offset : offset + count].tolist()))
        keys = {name: columns[name][offset] for name in PAIR_KEY}
        for indices in chain_matches(matches) if count > 1 else [[0]]:
            first, last = matches[indices[0]], matches[indices[-1]]
            if last.start + last.length - first.start >= min_span:
                chain = (matches[index] for index in indices)
                relative_matches = [
                    (match.start, match.source_start - first.source_start, match.length)
                    for match in chain
                ]
                extent = {
                    "first_byte": first_bytes[offset + indices[0]],
                    "end_byte": end_bytes[offset + indices[-1]],
                }
                rows.append(
                    {
                        **keys,
                        **extent,
                        "source_word": first.source_start,
                        "matches": relative_matches,
                    }
                )
    return pa.RecordBatch.from_pylist(rows, CHAIN_SCHEMA)


def _chain_batches(
    batches: Iterable[pa.RecordBatch], min_span: int
) -> Iterator[pa.RecordBatch]:
    """Yield chains from hits sorted by pair. Only the last pair's matches are buffered between batches."""
    pending = []
    for hits in filter(len, batches):
        merged = _merge_hits(pa.concat_batches([*pending, hits]))
        last_pair_start = find_runs(*(merged[name].to_numpy() for name in PAIR_KEY))[0][
            -1
        ]
        pending = [merged[last_pair_start:]]
        if last_pair_start:
            yield _build_chains(merged[:last_pair_start], min_span)
    yield from (_build_chains(merged, min_span) for merged in pending)


def _extend_over_repeats(
    words: list[bytes], passage: Alignment, min_words: int
) -> Alignment:
    """Extend a passage whose first or last ``min_words`` are a repeated phrase to cover the whole repetition."""
    start, end, edits = passage
    for period in range(1, min(MAX_REPEAT_PERIOD, min_words // 2) + 1):
        if (
            words[end - min_words : end - period]
            == words[end - min_words + period : end]
        ):
            while end < len(words) and words[end] == words[end - period]:
                end += 1
        if (
            words[start : start + min_words - period]
            == words[start + period : start + min_words]
        ):
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
    return Alignment(start, end, edits)


def _find_passages(
    words: list[bytes], excerpts: list[dict], min_words: int, max_edit_share: float
) -> Iterator[tuple]:
    """Yield each passage's source ID and alignment, aligning the longest chains first and skipping covered ones."""
    chains = sorted(
        (
            flat_matches[0] - flat_matches[-3] - flat_matches[-1],
            excerpt["source_id"],
            flat_matches,
            excerpt["lead"],
            excerpt["rest"],
        )
        for excerpt in excerpts
        for flat_matches in excerpt["chains"]
    )
    tokenize = lru_cache(maxsize=2)(lambda text: text.lower().split())
    covered = bytearray(len(words))
    for negative_length, source_id, flat_matches, prefix, suffix in chains:
        if (
            0
            not in covered[
                max(flat_matches[0] - SLACK_WORDS, 0) : flat_matches[0]
                - negative_length
                + SLACK_WORDS
            ]
        ):
            continue
        prefix = tokenize(prefix)
        matches = [
            Match(start, source_start + len(prefix), length)
            for start, source_start, length in batched(flat_matches, 3)
        ]
        for alignment in align(
            words, prefix + tokenize(suffix), matches, max_edit_share
        ):
            if (
                alignment.end - alignment.start >= min_words
                and 0 in covered[alignment.start : alignment.end]
            ):
                alignment = _extend_over_repeats(words, alignment, min_words)
                covered[alignment.start : alignment.end] = b"\1" * (
                    alignment.end - alignment.start
                )
                yield source_id, alignment


def _align_chains(
    column: pa.Array, excerpts: pa.ListArray, min_words: int, max_edit_share: float
) -> dict:
    texts = TextBuffer(column, fold=True)
    words = WordSpans(texts)
    passages = [[] for _ in range(len(column))]
    is_duplicate = np.zeros(len(words.starts), bool)
    for index, doc_excerpts in enumerate(listed(excerpts)):
        if not doc_excerpts:
            continue
        byte_offset = texts.offsets[index]
        word_offset = words.offsets[index]
        doc_words = texts.data[byte_offset : texts.offsets[index + 1]].split()
        for source_id, (start, end, edits) in _find_passages(
            doc_words, doc_excerpts, min_words, max_edit_share
        ):
            is_duplicate[word_offset + start : word_offset + end] = True
            byte_span = (
                words.starts[word_offset + start] - byte_offset,
                words.ends[word_offset + end - 1] - byte_offset,
            )
            passages[index].append((source_id, *byte_span, end - start, edits))
        passages[index].sort(key=lambda passage: passage[1:])
    passages = pa.array(passages, pa.list_(PASSAGE_TYPE))
    return {
        "n_words": words.counts,
        "n_repeated": np.bincount(words.owners[is_duplicate], minlength=len(column)),
        "passages": passages,
        "rest": cut_texts(column, passages)["rest"],
    }


def _find_window_hits(
    texts: DataFrame, min_words: int, expected_seeds: int, buckets: int
) -> DataFrame:
    """Return packed hits for every window of ``min_words`` that also occurs in an earlier document."""
    length = (min_words + 1) // 2
    span = min_words - length + 1
    find_anchors = partial(
        _seeds, pick=partial(_select_anchors, length=length, span=span)
    )
    find_windows = partial(
        _seeds, pick=partial(_select_anchored_windows, length=min_words, span=span)
    )
    anchors = find_shared_occurrences(
        texts, find_anchors, POSITION_FIELDS, 2 * expected_seeds // span
    )
    anchored_texts = bloom_prefilter(texts, anchors, DOC_KEY)
    anchors = anchors.groupBy(DOC_KEY).agg(collect_set("word").alias("anchors"))
    return find_packed_hits(
        lookup(anchored_texts, anchors, DOC_KEY, "inner"),
        find_windows,
        expected_seeds,
        buckets,
    )


def _build_first_occurrence_chains(
    texts: DataFrame, short: int, min_words: int
) -> DataFrame:
    """Build chains from each document to the first occurrences of its seeds and windows."""
    expected_seeds = count_text_bytes(texts) // BYTES_PER_WORD
    buckets = estimate_bucket_count(texts, expected_seeds)
    hits = _find_window_hits(texts, min_words, expected_seeds, buckets)
    for part in range(NUM_SEED_PARTS):
        find_seeds = partial(
            _seeds,
            pick=partial(_select_seeds, short=short, part=part, parts=NUM_SEED_PARTS),
        )
        hits = hits.union(
            find_packed_hits(
                texts, find_seeds, expected_seeds // NUM_SEED_PARTS, buckets
            )
        )

    def chain_bucket(packed_hits: pa.Table) -> pa.Table:
        return pa.table(
            _build_chains(_merge_hits(unpack_hits(packed_hits)), min_words // 3)
        )

    parts = (
        hits.where(col("bucket") % NUM_SEED_PARTS == part).groupBy("bucket")
        for part in range(NUM_SEED_PARTS)
    )
    return union_by_name(
        *(
            materialize(
                part.applyInArrow(chain_bucket, from_arrow_schema(CHAIN_SCHEMA)),
                "chains",
            )
            for part in parts
        )
    )


def _chained(hits: DataFrame, min_span: int) -> DataFrame:
    """Build chains from ``hits``, each pairing a document's ``word`` with a seed position ``first`` in another."""
    source_columns = (
        f"first.{name} AS source_{name}" for name in ("id", *POSITION_FIELDS)
    )
    hits = (
        hits.where("id > first.id")
        .selectExpr(*DOC_KEY, "word", *source_columns)
        .repartition(*PAIR_KEY)
        .sortWithinPartitions(PAIR_KEY)
    )
    return materialize(
        hits.mapInArrow(
            partial(_chain_batches, min_span=min_span), from_arrow_schema(CHAIN_SCHEMA)
        ),
        "chains",
    )


def _build_excerpts(texts: DataFrame, chains: DataFrame) -> DataFrame:
    """Return one row per document and source ``excerpt``, with its ``chains`` as flattened lists of matches.

    ``lead`` is the source text before the start of the chains, and ``rest`` is the text from there on.
    """
    sources = texts.selectExpr(
        "id AS source_id", "variant AS source_variant", "binary(text) AS source"
    )
    flat_matches = expr(
        "flatten(transform(matches, match -> array(match.start, match.source_start, match.length)))"
    )
    grouped = chains.groupBy(*PAIR_KEY, "first_byte", "end_byte").agg(
        collect_list(flat_matches).alias("chains")
    )
    margin = least("first_byte", lit(MARGIN_BYTES))
    prefix = substring("source", col("first_byte") - margin + 1, margin)
    suffix = substring(
        "source",
        col("first_byte") + 1,
        col("end_byte") - col("first_byte") + MARGIN_BYTES,
    )
    excerpt = struct(
        "source_id", "chains", prefix.alias("lead"), suffix.alias("rest")
    ).alias("excerpt")
    joined = lookup(
        grouped,
        bloom_prefilter(sources, chains, SOURCE_KEY).distinct(),
        SOURCE_KEY,
        "inner",
    )
    return materialize(joined.select(*DOC_KEY, excerpt), "excerpts")


def _group_excerpts_by_document(excerpts: DataFrame) -> DataFrame:
    return excerpts.groupBy(DOC_KEY).agg(collect_list("excerpt").alias("excerpts"))


def _with_text(
    doc_attributes: DataFrame, texts: DataFrame, keys: DataFrame
) -> DataFrame:
    """Join the document text to ``doc_attributes``, which has one row per document in ``keys``."""
    return (
        bloom_prefilter(texts, keys, DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .join(doc_attributes, DOC_KEY)
    )


def _with_extents(chains: DataFrame) -> DataFrame:
    """Add each chain's ``start`` and ``end`` in its document, and its ``source_end``."""
    last_match = element_at("matches", -1)
    return chains.withColumns(
        {
            "start": col("matches")[0]["start"],
            "end": last_match["start"] + last_match["length"],
            "source_end": col("source_word")
            + last_match["source_start"]
            + last_match["length"],
        }
    )


def _filter_unresolved_extents(
    batches: Iterable[pa.RecordBatch], min_words: int, max_edit_share: float
) -> Iterator[pa.RecordBatch]:
    """Yield the ``extents`` within about a passage length of a word that the document's chains do not remove."""
    radius = min_words + LONG_SEED_WORDS + SLACK_WORDS
    for docs in iter_chunks(batches):
        is_unresolved = []
        texts = docs["text"].cast(pa.large_binary()).to_pylist()
        for text, excerpts, extents in zip(
            texts, listed(docs["excerpts"]), listed(docs["extents"]), strict=True
        ):
            words = text.lower().split()
            is_retained = np.ones(len(words), bool)
            for _, passage in _find_passages(
                words, excerpts, min_words, max_edit_share
            ):
                is_retained[passage.start : passage.end] = False
            is_unresolved += (
                is_retained[
                    max(extent["start"] - radius, 0) : extent["end"] + radius
                ].any()
                for extent in extents
            )
        yield pa.RecordBatch.from_struct_array(
            docs["extents"].flatten().filter(np.array(is_unresolved, bool))
        )


def _find_short_chains(
    texts: DataFrame,
    chains: DataFrame,
    excerpts: DataFrame,
    min_words: int,
    max_edit_share: float,
) -> DataFrame:
    """Return the extents of chains not contained in a passage-length chain, after :func:`_filter_unresolved_extents`."""
    covered_end = expr(f"max(IF(end - start >= {min_words}, end, 0))").over(
        Window.partitionBy(*DOC_KEY).orderBy("start")
    )
    short_chains = (
        _with_extents(chains)
        .withColumn("reach", covered_end)
        .where("reach < end")
        .select(*PAIR_KEY, *EXTENT_COLUMNS)
    )
    short_chains = materialize(short_chains, "short-chains")
    doc_extents = short_chains.groupBy(DOC_KEY).agg(
        collect_list(struct(*short_chains.columns)).alias("extents")
    )
    docs = _with_text(
        doc_extents.join(
            _group_excerpts_by_document(
                bloom_prefilter(excerpts, short_chains, DOC_KEY)
            ),
            DOC_KEY,
        ),
        texts,
        short_chains,
    )
    filter_unresolved = partial(
        _filter_unresolved_extents, min_words=min_words, max_edit_share=max_edit_share
    )
    return materialize(
        docs.mapInArrow(filter_unresolved, short_chains.schema), "unsettled-chains"
    )


def _locate_source_segments(chains: DataFrame, short: DataFrame) -> DataFrame:
    """Return each segment's ``start`` and ``end`` in the documents that contain it, flagging ``short`` chains.

    A segment, identified by the ``piece`` column, is a range of a source formed by merging overlapping short chains.
    """
    source_window = Window.partitionBy(*SOURCE_KEY).orderBy("source_word")
    previous_max_end = F.max("source_end").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = (
        short.groupBy(*SOURCE_KEY, "source_word")
        .agg(F.max("source_end").alias("source_end"))
        .withColumn(
            "opens", coalesce(previous_max_end <= col("source_word"), lit(True))
        )
        .withColumn("low", expr("max(IF(opens, source_word, 0))").over(source_window))
        .groupBy(*SOURCE_KEY, "low")
        .agg(F.max("source_end").alias("high"))
    )
    matches = chains.selectExpr(*PAIR_KEY, "source_word", "inline(matches)").selectExpr(
        *PAIR_KEY,
        "start",
        "start + length AS end",
        "source_word + source_start AS source_word",
        "false AS short",
    )
    matches = matches.withColumn("source_end", expr("source_word + end - start"))
    joined = lookup(
        union_by_name(matches, short.withColumn("short", lit(True))),
        segments,
        SOURCE_KEY,
        "inner",
    )
    return joined.where("source_word < high AND low < source_end").selectExpr(
        *DOC_KEY,
        "xxhash64(source_id, source_variant, low) AS piece",
        "start + greatest(low - source_word, 0) AS start",
        "end - greatest(source_end - high, 0) AS end",
        "short",
    )


def _select_seeds_near_extents(
    docs: pa.RecordBatch, seeds: pa.RecordBatch, min_words: int
) -> Iterator[tuple]:
    """Yield the row indices, segment ID and flags of nearby ``seeds`` per document, segment and seed length.

    A seed is ``beyond`` a short chain if it extends past it by at least half the words the chain needs to reach
    ``min_words``, and ``within`` it otherwise.
    """
    ids, variants, positions, lengths = (
        seeds[name].to_numpy() for name in (*DOC_KEY, "word", "length")
    )
    segments_by_doc = dict(
        zip(
            zip(*(listed(docs[name]) for name in DOC_KEY), strict=True),
            listed(docs["pieces"]),
            strict=True,
        )
    )
    for offset, count in zip(*find_runs(ids, variants, lengths), strict=True):
        doc_positions = positions[offset : offset + count]
        length = lengths[offset]
        for segment in segments_by_doc[ids[offset], variants[offset]]:
            start, end, is_short = np.array(segment["extents"]).T
            low, high = np.searchsorted(
                doc_positions, (start - min_words - length + 1, end + min_words)
            )
            half_missing = (min_words - (end - start) + 1) // 2
            left, right = np.searchsorted(
                doc_positions, (start - half_missing + 1, end + half_missing - length)
            ).clip(low, high)
            base = low.min()
            size = high.max() - low.min()
            flank_mask = np.tile(is_short > 0, 2)
            nearby = np.flatnonzero(spans_to_mask(low - base, high - base, size))
            is_beyond = spans_to_mask(
                np.append(low, right)[flank_mask] - base,
                np.append(left, high)[flank_mask] - base,
                size,
            )
            is_within = spans_to_mask(
                left[is_short > 0] - base,
                np.maximum(left, right)[is_short > 0] - base,
                size,
            )
            yield offset + base + nearby, np.full(
                len(nearby), segment["piece"], np.int64
            ), is_beyond[nearby], is_within[nearby]


def _find_seeds_near_segments(
    batches: Iterable[pa.RecordBatch],
    find_seeds: Callable[[pa.RecordBatch], pa.RecordBatch],
    min_words: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each seed once per nearby segment, even if the segment occurs several times in the document."""
    for docs in iter_chunks(batches):
        seeds = find_seeds(docs)
        if selections := list(_select_seeds_near_extents(docs, seeds, min_words)):
            row_indices, *extra_columns = map(
                np.concatenate, zip(*selections, strict=True)
            )
            column_names = [*seeds.column_names, "piece", "beyond", "within"]
            yield pa.record_batch(
                [*seeds.take(row_indices).columns, *map(pa.array, extra_columns)],
                column_names,
            )


def _with_context_hashes(bucket: pa.Table, reach: int) -> pa.Table:
    """Return the ``sought`` seeds with a context hash in the ``layout`` column.

    The hash covers the values and relative positions of seeds within ``reach`` words with equal or higher ``demand``.
    """
    bucket = bucket.sort_by(
        [(name, "ascending") for name in (*DOC_KEY, "piece", "word")]
    )
    seeds, word_indices, demand = (
        bucket[name].to_numpy() for name in ("seed", "word", "demand")
    )
    positions = (
        np.cumsum(
            run_start_mask(*(bucket[name].to_numpy() for name in (*DOC_KEY, "piece")))
        )
        << 32
    ) + word_indices
    targets = np.flatnonzero(bucket["sought"].to_numpy())
    low, high = np.searchsorted(
        positions, (positions[targets] - reach, positions[targets] + reach + 1)
    )
    context_hashes = np.zeros(len(targets), np.uint64)
    active = np.arange(len(targets))
    while len(active):
        target, neighbor = targets[active], low[active]
        neighbor_hashes = mix64(
            mix64(seeds[neighbor].view(np.uint64))
            + (positions[neighbor] - positions[target]).view(np.uint64)
        )
        context_hashes[active] += neighbor_hashes * (demand[neighbor] >= demand[target])
        low[active] += 1
        active = active[neighbor + 1 < high[active]]
    return bucket.take(targets).append_column(
        "layout", pa.array(context_hashes.view(np.int64))
    )


def _find_first_occurrences_by_context(
    nearby_seeds: DataFrame, min_words: int
) -> DataFrame:
    """Return the ``first`` occurrence of each distinct context, per segment and seed beyond a short chain to it.

    A context includes only seeds that a later document has near a short chain, and only if they are within such a chain
    or queried at least as often as this seed. So the rarest seed that a short chain shares with any candidate leads to
    a candidate that is no later and has all their common seeds at the same offsets. Frequent seeds have few contexts.
    """
    queries = nearby_seeds.where("beyond OR within").groupBy("piece", "seed")
    demand = expr(f"IF(any(within), {2**63 - 1}L, count(*)) AS demand")
    queries = queries.agg(
        demand,
        expr("max(id) AS last_id"),
        expr("max(IF(beyond, id, NULL)) AS last_seeker"),
    )
    candidates = lookup(nearby_seeds, queries, ["piece", "seed"], "inner").where(
        "id < last_id"
    )
    candidates = candidates.selectExpr(
        "piece",
        "seed",
        "id",
        *POSITION_FIELDS,
        "demand",
        "(id < last_seeker) <=> true AS sought",
    )
    buckets = candidates.groupBy(
        pmod(
            xxhash64(*DOC_KEY, "piece"),
            lit(estimate_bucket_count(nearby_seeds, nearby_seeds.count())),
        )
    )
    schema = candidates.withColumn("layout", col("seed")).schema.toNullable()
    hashed = buckets.applyInArrow(
        lambda bucket: _with_context_hashes(bucket, 2 * min_words), schema
    )
    return (
        hashed.groupBy("piece", "seed", "layout")
        .agg(F.min(struct("id", *POSITION_FIELDS)).alias("first"))
        .drop("layout")
    )


def _with_seed_runs(seeds: DataFrame) -> DataFrame:
    """Add the ``previous`` seed in each seed's run, if any, the seeds from it ``onward`` and their byte ``ends``."""
    partition_keys = [*DOC_KEY, "piece", "length"]
    word = col("word")
    seed_window = Window.partitionBy(*partition_keys).orderBy(word)
    lookahead_window = (
        Window.partitionBy(*partition_keys, "stretch")
        .orderBy(word)
        .rowsBetween(0, STRETCH_SEEDS)
    )
    return (
        seeds.withColumn(
            "previous",
            when(
                lag(word).over(seed_window) == word - 1, lag("seed").over(seed_window)
            ),
        )
        .withColumn(
            "stretch",
            word
            - (word - expr("max(IF(previous IS NULL, word, 0))").over(seed_window))
            % STRETCH_SEEDS,
        )
        .withColumns(
            {
                "previous": when(word > col("stretch"), col("previous")),
                "onward": collect_list("seed").over(lookahead_window),
                "ends": collect_list(col("first_byte") + col("n_bytes")).over(
                    lookahead_window
                ),
            }
        )
    )


def _match_common_seed_runs(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match query seeds to earlier candidates with the same segment and seed, returning one hit per common run.

    If the previous seeds also match, their hit already covers this one. Candidates are therefore grouped by previous
    seed, each query skips the group with its own previous seed, and each hit extends for as long as the seeds match.
    """
    join_keys = ["piece", "seed"]
    candidates = materialize(_with_seed_runs(candidates), "next-holders")
    earliest_ids = candidates.groupBy(join_keys).agg(F.min("id").alias("earliest"))
    queries = lookup(
        bloom_prefilter(queries, candidates, join_keys),
        earliest_ids,
        join_keys,
        "inner",
    ).where("id > earliest")
    queries = _with_seed_runs(queries).selectExpr(
        *join_keys, *DOC_KEY, "word", "previous AS own_previous", "onward AS own_onward"
    )
    candidate_groups = candidates.groupBy(*join_keys, "previous").agg(
        F.min("id").alias("earliest")
    )
    run_starts = lookup(queries, candidate_groups, join_keys, "inner").where(
        "id > earliest AND (own_previous = previous) IS NOT TRUE"
    )
    candidates = candidates.select(
        *join_keys,
        "previous",
        "onward",
        "ends",
        struct("id", *POSITION_FIELDS).alias("first"),
    )
    hits = lookup(run_starts, candidates, [*join_keys, "previous"], "inner").where(
        "id > first.id"
    )
    match_flags_sql = "array_append(zip_with(own_onward, onward, (own, other) -> own <=> other), false)"
    hits = hits.withColumn(
        "further", expr(f"int(array_position({match_flags_sql}, false)) - 2")
    )
    source_position = col("first").withField("length", expr("first.length + further"))
    source_position = source_position.withField(
        "n_bytes", expr("ends[further] - first.first_byte")
    )
    return hits.select(*DOC_KEY, "word", source_position.alias("first"))


def _find_secondary_hits(
    texts: DataFrame,
    segments: DataFrame,
    find_seeds: Callable[[pa.RecordBatch], pa.RecordBatch],
    min_words: int,
) -> DataFrame:
    """Find hits between the text around each short chain and documents that may contain more of the passage.

    Such a document contains the same segment and matches at least half of the missing words on one side, so it shares
    a seed there. Documents that share only short boilerplate are therefore never paired.
    """
    extents = segments.groupBy(*DOC_KEY, "piece").agg(
        expr("collect_list(array(start, end, int(short))) AS extents")
    )
    doc_segments = extents.groupBy(DOC_KEY).agg(
        collect_list(struct("piece", "extents")).alias("pieces")
    )

    column_types = {
        "seed": "long",
        "id": "long",
        **POSITION_FIELDS,
        "piece": "long",
        "beyond": "boolean",
        "within": "boolean",
    }
    find_nearby_seeds = partial(
        _find_seeds_near_segments, find_seeds=find_seeds, min_words=min_words
    )
    nearby_seeds = _with_text(doc_segments, texts, segments).mapInArrow(
        find_nearby_seeds, ", ".join(map(" ".join, column_types.items()))
    )
    nearby_seeds = materialize(nearby_seeds, "seeds-near-pieces")
    candidates = _find_first_occurrences_by_context(nearby_seeds, min_words).select(
        "piece", "seed", "first.*"
    )
    return _match_common_seed_runs(nearby_seeds.where("beyond"), candidates)


def _build_all_excerpts(
    texts: DataFrame, min_words: int, max_edit_share: float
) -> DataFrame:
    """Run :func:`_build_excerpts` on the first-occurrence chains and the secondary chains, and union the results."""
    short_seed_length = _short_seed_words(min_words, max_edit_share)
    find_seeds = partial(_seeds, pick=partial(_select_seeds, short=short_seed_length))
    chains = materialize_with_cleanup(
        texts.sparkSession,
        partial(_build_first_occurrence_chains, texts, short_seed_length, min_words),
        "chains",
    )
    excerpts = _build_excerpts(texts, chains)
    segments = _locate_source_segments(
        chains, _find_short_chains(texts, chains, excerpts, min_words, max_edit_share)
    )
    secondary_chains = _chained(
        _find_secondary_hits(
            texts, materialize(segments, "held-pieces"), find_seeds, min_words
        ),
        0,
    )
    return union_by_name(excerpts, _build_excerpts(texts, secondary_chains))


def remove_fuzzy_passages(
    docs: DataFrame, min_words: int = 50, max_edit_share: float = 0.2
) -> DataFrame:
    """Remove near-duplicate passages of at least ``min_words`` that occur in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace, with A to Z lowercased. Exact duplicates are always found. An edited passage is
    found if its seeds span a third of ``min_words``; with the defaults, any 4 consecutive unchanged words form a seed.
    Replaces ``text`` and adds ``n_words``, ``n_removed_words`` and ``passages``, which lists each passage's source,
    byte range, word count and edit count. Null text has zero words and stays null. See :mod:`katauti.llm` for how
    duplicate rows, null IDs, other columns and empty tables are handled.
    """
    if not 0 < max_edit_share <= 0.5:
        raise ValueError("max_edit_share must be above 0 and at most 0.5.")
    excerpts = _group_excerpts_by_document(
        _build_all_excerpts(select_keyed_text(docs), min_words, max_edit_share)
    )
    passage_fields = ", ".join(f"{name}: long" for name in PASSAGE_TYPE.names)
    align_udf = text_udf(
        partial(_align_chains, min_words=min_words, max_edit_share=max_edit_share),
        f"n_words long, n_repeated long, passages array<struct<{passage_fields}>>, rest binary",
    )
    text = col("document.text").cast("string")
    aligned_docs = join_document_attributes(docs, excerpts).select(
        "document", align_udf(text, "excerpts").alias("aligned")
    )
    return unwrap_documents(
        aligned_docs,
        {
            "text": when(text.isNotNull(), col("aligned.rest").cast("string")),
            "n_words": col("aligned.n_words"),
            "n_removed_words": col("aligned.n_repeated"),
            "passages": col("aligned.passages"),
        },
    )
