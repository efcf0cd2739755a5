"""Detect benchmark contamination in documents using a set similarity join with prefix filtering.

A *window* of a benchmark item is a set of shingles and their offsets. A document span of the same size contains the
window if enough of those shingles match. If at most k may be missing, any k + 1 of them must include a match, so only
the window's *prefix* is joined: its k + 1 rarest shingles in the corpus. Each joined row gives a candidate position
for the window. Length and position filters prune the candidates, and the rest are verified by comparing words.

The benchmark can be any size. Only a fixed-size bitmap is broadcast, and it filters out shingles that cannot match
before the shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    translate,
)

from katauti.llm.arrays import lengths_to_offsets
from katauti.llm.documents import (
    DOC_KEY,
    wrap_documents,
    select_keyed_text,
    materialize,
    unwrap_documents,
    join_document_attributes,
)
from katauti.llm.texts import (
    TextBuffer,
    WordSpans,
    byte_class,
    iter_chunks,
    extract_substrings,
    hash_shingles,
    text_udf,
)
from katauti.operators.joins import lookup

# A word is a run of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_BYTES = byte_class([*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)])
CAPITAL_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

PREFILTER_BITS = 1 << 25


@dataclass(frozen=True)
class OverlapConfig:
    """Settings that define a match with benchmark text.

    Each item is split into sliding windows of ``window_words`` words. If the item is shorter, or ``window_words`` is
    None, the whole item is one window. A window matches when at least a ``min_containment`` fraction of its shingles
    appear at their expected offsets, so a value of 1 requires the exact word sequence.
    """

    window_words: int | None = 10
    shingle_words: int = 4
    min_containment: float = 1.0

    def __post_init__(self) -> None:
        if not 0 < self.min_containment <= 1:
            raise ValueError("min_containment must be above 0 and at most 1.")


@dataclass(frozen=True)
class _Sieve:
    """A single-hash Bloom filter over shingle tokens. ``widths`` lists the shingle sizes in words."""

    bitmap: np.ndarray
    widths: Sequence[int]

    @classmethod
    def of(cls, tokens: DataFrame, widths: Sequence[int]) -> "_Sieve":
        bits = tokens.selectExpr(f"token & {PREFILTER_BITS - 1} AS bit")
        bitmap_blocks = (
            bits.groupBy(expr("bit DIV 64"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .toArrow()
        )
        bitmap = np.zeros(PREFILTER_BITS // 64, np.int64)
        bitmap[bitmap_blocks[0].to_numpy()] = bitmap_blocks[1].to_numpy()
        return cls(bitmap, widths)

    def passing(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and token of each shingle that passes the filter, sorted by position."""
        hashes = words.hashes()
        candidates = [np.zeros((2, 0), np.int64)]
        for width in self.widths:
            starts, tokens = hash_shingles(hashes, words.owners, width)
            bits = tokens.view(np.int64) & (PREFILTER_BITS - 1)
            hit_indices = np.flatnonzero(self.bitmap[bits >> 6] >> (bits & 63) & 1)
            candidates.append(
                np.stack((starts[hit_indices], tokens.view(np.int64)[hit_indices]))
            )
        starts, tokens = np.concatenate(candidates, axis=1)
        order = np.argsort(starts, kind="stable")
        return starts[order], tokens[order]


def _tokenize(column: pa.Array) -> WordSpans:
    return WordSpans(TextBuffer(column, fold=True), WORD_BYTES)


def _hash_shingles(column: pa.Array) -> dict:
    """Hash each text as a single shingle."""
    words = _tokenize(column)
    hashes = words.hashes()
    tokens = np.zeros(len(column), np.uint64)
    for width in np.unique(words.counts).tolist():
        word_mask = words.counts[words.owners] == width
        tokens[words.counts == width] = hash_shingles(
            hashes[word_mask], words.owners[word_mask], width
        )[1]
    return {"token": tokens.view(np.int64)}


def _count_tokens(
    batches: Iterator[pa.RecordBatch], sieve: _Sieve
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokens, counts = np.unique(
            sieve.passing(_tokenize(chunk["text"]))[1], return_counts=True
        )
        yield pa.record_batch({"token": tokens, "frequency": counts})


def _probe_shingles(column: pa.Array, sieve: _Sieve, reach: int) -> dict:
    """Return each text's word count and the shingles that pass the Bloom filter.

    ``context`` is the text within ``reach`` words of the shingle's first word, and ``lead`` is the number of context
    words before the shingle.
    """
    words = _tokenize(column)
    starts, tokens = sieve.passing(words)
    doc_indices = words.owners[starts]
    first_words = np.maximum(starts - reach, words.offsets[doc_indices])
    last_words = np.minimum(starts + reach, words.offsets[doc_indices + 1] - 1)
    context = extract_substrings(
        words.texts,
        words.starts[first_words],
        words.ends[last_words] - words.starts[first_words],
    )
    fields = {
        "token": tokens,
        "position": starts - words.offsets[doc_indices],
        "lead": starts - first_words,
        "context": context,
    }
    probes = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(doc_indices, minlength=len(column))),
        pa.record_batch(fields).to_struct_array(),
    )
    return {"n_words": words.counts, "probes": probes}


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _build_item_windows(benchmark: DataFrame, window_words: int | None) -> DataFrame:
    """Split each benchmark item into distinct sliding windows, one ``words`` array per row."""
    words = _split_words(
        translate(col("text").cast("string"), CAPITAL_LETTERS, CAPITAL_LETTERS.lower())
    )
    width = least(size("words"), lit(window_words).cast("int"))
    return (
        benchmark.select("item_id", words.alias("words"))
        .where(size("words") > 0)
        .select(
            "item_id",
            "words",
            explode(sequence(lit(1), size("words") - width + 1)).alias("first"),
        )
        .select("item_id", F.slice("words", col("first"), width).alias("words"))
        .distinct()
    )


def _build_window_shingles(windows: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Explode each distinct window into shingles of ``width`` words, one row per ``offset``.

    ``size`` is the window's shingle count, and ``needed`` is the minimum number that must match.
    """
    shingle = array_join(F.slice("words", col("offset") + 1, col("width")), " ")
    return (
        windows.select("words")
        .distinct()
        .withColumn("width", least(size("words"), lit(overlap.shingle_words)))
        .withColumn("size", size("words") - col("width") + 1)
        .withColumn(
            "needed",
            ceil(col("size") * lit(overlap.min_containment).cast("decimal(9,6)")).cast(
                "int"
            ),
        )
        .withColumn("offset", explode(sequence(lit(0), col("size") - 1)))
        .withColumn("token", text_udf(_hash_shingles, "token long")(shingle)["token"])
    )


def _select_prefix_shingles(
    texts: DataFrame, window_shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    count_tokens = partial(_count_tokens, sieve=_Sieve.of(window_shingles, widths))
    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "token long, frequency long"
    )
    frequencies = partial_counts.groupBy("token").agg(
        F.sum("frequency").alias("frequency")
    )
    rarity_rank = row_number().over(
        Window.partitionBy("words").orderBy(
            asc_nulls_first("frequency"), "token", "offset"
        )
    )
    ranked = lookup(window_shingles, frequencies, ["token"]).withColumn(
        "rarity", rarity_rank
    )
    return ranked.where("rarity <= size - needed + 1").drop("frequency", "rarity")


def _find_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the document key and the ``first`` and ``last`` word positions of each verified window match."""
    exact_match_sql = (
        "slice(found, int(greatest(lead - offset, 0) + 1), size(words)) = words"
    )
    match_count_sql = """size(filter(
        sequence(low, greatest(low, high)),
        at -> slice(found, int(lead - offset + at + 1), width) = slice(words, int(at + 1), width)
    ))"""
    return (
        probes.select(*DOC_KEY, "n_words", inline("probes"))
        .join(prefixes, "token")
        .where("n_words - width + 1 >= needed")
        .withColumn("start", col("position") - col("offset"))
        .selectExpr(
            "*",
            "greatest(-start, 0) AS low",
            "least(n_words - width - start, size - 1) AS high",
        )
        .where("high - low + 1 >= needed")
        .withColumn("found", _split_words(col("context").cast("string")))
        .where(f"IF(needed = size, {exact_match_sql}, {match_count_sql} >= needed)")
        .selectExpr(
            *DOC_KEY,
            "words",
            "start + low AS first",
            "start + high + width - 1 AS last",
        )
    )


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the word count per document, the benchmark windows, and their occurrences in the documents."""
    texts = select_keyed_text(docs)
    windows = materialize(
        _build_item_windows(benchmark, overlap.window_words), "windows"
    )
    window_shingles = materialize(
        _build_window_shingles(windows, overlap), "window-shingles"
    )
    widths, max_window_words = window_shingles.agg(
        collect_set("width"), F.max(size("words"))
    ).first()
    prefixes = materialize(
        _select_prefix_shingles(texts, window_shingles, widths), "prefixes"
    )

    probe_udf = text_udf(
        partial(
            _probe_shingles,
            sieve=_Sieve.of(prefixes, widths),
            reach=(max_window_words or 1) - 1,
        ),
        "n_words long, probes array<struct<token: long, position: long, lead: long, context: binary>>",
    )
    probes = materialize(
        texts.select(*DOC_KEY, probe_udf("text").alias("probed")).select(
            *DOC_KEY, "probed.*"
        ),
        "probes",
    )
    occurrences = materialize(
        _find_occurrences(probes, prefixes).distinct(), "occurrences"
    )
    return probes.select(*DOC_KEY, "n_words").distinct(), windows, occurrences


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag documents that contain benchmark text.

    Adds ``n_words``, ``n_hit`` (the number of words covered by a matching window), the sorted ``item_ids`` of the
    matching items, and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores ASCII punctuation and case. Null text has
    no words, and an item with no words never matches. An item with a null id counts toward ``n_hit`` but is omitted
    from ``item_ids``. See :mod:`katauti.llm` for how duplicate rows, null ids, extra columns and empty input are
    handled.
    """
    word_counts, windows, occurrences = _search_benchmark(docs, benchmark, overlap)
    hit_words = occurrences.select(
        *DOC_KEY, explode(sequence("first", "last"))
    ).distinct()
    hit_counts = hit_words.groupBy(DOC_KEY).agg(count("*").alias("n_hit"))
    item_ids = array_sort(collect_set("item_id")).alias("item_ids")
    matched_items = (
        occurrences.select(*DOC_KEY, "words")
        .distinct()
        .join(windows, "words")
        .groupBy(DOC_KEY)
        .agg(item_ids)
    )
    doc_stats = word_counts.join(
        hit_counts.join(matched_items, DOC_KEY), DOC_KEY, "left"
    )
    return unwrap_documents(
        join_document_attributes(docs, doc_stats),
        {
            "n_words": col("n_words"),
            "n_hit": coalesce("n_hit", lit(0)),
            "item_ids": coalesce("item_ids", array()),
            "contaminated": col("n_hit").isNotNull(),
        },
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag and return the rest unchanged.

    Document text is not shuffled if only a few rows are dropped.
    """
    *_, occurrences = _search_benchmark(docs, benchmark, overlap)
    contaminated_keys = materialize(
        occurrences.select(DOC_KEY).distinct(), "contaminated"
    )
    return unwrap_documents(
        wrap_documents(docs).join(contaminated_keys, DOC_KEY, "left_anti"), {}
    )
