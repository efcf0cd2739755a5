"""Remove exact and near-duplicate lines across the corpus, using only DataFrame functions.

Lines that share a blocking key are linked if their normalised texts are similar by edit distance, and each connected
component keeps its first occurrence. There are two independent kinds of key, and a match on either is sufficient.

The first kind is character n-grams: a line's first, its last, and those with a low hash. An edit changes only the
n-grams that it overlaps, and an edit in one place always leaves the first or the last intact.

The second comes from a 64-bit SimHash of the line's words, which is unaffected by any number of changed digits. The
bits are split into blocks; fingerprints that differ in at most ``max_bits`` agree in all but that many blocks, so they
share the key for some combination of the remaining blocks (Manku, Jain and Das Sarma, 2007).
"""

from collections.abc import Iterator
from decimal import Decimal
from functools import partial
from itertools import combinations, pairwise
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    contains,
    decode,
    encode,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from katauti.llm.documents import (
    DOC_KEY,
    interim_tables,
    select_keyed_text,
    materialize,
    materialize_with_cleanup,
    unwrap_documents,
    join_document_attributes,
)
from katauti.llm.linking import BucketSearch
from katauti.operators.joins import semi_join, lookup, bloom_prefilter, union_by_name

SIMHASH_BITS = 64
LETTER_PATTERN = r"[\p{L}\p{M}]"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Votes for several bits are summed in parallel lanes of one integer. 16-bit lanes suffice for lines up to this size.
SHORT_LINE_BYTES = 8192

# Keys are made long enough that the key space has this many values per distinct line.
KEYS_PER_LINE = 8

# N-gram widths, from short lines to long ones, and the average number of n-grams sampled as keys per line.
NGRAM_WIDTHS = (1, 2, 4, 8, 12, 16, 20)
NGRAMS_PER_LINE = 24

FIRST_PIVOTS, PIVOT_GROWTH = 8, 64

# Maximum lookahead when the greedy comparison of two lines searches for the next common word.
MAX_SKIPPED_WORDS = 4

# The edit distance prefilter skips a segment of this many characters if both lines contain it.
COMMON_SEGMENT_LENGTH = 8

# Candidate pairs can be many times larger than the text, so they are compared in batches. Each batch is sized to this
# fraction of the text's bytes, subject to the minimum.
PART_SHARE, MIN_PART_BYTES = 0.5, 32 << 20


def _extract_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct line with a letter: its 64-bit hash as ``node``, ``first`` position and normalised ``text``."""
    lines = select_keyed_text(docs).select(
        *DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    by_text = lines.where(col("line").rlike(LETTER_PATTERN)).groupBy(
        xxhash64("line").alias("node"), "line"
    )
    lines = _with_columns_evaluated_once(
        by_text.agg(F.min(struct(*DOC_KEY, "line_no")).alias("first")),
        text=_normalised_line(),
    )
    return lines.select("node", "first", "text", octet_length("text").alias("n_bytes"))


def _compute_simhashes_in_lanes(lines: DataFrame, lane_bits: int) -> DataFrame:
    lane_mask = sum(1 << shift for shift in range(0, SIMHASH_BITS, lane_bits))
    words = lines.select(
        "node",
        explode(array_distinct(split(lower("line"), NON_LETTER_PATTERN))).alias("word"),
    )
    words = words.selectExpr(
        "node", "xxhash64(word) AS hash", "bigint(octet_length(word)) AS weight"
    )
    vote_sums = [
        expr(f"sum((shiftright(hash, {bit}) & {lane_mask}L) * weight) AS votes_{bit}")
        for bit in range(lane_bits)
    ]
    votes = words.groupBy("node").agg(F.sum("weight").alias("total"), *vote_sums)

    # With this bias, a lane carries into its second-highest bit if and only if its votes exceed half the total weight.
    carry_bit = lane_bits - 2
    bias = expr(f"({(1 << carry_bit) - 1}L - shiftright(total, 1)) * {lane_mask}L")
    majority_bits = (
        f"shiftleft(shiftright(votes_{bit} + bias, {carry_bit}) & {lane_mask}L, {bit})"
        for bit in range(lane_bits)
    )
    return votes.withColumn("bias", bias).select(
        "node", expr(" | ".join(majority_bits)).alias("simhash")
    )


def compute_simhashes(lines: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``simhash`` of its ``line``, computed from distinct words weighted by byte length."""
    is_short = octet_length("line") <= SHORT_LINE_BYTES
    return _compute_simhashes_in_lanes(lines.where(is_short), 16).unionByName(
        _compute_simhashes_in_lanes(lines.where(~is_short), 32)
    )


def _generate_key_masks(max_bits: int, n_lines: int) -> Iterator[int]:
    """Yield each key's bit mask. Any block count finds the same pairs; more blocks give more keys and smaller buckets."""
    n_blocks = max_bits + 1
    while (
        n_blocks < 3 * max_bits
        and 2 ** (SIMHASH_BITS * (n_blocks - max_bits) // n_blocks)
        < KEYS_PER_LINE * n_lines
    ):
        n_blocks += 1
    for key_blocks in combinations(range(n_blocks), n_blocks - max_bits):
        mask = sum(
            1 << bit for bit in range(SIMHASH_BITS) if bit % n_blocks in key_blocks
        )
        yield mask - (mask >> (SIMHASH_BITS - 1) << SIMHASH_BITS)


def _normalised_line() -> Column:
    return array_join(
        array_remove(split(lower("line"), NON_ALPHANUMERIC_PATTERN), ""), " "
    )


def _allowed_edits(size: Column, min_similarity: float) -> Column:
    return floor(size * lit(1 - Decimal(str(min_similarity)))).cast("int")


def _build_ngram_keys(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ``bucket`` of each sampled n-gram of a ``node``, with the character counts ``before`` and ``after``.

    Two lines are matched at the largest width that fits twice into the part of the longer line that must remain
    unedited. A line therefore also uses the widths of any longer lines that it could be similar to.
    """
    text, size, width, position = map(col, ("text", "size", "width", "at"))
    widths = (
        when(
            (greatest(size, lit(2)) >= 2 * current_width)
            & (size * min_similarity < 2 * next_width),
            current_width,
        )
        for current_width, next_width in pairwise((*NGRAM_WIDTHS, inf))
    )
    texts = lines.select("node", text, length(text).alias("size"))
    texts = texts.withColumn("width", explode(array_compact(array(*widths))))
    # N-grams wrap around, so that the ends of a line count as much as its middle. Slicing bytes takes constant time.
    texts = _with_columns_evaluated_once(
        texts, ring=concat_ws("\n", text, F.left(text, width)).cast("binary")
    )
    # Positions -1 and 0 are sentinels for the line's first and last n-gram, which are always keys.
    ngrams = texts.withColumn("at", explode(sequence(lit(-1), octet_length(text) + 1)))
    ngram_hash = xxhash64(substring("ring", position, width))
    bucket = when(position > 0, ngram_hash).otherwise(
        expr("xxhash64(at, IF(at < 0, left(text, width), right(text, width)))")
    )
    chars_before = when(position == 0, size).otherwise(
        length(substring("ring", 1, position - 1).cast("string"))
    )
    ngrams = ngrams.where(
        (position <= 0)
        | (shiftrightunsigned(ngram_hash, 11) / float(2**53) * size < NGRAMS_PER_LINE)
    )
    return ngrams.select(
        bucket.alias("bucket"),
        "node",
        chars_before.alias("before"),
        (size - chars_before).alias("after"),
    )


def _find_shared_ngram_keys(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return the :func:`_build_ngram_keys` rows that several lines may share. The rest shuffle only once, as hashes."""
    keys = _build_ngram_keys(lines, min_similarity)
    counts = keys.select("bucket").repartition("bucket").groupBy("bucket").count()
    shared_buckets = materialize(
        counts.where("count > 1").select("bucket"), "shared-grams"
    )
    return materialize(bloom_prefilter(keys, shared_buckets, ["bucket"]), "gram-keys")


def _find_candidate_pairs(
    members: DataFrame, max_bits: int, min_similarity: float
) -> DataFrame:
    """Pair each pivot with the members of its bucket that are in another component and could be similar.

    Aligning a shared n-gram takes at least as many edits as the length difference before it plus the one after it.
    """
    rows = members.select(
        "bucket",
        "simhash",
        "before",
        "after",
        "pivot",
        struct("node", "component").alias("one"),
    )
    aliased_columns = (
        f"{name} AS other_{name}" for name in ("simhash", "before", "after")
    )
    pivots = rows.where("pivot").selectExpr("bucket", *aliased_columns, "one AS other")
    max_edits = _allowed_edits(
        expr("greatest(before + after, other_before + other_after)"), min_similarity
    )
    return (
        rows.join(pivots, "bucket")
        .where(
            f"one.component != other.component AND bit_count(simhash ^ other_simhash) <= {max_bits}"
        )
        .where(
            expr("abs(before - other_before) + abs(after - other_after)") <= max_edits
        )
        .selectExpr("least(one, other) AS one", "greatest(one, other) AS other")
        .selectExpr(
            "one.node",
            "one.component AS left",
            "other.node AS other_node",
            "other.component AS right",
        )
        .distinct()
    )


def _common_word_length() -> Column:
    """Return the length, including spaces, of a common subsequence of ``words`` and ``other_words`` in one greedy pass."""
    words = col("words")
    other_words = col("other_words")

    def match_word(acc: Column, index: Column) -> Column:
        def match_after_skip(n_skipped: int) -> Column:
            other_index = acc["at"] + n_skipped
            next_word_matches = (
                get(words, index + 1).eqNullSafe(get(other_words, other_index + 1))
                if n_skipped
                else lit(True)
            )
            next_state = struct(
                (other_index + 1).alias("at"),
                (acc["common"] + length(words[index]) + 1).alias("common"),
            )
            return when(
                (words[index] == get(other_words, other_index)) & next_word_matches,
                next_state,
            )

        return coalesce(*map(match_after_skip, range(MAX_SKIPPED_WORDS + 1)), acc)

    initial_state = struct(lit(0).alias("at"), lit(0).alias("common"))
    return aggregate(sequence(lit(0), F.size(words) - 1), initial_state, match_word)[
        "common"
    ]


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, which stops the optimiser from inlining them at every use."""
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def _similar_pairs(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Return the pairs whose normalised texts, as ``words`` and ``other_words`` arrays, are close by edit distance.

    Edit distance takes quadratic time, so it is computed last. Keeping the common words and replacing the rest gives
    an upper bound, which is usually enough to accept a pair. Otherwise the common leading and trailing words are
    trimmed before the distance is computed.
    """

    def common_prefix_length(left_expr: str, right_expr: str) -> Column:
        match_flags = f"array_append(zip_with({left_expr}, {right_expr}, (a, b) -> a <=> b), false)"
        return expr(
            f"IF(retyped <= allowed, 0, int(array_position({match_flags}, false)) - 1)"
        )

    def trimmed_text_sql(column: str) -> str:
        return (
            f"array_join(slice({column}, head + 1, size({column}) - head - tail), ' ')"
        )

    lengths = [length(array_join(column, " ")) for column in ("words", "other_words")]
    max_edits = _allowed_edits(greatest(*lengths), min_similarity)
    pairs = _with_columns_evaluated_once(
        pairs, allowed=max_edits, retyped=sum(lengths) + 2 - 2 * _common_word_length()
    )
    pairs = _with_columns_evaluated_once(
        pairs,
        head=common_prefix_length("words", "other_words"),
        tail=common_prefix_length("reverse(words)", "reverse(other_words)"),
    )
    # Always keep one word, so that each trimmed word removes exactly one space.
    max_trimmed_words = least(F.size("words"), F.size("other_words")) - 1
    return (
        pairs.withColumn("head", least("head", max_trimmed_words))
        .withColumn("tail", least("tail", max_trimmed_words - col("head")))
        .where(
            f"retyped <= allowed OR levenshtein({trimmed_text_sql('words')}, {trimmed_text_sql('other_words')}, allowed) >= 0"
        )
    )


def _to_single_byte_chars(text: str) -> Column:
    """Map each character to its last UTF-8 byte. Collisions can only reduce an edit distance."""
    latin1_text = decode(col(text).cast("binary"), "ISO-8859-1")
    last_bytes = encode(
        regexp_replace(latin1_text, r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])", ""),
        "ISO-8859-1",
    )
    return when(length(text) == octet_length(text), col(text).cast("binary")).otherwise(
        last_bytes
    )


def _prefilter_pairs(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Drop most pairs whose ``text`` and ``other_text`` are dissimilar, without ever dropping a similar pair.

    A single pass splits the text into the shortest segments that are missing from the other text at every offset the
    allowed edits could shift them to. Each such segment needs its own edit, giving a lower bound on the edit distance.
    """
    max_edits = _allowed_edits(
        greatest(length("text"), length("other_text")), min_similarity
    )
    window_offset = shiftright(length("other_text") - length("text") - max_edits, 1)
    rows = _with_columns_evaluated_once(
        pairs,
        own=_to_single_byte_chars("text"),
        other=_to_single_byte_chars("other_text"),
        allowed=max_edits,
        shift=window_offset,
    )
    # The accumulator is one long, with the edit count in its high 32 bits and the position in its low 32 bits.
    one_edit = 1 << 32

    def scan_segment(acc: Column, left: Column, right: Column) -> Column:
        position = acc.bitwiseAND(one_edit - 1).cast("int") + 1
        search_window = substring(
            right,
            greatest(position + col("shift"), lit(1)),
            col("allowed") + COMMON_SEGMENT_LENGTH,
        )

        def is_missing(width: int) -> Column:
            return ~contains(search_window, substring(left, position, width))

        return acc + (
            when((position > length(left)) | (shiftright(acc, 32) > col("allowed")), 0)
            .when(
                is_missing(3), when(is_missing(2), one_edit + 2).otherwise(one_edit + 3)
            )
            .when(
                is_missing(5), when(is_missing(4), one_edit + 4).otherwise(one_edit + 5)
            )
            .when(
                is_missing(COMMON_SEGMENT_LENGTH),
                when(is_missing(6), one_edit + 6).otherwise(
                    one_edit + COMMON_SEGMENT_LENGTH
                ),
            )
            .otherwise(COMMON_SEGMENT_LENGTH)
        )

    def within_edit_limit(left: Column, right: Column) -> Column:
        steps = expr(
            f"sequence(0, allowed + int(length(own) DIV {COMMON_SEGMENT_LENGTH}))"
        )
        final_state = aggregate(
            steps, lit(0).cast("long"), lambda acc, _: scan_segment(acc, left, right)
        )
        return shiftright(final_state, 32) <= col("allowed")

    # Bind the binary columns to lambda arguments: a column is copied in full on every read, but an argument is not.
    is_candidate = exists(
        array("own"),
        lambda left: exists(
            array("other"), lambda right: within_edit_limit(left, right)
        ),
    )
    return rows.where(is_candidate).select(*pairs.columns)


def _find_edges(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ``left`` and ``right`` components of similar pairs. Unpaired texts are prefiltered before the shuffles."""
    texts = texts.select("node", "text")
    node_texts = bloom_prefilter(texts, pairs, ["node"])
    other_texts = bloom_prefilter(
        texts.toDF("other_node", "other_text"), pairs, ["other_node"]
    )
    pairs = _prefilter_pairs(
        lookup(lookup(pairs, node_texts, ["node"]), other_texts, ["other_node"]),
        min_similarity,
    )
    pairs = _with_columns_evaluated_once(
        pairs, words=split("text", " "), other_words=split("other_text", " ")
    )
    return _similar_pairs(pairs, min_similarity).select("left", "right")


def _find_edges_in_batches(
    pairs: DataFrame, texts: DataFrame, min_similarity: float, batch_bytes: int
) -> DataFrame:
    """Run :func:`_find_edges` on batches of about ``batch_bytes`` of text. Each batch releases its shuffle data."""
    pair_counts = pairs.groupBy("node").count().join(texts, "node")
    n_batches = (
        pair_counts.agg(expr("sum(count * n_bytes)")).first()[0] or 0
    ) // batch_bytes + 1
    batches = (
        pairs.where(pmod("node", lit(n_batches)) == batch_id)
        for batch_id in range(n_batches)
    )
    return union_by_name(
        *(
            materialize(_find_edges(batch, texts, min_similarity), "similar-lines")
            for batch in batches
        )
    )


def _find_shared_simhash_keys(
    lines: DataFrame, max_bits: int, prune_condition: str
) -> DataFrame:
    """Return the ``bucket`` of each SimHash key that several lines may share, unless it meets ``prune_condition``."""
    fingerprints = materialize(
        compute_simhashes(lines.withColumnRenamed("text", "line")), "fingerprints"
    )
    masks = _generate_key_masks(max_bits, fingerprints.count())
    buckets = array(
        *(xxhash64(lit(mask), col("simhash").bitwiseAND(mask)) for mask in masks)
    )
    keys = fingerprints.select(explode(buckets).alias("bucket"), "node", "simhash")
    has_candidates = expr(f"count(*) > 1 AND NOT ({prune_condition}) AS promising")
    shared_buckets = (
        keys.drop("node")
        .repartition("bucket")
        .groupBy("bucket")
        .agg(has_candidates)
        .where("promising")
    )
    shared_buckets = materialize(shared_buckets.select("bucket"), "shared-simhashes")
    return materialize(
        bloom_prefilter(keys, shared_buckets, ["bucket"]), "simhash-keys"
    )


def _select_kept_lines(
    docs: DataFrame, max_bits: int, min_similarity: float
) -> DataFrame:
    """Return, per document, the line numbers ``kept`` as the first occurrence in their connected component."""
    # Most shared keys are chance collisions of two unrelated lines, which the aggregation alone can detect.
    prune_condition = f"count(*) = 2 AND bit_count(bit_xor(simhash)) > {max_bits}"
    with interim_tables(docs.sparkSession) as retain:
        lines = materialize(_extract_distinct_lines(docs), "distinct-lines")
        batch_bytes = max(
            int(PART_SHARE * (lines.agg(F.sum("n_bytes")).first()[0] or 0)),
            MIN_PART_BYTES,
        )
        members = union_by_name(
            _find_shared_simhash_keys(lines, max_bits, prune_condition),
            _find_shared_ngram_keys(lines, min_similarity),
        )
        # Hamming distance is checked only for SimHash keys, and positions only for n-gram keys.
        members = members.fillna(0, ["simhash", "before", "after"])
        search = retain(
            BucketSearch, members, FIRST_PIVOTS, PIVOT_GROWTH, hopeless=prune_condition
        )
        pairs = retain(
            materialize,
            _find_candidate_pairs(search.members, max_bits, min_similarity),
            "close-lines",
        )
        large_bucket_nodes = search.members.where("crowded").select("node")
        candidate_nodes = union_by_name(
            pairs.select(explode(array("node", "other_node")).alias("node")),
            large_bucket_nodes,
        )
        texts = semi_join(
            bloom_prefilter(lines.drop("first"), candidate_nodes, ["node"]),
            candidate_nodes,
            ["node"],
        )
        texts = retain(materialize, texts, "candidate-lines")
        first_positions = retain(
            materialize, lines.select("node", "first"), "first-places"
        )
    while not search.done:
        search.merge(_find_edges_in_batches(pairs, texts, min_similarity, batch_bytes))
        if not search.done:
            pairs = materialize(
                _find_candidate_pairs(search.members, max_bits, min_similarity),
                "close-lines",
            )
    first_occurrences = (
        search.with_components(first_positions)
        .groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    return first_occurrences.groupBy(DOC_KEY).agg(collect_list("line_no").alias("kept"))


def remove_fuzzy_lines(
    docs: DataFrame, max_bits: int = 3, min_similarity: float = 0.8
) -> DataFrame:
    """Deduplicate similar lines, keeping the first of each group by ``doc_id`` and then by position.

    Case, spacing and punctuation are ignored, and the edit distance may be at most ``1 - min_similarity`` of the
    longer line's length. Lines that differ in one contiguous span of up to that fraction are always detected; others
    are detected if they share a sampled n-gram or have SimHashes within ``max_bits``. Lines without a letter are always
    kept. Replaces ``text``, and adds ``n_lines``, ``n_removed`` and the zero-based ``removed_lines``. A null text has
    no lines and stays null. Duplicate rows, null ids, other columns and empty tables are handled as described in
    :mod:`katauti.llm`.
    """
    kept_lines = materialize_with_cleanup(
        docs.sparkSession,
        partial(_select_kept_lines, docs, max_bits, min_similarity),
        "kept-lines",
    )

    removal_candidates = expr(
        "array_except(sequence(0, size(lines) - 1), coalesce(kept, array()))"
    )
    removed_line_numbers = F.filter(
        removal_candidates, lambda line_no: col("lines")[line_no].rlike(LETTER_PATTERN)
    )
    rows = join_document_attributes(docs, kept_lines).withColumn(
        "lines", split("document.text", "\n")
    )
    rows = rows.withColumn("removed", coalesce(removed_line_numbers, array()))
    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    )
    return unwrap_documents(
        rows,
        {
            "text": when(
                F.size("removed") > 0, array_join(remaining_lines, "\n")
            ).otherwise(col("document.text")),
            "n_lines": coalesce(array_size("lines"), lit(0)).cast("long"),
            "n_removed": F.size("removed").cast("long"),
            "removed_lines": col("removed"),
        },
    )
