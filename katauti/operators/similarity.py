"""Exact similarity joins that use blocking to avoid an all-pairs comparison.

Texts are assigned to blocks so that any two sufficiently similar texts are guaranteed to share a block, and only
texts within a block are compared. Oversized blocks are split recursively by the same rule, which avoids quadratic
cost even when many texts differ only in a number or use a very small vocabulary.

Both joins take two single-column DataFrames of distinct texts. The two column names must differ.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    sequence,
    sort_array,
    struct,
)

from katauti.functions.text import words
from katauti.operators.joins import lookup, union_by_name
from katauti.storage import stage

# A block is oversized (``crowded``) if it would need more than this many pairwise comparisons per text.
COMPARISONS_PER_TEXT = 50

MAX_EDITS = 2

# Number of segments per text for edit distance blocking. More segments give smaller but more numerous blocks.
NUM_SEGMENTS = 8

# Word counts at or above this share one size class, so very long names are not replicated to a block for every count.
MAX_SIZE_CLASS = 16


def _union_sides(probes: DataFrame, known: DataFrame) -> DataFrame:
    return union_by_name(
        probes.toDF("text").withColumn("probing", lit(True)),
        known.toDF("text").withColumn("probing", lit(False)),
    )


def _generate_candidate_pairs(
    texts: DataFrame, assign_blocks: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the pairs of ``probe`` and ``known`` texts that share a block. The result may contain duplicates.

    ``assign_blocks`` expands each row into rows in smaller blocks, marked ``divisible`` if they can be split further.
    """
    candidates = []
    while not candidates or not texts.isEmpty():
        assigned = assign_blocks(texts)
        blocks = (
            assigned.groupBy("block")
            .agg(
                expr("count_if(probing) AS probes"),
                expr("count_if(NOT probing) AS known"),
                expr("every(divisible) AS divisible"),
            )
            .where("probes > 0 AND known > 0")
            .selectExpr(
                "block",
                f"divisible AND probes / (probes + known) * known > {COMPARISONS_PER_TEXT} AS crowded",
            )
        )
        # Force a sort-merge join: Spark's size estimates ignore the fan-out from blocking, so a broadcast is unsafe.
        assigned = stage(
            lookup(assigned, blocks.hint("merge"), ["block"], "inner"), "blocks"
        )
        probes = assigned.where("probing AND NOT crowded").selectExpr(
            "block", "text AS probe"
        )
        known = assigned.where("NOT probing AND NOT crowded").selectExpr(
            "block", "text AS known"
        )
        candidates.append(probes.join(known, "block").drop("block"))
        texts = assigned.where("crowded").drop("crowded")
    return union_by_name(*candidates)


def _block_by_segments(texts: DataFrame) -> DataFrame:
    """Assign each text to one block per pair of segments removed from ``rest``. That pair becomes the new ``rest``.

    Two edits affect at most two segments of a known text and change the length of each by at most one. The other
    segments appear unchanged in the probe, so the probe side enumerates every such length change for the pair.
    """
    length_deltas = expr("explode(if(probing, array(-1, 0, 1), array(0)))")
    offsets = {
        "first_start": f"first * size div {NUM_SEGMENTS}",
        "first_end": f"(first + 1) * size div {NUM_SEGMENTS} + first_growth",
        "second_start": f"second * size div {NUM_SEGMENTS} + first_growth",
        "second_end": f"(second + 1) * size div {NUM_SEGMENTS} + first_growth + second_growth",
    }

    def substr_sql(start: str, end: str) -> str:
        return f"substr(rest, int({start}) + 1, int({end} - {start}))"

    unchanged = (
        substr_sql("0", "first_start"),
        substr_sql("first_end", "second_start"),
        substr_sql("second_end", "length(rest)"),
    )
    removed = f"concat({substr_sql('first_start', 'first_end')}, {substr_sql('second_start', 'second_end')})"
    return (
        texts.withColumn("first", expr(f"explode(sequence(0, {NUM_SEGMENTS - 2}))"))
        .withColumn("second", expr(f"explode(sequence(first + 1, {NUM_SEGMENTS - 1}))"))
        .withColumn("first_growth", length_deltas)
        .withColumn("second_growth", length_deltas)
        .withColumn("size", expr("length(rest) - first_growth - second_growth"))
        .withColumns({name: expr(offset) for name, offset in offsets.items()})
        .selectExpr(
            "text",
            "probing",
            f"xxhash64(block, size, first, second, {', '.join(unchanged)}) AS block",
            f"if(second = first + 1, {substr_sql('first_start', 'second_end')}, {removed}) AS rest",
        )
        .withColumn("divisible", expr(f"probing OR length(rest) > {MAX_EDITS}"))
    )


def edit_distance_join(probes: DataFrame, known: DataFrame) -> DataFrame:
    """Return all pairs of texts with a Levenshtein distance of at most two, with the distance in ``edits``."""
    texts = _union_sides(probes, known).withColumns(
        {"block": lit(0), "rest": col("text")}
    )
    pairs = _generate_candidate_pairs(texts, _block_by_segments).withColumn(
        "edits", levenshtein("probe", "known", MAX_EDITS)
    )
    return (
        pairs.where("edits >= 0")
        .distinct()
        .toDF(*probes.columns, *known.columns, "edits")
    )


def _multiply_by_fraction(count: Column, factor: Fraction) -> Column:
    return count * factor.numerator / factor.denominator


def _min_word_overlap(size: Column, other_size: Column, threshold: Fraction) -> Column:
    return ceil(
        _multiply_by_fraction(size + other_size, threshold / (1 + threshold))
    ).cast("int")


def _with_words_by_rarity(texts: DataFrame) -> DataFrame:
    """Add each text's distinct ``words``, sorted by ascending document frequency."""
    occurrences = texts.withColumn("word", explode(array_distinct(words("text"))))
    with_counts = lookup(occurrences, occurrences.groupBy("word").count(), ["word"])
    sorted_words = sort_array(collect_list(struct("count", "word")))["word"]
    return with_counts.groupBy(*texts.columns).agg(sorted_words.alias("words"))


def _block_by_size(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each text to one block per possible size of a match. ``spare`` is how many of its words may not match."""
    size = F.size("words").cast("bigint")
    size_cap = lit(MAX_SIZE_CLASS)
    min_size = ceil(_multiply_by_fraction(size, threshold))
    max_size = floor(_multiply_by_fraction(size, 1 / threshold))
    with_sizes = texts.withColumn("own", least(size, size_cap)).withColumn(
        "partner",
        explode(sequence(least(min_size, size_cap), least(max_size, size_cap))),
    )
    return with_sizes.withColumns(
        {
            "block": expr(
                "if(probing, xxhash64(own, partner), xxhash64(partner, own))"
            ),
            "spare": F.size("words")
            - _min_word_overlap(size, greatest("partner", min_size), threshold),
            "shared": lit(0),
            "place": lit(-1),
        }
    )


def _block_by_next_word(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each text to one block per word that could be the next-rarest word it shares with a match."""
    assigned = texts.withColumn(
        "place", expr("explode(sequence(place + 1, spare + shared))")
    ).withColumns(
        {"block": expr("xxhash64(block, words[place])"), "shared": col("shared") + 1}
    )
    return assigned.withColumn(
        "divisible",
        col("shared") < _min_word_overlap(col("own"), col("partner"), threshold),
    )


def jaccard_similarity_join(
    probes: DataFrame, known: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all pairs of texts whose word sets have a Jaccard ``similarity`` of at least ``threshold``.

    Uses prefix filtering: the sizes of two sets determine their minimum overlap, and therefore how many of its rarest
    words each can skip before one must match. As a result, common words seldom generate candidate pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The similarity threshold must be above 0 and at most 1, not {threshold}."
        )
    texts = stage(_with_words_by_rarity(_union_sides(probes, known)), "words-by-rarity")
    pairs = _generate_candidate_pairs(
        _block_by_size(texts, threshold),
        partial(_block_by_next_word, threshold=threshold),
    )
    overlap = F.size(array_intersect(words("probe"), words("known")))
    union_size = F.size(array_union(words("probe"), words("known")))
    matches = pairs.where(
        overlap >= _multiply_by_fraction(union_size, threshold)
    ).withColumn("similarity", overlap / union_size)
    return matches.distinct().toDF(*probes.columns, *known.columns, "similarity")
