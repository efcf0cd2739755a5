"""Mix sources to target weights when a document may belong to several of them.

Documents with the same set of sources form a *pattern*, whose words can count towards any of those sources' quotas. A
min-cost flow allocates words from patterns to quotas. Each additional pass over a pattern costs more than the last,
so text is repeated as little and as evenly as the quotas allow. A pattern's documents are then concatenated in a
seeded order, once per pass, and each source samples the next contiguous range of that sequence.
"""

import json
from collections import defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    regexp_count,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from katauti.llm.documents import (
    DOC_KEY,
    wrap_documents,
    select_keyed_text,
    materialize,
    unwrap_documents,
)
from katauti.operators.joins import lookup
from katauti.operators.ordered import SlicedWindow

Source = str | None
SourcePattern = tuple[Source, ...]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Number of steps in which the convex repetition cost increases during each pass over a pattern.
COST_STEPS = 16


@dataclass(frozen=True)
class MixResult:
    """The ``documents`` with their sampling counts, and the ``targets``: ``source``, ``source_size``, ``target``."""

    documents: DataFrame
    targets: DataFrame


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Sequence[float],
    budget: Fraction,
    max_passes: int,
) -> dict:
    """Allocate ``budget`` by weight, redistributing whatever a source cannot supply within ``max_passes``."""
    weighted = [
        (source, Fraction(weight))
        for source, weight in zip(sizes, weights, strict=True)
        if weight > 0
    ]
    remaining_weight = sum(weight for _, weight in weighted)
    targets = dict.fromkeys(sizes, Fraction(0))
    for source, weight in sorted(
        weighted, key=lambda entry: sizes[entry[0]] / entry[1]
    ):
        targets[source] = min(
            budget * weight / remaining_weight, max_passes * sizes[source]
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weight
    return targets


def _find_augmenting_path(
    start: SourcePattern, flow: Mapping, unmet_quotas: Mapping
) -> list[tuple[SourcePattern, Source]]:
    """Return the forward arcs of a shortest path from ``start`` to a source with unmet quota, or an empty list.

    Each pattern after the first frees capacity by reducing its flow to the source of the previous arc.
    """
    queue = deque([(start, [])])
    seen_patterns = {start}
    seen_sources = set()
    while queue:
        pattern, path = queue.popleft()
        for source in pattern:
            if source in seen_sources:
                continue
            if unmet_quotas[source]:
                return [*path, (pattern, source)]
            seen_sources.add(source)
            suppliers = [
                other
                for other, num_words in flow[source].items()
                if num_words and other not in seen_patterns
            ]
            seen_patterns.update(suppliers)
            queue.extend((other, [*path, (pattern, source)]) for other in suppliers)
    return []


def solve_min_cost_flow(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict:
    """Return the min-cost maximum flow from patterns to quotas, as word counts keyed by source and then by pattern.

    Only a pattern's supply has a cost, so the successive shortest paths consume supply in order of increasing cost,
    rerouting earlier flow where that frees capacity.
    """
    flow: dict[Source, dict[SourcePattern, int]] = {
        source: defaultdict(int) for source in quotas
    }
    unmet_quotas, blocked = dict(quotas), set()
    for step in range(max_passes * COST_STEPS):
        for pattern, size in sizes.items():
            supply = size * (step + 1) // COST_STEPS - size * step // COST_STEPS
            while supply and pattern not in blocked:
                if not (
                    forward_arcs := _find_augmenting_path(pattern, flow, unmet_quotas)
                ):
                    blocked.add(pattern)
                    break
                reverse_arcs = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(
                        forward_arcs, forward_arcs[1:], strict=False
                    )
                ]
                bottleneck = min(
                    supply,
                    unmet_quotas[forward_arcs[-1][1]],
                    *(flow[source][supplier] for supplier, source in reverse_arcs),
                )
                for arcs, delta in (forward_arcs, bottleneck), (
                    reverse_arcs,
                    -bottleneck,
                ):
                    for supplier, source in arcs:
                        flow[source][supplier] += delta
                supply -= bottleneck
                unmet_quotas[forward_arcs[-1][1]] -= bottleneck
    return flow


def _build_sampling_ranges(
    spark: SparkSession,
    pattern_keys: Mapping[SourcePattern, str],
    sizes: Mapping[SourcePattern, int],
    flow: Mapping,
) -> DataFrame:
    """Build one row per pattern with its size and the range of word offsets that each source samples."""
    rows = []
    for pattern, key in pattern_keys.items():
        ranges, end = [], 0
        for source in pattern:
            start = end
            end = end + flow[source].get(pattern, 0)
            ranges.append({"source": source, "start": start, "end": end})
        rows.append({"pattern": key, "length": sizes[pattern], "stretches": ranges})
    range_type = pa.struct(
        {"source": pa.string(), "start": pa.int64(), "end": pa.int64()}
    )
    schema = pa.schema(
        {
            "pattern": pa.string(),
            "length": pa.int64(),
            "stretches": pa.list_(range_type),
        }
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _passes_before(offset: Column) -> Column:
    """Count how often a document's midpoint occurs before ``offset`` in its pattern's repeated sequence."""
    twice_midpoint = 2 * col("before") + col("words")
    twice_length = 2 * col("length")
    num_passes = call_function(
        "div", 2 * offset - twice_midpoint + twice_length - 1, twice_length
    )
    return when(col("words") > 0, num_passes).otherwise(0)


def _source_copies(stretch: Column) -> Column:
    copies = _passes_before(stretch["end"]) - _passes_before(stretch["start"])
    return struct(stretch["source"].alias("source"), copies.cast("int").alias("copies"))


def mix_sources(
    docs: DataFrame,
    sources: Column,
    weight_fn: Callable[[list[Source]], Sequence[float]],
    total_share: float = 1.0,
    max_passes: int = 2,
    seed: int = 0,
    max_patterns: int = 50_000,
) -> MixResult:
    """Compute how often to sample each document, so that the sources split ``total_share`` of all words by weight.

    ``sources`` is an array of a document's source names. ``weight_fn`` receives all names, sorted by code point with
    null last, and returns their weights. Adds the columns ``size`` (in words), ``draws`` (copies per source),
    ``copies`` (at most ``max_passes``) and ``taken`` (words sampled). Documents are sampled whole, so a source misses
    its target by at most its largest document per pattern, unless overlapping sources require more words than their
    documents contain. The result is deterministic.

    Only one row per pattern is collected to the driver, and more than ``max_patterns`` raises ``ValueError``. A null
    name is treated as a regular source. Documents without words or sources are never sampled. Duplicate rows all count
    and are sampled equally often; other columns and empty tables are handled as described in :mod:`katauti.llm`.
    """
    spark = docs.sparkSession
    pattern = to_json(
        array_sort(array_distinct(coalesce(sources.cast("array<string>"), array())))
    )
    doc_sizes = (
        select_keyed_text(docs, pattern=pattern)
        .groupBy(
            *DOC_KEY,
            "pattern",
            regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size"),
        )
        .agg(count("*").alias("rows"))
        .withColumns(
            {"words": col("size") * col("rows"), "draw": xxhash64(lit(seed), *DOC_KEY)}
        )
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    totals = (
        doc_sizes.groupBy("pattern")
        .sum("words")
        .orderBy("pattern")
        .limit(max_patterns + 1)
        .collect()
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"The documents have more than {max_patterns} different sets of sources."
        )

    pattern_keys = {tuple(json.loads(key)): key for key, _ in totals}
    pattern_sizes = {
        pattern_sources: num_words
        for pattern_sources, (_, num_words) in zip(pattern_keys, totals, strict=True)
    }
    source_sizes = dict.fromkeys(
        sorted(set().union(*pattern_sizes), key=lambda name: (name is None, name)), 0
    )
    for pattern_sources, num_words in pattern_sizes.items():
        for source in pattern_sources:
            source_sizes[source] += num_words
    budget = Fraction(total_share) * sum(pattern_sizes.values())
    targets = compute_source_targets(
        source_sizes, weight_fn(list(source_sizes)), budget, max_passes
    )
    flow = solve_min_cost_flow(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        max_passes,
    )

    doc_offsets = SlicedWindow(doc_sizes, ["pattern"], ["draw", *DOC_KEY]).sum_before(
        "words", "before"
    )
    sampled = doc_offsets.join(
        broadcast(_build_sampling_ranges(spark, pattern_keys, pattern_sizes, flow)),
        "pattern",
    )
    sampled = sampled.select(
        *DOC_KEY,
        "pattern",
        "size",
        transform("stretches", _source_copies).alias("draws"),
    )
    copies = aggregate("draws.copies", lit(0), lambda acc, x: acc + x)
    documents = unwrap_documents(
        lookup(wrap_documents(docs, pattern=pattern), sampled, [*DOC_KEY, "pattern"]),
        {
            "size": col("size"),
            "draws": col("draws"),
            "copies": copies,
            "taken": copies * col("size"),
        },
    )
    columns = (
        list(source_sizes),
        list(source_sizes.values()),
        [float(target) for target in targets.values()],
    )
    schema = pa.schema(
        {"source": pa.string(), "source_size": pa.int64(), "target": pa.float64()}
    )
    return MixResult(
        documents, spark.createDataFrame(pa.table(list(columns), schema=schema))
    )
