from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, get, lit, when

from katauti.llm.mixing import (
    COST_STEPS,
    mix_sources,
    solve_min_cost_flow,
    compute_source_targets,
)
from tests.llm.corpus import (
    TextGenerator,
    make_df,
    collect_in_order,
    make_edge_case_rows,
    split_words,
)

PATTERNS = [("a",), ("a", "b"), ("b", "c"), ("c",)]


def cost_of(words, size):
    return sum(
        next(step for step in range(99) if size * (step + 1) // COST_STEPS > word)
        for word in range(words)
    )


def test_source_shortfall_is_redistributed_by_weight():
    targets = compute_source_targets(
        {"a": 10, "b": 100, "c": 100, None: 0},
        [5, 2, 1, 5],
        Fraction(320),
        max_passes=2,
    )
    assert targets == {"a": 20, "b": 200, "c": 100, None: 0}


@settings(max_examples=40, deadline=None)
@given(st.tuples(*[st.integers(0, 4)] * 4), st.tuples(*[st.integers(0, 5)] * 3))
def test_solver_finds_min_cost_max_flow(sizes, quotas):
    sizes, quotas = dict(zip(PATTERNS, sizes)), dict(zip("abc", quotas))

    def objective(supply):
        return -sum(supply), sum(map(cost_of, supply, sizes.values()))

    splits = (
        [(x, y) for x in range(quota + 1) for y in range(quota + 1 - x)]
        for quota in quotas.values()
    )
    supplies = {(a[0], a[1] + b[0], b[1] + c[0], c[1]) for a, b, c in product(*splits)}
    feasible = [
        supply
        for supply in supplies
        if all(x <= 2 * size for x, size in zip(supply, sizes.values()))
    ]
    flow = solve_min_cost_flow(sizes, quotas, max_passes=2)
    assert all(sum(flow[source].values()) <= quota for source, quota in quotas.items())
    assert objective(
        [sum(flow[source][pattern] for source in pattern) for pattern in sizes]
    ) == min(map(objective, feasible))


def test_overlapping_sources_meet_targets_deterministically(spark):
    gen = TextGenerator(1)
    docs = make_df(spark, [(i, gen.text(gen.randint(5, 30))) for i in range(900)])
    memberships = [
        ["web"],
        ["web"],
        ["web"],
        ["news", "web"],
        ["news", None, "news"],
        [None],
    ]
    sources = get(
        lit(memberships).cast("array<array<string>>"), (col("doc_id") % 6).cast("int")
    )

    def run_mix(df, seed):
        return mix_sources(
            df,
            sources,
            lambda names: [2, 1, 1][: len(names)],
            total_share=1.1,
            seed=seed,
        )

    mix = run_mix(docs, seed=1)
    rows = collect_in_order(mix.documents)
    sampled_words = Counter()
    for row in rows:
        sampled_words.update(
            {draw.source: draw.copies * row.size for draw in row.draws}
        )
    assert [target.source for target in mix.targets.collect()] == ["news", "web", None]
    assert all(
        abs(sampled_words[target.source] - target.target) <= 60
        for target in mix.targets.collect()
    )
    assert {row.copies for row in rows if row.doc_id % 6 < 3} == {0, 1}
    assert {row.copies for row in rows if row.doc_id % 6 >= 3} == {1, 2}
    assert (
        collect_in_order(run_mix(docs.repartition(5), seed=1).documents)
        == rows
        != collect_in_order(run_mix(docs, seed=2).documents)
    )


def test_edge_case_rows_have_correct_sizes_and_respect_max_passes(spark):
    rows = make_edge_case_rows(TextGenerator(2))
    sources = when(col("at") != 3, array(lit("all")))
    result = collect_in_order(
        mix_sources(
            make_df(spark, rows), sources, lambda names: [1], total_share=5
        ).documents
    )
    assert [row.size for row in result] == [len(split_words(text)) for _, text in rows]
    assert [row.copies for row in result] == [
        2 * (row.size > 0 and row.at != 3) for row in result
    ]


def test_rejects_too_many_patterns(spark):
    with pytest.raises(ValueError, match="more than 2"):
        mix_sources(
            make_df(spark, [(i, "x") for i in range(3)]),
            array("doc_id"),
            list,
            max_patterns=2,
        )
