from collections import Counter, defaultdict

import numpy as np
import pytest

from katauti.llm import near_duplicates
from katauti.llm.hyperminhash import (
    NUM_BUCKETS,
    collision_probability,
    estimate_jaccard,
    build_sketches,
)
from katauti.llm.linking import connected_components
from katauti.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tests.llm.corpus import (
    TextGenerator,
    fold,
    make_df,
    collect_in_order,
    connected_component_ids,
    make_edge_case_rows,
    order_of,
    split_words,
)


def brute_force_groups(rows, width, threshold_pct):
    """Return each row's distinct shingle count and the smallest doc ID in its connected component."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    edges = []
    for i, (_, text) in enumerate(rows):
        words = split_words(fold(text))
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
        for j, overlap in Counter(
            j for shingle in shingle_sets[i] for j in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
            ):
                edges.append((i, j))
        for shingle in shingle_sets[i]:
            inverted_index[shingle].append(i)
    components = connected_component_ids(len(rows), edges)
    doc_ids = defaultdict(list)
    for component, (doc_id, _) in zip(components, rows):
        doc_ids[component].append(doc_id)
    return [
        (len(shingles), min(doc_ids[component], key=order_of))
        for shingles, component in zip(shingle_sets, components)
    ]


def assert_matches_brute_force(spark, rows, width, threshold_pct):
    result = collect_in_order(
        find_near_duplicates(
            make_df(spark, rows), SimilarityConfig(width, threshold_pct / 100)
        )
    )
    assert [(row.n_shingles, row.component_id) for row in result] == brute_force_groups(
        rows, width, threshold_pct
    )
    return result


@pytest.mark.parametrize("size", [12, 300, 20_000])
def test_jaccard_estimate_is_unbiased_for_small_and_large_sets(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(60):
        elements = rng.integers(0, 2**64, size * 5 // 4, np.uint64)
        left, right = build_sketches(
            np.concatenate((elements[:size], elements[-size:])),
            np.repeat([0, 1], size),
            2,
        )
        estimates.append(estimate_jaccard((left == right).sum(), size, size))
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.02)


def test_disjoint_sets_collide_at_expected_rate():
    elements = np.random.default_rng(0).integers(0, 2**64, 300 * 3000, np.uint64)
    registers = build_sketches(elements, np.repeat(np.arange(300), 3000), 300)
    collisions = sum((registers[i] == registers[:i]).sum() for i in range(300))
    assert collisions / (NUM_BUCKETS * 300 * 299 / 2) == pytest.approx(
        collision_probability(3000, 3000), rel=0.1
    )


def test_groups_match_brute_force(spark):
    gen, texts = TextGenerator(1), []
    for _ in range(25):
        texts.append(gen.text(gen.randint(20, 200)))
        for _ in range(gen.randint(0, 6)):
            texts.append(gen.edited(texts[-1], gen.randint(0, 4)))
    boundary_words = gen.words(22)
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:19]),
        "A  b",
        "a\nB",
        "a b c",
        "É",
        "é",
    ]
    rows = list(zip(gen.sample(range(999), len(texts)), texts)) + make_edge_case_rows(
        gen
    )
    result = assert_matches_brute_force(spark, rows, 3, 85)
    assert result[len(texts) - 7].component_id == result[len(texts) - 6].component_id
    assert [row.kept for row in result] == [
        row.doc_id == row.component_id for row in result
    ]


def test_skewed_bucket_of_borderline_duplicates_is_split_without_losing_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "FIRST_PIVOTS", 2)
    monkeypatch.setattr(near_duplicates, "PIVOT_GROWTH", 16)
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 15_000)
    gen = TextGenerator(2)
    base = gen.text(200)
    texts = [gen.edited(base, gen.randint(1, 7)) for _ in range(300)]
    texts += [gen.edited(text, 1) for text in texts[:60]]
    assert (
        1
        < sum(
            row.kept
            for row in assert_matches_brute_force(spark, list(enumerate(texts)), 5, 80)
        )
        < 300
    )


def test_connected_components_of_chains_stars_and_pairs(spark):
    edges = (
        [(i, i + 1) for i in range(200)]
        + [(300, i) for i in range(301, 500)]
        + [(600, 601), (601, 600)]
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, "left long, right long")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(201)),
        set(range(300, 500)),
        {600, 601},
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
