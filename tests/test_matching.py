"""Check similarity joins and connected components against brute-force results."""

import random
from fractions import Fraction

import pytest

from katauti.operators import similarity
from katauti.operators.components import connected_components
from katauti.operators.similarity import jaccard_similarity_join, edit_distance_join
from tests.builders import to_multiset


@pytest.fixture(params=["roomy", "crowded"])
def blocks(request, monkeypatch):
    """Run a test with the default comparison limit, then with a limit that makes nearly every block oversized."""
    if request.param == "crowded":
        monkeypatch.setattr(similarity, "COMPARISONS_PER_TEXT", 1)


def column(spark, name, values):
    return spark.createDataFrame([(value,) for value in values], f"{name} string")


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def mutate(rng, items, alphabet, num_edits):
    items = list(items)
    for _ in range(num_edits):
        index = rng.randint(0, len(items))
        items[index : index + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return items


def test_edit_distance_join_finds_all_pairs_within_two_edits(spark, blocks):
    rng = random.Random(5)
    alphabet = "abé\N{TEACUP WITHOUT HANDLE}"
    names = {"".join(rng.choices(alphabet, k=size)) for size in [*range(20), 41] * 4}
    probes = {
        "".join(mutate(rng, name, alphabet, num_edits))
        for name in sorted(names)
        for num_edits in range(6)
    }
    distances = (
        (probe, name, edit_distance(probe, name)) for probe in probes for name in names
    )
    matches_df = edit_distance_join(
        column(spark, "probe", probes), column(spark, "name", names)
    )
    assert to_multiset(matches_df) == to_multiset(
        pair for pair in distances if pair[2] <= 2
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 4), Fraction(1)])
def test_jaccard_join_finds_all_pairs_meeting_threshold(spark, blocks, threshold):
    rng = random.Random(7)
    vocabulary = [f"w{n}" for n in range(70)] + ["fees"] * 30
    token_lists = [rng.choices(vocabulary, k=size) for size in [*range(30), 60] * 2]
    names = {" ".join(tokens) for tokens in token_lists}
    probes = {
        " ".join(mutate(rng, tokens, vocabulary, num_edits))
        for tokens in token_lists
        for num_edits in (0, 1, 3, 6, 12)
    }

    def jaccard(probe, name):
        left = set(probe.split())
        right = set(name.split())
        return Fraction(len(left & right), len(left | right) or 1)

    expected = (
        (p, n, float(jaccard(p, n)))
        for p in probes
        for n in names
        if jaccard(p, n) >= threshold
    )
    assert to_multiset(
        jaccard_similarity_join(
            column(spark, "probe", probes), column(spark, "name", names), threshold
        )
    ) == to_multiset(expected)


def test_connected_components_handles_chains_and_hubs_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain = [f"c{n}" for n in random.Random(9).sample(range(300), 300)]
    spokes = [f"s{n}" for n in range(300)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *(("hub", spoke) for spoke in spokes * 2),
        ("", "x"),
        ("me", "me"),
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        spark.createDataFrame(edges, "left string, right string")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        ["", "x"],
        sorted(chain),
        sorted(["hub", *spokes]),
    ]
