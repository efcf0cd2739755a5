from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash

from katauti.llm import fuzzy_lines
from katauti.llm.fuzzy_lines import remove_fuzzy_lines, compute_simhashes
from katauti.storage import exists
from tests.llm.corpus import (
    TextGenerator,
    make_df,
    collect_in_order,
    connected_component_ids,
    make_edge_case_rows,
    order_of,
)

SPARK_HASH_SEED = 42


def simhash(line):
    words = [
        word.encode() for word in set(regex.findall(r"[\p{L}\p{M}]+", line.lower()))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(word, SPARK_HASH_SEED) for word in words], np.uint64
    )
    weights = np.array([len(word) for word in words], np.uint64)
    return (
        sum(
            1 << bit
            for bit in range(64)
            if 2 * (hashes >> bit & 1) @ weights > weights.sum()
        )
        if words
        else None
    )


def normalise_line(line):
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def similar(one, other):
    one = normalise_line(one)
    other = normalise_line(other)
    offsets = distances = np.arange(len(other) + 1)
    for i, char in enumerate(one, 1):
        substitution_costs = distances[:-1] + (np.array(list(other)) != char)
        distances = (
            np.minimum.accumulate(
                np.append(i, np.minimum(substitution_costs, distances[1:] + 1))
                - offsets
            )
            + offsets
        )
    return 5 * distances[-1] <= max(len(one), len(other))


def find_similar_pairs(lines):
    """Return all similar line pairs. The prefilter maps non-ASCII characters to ?, which never increases edit distance."""
    texts = [normalise_line(line).encode("ascii", "replace").decode() for line in lines]
    table = pa.table({"no": range(len(lines)), "text": texts})
    max_distance = "greatest(length(a.text), length(b.text)) // 5"
    candidates = duckdb.from_arrow(table).query(
        "lines",
        f"""SELECT a.no, b.no FROM lines a JOIN lines b ON a.no < b.no WHERE CASE
        WHEN abs(length(a.text) - length(b.text)) <= {max_distance} THEN levenshtein(a.text, b.text) <= {max_distance} END""",
    )
    return [(a, b) for a, b in candidates.fetchall() if similar(lines[a], lines[b])]


def brute_force_removed_lines(rows):
    occurrences = [
        (order_of(i), n, line)
        for i, text in set(rows)
        for n, line in enumerate((text or "").split("\n"))
    ]
    lines = list(
        {line for *_, line in occurrences if regex.search(r"[\p{L}\p{M}]", line)}
    )
    component_ids = dict(
        zip(lines, connected_component_ids(len(lines), find_similar_pairs(lines)))
    )
    first_occurrences = {}
    for occurrence in sorted(occurrences):
        first_occurrences.setdefault(
            component_ids.get(occurrence[2], occurrence), occurrence
        )
    retained = set(first_occurrences.values())
    return [
        [
            n
            for n, line in enumerate((t or "").split("\n"))
            if (order_of(i), n, line) not in retained
        ]
        for i, t in rows
    ]


def assert_matches_brute_force(spark, rows):
    result = collect_in_order(remove_fuzzy_lines(make_df(spark, rows)))
    assert [row.removed_lines for row in result] == brute_force_removed_lines(rows)
    for (_, text), row in zip(rows, result, strict=True):
        expected_text = text and "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if n not in row.removed_lines
        )
        assert (row.text, row.n_removed) == (expected_text, len(row.removed_lines))
    return result


def test_simhashes_match_reference_for_short_and_very_long_lines(spark):
    gen = TextGenerator(1)
    lines = [gen.text(count) for count in (1, 2, 30, 1100, 1300, 30_000)] + [
        "w" * 8192,
        "w" * 8193,
    ]
    result = compute_simhashes(
        spark.createDataFrame(list(enumerate(lines)), "node long, line string")
    ).collect()
    assert {row.node: row.simhash % 2**64 for row in result} == dict(
        enumerate(map(simhash, lines))
    )


@pytest.mark.parametrize("lines", [10, 10**6, 10**11])
def test_simhashes_within_hamming_distance_three_share_a_key(lines):
    masks = list(fuzzy_lines._generate_key_masks(3, lines))
    for bits in combinations(range(0, 64, 3), 3):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


def test_optimised_similarity_check_matches_plain_edit_distance(spark):
    gen, pairs = TextGenerator(4), []
    for _ in range(600):
        words = gen.choices(["a", "bb", "ccc", "dddd", "eeeee"], k=gen.randint(1, 14))
        other = list(words)
        for _ in range(gen.randint(0, 3)):
            position = gen.randrange(len(other) + 1)
            other[position : position + gen.randint(0, 1)] = gen.choices(
                ["a", "bb", "dddx"], k=gen.randint(0, 2)
            )
        pairs.append((len(pairs), words, other or ["a"]))
    pairs_df = spark.createDataFrame(
        pairs, "pair int, words array<string>, other_words array<string>"
    )
    expected = [
        pair_id
        for pair_id, words, other in pairs
        if similar(" ".join(words), " ".join(other))
    ]
    assert (
        sorted(row.pair for row in fuzzy_lines._similar_pairs(pairs_df, 0.8).collect())
        == expected
    )


def test_removal_matches_brute_force(spark):
    gen = TextGenerator(2)
    base_lines = [gen.text(gen.randint(3, 90)) for _ in range(12)]
    mutations = [
        str.upper,
        lambda line: f" {line}, 2024!",
        lambda line: gen.edited(line, 1),
        lambda _: gen.text(9),
    ]
    texts = [
        "\n".join(gen.choice(mutations)(gen.choice(base_lines)) for _ in range(4))
        for _ in range(25)
    ]
    texts += ["Page 1 of 12\n\n---\nPage 2 of 12\n\n---\nPage 123456 of 987654"]
    result = assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows(gen)]
    )
    assert result[25].removed_lines == [3]


def test_detects_single_word_edits_in_lines_of_any_length(spark):
    gen = TextGenerator(5)
    lines = [gen.text(count) for count in (3, 6, 10, 15, 30) for _ in range(40)]
    # The edits and typos are synthetic.
    copies = [
        gen.edited(line, 1) if i % 2 else line.replace(" ", "x ", 1)
        for i, line in enumerate(lines)
    ]
    result = assert_matches_brute_force(spark, list(enumerate(lines + copies)))
    assert [row.n_removed for row in result[200:]] == list(map(similar, lines, copies))


def test_large_cluster_of_similar_lines_stays_connected(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "FIRST_PIVOTS", 2)
    gen = TextGenerator(3)
    base = gen.text(30)
    result = assert_matches_brute_force(
        spark, [(i, gen.edited(base, 1)) for i in range(120)]
    )
    assert sum(row.n_removed for row in result) == 119


def test_bucket_search_receives_only_shared_ngrams(spark, monkeypatch):
    original_search = fuzzy_lines.BucketSearch
    ngram_line_counts = []

    def spy_search(members, *args, **kwargs):
        ngram_line_counts.append(
            members.where("before + after > 0").select("node").distinct().count()
        )
        return original_search(members, *args, **kwargs)

    monkeypatch.setattr(fuzzy_lines, "BucketSearch", spy_search)
    gen = TextGenerator(6)
    lines = [
        "".join(gen.choices("abcdefghijklmnopqrstuvwxyz", k=80)) for _ in range(50)
    ]
    result = collect_in_order(
        remove_fuzzy_lines(make_df(spark, enumerate([*lines, f"{lines[0]} again"])))
    )
    assert [row.n_removed for row in result] == [0] * 50 + [1]
    assert ngram_line_counts == [2]


def test_prefilter_keeps_all_similar_pairs_and_drops_unrelated_pairs(spark):
    gen, pairs = TextGenerator(7), []
    # The texts and their typos are synthetic.
    for _ in range(1500):
        alphabet = gen.choice(["abc", "abcdefghijklmnopqrstuvwxyz", "aé日本語𝒳жыü"])
        text = gen.choices(alphabet, k=gen.randint(1, 90))
        other = list(text)
        for _ in range(gen.randint(0, len(text) // 3)):
            position = gen.choice([0, len(other), gen.randint(0, len(other))])
            other[position : position + gen.randint(0, 1)] = gen.choices(
                "xñ", k=gen.randint(0, 1)
            )
        pairs.append(("".join(text), "".join(other) or "a"))
    similar_ids = {i for i, pair in enumerate(pairs) if similar(*pair)}
    pairs += [(gen.text(40)[:200], gen.text(40)[:200]) for _ in range(100)]
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], ["at", "text", "other_text"]
    )
    candidate_ids = {
        row.at for row in fuzzy_lines._prefilter_pairs(pairs_df, 0.8).collect()
    }
    assert similar_ids and similar_ids <= candidate_ids <= set(range(1500))


def test_pairs_larger_than_input_are_compared_in_batches_after_line_tables_are_deleted(
    spark, monkeypatch
):
    monkeypatch.setattr(fuzzy_lines, "MIN_PART_BYTES", 4000, raising=False)
    original_materialize = fuzzy_lines.materialize
    original_similar_pairs = fuzzy_lines._similar_pairs
    files_by_label = {}
    line_files_exist = []

    def spy_materialize(rows, label):
        table = original_materialize(rows, label)
        files_by_label[label] = table.inputFiles()
        return table

    def spy_similar_pairs(pairs, min_similarity):
        line_files_exist.append(
            any(
                exists(spark, file)
                for file in files_by_label["distinct-lines"]
                + files_by_label["gram-keys"]
            )
        )
        return original_similar_pairs(pairs, min_similarity)

    monkeypatch.setattr(fuzzy_lines, "materialize", spy_materialize)
    monkeypatch.setattr(fuzzy_lines, "_similar_pairs", spy_similar_pairs)
    gen = TextGenerator(8)
    prefix = gen.text(6)
    lines = [f"{prefix} {gen.text(80)}"[:300] for _ in range(4)]
    result = assert_matches_brute_force(
        spark, list(enumerate(lines + [f"{line} again" for line in lines]))
    )
    assert [row.n_removed for row in result] == [0] * 4 + [1] * 4
    assert line_files_exist == [False] * 3
    assert not any(
        exists(spark, file) for files in files_by_label.values() for file in files
    )
