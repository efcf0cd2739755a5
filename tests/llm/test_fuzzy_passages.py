import re
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from katauti.llm import fuzzy_passages
from katauti.llm.chaining import GAP_COST, Match, align, chain_matches
from katauti.llm.fuzzy_passages import remove_fuzzy_passages
from katauti.llm.queries import substring_dedup
from tests.effort import measure_execution
from tests.llm.corpus import (
    TextGenerator,
    make_df,
    collect_in_order,
    make_edge_case_rows,
    split_words,
)


def gaps_between_matches(before, after):
    return (
        after.start - before.start - before.length,
        after.source_start - before.source_start - before.length,
    )


def min_substring_edit_distance(words, source):
    distances = [0] * (len(source) + 1)
    for i, word in enumerate(words, 1):
        prev_row, distances = distances, [i]
        for j, source_word in enumerate(source):
            distances.append(
                min(
                    prev_row[j] + (word != source_word),
                    prev_row[j + 1] + 1,
                    distances[-1] + 1,
                )
            )
    return min(distances)


def find_verbatim_repeats(docs, length):
    """Yield the doc ID and byte span of each ``length``-word window that also occurs in a document with a smaller ID."""
    first_doc_ids = {}
    for doc_id, text in sorted(docs):
        tokens = list(re.finditer(rb"\S+", (text or "").encode().lower()))
        words = tuple(token[0] for token in tokens)
        for i in range(len(words) - length + 1):
            if first_doc_ids.setdefault(hash(words[i : i + length]), doc_id) < doc_id:
                yield doc_id, tokens[i].start(), tokens[i + length - 1].end()


@given(
    st.lists(
        st.builds(Match, st.integers(0, 80), st.integers(0, 80), st.integers(1, 12)),
        min_size=1,
        max_size=25,
    )
)
def test_first_chain_has_the_highest_score(matches):
    best_scores = {}
    for match in sorted(matches):
        predecessor_scores = (
            score - GAP_COST * sum(gaps_between_matches(m, match))
            for m, score in best_scores.items()
            if min(gaps_between_matches(m, match)) >= 0
        )
        best_scores[match] = match.length + max([0, *predecessor_scores])
    chains = list(chain_matches(matches))
    first_chain = [matches[index] for index in chains[0]]
    gaps = [
        gap for pair in pairwise(first_chain) for gap in gaps_between_matches(*pair)
    ]
    assert min(gaps, default=0) >= 0
    assert sum(match.length for match in first_chain) - GAP_COST * sum(
        gaps
    ) == pytest.approx(max(best_scores.values()))
    assert sorted(sum(chains, [])) == list(range(len(matches)))


@given(st.lists(st.text("abc", max_size=12), min_size=6, max_size=6))
def test_alignment_never_underestimates_edit_distance(parts):
    words, source = (f"{a}01234{b}56789{c}" for a, b, c in (parts[:3], parts[3:]))
    matches = [Match(words.index(digit), source.index(digit), 5) for digit in "05"]
    for start, end, edits in align(words, source, matches, max_edit_share=0.25):
        assert (
            min_substring_edit_distance(words[start:end], source)
            <= edits
            <= 0.25 * (end - start)
        )


def test_removes_edited_passages_and_preserves_other_text(spark):
    gen = TextGenerator(1)
    passage = gen.words(120)
    edited = [
        *passage[:20],
        "swapped",
        *passage[21:50],
        *passage[52:80],
        "two",
        "more",
        *passage[80:],
    ]
    copies = [
        passage,
        edited,
        passage[30:80],
        passage[30:79],
        [word.title() for word in passage],
        passage[::-1],
    ]
    rows = [(0, " ".join(gen.words(300) + passage + gen.words(300)))]
    rows += [
        (i, f"head{i} {' '.join(words)}\ntail{i}") for i, words in enumerate(copies, 1)
    ]
    result = collect_in_order(remove_fuzzy_passages(make_df(spark, rows)))
    assert [row.n_removed_words for row in result] == [0, 120, 120, 50, 0, 120, 0]
    assert [(match.source_id, match.n_edits) for match in result[2].passages] == [
        (0, 5)
    ]
    assert [row.text for row in result[:3]] == [
        rows[0][1],
        "head1 \ntail1",
        "head2 \ntail2",
    ]


def test_detects_passage_whose_phrases_occur_in_earlier_documents(spark):
    passage = TextGenerator(2).words(60)
    rows = [(i, " ".join(passage[10 * i : 10 * i + 22])) for i in range(5)]
    rows += [(i, " ".join(passage)) for i in (10, 11)]
    result = collect_in_order(remove_fuzzy_passages(make_df(spark, rows)))
    assert [row.n_removed_words for row in result[5:]] == [0, 60]


@pytest.mark.parametrize("quotes", [[slice(45)], [slice(49), slice(6, 55)]])
@pytest.mark.parametrize("changed", [(), (27,)])
def test_detects_passage_despite_earlier_partial_copies(spark, quotes, changed):
    gen, texts = TextGenerator(5), []
    for _ in range(20):
        passage = gen.words(55)
        # The word substitution is synthetic.
        copy = ["swapped" if i in changed else word for i, word in enumerate(passage)]
        texts += [*(passage[quote] for quote in quotes), passage, copy]
    rows = [(i, f"head{i} {' '.join(words)} tail{i}") for i, words in enumerate(texts)]
    result = collect_in_order(remove_fuzzy_passages(make_df(spark, rows)))
    assert [row.n_removed_words for row in result] == ([0] * len(quotes) + [0, 55]) * 20


@pytest.mark.parametrize("min_words", [9, 50])
def test_fully_removes_every_verbatim_window(spark, min_words):
    gen = TextGenerator(6)
    base_words = (
        gen.words(150)
        + ["la"] * 70
        + gen.words(20)
        + ["ho", "hum"] * 30
        + gen.words(100)
    )
    starts = [gen.randrange(len(base_words) - 50) for _ in range(120)]
    rows = [
        (i, " ".join(base_words[start : start + min_words - 6 + i // 8]))
        for i, start in enumerate(starts)
    ]
    result = collect_in_order(remove_fuzzy_passages(make_df(spark, rows), min_words))
    repeats = list(find_verbatim_repeats(rows, min_words))
    assert repeats
    for doc_id, start, end in repeats:
        remaining = bytearray(rows[doc_id][1].encode())
        for passage in result[doc_id].passages:
            remaining[passage.start : passage.end] = b" " * (
                passage.end - passage.start
            )
        assert not remaining[start:end].strip()


@pytest.mark.parametrize("every, max_edit_share", [(6, 0.2), (5, 0.2), (4, 0.25)])
def test_detects_passages_up_to_max_edit_share(spark, every, max_edit_share):
    gen, texts = TextGenerator(7), []
    for _ in range(20):
        passage = gen.words(60)
        # The word substitutions are synthetic.
        texts += [
            passage,
            [word if i % every else "swapped" for i, word in enumerate(passage, 1)],
        ]
    result = collect_in_order(
        remove_fuzzy_passages(
            make_df(spark, enumerate(map(" ".join, texts))), 50, max_edit_share
        )
    )
    assert [row.n_removed_words for row in result] == [0, 59] * 20


def test_periodic_text_is_reported_as_one_passage(spark):
    texts = [
        "la " * 30,
        "la " * 80,
        "la " * 400,
        "ho hum " * 40,
        "ho hum " * 500 + "end",
    ]
    result = collect_in_order(remove_fuzzy_passages(make_df(spark, enumerate(texts))))
    assert [[passage.n_words for passage in row.passages] for row in result] == [
        [],
        [],
        [400],
        [],
        [1000],
    ]


def test_detects_periodic_run_despite_earlier_run_just_below_min_length(spark):
    texts = [
        "la " * 49,
        "la " * 50,
        "la " * 52,
        "a b c " * 16 + "a",
        "a b c " * 18,
        "c " + "a b c " * 17,
    ]
    result = collect_in_order(remove_fuzzy_passages(make_df(spark, enumerate(texts))))
    assert [row.n_removed_words for row in result] == [0, 0, 52, 0, 0, 52]


def test_every_verbatim_repeat_in_generated_corpus_overlaps_a_removed_passage(
    spark, medium
):
    passages = {
        row.doc_id: row.passages for row in substring_dedup(spark, medium).collect()
    }
    docs = pq.read_table(f"{medium}/documents.parquet").to_pydict()
    repeats = list(
        find_verbatim_repeats(zip(docs["doc_id"], docs["text"], strict=True), 50)
    )
    assert repeats
    assert {
        i
        for i, start, end in repeats
        if not any(p.start < end and start < p.end for p in passages[i])
    } == set()


def test_handles_high_frequency_passage_and_edge_case_rows(spark):
    gen = TextGenerator(3)
    passage = gen.text(55)
    rows = [(i, f"a{i} {passage} z{i}") for i in range(200)] + make_edge_case_rows(gen)
    result = collect_in_order(remove_fuzzy_passages(make_df(spark, rows)))
    assert [row.n_words for row in result] == [
        len(split_words(text)) for _, text in rows
    ]
    assert [row.n_removed_words for row in result[:200]] == [0] + [55] * 199
    assert [row.text for row in result[200:]] == [
        "" if text and i is None else text for i, text in rows[200:]
    ]


def test_repeated_long_phrase_produces_no_duplicate_seed_pairs(
    spark, monkeypatch, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    original_chained = fuzzy_passages._chained
    max_pair_counts = []

    def spy_chained(hits, min_span):
        max_pair_counts.append(
            hits.where("id > first.id")
            .groupBy("id", "word", "first")
            .count()
            .groupBy()
            .max("count")
            .first()
        )
        return original_chained(hits, min_span)

    monkeypatch.setattr(fuzzy_passages, "_chained", spy_chained)
    phrase = TextGenerator(8).text(30)
    texts = [
        phrase,
        *(
            " ".join(f"{phrase} {marker}{i} {i}{marker}" for i in range(12))
            for marker in "ab"
        ),
    ]
    result = collect_in_order(remove_fuzzy_passages(make_df(spark, enumerate(texts))))
    assert [row.n_removed_words for row in result] == [0, 0, 382]
    assert max_pair_counts[-1] == (1,)


def test_shuffle_bytes_per_word_are_bounded_for_duplicated_text(spark):
    gen = TextGenerator(9)
    docs = make_df(spark, enumerate([gen.text(2000) for _ in range(30)] * 2))
    metrics = measure_execution(
        spark, lambda: collect_in_order(remove_fuzzy_passages(docs))
    )
    assert [row.n_removed_words for row in metrics.result] == [0] * 30 + [2000] * 30
    assert metrics.shuffled_bytes < 100 * 60 * 2000


@pytest.fixture
def retried_hits(monkeypatch):
    """Record the number of hits produced by each retry against later candidate source documents."""
    original_chained = fuzzy_passages._chained
    counts = []

    def spy_chained(hits, min_span):
        counts.append(hits.where("id > first.id").count())
        return original_chained(hits, min_span)

    monkeypatch.setattr(fuzzy_passages, "_chained", spy_chained)
    return counts


def test_shared_boilerplate_causes_no_pair_explosion_or_missed_passage(
    spark, retried_hits
):
    gen = TextGenerator(10)
    first = gen.words(22)
    second = gen.words(22)
    rest = gen.words(12)
    texts = [
        first,
        second,
        *([f"head{i}", *first, *second, f"tail{i}"] for i in range(150)),
    ]
    # The word substitution is synthetic.
    texts += [[*first, *second, *rest], [*first, *second, "swapped", *rest[1:]]]
    result = collect_in_order(
        remove_fuzzy_passages(make_df(spark, enumerate(map(" ".join, texts))))
    )
    assert [row.n_removed_words for row in result] == [0] * 153 + [56]
    assert sum(retried_hits) < 60 * len(texts)


def test_fully_removed_near_duplicates_are_not_compared_with_each_other(
    spark, retried_hits
):
    phrase = TextGenerator(11).words(31)
    # The word substitutions are synthetic.
    texts = [[*phrase[:15], f"swapped{i}", *phrase[16:]] * 10 for i in range(20)]
    result = collect_in_order(
        remove_fuzzy_passages(make_df(spark, enumerate(map(" ".join, texts))))
    )
    assert [row.n_removed_words for row in result] == [0] + [310] * 19
    assert retried_hits == [0]


def test_runs_of_common_words_produce_one_hit_per_match_not_per_seed(
    spark, retried_hits
):
    texts = [
        ["la"] * 20,
        *(["la"] * 20 + [f"gap{i}"] * (10 + i) + ["ho"] * 24 for i in range(16)),
    ]
    result = collect_in_order(
        remove_fuzzy_passages(make_df(spark, enumerate(map(" ".join, texts))))
    )
    assert [row.n_removed_words for row in result] == [0] * 17
    num_pairs = 16 * 15 // 2
    assert num_pairs <= sum(retried_hits) <= 3 * num_pairs


@pytest.mark.parametrize("stretch_seeds", [3, 64])
def test_common_seed_runs_cover_each_matching_seed_pair_once(
    spark, monkeypatch, stretch_seeds
):
    monkeypatch.setattr(fuzzy_passages, "STRETCH_SEEDS", stretch_seeds)
    gen = TextGenerator(12)
    seeds = [
        (
            piece,
            length + (word % 7 if gen.random() < 0.9 else 7),
            doc,
            variant,
            word,
            length,
            3 * word,
            3 * length,
        )
        for piece, doc, variant, length, word in product(
            (0, 1), range(4), (0, 1), (4, 24), range(30)
        )
    ]
    query_seeds, source_seeds = (
        [seed for seed in seeds if gen.random() < 0.9] for _ in range(2)
    )
    expected = [
        (*query[2:5], *source[2:5])
        for query in query_seeds
        for source in source_seeds
        if query[:2] == source[:2]
    ]
    schema = "piece long, seed long, id long, variant int, word int, length int, first_byte int, n_bytes int"
    actual = []
    for length in (4, 24):
        seed_dfs = (
            spark.createDataFrame(rows, schema).where(f"length = {length}")
            for rows in (query_seeds, source_seeds)
        )
        for doc, variant, word, first in fuzzy_passages._match_common_seed_runs(
            *seed_dfs
        ).collect():
            assert (first.first_byte, first.n_bytes) == (
                3 * first.word,
                3 * first.length,
            )
            offsets = range(first.length - length + 1)
            actual += [
                (
                    doc,
                    variant,
                    word + offset,
                    first.id,
                    first.variant,
                    first.word + offset,
                )
                for offset in offsets
            ]
    assert sorted(actual) == sorted(pair for pair in expected if pair[0] > pair[3])
