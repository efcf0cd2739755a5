import math
import re
from collections import defaultdict

import pytest

from katauti.llm.decontamination import OverlapConfig, find_contamination
from tests.llm.corpus import (
    TextGenerator,
    fold,
    make_df,
    collect_in_order,
    make_edge_case_rows,
)


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))


def brute_force_hits(texts, items, window=10, shingle=4, containment=1.0):
    """Yield each text's word count, hit count and matched item IDs, trying every window alignment that shares a word."""
    windows_by_word = defaultdict(list)
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        size = min(window or len(words), len(words))
        for start in range(len(words) - size + 1):
            for offset in range(size if containment < 1 else bool(size)):
                windows_by_word[words[start + offset]].append(
                    (offset, item_id, words[start : start + size])
                )
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for position, word in enumerate(words):
            for offset, item_id, window_words in windows_by_word.get(word, ()):
                span = range(position - offset, position - offset + len(window_words))
                word_matches = [
                    0 <= i < len(words) and words[i] == expected
                    for i, expected in zip(span, window_words)
                ]
                width = min(shingle, len(window_words))
                shingle_matches = [
                    all(word_matches[i : i + width])
                    for i in range(len(window_words) - width + 1)
                ]
                if sum(shingle_matches) >= math.ceil(
                    containment * len(shingle_matches)
                ):
                    hit_positions.update(i for i in span if 0 <= i < len(words))
                    matched_ids.add(item_id)
        yield len(words), len(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    ("window", "shingle", "containment"), [(10, 4, 1.0), (None, 2, 0.75), (8, 3, 0.5)]
)
def test_hits_match_brute_force(spark, window, shingle, containment):
    gen = TextGenerator(1)
    long_texts = [gen.text(gen.randint(11, 40)) for _ in range(8)]
    items = [
        *enumerate(long_texts, 5),
        (5, long_texts[0]),
        (20, long_texts[1]),
        (21, "Qx-7"),
        (22, "zork"),
        (23, "ab " * 12),
    ]
    items += [
        (24, None),
        (25, "?!"),
        (None, "nameless item here"),
        (26, "É é one two three"),
    ]
    texts = [
        f"{gen.text(5)} {text.upper().replace(' ', ', ')} {gen.text(5)}"
        for text in long_texts[:3]
    ]
    texts += [" ".join(long_texts[3].split()[2:][:count]) for count in (9, 10)] + [
        gen.edited(text, 1) for text in long_texts
    ]
    texts += [
        f"{long_texts[4]} {long_texts[5]}",
        "QX 7_zork zorks",
        "ab " * 9,
        "ab " * 30,
    ]
    texts += ["a nameless item, here", "É é ONE two three"]
    rows = [*enumerate(texts), *make_edge_case_rows(gen)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = collect_in_order(
        find_contamination(
            make_df(spark, rows), benchmark, OverlapConfig(window, shingle, containment)
        )
    )
    expected = list(
        brute_force_hits(
            [text for _, text in rows], items, window, shingle, containment
        )
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in result] == expected
    assert [row.contaminated for row in result] == [
        n_hit > 0 for _, n_hit, _ in expected
    ]


def test_empty_benchmark_produces_no_hits(spark):
    benchmark = spark.createDataFrame([], "item_id string, text string")
    (row,) = find_contamination(
        make_df(spark, [(1, "some words")]), benchmark
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
