import re
from collections import Counter

from katauti.llm.quality_rules import apply_quality_rules
from tests.llm.corpus import (
    TextGenerator,
    make_df,
    collect_in_order,
    make_edge_case_rows,
    split_words,
)


def brute_force_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def counts_of(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


def test_counts_match_brute_force(spark):
    generator = TextGenerator(1)
    passage = generator.text(15)
    texts = [
        generator.text(19),
        generator.text(20),
        "a " * 8,
        "a " * 9,
        "x\n \nx\n \nx\r\n<b>#1</b>\xa0y\x0bz",
    ]
    texts += [
        f"{passage} {generator.text(n_filler_words)}\n{passage}"
        for n_filler_words in (69, 70)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(generator)]
    result = collect_in_order(apply_quality_rules(make_df(spark, rows)))
    assert list(map(counts_of, result)) == [
        brute_force_counts(text) for _, text in rows
    ]
    assert [row.base_failed for row in result[5:7]] == [True, False]
    assert not any(row.kept for row in result if row.base_failed)
    assert [row.text is None for row in result] == [text is None for _, text in rows]


def test_line_rules_remove_noise_and_preserve_article(spark):
    generator = TextGenerator(2)
    article = [
        generator.sentences(9),
        "",
        generator.sentences(9) + " trailing words",
        "Fine.",
    ]
    # Synthetic web page noise, one line per rule.
    noise_by_rule = {
        "navigation": "Home | News | About us | Contact.",
        "boilerplate": "This site uses cookies to improve your visit.",
        "symbols": "buy### now$$$ cheap%%% pills.",
        "shouting": "READ THIS NOW PLEASE.",
        "stutter": "go go go go go go now.",
        "unpunctuated": "Related articles",
        "repeated": "Fine.",
    }
    (row,) = apply_quality_rules(
        make_df(spark, [(1, "\n".join([*article, *noise_by_rule.values()]))])
    ).collect()
    assert (row.text, row.kept) == ("\n".join(article), True)
    assert row.removed_lines.asDict() == dict.fromkeys(noise_by_rule, 1)


def test_rejects_document_when_over_half_of_characters_are_removed(spark):
    valid_line = " ".join(f"w{i:03}" for i in range(20)) + "."
    rows = [(1, f"{valid_line}\n{'y' * 81}"), (2, f"{valid_line}\n{'y' * 82}")]
    assert [
        (row.lost_chars, row.kept)
        for row in collect_in_order(apply_quality_rules(make_df(spark, rows)))
    ] == [
        (81, True),
        (82, False),
    ]
