"""Clean documents line by line, and reject those that lose too much text or are too short or repetitive.

Filtering lines first preserves a good article that contains a menu or a cookie notice, which document-level rules
would either reject or keep with its boilerplate. Each document is evaluated independently, so there is no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from katauti.llm.arrays import lengths_to_offsets
from katauti.llm.documents import wrap_documents, unwrap_documents
from katauti.llm.text_statistics import CAPITALS, SYMBOLS, Lines
from katauti.llm.texts import byte_class, text_udf

SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？।؟]|:\s*$"""
MENU_SEPARATOR_PATTERN = r"[|»›•·]|\s[>/]\s"
EMPHASIS_MARKS = byte_class(b"!?")

# Phrases typical of site navigation and of boilerplate notices repeated on every page.
NAVIGATION_PATTERN = (
    r"(?i)\b(skip to (main )?content|back to top|(next|previous) (page|post|article)|read more|click here"
    r"|sign (in|up)|log ?(in|out)|main menu|share (this|on))\b"
)
BOILERPLATE_PATTERN = (
    r"(?i)all rights reserved|©|copyright (\(c\) )?\d{4}|(privacy|cookie) policy|uses? (of )?cookies"
    r"|terms (of use|of service|and conditions)|enable javascript|subscribe to our|powered by|lorem ipsum"
)

LINE_RULES = (
    "navigation",
    "boilerplate",
    "symbols",
    "shouting",
    "stutter",
    "unpunctuated",
    "repeated",
)
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "lost_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. Character shares are relative to the word characters in a line or document."""

    min_words: int = 20
    max_repeated_percent: int = 30
    max_lost_share: float = 0.5
    max_symbol_share: float = 0.15
    max_capital_share: float = 0.6
    max_stutter_share: float = 0.5
    menu_item_words: int = 4
    notice_words: int = 30
    navigation: str = NAVIGATION_PATTERN
    boilerplate: str = BOILERPLATE_PATTERN


def _find_rule_violations(lines: Lines, rules: QualityRules) -> dict[str, np.ndarray]:
    """Return, for each rule, a boolean mask of the lines that violate it."""
    word_counts = lines.words.counts
    char_counts = lines.chars
    separator_counts = pc.count_substring_regex(
        lines.strings, MENU_SEPARATOR_PATTERN
    ).to_numpy()
    has_short_items = word_counts - separator_counts <= rules.menu_item_words * (
        separator_counts + 1
    )
    symbol_counts = lines.texts.count(SYMBOLS) + lines.texts.count(EMPHASIS_MARKS)
    return {
        "navigation": has_short_items
        & ((separator_counts >= 2) | lines.matching(rules.navigation)),
        "boilerplate": (word_counts <= rules.notice_words)
        & lines.matching(rules.boilerplate),
        "symbols": (symbol_counts >= 2)
        & (symbol_counts > rules.max_symbol_share * char_counts),
        "shouting": (word_counts >= 3)
        & (lines.texts.count(CAPITALS) > rules.max_capital_share * char_counts),
        "stutter": lines.stutters() > rules.max_stutter_share * word_counts,
        "unpunctuated": ~lines.matching(SENTENCE_END_PATTERN),
        "repeated": lines.repeats_earlier_line(),
    }


def _clean_texts(column: pa.Array, rules: QualityRules) -> dict:
    lines = Lines(column)
    violations = _find_rule_violations(lines, rules)
    removed = np.zeros(len(lines.texts), bool)
    counts_by_rule = []
    for rule in LINE_RULES:
        first_violation = violations[rule] & (lines.words.counts > 0) & ~removed
        counts_by_rule.append(lines.per_text(first_violation))
        removed |= first_violation
    retained_lines = pa.ListArray.from_arrays(
        lengths_to_offsets(lines.per_text(~removed)), lines.strings.filter(~removed)
    )
    return {
        "text": pc.binary_join(retained_lines, "\n"),
        "removed_lines": pa.StructArray.from_arrays(counts_by_rule, LINE_RULES),
        "n_words": lines.per_text(lines.words.counts),
        "word_chars": lines.per_text(lines.chars),
        "n_symbols": lines.per_text(lines.texts.count(SYMBOLS)),
        "n_dup_lines": lines.per_text(violations["repeated"]),
        "n_repeat_words": lines.repeated_words(),
        "lost_chars": lines.per_text(lines.chars * removed),
    }


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove the lines of ``text`` that violate a rule, and flag in ``kept`` whether the document passes the filter.

    Words are split on ASCII whitespace, and blank lines are preserved. The counts describe the input: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in a
    repeated 8-gram). ``base_failed`` flags documents that are too short or repetitive before cleaning.
    ``removed_lines`` counts lines by the first rule they violate, and ``lost_chars`` counts their characters.

    A null text has no words, stays null and is rejected. Every row is evaluated independently, regardless of its id;
    other columns and empty tables are handled as described in :mod:`katauti.llm`.
    """
    rule_fields = ", ".join(f"{rule}: long" for rule in LINE_RULES)
    schema = f"text string, removed_lines struct<{rule_fields}>, " + ", ".join(
        f"{name} long" for name in COUNT_COLUMNS
    )
    text = col("document.text").cast("string")
    cleaned = wrap_documents(docs).select(
        "document",
        text_udf(partial(_clean_texts, rules=rules), schema)(text).alias("clean"),
    )
    counts = {name: col("clean")[name] for name in COUNT_COLUMNS}
    is_repetitive = (
        100 * counts["n_repeat_words"] > rules.max_repeated_percent * counts["n_words"]
    )
    base_failed = (counts["n_words"] < rules.min_words) | is_repetitive
    return unwrap_documents(
        cleaned,
        {
            "text": when(text.isNotNull(), col("clean.text")),
            **counts,
            "removed_lines": col("clean.removed_lines"),
            "base_failed": base_failed,
            "kept": ~base_failed
            & (counts["lost_chars"] <= rules.max_lost_share * counts["word_chars"]),
        },
    )
