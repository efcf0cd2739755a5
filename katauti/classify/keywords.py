"""Offline classifier based on whole-word keyword rules."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    explode,
    format_string,
    lit,
    min_by,
    substring_index,
)

from katauti.functions.sections import NO_SECTION
from katauti.functions.text import ledger_key, strip_to_null, words
from katauti.operators.joins import lookup


def _pad_with_spaces(col_name: str) -> Column:
    return format_string(" %s ", col_name)


@dataclass(frozen=True)
class KeywordRules:
    """Classifier that applies the lowest-``seq`` rule whose keyword occurs in the ledger name.

    The keyword's first word is the join key, so a ledger is only compared with rules that start with one of its
    words. Ledgers that match no rule are omitted from the result.
    """

    keywords: DataFrame

    def __call__(self, ledgers: DataFrame) -> DataFrame:
        rules = self.keywords.select(
            "seq",
            ledger_key("keyword").alias("phrase"),
            coalesce(strip_to_null("section"), lit(NO_SECTION)).alias("section"),
        ).withColumn("word", substring_index("phrase", " ", 1))
        return (
            ledgers.select(
                "ledger_key", explode(array_distinct(words("ledger_key"))).alias("word")
            )
            .join(rules, "word")
            .where(_pad_with_spaces("ledger_key").contains(_pad_with_spaces("phrase")))
            .groupBy("ledger_key")
            .agg(
                min_by("section", "seq").alias("section"),
                F.min("seq").alias("rule_seq"),
            )
        )


def review_keyword_rules(
    ledgers: DataFrame, keywords: DataFrame, sections: DataFrame
) -> DataFrame:
    """Return each ledger key with the section assigned by the keyword rules and its cached section, for comparison."""
    keys = ledgers.select("ledger_key").distinct()
    classified = lookup(keys, KeywordRules(keywords)(keys), ["ledger_key"]).fillna(
        {"section": NO_SECTION}
    )
    return lookup(
        classified,
        sections.withColumnRenamed("section", "cached_section"),
        ["ledger_key"],
    )
