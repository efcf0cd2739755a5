"""Classify new ledgers by fuzzy matching their names against cached ledgers."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct

from katauti.operators.joins import lookup
from katauti.operators.similarity import jaccard_similarity_join

MIN_SIMILARITY = Fraction(3, 5)


def find_similar_ledgers(
    uncached: DataFrame, sections: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return (uncached, cached) key pairs with word-level Jaccard similarity >= ``threshold``, and the cached section."""
    cached = sections.withColumnRenamed("ledger_key", "cached_key")
    pairs = jaccard_similarity_join(
        uncached.select("ledger_key"), cached.select("cached_key"), threshold
    )
    return lookup(pairs, cached, ["cached_key"])


@dataclass(frozen=True)
class NearestNeighborClassifier:
    """Classifier that assigns the section of the most similar cached ledger, if any meets the threshold."""

    sections: DataFrame
    threshold: Fraction = MIN_SIMILARITY

    def __call__(self, uncached: DataFrame) -> DataFrame:
        nearest_section = min_by(
            "section", struct(-col("similarity"), "cached_key")
        ).alias("section")
        return (
            find_similar_ledgers(uncached, self.sections, self.threshold)
            .groupBy("ledger_key")
            .agg(nearest_section)
        )
