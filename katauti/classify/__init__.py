"""Map expense ledgers to tax sections using a cache, with classifiers to handle cache misses."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from katauti.operators.joins import lacking_key, union_by_name
from katauti.storage import stage

# Takes one row per uncached key (``ledger_key``, ``ledger``, ``first_seq``) and returns ``ledger_key`` and
# ``section`` for the keys it can classify. The remaining keys stay uncached and are retried on the next run.
Classifier = Callable[[DataFrame], DataFrame]


def chain_classifiers(*classifiers: Classifier) -> Classifier:
    """Chain classifiers so that each receives only the keys still unclassified. Put the most expensive one last."""

    def classify(uncached: DataFrame) -> DataFrame:
        results = []
        for classifier in classifiers:
            results.append(
                stage(classifier(uncached).select("ledger_key", "section"), "answers")
            )
            uncached = lacking_key(uncached, results[-1], ["ledger_key"])
        return union_by_name(*results)

    return classify
