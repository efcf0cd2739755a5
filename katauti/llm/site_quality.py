"""Score document quality from its text and its host and path, using hierarchical empirical Bayes.

A logistic classifier gives each document a probability of being high quality. A host's posterior is the mean
probability of its documents shrunk toward the corpus mean, and a path's posterior is its own mean shrunk toward the
host's. The shrinkage at each level is estimated from the corpus: weak where groups differ far more than sampling noise
explains, and almost total where they do not. The path posterior then replaces the corpus mean as the document's prior.

Hosts and paths are used only in aggregations and lookups, so their distribution may be arbitrarily skewed.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
)

from katauti.llm.documents import (
    DOC_KEY,
    wrap_documents,
    select_keyed_text,
    materialize,
    unwrap_documents,
)
from katauti.llm.text_statistics import CAPITALS, SYMBOLS, Lines
from katauti.llm.texts import byte_class, text_udf
from katauti.llm.training import (
    TRAINING_PARTITIONS,
    MAX_TRAINING_ROWS,
    sample_labelled_docs,
)
from katauti.operators.joins import lookup

CHARACTER_CLASSES = {
    "symbols": SYMBOLS,
    "capitals": CAPITALS,
    "digits": byte_class(b"0123456789"),
    "emphasis": byte_class(b"!?"),
    "pauses": byte_class(b".,;:"),
}
FEATURES = (
    *CHARACTER_CLASSES,
    "repeated_words",
    "stutters",
    "repeated_lines",
    "log_word_length",
    "log_words",
)

SITE = ["host", "path"]

# Bounds on the prior strength, expressed as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6
MAX_LOG_ODDS = 15.0


def url_host(url: Column) -> Column:
    """Return the lowercase host of a URL without a leading ``www.`` or ``m.``, or null if the URL is invalid."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def url_path_prefix(url: Column) -> Column:
    """Return the first directory of a URL's path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), r"^/([^/]*)/", 1)


def _measure(column: pa.Array) -> dict:
    lines = Lines(column)
    n_words, n_chars = (
        np.maximum(lines.per_text(counts), 1)
        for counts in (lines.words.counts, lines.chars)
    )
    return {
        **{
            name: lines.per_text(lines.texts.count(char_class)) / n_chars
            for name, char_class in CHARACTER_CLASSES.items()
        },
        "repeated_words": lines.repeated_words() / n_words,
        "stutters": lines.per_text(lines.stutters()) / n_words,
        "repeated_lines": lines.per_text(lines.chars * lines.repeats_earlier_line())
        / n_chars,
        "log_word_length": np.log(n_chars / n_words),
        "log_words": np.log(n_words),
    }


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features",
        text_udf(_measure, ", ".join(f"{name} double" for name in FEATURES))("text"),
    )


def _logit(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (
        1 + exp(-least(greatest(log_odds, lit(-MAX_LOG_ODDS)), lit(MAX_LOG_ODDS)))
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression over :data:`FEATURES`."""

    intercept: float
    weights: tuple[float, ...] = (0.0,) * len(FEATURES)

    def chance(self, features: Column) -> Column:
        return _sigmoid(
            self.intercept
            + sum(
                features[name] * w
                for name, w in zip(FEATURES, self.weights, strict=True)
            )
        )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> QualityClassifier:
    """Fit a classifier on at most ``max_training_rows`` documents whose ``quality`` in ``labels`` is 0 or 1.

    If either class is missing, the classifier predicts the smoothed positive rate for every text.
    """
    sample = _with_features(
        sample_labelled_docs(docs, labels, "quality", max_training_rows, seed)
    )
    examples = sample.select(
        "label", array_to_vector(array("features.*")).alias("features")
    )
    examples = materialize(examples, "features").coalesce(TRAINING_PARTITIONS)
    n_positive, n_negative = examples.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    if not n_positive or not n_negative:
        return QualityClassifier(math.log((n_positive + 1) / (n_negative + 1)))
    model = LogisticRegression(regParam=1e-3, maxIter=40).fit(examples)
    return QualityClassifier(
        model.intercept, tuple(model.coefficients.toArray().tolist())
    )


def _estimate_prior_strength(
    groups: DataFrame, level: str, prior_mean: Column
) -> float:
    """Estimate the prior's pseudo-count as the ratio of within-group to between-group variance at ``level``."""
    size, total, sum_squares = (
        col(f"{level}_{name}") for name in ("size", "total", "squares")
    )
    n_docs, n_groups, ss_within, ss_between = groups.agg(
        F.sum(size),
        count("*"),
        F.sum(sum_squares - total**2 / size),
        F.sum(size * (total / size - prior_mean) ** 2),
    ).first()
    if not n_groups or n_docs == n_groups:
        return MAX_STRENGTH
    var_within = max(ss_within, 0.0) / (n_docs - n_groups)
    var_between = (ss_between - n_groups * var_within) / n_docs
    return (
        min(max(var_within / var_between, MIN_STRENGTH), MAX_STRENGTH)
        if var_between > 0
        else MAX_STRENGTH
    )


def _leave_one_out_posterior(level: str, prior_mean: Column, strength: float) -> Column:
    """Return the group's posterior mean excluding the current document, to avoid double-counting its score."""
    total = col(f"{level}_total") - col("chance")
    size = col(f"{level}_size") - 1
    return (total + strength * prior_mean) / (size + strength)


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, host: Column, path: Column
) -> DataFrame:
    """Add ``text_score``, ``host_prior``, ``path_prior`` and ``score``, the posterior probability of high quality.

    For a web crawl, derive ``host`` and ``path`` with :func:`url_host` and :func:`url_path_prefix`. A null host or path
    is treated as a regular group, and a host's only document keeps its text score. Duplicate rows count once. See
    :mod:`katauti.llm` for how duplicate rows, null texts, other columns and empty tables are handled.
    """
    site_cols = {"host": host.cast("string"), "path": path.cast("string")}
    scored = _with_features(select_keyed_text(docs, **site_cols)).withColumn(
        "chance", classifier.chance(col("features"))
    )
    scored = materialize(
        scored.select(*DOC_KEY, *SITE, "chance").distinct(), "text-scores"
    )
    moments = {
        "size": count("*"),
        "total": F.sum("chance"),
        "squares": F.sum(col("chance") ** 2),
    }
    path_stats = scored.groupBy(SITE).agg(
        *(moment.alias(f"path_{name}") for name, moment in moments.items())
    )
    path_stats = materialize(path_stats, "paths")
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(f"path_{name}").alias(f"host_{name}") for name in moments)
    )
    host_stats = materialize(host_stats, "hosts")
    site_stats = lookup(path_stats, host_stats, ["host"])

    corpus_mean = lit(
        host_stats.agg(F.sum("host_total") / F.sum("host_size")).first()[0] or 0.5
    )
    host_strength = _estimate_prior_strength(host_stats, "host", corpus_mean)
    host_posterior = (col("host_total") + host_strength * corpus_mean) / (
        col("host_size") + host_strength
    )
    host_prior = _leave_one_out_posterior("host", corpus_mean, host_strength)
    path_prior = _leave_one_out_posterior(
        "path", host_prior, _estimate_prior_strength(site_stats, "path", host_posterior)
    )
    return unwrap_documents(
        lookup(
            wrap_documents(docs, **site_cols),
            lookup(scored, site_stats, SITE),
            [*DOC_KEY, *SITE],
        ),
        {
            "text_score": col("chance"),
            "host_prior": host_prior,
            "path_prior": path_prior,
            "score": _sigmoid(
                _logit(col("chance")) + _logit(path_prior) - _logit(corpus_mean)
            ),
        },
    )
