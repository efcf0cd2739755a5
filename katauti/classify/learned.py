"""Naive Bayes section classifier trained on the section cache.

The model is a table of weights per word and label, so training is an aggregation, prediction is a join, and neither
the vocabulary nor the training set has to fit on one machine. Weights are fixed-point integers, so scores and
predictions are deterministic regardless of Spark's summation order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    log1p,
    map_from_entries,
    struct,
)

from katauti.functions.sections import NO_SECTION, normalize_section_label
from katauti.functions.text import words
from katauti.operators.joins import join_group_value, lookup
from katauti.storage import stage

NUM_FOLDS = 5

# Pseudo-count added to each word, split across labels in proportion to their priors. This keeps rare words, such as
# a supplier name within a ledger name, from outweighing the words that describe the expense.
SMOOTHING = 8
WEIGHT_UNIT = 1e-6

# Sentinel token appended to every name, so that the model has a row holding each label's prior.
PRIOR_TOKEN = ""


def _explode_words(ledgers: DataFrame) -> DataFrame:
    return ledgers.withColumn(
        "word", explode(array_append(array_distinct(words("ledger_key")), PRIOR_TOKEN))
    )


def _to_fixed_point(weight: Column) -> Column:
    return F.round(weight / WEIGHT_UNIT).cast("bigint")


def build_training_examples(sections: DataFrame) -> DataFrame:
    """Return one example per non-empty cached key, with its normalized section as the ``label``."""
    return sections.where("ledger_key != ''").select(
        "ledger_key", normalize_section_label(col("section")).alias("label")
    )


def train(examples: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute log weights per ``word`` and ``label``, training a separate model for each ``group_cols`` group."""
    label_counts = examples.groupBy(*group_cols, "label").count()
    totals = label_counts.groupBy(*group_cols).agg(F.sum("count").alias("size"))
    priors = join_group_value(label_counts, totals, group_cols).selectExpr(
        *group_cols, "label", "count / size AS share"
    )
    word_counts = _explode_words(examples).groupBy(*group_cols, "word", "label").count()
    return lookup(word_counts, priors, [*group_cols, "label"]).select(
        *group_cols,
        "word",
        "label",
        _to_fixed_point(log("share")).alias("prior"),
        _to_fixed_point(log1p(col("count") / (SMOOTHING * col("share")))).alias(
            "weight"
        ),
    )


def _compute_predictions(
    ledgers: DataFrame, model: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``section``, ``confidence`` and ``familiar`` (true if any word of the name is in the model's vocabulary)."""
    keys = [*group_cols, "ledger_key"]
    is_prior = col("word") == PRIOR_TOKEN
    priors = (
        model.where(is_prior)
        .groupBy(*group_cols)
        .agg(collect_list(struct("label", "prior")).alias("priors"))
    )
    label_weights = (
        _explode_words(ledgers.select(*keys))
        .join(model.where(~is_prior), [*group_cols, "word"])
        .groupBy(*keys, "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*keys)
        .agg(map_from_entries(collect_list(struct("label", "weight"))).alias("weights"))
    )
    costs_sql = "transform(priors, p -> (-p.prior - coalesce(weights[p.label], 0) AS cost, p.label AS label))"
    ranked = join_group_value(lookup(ledgers, label_weights, keys), priors, group_cols)
    ranked = ranked.selectExpr(
        "*",
        f"if(ledger_key != '' AND size(priors) > 0, sort_array({costs_sql}), NULL) AS labels",
    )
    best = col("labels")[0]
    normalizer = aggregate(
        "labels", lit(0.0), lambda acc, x: acc + exp((best.cost - x.cost) * WEIGHT_UNIT)
    )
    output_cols = (
        best.label.alias("section"),
        (1 / normalizer).alias("confidence"),
        isnotnull("weights").alias("familiar"),
    )
    return ranked.select(*ledgers.columns, *output_cols).fillna(
        {"section": NO_SECTION, "confidence": 0.0}
    )


def predict(
    ledgers: DataFrame, model: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the most likely ``section`` and its ``confidence``, or ``NA`` and 0 if the key or the model is empty."""
    return _compute_predictions(ledgers, model, group_cols).drop("familiar")


@dataclass(frozen=True)
class LearnedModel:
    """Classifier that returns a trained model's predictions with a confidence of at least ``least_confidence``.

    Results are cached permanently, so names with only out-of-vocabulary words are skipped, even if one label has a
    high prior.
    """

    model: DataFrame
    least_confidence: float = 0.5

    def __call__(self, uncached: DataFrame) -> DataFrame:
        is_confident = col("familiar") & (col("confidence") >= self.least_confidence)
        return (
            _compute_predictions(uncached, self.model, ())
            .where(is_confident)
            .drop("familiar")
        )


def cross_validate(examples: DataFrame) -> DataFrame:
    """Predict each example with a model trained on the other folds. All fold models are trained in one pass."""
    examples = stage(
        examples.withColumn(
            "fold", expr(f"int(pmod(xxhash64(ledger_key), {NUM_FOLDS}))")
        ),
        "examples",
    )
    train_examples = examples.withColumn(
        "fold", expr(f"explode(array_remove(sequence(0, {NUM_FOLDS - 1}), fold))")
    )
    predictions = predict(
        examples, stage(train(train_examples, ["fold"]), "fold-models"), ["fold"]
    )
    return predictions.selectExpr(
        "ledger_key",
        "label",
        "fold",
        "section AS predicted",
        "section != label AS disputed",
    )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy per ``label``. The row with a null label holds the overall accuracy."""
    accuracy = expr("count_if(NOT disputed) / count(*) AS accuracy")
    return predictions.rollup("label").agg(count("*").alias("examples"), accuracy)
