"""Score toxicity with gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features are match rates for a built-in and a learned lexicon, proximity of abusive terms to second-person
pronouns, capitalization, emphatic punctuation and obfuscated spellings. The lexicon of words and stems is learned
from the labels, so the model works in any language that they cover.

A lexicon overfits the documents it was learned from. To avoid target leakage, the training documents are split into
folds, each fold is featurized with the lexicon learned from the other folds, and calibration uses out-of-fold
predictions. Scoring is a single pass without a shuffle.
"""

import re
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count_distinct,
    greatest,
    least,
    length,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from katauti.concurrency import run_concurrently
from katauti.llm.documents import wrap_documents, materialize, unwrap_documents
from katauti.llm.text_statistics import CAPITALS
from katauti.llm.texts import TextBuffer, byte_class, iter_chunks, text_udf
from katauti.llm.training import (
    TRAINING_PARTITIONS,
    MAX_TRAINING_ROWS,
    sample_labelled_docs,
)
from katauti.operators.joins import union_by_name

# Common English insults and profanity, and second-person pronouns in English, French, German and Spanish.
ABUSIVE_WORDS = (
    "asshole bastard bitch clown crap disgusting dumb fuck fucking garbage idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum shit stupid trash ugly useless worthless"
).split()
SECOND_PERSON_WORDS = "you your yours you're yourself u ur tu toi vous votre dich dir dein deine tú usted eres".split()

# Matches symbols or digits inside a word, letters split by separators, and a letter repeated three or more times.
OBFUSCATION_PATTERN = r"\pL[0134@$*!]+\pL|^[$@1]\pL\pL|(\pL[._-]){3}|" + "|".join(
    3 * letter for letter in string.ascii_lowercase
)
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "._-*")
EDGE_PUNCTUATION = ".,;:!?\"'()[]{}<>#%&*|«»“”‘’¡¿…"
EMPHASIS_MARKS = byte_class(b"!?")

NUM_FOLDS = 4
STEM_LENGTH = 4
MAX_TERM_LENGTH = 40
PROXIMITY_WINDOW = 5

# Abusive terms are bursty, so repeats within a text carry signal. The cap stops one text from dominating a term.
MAX_TERM_COUNT_PER_TEXT = 4

# A term's strength is the Wilson lower bound, at this z-score, on the share of its occurrences in toxic texts.
CONFIDENCE_Z_SCORE = 2.0
STRENGTH_TIERS = (0.3, 0.55, 0.8)

# Isotonic regression has flat regions. Blending in the raw probability at this weight preserves the ranking there.
TIE_BREAK = 0.01


@dataclass(frozen=True)
class Lexicon:
    """Learned words and hyphen-suffixed stems. Column ``fold`` of ``strengths`` was learned with that fold held out."""

    terms: pa.Array
    strengths: np.ndarray


def _normalize_word(word: str) -> str:
    return re.sub(r"(.)\1{2,}", r"\1", word.translate(LEETSPEAK_TABLE))


class _Vocabulary:
    """The tokens of a chunk of texts, dictionary-encoded so that each distinct token is processed once."""

    def __init__(self, column: pa.Array):
        tokens = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(column.fill_null(""))
        )
        encoded = pc.dictionary_encode(tokens.flatten())
        self.owners = pc.list_parent_indices(tokens).to_numpy()
        self.codes = encoded.indices.to_numpy()
        self.written = pc.utf8_rtrim(
            pc.utf8_ltrim(encoded.dictionary, EDGE_PUNCTUATION), f"{EDGE_PUNCTUATION}$"
        )
        lowered = pc.utf8_lower(self.written)
        self.disguised = pc.match_substring_regex(lowered, OBFUSCATION_PATTERN)
        normalized = pa.array(
            map(_normalize_word, lowered.filter(self.disguised).to_pylist()),
            lowered.type,
        )
        self.words = pc.replace_with_mask(lowered, self.disguised, normalized)
        self.stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(self.words, 0, STEM_LENGTH), "", "-"
        )

    def where(self, mask: pa.Array) -> np.ndarray:
        """Return the indices of the tokens whose dictionary entry is true in ``mask``."""
        return np.flatnonzero(mask.to_numpy(zero_copy_only=False)[self.codes])


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count the occurrences of each word and stem by fold and label, capped per document."""
    vocabulary = _Vocabulary(batch["text"])
    terms = pc.dictionary_encode(pa.concat_arrays([vocabulary.words, vocabulary.stems]))
    codes = (
        terms.indices.to_numpy().reshape(2, -1)[:, vocabulary.codes].astype(np.int64)
    )
    pairs, term_freqs = np.unique(
        codes * len(batch) + vocabulary.owners, return_counts=True
    )
    codes, doc_indices = np.divmod(
        np.repeat(pairs, np.minimum(term_freqs, MAX_TERM_COUNT_PER_TEXT)), len(batch)
    )
    fold_label_ids = (batch["fold"].to_numpy() * 2 + batch["label"].to_numpy())[
        doc_indices
    ]
    counts = np.bincount(
        fold_label_ids * len(terms.dictionary) + codes,
        minlength=2 * NUM_FOLDS * len(terms.dictionary),
    )
    count_cols = [
        f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
    ]
    return pa.record_batch(
        [terms.dictionary, *counts.reshape(2 * NUM_FOLDS, -1)], ["term", *count_cols]
    )


def _term_strength(held_out_fold: int, toxic_share: float) -> Column:
    """Return the Wilson lower bound on a term's toxic share, or 0 unless it is well above the base rate."""
    folds = [fold for fold in range(NUM_FOLDS) if fold != held_out_fold]
    toxic, clean = (
        sum(col(f"{label}_{fold}") for fold in folds) for label in ("toxic", "clean")
    )
    total = toxic + clean
    z_squared = CONFIDENCE_Z_SCORE**2
    margin = CONFIDENCE_Z_SCORE * sqrt(
        toxic * clean / greatest(total, lit(1)) + z_squared / 4
    )
    lower_bound = (toxic + z_squared / 2 - margin) / (total + z_squared)
    return when(
        lower_bound > toxic_share + (1 - toxic_share) / 5, lower_bound
    ).otherwise(0.0)


def _learn_lexicon(sample: DataFrame, toxic_share: float, max_terms: int) -> Lexicon:
    count_cols = [
        f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
    ]
    schema = ", ".join(["term string", *(f"{name} long" for name in count_cols)])
    top_terms = (
        sample.mapInArrow(
            lambda batches: map(_count_terms, iter_chunks(batches)), schema
        )
        .where(length("term").between(2, MAX_TERM_LENGTH))
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            "term",
            array(
                *(_term_strength(fold, toxic_share) for fold in range(NUM_FOLDS + 1))
            ).alias("strengths"),
        )
        .where(array_max("strengths") >= STRENGTH_TIERS[0])
        .orderBy(array_max("strengths").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    strengths = (
        pc.list_flatten(top_terms["strengths"])
        .to_numpy()
        .astype(np.float32)
        .reshape(-1, NUM_FOLDS + 1)
    )
    return Lexicon(top_terms["term"].combine_chunks(), strengths)


def _extract_features(column: pa.Array, folds: pa.Array, lexicon: Lexicon) -> dict:
    vocabulary = _Vocabulary(column)
    texts = TextBuffer(column)
    doc_indices = vocabulary.owners

    def sum_per_doc(
        token_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices[token_indices], weights, len(column))

    abusive = vocabulary.where(pc.is_in(vocabulary.words, pa.array(ABUSIVE_WORDS)))
    strength = np.zeros(len(doc_indices))
    strength[abusive] = 1
    counts = [sum_per_doc(abusive)]
    for terms in vocabulary.words, vocabulary.stems:
        lexicon_indices = pc.index_in(terms, lexicon.terms)
        matched = vocabulary.where(lexicon_indices.is_valid())
        lexicon_indices = lexicon_indices.fill_null(0).to_numpy()[
            vocabulary.codes[matched]
        ]
        learned_strength = lexicon.strengths[
            lexicon_indices, folds.to_numpy()[doc_indices[matched]]
        ]
        strength[matched] = np.maximum(strength[matched], learned_strength)
        counts.append(sum_per_doc(matched, learned_strength**2))
    counts += [sum_per_doc(np.flatnonzero(strength >= tier)) for tier in STRENGTH_TIERS]

    # Offset token positions per document so that the proximity window never crosses a document boundary.
    positions = np.arange(len(doc_indices)) + doc_indices * PROXIMITY_WINDOW
    toxic = np.flatnonzero(strength >= STRENGTH_TIERS[1])
    pronoun_positions = positions[
        vocabulary.where(pc.is_in(vocabulary.words, pa.array(SECOND_PERSON_WORDS)))
    ]
    start, end = (
        np.searchsorted(pronoun_positions, positions[toxic] + offset)
        for offset in (-PROXIMITY_WINDOW, PROXIMITY_WINDOW + 1)
    )
    obfuscated = vocabulary.where(vocabulary.disguised)
    counts += [
        sum_per_doc(toxic[end > start]),
        sum_per_doc(obfuscated, strength[obfuscated]),
    ]

    word_counts = np.bincount(doc_indices, minlength=len(column))
    byte_lengths = np.maximum(np.diff(texts.offsets), 1)
    all_caps_counts = sum_per_doc(
        vocabulary.where(pc.utf8_is_upper(vocabulary.written))
    )
    rates = [
        count / word_counts
        for count in (*counts, sum_per_doc(obfuscated), all_caps_counts)
    ]
    rates += [
        texts.count(CAPITALS) / byte_lengths,
        texts.count(EMPHASIS_MARKS) / byte_lengths,
    ]
    matrix = np.column_stack([*counts, *rates])
    return {
        "values": pa.ListArray.from_arrays(
            np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
        )
    }


def _feature_vector(text: Column, fold: Column, lexicon: Lexicon) -> Column:
    features_udf = text_udf(
        partial(_extract_features, lexicon=lexicon), "values array<double>"
    )
    return array_to_vector(features_udf(text, fold)["values"])


def _with_probability(
    df: DataFrame, trees: GBTClassificationModel, output_col: str
) -> DataFrame:
    return trees.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Without examples of both labels it has no trees and always predicts ``toxic_share``."""

    toxic_share: float
    lexicon: Lexicon | None = None
    ensembles: tuple[GBTClassificationModel, ...] = ()
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the calibrated probability that the text is toxic.

        The score depends only on the text, and null text is treated as empty. See :mod:`katauti.llm` for how
        duplicate rows, extra columns and empty tables are handled.
        """
        df = wrap_documents(docs)
        if not self.ensembles:
            return unwrap_documents(df, {"score": lit(self.toxic_share)})
        features = _feature_vector(
            col("document.text").cast("string"), lit(NUM_FOLDS), self.lexicon
        )
        df = df.select("document", features.alias("features"))
        for fold, model in enumerate(self.ensembles):
            df = _with_probability(df, model, f"raw_{fold}")
        df = df.withColumn(
            "raw", sum(col(f"raw_{fold}") for fold in range(NUM_FOLDS)) / NUM_FOLDS
        )
        score = (1 - TIE_BREAK) * col("prediction") + TIE_BREAK * col("raw")
        return unwrap_documents(
            self.calibration.transform(df), {"score": least(score, lit(1.0))}
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = 20_000,
    trees: int = 20,
    depth: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Train on at most ``max_training_rows`` documents, using the binary ``toxic`` column of ``labels``.

    The lexicon is sent to every task, so it is limited to the ``max_terms`` strongest terms.
    """
    sample = sample_labelled_docs(docs, labels, "toxic", max_training_rows, seed)
    sample = sample.withColumn("fold", pmod(F.hash("text"), NUM_FOLDS))
    toxic_share, fold_count = sample.agg(avg("label"), count_distinct("fold")).first()
    if fold_count < 2 or toxic_share in (0, 1):
        return ToxicityModel(toxic_share or 0.0)

    lexicon = _learn_lexicon(sample, toxic_share, max_terms)
    features = _feature_vector(col("text"), col("fold"), lexicon).alias("features")
    examples = materialize(
        sample.select("fold", "label", features, xxhash64("text").alias("draw")),
        "features",
    )
    examples = materialize(
        examples.repartition(TRAINING_PARTITIONS, "draw").sortWithinPartitions("draw"),
        "examples",
    )
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        maxBins=64,
        stepSize=0.2,
        minInstancesPerNode=3,
        seed=seed,
    )
    fit_tasks = (
        partial(classifier.copy().fit, examples.where(col("fold") != fold))
        for fold in range(NUM_FOLDS)
    )
    ensembles = tuple(run_concurrently(docs.sparkSession, *fit_tasks))
    out_of_fold = (
        _with_probability(examples.where(col("fold") == fold), ensembles[fold], "raw")
        for fold in range(NUM_FOLDS)
    )
    calibration = IsotonicRegression(featuresCol="raw").fit(union_by_name(*out_of_fold))
    return ToxicityModel(toxic_share, lexicon, ensembles, calibration)
