"""Queries that classify expense ledgers into sections."""

from pyspark.sql import DataFrame, SparkSession

from katauti.classify import cache, chain_classifiers, learned
from katauti.classify.keywords import KeywordRules, review_keyword_rules
from katauti.classify.replies import HostedModel, LoggedReplies
from katauti.classify.similar import NearestNeighborClassifier, find_similar_ledgers
from katauti.operators.joins import lookup
from katauti.plans import book_sections, exports, results, sections
from katauti.queries.dataset import Dataset
from katauti.schemas import CLASSIFIER_REPLIES, SECTION_CACHE, SECTION_KEYWORDS
from katauti.storage import stage


def _stage_uncached_ledgers(data: Dataset) -> DataFrame:
    return stage(
        cache.find_uncached_ledgers(
            cache.get_distinct_ledgers(data.daybook), data.read(SECTION_CACHE)
        ),
        "uncached",
    )


def _map_from_logged_replies(data: Dataset) -> results.JobResult:
    return sections.map_sections(
        data.spark,
        data.inputs,
        data.output,
        LoggedReplies(data.read(CLASSIFIER_REPLIES)),
    )


def map_ledger_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Map every expense ledger to its section using the cache, falling back to the logged replies."""
    return _map_from_logged_replies(Dataset(spark, folder))[results.SECTION_MAP]


def refresh_section_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored cache after appending new classifications and flagging the entries in use."""
    return _map_from_logged_replies(Dataset(spark, folder))[results.SECTION_CACHE]


def export_section_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Export the refreshed cache as CSV for manual correction and read it back."""
    data = Dataset(spark, folder)
    refreshed_cache = _map_from_logged_replies(data)[results.SECTION_CACHE]
    return exports.export_section_cache(refreshed_cache, data.output)[exports.CACHE_CSV]


def ledgers_to_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Return the classifier's input: one spelling per uncached ledger, in batches of ten."""
    return cache.assign_batches(_stage_uncached_ledgers(Dataset(spark, folder)))


def classify_ledgers_by_hosted_model(spark: SparkSession, folder: str) -> DataFrame:
    """Classify uncached ledgers with the hosted model configured in the session, and cache the results.

    ``status`` is ``answered`` or ``unanswered``. If no service is configured, it is ``not_asked`` for every row.
    """
    data = Dataset(spark, folder)
    model = HostedModel.from_settings(spark, f"{data.output}/classifier_log")
    new_cache_entries = sections.map_sections(spark, data.inputs, data.output, model)[
        results.SECTION_CACHE
    ].where("added")
    classifications = new_cache_entries.selectExpr(
        "ledger_norm AS ledger_key", "section", "'answered' AS status"
    )
    batched_ledgers = lookup(
        cache.assign_batches(_stage_uncached_ledgers(data)),
        classifications,
        ["ledger_key"],
    )
    return batched_ledgers.fillna({"status": "unanswered" if model else "not_asked"})


def classify_book_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """Map each book's expense ledgers to sections using its own cache, falling back to the keyword rules."""
    data = Dataset(spark, folder)
    keyword_rules = KeywordRules(data.read(SECTION_KEYWORDS))
    return book_sections.classify_book_ledgers(
        spark, data.book_files, data.output, keyword_rules
    )[results.SECTION_MAP]


def parse_classifier_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the logged classifier replies into a result for each call and requested ledger."""
    data = Dataset(spark, folder)
    return sections.review_replies(
        spark, data.location(CLASSIFIER_REPLIES.name), data.output
    )[sections.PARSED_REPLIES]


def classify_ledgers_by_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ledger's section from the keyword rules alongside its cached section."""
    data = Dataset(spark, folder)
    return review_keyword_rules(
        cache.get_distinct_ledgers(data.daybook),
        data.read(SECTION_KEYWORDS),
        data.sections(),
    )


def similar_cached_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cached ledgers whose names closely match an uncached ledger."""
    data = Dataset(spark, folder)
    return find_similar_ledgers(_stage_uncached_ledgers(data), data.sections())


def learn_ledger_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on the cache and predict the section of each uncached ledger."""
    data = Dataset(spark, folder)
    model = sections.train_section_model(spark, data.inputs.section_cache, data.output)[
        sections.SECTION_MODEL
    ]
    return learned.predict(_stage_uncached_ledgers(data).drop("first_seq"), model)


def cross_validate_ledger_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cached label alongside its held-out prediction."""
    data = Dataset(spark, folder)
    return sections.validate_section_model(
        spark, data.inputs.section_cache, data.output
    )[sections.CROSS_VALIDATION]


def map_sections_offline(spark: SparkSession, folder: str) -> DataFrame:
    """Build the section map without a hosted model, trying the trained model, nearest neighbors, then keywords."""
    data = Dataset(spark, folder)
    model = sections.train_section_model(spark, data.inputs.section_cache, data.output)[
        sections.SECTION_MODEL
    ]
    keyword_rules = KeywordRules(data.read(SECTION_KEYWORDS))
    offline_classifier = chain_classifiers(
        learned.LearnedModel(model),
        NearestNeighborClassifier(data.sections()),
        keyword_rules,
    )
    return sections.map_sections(spark, data.inputs, data.output, offline_classifier)[
        results.SECTION_MAP
    ]
