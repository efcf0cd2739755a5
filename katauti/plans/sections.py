"""Jobs that map expense ledgers to sections, and train and evaluate the section classifiers."""

from pyspark.sql import DataFrame, SparkSession

from katauti import schemas
from katauti.classify import Classifier, learned
from katauti.classify.cache import (
    classify_ledgers,
    get_distinct_ledgers,
    select_expense_ledgers,
    normalize_cache,
    refresh_cache,
    build_section_map,
    find_uncached_ledgers,
    merge_stored_cache,
)
from katauti.classify.replies import find_failed_batches, parse_replies
from katauti.concurrency import run_concurrently
from katauti.operators.rules import cached_sections
from katauti.plans.results import SECTION_CACHE, SECTION_MAP, JobResult, finish_job, job
from katauti.sinks.tables import OutputFolder, SnapshotTable
from katauti.sources.inputs import AuditInputs, Source, read_input
from katauti.storage import stage

SECTION_MODEL = "section_model"
CROSS_VALIDATION = "section_cross_validation"
ACCURACY = "section_accuracy"
PARSED_REPLIES = "parsed_replies"
FAILED_BATCHES = "failed_batches"


@job
def map_sections(
    spark: SparkSession,
    inputs: AuditInputs,
    output: str,
    classifier: Classifier | None = None,
    profile: DataFrame | None = None,
) -> JobResult:
    """Write the section map for this run, calling the classifier only for cache misses.

    The input cache is optional and read-only. New classifications are written to a copy in the output folder. Later
    runs use that copy only for keys missing from the input, so manual corrections in the input take precedence.
    If a stored ledger ``profile`` is given, it is used instead of the daybook.
    """
    folder = OutputFolder(spark, output)
    stored_cache = SnapshotTable(folder, SECTION_CACHE)

    def load_ledgers() -> DataFrame:
        if profile is not None:
            return select_expense_ledgers(profile)
        return stage(
            get_distinct_ledgers(read_input(spark, schemas.DAYBOOK, inputs.daybook)),
            "ledgers",
        )

    def load_cache() -> DataFrame:
        input_cache = normalize_cache(
            read_input(
                spark, schemas.SECTION_CACHE, inputs.section_cache, optional=True
            )
        )
        return merge_stored_cache(stage(input_cache, "cache"), stored_cache.read())

    ledgers, cache = run_concurrently(spark, load_ledgers, load_cache)
    classifications = classify_ledgers(
        find_uncached_ledgers(ledgers, cache), classifier
    )
    refreshed_cache, section_map, ledger_count, classified_count = run_concurrently(
        spark,
        lambda: stored_cache.write(refresh_cache(ledgers, cache, classifications)),
        lambda: folder.write(
            SECTION_MAP, build_section_map(ledgers, cache, classifications)
        ),
        ledgers.count,
        classifications.count,
    )
    tables = {SECTION_MAP: section_map, SECTION_CACHE: refreshed_cache}
    return finish_job(
        "Sections mapped",
        tables,
        ledgers=ledger_count,
        newly_classified=classified_count,
    )


@job
def review_replies(spark: SparkSession, replies: Source, output: str) -> JobResult:
    """Parse the logged classifier replies, and write the parsed results and the failed batches."""
    folder = OutputFolder(spark, output)
    parsed = folder.write(
        PARSED_REPLIES,
        parse_replies(read_input(spark, schemas.CLASSIFIER_REPLIES, replies)),
    )
    failed = folder.write(FAILED_BATCHES, find_failed_batches(parsed))
    return finish_job(
        "Replies parsed",
        {PARSED_REPLIES: parsed, FAILED_BATCHES: failed},
        failed_batches=failed.count(),
    )


@job
def train_section_model(spark: SparkSession, cache: Source, output: str) -> JobResult:
    """Train a model on the cache and persist it for use with :class:`katauti.classify.learned.LearnedModel`."""
    examples = learned.build_training_examples(
        cached_sections(read_input(spark, schemas.SECTION_CACHE, cache))
    )
    model = OutputFolder(spark, output).write(
        SECTION_MODEL, learned.train(stage(examples, "examples"))
    )
    return finish_job(
        "Section model trained", {SECTION_MODEL: model}, weights=model.count()
    )


@job
def validate_section_model(
    spark: SparkSession, cache: Source, output: str
) -> JobResult:
    """Cross-validate the model, writing each cached key's held-out prediction and overall and per-section accuracy."""
    folder = OutputFolder(spark, output)
    examples = learned.build_training_examples(
        cached_sections(read_input(spark, schemas.SECTION_CACHE, cache))
    )
    predictions = folder.write(CROSS_VALIDATION, learned.cross_validate(examples))
    accuracy = folder.write(ACCURACY, learned.compute_accuracy(predictions))
    overall_row = accuracy.where("label IS NULL").drop("label").first()
    metrics = overall_row.asDict() if overall_row else {"examples": 0}
    return finish_job(
        "Section model measured",
        {CROSS_VALIDATION: predictions, ACCURACY: accuracy},
        **metrics
    )
