"""Classify the uncached ledgers of multiple taxpayers, with a separate section cache per book."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from katauti.classify import Classifier, cache
from katauti.concurrency import run_concurrently
from katauti.operators.joins import semi_join, lookup
from katauti.plans import results
from katauti.plans.book_folders import BookFiles, Books
from katauti.plans.results import JobResult, finish_job, job
from katauti.schemas import BOOK
from katauti.sinks.tables import OutputFolder
from katauti.sources.files import CACHE_FILE, DAYBOOK_FILE
from katauti.storage import stage

UNCACHED_LEDGERS = "ledgers_to_classify"
UNCLASSIFIED_BOOKS = "unclassified_books"

CAN_CLASSIFY = "daybook_status = 'ok' AND cache_status IN ('ok', 'missing')"


def classify_books(
    books: Books, folder: OutputFolder, classifier: Classifier | None
) -> JobResult:
    """Write the section map, uncached ledgers and refreshed cache of every book whose daybook and cache are usable.

    Keys missing from a book's cache file fall back to its stored cache, so no ledger is classified twice. The stored
    cache is retained even when the book is skipped. Ledger names are deduplicated across books before classification.
    """
    eligible_books = books.status.where(CAN_CLASSIFY).select("book")
    join_keys = [*BOOK, "ledger_key"]
    daybook, file_cache = (
        semi_join(books.decoded.rows(kind), eligible_books, BOOK)
        for kind in (DAYBOOK_FILE, CACHE_FILE)
    )
    stored_cache = (
        semi_join(folder.read(results.SECTION_CACHE), eligible_books, BOOK)
        if folder.has(results.SECTION_CACHE)
        else None
    )
    ledgers, merged_cache = run_concurrently(
        folder.spark,
        lambda: stage(cache.get_distinct_ledgers(daybook, BOOK), "ledgers"),
        lambda: cache.merge_stored_cache(
            stage(cache.normalize_cache(file_cache, BOOK), "cache"), stored_cache, BOOK
        ),
    )
    uncached = cache.assign_batches(
        stage(cache.find_uncached_ledgers(ledgers, merged_cache, BOOK), "uncached"),
        scope=BOOK,
    )
    classified = cache.classify_ledgers(uncached.drop("batch_no"), classifier, BOOK)
    refreshed_cache = stage(
        cache.refresh_cache(ledgers, merged_cache, classified, BOOK), "refreshed-cache"
    )

    cache_positions = refreshed_cache.groupBy(
        "book", col("ledger_norm").alias("ledger_key")
    ).agg(F.max("seq").alias("cache_seq"))
    section_map = lookup(
        cache.build_section_map(ledgers, merged_cache, classified, BOOK),
        uncached.select(*join_keys, "batch_no"),
        join_keys,
    )
    section_map = lookup(section_map, cache_positions, join_keys)
    skipped_books = books.status.where(f"NOT ({CAN_CLASSIFY})").select(
        "book", "daybook_status", "cache_status"
    )
    reports = {
        results.SECTION_MAP: section_map,
        UNCACHED_LEDGERS: uncached,
        UNCLASSIFIED_BOOKS: skipped_books,
    }
    tables, stored_cache = run_concurrently(
        folder.spark,
        lambda: folder.replace_all_parts(reports, books.status.select("book")),
        lambda: folder.replace_parts(
            results.SECTION_CACHE, refreshed_cache, eligible_books
        ),
    )
    tables[results.SECTION_CACHE] = stored_cache
    return finish_job(
        "Books classified",
        tables,
        newly_classified=classified.count(),
        left_out=skipped_books.count(),
    )


@job
def classify_book_ledgers(
    spark: SparkSession,
    source: str | BookFiles,
    output: str,
    classifier: Classifier | None = None,
) -> JobResult:
    """Classify the books in ``source``, ready or not. Without a classifier, uncached ledgers are only listed."""
    return classify_books(
        Books.load(spark, source), OutputFolder(spark, output), classifier
    )
