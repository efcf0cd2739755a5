"""Full audits of multiple taxpayers with per-book settings, and incremental re-audits when source files change."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    md5,
    when,
)

from katauti.analysis.profiles import compute_run_counts
from katauti.classify import Classifier
from katauti.functions.money import money_sum
from katauti.operators import reconcile
from katauti.operators.joins import semi_join, lacking_key, lookup, union_by_name
from katauti.operators.vouchers import build_ledger_profile
from katauti.options import DEFAULT_OPTIONS, AuditOptions
from katauti.plans import results
from katauti.plans.audit import CONTROL_TOTALS, OVERVIEW, REPORTS, RUN_COUNTS
from katauti.plans.book_folders import (
    BOOK_STATUS,
    BookFiles,
    Books,
    check_books,
    read_book_files,
)
from katauti.plans.book_sections import classify_books
from katauti.plans.results import JobResult, finish_job, job
from katauti.schemas import BOOK, LARGE_BUYERS
from katauti.sinks.tables import OutputFolder, SnapshotTable
from katauti.sources.inputs import Source, read_input
from katauti.sources.tables import empty_table
from katauti.storage import stage

AUDITED_FILES = "audited_files"
BOOK_ACTIONS = "book_actions"

FILE_STATE = ["book", "path", "kind", "version", "options"]


def _build_overview(folder: OutputFolder, book_flags: DataFrame) -> DataFrame:
    """Return the row count and total of every stored report for each book in ``book_flags``."""
    report_dfs = {
        name: folder.read(name, ["book", column] if column else ["book"])
        for name, column in REPORTS.items()
    }
    combined_df = union_by_name(
        *(
            report_dfs[name].selectExpr(
                "book",
                f"'{name}' AS report",
                "1 AS row",
                f"{column or 'NULL'} AS figure",
            )
            for name, column in REPORTS.items()
        ),
        book_flags.select("book", explode(lit(list(REPORTS))).alias("report")),
    )
    total = when(
        col("report").isin([name for name, column in REPORTS.items() if column]),
        money_sum("figure"),
    )
    report_stats = combined_df.groupBy("book", "report").agg(
        count("row").alias("row_count"), total.alias("total")
    )
    return book_flags.join(report_stats, "book")


@job
def run_book_audits(
    spark: SparkSession,
    source: str | BookFiles,
    output: str,
    large_buyers: Source | None = None,
    classifier: Classifier | None = None,
    options: AuditOptions = DEFAULT_OPTIONS,
) -> JobResult:
    """Classify each book's new ledgers, then write all reports, counts and control totals, partitioned by book.

    ``large_buyers`` has the columns ``book`` and ``large_buyer``; unlisted books default to ``options.large_buyer``.
    A run overwrites all stored data for the books in ``source`` and leaves other books unchanged.
    """
    folder = OutputFolder(spark, output)
    books = Books.load(spark, source, options)
    buyers_df = read_input(
        spark, LARGE_BUYERS, large_buyers, optional=large_buyers is None
    )
    buyers_df = buyers_df.groupBy("book").agg(
        bool_or("large_buyer").alias("large_buyer")
    )
    book_flags = lookup(books.status.where("ready").select("book"), buyers_df, BOOK)
    book_flags = stage(book_flags.fillna({"large_buyer": options.large_buyer}), "flags")

    classification = classify_books(books, folder, classifier)
    cache = semi_join(classification[results.SECTION_CACHE], book_flags, BOOK)
    books = replace(
        books, cache=stage(cache, "cache"), large_buyers=book_flags.where("large_buyer")
    )
    tax_dfs = (books.expenses, books.booked, books.filed)
    partitions = books.status.select("book")
    count_inputs = (
        build_ledger_profile(books.daybook, BOOK),
        books.vouchers,
        books.expenses,
        books.filed,
    )
    reports = books.reports() | {
        results.BOOKS_SUMMARY: reconcile.summarize_by_vendor(
            books.books_report, books.options
        ),
        results.FILING_SUMMARY: reconcile.summarize_by_vendor_pan(
            books.filing_report, BOOK
        ),
        RUN_COUNTS: compute_run_counts(books.cache, *count_inputs, BOOK),
        CONTROL_TOTALS: reconcile.compute_control_totals(
            *tax_dfs, books.books_report, books.filing_report, BOOK
        ),
    }
    tables = classification.tables | folder.replace_all_parts(reports, partitions)
    tables[OVERVIEW] = folder.replace_parts(
        OVERVIEW, _build_overview(folder, book_flags), partitions
    )
    return finish_job(
        "Books audited", tables, **books.counts(), **classification.figures
    )


def _actions(
    current_files: DataFrame, previous_files: DataFrame, status: DataFrame
) -> DataFrame:
    """Return each book's action in this run, its number of new or changed files, and its ``ready`` flag."""
    combined_df = union_by_name(
        current_files.select("book"),
        lacking_key(current_files, previous_files, FILE_STATE).selectExpr(
            "book", "1 AS new_file"
        ),
        previous_files.selectExpr("book", "ready AS was_ready"),
        status.selectExpr("book", "ready AS is_ready"),
    )
    books = combined_df.groupBy("book").agg(
        count("new_file").alias("new_files"),
        expr("bool_or(was_ready <=> true) AS was_ready"),
        expr("bool_or(is_ready) AS is_ready"),
    )
    action = (
        when(expr("was_ready AND is_ready"), "reaudited")
        .when(expr("was_ready AND NOT is_ready"), "withdrawn")
        .when(col("was_ready"), "kept")
        .when(col("is_ready"), "new")
        .otherwise("not_ready")
    )
    return books.select(
        "book",
        action.alias("action"),
        "new_files",
        coalesce("is_ready", "was_ready").alias("ready"),
    )


@job
def reaudit_changed_books(
    spark: SparkSession,
    source: str | BookFiles,
    output: str,
    options: AuditOptions = DEFAULT_OPTIONS,
) -> JobResult:
    """Incrementally update the audits in ``output``, reprocessing only books with added, changed or removed files.

    The ``audited_files`` manifest records the files and options used for each book's reports. A changed book is
    marked dirty there before its reports are overwritten and updated afterwards, so the next run completes an
    interrupted one. ``book_actions`` labels each book ``new``, ``reaudited``, ``kept``, ``withdrawn`` or ``not_ready``.
    """
    folder = OutputFolder(spark, output)
    manifest = SnapshotTable(folder, AUDITED_FILES)
    book_files = read_book_files(spark, source)
    current_files = stage(
        book_files.withColumn("options", md5(lit(repr(options)))).select(FILE_STATE),
        "files",
    )
    empty_df = empty_table(spark, f"{current_files.schema.toDDL()}, ready boolean")
    previous_files = stage(manifest.followed_by(empty_df), "earlier-files")
    changed_files = union_by_name(
        lacking_key(current_files, previous_files, FILE_STATE),
        lacking_key(previous_files, current_files, FILE_STATE),
    )
    changed_books = stage(changed_files.select("book").distinct(), "changed-books")

    manifest.write(union_by_name(previous_files, changed_books))
    books = Books.of_files(semi_join(book_files, changed_books, BOOK), options)
    status = stage(
        check_books(union_by_name(books.decoded.statuses(), changed_books)), "books"
    )
    tables = folder.replace_all_parts(
        books.reports() | {BOOK_STATUS: status}, changed_books
    )
    actions = tables[BOOK_ACTIONS] = folder.write(
        BOOK_ACTIONS, _actions(current_files, previous_files, status)
    )
    manifest.write(lookup(current_files, actions.select("book", "ready"), BOOK))
    return finish_job(
        "Changed books audited",
        tables,
        **dict(actions.groupBy("action").count().collect()),
    )
