"""Audit many small taxpayers in one batch, each from its own folder of workbooks, rule files and Word returns.

There is no loop over books. ``book`` is an additional key in every join and aggregation, so all books are processed
in one pass by the same operators that audit a single large taxpayer.
"""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, expr, isnull, lit, when

from katauti.concurrency import run_concurrently
from katauti.functions.sections import NO_SECTION, PURCHASE_SECTION
from katauti.operators import exceptions, reconcile
from katauti.operators.booked import filter_auto_entries, build_booked_tax
from katauti.operators.expenses import build_expense_table, stage_report_lines
from katauti.operators.joins import semi_join, lookup, union_by_name
from katauti.operators.returns import (
    read_return_rows,
    select_rejected_rows,
    select_deduction_rows,
)
from katauti.operators.rules import Rulebook
from katauti.operators.vouchers import build_voucher_profile
from katauti.options import DEFAULT_OPTIONS, AuditOptions
from katauti.plans import results
from katauti.plans.results import JobResult, finish_job, job
from katauti.schemas import BOOK
from katauti.sinks.tables import OutputFolder
from katauti.sources import files
from katauti.sources.files import DecodedFiles, FileKind, decode_files, read_files
from katauti.storage import stage

BOOK_STATUS = "book_status"


@dataclass(frozen=True)
class BookFiles:
    """Input paths for the three file formats, each a directory of book folders or a ``.parquet`` table of files."""

    workbooks: str
    returns: str
    rules: str


def read_book_files(spark: SparkSession, source: str | BookFiles) -> DataFrame:
    """Read the files of all books. A string ``source`` is a directory with one folder per book."""
    if isinstance(source, str):
        return read_files(spark, source, *files.FORMATS)
    locations = source.workbooks, source.returns, source.rules
    return union_by_name(
        *(
            read_files(spark, *pair)
            for pair in zip(locations, files.FORMATS, strict=True)
        )
    )


def _aggregate_file_status(kind: FileKind) -> Column:
    """Build the aggregate expression for the status of a book's files of one kind. Only returns may have several."""
    statuses = when(kind.holds(), col("status"))
    file_count = count(statuses)
    return (
        when(file_count == 0, "missing")
        .when((file_count > 1) & lit(kind is not files.RETURN_FILE), "several")
        .when(bool_or(statuses == "unreadable"), "unreadable")
        .when(bool_or(statuses == "bad_header"), "bad_header")
        .otherwise("ok")
    )


def check_books(file_statuses: DataFrame) -> DataFrame:
    """Aggregate file statuses into one row per book, with a status column per file kind and a ``ready`` flag."""
    columns = {f"{kind.name}_status": kind for kind in files.FILE_KINDS}
    conditions = (
        f"{name} IN ('ok', 'missing')" if kind.optional else f"{name} = 'ok'"
        for name, kind in columns.items()
    )
    books = file_statuses.groupBy("book").agg(
        *(_aggregate_file_status(kind).alias(name) for name, kind in columns.items())
    )
    return books.withColumn("ready", expr(" AND ".join(conditions)))


class _BookIntermediates(NamedTuple):
    lines: DataFrame
    expenses: DataFrame
    booked: DataFrame
    return_rows: DataFrame


@dataclass
class Books:
    """The audit tables for all ready books. Each table is computed once, on first access.

    Attributes:
        decoded: The decoded files of all books.
        status: The result of :func:`check_books`.
        cache: Per-book section caches that override the cache files. Uncached ledgers default to ``NA``.
        large_buyers: The books that are large buyers. If omitted, ``options.large_buyer`` applies to every book.
    """

    decoded: DecodedFiles
    status: DataFrame
    options: AuditOptions
    cache: DataFrame | None = None
    large_buyers: DataFrame | None = None

    @classmethod
    def of_files(
        cls, book_files: DataFrame, options: AuditOptions = DEFAULT_OPTIONS
    ) -> "Books":
        decoded = decode_files(book_files)
        return cls(
            decoded,
            stage(check_books(decoded.statuses()), "books"),
            replace(options, scope=BOOK),
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        source: str | BookFiles,
        options: AuditOptions = DEFAULT_OPTIONS,
    ) -> "Books":
        return cls.of_files(read_book_files(spark, source), options)

    @cached_property
    def daybook(self) -> DataFrame:
        return self._of_ready_books(
            self.decoded.rows(files.DAYBOOK_FILE).drop("path", "kind")
        )

    @cached_property
    def vouchers(self) -> DataFrame:
        return stage(build_voucher_profile(self.daybook, BOOK), "vouchers")

    @property
    def expenses(self) -> DataFrame:
        return self._facts.expenses

    @property
    def booked(self) -> DataFrame:
        return self._facts.booked

    @property
    def filed(self) -> DataFrame:
        return select_deduction_rows(self._facts.return_rows, BOOK)

    @cached_property
    def filing_report(self) -> DataFrame:
        report = reconcile.reconcile_three_way(
            self.expenses, self.booked, self.filed, self.options
        )
        return stage(report, "filing-report")

    @cached_property
    def books_report(self) -> DataFrame:
        return stage(
            reconcile.reconcile_two_way(self.expenses, self.booked, self.options),
            "books-report",
        )

    def lists(self) -> dict[str, DataFrame]:
        """Return the exception lists: the lines, vendors, vouchers and return rows that need auditor review."""
        return {
            results.UNASSIGNED_LINES: exceptions.find_unassigned_lines(
                self._facts.lines, BOOK
            ),
            results.MISSING_PANS: exceptions.find_vendors_missing_pan(
                self.expenses, BOOK
            ),
            results.MULTI_CREDITOR_LINES: exceptions.find_multi_creditor_lines(
                self.daybook, self.vouchers, BOOK
            ),
            results.UNCONSIDERED_VOUCHERS: exceptions.list_unconsidered_vouchers(
                self.vouchers, BOOK
            ),
            results.REJECTED_ROWS: select_rejected_rows(self._facts.return_rows, BOOK),
        }

    def reports(self) -> dict[str, DataFrame]:
        return {
            BOOK_STATUS: self.status,
            results.UNUSABLE_FILES: self.decoded.unusable(),
            results.EXPENSES: self.expenses,
            results.BOOKED: self.booked,
            results.FILED: self.filed,
            **self.lists(),
            results.BOOKS_REPORT: self.books_report,
            results.FILING_REPORT: self.filing_report,
        }

    def scorecards(self) -> DataFrame:
        """Return each ready book's calculated, booked and filed totals (no double counting) and exception counts.

        ``keyless_lines`` counts lines without an integer voucher key, which are excluded from all totals.
        """
        exception_lists = self.lists()
        exception_dfs = {
            "flagged_rows": self.books_report.where("flagged"),
            "missing_pans": exception_lists[results.MISSING_PANS],
            "rejected_rows": exception_lists[results.REJECTED_ROWS],
            "keyless_lines": self.daybook.where("voucher_key IS NULL"),
        }
        combined_df = union_by_name(
            self.status.where("ready").select("book"),
            self.expenses.selectExpr("book", "tax AS calculated"),
            filter_auto_entries(self.booked).selectExpr("book", "tax AS booked"),
            self.filed.selectExpr("book", "tax AS filed"),
            *(
                df.selectExpr("book", f"1 AS {name}")
                for name, df in exception_dfs.items()
            ),
        )
        totals = reconcile.sum_measures("calculated", "booked", "filed")
        return combined_df.groupBy("book").agg(
            *totals, *(count(name).alias(name) for name in exception_dfs)
        )

    def counts(self) -> dict[str, int]:
        return (
            self.status.selectExpr(
                "count_if(ready) AS audited", "count_if(NOT ready) AS not_ready"
            )
            .first()
            .asDict()
        )

    def _rules(self) -> tuple[Rulebook, AuditOptions]:
        """Build the rulebook and options. If ``large_buyers`` is set, clear the purchase section for unlisted books."""
        rule_kinds = (
            files.LEDGER_FILE,
            files.CACHE_FILE,
            files.RATES_FILE,
            files.OVERRIDES_FILE,
        )
        ledger_master, file_cache, rates, overrides = map(self.decoded.rows, rule_kinds)
        rules = Rulebook.from_tables(
            ledger_master,
            file_cache if self.cache is None else self.cache,
            rates,
            overrides,
            BOOK,
        )
        if self.large_buyers is None:
            return rules, self.options
        flagged_df = lookup(
            rules.sections,
            self.large_buyers.selectExpr("book", "true AS large").distinct(),
            BOOK,
        )
        section_override = when(
            isnull("large") & (col("section") == PURCHASE_SECTION), NO_SECTION
        )
        sections = flagged_df.withColumn(
            "section", section_override.otherwise(col("section"))
        ).drop("large")
        return replace(rules, sections=sections), replace(
            self.options, large_buyer=True
        )

    @cached_property
    def _facts(self) -> _BookIntermediates:
        def compute_expenses() -> list[DataFrame]:
            rules, options = self._rules()
            lines = stage_report_lines(self.daybook, rules, options, vouchers)
            return [
                lines,
                stage(build_expense_table(lines, rules, options), "expenses"),
            ]

        def parse_returns() -> DataFrame:
            blocks = self._of_ready_books(self.decoded.return_blocks())
            return stage(
                read_return_rows(blocks, BOOK, self.options.return_layout),
                "return-rows",
            )

        vouchers = self.vouchers
        expense_dfs, *other_dfs = run_concurrently(
            vouchers.sparkSession,
            compute_expenses,
            lambda: stage(build_booked_tax(self.daybook, BOOK, vouchers), "booked"),
            parse_returns,
        )
        return _BookIntermediates(*expense_dfs, *other_dfs)

    def _of_ready_books(self, df: DataFrame) -> DataFrame:
        return stage(semi_join(df, self.status.where("ready"), BOOK), "ready-books")


@job
def audit_book_folders(
    spark: SparkSession,
    source: str | BookFiles,
    output: str,
    options: AuditOptions = DEFAULT_OPTIONS,
) -> JobResult:
    """Audit the ready books and record why the others failed validation.

    All tables are partitioned by book. A run overwrites all stored data for the books in ``source`` and leaves other
    books unchanged. The result contains the full tables after the write.
    """
    books = Books.load(spark, source, options)
    tables = OutputFolder(spark, output).replace_all_parts(
        books.reports(), books.status.select("book")
    )
    return finish_job("Book folders audited", tables, **books.counts())
