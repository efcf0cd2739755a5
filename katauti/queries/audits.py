"""Queries for end-to-end audits, control totals and report exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from katauti.analysis.profiles import compute_run_counts
from katauti.classify.replies import LoggedReplies
from katauti.concurrency import run_concurrently
from katauti.operators import reconcile
from katauti.operators.expenses import compute_withholding
from katauti.operators.joins import union_by_name
from katauti.operators.vouchers import (
    select_expense_lines,
    build_ledger_profile,
    build_voucher_profile,
)
from katauti.plans import audit, book_deliveries, book_folders, exports, results
from katauti.queries.dataset import LARGE_BUYER, Dataset
from katauti.schemas import CLASSIFIER_REPLIES, MONEY, SECTION_CACHE
from katauti.storage import stage


def _build_audit(data: Dataset) -> audit.Audit:
    return audit.Audit(
        data.spark,
        data.inputs,
        data.output,
        LARGE_BUYER,
        LoggedReplies(data.read(CLASSIFIER_REPLIES)),
    )


def _export_workbook_totals(
    spec: exports.WorkbookSpec,
    books: book_folders.Books,
    report: DataFrame,
    output: str,
) -> DataFrame:
    return exports.export_workbooks(spec, books.status, report, output)[
        spec.totals_table
    ]


def run_full_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full audit and return the row count and total of each report."""
    return _build_audit(Dataset(spark, folder)).run()[audit.OVERVIEW]


def resume_stopped_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run an audit through the withholding step, resume it in a second run, and return its vendor-PAN summary."""
    data = Dataset(spark, folder)
    _build_audit(data).run_through("withholding")
    resumed_audit = _build_audit(data)
    resumed_audit.run(resume=True)
    return resumed_audit.folder.read(results.FILING_SUMMARY)


def audit_book_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each ready book from its own files and return the filing reports."""
    data = Dataset(spark, folder)
    return book_folders.audit_book_folders(spark, data.book_files, data.output)[
        results.FILING_REPORT
    ]


def audit_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the grand totals of both reconciliations and of their inputs."""
    data = Dataset(spark, folder)
    expenses, booked, filed = run_concurrently(
        spark,
        lambda: stage(data.expenses().select(*reconcile.EXPENSE_COLUMNS), "expenses"),
        lambda: stage(data.booked(), "booked"),
        lambda: stage(data.filed(), "filed"),
    )
    reports = reconcile.reconcile_two_way(
        expenses, booked
    ), reconcile.condensed_three_way(expenses, booked, filed)
    return reconcile.compute_control_totals(expenses, booked, filed, *reports)


def audit_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts of ledgers, cached keys, vouchers, expense rows and filed rows."""
    data = Dataset(spark, folder)
    input_dfs = (
        build_ledger_profile(data.daybook),
        build_voucher_profile(data.daybook),
        select_expense_lines(data.daybook),
        data.filed(),
    )
    return compute_run_counts(data.read(SECTION_CACHE), *input_dfs)


def export_expense_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export the expense report as sorted CSV files and read back its main columns."""
    data = Dataset(spark, folder)
    expenses = stage(
        compute_withholding(data.daybook, data.rules, LARGE_BUYER), "expenses"
    )
    exported = exports.export_expense_report(expenses, data.output)[exports.EXPENSE_CSV]
    return exported.select(
        "position",
        "row_no",
        "vendor",
        "month",
        "section",
        "amount",
        "tax",
        "narration",
        "reason",
    )


def export_filing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export the filing report in display order with its summary, and read the report back."""
    data = Dataset(spark, folder)
    return exports.export_filing_report(
        stage(data.filing_report(), "filing-report"), data.output
    )[exports.FILING_CSV]


def export_book_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Export a reconciliation workbook per ready book and return each written sheet's row count and totals."""
    data = Dataset(spark, folder)
    books = book_folders.Books.load(spark, data.book_files)
    return _export_workbook_totals(
        exports.FILING_WORKBOOK, books, books.filing_report, data.output
    )


def export_variance_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Export a workbook of calculated vs. booked tax per ready book and return each sheet's row count and totals."""
    data = Dataset(spark, folder)
    books = book_folders.Books.load(spark, data.book_files)
    return _export_workbook_totals(
        exports.BOOKS_WORKBOOK, books, books.books_report, data.output
    )


def export_book_registers(spark: SparkSession, folder: str) -> DataFrame:
    """Export each ready book's expense, booked tax and filed tax registers, and read them back."""
    data = Dataset(spark, folder)
    registers = book_deliveries.export_registers(
        spark, data.book_files, data.output
    ).tables
    column_renames = {"tax_ledger": "ledger", "amount_paid": "amount"}
    rows = union_by_name(
        *(
            df.withColumnsRenamed(column_renames).withColumn("register", lit(name))
            for name, df in registers.items()
        )
    )
    return rows.withColumn("tax", col("tax").cast(MONEY)).select(
        *(
            "book",
            "register",
            "position",
            "month_label",
            "vendor",
            "pan",
            "ledger",
            "section",
            "amount",
            "applicable",
        ),
        *("rate", "tax", "reason", "narration", "entry_type", "challan_no"),
    )


def export_book_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Export each ready book's discrepancy workbooks and read their rows back."""
    data = Dataset(spark, folder)
    sheets = book_deliveries.export_discrepancies(
        spark, data.book_files, data.output
    ).tables
    return union_by_name(
        *(df.withColumn("sheet", lit(name)) for name, df in sheets.items())
    ).select(
        *("book", "sheet", "position", "voucher_key", "voucher_date", "voucher_type"),
        *("ledger", "amount", "vendor", "narration"),
    )


def book_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ready book's totals and open issues, to help prioritize reviews."""
    return book_folders.Books.load(
        spark, Dataset(spark, folder).book_files
    ).scorecards()
