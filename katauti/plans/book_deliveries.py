"""Export line-level workbooks for each audited taxpayer: its registers and the discrepancies it must correct."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from katauti.concurrency import run_concurrently
from katauti.functions.dates import month_label
from katauti.operators.exceptions import filter_unconsidered_vouchers
from katauti.operators.joins import lookup
from katauti.operators.report_order import order_expenses, with_position
from katauti.operators.returns import ROW_KEY
from katauti.options import DEFAULT_OPTIONS, AuditOptions
from katauti.plans import results
from katauti.plans.book_folders import BookFiles, Books
from katauti.plans.results import JobResult, finish_job
from katauti.schemas import BOOK
from katauti.sinks.tables import OutputFolder
from katauti.sinks.workbooks import Sheet, read_workbooks, write_workbooks
from katauti.storage import stage

REGISTERS = "registers"
DISCREPANCY_WORKBOOKS = "discrepancy_workbooks"
NOT_CONSIDERED_WORKBOOKS = "not_considered_workbooks"

# Sheet names that auditors expect, and the placeholder voucher type for source exports without that column.
UNASSIGNED_SHEET = "Unassigned Vendors"
MISSING_PAN_SHEET = "Missing PAN"
MULTI_CREDITOR_SHEET = "Multiple Creditors in Key"
NOT_CONSIDERED_SHEET = "Not Considered"
UNKNOWN_TYPE = "Unknown"


def _to_sheet(numbered_df: DataFrame) -> Sheet:
    return Sheet(
        numbered_df,
        [
            name
            for name in numbered_df.columns
            if name not in ("book", "position", "first_tax_seq")
        ],
    )


def _to_sorted_sheet(df: DataFrame, sort_columns: Sequence[str]) -> Sheet:
    return _to_sheet(with_position(stage(df, "sheet"), sort_columns, BOOK))


def _publish_workbooks(
    books: DataFrame,
    sheets: Mapping[str, Sheet],
    location: str,
    empty_sheets: bool = True,
) -> dict[str, DataFrame]:
    return read_workbooks(
        write_workbooks(books, sheets, location, empty_sheets=empty_sheets),
        sheets,
        location,
    )


def export_registers(
    spark: SparkSession,
    source: str | BookFiles,
    output: str,
    options: AuditOptions = DEFAULT_OPTIONS,
) -> JobResult:
    """Write three workbooks per ready book, even if empty: ``expenses``, ``booked`` tax and ``filed`` tax.

    The result contains each register's rows, read back from the written files.
    """
    folder = OutputFolder(spark, output)
    books = Books.load(spark, source, options)
    join_keys = [*BOOK, "voucher_key"]
    booked, filed = (
        df.withColumn("month_label", month_label("month"))
        for df in (books.booked, books.filed)
    )
    booked = lookup(
        booked, books.vouchers.select(*join_keys, "first_tax_seq"), join_keys
    )
    registers = {
        "expenses": _to_sheet(order_expenses(books.expenses, BOOK)),
        "booked": _to_sorted_sheet(booked, ["first_tax_seq", "seq"]),
        "filed": _to_sorted_sheet(filed, ROW_KEY),
    }
    export_tasks = (
        partial(
            _publish_workbooks,
            books.status,
            {name: sheet},
            folder.claim(f"{REGISTERS}/{name}"),
        )
        for name, sheet in registers.items()
    )
    tables = {
        name: df
        for exported in run_concurrently(spark, *export_tasks)
        for name, df in exported.items()
    }
    return finish_job("Registers delivered", tables, **books.counts())


def export_discrepancies(
    spark: SparkSession,
    source: str | BookFiles,
    output: str,
    options: AuditOptions = DEFAULT_OPTIONS,
) -> JobResult:
    """Write one workbook per ready book, with a sheet for each non-empty exception list.

    Tax vouchers excluded from all reconciliations go to a second workbook, written only for books that have any. The
    result contains each sheet's rows, read back from the written files.
    """
    folder = OutputFolder(spark, output)
    books = Books.load(spark, source, options)
    exception_lists = books.lists()

    def export_findings() -> dict[str, DataFrame]:
        sheets = {
            UNASSIGNED_SHEET: _to_sorted_sheet(
                exception_lists[results.UNASSIGNED_LINES], ["voucher_key", "seq"]
            ),
            MISSING_PAN_SHEET: _to_sorted_sheet(
                exception_lists[results.MISSING_PANS], ["vendor"]
            ),
            MULTI_CREDITOR_SHEET: _to_sorted_sheet(
                exception_lists[results.MULTI_CREDITOR_LINES], ["voucher_key", "seq"]
            ),
        }
        return _publish_workbooks(
            books.status,
            sheets,
            folder.claim(DISCREPANCY_WORKBOOKS),
            empty_sheets=False,
        )

    def export_unconsidered() -> dict[str, DataFrame]:
        vouchers = filter_unconsidered_vouchers(books.vouchers).select(
            "book", "voucher_key", "voucher_type", "first_tax_seq"
        )
        sheet = _to_sorted_sheet(
            vouchers.replace("", UNKNOWN_TYPE, "voucher_type"), ["first_tax_seq"]
        )
        affected_books = sheet.rows.select("book", lit(True).alias("ready")).distinct()
        export_status = lookup(books.status.select("book"), affected_books, BOOK)
        return _publish_workbooks(
            export_status,
            {NOT_CONSIDERED_SHEET: sheet},
            folder.claim(NOT_CONSIDERED_WORKBOOKS),
        )

    findings, unconsidered = run_concurrently(
        spark, export_findings, export_unconsidered
    )
    return finish_job(
        "Discrepancies delivered", findings | unconsidered, **books.counts()
    )
