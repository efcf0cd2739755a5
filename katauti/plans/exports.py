"""Export human-readable reports: sorted CSV folders and per-book workbooks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
)

from katauti.concurrency import run_concurrently
from katauti.operators.joins import union_by_name
from katauti.operators.reconcile import (
    sum_measures,
    summarize_by_vendor_pan,
    summarize_by_vendor,
)
from katauti.operators.report_order import (
    BOOKS_ORDER,
    FILING_ORDER,
    order_expenses,
    with_position,
)
from katauti.operators.returns import ROW_KEY
from katauti.options import AuditOptions
from katauti.plans import results
from katauti.plans.results import JobResult, finish_job
from katauti.schemas import BOOK, SECTION_CACHE
from katauti.sinks.csv_reports import write_csv_report
from katauti.sinks.tables import OutputFolder
from katauti.sinks.workbooks import (
    ROWS_PER_SHEET,
    Sheet,
    read_workbooks,
    write_workbooks,
)
from katauti.storage import stage

EXPENSE_CSV = "expense_report"
FILING_CSV = "filing_report/monthly"
FILING_SUMMARY_CSV = "filing_report/vendor_pan_summary"
CACHE_CSV = "lists/section_cache"

# Sort columns for the remaining tables exported as CSV.
LIST_ORDERS = {
    results.SECTION_MAP: ("ledger",),
    results.UNASSIGNED_LINES: ("voucher_key", "seq"),
    results.MISSING_PANS: ("vendor",),
    results.MULTI_CREDITOR_LINES: ("voucher_key", "seq"),
    results.TAX_LEDGERS: ("ledger",),
    results.BOOKED: ("seq",),
    results.UNCONSIDERED_VOUCHERS: ("voucher_key",),
    results.FILED: ROW_KEY,
    results.REJECTED_ROWS: ROW_KEY,
}


@dataclass(frozen=True)
class WorkbookSpec:
    """Specification of a two-sheet workbook: a report sorted by ``order``, and its summary across all months.

    Files are written to the folder ``name``. The table ``<name>_files`` lists the files from the latest run, and
    ``<name>_totals`` holds the sums of the ``figures`` columns, read back from those files.
    """

    name: str
    report_sheet: str
    summary_sheet: str
    order: tuple[str, ...]
    summarise: Callable[[DataFrame], DataFrame]
    figures: tuple[str, ...]

    @property
    def files_table(self) -> str:
        return f"{self.name}_files"

    @property
    def totals_table(self) -> str:
        return f"{self.name}_totals"


# The two workbooks delivered to auditors, with the sheet names they expect.
FILING_WORKBOOK = WorkbookSpec(
    name="filing_workbooks",
    report_sheet="Monthwise Reconciliation",
    summary_sheet="Vendor-PAN Summary",
    order=FILING_ORDER,
    summarise=lambda report: summarize_by_vendor_pan(report, BOOK),
    figures=("calculated", "booked", "filed"),
)

BOOKS_WORKBOOK = WorkbookSpec(
    name="books_workbooks",
    report_sheet="Month-wise Reco",
    summary_sheet="Vendor-wise Summary",
    order=BOOKS_ORDER,
    summarise=lambda report: summarize_by_vendor(report, AuditOptions(scope=BOOK)),
    figures=("calculated", "booked", "difference"),
)


def export_expense_report(expenses: DataFrame, output: str) -> JobResult:
    """Export a stored expense table as CSV, with goods purchases first."""
    folder = OutputFolder(expenses.sparkSession, output)
    exported_df = write_csv_report(
        order_expenses(expenses), folder.claim(EXPENSE_CSV), ["position"]
    )
    return finish_job("Expense report published", {EXPENSE_CSV: exported_df})


def export_filing_report(report: DataFrame, output: str) -> JobResult:
    """Export a stored filing report and its summary as two CSV tables in one folder."""
    folder = OutputFolder(report.sparkSession, output)
    summary_order = [asc_nulls_last(column) for column in FILING_ORDER[1:]]
    monthly, summary = run_concurrently(
        folder.spark,
        lambda: write_csv_report(
            with_position(report, FILING_ORDER), folder.claim(FILING_CSV), ["position"]
        ),
        lambda: write_csv_report(
            summarize_by_vendor_pan(report),
            folder.claim(FILING_SUMMARY_CSV),
            summary_order,
        ),
    )
    return finish_job(
        "Filing report published", {FILING_CSV: monthly, FILING_SUMMARY_CSV: summary}
    )


def export_section_cache(cache: DataFrame, output: str) -> JobResult:
    """Export the stored cache for manual correction, using the cache file headers and listing in-use entries first.

    Row order within each key is preserved, so the export resolves to the same sections when used as the next input.
    """
    folder = OutputFolder(cache.sparkSession, output)
    headers = {field.name: field.header for field in SECTION_CACHE.exported_fields}
    exported_df = write_csv_report(
        cache, folder.claim(CACHE_CSV), [desc("in_use"), "seq"], headers
    )
    return finish_job("Section cache published", {CACHE_CSV: exported_df})


def export_lists(folder: OutputFolder) -> JobResult:
    """Export the section map, booked and filed tax, and exception lists as CSV, skipping any not in ``folder``."""
    exported_tables = {
        name: write_csv_report(
            folder.read(name), folder.claim(f"lists/{name}"), sort_columns
        )
        for name, sort_columns in LIST_ORDERS.items()
        if folder.has(name)
    }
    return finish_job("Lists published", exported_tables, lists=len(exported_tables))


def _build_sheet(df: DataFrame, sort_columns: tuple[str, ...]) -> Sheet:
    """Build a sorted sheet. Ties are broken by the remaining columns; exact duplicates are ordered arbitrarily."""
    columns = [column for column in df.columns if column not in BOOK]
    df_with_id = stage(df.withColumn("_copy", monotonically_increasing_id()), "sheet")
    tiebreaker = struct(
        *(column for column in columns if column not in sort_columns), "_copy"
    )
    return Sheet(
        with_position(
            df_with_id.withColumn("_rest", tiebreaker), [*sort_columns, "_rest"], BOOK
        ),
        columns,
    )


def export_workbooks(
    spec: WorkbookSpec,
    books: DataFrame,
    report: DataFrame,
    output: str,
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> JobResult:
    """Write a workbook for each of ``books`` with its ``report`` rows, if any. Skip books that are not ``ready``.

    The job metrics count all ``files`` and, among them, the overflow files (``further_volumes``) of books that are
    too large for one workbook.
    """
    folder = OutputFolder(books.sparkSession, output)
    monthly, summary = run_concurrently(
        folder.spark,
        lambda: _build_sheet(report, spec.order),
        lambda: _build_sheet(spec.summarise(report), spec.order[1:]),
    )
    location = folder.claim(spec.name)
    sheets = {spec.report_sheet: monthly, spec.summary_sheet: summary}
    written_files = write_workbooks(books, sheets, location, rows_per_sheet)
    sheet_dfs = read_workbooks(written_files, sheets, location, rows_per_sheet)
    combined_df = union_by_name(
        written_files.select("book", explode("sheets").alias("sheet")),
        *(df.withColumn("sheet", lit(name)) for name, df in sheet_dfs.items()),
    )
    totals = combined_df.groupBy("book", "sheet").agg(
        count("position").alias("data_rows"), *sum_measures(*spec.figures)
    )
    tables = folder.write_report(
        {spec.files_table: written_files, spec.totals_table: totals}
    )
    metrics = written_files.selectExpr(
        "count(*) AS files", "count_if(volume > 0) AS further_volumes"
    ).first()
    return finish_job("Workbooks published", tables, **metrics.asDict())
