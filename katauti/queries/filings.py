"""Queries for the tax reported in the returns and its reconciliation with the books."""

from pyspark.sql import DataFrame, SparkSession

from katauti.analysis import exposure, filings
from katauti.concurrency import run_concurrently
from katauti.operators import reconcile, returns, rules
from katauti.options import AuditOptions
from katauti.plans import results, steps
from katauti.queries.dataset import Dataset
from katauti.schemas import RETURN_BLOCKS, SECTION_RATES
from katauti.sinks.tables import OutputFolder
from katauti.sources.inputs import AuditInputs


def return_row_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table row of the tax returns with its forward-filled section and vendor."""
    rows = returns.read_return_rows(Dataset(spark, folder).read(RETURN_BLOCKS))
    return rows.select(*returns.ROW_KEY, "section", "vendor", "pan")


def parse_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the filed table: one row per deduction in the tax returns."""
    data = Dataset(spark, folder)
    return steps.run_return_parsing(spark, data.inputs, data.output)[results.FILED]


def return_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """List the tax return rows that look like deductions but cannot be parsed."""
    data = Dataset(spark, folder)
    return steps.run_return_parsing(spark, data.inputs, data.output)[
        results.REJECTED_ROWS
    ]


def parse_return_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the deductions from every book's tax returns in Word format."""
    data = Dataset(spark, folder)
    inputs = AuditInputs(return_documents=data.book_files.returns)
    return steps.run_return_parsing(spark, inputs, data.output)[results.FILED]


def filed_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate filed payments and tax by month, vendor, PAN and section."""
    return reconcile.aggregate_filed_by_pan(Dataset(spark, folder).filed())


def reconcile_filing(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the filing report: calculated, booked and filed tax by month, vendor, PAN and section."""
    data = Dataset(spark, folder)
    output_folder = OutputFolder(spark, data.output)
    run_concurrently(
        spark,
        data.store_expenses,
        lambda: output_folder.write(results.BOOKED, data.booked()),
        lambda: output_folder.write(results.FILED, data.filed()),
    )
    return steps.run_filing_reconciliation(spark, data.output)[results.FILING_REPORT]


def reconcile_filing_once(spark: SparkSession, folder: str) -> DataFrame:
    """Return the filing report with each booked and filed amount on only one row, to avoid double counting."""
    return Dataset(spark, folder).filing_report(
        AuditOptions(booked_once=True, filed_once=True)
    )


def reconcile_tax_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the deposits reported in the returns with the tax paid from the bank, by section and month."""
    data = Dataset(spark, folder)
    return filings.reconcile_deposits(data.daybook, data.filed())


def filing_vendor_pan_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the filing report by vendor and PAN over the whole period."""
    data = Dataset(spark, folder)
    input_dfs = run_concurrently(spark, data.expenses, data.booked, data.filed)
    return reconcile.summarize_by_vendor_pan(reconcile.condensed_three_way(*input_dfs))


def quarterly_section_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return tax due vs. tax filed by quarter and section, with subtotals."""
    return filings.quarterly_section_totals(*Dataset(spark, folder).due_and_reported())


def top_vendor_variances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten taxpayers per section by variance between tax due and tax filed."""
    return filings.find_top_vendor_variances(*Dataset(spark, folder).due_and_reported())


def misfiled_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Find tax that was due under one section but filed under another in the same month."""
    return filings.find_misfiled_sections(*Dataset(spark, folder).due_and_reported())


def filing_timing_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Classify variances as either timing differences that are offset in a later month, or unresolved."""
    return filings.classify_timing_differences(
        *Dataset(spark, folder).due_and_reported()
    )


def match_booked_to_filed(spark: SparkSession, folder: str) -> DataFrame:
    """Match booked deductions one-to-one with filed deductions, keeping unmatched rows from both sides."""
    data = Dataset(spark, folder)
    return filings.match_booked_to_filed(
        *run_concurrently(spark, data.booked, data.pans, data.filed)
    )


def challan_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the filed tax and the time taken to deposit it for each challan (deposit slip)."""
    return filings.summarize_challans(Dataset(spark, folder).filed())


def repeated_filed_deductions(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate deductions in the returns."""
    return filings.find_duplicate_deductions(Dataset(spark, folder).filed())


def filed_rate_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Find deductions whose filed tax differs from the section rate on the amount paid, or whose section has no rule."""
    data = Dataset(spark, folder)
    return exposure.find_filed_rate_deviations(
        data.filed(), rules.clean_rates(data.read(SECTION_RATES))
    )


def late_deposit_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tax deposited late and the interest on it, along with undated deposits and reversals."""
    return exposure.compute_late_deposit_interest(Dataset(spark, folder).filed())
