"""Pipeline steps that build reports from an ingested daybook, its rules and the returns. Each can run standalone."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from katauti import schemas
from katauti.concurrency import run_concurrently
from katauti.operators import exceptions, reconcile
from katauti.operators.booked import build_booked_tax, filter_tax_vouchers
from katauti.operators.expenses import (
    build_expense_table,
    stage_report_lines,
    map_spellings_to_sections,
)
from katauti.operators.returns import (
    read_return_rows,
    select_rejected_rows,
    select_deduction_rows,
)
from katauti.operators.rules import Rulebook, repeated_sections
from katauti.operators.vouchers import (
    build_ledger_profile,
    filter_tax_lines,
    build_voucher_profile,
)
from katauti.options import DEFAULT_OPTIONS, AuditOptions
from katauti.plans import results
from katauti.plans.results import JobResult, finish_job, job
from katauti.sinks.tables import OutputFolder
from katauti.sources.files import DOCUMENT, decode_files, read_files
from katauti.sources.inputs import AuditInputs, read_input
from katauti.storage import stage

logger = logging.getLogger(__name__)


class Profiles(NamedTuple):
    """Materialized voucher and ledger profiles, shared across steps to avoid re-aggregating the daybook."""

    vouchers: DataFrame
    ledgers: DataFrame


def store_profiles(
    daybook: DataFrame, folder: OutputFolder, scope: Sequence[str] = ()
) -> dict[str, DataFrame]:
    return folder.write_report(
        {
            results.VOUCHER_PROFILE: build_voucher_profile(daybook, scope),
            results.LEDGER_PROFILE: build_ledger_profile(daybook, scope),
        }
    )


def _collect_totals(report: DataFrame, *measures: str) -> dict:
    return report.agg(*reconcile.sum_measures(*measures)).first().asDict()


def report_repeated_sections(
    rates: DataFrame, folder: OutputFolder, scope: Sequence[str] = ()
) -> DataFrame:
    """If the rate table has duplicate sections, write them and log a warning with their count."""
    duplicates = folder.write_unless_empty(
        results.REPEATED_SECTIONS, repeated_sections(rates, scope)
    )
    if count := duplicates.count():
        logger.warning(
            "The rates repeat %d sections; the last row counts. See %s.",
            count,
            results.REPEATED_SECTIONS,
        )
    return duplicates


@job
def run_withholding(
    spark: SparkSession,
    inputs: AuditInputs,
    output: str,
    options: AuditOptions = DEFAULT_OPTIONS,
    profiles: Profiles | None = None,
    section_map: DataFrame | None = None,
) -> JobResult:
    """Write the tax due on every expense line, along with any non-empty exception reports.

    If a ``section_map`` for this daybook is given, it is used instead of the cache.
    """
    folder = OutputFolder(spark, output)
    scope = options.scope
    daybook, ledger_master, cache, rates, overrides = inputs.read(
        spark, schemas.DAYBOOK, *schemas.RULE_TABLES, scope=scope
    )

    def get_voucher_profile() -> DataFrame:
        columns = (
            *scope,
            "voucher_key",
            "creditor_lines",
            "first_creditor",
            "needs_vendor",
        )
        return (
            profiles.vouchers
            if profiles
            else stage(
                build_voucher_profile(daybook, scope).select(*columns), "vouchers"
            )
        )

    vouchers, rules = run_concurrently(
        spark,
        get_voucher_profile,
        lambda: Rulebook.from_tables(ledger_master, cache, rates, overrides, scope),
    )
    if section_map is None and profiles:
        section_map = stage(
            map_spellings_to_sections(profiles.ledgers, rules.sections, scope),
            "sections",
        )
    rules = rules if section_map is None else replace(rules, sections=section_map)

    def write_expenses() -> dict[str, DataFrame]:
        lines = stage_report_lines(daybook, rules, options, vouchers)
        expenses, unassigned = run_concurrently(
            spark,
            lambda: folder.write(
                results.EXPENSES,
                build_expense_table(lines, rules, options),
                counter=write_metrics,
            ),
            lambda: folder.write_unless_empty(
                results.UNASSIGNED_LINES, exceptions.find_unassigned_lines(lines, scope)
            ),
        )
        missing_pans = folder.write_unless_empty(
            results.MISSING_PANS,
            exceptions.find_vendors_missing_pan(expenses, scope),
            exceptions.filter_taxable_without_pan(expenses),
        )
        return {
            results.EXPENSES: expenses,
            results.UNASSIGNED_LINES: unassigned,
            results.MISSING_PANS: missing_pans,
        }

    def write_input_exceptions() -> dict[str, DataFrame]:
        name = results.MULTI_CREDITOR_LINES
        lines = exceptions.find_multi_creditor_lines(daybook, vouchers, scope)
        return {
            name: folder.write_unless_empty(
                name, lines, exceptions.filter_multi_creditor_vouchers(vouchers)
            ),
            results.REPEATED_SECTIONS: report_repeated_sections(rates, folder, scope),
        }

    write_metrics = Observation()
    tables, exception_tables, voucher_count = run_concurrently(
        spark, write_expenses, write_input_exceptions, vouchers.count
    )
    return finish_job(
        "Tax calculated",
        tables | exception_tables,
        vouchers=voucher_count,
        rows=write_metrics.get["rows"],
    )


@job
def run_booked_tax(
    spark: SparkSession,
    inputs: AuditInputs,
    output: str,
    options: AuditOptions = DEFAULT_OPTIONS,
    profiles: Profiles | None = None,
) -> JobResult:
    """Write the tax withheld in the books, the ledgers it was posted to, and any tax vouchers without a vendor."""
    scope = options.scope
    daybook = read_input(spark, schemas.DAYBOOK, inputs.daybook, scope=scope)
    vouchers, ledgers = profiles or (
        stage(
            filter_tax_vouchers(build_voucher_profile(daybook, scope)).drop(
                "needs_vendor"
            ),
            "tax-vouchers",
        ),
        build_ledger_profile(filter_tax_lines(daybook), scope),
    )
    tables = OutputFolder(spark, output).write_report(
        {
            results.BOOKED: build_booked_tax(daybook, scope, vouchers),
            results.UNCONSIDERED_VOUCHERS: exceptions.list_unconsidered_vouchers(
                vouchers, scope
            ),
            results.TAX_LEDGERS: exceptions.list_tax_ledgers(ledgers, scope),
        },
        skip_empty=[results.UNCONSIDERED_VOUCHERS],
    )
    return finish_job(
        "Booked tax collected", tables, tax_ledgers=tables[results.TAX_LEDGERS].count()
    )


@job
def run_books_report(
    spark: SparkSession, output: str, options: AuditOptions = DEFAULT_OPTIONS
) -> JobResult:
    """Reconcile the stored expense and booked tables, writing a monthly report and a vendor summary."""
    folder = OutputFolder(spark, output)
    input_dfs = folder.read(results.EXPENSES), folder.read(results.BOOKED)
    report = folder.write(
        results.BOOKS_REPORT, reconcile.reconcile_two_way(*input_dfs, options)
    )
    summary, totals = run_concurrently(
        spark,
        lambda: folder.write(
            results.BOOKS_SUMMARY, reconcile.summarize_by_vendor(report, options)
        ),
        lambda: _collect_totals(report, "calculated", "booked", "difference"),
    )
    return finish_job(
        "Books reconciled",
        {results.BOOKS_REPORT: report, results.BOOKS_SUMMARY: summary},
        **totals,
    )


def run_books_reconciliation(
    spark: SparkSession,
    inputs: AuditInputs,
    output: str,
    options: AuditOptions = DEFAULT_OPTIONS,
    profiles: Profiles | None = None,
) -> JobResult:
    """Build the booked tax table and reconcile it with the expense table, which must already exist in ``output``."""
    OutputFolder(spark, output).read(results.EXPENSES)
    return run_booked_tax(spark, inputs, output, options, profiles) | run_books_report(
        spark, output, options
    )


@job
def audit_daybook(
    spark: SparkSession,
    inputs: AuditInputs,
    output: str,
    options: AuditOptions = DEFAULT_OPTIONS,
) -> JobResult:
    """Run the audit steps that do not need the returns directly on a daybook, with either voucher key type."""
    inputs = replace(
        inputs,
        daybook=read_input(spark, schemas.DAYBOOK, inputs.daybook, scope=options.scope),
    )
    profile_tables = store_profiles(
        inputs.daybook, OutputFolder(spark, output), options.scope
    )
    step_args = spark, inputs, output, options, Profiles(*profile_tables.values())
    withholding_result, booked_result = run_concurrently(
        spark, partial(run_withholding, *step_args), partial(run_booked_tax, *step_args)
    )
    return (
        JobResult(profile_tables)
        | withholding_result
        | booked_result
        | run_books_report(spark, output, options)
    )


@job
def run_return_parsing(
    spark: SparkSession,
    inputs: AuditInputs,
    output: str,
    options: AuditOptions = DEFAULT_OPTIONS,
) -> JobResult:
    """Parse all returns and write their deductions. Unparseable rows and files are reported without failing the job."""
    if inputs.return_documents:
        documents = decode_files(read_files(spark, inputs.return_documents, DOCUMENT))
        blocks = documents.return_blocks()
        scope = schemas.BOOK
        tables = {results.UNUSABLE_FILES: documents.unusable()}
    else:
        scope, tables = options.scope, {}
        blocks = read_input(
            spark, schemas.RETURN_BLOCKS, inputs.return_blocks, scope=scope
        )
    rows = stage(read_return_rows(blocks, scope, options.return_layout), "return-rows")
    tables |= {
        results.FILED: select_deduction_rows(rows, scope),
        results.REJECTED_ROWS: select_rejected_rows(rows, scope),
    }
    tables = OutputFolder(spark, output).write_report(tables)
    return finish_job("Returns parsed", tables, rows=tables[results.FILED].count())


@job
def run_filing_reconciliation(
    spark: SparkSession, output: str, options: AuditOptions = DEFAULT_OPTIONS
) -> JobResult:
    """Reconcile the stored expense, booked and filed tables, writing a monthly report and a vendor-PAN summary."""
    folder = OutputFolder(spark, output)
    input_dfs = [
        folder.read(name) for name in (results.EXPENSES, results.BOOKED, results.FILED)
    ]
    report = folder.write(
        results.FILING_REPORT, reconcile.reconcile_three_way(*input_dfs, options)
    )
    summary, totals = run_concurrently(
        spark,
        lambda: folder.write(
            results.FILING_SUMMARY,
            reconcile.summarize_by_vendor_pan(report, options.scope),
        ),
        lambda: _collect_totals(report, "calculated", "booked", "filed"),
    )
    return finish_job(
        "Filing reconciled",
        {results.FILING_REPORT: report, results.FILING_SUMMARY: summary},
        **totals,
    )
