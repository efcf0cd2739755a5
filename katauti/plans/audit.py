"""End-to-end audit pipeline for one taxpayer, from raw inputs to all reports, in checkpointed, resumable steps."""

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, fields, replace
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from katauti import storage
from katauti.analysis.profiles import compute_run_counts
from katauti.classify import Classifier
from katauti.concurrency import run_concurrently
from katauti.errors import AuditError
from katauti.functions.money import money_sum
from katauti.operators.joins import union_by_name
from katauti.operators.reconcile import compute_control_totals
from katauti.options import DEFAULT_OPTIONS, AuditOptions
from katauti.plans import results, steps
from katauti.plans.extract import (
    extract_daybook,
    extract_ledger_master,
    is_extract_current,
)
from katauti.plans.results import JobResult, finish_job
from katauti.plans.sections import map_sections
from katauti.schemas import DAYBOOK, LEDGER_MASTER, MONEY_SUM, Table
from katauti.sinks.tables import OutputFolder, SnapshotTable
from katauti.sources.inputs import AuditInputs

logger = logging.getLogger(__name__)

STEPS = ("inputs", "sections", "withholding", "books", "filing")

OVERVIEW = "audit_overview"
RUN_COUNTS = "audit_run_counts"
CONTROL_TOTALS = "audit_control_totals"

# Maps each audit report to the column that is summed in the overview, if any.
REPORTS = {
    results.SECTION_MAP: None,
    results.EXPENSES: "tax",
    results.UNASSIGNED_LINES: None,
    results.MISSING_PANS: None,
    results.MULTI_CREDITOR_LINES: "amount",
    results.BOOKED: "tax",
    results.UNCONSIDERED_VOUCHERS: None,
    results.BOOKS_REPORT: "difference",
    results.BOOKS_SUMMARY: "booked",
    results.FILED: "tax",
    results.FILING_REPORT: "calculated",
    results.FILING_SUMMARY: "filed",
}


def with_stored_tables(inputs: AuditInputs, folder: OutputFolder) -> AuditInputs:
    """Default any unset daybook, ledger master or section cache to the table an earlier step wrote to ``folder``."""
    stored = {
        table.name: folder.read(table.name)
        for table in (DAYBOOK, LEDGER_MASTER)
        if folder.has(table.name)
    }
    stored["section_cache"] = SnapshotTable(folder, results.SECTION_CACHE).read()
    return replace(
        inputs,
        **{name: df for name, df in stored.items() if getattr(inputs, name) is None},
    )


@dataclass(frozen=True)
class AuditCheckpoint:
    """Tracks completed steps and their output tables. ``setup`` is the fingerprint of the inputs and options."""

    folder: OutputFolder
    setup: str

    def load(self) -> dict[str, list[str]]:
        """Return the completed steps before the first with an incomplete table, or none if the fingerprint changed."""
        state = json.loads(
            storage.read_marker(self.folder.spark, self.folder.path("_progress.json"))
            or "{}"
        )
        completed = state["steps"] if state.get("setup") == self.setup else {}
        return {
            step: completed[step]
            for step in takewhile(
                lambda step: all(map(self.folder.has, completed[step])), completed
            )
        }

    def save(self, completed_steps: dict[str, list[str]]) -> None:
        payload = json.dumps({"setup": self.setup, "steps": completed_steps})
        storage.write_marker(
            self.folder.spark, self.folder.path("_progress.json"), payload
        )


@dataclass(frozen=True)
class Audit:
    """Audits ``inputs`` and writes the results to the ``output`` folder.

    Attributes:
        classifier: Classifies uncached ledgers. If omitted, they default to section ``NA``.
        extract_again: Re-extract the daybook and ledger master even if an earlier run already extracted them.
    """

    spark: SparkSession
    inputs: AuditInputs
    output: str
    options: AuditOptions = DEFAULT_OPTIONS
    classifier: Classifier | None = None
    extract_again: bool = False

    def __post_init__(self) -> None:
        if self.options.scope:
            raise AuditError(
                "This audit covers one taxpayer; audit several books with audit_book_folders."
            )

    @property
    def folder(self) -> OutputFolder:
        return OutputFolder(self.spark, self.output)

    def run(self, resume: bool = False) -> JobResult:
        """Run all steps (only the incomplete ones if ``resume`` is set), then write the summary tables."""
        self.run_through(STEPS[-1], resume)
        return self._sum_up()

    def run_through(self, last_step: str, resume: bool = False) -> list[str]:
        """Run the steps up to and including ``last_step``, and return the names of those that were not skipped."""
        checkpoint = AuditCheckpoint(self.folder, self._setup())
        completed_steps = checkpoint.load() if resume else {}
        pending_steps = [
            step
            for step in STEPS[: STEPS.index(last_step) + 1]
            if step not in completed_steps
        ]
        self._check_inputs(pending_steps)
        checkpoint.save(completed_steps)
        for step in pending_steps:
            logger.info("Starting the %s step.", step)
            completed_steps[step] = list(
                filter(self.folder.has, self._run_step(step).tables)
            )
            checkpoint.save(completed_steps)
        return pending_steps

    def _setup(self) -> str:
        sources = (getattr(self.inputs, field.name) for field in fields(self.inputs))
        fingerprints = [
            storage.fingerprint(self.spark, source)
            for source in sources
            if isinstance(source, str)
        ]
        return hashlib.sha256(repr((fingerprints, self.options)).encode()).hexdigest()

    def _check_inputs(self, pending_steps: list[str]) -> None:
        """Fail fast if a pending step is missing a required input, rather than hours into the run."""
        if "withholding" in pending_steps:
            self.inputs.require(self.spark, "section_rates")
        if "inputs" in pending_steps:
            self.inputs.require(
                self.spark,
                "return_documents" if self.inputs.return_documents else "return_blocks",
            )

    def _run_step(self, step: str) -> JobResult:
        spark = self.spark
        output = self.output
        options = self.options
        match step:
            case "inputs":
                return self._land_inputs()
            case "sections":
                return map_sections(
                    spark,
                    self.inputs,
                    output,
                    self.classifier,
                    self._profiles().ledgers,
                )
            case "withholding":
                section_map = self.folder.read(results.SECTION_MAP)
                return steps.run_withholding(
                    spark,
                    self._stored_inputs(),
                    output,
                    options,
                    self._profiles(),
                    section_map,
                )
            case "books":
                return steps.run_books_reconciliation(
                    spark, self._stored_inputs(), output, options, self._profiles()
                )
            case _:
                return steps.run_filing_reconciliation(spark, output, options)

    def _land_inputs(self) -> JobResult:
        """Concurrently extract and profile the daybook, extract the ledger master and parse the returns."""

        def extract_or_reuse(
            table: Table, extract_fn: Callable[..., JobResult]
        ) -> DataFrame:
            source = getattr(self.inputs, table.name)
            if self.extract_again or not is_extract_current(self.folder, table, source):
                return extract_fn(self.spark, source, self.output)[table.name]
            logger.info("Using the %s that an earlier run landed.", table.name)
            return self.folder.read(table.name)

        def extract_and_profile_daybook() -> dict[str, DataFrame]:
            daybook = extract_or_reuse(DAYBOOK, extract_daybook)
            return {DAYBOOK.name: daybook, **steps.store_profiles(daybook, self.folder)}

        daybook_tables, ledger_master, returns_result = run_concurrently(
            self.spark,
            extract_and_profile_daybook,
            lambda: extract_or_reuse(LEDGER_MASTER, extract_ledger_master),
            lambda: steps.run_return_parsing(
                self.spark, self.inputs, self.output, self.options
            ),
        )
        return JobResult(
            {
                **daybook_tables,
                LEDGER_MASTER.name: ledger_master,
                **returns_result.tables,
            }
        )

    def _profiles(self) -> steps.Profiles:
        return steps.Profiles(
            self.folder.read(results.VOUCHER_PROFILE),
            self.folder.read(results.LEDGER_PROFILE),
        )

    def _stored_inputs(self) -> AuditInputs:
        cleared_inputs = replace(
            self.inputs, daybook=None, ledger_master=None, section_cache=None
        )
        return with_stored_tables(cleared_inputs, self.folder)

    def _sum_up(self) -> JobResult:
        cache = SnapshotTable(self.folder, results.SECTION_CACHE).read()
        count_tables = (
            results.LEDGER_PROFILE,
            results.VOUCHER_PROFILE,
            results.EXPENSES,
            results.FILED,
        )
        control_tables = (
            results.EXPENSES,
            results.BOOKED,
            results.FILED,
            results.BOOKS_REPORT,
            results.FILING_REPORT,
        )
        tables = self.folder.write_report(
            {
                OVERVIEW: build_report_overview(self.folder),
                RUN_COUNTS: compute_run_counts(
                    cache, *map(self.folder.read, count_tables)
                ),
                CONTROL_TOTALS: compute_control_totals(
                    *map(self.folder.read, control_tables)
                ),
            }
        )
        totals = tables[CONTROL_TOTALS].where("stage = 'filing'").drop("stage").first()
        return finish_job(
            "Audit finished",
            tables,
            **tables[RUN_COUNTS].first().asDict(),
            **totals.asDict(),
        )


def build_report_overview(folder: OutputFolder) -> DataFrame:
    """Return the row count and total of each stored report. A report that was not written counts as empty."""

    def summarize_report(name: str, column: str | None) -> DataFrame:
        df = (
            folder.read(name)
            if folder.has(name)
            else folder.spark.range(0).toDF(column or "none")
        )
        total = money_sum(column) if column else lit(None).cast(MONEY_SUM)
        return df.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            total.alias("total"),
        )

    return union_by_name(
        *(summarize_report(name, column) for name, column in REPORTS.items())
    )
