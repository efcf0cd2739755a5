"""Access to a folder's input tables and the intermediate DataFrames shared by the queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from katauti import schemas, storage
from katauti.concurrency import run_concurrently
from katauti.operators import expenses, reconcile, rules
from katauti.operators.booked import build_booked_tax
from katauti.operators.returns import parse_returns
from katauti.options import AuditOptions
from katauti.plans.book_folders import BookFiles
from katauti.plans.results import EXPENSES
from katauti.sinks.tables import OutputFolder
from katauti.sources.inputs import AuditInputs
from katauti.sources.tables import read_table

LARGE_BUYER = AuditOptions(large_buyer=True)


@dataclass
class Dataset:
    """The input data in ``folder``: tables for one large buyer and source files for many small books."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, table: schemas.Table) -> DataFrame:
        return read_table(self.spark, table, self.location(table.name))

    @cached_property
    def output(self) -> str:
        return storage.new_scratch_location(self.spark, "output")

    @property
    def inputs(self) -> AuditInputs:
        return AuditInputs.in_folder(self.folder)

    @property
    def book_files(self) -> BookFiles:
        return BookFiles(
            *map(self.location, ("export_workbooks", "return_documents", "rule_files"))
        )

    @cached_property
    def daybook(self) -> DataFrame:
        return self.read(schemas.DAYBOOK)

    @cached_property
    def rules(self) -> rules.Rulebook:
        return self.inputs.rulebook(self.spark)

    def pans(self) -> DataFrame:
        return rules.pan_directory(self.read(schemas.LEDGER_MASTER))

    def sections(self) -> DataFrame:
        return rules.cached_sections(self.read(schemas.SECTION_CACHE))

    def sectioned_lines(self) -> DataFrame:
        overrides = rules.overrides_in_force(
            *self.inputs.read(self.spark, schemas.VENDOR_OVERRIDES)
        )
        return expenses.sectioned_lines(
            self.daybook, self.sections(), overrides, LARGE_BUYER
        )

    def rated_lines(self) -> DataFrame:
        return expenses.rated_lines(self.daybook, self.rules, LARGE_BUYER)

    def store_expenses(self) -> DataFrame:
        """Write the expense table to the output folder, keeping only the columns that the reconciliations read."""
        return OutputFolder(self.spark, self.output).write(
            EXPENSES, self.expenses().select(*reconcile.EXPENSE_COLUMNS)
        )

    def expenses(self) -> DataFrame:
        return expenses.compute_withholding_lines(self.daybook, self.rules, LARGE_BUYER)

    def booked(self) -> DataFrame:
        return build_booked_tax(self.daybook)

    def filed(self) -> DataFrame:
        return parse_returns(self.read(schemas.RETURN_BLOCKS))

    def expenses_and_booked(self) -> list[DataFrame]:
        return run_concurrently(self.spark, self.expenses, self.booked)

    def due_and_reported(self) -> list[DataFrame]:
        expense_lines, filed = run_concurrently(self.spark, self.expenses, self.filed)
        return [
            reconcile.aggregate_calculated_by_pan(expense_lines),
            reconcile.aggregate_filed_by_pan(filed),
        ]

    def filing_report(self, options: AuditOptions = LARGE_BUYER) -> DataFrame:
        return reconcile.reconcile_three_way(
            *run_concurrently(self.spark, self.expenses, self.booked, self.filed),
            options,
        )
