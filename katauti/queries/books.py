"""Queries for the tax withheld in the books and its reconciliation with the tax due."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from katauti.analysis import books
from katauti.concurrency import run_concurrently
from katauti.operators import exceptions, reconcile, vouchers
from katauti.plans import results, steps
from katauti.queries.dataset import LARGE_BUYER, Dataset


def voucher_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each voucher's expense, creditor and tax lines."""
    return vouchers.build_voucher_profile(Dataset(spark, folder).daybook).drop(
        "first_tax_seq", "needs_vendor"
    )


def booked_tax_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the booked table: the tax withheld in the books, by vendor."""
    data = Dataset(spark, folder)
    return steps.run_booked_tax(spark, data.inputs, data.output)[results.BOOKED]


def unconsidered_tax_vouchers(spark: SparkSession, folder: str) -> DataFrame:
    """Return vouchers that post withheld tax but have no creditor."""
    return exceptions.list_unconsidered_vouchers(
        vouchers.build_voucher_profile(Dataset(spark, folder).daybook)
    )


def tax_ledgers_used(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledgers treated as withholding tax accounts."""
    return exceptions.list_tax_ledgers(
        vouchers.build_ledger_profile(
            vouchers.filter_tax_lines(Dataset(spark, folder).daybook)
        )
    )


def reconcile_books(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the books report: calculated vs. booked tax by month, vendor and section."""
    data = Dataset(spark, folder)
    output = data.output
    run_concurrently(
        spark,
        data.store_expenses,
        lambda: steps.run_booked_tax(spark, data.inputs, output),
    )
    return steps.run_books_report(spark, output, LARGE_BUYER)[results.BOOKS_REPORT]


def reconcile_books_once(spark: SparkSession, folder: str) -> DataFrame:
    """Return the books report with each vendor's booked tax on only one section row, to avoid double counting."""
    input_dfs = Dataset(spark, folder).expenses_and_booked()
    return reconcile.reconcile_two_way(
        *input_dfs, replace(LARGE_BUYER, booked_once=True)
    ).drop("month_label")


def books_vendor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize calculated vs. booked tax per vendor over the whole period."""
    return reconcile.summarize_by_vendor(
        reconcile.reconcile_two_way(*Dataset(spark, folder).expenses_and_booked())
    )


def voucher_tax_variances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vouchers on which tax was not withheld, under-withheld or over-withheld."""
    return books.find_voucher_variances(*Dataset(spark, folder).expenses_and_booked())


def linked_creditor_variances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net tax variance for each group of creditors linked by shared vouchers."""
    data = Dataset(spark, folder)
    linked_creditors, expenses = run_concurrently(
        spark, lambda: books.find_linked_creditors(data.daybook), data.expenses
    )
    return books.compute_linked_creditor_variances(
        linked_creditors, expenses, data.booked()
    )


def tax_payable_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly running balance of each withholding tax account."""
    return books.compute_tax_payable_balances(Dataset(spark, folder).daybook)
