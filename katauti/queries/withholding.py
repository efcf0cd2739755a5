"""Withholding tax queries: the individual pipeline stages and what-if scenarios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from katauti.analysis import exposure, what_if
from katauti.functions.sections import PURCHASE_SECTION
from katauti.operators import exceptions, expenses, reconcile, rules, vouchers
from katauti.operators.joins import lookup
from katauti.options import AuditOptions
from katauti.plans import maintenance, results, steps
from katauti.queries.dataset import LARGE_BUYER, Dataset
from katauti.schemas import DAYBOOK_CHANGES, SECTION_RATES
from katauti.sinks.tables import OutputFolder
from katauti.storage import stage


def vendor_pan_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return one PAN per vendor name in the ledger master."""
    return Dataset(spark, folder).pans()


def clean_section_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed rate rule per section, and report duplicate sections."""
    dataset = Dataset(spark, folder)
    rates = dataset.read(SECTION_RATES)
    steps.report_repeated_sections(rates, OutputFolder(spark, dataset.output))
    return rules.clean_rates(rates)


def expense_vendor_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each expense line with its vendor and PAN."""
    dataset = Dataset(spark, folder)
    lines = vouchers.attach_pan(
        vouchers.resolve_vendor(dataset.daybook), dataset.pans()
    )
    return lines.select(
        "seq",
        "voucher_key",
        "ledger",
        "month",
        "amount",
        "vendor",
        "vendor_source",
        "pan",
    )


def expense_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Return each expense line with its section before and after overrides, and the vendor's section total."""
    sectioned_lines = Dataset(spark, folder).sectioned_lines()
    lines = stage(
        sectioned_lines.select("seq", "vendor", "amount", "mapped_section", "section"),
        "expense-lines",
    )
    return lookup(
        lines, expenses.compute_vendor_section_totals(lines), ["vendor", "section"]
    )


def expense_applicability(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether tax applies to each expense line, with the reason and the rate."""
    return (
        Dataset(spark, folder)
        .rated_lines()
        .select("seq", "section", "applicable", "reason", "rate")
    )


def cumulative_purchase_tax(spark: SparkSession, folder: str) -> DataFrame:
    """Return goods purchases with the vendor's prior spend, the amount above the threshold, and the tax on it."""
    purchases = (
        Dataset(spark, folder).expenses().where(col("section") == PURCHASE_SECTION)
    )
    return purchases.select(
        "seq",
        "voucher_key",
        "vendor",
        "month",
        "amount",
        "prior",
        "base",
        "rate",
        "tax",
    )


def compute_withholding(spark: SparkSession, folder: str) -> DataFrame:
    """Run the withholding step and return the written expense table, with the tax due on each line."""
    dataset = Dataset(spark, folder)
    return steps.run_withholding(spark, dataset.inputs, dataset.output, LARGE_BUYER)[
        results.EXPENSES
    ]


def calculated_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate taxable spend and tax due by month, vendor, PAN and section."""
    return reconcile.aggregate_calculated_by_pan(Dataset(spark, folder).expenses())


def unassigned_expense_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return expense lines that cannot be assigned to a vendor."""
    return exceptions.find_unassigned_lines(
        vouchers.resolve_vendor(Dataset(spark, folder).daybook)
    )


def missing_pan_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Return vendors that are subject to withholding but have no known PAN."""
    return exceptions.find_vendors_missing_pan(Dataset(spark, folder).rated_lines())


def missing_pan_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the additional tax due if vendors without a PAN are taxed at the higher rate."""
    return exposure.compute_missing_pan_exposure(Dataset(spark, folder).expenses())


def multi_creditor_vouchers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all lines of vouchers that have multiple creditor lines."""
    daybook = Dataset(spark, folder).daybook
    return exceptions.find_multi_creditor_lines(
        daybook, vouchers.build_voucher_profile(vouchers.filter_creditor_lines(daybook))
    )


def withholding_small_buyer(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tax per expense line for a buyer exempt from withholding on goods purchases."""
    dataset = Dataset(spark, folder)
    return expenses.compute_withholding_lines(
        dataset.daybook, dataset.rules, AuditOptions(large_buyer=False)
    ).select(
        "seq",
        "vendor",
        "month",
        "amount",
        "section",
        "vendor_total",
        "applicable",
        "rate",
        "tax",
        "reason",
    )


def withholding_per_company_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tax per vendor and section, applying thresholds separately to each company and fiscal year."""
    dataset = Dataset(spark, folder)
    return what_if.per_company_year(dataset.daybook, dataset.rules, LARGE_BUYER)


def override_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in tax due caused by each vendor override."""
    dataset = Dataset(spark, folder)
    return what_if.compute_override_impact(dataset.daybook, dataset.rules, LARGE_BUYER)


def limit_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare taxed vendors and tax per section with the thresholds halved, unchanged and doubled."""
    dataset = Dataset(spark, folder)
    return what_if.compute_limit_change_impact(
        dataset.daybook, dataset.rules, LARGE_BUYER
    )


def split_pan_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Return taxpayers that stay below a threshold only because their spend is split across vendor names."""
    dataset = Dataset(spark, folder)
    return what_if.find_split_pan_threshold_breaches(
        dataset.rated_lines(), dataset.rules.rates
    )


def restate_withholding(spark: SparkSession, folder: str) -> DataFrame:
    """Return the differences in tax due caused by later voucher changes, by month, vendor and section."""
    dataset = Dataset(spark, folder)
    changes_path = dataset.location(DAYBOOK_CHANGES.name)
    restated = maintenance.restate_withholding(
        spark, dataset.inputs, changes_path, dataset.output, LARGE_BUYER
    )
    return restated[maintenance.RESTATEMENT]
