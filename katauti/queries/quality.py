"""Data quality queries on the inputs: validation checks, vendor identity issues, and profiling to size an audit."""

from pyspark.sql import DataFrame, SparkSession

from katauti.analysis import identities, profiles, quality
from katauti.queries.dataset import Dataset
from katauti.schemas import LEDGER_MASTER, RULE_TABLES


def rule_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate lookup keys in the ledger master and the rule tables."""
    return quality.find_rule_key_conflicts(
        *Dataset(spark, folder).inputs.read(spark, *RULE_TABLES)
    )


def unbalanced_vouchers(spark: SparkSession, folder: str) -> DataFrame:
    """Return vouchers whose debits and credits do not balance."""
    return quality.find_unbalanced_vouchers(Dataset(spark, folder).daybook)


def duplicate_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Return suspected duplicate bills."""
    return quality.find_duplicate_bills(Dataset(spark, folder).daybook)


def expense_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return expense lines whose amount is a high outlier for their ledger."""
    return quality.find_amount_outliers(Dataset(spark, folder).daybook)


def master_pan_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Return ledger master entries whose PAN is malformed, conflicting or shadowed."""
    return identities.find_master_pan_issues(Dataset(spark, folder).read(LEDGER_MASTER))


def vendor_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group vendor names that resolve to the same taxpayer through a shared PAN or GSTIN."""
    return identities.group_vendor_identities(
        Dataset(spark, folder).read(LEDGER_MASTER)
    )


def suggest_missing_pans(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest fuzzy name match for each vendor missing from the ledger master."""
    dataset = Dataset(spark, folder)
    return identities.suggest_missing_pans(dataset.daybook, dataset.pans())


def approx_vendor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate vendor and voucher counts per section, by month and overall."""
    return profiles.approx_vendor_counts(Dataset(spark, folder).sectioned_lines())


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate percentiles of expense line amounts per section."""
    return profiles.approx_amount_quantiles(Dataset(spark, folder).sectioned_lines())


def frequent_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent parties in the daybook."""
    return profiles.find_frequent_parties(Dataset(spark, folder).daybook)
