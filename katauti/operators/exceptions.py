"""Exception reports of lines, vouchers and vendors that need manual review by an auditor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col

from katauti.functions.pan import PAN_NOT_FOUND
from katauti.functions.text import normalize_lower
from katauti.operators.booked import filter_tax_vouchers
from katauti.operators.expenses import is_applicable
from katauti.operators.joins import lookup, bloom_prefilter


def find_unassigned_lines(lines: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return expense lines with no party and no creditor on their voucher. Vendor resolution must run first."""
    unassigned = lines.where("vendor_source = 'none'")
    return unassigned.select(
        *scope, "seq", "voucher_key", "ledger", "voucher_type", "narration"
    )


def filter_taxable_without_pan(expenses: DataFrame) -> DataFrame:
    return expenses.where(is_applicable() & (col("pan") == PAN_NOT_FOUND))


def find_vendors_missing_pan(
    expenses: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return all name variants of vendors that have a taxable line but no known PAN."""
    name_variants = (
        expenses.where(col("pan") == PAN_NOT_FOUND)
        .groupBy(*scope, "vendor")
        .agg(bool_or(is_applicable()).alias("taxable"))
    )
    any_variant_taxable = bool_or("taxable").over(
        Window.partitionBy(*scope, normalize_lower("vendor"))
    )
    return (
        name_variants.withColumn("listed", any_variant_taxable)
        .where("listed")
        .select(*scope, "vendor")
    )


def filter_multi_creditor_vouchers(vouchers: DataFrame) -> DataFrame:
    """Filter a voucher profile to vouchers with multiple creditor lines, even if they are for the same creditor."""
    return vouchers.where("creditor_lines > 1")


def find_multi_creditor_lines(
    daybook: DataFrame, vouchers: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return all lines of multi-creditor vouchers, where the first creditor may not be the correct vendor."""
    join_keys = [*scope, "voucher_key"]
    multi_creditor = filter_multi_creditor_vouchers(vouchers).select(*join_keys)
    return lookup(
        bloom_prefilter(daybook, multi_creditor, join_keys),
        multi_creditor,
        join_keys,
        "left_semi",
    )


def filter_unconsidered_vouchers(vouchers: DataFrame) -> DataFrame:
    """Filter a voucher profile to vouchers whose tax has no vendor and is therefore excluded from reconciliation."""
    return filter_tax_vouchers(vouchers).where(
        "if(has_expense, first_creditor IS NULL, creditor_lines = 0)"
    )


def list_unconsidered_vouchers(
    vouchers: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    return filter_unconsidered_vouchers(vouchers).select(
        *scope, "voucher_key", "voucher_type"
    )


def list_tax_ledgers(ledgers: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the line count and net amount of each ledger classified as withholding tax in a ledger profile."""
    return ledgers.where("tax_lines > 0").selectExpr(
        *scope, "ledger", "tax_lines AS lines", "net_amount"
    )
