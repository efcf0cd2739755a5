"""Extract the withholding tax actually recorded in the books."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from katauti.functions.dates import month_bucket
from katauti.functions.money import copy_sign, coalesce_zero
from katauti.operators.joins import lookup, bloom_prefilter
from katauti.operators.vouchers import build_voucher_profile, with_roles

AUTO = "Auto"
FALLBACK = "Fallback"


def filter_tax_vouchers(vouchers: DataFrame) -> DataFrame:
    """Filter a voucher profile to vouchers with at least one withholding tax line."""
    return vouchers.where("tax_lines > 0")


def build_booked_tax(
    daybook: DataFrame, scope: Sequence[str] = (), vouchers: DataFrame | None = None
) -> DataFrame:
    """Build the ledger of withheld tax by vendor.

    A bill (a voucher with an expense) produces one ``Auto`` entry per tax line, attributed to its first creditor.
    Any other voucher with a tax line produces one ``Fallback`` entry per creditor line, using the amount of that
    *creditor* line. All entries of a voucher take the sign of its first tax line. ``vouchers`` may be a materialized
    result of :func:`build_voucher_profile`.
    """
    candidates = with_roles(daybook).where("is_tax OR is_creditor")
    join_keys = [*scope, "voucher_key"]
    if vouchers is not None:
        # Few creditor lines produce an entry, so use the materialized profile to prune them before the shuffle.
        candidates = bloom_prefilter(
            candidates,
            filter_tax_vouchers(vouchers).where("NOT has_expense"),
            join_keys,
            besides="is_tax",
        )
    vouchers = filter_tax_vouchers(
        build_voucher_profile(daybook, scope) if vouchers is None else vouchers
    )
    entries = lookup(
        candidates, vouchers.drop("voucher_type"), join_keys, "inner"
    ).where("if(has_expense, is_tax AND first_creditor IS NOT NULL, is_creditor)")
    is_bill = col("has_expense")
    return entries.select(
        *scope,
        "seq",
        "voucher_key",
        month_bucket("voucher_date").alias("month"),
        when(is_bill, col("first_creditor")).otherwise(col("ledger")).alias("vendor"),
        col("ledger").alias("tax_ledger"),
        copy_sign(coalesce_zero("amount"), col("first_tax_amount")).alias("tax"),
        when(is_bill, AUTO).otherwise(FALLBACK).alias("entry_type"),
    )


def filter_auto_entries(booked: DataFrame) -> DataFrame:
    """Return the ``Auto`` entries, whose amount comes from a tax line."""
    return booked.where(col("entry_type") == AUTO)
