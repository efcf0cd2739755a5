"""Voucher-level aggregates and vendor resolution for expense lines.

Voucher attributes are aggregated and joined back rather than computed with window functions, so a voucher can be of
any size. Lines with a null voucher key belong to no voucher and are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, when

from katauti.functions.accounts import (
    EXPENSE_GROUPS,
    UNASSIGNED,
    in_groups,
    is_creditor_line,
    is_expense_line,
    is_tax_line,
    has_party,
)
from katauti.functions.dates import fiscal_year, month_bucket
from katauti.functions.money import money_sum, coalesce_zero
from katauti.functions.pan import PAN_NOT_FOUND
from katauti.functions.text import party_key
from katauti.operators.joins import lookup


def filter_keyed_lines(daybook: DataFrame) -> DataFrame:
    return daybook.where("voucher_key IS NOT NULL")


def filter_creditor_lines(daybook: DataFrame) -> DataFrame:
    return filter_keyed_lines(daybook).where(is_creditor_line())


def filter_tax_lines(daybook: DataFrame) -> DataFrame:
    """Return withholding tax postings, including those without a voucher key."""
    return daybook.where(is_tax_line())


def select_expense_lines(daybook: DataFrame) -> DataFrame:
    """Return expense lines with their period. Debits are negative in the books, so ``amount`` is negated into spend."""
    periods = {
        "month": month_bucket("voucher_date"),
        "fiscal_year": fiscal_year("voucher_date"),
    }
    return (
        filter_keyed_lines(daybook)
        .where(is_expense_line())
        .withColumns({**periods, "amount": -coalesce_zero("amount")})
    )


def with_roles(daybook: DataFrame) -> DataFrame:
    """Flag keyed lines as expense, creditor or tax. Here, expense group matching ignores case and padding."""
    roles = {
        "is_expense": in_groups(*EXPENSE_GROUPS),
        "is_creditor": is_creditor_line(),
        "is_tax": is_tax_line(),
    }
    return filter_keyed_lines(daybook).withColumns(
        {name: condition.eqNullSafe(True) for name, condition in roles.items()}
    )


def build_voucher_profile(daybook: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per voucher, with line counts by role and the first creditor, tax line and voucher type.

    All voucher-level rules share this aggregate. Spark prunes unused columns, and a job that applies several such
    rules materializes it once.
    """
    return (
        with_roles(daybook)
        .groupBy(*scope, "voucher_key")
        .agg(
            expr("count(*) AS lines"),
            expr("bool_or(is_expense) AS has_expense"),
            expr("count_if(is_creditor) AS creditor_lines"),
            expr("count_if(is_tax) AS tax_lines"),
            expr(
                "min_by(ledger, seq) FILTER (WHERE is_creditor AND ledger IS NOT NULL) AS first_creditor"
            ),
            expr("min_by(amount, seq) FILTER (WHERE is_tax) AS first_tax_amount"),
            expr("min_by(voucher_type, seq) AS voucher_type"),
            expr("min(seq) FILTER (WHERE is_tax) AS first_tax_seq"),
            bool_or(is_expense_line() & ~has_party()).alias("needs_vendor"),
        )
    )


def build_ledger_profile(daybook: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate expense and tax ledgers by exact name, with the first expense line and the tax line count and sum."""
    lines = daybook.withColumns(
        {"is_expense": is_expense_line(), "is_tax": is_tax_line()}
    )
    return (
        lines.where("ledger IS NOT NULL AND (is_expense OR is_tax)")
        .groupBy(*scope, "ledger")
        .agg(
            expr("min(seq) FILTER (WHERE is_expense) AS first_seq"),
            expr("count_if(is_tax) AS tax_lines"),
            money_sum(expr("if(is_tax, amount, NULL)")).alias("net_amount"),
        )
    )


def resolve_vendor(
    daybook: DataFrame, scope: Sequence[str] = (), vouchers: DataFrame | None = None
) -> DataFrame:
    """Return expense lines with a ``vendor``: the line's party, else the voucher's first creditor, else ``Unassigned``.

    ``vendor_source`` records which was used. Most lines have a party and are never shuffled; the join only involves
    creditors from the remaining lines' vouchers. ``vouchers`` may be a materialized :func:`build_voucher_profile`
    result.
    """
    voucher_keys = [*scope, "voucher_key"]
    lines = select_expense_lines(daybook)
    party_present = has_party()
    if vouchers is None:
        vouchers = build_voucher_profile(
            daybook.where((is_expense_line() & ~party_present) | is_creditor_line()),
            scope,
        )
    first_creditors = vouchers.where("needs_vendor AND first_creditor IS NOT NULL")
    first_creditors = first_creditors.selectExpr(
        *voucher_keys, "first_creditor AS vendor"
    )
    by_party = lines.where(party_present).withColumns(
        {"vendor": col("party"), "vendor_source": lit("party")}
    )
    by_creditor = lookup(
        lines.where(~party_present), first_creditors, voucher_keys
    ).withColumns(
        {
            "vendor": coalesce("vendor", lit(UNASSIGNED)),
            "vendor_source": when(col("vendor").isNull(), "none").otherwise("creditor"),
        }
    )
    return by_party.unionByName(by_creditor)


def attach_pan(df: DataFrame, pans: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add the ``pan`` of each row's vendor and an ``individual`` flag for PANs held by individuals."""
    keys = [*scope, "party_key"]
    joined = lookup(
        df.withColumn("party_key", party_key("vendor")),
        pans.select(*keys, "pan", "individual"),
        keys,
    )
    return joined.drop("party_key").fillna({"pan": PAN_NOT_FOUND, "individual": False})
