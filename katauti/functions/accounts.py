"""Column expressions that classify daybook lines by ledger group, ledger and party."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_substr, upper

from katauti.functions.text import is_blank

# Ledger group names as defined in the accounting system.
EXPENSE_GROUPS = (
    "Direct Expenses",
    "Indirect Expenses",
    "Purchase Accounts",
    "Fixed Assets",
)
CREDITOR_GROUPS = ("Sundry Creditors", "Unsecured Loans")
TAX_GROUP = "Duties & Taxes"
BANK_GROUP = "Bank Accounts"

# Placeholder vendor for expenses with no party.
UNASSIGNED = "Unassigned"


def in_groups(*groups: str) -> Column:
    """Check whether the line's ledger group is in ``groups``, ignoring case and surrounding whitespace."""
    whitespace = r"\p{IsWhite_Space}*"
    return col("ledger_group").rlike(
        rf"(?i)\A{whitespace}(?:{'|'.join(map(re.escape, groups))}){whitespace}\z"
    )


def is_expense_line() -> Column:
    """Check whether the ledger group exactly matches an expense group. Tax is calculated only on these lines."""
    return col("ledger_group").isin(*EXPENSE_GROUPS)


def is_creditor_line() -> Column:
    return in_groups(*CREDITOR_GROUPS)


def is_tax_line() -> Column:
    """Check whether the line posts non-salary withholding tax. ``TDS-192`` counts as salary; ``TDS 192B`` does not."""
    ledger_name = upper("ledger")
    is_salary = ledger_name.rlike(r"SALARY|(?<![\p{L}0-9_])192(?![\p{L}0-9_])")
    return in_groups(TAX_GROUP) & ledger_name.contains("TDS") & ~is_salary


def extract_ledger_section() -> Column:
    """Extract the first token of the ledger name that looks like a section code, such as ``194C``, or null if none."""
    return regexp_substr(
        upper("ledger"), lit(r"((?<![\p{L}0-9_])[0-9]{3}[A-Z]?(?![\p{L}0-9_]))")
    )


def has_party() -> Column:
    """Check whether the line's party is neither blank nor ``Unassigned``. Never returns null."""
    return ~is_blank("party") & (col("party") != UNASSIGNED)
