"""Exact decimal arithmetic on rupee amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_replace, translate, when

from katauti.functions.text import ColumnOrName
from katauti.schemas import MONEY, MONEY_SUM

# Offset applied away from zero before tax is truncated to whole rupees. Not a true ceiling: 1.00005 rounds to 1.
ROUNDING_NUDGE = Decimal("0.9999")


def parse_number(text: Column, decimal_type: str) -> Column:
    """Parse a plain signed decimal, rounding half away from zero. Return null on invalid input or overflow."""
    return when(text.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), text.try_cast(decimal_type))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount from a tax return, allowing comma separators and a Unicode minus sign."""
    return parse_number(translate(text, "\N{MINUS SIGN},", "-"), MONEY)


def percent_of(amount: Column, percent: Column) -> Column:
    """Compute an exact percentage. Multiplies by 0.01 because dividing a decimal by 100 would round it."""
    return amount * percent * lit(Decimal("0.01"))


def round_away(amount: Column) -> Column:
    """Round away from zero to whole rupees."""
    offset = lit(ROUNDING_NUDGE)
    return when(amount < 0, amount - offset).otherwise(amount + offset).cast("bigint")


def copy_sign(amount: Column, sign_source: Column) -> Column:
    """Return the absolute value of ``amount``, negated if ``sign_source`` is negative."""
    magnitude = F.abs(amount)
    return when(sign_source < 0, -magnitude).otherwise(magnitude)


def coalesce_zero(number: ColumnOrName) -> Column:
    return coalesce(number, lit(0))


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate function: sum the amounts, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_SUM)


def whole_sum(number: ColumnOrName) -> Column:
    """Aggregate function: sum integer counts or whole rupees, returning 0 if there are none."""
    return coalesce_zero(F.sum(number))


def credit_sum(amount: Column) -> Column:
    """Aggregate function: sum the positive amounts."""
    return money_sum(when(amount > 0, amount))


def debit_sum(amount: Column) -> Column:
    """Aggregate function: sum the absolute values of the negative amounts."""
    return money_sum(when(amount < 0, -amount))


def short_amount(amount: Column) -> Column:
    """Format an amount as a string with one or two decimal places, like ``35000.0`` or ``10.25``."""
    return regexp_replace(amount.cast(MONEY_SUM).cast("string"), r"0\z", "")
