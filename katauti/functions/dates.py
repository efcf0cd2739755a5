"""Month, quarter and fiscal year helpers. Periods are represented by their first day; labels are only for output."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_format,
    date_from_unix_date,
    floor,
    last_day,
    regexp_replace,
    trunc,
    unix_micros,
    when,
    year,
)

from katauti.functions.text import ColumnOrName

MICROSECONDS_PER_DAY = 86_400_000_000


def month_bucket(date: ColumnOrName) -> Column:
    return trunc(date, "month")


def quarter_bucket(date: ColumnOrName) -> Column:
    return trunc(date, "quarter")


def month_label(month: ColumnOrName) -> Column:
    """Format a month as an English label like ``Sep-24``."""
    return date_format(month, "MMM-yy")


def fiscal_year(date: ColumnOrName) -> Column:
    """Return the starting year of the April-to-March fiscal year that contains the date."""
    return year(add_months(date, -3))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = floor(
        unix_micros(timestamp).cast("decimal(20,0)") / MICROSECONDS_PER_DAY
    )
    return date_from_unix_date(epoch_days.cast("int"))


def parse_payment_date(text: Column) -> Column:
    """Parse a day-month-year date like ``1-4-2024`` or ``30-09-2024``, returning null if it is invalid."""
    pattern = r"\A([0-9]{1,2})-([0-9]{1,2})-(?!0000)([0-9]{4})\z"
    return when(
        text.rlike(pattern), regexp_replace(text, pattern, "$3-$2-$1").try_cast("date")
    )


def deposit_due_date(month: ColumnOrName) -> Column:
    """Return the deposit deadline for a month's withheld tax: the 7th of the next month, or 30 April for March."""
    return date_add(last_day(month), when(F.month(month) == 3, 30).otherwise(7))
