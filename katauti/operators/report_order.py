"""Sort order for each report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from katauti.functions.sections import PURCHASE_SECTION
from katauti.operators.ordered import SlicedWindow

# Both reports sort month labels lexicographically (APR-24, AUG-24, DEC-24), not chronologically.
BOOKS_ORDER = ("month_label", "vendor", "section")
FILING_ORDER = ("month_label", "vendor", "pan")


def with_position(
    df: DataFrame, order_by: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Prepend a ``position`` column with each row's 1-based rank, sorted ascending with nulls last."""
    null_flags = {f"_no_{column}": isnull(column) for column in order_by}
    sort_keys = [
        name for pair in zip(null_flags, order_by, strict=True) for name in pair
    ]
    return (
        SlicedWindow(df.withColumns(null_flags), scope, sort_keys)
        .rank("position")
        .selectExpr("position", *df.columns)
    )


def order_expenses(expenses: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Rank the expense report rows: goods purchases first, in running-total order, then all other rows."""
    is_purchase = col("section") == PURCHASE_SECTION
    sort_keys = {
        "_vendor": when(is_purchase, col("vendor")),
        "_month": when(is_purchase, col("month")),
    }
    return with_position(
        expenses.withColumns(sort_keys), [*sort_keys, "row_no"], scope
    ).drop(*sort_keys)
