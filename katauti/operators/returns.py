"""Parse filed deductions from the paragraphs and table rows of quarterly returns.

A return is parsed in document order. A heading (``194C - Contracts``) sets the section, and a banner row
(``name : PAN``, merged across the table) sets the vendor. The rows that follow are that vendor's deductions, which
often continue into the next table. Section and vendor are forward-filled with a sliced window, so a document can be
of any length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    expr,
    forall,
    get,
    isnull,
    lit,
    regexp_extract,
    reverse,
    size,
    struct,
    transform,
    upper,
    when,
)

from katauti.functions.dates import month_bucket, parse_payment_date
from katauti.functions.money import parse_amount
from katauti.functions.text import strip, strip_to_null
from katauti.operators.joins import lookup, union_by_name
from katauti.operators.ordered import SlicedWindow
from katauti.options import DEFAULT_LAYOUT, ReturnLayout

# Text from the return form: the marker that identifies a deduction table, and its five column headers.
TABLE_MARKER = "Date of Payment"
HEADERS = {
    "payment_date": "Date of Payment /Credit",
    "amount_paid": "Amount of Payment /Credit",
    "tax": "Amount of Tax Deducted",
    "challan_no": "Challan No.",
    "challan_date": "Challan Date",
}

ROW_KEY = ("source", "block_no", "row_no")
FILED = "filed"
FILLER = "filler"


def section_heading(text: Column, layout: ReturnLayout = DEFAULT_LAYOUT) -> Column:
    """Extract the upper-cased section from a heading, or null if the text is not a heading."""
    return when(
        text.rlike(layout.heading), upper(regexp_extract(text, layout.heading, 1))
    )


def vendor_banner(text: Column, layout: ReturnLayout = DEFAULT_LAYOUT) -> Column:
    """Parse a banner into a struct of ``vendor`` and ``pan``, or null if it has no valid PAN."""
    name, pan = (regexp_extract(text, layout.banner, group) for group in (1, 2))
    return when(
        text.rlike(layout.banner),
        struct(strip_to_null(name).alias("vendor"), pan.alias("pan")),
    )


def _cell_text(cell: Column) -> Column:
    return strip(coalesce(cell, lit("")))


def bind_return_headers(blocks: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the data rows of deduction tables, each with the ``positions`` of the five columns in its table.

    Positions are 1-based, with 0 for a missing header. A duplicate header resolves to its last occurrence.
    """
    rows = blocks.where("kind = 'table_row'")
    table_keys = [*scope, "source", "block_no"]

    def find_last_position(header: Column) -> Column:
        from_end = array_position("backwards", header)
        return (
            when(from_end > 0, size("backwards") + 1 - from_end)
            .otherwise(0)
            .cast("int")
        )

    headers = (
        rows.where((col("row_no") == 0) & get("cells", 0).contains(TABLE_MARKER))
        .withColumn("backwards", reverse(transform("cells", _cell_text)))
        .select(
            *table_keys,
            transform(lit(list(HEADERS.values())), find_last_position).alias(
                "positions"
            ),
        )
    )
    return lookup(rows.where("row_no > 0"), headers, table_keys, "inner")


def _mark_banners(rows: DataFrame, layout: ReturnLayout) -> DataFrame:
    """Add ``is_banner`` (true if a row's cells are all equal or absent) and the ``new_party`` parsed from it."""
    first_cell = col("first_cell")
    all_equal = forall(
        coalesce("cells", array()), lambda cell: _cell_text(cell) == first_cell
    )
    flagged = rows.withColumn("first_cell", _cell_text(get("cells", 0))).withColumn(
        "is_banner", all_equal
    )
    return flagged.withColumn(
        "new_party", when(col("is_banner"), vendor_banner(first_cell, layout))
    )


def _parse_cells(rows: DataFrame) -> DataFrame:
    """Add the five typed columns and the parse ``outcome``. Only rejected rows retain their raw ``cells``."""

    def get_cell(position: str) -> Column:
        return expr(
            f"if({position} BETWEEN 1 AND size(cells), coalesce(get(cells, {position} - 1), ''), NULL)"
        )

    date_text = col("payment_date")
    extracted = rows.withColumns(
        {
            name: strip(get_cell(f"positions[{index}]"))
            for index, name in enumerate(HEADERS)
        }
    )
    parsed = extracted.withColumns(
        {
            "is_filler": date_text.rlike(r"(?i)\A(total|\z)"),
            "payment_date": parse_payment_date(date_text),
            "amount_paid": parse_amount("amount_paid"),
            "tax": parse_amount("tax"),
        }
    )
    outcome = (
        when(col("is_banner") | col("is_filler"), FILLER)
        .when(array_min("positions") == 0, "missing_header")
        .when(array_max("positions") > size("cells"), "short_row")
        .when(isnull("payment_date"), "bad_date")
        .when(isnull("amount_paid") | isnull("tax"), "bad_amount")
        .otherwise(FILED)
    )
    rejected_cells = when(~col("outcome").isin(FILED, FILLER), col("cells"))
    return parsed.withColumn("outcome", outcome).withColumn("cells", rejected_cells)


def read_return_rows(
    blocks: DataFrame, scope: Sequence[str] = (), layout: ReturnLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Parse the non-banner rows of deduction tables and forward-fill their ``section``, ``vendor`` and ``pan``.

    Every heading resets the vendor, banners without a valid PAN are ignored, and tables before the first heading
    are dropped. A row's ``outcome`` is ``filed``, ``filler`` (a total row or an empty date), or the rejection
    reason.
    """
    empty_party = expr("named_struct('vendor', string(NULL), 'pan', string(NULL))")
    headings = (
        blocks.where("kind = 'paragraph'")
        .select(
            *scope,
            *ROW_KEY,
            section_heading(strip("text"), layout).alias("new_section"),
        )
        .withColumn("new_party", empty_party)
        .where("new_section IS NOT NULL")
    )
    rows = _parse_cells(_mark_banners(bind_return_headers(blocks, scope), layout))
    rows = rows.selectExpr(
        *scope, *ROW_KEY, "is_banner", "new_party", *HEADERS, "outcome", "cells"
    )
    window = SlicedWindow(
        union_by_name(rows, headings),
        [*scope, "source"],
        ["block_no", "row_no"],
        outline=blocks,
    )
    return (
        window.last_before({"new_section": "section", "new_party": "party"})
        .where("NOT is_banner AND section IS NOT NULL")
        .selectExpr(
            *scope,
            *ROW_KEY,
            "section",
            "party.vendor",
            "party.pan",
            *HEADERS,
            "outcome",
            "cells",
        )
    )


def select_deduction_rows(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Select the valid deductions from the output of :func:`read_return_rows`."""
    return (
        rows.where(col("outcome") == FILED)
        .withColumn("month", month_bucket("payment_date"))
        .selectExpr(
            *scope,
            *(*ROW_KEY, "payment_date", "month", "vendor", "pan", "section"),
            *("amount_paid", "tax", "challan_no", "challan_date"),
        )
    )


def select_rejected_rows(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Select the rows that look like deductions but failed to parse, with the rejection ``reason``."""
    rejected = rows.where(~col("outcome").isin(FILED, FILLER))
    return rejected.selectExpr(
        *scope, *ROW_KEY, "section", "vendor", "outcome AS reason", "cells"
    )


def parse_returns(
    blocks: DataFrame, scope: Sequence[str] = (), layout: ReturnLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Parse any number of returns into one row per deduction. Duplicate deductions are kept."""
    return select_deduction_rows(read_return_rows(blocks, scope, layout), scope)
