"""Reconcile calculated tax with booked tax (the books report), and both with filed tax (the filing report).

Each side is aggregated by month and vendor before joining, so the joins never process line-level data.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    upper,
    when,
    xxhash64,
)

from katauti.concurrency import run_concurrently
from katauti.functions.dates import month_label
from katauti.functions.money import money_sum, coalesce_zero, whole_sum
from katauti.functions.text import normalize_upper
from katauti.operators.expenses import filter_applicable_lines
from katauti.operators.joins import semi_join, lacking_key, lookup, union_by_name
from katauti.options import DEFAULT_OPTIONS, AuditOptions
from katauti.schemas import MONEY_SUM
from katauti.storage import stage

# Placeholders for a vendor that has only booked tax: its PAN, and its section in the summary.
BOOKED_ONLY_PAN = "NA"
UNKNOWN_SECTION = "Unknown"

# A join key with more filed names than the threshold is joined in tiles of about NAMES_PER_TILE names per side.
HOT_KEY_NAME_THRESHOLD = 32
NAMES_PER_TILE = 250
MAX_TILE_TASKS = 20_000

# The only columns of the expense table that the reports read.
EXPENSE_COLUMNS = ("month", "vendor", "pan", "section", "applicable", "amount", "tax")

FILING_MEASURES = ("amount_books", "amount_filed", "calculated", "booked", "filed")
FILING_DIFFERENCES = {
    "booked_less_filed": ("booked", "filed"),
    "calculated_less_filed": ("calculated", "filed"),
    "amount_books_less_filed": ("amount_books", "amount_filed"),
}


def sum_measures(*measures: str) -> list[Column]:
    """Return a sum expression for each measure, aliased to its name. Calculated tax stays in whole rupees."""
    return [
        (whole_sum if measure == "calculated" else money_sum)(measure).alias(measure)
        for measure in measures
    ]


def with_variances(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add a variance column for each named pair of measures, computed as the first minus the second."""
    return df.withColumns(
        {name: expr(f"{a} - {b}").cast(MONEY_SUM) for name, (a, b) in pairs.items()}
    )


def exceeds_tolerance(difference: str, tolerance: Decimal) -> Column:
    return F.abs(difference) > lit(tolerance)


def flag_variances(df: DataFrame, tolerance: Decimal) -> DataFrame:
    """Add ``difference`` (calculated minus booked tax) and set ``flagged`` if it exceeds the rounding tolerance."""
    variances = with_variances(df, {"difference": ("calculated", "booked")})
    return variances.withColumn("flagged", exceeds_tolerance("difference", tolerance))


def aggregate_booked_by_month(
    booked: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    valid_rows = booked.dropna(subset=["month", "vendor"])
    return valid_rows.groupBy(*scope, "month", "vendor").agg(
        money_sum("tax").alias("booked")
    )


def aggregate_calculated_by_vendor(
    expenses: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Sum calculated tax by month, exact vendor name and section."""
    keys = [*scope, "month", "vendor", "section"]
    return (
        filter_applicable_lines(expenses)
        .groupBy(*keys)
        .agg(F.sum("tax").alias("calculated"))
    )


def aggregate_calculated_by_pan(
    expenses: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Sum the taxable spend and tax expected in the returns by month, upper-cased vendor, PAN and section."""
    return (
        filter_applicable_lines(expenses)
        .groupBy(
            *scope,
            "month",
            normalize_upper("vendor").alias("vendor"),
            normalize_upper("pan").alias("pan"),
            "section",
        )
        .agg(
            money_sum("amount").alias("amount_books"), F.sum("tax").alias("calculated")
        )
    )


def aggregate_filed_by_pan(filed: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate filed deductions to the grain of :func:`aggregate_calculated_by_pan`."""
    return filed.groupBy(
        *scope, "month", normalize_upper("vendor").alias("vendor"), "pan", "section"
    ).agg(
        money_sum("amount_paid").alias("amount_filed"),
        money_sum("tax").alias("filed"),
        count("*").alias("deductions"),
    )


def _join_booked_tax(
    calculated: DataFrame, booked: DataFrame, options: AuditOptions
) -> DataFrame:
    """Full outer join each vendor's monthly booked tax to its per-section rows.

    A join key has at most one row per section, regardless of the number of underlying lines.
    """
    keys = [*options.scope, "month", "vendor"]
    joined = calculated.join(
        aggregate_booked_by_month(booked, options.scope), keys, "full"
    )
    if not options.booked_once:
        return joined
    order_by = [column for column in ("section", "pan") if column in calculated.columns]
    is_first = row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1
    return joined.withColumn(
        "booked", when(is_first | isnull("booked"), col("booked")).otherwise(0)
    )


def reconcile_two_way(
    expenses: DataFrame, booked: DataFrame, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the books report, with one row per month, exact vendor name and section. Missing amounts default to 0."""
    joined = _join_booked_tax(
        aggregate_calculated_by_vendor(expenses, options.scope), booked, options
    ).select(
        *options.scope,
        "month",
        month_label("month").alias("month_label"),
        "vendor",
        "section",
        coalesce_zero("calculated").alias("calculated"),
        coalesce_zero("booked").alias("booked"),
    )
    return flag_variances(joined, options.tolerance)


def summarize_by_vendor(
    two_way: DataFrame, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Aggregate the books report by vendor, taking each vendor's first section when sorted by month label."""
    first_section = F.min(
        when(col("section").isNotNull(), struct("month_label", "section"))
    )["section"]
    totals = two_way.groupBy(*options.scope, "vendor").agg(
        coalesce(first_section, lit(UNKNOWN_SECTION)).alias("section"),
        *sum_measures("calculated", "booked"),
    )
    return flag_variances(totals, options.tolerance)


def aggregate_books_by_pan(
    expenses: DataFrame, booked: DataFrame, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Aggregate calculated and booked tax by month, vendor, PAN and section for the filing report."""
    normalized = booked.withColumn("vendor", normalize_upper("vendor"))
    return _join_booked_tax(
        aggregate_calculated_by_pan(expenses, options.scope), normalized, options
    ).fillna({"pan": BOOKED_ONLY_PAN})


def _find_hot_keys(returns: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the join keys whose filed name count exceeds the threshold, with that count, or None if there are none."""
    hot_keys = (
        returns.dropna(subset="pan").groupBy(*keys).agg(count("*").alias("filed_names"))
    )
    hot_keys = hot_keys.where(col("filed_names") > HOT_KEY_NAME_THRESHOLD)
    return None if hot_keys.isEmpty() else hot_keys


def _tiled_skew_join(
    books: DataFrame, returns: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join books to returns, salting both sides to spread each hot key over a grid of tiles.

    Adaptive query execution detects skew from input size, so it misses keys where few rows produce a very large output.
    """
    name_counts = (
        semi_join(books, hot_keys, keys)
        .groupBy(*keys)
        .agg(count("*").alias("book_names"))
    )
    salt_counts = (
        ceil(col(f"{side}_names") / NAMES_PER_TILE).alias(f"{side}_parts")
        for side in ("book", "filed")
    )
    grids = stage(
        lookup(name_counts, hot_keys, keys).select(*keys, *salt_counts), "grids"
    )
    num_tiles = grids.selectExpr("sum(book_parts * filed_parts)").first()[0] or 0
    num_partitions = max(
        books.sparkSession.sparkContext.defaultParallelism,
        min(num_tiles, MAX_TILE_TASKS),
    )

    def add_salt(df: DataFrame, name_col: str, side: str, other_side: str) -> DataFrame:
        salt_columns = {
            f"{side}_part": pmod(xxhash64(name_col), col(f"{side}_parts")),
            f"{other_side}_part": expr(f"explode(sequence(0, {other_side}_parts - 1))"),
        }
        salted = (
            lookup(df, grids, keys, "inner")
            .withColumns(salt_columns)
            .drop("book_parts", "filed_parts")
        )
        return salted.repartition(num_partitions, *salted_keys)

    salted_keys = [*keys, "book_part", "filed_part"]
    joined = add_salt(books, "vendor", "book", "filed").join(
        add_salt(returns, "vendor_filed", "filed", "book"), salted_keys
    )
    return union_by_name(
        lacking_key(books, grids, keys).join(returns, keys, "left"), joined
    )


def _join_filed_once(
    books: DataFrame, returns: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Allocate each filed row to one books row with the same key: the matching vendor, else the first by name."""
    fallback_vendors = books.groupBy(*keys).agg(F.min("vendor").alias("lowest"))
    book_vendors = books.selectExpr(
        *keys, "vendor AS vendor_filed", "vendor AS namesake"
    )
    allocated = (
        lookup(
            lookup(returns, fallback_vendors, keys, "inner"),
            book_vendors,
            [*keys, "vendor_filed"],
        )
        .groupBy(*keys, coalesce("namesake", "lowest").alias("vendor"))
        .agg(*sum_measures("amount_filed", "filed"))
    )
    matched = lookup(books, returns.select(*keys, "section_filed").distinct(), keys)
    zero_filled = {
        name: when(isnotnull("section_filed"), coalesce_zero(name))
        for name in ("amount_filed", "filed")
    }
    return lookup(matched, allocated, [*keys, "vendor"]).withColumns(zero_filled)


def reconcile_three_way(
    expenses: DataFrame,
    booked: DataFrame,
    filed: DataFrame,
    options: AuditOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build the filing report by joining the books to the returns on month, PAN and section.

    The two sides come from :func:`aggregate_books_by_pan` and :func:`aggregate_filed_by_pan`. Missing measures stay
    null. Unless ``filed_once`` is set, measures are duplicated when several names share a PAN.

    A missing or placeholder PAN can be shared by very many names, and Spark cannot split a hot key in a full outer
    join. It can in left and anti joins, so the result is built as the union of those two.
    """
    scope = options.scope
    keys = [*options.scope, "month", "pan", "section"]

    def stage_returns() -> tuple[DataFrame, DataFrame | None]:
        staged = stage(
            aggregate_filed_by_pan(filed, scope).withColumnRenamed(
                "vendor", "vendor_filed"
            ),
            "filed-by-pan",
        )
        return staged, None if options.filed_once else _find_hot_keys(staged, keys)

    books, (returns, hot_keys) = run_concurrently(
        expenses.sparkSession,
        lambda: stage(
            aggregate_books_by_pan(expenses, booked, options), "books-by-pan"
        ),
        stage_returns,
    )
    books = books.withColumn("section_books", col("section"))
    returns = returns.withColumn("section_filed", col("section"))
    if options.filed_once:
        joined = _join_filed_once(books, returns, keys)
    elif hot_keys is None:
        joined = books.join(returns, keys, "left")
    else:
        joined = _tiled_skew_join(books, returns, hot_keys, keys)
    return with_variances(
        union_by_name(joined, lacking_key(returns, books, keys)), FILING_DIFFERENCES
    ).select(
        *scope,
        "month",
        upper(month_label("month")).alias("month_label"),
        coalesce("vendor", "vendor_filed").alias("vendor"),
        *(
            "pan",
            "section_books",
            "section_filed",
            *FILING_MEASURES,
            *FILING_DIFFERENCES,
        ),
        expr("coalesce(section_books != section_filed, true) AS section_differs"),
    )


def condensed_three_way(
    expenses: DataFrame,
    booked: DataFrame,
    filed: DataFrame,
    options: AuditOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return rows with the same totals per vendor and PAN as :func:`reconcile_three_way`, avoiding its join fan-out.

    Each books row represents all of its matches: its measures are multiplied by the number of filed names for its key
    and joined to the filed totals for that key. The cost therefore stays linear however many names share a PAN.
    """
    scope = options.scope
    keys = [*options.scope, "month", "pan", "section"]
    columns = *scope, "vendor", "pan", *FILING_MEASURES
    if options.filed_once:
        return reconcile_three_way(expenses, booked, filed, options).select(*columns)
    books, returns = run_concurrently(
        expenses.sparkSession,
        lambda: stage(
            aggregate_books_by_pan(expenses, booked, options), "books-by-pan"
        ),
        lambda: stage(aggregate_filed_by_pan(filed, scope), "filed-by-pan"),
    )
    filed_totals = (
        returns.dropna(subset=keys)
        .groupBy(*keys)
        .agg(count("*").alias("names"), *sum_measures("amount_filed", "filed"))
    )
    weighted = {
        measure: expr(f"{measure} * coalesce(names, 1)")
        for measure in ("amount_books", "calculated", "booked")
    }
    return union_by_name(
        lookup(books, filed_totals, keys).withColumns(weighted),
        lacking_key(returns, books, keys),
    ).select(*columns)


def summarize_by_vendor_pan(
    three_way: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the full or condensed filing report by vendor and PAN, treating missing measures as 0."""
    return with_variances(
        three_way.groupBy(*scope, "vendor", "pan").agg(*sum_measures(*FILING_MEASURES)),
        FILING_DIFFERENCES,
    )


def compute_control_totals(
    expenses: DataFrame,
    booked: DataFrame,
    filed: DataFrame,
    two_way: DataFrame,
    three_way: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute grand totals for the inputs and both reports. A mismatch means tax was dropped or double-counted."""
    sources = {"calculated": expenses, "booked": booked, "filed": filed}
    inputs = union_by_name(
        *(df.selectExpr(*scope, f"tax AS {name}") for name, df in sources.items())
    )
    return union_by_name(
        inputs.groupBy(*scope).agg(
            lit("inputs").alias("stage"), *sum_measures(*sources)
        ),
        two_way.groupBy(*scope).agg(
            lit("books").alias("stage"), *sum_measures("calculated", "booked")
        ),
        three_way.groupBy(*scope).agg(
            lit("filing").alias("stage"), *sum_measures(*sources)
        ),
    )
