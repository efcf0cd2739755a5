"""Analyses of filed returns and their variances from the calculated tax.

``calculated_by_pan`` and ``filed_by_pan`` are the outputs of ``aggregate_calculated_by_pan`` and
``aggregate_filed_by_pan``; ``filed`` has one row per deduction.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from katauti.functions.accounts import BANK_GROUP, in_groups, extract_ledger_section
from katauti.functions.dates import month_bucket, parse_payment_date, quarter_bucket
from katauti.functions.money import money_sum
from katauti.functions.pan import PAN_NOT_FOUND
from katauti.functions.text import normalize_upper
from katauti.operators.booked import filter_auto_entries
from katauti.operators.joins import semi_join, union_by_name
from katauti.operators.ordered import with_row_number
from katauti.operators.reconcile import exceeds_tolerance, sum_measures, with_variances
from katauti.operators.returns import ROW_KEY
from katauti.operators.vouchers import attach_pan, filter_keyed_lines, filter_tax_lines
from katauti.options import DEFAULT_OPTIONS
from katauti.schemas import MONEY_SUM
from katauti.storage import stage

VARIANCE_COLUMNS = {"difference": ("calculated", "filed")}


def _union_with_known_pan(
    calculated_by_pan: DataFrame, filed_by_pan: DataFrame
) -> DataFrame:
    return union_by_name(calculated_by_pan, filed_by_pan).where(
        col("pan") != PAN_NOT_FOUND.upper()
    )


def quarterly_section_totals(
    calculated_by_pan: DataFrame, filed_by_pan: DataFrame
) -> DataFrame:
    """Sum calculated and filed tax by quarter and section, with subtotals for each and a grand total."""
    quarter = quarter_bucket("month").alias("quarter")
    details = (
        union_by_name(calculated_by_pan, filed_by_pan)
        .groupBy(quarter, "section")
        .agg(*sum_measures("calculated", "filed"))
    )
    levels = details.withColumn(
        "level", explode(lit(["detail", "quarter", "section", "total"]))
    ).withColumns(
        {
            key: when(col("level").isin("detail", key), col(key))
            for key in ("quarter", "section")
        }
    )
    # This placeholder row guarantees a grand total even when the input is empty.
    grand_total = calculated_by_pan.sparkSession.range(1).selectExpr("'total' AS level")
    totals = (
        union_by_name(levels, grand_total)
        .groupBy("level", "quarter", "section")
        .agg(*sum_measures("calculated", "filed"))
    )
    return with_variances(totals, VARIANCE_COLUMNS)


def find_top_vendor_variances(
    calculated_by_pan: DataFrame,
    filed_by_pan: DataFrame,
    top: int = 10,
    tolerance: Decimal = DEFAULT_OPTIONS.tolerance,
) -> DataFrame:
    """Return each section's ``top`` taxpayers by absolute variance. Spark applies the limit per task before shuffling."""
    taxpayer_totals = (
        _union_with_known_pan(calculated_by_pan, filed_by_pan)
        .groupBy("section", "pan")
        .agg(F.min("vendor").alias("vendor"), *sum_measures("calculated", "filed"))
    )
    rank_window = Window.partitionBy("section").orderBy(
        F.abs("difference").desc(), "pan"
    )
    return (
        with_variances(taxpayer_totals, VARIANCE_COLUMNS)
        .where(exceeds_tolerance("difference", tolerance))
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top)
        .select(
            "section", "position", "pan", "vendor", "calculated", "filed", "difference"
        )
    )


def find_misfiled_sections(
    calculated_by_pan: DataFrame, filed_by_pan: DataFrame
) -> DataFrame:
    """Find taxpayer-months where one section appears only in the books and another only in the return."""
    section_totals = (
        union_by_name(calculated_by_pan, filed_by_pan)
        .dropna(subset="pan")
        .groupBy("month", "pan", "section")
        .agg(F.sum("calculated").alias("calculated"), F.sum("filed").alias("filed"))
    )
    return (
        section_totals.where("calculated IS NULL OR filed IS NULL")
        .groupBy("month", "pan")
        .agg(
            expr(
                "sort_array(collect_list(section) FILTER (WHERE filed IS NULL)) AS books_only"
            ),
            expr(
                "sort_array(collect_list(section) FILTER (WHERE calculated IS NULL)) AS return_only"
            ),
            *sum_measures("calculated", "filed"),
        )
        .where("size(books_only) > 0 AND size(return_only) > 0")
    )


def classify_timing_differences(
    calculated_by_pan: DataFrame,
    filed_by_pan: DataFrame,
    tolerance: Decimal = DEFAULT_OPTIONS.tolerance,
) -> DataFrame:
    """Classify the running variance per PAN and section as ``clear``, ``timing`` (clears in a later month) or ``open``.

    The windows run over monthly totals, so each partition has one row per month regardless of the taxpayer's volume.
    """
    monthly_totals = (
        _union_with_known_pan(calculated_by_pan, filed_by_pan)
        .groupBy("pan", "section", "month")
        .agg(*sum_measures("calculated", "filed"))
    )
    pan_section_window = Window.partitionBy("pan", "section")
    is_open = exceeds_tolerance("running_difference", tolerance)
    next_clear_month = F.min(when(~is_open, col("month"))).over(
        pan_section_window.orderBy(desc("month"))
    )
    status = (
        when(~is_open, "clear")
        .when(isnull("cleared_month"), "open")
        .otherwise("timing")
    )
    return (
        with_variances(monthly_totals, VARIANCE_COLUMNS)
        .withColumn(
            "running_difference",
            F.sum("difference")
            .over(pan_section_window.orderBy("month"))
            .cast(MONEY_SUM),
        )
        .withColumn("cleared_month", when(is_open, next_clear_month))
        .select(
            "pan",
            "section",
            "month",
            "difference",
            "running_difference",
            status.alias("status"),
            "cleared_month",
        )
    )


def match_booked_to_filed(
    booked: DataFrame, pans: DataFrame, filed: DataFrame
) -> DataFrame:
    """Match booked and filed deductions one-to-one on PAN, month and tax, pairing duplicates by row number.

    Only booked rows can have a null month and only filed rows a null PAN, so rows with null keys stay unmatched.
    """
    match_keys = ["pan", "month", "tax"]
    row_id_cols = ["seq", *ROW_KEY]
    booked_deductions = (
        attach_pan(filter_auto_entries(booked), pans)
        .withColumn("pan", normalize_upper("pan"))
        .select(*match_keys, "seq")
    )
    combined = stage(
        union_by_name(booked_deductions, filed.select(*match_keys, *ROW_KEY)),
        "deductions",
    )
    numbered = with_row_number(
        combined.withColumn("in_books", isnotnull("seq")),
        row_id_cols,
        "nth",
        groups=[*match_keys, "in_books"],
    )
    pairs = numbered.groupBy(*match_keys, "nth").agg(
        *(F.max(name).alias(name) for name in row_id_cols)
    )
    status = (
        when(isnull("source"), "books_only")
        .when(isnull("seq"), "return_only")
        .otherwise("matched")
    )
    return pairs.select(status.alias("status"), *match_keys, *row_id_cols)


def summarize_challans(filed: DataFrame) -> DataFrame:
    """Summarize each challan (deposit slip), including its total tax and the days from first payment to deposit."""
    challans = filed.groupBy("source", "challan_no", "challan_date").agg(
        count("*").alias("deductions"),
        count_distinct("pan").alias("taxpayers"),
        money_sum("tax").alias("tax"),
        F.min("payment_date").alias("first_payment"),
        F.max("payment_date").alias("last_payment"),
    )
    with_deposit_date = challans.withColumn(
        "deposit_date", parse_payment_date(col("challan_date"))
    )
    return with_deposit_date.withColumn(
        "days_to_deposit", datediff("deposit_date", "first_payment")
    )


def find_duplicate_deductions(filed: DataFrame) -> DataFrame:
    """Return deductions reported more than once, within or across returns, with the excess tax filed."""
    return (
        filed.dropna(subset="pan")
        .groupBy("pan", "section", "payment_date", "amount_paid", "tax")
        .agg(count("*").alias("copies"), count_distinct("source").alias("sources"))
        .where("copies > 1")
        .withColumn("excess_tax", (col("tax") * (col("copies") - 1)).cast(MONEY_SUM))
    )


def reconcile_deposits(daybook: DataFrame, filed: DataFrame) -> DataFrame:
    """Reconcile the deposits claimed on challans against bank payments in the books, by section and month.

    A payment is a debit to a tax ledger in a voucher that credits a bank account. Unknown sections and months are
    matched null-safely, and a null month sorts last in the running gap.
    """
    bank_credits = filter_keyed_lines(daybook).where(
        in_groups(BANK_GROUP) & (col("amount") > 0)
    )
    payments = semi_join(
        filter_tax_lines(daybook).where("amount < 0"), bank_credits, ["voucher_key"]
    ).select(
        extract_ledger_section().alias("section"),
        month_bucket("voucher_date").alias("month"),
        F.abs("amount").alias("paid"),
    )
    deposit_month = month_bucket(parse_payment_date(col("challan_date"))).alias("month")
    monthly_totals = (
        union_by_name(
            payments,
            filed.select("section", deposit_month, col("tax").alias("claimed")),
        )
        .groupBy("section", "month")
        .agg(
            count("paid").alias("payments"),
            *sum_measures("paid"),
            count("claimed").alias("deductions"),
            *sum_measures("claimed"),
        )
    )
    running_gap = F.sum("gap").over(
        Window.partitionBy("section").orderBy(asc_nulls_last("month"))
    )
    return with_variances(monthly_totals, {"gap": ("claimed", "paid")}).withColumn(
        "running_gap", running_gap.cast(MONEY_SUM)
    )
