"""Analyses of booked tax: variances by voucher and by linked creditor group, and account balances."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    months_between,
    when,
)

from katauti.functions.dates import month_bucket
from katauti.functions.money import credit_sum, debit_sum
from katauti.functions.text import normalize_upper
from katauti.operators.booked import filter_auto_entries
from katauti.operators.components import connected_components
from katauti.operators.exceptions import (
    filter_multi_creditor_vouchers,
    filter_unconsidered_vouchers,
)
from katauti.operators.joins import lookup, union_by_name
from katauti.operators.reconcile import exceeds_tolerance, sum_measures, with_variances
from katauti.operators.vouchers import filter_creditor_lines, filter_tax_lines
from katauti.options import DEFAULT_OPTIONS
from katauti.schemas import MONEY_SUM

VARIANCE_COLUMNS = {"difference": ("calculated", "booked")}


def _aggregate_due_and_withheld(
    expenses: DataFrame, booked: DataFrame, key: str
) -> DataFrame:
    """Sum calculated and booked tax by ``key``. Fallback entries are excluded because they hold payments, not tax."""
    combined = union_by_name(
        expenses.selectExpr(key, "tax AS calculated"),
        filter_auto_entries(booked).selectExpr(key, "tax AS booked"),
    )
    return combined.groupBy(key).agg(*sum_measures("calculated", "booked"))


def find_voucher_variances(
    expenses: DataFrame,
    booked: DataFrame,
    tolerance: Decimal = DEFAULT_OPTIONS.tolerance,
) -> DataFrame:
    """Return vouchers where tax was not withheld, withheld but not due, under-withheld or over-withheld."""
    finding = (
        when(col("booked") == 0, "not_withheld")
        .when(col("calculated") == 0, "not_due")
        .when(col("difference") > 0, "short")
        .otherwise("excess")
    )
    variances = with_variances(
        _aggregate_due_and_withheld(expenses, booked, "voucher_key"), VARIANCE_COLUMNS
    )
    return variances.where(exceeds_tolerance("difference", tolerance)).withColumn(
        "finding", finding
    )


def build_voucher_findings(
    vouchers: DataFrame, expenses: DataFrame, booked: DataFrame
) -> DataFrame:
    """Return each profiled voucher with its first expense row number, calculated and booked tax, and exception flags."""
    facts = union_by_name(
        vouchers.selectExpr(
            "voucher_key",
            "lines",
            "needs_vendor AND first_creditor IS NULL AS unassigned",
        ),
        filter_multi_creditor_vouchers(vouchers).selectExpr(
            "voucher_key", "true AS multi_creditor"
        ),
        filter_unconsidered_vouchers(vouchers).selectExpr(
            "voucher_key", "true AS unconsidered"
        ),
        expenses.selectExpr("voucher_key", "row_no", "tax AS calculated"),
        booked.selectExpr("voucher_key", "tax AS booked"),
    )
    exception_flags = (
        expr(f"bool_or({name} <=> true) AS {name}")
        for name in ("unassigned", "multi_creditor", "unconsidered")
    )
    return facts.groupBy("voucher_key").agg(
        F.sum("lines").alias("lines"),
        F.min("row_no").alias("first_row_no"),
        *sum_measures("calculated", "booked"),
        *exception_flags,
    )


def find_linked_creditors(daybook: DataFrame) -> DataFrame:
    """Return each creditor that shares a voucher with another, as ``vendor``, with its connected ``component``.

    Each creditor is linked to the voucher's alphabetically first creditor, which avoids generating all pairs.
    """
    creditors = (
        filter_creditor_lines(daybook)
        .dropna(subset="ledger")
        .select("voucher_key", "ledger")
    )
    voucher_hubs = creditors.groupBy("voucher_key").agg(
        F.min("ledger").alias("hub"), F.max("ledger").alias("last")
    )
    edges = lookup(
        creditors, voucher_hubs.where("hub != last"), ["voucher_key"], "inner"
    )
    return connected_components(
        edges.selectExpr("hub AS left", "ledger AS right")
    ).withColumnRenamed("node", "vendor")


def compute_linked_creditor_variances(
    linked_creditors: DataFrame, expenses: DataFrame, booked: DataFrame
) -> DataFrame:
    """Net the tax per :func:`find_linked_creditors` group, since it may be booked against the wrong group member."""
    group_totals = (
        lookup(
            linked_creditors,
            _aggregate_due_and_withheld(expenses, booked, "vendor"),
            ["vendor"],
        )
        .groupBy("component")
        .agg(
            F.min("vendor").alias("group_name"),
            count("*").alias("creditors"),
            *sum_measures("calculated", "booked"),
        )
    )
    return with_variances(group_totals.drop("component"), VARIANCE_COLUMNS)


def compute_tax_payable_balances(daybook: DataFrame) -> DataFrame:
    """Return the monthly outstanding balance of each TDS payable account, forward-filling months with no activity."""
    amount = col("amount")
    ledger_window = Window.partitionBy("company_number", "ledger").orderBy("month")
    movements = (
        filter_tax_lines(daybook)
        .dropna(subset="voucher_date")
        .groupBy(
            "company_number",
            normalize_upper("ledger").alias("ledger"),
            month_bucket("voucher_date").alias("month"),
        )
        .agg(credit_sum(amount).alias("credited"), debit_sum(amount).alias("debited"))
    )
    balances = movements.withColumns(
        {
            "balance": F.sum(col("credited") - col("debited"))
            .over(ledger_window)
            .cast(MONEY_SUM),
            "months_held": coalesce(
                months_between(lead("month").over(ledger_window), "month").cast("int"),
                lit(1),
            ),
        }
    )
    return balances.withColumn(
        "later", expr("explode(sequence(0, months_held - 1))")
    ).selectExpr(
        "company_number",
        "ledger",
        "add_months(month, later) AS month",
        "if(later = 0, credited, 0) AS credited",
        "if(later = 0, debited, 0) AS debited",
        "balance",
    )
