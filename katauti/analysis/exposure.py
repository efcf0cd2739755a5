"""Financial exposure from tax filed at the wrong rate, late deposits, and vendors without a PAN.

The default percentages and due dates are the customary ones. They are parameters, not a statement of the law.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnull,
    least,
    lit,
    months_between,
    when,
)

from katauti.functions.dates import deposit_due_date, month_bucket, parse_payment_date
from katauti.functions.money import money_sum, percent_of, round_away, whole_sum
from katauti.functions.pan import INDIVIDUAL_HOLDER_TYPE, PAN_NOT_FOUND, pan_holder_type
from katauti.functions.sections import (
    NO_SECTION_SPELLINGS,
    PURCHASE_SECTION,
    SALARY_SECTION,
)
from katauti.functions.text import normalize_upper
from katauti.operators.expenses import is_applicable
from katauti.operators.joins import lookup
from katauti.operators.reconcile import exceeds_tolerance, with_variances
from katauti.operators.returns import ROW_KEY
from katauti.options import DEFAULT_OPTIONS

MONTHLY_INTEREST_PERCENT = Decimal("1.5")
RATE_WITHOUT_PAN = Decimal(20)
PURCHASE_RATE_WITHOUT_PAN = Decimal(5)


def find_filed_rate_deviations(
    filed: DataFrame, rates: DataFrame, tolerance: Decimal = DEFAULT_OPTIONS.tolerance
) -> DataFrame:
    """Return deductions taxed below (``short``) or above (``excess``) the section rate, or with no rate (``no_rule``).

    A goods purchase may be only partly taxable, so any tax from 0 up to the full rate is accepted for purchases.
    """
    rate = when(
        pan_holder_type("pan") == INDIVIDUAL_HOLDER_TYPE, col("rate_individual")
    ).otherwise(col("rate"))
    tax = col("tax")
    full_tax = round_away(percent_of(col("amount_paid"), col("rate")))
    clamped_tax = least(
        greatest(tax, least(full_tax, lit(0))), greatest(full_tax, lit(0))
    )
    expected_tax = when(col("section") != PURCHASE_SECTION, full_tax).when(
        full_tax.isNotNull(), clamped_tax
    )
    with_rates = lookup(filed, rates, ["section"]).withColumn("rate", rate)
    with_rates = with_rates.select(
        *ROW_KEY, "vendor", "pan", "section", "amount_paid", "tax", "rate"
    )
    variances = with_variances(
        with_rates.withColumn("expected_tax", expected_tax),
        {"shortfall": ("expected_tax", "tax")},
    )
    finding = (
        when(isnull("rate"), "no_rule")
        .when(col("shortfall") > 0, "short")
        .otherwise("excess")
    )
    deviations = variances.where(
        isnull("rate") | exceeds_tolerance("shortfall", tolerance)
    )
    return deviations.withColumns(
        {"expected_tax": col("expected_tax").cast("bigint"), "finding": finding}
    )


def compute_late_deposit_interest(
    filed: DataFrame, monthly_percent: Decimal = MONTHLY_INTEREST_PERCENT
) -> DataFrame:
    """Aggregate tax deposited after its due date, and the interest on it, by month and section.

    Interest accrues for every full or partial calendar month from payment to deposit, and is rounded per deduction.
    Tax without a parseable deposit date cannot be assessed and is reported separately, as are reversals, which may
    reduce the amount owed. Groups with no late, undated or reversed deductions are omitted.
    """
    deposit_date = col("deposit_date")
    tax = col("tax")
    is_late = (tax > 0) & (col("days_late") > 0)
    is_undated = (tax > 0) & deposit_date.isNull()
    is_reversal = tax < 0
    interest_months = (
        months_between(month_bucket(deposit_date), "month").cast("int") + 1
    )
    return (
        filed.withColumn("deposit_date", parse_payment_date(col("challan_date")))
        .withColumn("days_late", datediff(deposit_date, deposit_due_date("month")))
        .where(is_late | is_undated | is_reversal)
        .groupBy("month", "section")
        .agg(
            count_if(is_late).alias("deductions"),
            money_sum(when(is_late, tax)).alias("tax"),
            F.max(when(is_late, col("days_late"))).alias("most_days_late"),
            whole_sum(
                when(
                    is_late,
                    round_away(percent_of(tax * interest_months, lit(monthly_percent))),
                )
            ).alias("interest"),
            count_if(is_undated).alias("undated_deductions"),
            money_sum(when(is_undated, tax)).alias("undated_tax"),
            count_if(is_reversal).alias("reversals"),
            money_sum(when(is_reversal, tax)).alias("reversed_tax"),
        )
    )


def compute_missing_pan_exposure(
    lines: DataFrame,
    percent: Decimal = RATE_WITHOUT_PAN,
    purchase_percent: Decimal = PURCHASE_RATE_WITHOUT_PAN,
) -> DataFrame:
    """Compute the additional tax due, by vendor and section, if vendors without a PAN are taxed at the higher rate.

    Salary lines and lines with any spelling of "no section" are not subject to this rate and are excluded.
    """
    section = normalize_upper("section")
    min_rate = when(section == PURCHASE_SECTION, lit(purchase_percent)).otherwise(
        lit(percent)
    )
    tax_without_pan = round_away(percent_of(col("base"), greatest("rate", min_rate)))
    return (
        lines.where(is_applicable() & (col("pan") == PAN_NOT_FOUND))
        .where(~section.isin(*NO_SECTION_SPELLINGS, SALARY_SECTION))
        .groupBy("vendor", "section")
        .agg(
            count("*").alias("lines"),
            money_sum("base").alias("base"),
            F.sum("tax").alias("tax"),
            F.sum(tax_without_pan).alias("tax_without_pan"),
        )
        .withColumn("exposure", col("tax_without_pan") - col("tax"))
    )
