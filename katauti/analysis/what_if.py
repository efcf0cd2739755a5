"""What-if analyses of how overrides, limits, scopes and later changes affect the calculated tax.

Scenarios are modeled as rows rather than separate runs, so the daybook is read and vendors are resolved only once.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from katauti.functions.money import money_sum, percent_of, whole_sum
from katauti.functions.pan import PAN_NOT_FOUND
from katauti.functions.text import normalize_upper
from katauti.operators import expenses
from katauti.operators.expenses import is_applicable
from katauti.operators.joins import lookup, union_by_name
from katauti.operators.rules import Rulebook
from katauti.options import COMPANY_YEAR, AuditOptions

LIMIT_PERCENTS = (50, 100, 200)


def per_company_year(
    daybook: DataFrame, rules: Rulebook, options: AuditOptions
) -> DataFrame:
    """Aggregate spend and tax by vendor and section, applying limits and thresholds per company and fiscal year."""
    lines = expenses.compute_withholding_lines(
        daybook, rules, replace(options, limit_scope=COMPANY_YEAR)
    )
    return lines.groupBy(*COMPANY_YEAR, "vendor", "section").agg(
        count("*").alias("lines"),
        count_if(is_applicable()).alias("applicable_lines"),
        money_sum("amount").alias("amount"),
        F.sum("tax").alias("tax"),
    )


def compute_override_impact(
    daybook: DataFrame, rules: Rulebook, options: AuditOptions
) -> DataFrame:
    """Compare each vendor's tax with and without its active override.

    A vendor's tax depends only on its own lines, so only the lines of overridden vendors are assessed.
    """
    options = replace(options, limit_scope=(*options.limit_scope, "overridden"))
    overridden_lines = expenses.sectioned_lines(
        daybook, rules.sections, rules.overrides, options
    ).dropna(subset="override_seq")
    scenarios = overridden_lines.withColumn(
        "overridden", explode(lit([True, False]))
    ).withColumns(
        {
            "section": expr("if(overridden, section, mapped_section)"),
            "forced_applicable": expr("if(overridden, forced_applicable, NULL)"),
        }
    )
    assessed = expenses.assess_lines(
        expenses.stage_lines(scenarios, options, ["vendor_key"]), rules, options
    )
    per_line = assessed.groupBy("vendor_key", "voucher_key", "seq").agg(
        expr("sum(tax) FILTER (WHERE overridden) AS tax_with"),
        expr("sum(tax) FILTER (WHERE NOT overridden) AS tax_without"),
    )
    per_vendor = per_line.groupBy("vendor_key").agg(
        count("*").alias("lines"),
        expr("count_if(tax_with != tax_without) AS lines_changed"),
        F.sum("tax_with").alias("tax_with"),
        F.sum("tax_without").alias("tax_without"),
    )
    impact = lookup(
        rules.overrides.select("vendor_key", "override_seq"), per_vendor, ["vendor_key"]
    ).fillna(0)
    return impact.withColumn("tax_change", col("tax_with") - col("tax_without"))


def compute_limit_change_impact(
    daybook: DataFrame,
    rules: Rulebook,
    options: AuditOptions,
    percents: Sequence[int] = LIMIT_PERCENTS,
) -> DataFrame:
    """Aggregate taxed vendors, lines, spend and tax by section, scaling all limits and the threshold by each percentage."""
    lines = expenses.stage_lines(
        expenses.sectioned_lines(daybook, rules.sections, rules.overrides, options),
        options,
    )
    percent = col("limit_percent")
    scenarios = (
        expenses.attach_tax_terms(lines, rules, options)
        .withColumn("limit_percent", explode(lit(list(percents))))
        .withColumns(
            {limit: percent_of(col(limit), percent) for limit in ("limit1", "limit2")}
        )
    )
    assessed = expenses.compute_line_tax(
        scenarios, percent_of(lit(options.purchase_threshold), percent)
    )
    per_vendor = assessed.groupBy("limit_percent", "section", "vendor").agg(
        count_if(is_applicable()).alias("lines"),
        money_sum(when(is_applicable(), col("amount"))).alias("amount"),
        F.sum("tax").alias("tax"),
    )
    return per_vendor.groupBy("limit_percent", "section").agg(
        count_if(col("lines") > 0).alias("vendors"),
        F.sum("lines").alias("lines"),
        money_sum("amount").alias("amount"),
        F.sum("tax").alias("tax"),
    )


def find_split_pan_threshold_breaches(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Find taxpayers with untaxed lines whose combined total across multiple vendor names reaches the section limit."""
    is_below_limits = col("reason") == expenses.REASON_BELOW_LIMITS
    pan_totals = (
        lines.where(col("pan") != PAN_NOT_FOUND)
        .groupBy(normalize_upper("pan").alias("pan"), "section")
        .agg(
            count_distinct("vendor").alias("names"),
            money_sum("amount").alias("pooled_total"),
            count_if(is_below_limits).alias("untaxed_lines"),
            money_sum(when(is_below_limits, col("amount"))).alias("untaxed_amount"),
        )
        .where("names >= 2 AND untaxed_lines >= 1")
    )
    with_limits = lookup(pan_totals, rates.select("section", "limit1"), ["section"])
    return with_limits.where("abs(pooled_total) >= limit1").drop("limit1")


def compute_tax_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the month, vendor and section combinations whose tax differs between two calculations."""
    keys = ("month", "vendor", "section")
    return (
        union_by_name(
            before.selectExpr(*keys, "tax AS tax_before"),
            after.selectExpr(*keys, "tax AS tax_after"),
        )
        .groupBy(*keys)
        .agg(
            whole_sum("tax_before").alias("tax_before"),
            whole_sum("tax_after").alias("tax_after"),
        )
        .withColumn("tax_change", col("tax_after") - col("tax_before"))
        .where("tax_change != 0")
    )
