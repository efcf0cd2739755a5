"""Compute the tax that should have been withheld on each expense line.

Expense lines are staged once as a narrow table with their vendor and section. Values that depend only on vendor and
section (total, PAN, rates, limits) are computed on an aggregate of that table and joined back in a single lookup.
Only goods purchases need sorting, because they are taxed once their running total exceeds a threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, isnull, lit, when

from katauti.concurrency import run_concurrently
from katauti.functions.dates import month_label
from katauti.functions.money import (
    copy_sign,
    money_sum,
    percent_of,
    round_away,
    short_amount,
)
from katauti.functions.sections import (
    NO_SECTION,
    NO_SECTION_SPELLINGS,
    PURCHASE_SECTION,
    SALARY_SECTION,
)
from katauti.functions.text import (
    normalize_lower,
    normalize_upper,
    ledger_key,
    format_yes_no,
)
from katauti.operators.joins import lookup, union_by_name
from katauti.operators.ordered import SlicedWindow
from katauti.operators.rules import Rulebook
from katauti.operators.vouchers import attach_pan, resolve_vendor
from katauti.options import DEFAULT_OPTIONS, AuditOptions
from katauti.schemas import MONEY, MONEY_SUM, PERCENT
from katauti.storage import stage

# Reason labels shown in the expense report.
REASON_NO_SECTION = "Section NA"
REASON_SALARY = "Section 192 - Salary (not applicable)"
REASON_TOTAL_LIMIT = "Above Limit 1"
REASON_LINE_LIMIT = "Above Limit 2 (%s)"
REASON_BELOW_LIMITS = "Below Limits"

LINE_COLUMNS = (
    "seq",
    "voucher_key",
    "month",
    "amount",
    "vendor",
    "section",
    "forced_applicable",
    "forced_reason",
)
DESCRIPTIVE_COLUMNS = ("ledger", "ledger_group", "voucher_type", "narration")
ASSESSED_COLUMNS = (
    "amount",
    "vendor",
    "pan",
    "section",
    "vendor_total",
    "applicable",
    "rate",
    "tax",
    "reason",
)


def attach_section(
    lines: DataFrame, sections: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the ``mapped_section`` of each line's ledger, defaulting to ``NA``.

    ``sections`` is either a lookup table keyed by ledger key, or a section map keyed by raw ledger name, which avoids
    computing the key for every line.
    """
    join_keys = [*scope, "ledger" if "ledger" in sections.columns else "ledger_key"]
    section_lookup = sections.select(*join_keys, col("section").alias("mapped_section"))
    keyed_lines = lines.withColumn("ledger_key", ledger_key("ledger"))
    return lookup(keyed_lines, section_lookup, join_keys).fillna(
        {"mapped_section": NO_SECTION}
    )


def map_spellings_to_sections(
    ledgers: DataFrame, sections: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Map the raw ledger names in a ledger profile to sections, dropping those without one.

    Lines join the result on their raw ledger name, so no ledger key has to be computed or shuffled per line.
    """
    mapped = attach_section(ledgers.select(*scope, "ledger"), sections, scope)
    return mapped.where(col("mapped_section") != NO_SECTION).selectExpr(
        *scope, "ledger", "mapped_section AS section"
    )


def apply_turnover_exemption(lines: DataFrame, large_buyer: bool) -> DataFrame:
    """Exempt a small buyer's goods purchases from tax. A vendor override can still make them taxable."""
    return (
        lines
        if large_buyer
        else lines.replace(PURCHASE_SECTION, NO_SECTION, "mapped_section")
    )


def apply_section_overrides(
    lines: DataFrame, overrides: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the vendor's override, if any, and the final ``section``."""
    joined = lookup(
        lines.withColumn("vendor_key", normalize_lower("vendor")),
        overrides,
        [*scope, "vendor_key"],
    )
    return joined.withColumn("section", coalesce("forced_section", "mapped_section"))


def resolve_section(
    lines: DataFrame, sections: DataFrame, overrides: DataFrame, options: AuditOptions
) -> DataFrame:
    """Add the final ``section`` to lines whose vendor is already resolved."""
    mapped = apply_turnover_exemption(
        attach_section(lines, sections, options.scope), options.large_buyer
    )
    return apply_section_overrides(mapped, overrides, options.scope)


def sectioned_lines(
    daybook: DataFrame,
    sections: DataFrame,
    overrides: DataFrame,
    options: AuditOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return expense lines with their vendor and final section."""
    return resolve_section(
        resolve_vendor(daybook, options.scope), sections, overrides, options
    )


def limit_group_keys(options: AuditOptions) -> list[str]:
    """Return the grouping keys for limit checks. Variants of a vendor's name are totalled separately."""
    return [*options.scope, *options.limit_scope, "vendor", "section"]


def compute_vendor_section_totals(
    lines: DataFrame, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute the signed ``vendor_total`` per vendor and section over the whole period; null for section ``NA``."""
    total = when(col("section") != NO_SECTION, money_sum("amount"))
    return lines.groupBy(*limit_group_keys(options)).agg(total.alias("vendor_total"))


def attach_rates(
    df: DataFrame, rates: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the section's rates and limits. A section without a rule is always over its limit, at a rate of 0."""
    return lookup(df, rates, [*scope, "section"]).fillna(
        0, ["rate", "rate_individual", "limit1"]
    )


def with_prior_purchases(
    lines: DataFrame, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Add cumulative ``prior`` vendor spend to goods purchases, ordered by month (nulls last), voucher and line."""
    is_purchase = col("section") == PURCHASE_SECTION
    purchases = lines.where(is_purchase).withColumn("undated", isnull("month"))
    window = SlicedWindow(
        purchases, limit_group_keys(options), ["undated", "month", "voucher_key", "seq"]
    )
    running_totals = window.sum_before("amount", "prior").withColumn(
        "prior", col("prior").cast(MONEY_SUM)
    )
    return union_by_name(running_totals.drop("undated"), lines.where(~is_purchase))


def attach_tax_terms(
    lines: DataFrame, rules: Rulebook, options: AuditOptions, running: bool = True
) -> DataFrame:
    """Add the vendor's total, PAN, rates and limits to staged lines, plus prior purchases if ``running`` is true."""
    totals = compute_vendor_section_totals(lines, options)
    tax_terms = attach_rates(
        attach_pan(totals, rules.pans, options.scope), rules.rates, options.scope
    )
    return lookup(
        with_prior_purchases(lines, options) if running else lines,
        tax_terms,
        limit_group_keys(options),
    )


def with_applicability(lines: DataFrame) -> DataFrame:
    """Add the ``applicable`` flag and its ``reason`` based on the section limits.

    Once a vendor's total reaches Limit 1, all of its lines are taxable, including earlier ones.
    """
    section = normalize_upper("section")
    meets_total_limit = F.abs("vendor_total") >= col("limit1")
    meets_line_limit = F.abs("amount") >= col("limit2")
    reason = (
        when(section.isin(*NO_SECTION_SPELLINGS), REASON_NO_SECTION)
        .when(section == SALARY_SECTION, REASON_SALARY)
        .when(meets_total_limit, REASON_TOTAL_LIMIT)
        .when(
            meets_line_limit,
            format_string(REASON_LINE_LIMIT, short_amount(col("limit2"))),
        )
        .otherwise(REASON_BELOW_LIMITS)
    )
    applicable = ~section.isin(NO_SECTION, SALARY_SECTION) & (
        meets_total_limit | meets_line_limit
    )
    return lines.withColumns({"applicable": applicable, "reason": reason})


def apply_applicability_overrides(lines: DataFrame) -> DataFrame:
    """Apply the auditor's overrides to ``applicable`` and ``reason``, and format the flag as ``Yes`` or ``No``."""
    return lines.withColumns(
        {
            "applicable": format_yes_no(coalesce("forced_applicable", "applicable")),
            "reason": coalesce("forced_reason", "reason"),
        }
    )


def is_applicable() -> Column:
    return col("applicable") == "Yes"


def select_rate(lines: DataFrame) -> DataFrame:
    """Set ``rate`` to 0, the individual rate or the general rate. The general rate also applies without a PAN."""
    rate = (
        when(~is_applicable(), 0)
        .when(col("individual"), col("rate_individual"))
        .otherwise(col("rate"))
    )
    return lines.withColumn("rate", rate.cast(PERCENT))


def resolve_rate(lines: DataFrame) -> DataFrame:
    """Compute ``applicable``, ``reason`` and ``rate`` for lines with tax terms attached."""
    return select_rate(apply_applicability_overrides(with_applicability(lines)))


def taxable_base(threshold: Column) -> Column:
    """Return a line's taxable amount: the full amount, or for goods the portion above the cumulative threshold."""
    amount = col("amount")
    prior_spend = F.abs("prior")
    excess = prior_spend + F.abs(amount) - threshold
    return (
        when(~is_applicable(), 0)
        .when((col("section") != PURCHASE_SECTION) | (prior_spend >= threshold), amount)
        .when(excess > 0, copy_sign(excess, amount))
        .otherwise(0)
        .cast(MONEY)
    )


def compute_line_tax(lines: DataFrame, threshold: Column) -> DataFrame:
    """Compute ``applicable``, ``reason``, ``rate``, ``base`` and ``tax`` for each row. Tax is rounded per line."""
    rated = resolve_rate(lines).withColumn("base", taxable_base(threshold))
    return rated.withColumn("tax", round_away(percent_of(col("base"), col("rate"))))


def stage_lines(
    lines: DataFrame, options: AuditOptions, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Stage lines with a resolved section, keeping the columns needed to compute tax plus ``extra_cols``."""
    return stage(
        lines.selectExpr(
            *options.scope, *options.limit_scope, *LINE_COLUMNS, *extra_cols
        ),
        "expense-lines",
    )


def assess_lines(
    lines: DataFrame, rules: Rulebook, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute the tax for staged lines with a resolved section."""
    return compute_line_tax(
        attach_tax_terms(lines, rules, options), lit(options.purchase_threshold)
    )


def rated_lines(
    daybook: DataFrame, rules: Rulebook, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return every expense line with its applicability and rate. Unlike the tax amount, these require no sort."""
    lines = stage_lines(
        sectioned_lines(daybook, rules.sections, rules.overrides, options), options
    )
    return resolve_rate(attach_tax_terms(lines, rules, options, running=False))


def compute_withholding_lines(
    daybook: DataFrame, rules: Rulebook, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute the tax for every expense line, omitting the report-only row numbers and free-text columns."""
    lines = sectioned_lines(daybook, rules.sections, rules.overrides, options)
    return assess_lines(stage_lines(lines, options), rules, options)


def stage_report_lines(
    daybook: DataFrame,
    rules: Rulebook,
    options: AuditOptions,
    vouchers: DataFrame | None = None,
) -> DataFrame:
    """Stage expense lines with the columns the reports need. ``vouchers`` may be a materialized voucher profile."""
    lines = resolve_section(
        resolve_vendor(daybook, options.scope, vouchers),
        rules.sections,
        rules.overrides,
        options,
    )
    return stage_lines(lines, options, [*DESCRIPTIVE_COLUMNS, "vendor_source"])


def build_expense_table(
    lines: DataFrame, rules: Rulebook, options: AuditOptions
) -> DataFrame:
    """Add tax and per-book row numbers, ordered by voucher and line, to the output of :func:`stage_report_lines`."""
    voucher_window, assessed = run_concurrently(
        lines.sparkSession,
        lambda: SlicedWindow(lines, options.scope, ["voucher_key", "seq"]),
        lambda: assess_lines(lines, rules, options),
    )
    numbered = voucher_window.rank("row_no", assessed)
    return numbered.withColumn("month_label", month_label("month")).selectExpr(
        *options.scope,
        *options.limit_scope,
        *(
            "seq",
            "row_no",
            "voucher_key",
            *DESCRIPTIVE_COLUMNS,
            "month",
            "month_label",
            *ASSESSED_COLUMNS,
        ),
    )


def compute_withholding(
    daybook: DataFrame, rules: Rulebook, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the expense table, which contains every expense line of the daybook with its tax."""
    return build_expense_table(
        stage_report_lines(daybook, rules, options), rules, options
    )


def filter_applicable_lines(expenses: DataFrame) -> DataFrame:
    """Return the lines used in reconciliation: those that are taxable and have a month."""
    return expenses.where(is_applicable() & col("month").isNotNull())
