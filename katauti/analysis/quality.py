"""Data quality checks for daybook and rule table issues that would silently distort an audit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)

from katauti.functions.accounts import EXPENSE_GROUPS, in_groups, is_expense_line
from katauti.functions.money import credit_sum, debit_sum, money_sum
from katauti.functions.text import (
    normalize_lower,
    is_blank,
    ledger_key,
    true_condition_names,
)
from katauti.operators import rules
from katauti.operators.joins import lookup, bloom_prefilter, union_by_name
from katauti.operators.ordered import SlicedWindow
from katauti.operators.reconcile import with_variances
from katauti.operators.vouchers import filter_keyed_lines, resolve_vendor
from katauti.schemas import VOUCHER_LINE_FIELDS
from katauti.storage import stage

DUPLICATE_WITHIN_DAYS = 7
OUTLIER_FACTOR = 30
MIN_LINES_FOR_OUTLIERS = 10


def find_duplicate_lines(daybook: DataFrame) -> DataFrame:
    """Return the ``seq`` of each line that duplicates an earlier line in all other columns.

    Lines are first counted by hash, so only the few with a repeated hash are shuffled and compared in full.
    """
    content = expr(f"struct({', '.join(field.name for field in VOUCHER_LINE_FIELDS)})")
    hashed = daybook.select("seq", content.alias("content")).withColumn(
        "digest", xxhash64("content")
    )
    duplicate_hashes = stage(
        hashed.groupBy("digest").count().where("count > 1").select("digest"),
        "shared-digests",
    )
    candidates = stage(
        lookup(
            bloom_prefilter(hashed, duplicate_hashes, ["digest"]),
            duplicate_hashes,
            ["digest"],
            "left_semi",
        ),
        "suspect-lines",
    )
    first_occurrences = candidates.groupBy("content").agg(F.min("seq").alias("seq"))
    return candidates.select("seq").join(first_occurrences, "seq", "left_anti")


def with_line_issues(daybook: DataFrame) -> DataFrame:
    """Add an ``issues`` array column listing each line's failed checks. It is empty for valid lines."""
    issues = true_condition_names(
        {
            "missing_key": isnull("voucher_key"),
            "missing_date": isnull("voucher_date"),
            "missing_amount": isnull("amount"),
            "missing_ledger": is_blank("ledger"),
            "missing_group": is_blank("ledger_group"),
            "outside_year": expr("voucher_date < year_from OR voucher_date > year_to"),
            "group_spelling": in_groups(*EXPENSE_GROUPS) & ~is_expense_line(),
            "repeated_line": col("repeated"),
        }
    )
    duplicates = stage(find_duplicate_lines(daybook), "repeated-lines").withColumn(
        "repeated", lit(True)
    )
    candidates = stage(
        bloom_prefilter(daybook, duplicates, ["seq"]).join(duplicates, "seq", "left"),
        "doubtful-lines",
    )
    flagged = union_by_name(
        candidates, bloom_prefilter(daybook, duplicates, ["seq"], passing=False)
    )
    return flagged.withColumn("issues", issues).drop("repeated")


def find_unbalanced_vouchers(daybook: DataFrame) -> DataFrame:
    """Return vouchers whose debits and credits differ, or that have a line with a null amount."""
    amount = col("amount")
    vouchers = (
        filter_keyed_lines(daybook)
        .groupBy("voucher_key")
        .agg(
            count("*").alias("lines"),
            count_if(amount.isNull()).alias("missing_amounts"),
            credit_sum(amount).alias("credited"),
            debit_sum(amount).alias("debited"),
        )
    )
    return with_variances(vouchers, {"imbalance": ("credited", "debited")}).where(
        "imbalance != 0 OR missing_amounts > 0"
    )


def find_duplicate_bills(
    daybook: DataFrame, within_days: int = DUPLICATE_WITHIN_DAYS
) -> DataFrame:
    """Return bills dated at most ``within_days`` after a previous bill with the same vendor and amount."""
    bills = (
        resolve_vendor(daybook)
        .where("vendor_source != 'none'")
        .groupBy("voucher_key", normalize_lower("vendor").alias("vendor_key"))
        .agg(
            F.min("voucher_date").alias("bill_date"),
            money_sum("amount").alias("amount"),
        )
        .where("bill_date IS NOT NULL AND amount > 0")
    )
    bills = stage(bills, "bills").withColumn("bill", struct("voucher_key", "bill_date"))
    bill_window = SlicedWindow(
        bills, ["vendor_key", "amount"], ["bill_date", "voucher_key"]
    )
    return (
        bill_window.last_before({"bill": "previous"})
        .withColumn("previous_voucher_key", col("previous.voucher_key"))
        .withColumn("days_apart", datediff("bill_date", "previous.bill_date"))
        .where(col("days_apart") <= within_days)
        .drop("bill", "previous")
    )


def find_amount_outliers(
    daybook: DataFrame,
    factor: int = OUTLIER_FACTOR,
    min_lines: int = MIN_LINES_FOR_OUTLIERS,
) -> DataFrame:
    """Return expense lines whose absolute amount exceeds ``factor`` times their ledger's median absolute amount.

    The exact median is derived from cumulative counts of distinct amounts, so a ledger's amounts are never collected.
    """
    lines = resolve_vendor(daybook).where("ledger IS NOT NULL AND amount != 0")
    key = ledger_key("ledger").alias("ledger_key")
    lines = stage(lines.select("seq", "voucher_key", "vendor", key, "amount"), "lines")
    amount_counts = stage(
        lines.groupBy("ledger_key", F.abs("amount").alias("typical")).count(), "sizes"
    )
    ledger_counts = amount_counts.groupBy("ledger_key").agg(
        F.sum("count").alias("ledger_lines")
    )
    cumulative_counts = SlicedWindow(
        amount_counts, ["ledger_key"], ["typical"]
    ).sum_before("count", "smaller")
    medians = (
        lookup(
            cumulative_counts,
            ledger_counts.where(col("ledger_lines") >= min_lines),
            ["ledger_key"],
            "inner",
        )
        .where("(ledger_lines + 1) div 2 BETWEEN smaller + 1 AND smaller + count")
        .select("ledger_key", "typical", "ledger_lines")
    )
    return lookup(lines, medians, ["ledger_key"], "inner").where(
        F.abs("amount") > factor * col("typical")
    )


def find_rule_key_conflicts(
    master: DataFrame, cache: DataFrame, rates: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Return duplicate lookup keys with their row count, whether the values conflict, and which row takes precedence."""

    def summarize_keys(
        table_name: str, entries: DataFrame, key: str, value: Column
    ) -> DataFrame:
        return entries.groupBy(
            lit(table_name).alias("table_name"), col(key).alias("lookup_key")
        ).agg(
            count("*").alias("entries"),
            (F.min(value) != F.max(value)).alias("conflicting"),
            F.max("seq").alias("winning_seq"),
        )

    rate_value = struct("rate", "rate_individual", "limit1", "limit2")
    override_value = struct("applicable", "section", "reason")
    return union_by_name(
        summarize_keys(
            "ledger_master", rules.resolve_pan(master), "party_key", col("pan")
        ),
        summarize_keys(
            "section_cache",
            rules.normalize_cache_entries(cache),
            "ledger_key",
            col("section"),
        ),
        summarize_keys(
            "section_rates", rules.normalize_rate_entries(rates), "section", rate_value
        ),
        summarize_keys(
            "vendor_overrides",
            rules.normalize_override_entries(overrides),
            "vendor_key",
            override_value,
        ),
    ).where("entries > 1")
