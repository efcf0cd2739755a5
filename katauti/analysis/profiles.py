"""Data profiling: counts and estimates for sizing an audit and validating a run."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from katauti.classify.cache import select_expense_ledgers
from katauti.functions.accounts import has_party
from katauti.functions.money import whole_sum
from katauti.functions.text import normalize_upper
from katauti.operators.joins import lookup, union_by_name
from katauti.operators.rules import normalize_cache_entries
from katauti.schemas import MONEY

# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
SKETCH_BITS = 15

PERCENTILES = (25, 50, 75, 90, 99)
QUANTILE_ACCURACY = 10_000

# At or above this magnitude, a double no longer preserves an amount to the paisa (0.01).
MAX_EXACT_DOUBLE = 10**13

MIN_FREQUENT_SHARE = Decimal("0.002")


def compute_run_counts(
    cache: DataFrame,
    ledgers: DataFrame,
    vouchers: DataFrame,
    expenses: DataFrame,
    filed: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Count used, cached and unclassified ledger keys, vouchers and rows, using the ledger and voucher profiles."""
    key_flags = (
        union_by_name(
            select_expense_ledgers(ledgers, scope).selectExpr(
                *scope, "ledger_key", "1 AS ledger_keys"
            ),
            normalize_cache_entries(cache, scope).selectExpr(
                *scope, "ledger_key", "1 AS cached_keys"
            ),
        )
        .groupBy(*scope, "ledger_key")
        .agg(
            F.max("ledger_keys").alias("ledger_keys"),
            F.max("cached_keys").alias("cached_keys"),
        )
    )
    tables = {"vouchers": vouchers, "expense_rows": expenses, "filed_rows": filed}
    indicators = union_by_name(
        key_flags.selectExpr(
            *scope,
            "ledger_keys",
            "cached_keys",
            "int(cached_keys IS NULL) AS keys_to_classify",
        ),
        *(df.selectExpr(*scope, f"1 AS {name}") for name, df in tables.items()),
    )
    return indicators.groupBy(*scope).agg(
        *(
            whole_sum(name).alias(name)
            for name in indicators.columns
            if name not in scope
        )
    )


def approx_vendor_counts(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct vendors and vouchers per section, monthly and overall, in a single pass."""
    monthly_sketches = lines.groupBy("section", "month").agg(
        count("*").alias("lines"),
        hll_sketch_agg(xxhash64("vendor"), SKETCH_BITS).alias("vendors"),
        hll_sketch_agg("voucher_key", SKETCH_BITS).alias("vouchers"),
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("vendors", "vouchers")
    )
    return (
        monthly_sketches.withColumn("level", explode(lit(["month", "all"])))
        .groupBy("level", "section", expr("if(level = 'month', month, NULL) AS month"))
        .agg(F.sum("lines").alias("lines"), *estimates)
    )


def approx_amount_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of the absolute line amount per section. Each value occurs in the input.

    Spark's sketch uses doubles, so amounts large enough to lose precision are recovered by joining back to the lines.
    """
    abs_amounts = lines.select("section", F.abs("amount").alias("size")).withColumn(
        "rough", col("size").cast("double")
    )
    sketch = percentile_approx(
        "rough", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    quantiles = (
        abs_amounts.groupBy("section")
        .agg(
            count("*").alias("lines"),
            sketch.alias("rough"),
            lit(list(percentiles)).alias("percentile"),
        )
        .selectExpr("section", "lines", "inline(arrays_zip(percentile, rough))")
    )
    large_amounts = abs_amounts.where(col("size") >= MAX_EXACT_DOUBLE)
    exact_amounts = large_amounts.groupBy("section", "rough").agg(
        F.min("size").alias("size")
    )
    amount = coalesce("size", col("rough").try_cast(MONEY)).alias("amount")
    return lookup(quantiles, exact_amounts, ["section", "rough"]).select(
        "section", "percentile", "lines", amount
    )


def find_frequent_parties(
    daybook: DataFrame, min_share: Decimal = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return the parties that appear on at least ``min_share`` of the lines that have a party.

    Counts are exact: partial aggregation shuffles one row per spelling per task, which costs no more than a sketch.
    """
    raw_counts = daybook.groupBy("party").count().where(has_party())
    party_counts = raw_counts.groupBy(normalize_upper("party").alias("party")).agg(
        F.sum("count").alias("lines")
    )
    with_total = party_counts.withColumn(
        "total_lines", raw_counts.agg(F.sum("count")).scalar()
    )
    return with_total.where(col("lines") >= col("total_lines") * lit(min_share))
