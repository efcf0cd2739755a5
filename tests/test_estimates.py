"""Tests comparing approximate distinct counts and quantiles with exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from katauti.analysis import profiles
from katauti.queries import quality
from katauti.queries.dataset import Dataset


@pytest.fixture(scope="module", params=["medium", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def lines(spark, folder):
    sectioned_df = Dataset(spark, folder).sectioned_lines()
    return sectioned_df.select(
        "section", "month", "vendor", "voucher_key", "amount"
    ).collect()


def test_distinct_counts_are_within_five_percent(spark, folder, lines):
    groups = defaultdict(list)
    for line in lines:
        groups["month", line.section, line.month].append(line)
        groups["all", line.section, None].append(line)
    estimates = quality.approx_vendor_counts(spark, folder).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row.level, row.section, row.month]
        assert row.lines == len(group)
        assert row.vendors == pytest.approx(
            len({line.vendor for line in group}), rel=0.05, abs=2
        )
        assert row.vouchers == pytest.approx(
            len({line.voucher_key for line in group}), rel=0.05, abs=2
        )


def test_distinct_counts_are_accurate_when_cardinality_exceeds_sketch_size(spark):
    high_cardinality_df = spark.range(900_000).selectExpr(
        "'194C' AS section",
        "date(NULL) AS month",
        "id div 3 AS vendor",
        "id AS voucher_key",
    )
    row = profiles.approx_vendor_counts(high_cardinality_df).first()
    assert (row.vendors, row.vouchers) == pytest.approx((300_000, 900_000), rel=0.03)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder, lines):
    amounts_by_section = defaultdict(list)
    for line in lines:
        amounts_by_section[line.section].append(abs(line.amount))
    quantiles = quality.approx_amount_quantiles(spark, folder).collect()
    assert len(quantiles) == len(amounts_by_section) * len(profiles.PERCENTILES)
    for row in quantiles:
        sorted_amounts = sorted(amounts_by_section[row.section])
        min_rank = bisect_left(sorted_amounts, row.amount) + 1
        max_rank = bisect_right(sorted_amounts, row.amount)
        tolerance = 0.005 * len(sorted_amounts) + 1
        assert row.lines == len(sorted_amounts)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sorted_amounts) * row.percentile / 100
            <= max_rank + tolerance
        )


def test_quantiles_preserve_amounts_beyond_double_precision(spark):
    max_amount = Decimal("9999999999999999.99")
    lines_df = spark.createDataFrame(
        [("194C", -max_amount)], "section string, amount decimal(18,2)"
    )
    assert {
        row.amount for row in profiles.approx_amount_quantiles(lines_df).collect()
    } == {max_amount}
