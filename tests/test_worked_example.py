"""Check audit results against hand-calculated values."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from katauti import schemas
from katauti.analysis.exposure import compute_late_deposit_interest
from katauti.operators import reconcile
from katauti.operators.expenses import compute_withholding_lines
from katauti.operators.rules import Rulebook
from katauti.options import AuditOptions
from katauti.plans import audit, results
from katauti.queries.dataset import LARGE_BUYER, Dataset
from katauti.sources.inputs import AuditInputs
from tests.builders import to_multiset, make_df, make_voucher
from tests.worked_example import CACHE, DAYBOOK, EXPENSE, LEDGER_MASTER_ROWS, RATES


@pytest.fixture(scope="module")
def report(spark, worked, tmp_path_factory):
    job = audit.Audit(
        spark, AuditInputs.in_folder(worked), str(tmp_path_factory.mktemp("reports"))
    )
    job.run()
    return job.folder.read


def rows(df, *columns):
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def run_withholding(
    spark, daybook, section_cache=CACHE, overrides=(), options=LARGE_BUYER
):
    rule_dfs = (
        make_df(spark, *pair)
        for pair in zip(
            schemas.RULE_TABLES,
            (LEDGER_MASTER_ROWS, section_cache, RATES, overrides),
            strict=True,
        )
    )
    return compute_withholding_lines(
        make_df(spark, schemas.DAYBOOK, daybook),
        Rulebook.from_tables(*rule_dfs),
        options,
    )


def test_expense_table(report):
    columns = (
        "row_no",
        "vendor",
        "section",
        "vendor_total",
        "applicable",
        "rate",
        "tax",
        "reason",
    )
    assert rows(report(results.EXPENSES), *columns) == [
        (1, "Alpha", "194C", 50000, "Yes", 1, 400, "Above Limit 2 (30000.0)"),
        (2, "Alpha", "194C", 50000, "No", 0, 0, "Below Limits"),
        (3, "Beta", "194J", 60000, "Yes", 10, 6000, "Above Limit 1"),
        (4, "Beta", "194C", 30000.5, "Yes", 2, 601, "Above Limit 2 (30000.0)"),
        (5, "Unassigned", "NA", None, "No", 0, 0, "Section NA"),
        (6, "Gamma", "194D", 1000, "Yes", 0, 0, "Above Limit 1"),
    ]


def test_exception_reports(report):
    assert rows(report(results.UNASSIGNED_LINES), "voucher_key", "ledger") == [
        (4, "Tea")
    ]
    assert rows(report(results.MISSING_PANS), "vendor") == [("Gamma",)]
    assert rows(report(results.MULTI_CREDITOR_LINES), "voucher_key") == [(6,)] * 3
    assert rows(
        report(results.UNCONSIDERED_VOUCHERS), "voucher_key", "voucher_type"
    ) == [(4, "Journal")]


def test_booked_table(report):
    assert rows(
        report(results.BOOKED), "vendor", "tax_ledger", "tax", "entry_type"
    ) == [
        ("Alpha", "TDS", 400, "Auto"),
        ("Beta", "TDS", 6600, "Auto"),
        ("Gamma", "Gamma", 250, "Fallback"),
    ]


def test_books_report_and_summary(report):
    columns = "vendor", "section", "calculated", "booked", "difference", "flagged"
    assert rows(report(results.BOOKS_REPORT), "month_label", *columns) == [
        ("Apr-24", "Alpha", "194C", 400, 400, 0, False),
        ("Jul-24", "Gamma", "194D", 0, 0, 0, False),
        ("Jun-24", "Gamma", None, 0, 250, -250, True),
        ("May-24", "Beta", "194C", 601, 6600, -5999, True),
        ("May-24", "Beta", "194J", 6000, 6600, -600, True),
    ]
    assert rows(report(results.BOOKS_SUMMARY), *columns) == [
        ("Alpha", "194C", 400, 400, 0, False),
        ("Beta", "194C", 6601, 13200, -6599, True),
        ("Gamma", "194D", 0, 250, -250, True),
    ]


def test_filing_report(report):
    columns = (
        "month_label",
        "vendor",
        "pan",
        "section_books",
        "calculated",
        "booked",
        "filed",
        "booked_less_filed",
    )
    assert rows(report(results.FILING_REPORT), *columns, "section_differs") == [
        ("APR-24", "ALPHA", "AAAPA1111A", "194C", 400, 400, 400, 0, False),
        ("JUL-24", "GAMMA", "PAN NOT FOUND", "194D", 0, None, None, None, True),
        ("JUN-24", "GAMMA", "NA", None, None, 250, None, None, True),
        ("MAY-24", "BETA", "BBBCB2222B", "194C", 601, 6600, None, None, True),
        ("MAY-24", "BETA", "BBBCB2222B", "194J", 6000, 6600, 6000, 600, False),
        ("MAY-24", "DELTA", "DDDFD4444D", None, None, None, 70000, None, True),
    ]


def test_control_totals_expose_double_counting(report):
    assert rows(
        report(audit.CONTROL_TOTALS), "stage", "calculated", "booked", "filed"
    ) == [
        ("books", 7001, 13850, None),
        ("filing", 7001, 13850, 76400),
        ("inputs", 7001, 7250, 76400),
    ]


def test_booked_once_prevents_double_counting_in_filing_report(report):
    input_dfs = map(report, (results.EXPENSES, results.BOOKED, results.FILED))
    reconciled_df = reconcile.reconcile_three_way(
        *input_dfs, AuditOptions(booked_once=True)
    )
    assert reconciled_df.agg(F.sum("booked")).first()[0] == 7250


def test_deposit_one_day_late_accrues_two_months_of_interest(report):
    interest_df = compute_late_deposit_interest(report(results.FILED))
    assert rows(interest_df, "section", "tax", "most_days_late", "interest") == [
        ("194I", 70000, 1, 2100)
    ]


def test_goods_are_taxed_above_cumulative_threshold_for_large_buyers_only(spark):
    spend_by_month = {
        4: "4000000",
        5: "-2000000",
        6: "4000000",
        7: "1000.05",
        8: "-500000",
    }
    daybook = [
        line
        for month, amount in spend_by_month.items()
        for line in make_voucher(
            -month, f"2024-{month:02}-01", "Beta", (EXPENSE, "Goods", -Decimal(amount))
        )
    ]
    section_cache = [{"ledger": "Goods", "section": "194Q"}]
    assert rows(
        run_withholding(spark, daybook, section_cache), "seq", "prior", "base", "tax"
    ) == [
        (1, 0, 0, 0),
        (2, 4000000, -1000000, -1000),
        (3, 2000000, 1000000, 1000),
        (4, 6000000, Decimal("1000.05"), 1),
        (5, Decimal("6001000.05"), -500000, -500),
    ]
    small_buyer_df = run_withholding(
        spark, daybook, section_cache, options=replace(LARGE_BUYER, large_buyer=False)
    )
    assert rows(small_buyer_df, "section", "tax") == [("NA", 0)] * 5


@pytest.mark.parametrize(
    ("override", "taxes", "reason"),
    [
        (
            {"vendor": "alpha", "applicable": "no", "reason": "Goods"},
            (0, 0),
            "Hardcoded - Goods",
        ),
        (
            {"vendor": "Alpha", "applicable": "Yes", "section": "194C"},
            (100, 400),
            "Hardcoded - Reason Not Provided",
        ),
    ],
)
def test_overrides(spark, override, taxes, reason):
    lines_df = run_withholding(spark, DAYBOOK, overrides=[override]).where(
        "vendor = 'Alpha'"
    )
    assert rows(lines_df, "section", "tax", "reason") == [
        ("194C", tax, reason) for tax in taxes
    ]


def test_negating_amounts_negates_tax_regardless_of_partitioning(spark, awkward):
    dataset = Dataset(spark, awkward)
    negated_daybook = dataset.daybook.withColumn("amount", -col("amount")).repartition(
        5
    )
    negated_tax_df = compute_withholding_lines(
        negated_daybook, dataset.rules, LARGE_BUYER
    ).selectExpr("seq", "-tax")
    assert to_multiset(negated_tax_df) == to_multiset(
        dataset.expenses().select("seq", "tax")
    )
