"""Boundary tests for the analyses against hand-computed results. All names, IDs and amounts are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from katauti import schemas
from katauti.analysis import (
    books,
    exposure,
    filings,
    identities,
    profiles,
    quality,
    what_if,
)
from katauti.operators import expenses, reconcile, rules
from katauti.operators.rules import Rulebook
from katauti.options import AuditOptions
from katauti.plans import maintenance
from katauti.queries import streams
from katauti.queries.dataset import Dataset
from katauti.schemas import MONEY
from katauti.sources.inputs import AuditInputs
from tests.builders import to_multiset, make_df, make_voucher, write_table
from tests.worked_example import (
    CACHE,
    CREDITOR,
    DAYBOOK,
    EXPENSE,
    LEDGER_MASTER_ROWS,
    RATES,
    TAX,
)

MARCH, APRIL, MAY, JUNE, JULY = (date(2024, month, 1) for month in range(3, 8))
PERSON, FIRM = "AAAPA1111A", "BBBCB2222B"
LARGE_BUYER_OPTIONS = AuditOptions(large_buyer=True)

DUE_SCHEMA = "month date, vendor string, pan string, section string, calculated bigint"
REPORTED_SCHEMA = (
    f"month date, vendor string, pan string, section string, filed {MONEY}"
)
FILED_SCHEMA = (
    "source string, block_no int, row_no int, payment_date date, month date, vendor string, pan string,"
    f" section string, amount_paid {MONEY}, tax {MONEY}, challan_no string, challan_date string"
)


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from tuples, converting numbers and strings in decimal columns."""

    def build_df(columns, *records):
        decimal_flags = [
            dtype.startswith("decimal")
            for _, dtype in spark.createDataFrame([], columns).dtypes
        ]
        typed_rows = [
            [
                Decimal(v) if is_decimal and v is not None else v
                for v, is_decimal in zip(row, decimal_flags)
            ]
            for row in records
        ]
        return spark.createDataFrame(typed_rows, columns).coalesce(1)

    return build_df


@pytest.fixture
def filed(rows):
    """Return a factory that builds a DataFrame of filed deductions, one row per dict of field overrides.

    The default row deducts 20 rupees from 1,000 paid to a firm under 194C on 10 April.
    The ``slip`` and ``on`` keys set the challan number and challan date.
    """

    def make_row(
        row_no,
        source="q",
        day="2024-04-10",
        pan=FIRM,
        section="194C",
        paid=1000,
        tax=20,
        slip="1",
        on="7-5-2024",
    ):
        day = date.fromisoformat(day)
        return (
            source,
            0,
            row_no,
            day,
            day.replace(day=1),
            "V",
            pan,
            section,
            paid,
            tax,
            slip,
            on,
        )

    return lambda *row_overrides: rows(
        FILED_SCHEMA,
        *(make_row(row_no, **fields) for row_no, fields in enumerate(row_overrides)),
    )


def make_daybook(spark, *vouchers):
    return make_df(
        spark, schemas.DAYBOOK, [line for lines in vouchers for line in lines]
    )


def make_bill(key, day, party, amount, ledger="Freight", **columns):
    return make_voucher(key, day, party, (EXPENSE, ledger, -Decimal(amount)), **columns)


def rulebook(spark, master=LEDGER_MASTER_ROWS, cache=CACHE, overrides=()):
    tables = zip(schemas.RULE_TABLES, (master, cache, RATES, overrides))
    return Rulebook.from_tables(
        *(make_df(spark, table, records) for table, records in tables)
    )


def test_quarterly_totals(rows):
    due_df = rows(
        DUE_SCHEMA, (JUNE, "A", FIRM, "194C", 10), (JULY, "A", FIRM, "194C", 5)
    )
    reported_df = rows(
        REPORTED_SCHEMA, (APRIL, "A", FIRM, "194C", 7), (MAY, "B", None, "194J", 1)
    )
    assert to_multiset(
        filings.quarterly_section_totals(due_df, reported_df)
    ) == to_multiset(
        [
            ("detail", APRIL, "194C", 10, 7, 3),
            ("detail", APRIL, "194J", 0, 1, -1),
            ("detail", JULY, "194C", 5, 0, 5),
            ("quarter", APRIL, None, 10, 8, 2),
            ("quarter", JULY, None, 5, 0, 5),
            ("section", None, "194C", 15, 7, 8),
            ("section", None, "194J", 0, 1, -1),
            ("total", None, None, 15, 8, 7),
        ]
    )


def test_top_variances_apply_one_rupee_tolerance_and_break_ties_by_pan(rows):
    due_df = rows(
        DUE_SCHEMA,
        *(
            (APRIL, "V", pan, "194C", tax)
            for pan, tax in [("P3", 9), ("P1", 5), ("PAN NOT FOUND", 99)]
        ),
    )
    reported_df = rows(
        REPORTED_SCHEMA,
        (MAY, "W", "P2", "194C", 9),
        (MAY, "X", "P4", "194J", 1),
        (MAY, "Y", "P5", "194J", "1.01"),
    )
    assert to_multiset(
        filings.find_top_vendor_variances(due_df, reported_df, top=2)
    ) == to_multiset(
        [
            ("194C", 1, "P2", "W", 0, 9, -9),
            ("194C", 2, "P3", "V", 9, 0, 9),
            ("194J", 1, "P5", "Y", 0, Decimal("1.01"), Decimal("-1.01")),
        ]
    )


def test_misfiled_sections_match_only_within_same_month(rows):
    due_df = rows(
        DUE_SCHEMA,
        (APRIL, "A", FIRM, "194C", 10),
        (APRIL, "A", FIRM, "194I", 4),
        (MAY, "A", FIRM, "194C", 3),
    )
    reported_df = rows(
        REPORTED_SCHEMA,
        (APRIL, "A", FIRM, "194J", 9),
        (APRIL, "A", FIRM, "194I", 1),
        (JUNE, "A", FIRM, "194J", 3),
    )
    assert to_multiset(
        filings.find_misfiled_sections(due_df, reported_df)
    ) == to_multiset([(APRIL, FIRM, ["194C"], ["194J"], 10, 9)])


def test_timing_difference_clears_when_cumulative_variance_is_within_tolerance(rows):
    due_df = rows(
        DUE_SCHEMA, (APRIL, "A", FIRM, "194C", 10), (JULY, "A", FIRM, "194C", 1)
    )
    assert to_multiset(
        filings.classify_timing_differences(
            due_df, rows(REPORTED_SCHEMA, (JUNE, "A", FIRM, "194C", 9))
        )
    ) == to_multiset(
        [
            (FIRM, "194C", APRIL, 10, 10, "timing", JUNE),
            (FIRM, "194C", JUNE, -9, 1, "clear", None),
            (FIRM, "194C", JULY, 1, 2, "open", None),
        ]
    )


def test_equal_deductions_are_matched_one_to_one(spark, rows, filed):
    booked_df = rows(
        f"seq bigint, month date, vendor string, tax {MONEY}, entry_type string",
        *(
            (seq, APRIL, "Beta", 20, entry_type)
            for seq, entry_type in [(9, "Auto"), (4, "Auto"), (1, "Fallback")]
        ),
    )
    assert to_multiset(
        filings.match_booked_to_filed(
            booked_df, rulebook(spark).pans, filed({}, {"tax": 21})
        )
    ) == to_multiset(
        [
            ("matched", FIRM, APRIL, 20, 4, "q", 0, 0),
            ("books_only", FIRM, APRIL, 20, 9, None, None, None),
            ("return_only", FIRM, APRIL, 21, None, "q", 0, 1),
        ]
    )


def test_challans_are_grouped_by_raw_number_and_date(filed):
    deductions_df = filed(
        {},
        {"day": "2024-04-30", "tax": -5},
        {"pan": None},
        {"slip": "01", "on": "soon"},
    )
    assert to_multiset(filings.summarize_challans(deductions_df)) == to_multiset(
        [
            (
                "q",
                "1",
                "7-5-2024",
                3,
                1,
                35,
                date(2024, 4, 10),
                date(2024, 4, 30),
                date(2024, 5, 7),
                27,
            ),
            (
                "q",
                "01",
                "soon",
                1,
                1,
                20,
                date(2024, 4, 10),
                date(2024, 4, 10),
                None,
                None,
            ),
        ]
    )


def test_duplicate_deductions_exclude_null_pans(filed):
    deductions_df = filed(
        {}, {"slip": "2"}, {"source": "r"}, {"tax": 21}, {"pan": None}, {"pan": None}
    )
    assert to_multiset(filings.find_duplicate_deductions(deductions_df)) == to_multiset(
        [(FIRM, "194C", date(2024, 4, 10), 1000, 20, 3, 2, 40)]
    )


def test_filed_deductions_are_validated_against_section_rates(spark, filed):
    goods_purchase = {"section": "194Q", "paid": 100_000}
    deductions_df = filed(
        *({"tax": 19}, {"tax": "18.99"}, {"pan": PERSON}, {"section": "194D"}),
        *({**goods_purchase, "tax": tax} for tax in (0, 101, 102, -2)),
    )
    deviations_df = exposure.find_filed_rate_deviations(
        deductions_df, rulebook(spark).rates
    )
    assert to_multiset(
        deviations_df.select("row_no", "expected_tax", "shortfall", "finding")
    ) == to_multiset(
        [
            (1, 20, Decimal("1.01"), "short"),
            (2, 10, -10, "excess"),
            (3, None, None, "no_rule"),
            (6, 100, -2, "excess"),
            (7, 0, 2, "short"),
        ]
    )


def test_late_deposit_interest_reports_late_undated_and_reversed_tax(filed):
    deductions_df = filed(
        *(
            {},
            {"tax": 1000, "on": "8-5-2024"},
            {"tax": 70, "on": ""},
            {"tax": -30, "on": "9-9-2024"},
        ),
        *(
            {"day": "2024-03-05", "tax": 200, "on": challan_date}
            for challan_date in ("30-4-2024", "1-5-2024")
        ),
        {"day": "2024-06-01", "tax": 8, "on": "31-6-2024"},
    )
    assert to_multiset(
        exposure.compute_late_deposit_interest(deductions_df)
    ) == to_multiset(
        [
            (APRIL, "194C", 1, 1000, 1, 30, 1, 70, 1, -30),
            (MARCH, "194C", 1, 200, 1, 9, 0, 0, 0, 0),
            (JUNE, "194C", 0, 0, None, 0, 1, 8, 0, 0),
        ]
    )


def test_missing_pan_exposure_covers_only_taxed_sections(rows):
    schema = f"vendor string, pan string, applicable string, section string, base {MONEY}, rate decimal(7,4), tax long"
    section_rates = [
        ("194C", 2),
        ("194Q", 0),
        (" 194q", 0),
        ("195", 30),
        ("NONE", 0),
        ("na", 0),
        ("192", 0),
    ]
    lines_df = rows(
        schema,
        *(
            ("V", "PAN not found", "Yes", section, 1000, rate, 10 * rate)
            for section, rate in section_rates
        ),
    )
    exposures = dict(
        exposure.compute_missing_pan_exposure(lines_df)
        .select("section", "exposure")
        .collect()
    )
    assert exposures == {"194C": 180, "194Q": 50, " 194q": 50, "195": 0}


def test_reconciles_filed_deposits_with_bank_payments(spark, filed):
    daybook_df = make_daybook(
        spark,
        make_voucher(
            1, "2024-05-07", None, (TAX, "tds 2024 (194c)", -15), (TAX, "TDS 194IA", -4)
        ),
        make_voucher(1, "2024-05-07", None, ("bank accounts ", "B", 19)),
        make_voucher(
            2, "2024-06-07", None, (TAX, "TDS 194C", -8), ("Bank Accounts", "B", 8)
        ),
        make_voucher(
            3, "2024-06-08", None, (TAX, "TDS 194C", -99), ("Cash-in-Hand", "Cash", 99)
        ),
    )
    assert to_multiset(
        filings.reconcile_deposits(daybook_df, filed({}, {"tax": 6, "on": ""}))
    ) == to_multiset(
        [
            ("194C", MAY, 1, 15, 1, 20, 5, 5),
            ("194C", JUNE, 1, 8, 0, 0, -8, -3),
            ("194C", None, 0, 0, 1, 6, 6, 3),
            (None, MAY, 1, 4, 0, 0, -4, -4),
        ]
    )


def test_vendor_pan_summary_on_worked_example(spark, worked):
    assert to_multiset(
        reconcile.summarize_by_vendor_pan(Dataset(spark, worked).filing_report())
    ) == to_multiset(
        [
            ("ALPHA", PERSON, 40000, 40000, 400, 400, 400, 0, 0, 0),
            (
                "BETA",
                FIRM,
                Decimal("90000.50"),
                60000,
                6601,
                13200,
                6000,
                7200,
                601,
                Decimal("30000.50"),
            ),
            ("DELTA", "DDDFD4444D", 0, 700000, 0, 0, 70000, -70000, -70000, -700000),
            ("GAMMA", "NA", 0, 0, 0, 250, 0, 250, 0, 0),
            ("GAMMA", "PAN NOT FOUND", 1000, 0, 0, 0, 0, 0, 0, 1000),
        ]
    )


def test_amounts_are_not_double_counted_when_vendors_share_a_pan(rows):
    due_rows = [("A", "194C", 1), ("A", "194J", 2), ("B", "194C", 3), ("C", "194C", 4)]
    lines_df = rows(
        f"month date, pan string, applicable string, amount {MONEY}, vendor string, section string, tax bigint",
        *((APRIL, FIRM, "Yes", 1, *row) for row in due_rows),
    )
    booked_df = rows(f"month date, vendor string, tax {MONEY}", (APRIL, "a", 50))
    deductions_df = rows(
        f"month date, pan string, section string, amount_paid {MONEY}, vendor string, tax {MONEY}",
        *((APRIL, FIRM, "194C", 1, *row) for row in [("B", 7), ("Z", 20), (None, 100)]),
    )
    report_df = reconcile.reconcile_three_way(
        lines_df,
        booked_df,
        deductions_df,
        AuditOptions(booked_once=True, filed_once=True),
    )
    assert to_multiset(
        report_df.select("vendor", "section_filed", "calculated", "booked", "filed")
    ) == to_multiset(
        [
            ("A", "194C", 1, 50, 120),
            ("A", None, 2, 0, None),
            ("B", "194C", 3, None, 7),
            ("C", "194C", 4, None, 0),
        ]
    )


def test_thresholds_apply_per_company_and_fiscal_year(spark):
    bills = [
        ("1", "2024-03-31"),
        ("1", "2024-04-01"),
        ("1", "2025-03-31"),
        ("2", "2024-04-01"),
    ]
    daybook_df = make_daybook(
        spark,
        *(
            make_bill(1, day, "Beta", 25000, "Legal Fees", company_number=company)
            for company, day in bills
        ),
    )
    assert to_multiset(
        what_if.per_company_year(daybook_df, rulebook(spark), LARGE_BUYER_OPTIONS).drop(
            "vendor", "section"
        )
    ) == to_multiset(
        [
            ("1", 2023, 1, 0, 25000, 0),
            ("1", 2024, 2, 2, 50000, 5000),
            ("2", 2024, 1, 0, 25000, 0),
        ]
    )


def test_override_impact_per_vendor(spark):
    overrides = [
        {"vendor": "alpha", "applicable": "Yes"},
        {"vendor": "BETA", "section": "194J"},
        {"vendor": "Nobody"},
    ]
    impact_df = what_if.compute_override_impact(
        make_daybook(spark, DAYBOOK),
        rulebook(spark, overrides=overrides),
        LARGE_BUYER_OPTIONS,
    )
    assert to_multiset(impact_df) == to_multiset(
        [
            ("alpha", 1, 2, 1, 500, 400, 100),
            ("beta", 2, 2, 1, 9001, 6601, 2400),
            ("nobody", 3, 0, 0, 0, 0, 0),
        ]
    )


def test_impact_of_halving_and_doubling_thresholds(spark):
    impact_df = what_if.compute_limit_change_impact(
        make_daybook(spark, DAYBOOK), rulebook(spark), LARGE_BUYER_OPTIONS
    ).where("section = '194C'")
    assert to_multiset(impact_df.drop("section")) == to_multiset(
        [
            (50, 2, 3, Decimal("80000.50"), 1101),
            (100, 2, 2, Decimal("70000.50"), 1001),
            (200, 0, 0, 0, 0),
        ]
    )


def test_split_pan_is_flagged_when_combined_total_equals_threshold(spark):
    master = [
        {"name": name, "tax_number": pan}
        for name, pan in zip("ABCD", (FIRM, FIRM.lower(), PERSON, PERSON))
    ]
    amounts = zip("ABCD", (20000, 30000, 20000, "29999.99"))
    daybook_df = make_daybook(
        spark,
        *(
            make_bill(1, "2024-04-01", name, amount, "Legal Fees")
            for name, amount in amounts
        ),
    )
    custom_rulebook = rulebook(spark, master)
    breaches_df = what_if.find_split_pan_threshold_breaches(
        expenses.rated_lines(daybook_df, custom_rulebook), custom_rulebook.rates
    )
    assert to_multiset(breaches_df) == to_multiset([(FIRM, "194J", 2, 50000, 2, 50000)])


def test_merge_applies_only_newer_voucher_versions_and_restates_earlier_tax(
    spark, worked, output
):
    changes = [
        *make_bill(1, "2024-04-10", "Alpha", 1, alter_id=1, last_event="Altered"),
        *make_bill(2, "2024-06-20", "Alpha", 60000, alter_id=3, last_event="Altered"),
        *make_bill(2, "2024-06-20", "Alpha", 2, alter_id=2, last_event="Altered"),
        {"voucher_key": 3, "alter_id": 2, "last_event": "Deleted"},
        *make_bill(7, "2024-05-01", "Alpha", 500, alter_id=1, last_event="Created"),
    ]
    inputs = AuditInputs.in_folder(worked)
    changes_df = make_df(spark, schemas.DAYBOOK_CHANGES, changes)
    merged_df = maintenance.merge_changes(spark, inputs.daybook, changes_df, output)[
        maintenance.MERGED_DAYBOOK
    ]
    assert dict(merged_df.groupBy("voucher_key").min("amount").collect()) == {
        1: -40000,
        2: -60000,
        4: -500,
        5: -250,
        6: -1000,
        7: -500,
    }
    assert to_multiset(
        maintenance.restate_withholding(spark, inputs, changes_df, output)[
            maintenance.RESTATEMENT
        ]
    ) == to_multiset(
        [
            (MAY, "Alpha", "194C", 0, 5, 5),
            (JUNE, "Alpha", "194C", 0, 600, 600),
            (MAY, "Beta", "194C", 601, 0, -601),
            (MAY, "Beta", "194J", 6000, 0, -6000),
        ]
    )


def test_voucher_variances_apply_one_rupee_tolerance(rows):
    due_df = rows("voucher_key bigint, tax bigint", (1, 10), (2, 10), (3, 10), (4, 10))
    entries = [
        (1, 9, "Auto"),
        (2, 8, "Auto"),
        (3, 12, "Auto"),
        (4, 10, "Fallback"),
        (5, 2, "Auto"),
    ]
    booked_df = rows(f"voucher_key bigint, tax {MONEY}, entry_type string", *entries)
    assert to_multiset(books.find_voucher_variances(due_df, booked_df)) == to_multiset(
        [
            (2, 10, 8, 2, "short"),
            (3, 10, 12, -2, "excess"),
            (4, 10, 0, 10, "not_withheld"),
            (5, 0, 2, -2, "not_due"),
        ]
    )


def test_tax_is_netted_across_transitively_linked_creditors(spark, rows):
    shared_vouchers = (
        make_voucher(i // 2, None, None, (CREDITOR, name, 1))
        for i, name in enumerate("BCABDD")
    )
    due_df = rows("vendor string, tax bigint", ("C", 10), ("D", 99))
    booked_df = rows(
        f"vendor string, tax {MONEY}, entry_type string",
        ("A", 7, "Auto"),
        ("B", 50, "Fallback"),
    )
    netted_df = books.compute_linked_creditor_variances(
        books.find_linked_creditors(make_daybook(spark, *shared_vouchers)),
        due_df,
        booked_df,
    )
    assert to_multiset(netted_df) == to_multiset([("A", 3, 10, 7, 3)])


def test_balance_carries_forward_through_months_without_activity(spark):
    daybook_df = make_daybook(
        spark,
        make_voucher(
            1,
            "2024-04-30",
            None,
            (TAX, "TDS", 100),
            (TAX, "TDS", -10),
            (TAX, "TDS Salary", 5),
        ),
        make_voucher(None, "2024-06-01", None, (TAX, " tds", -60)),
    )
    assert to_multiset(
        books.compute_tax_payable_balances(daybook_df).drop("company_number")
    ) == to_multiset(
        [("TDS", APRIL, 100, 10, 90), ("TDS", MAY, 0, 0, 90), ("TDS", JUNE, 0, 60, 30)]
    )


def test_duplicate_keys_conflict_only_when_values_differ(spark):
    master = [
        {"name": "A b", "tax_number": FIRM},
        {"name": "AB", "gstin": f"27{FIRM}1Z5"},
    ]
    cache = [
        {"ledger": "Rent!", "section": "194I"},
        {"ledger_norm": "rent"},
        {"ledger": "Tea"},
    ]
    rates = [{"section": "194C", "rate": "2"}, {"section": " 194C", "rate": "2.0"}]
    overrides = [
        {"vendor": "A", "applicable": "Yes"},
        {"vendor": "a ", "applicable": "yes"},
    ]
    tables = (
        make_df(spark, *pair)
        for pair in zip(schemas.RULE_TABLES, (master, cache, rates, overrides))
    )
    assert to_multiset(quality.find_rule_key_conflicts(*tables)) == to_multiset(
        [
            ("ledger_master", "ab", 2, False, 2),
            ("section_cache", "rent", 2, True, 2),
            ("section_rates", "194C", 2, False, 2),
            ("vendor_overrides", "a", 2, True, 2),
        ]
    )


def test_voucher_is_unbalanced_on_one_paisa_difference_or_null_amount(spark):
    amounts = [(1, "5"), (1, "-5"), (2, "5"), (2, "-5.01"), (3, None), (None, "1")]
    lines = [
        {"voucher_key": key, "amount": amount and Decimal(amount)}
        for key, amount in amounts
    ]
    assert to_multiset(
        quality.find_unbalanced_vouchers(make_daybook(spark, lines))
    ) == to_multiset(
        [(2, 2, 0, 5, Decimal("5.01"), Decimal("-0.01")), (3, 1, 1, 0, 0, 0)]
    )


def test_duplicate_bills_match_within_inclusive_seven_day_window(spark):
    bills = [
        ("01", "Alpha", 100),
        ("08", "ALPHA ", 100),
        ("16", "Alpha", 100),
        ("16", "Alpha", 101),
    ]
    daybook_df = make_daybook(
        spark,
        *(
            make_bill(key, f"2024-04-{day}", *rest)
            for key, (day, *rest) in enumerate(bills)
        ),
    )
    assert to_multiset(quality.find_duplicate_bills(daybook_df)) == to_multiset(
        [(1, "alpha", date(2024, 4, 8), 100, 0, 7)]
    )


def test_outliers_require_ten_lines_and_amount_over_thirty_times_median(spark):
    amounts_by_ledger = {"ten": [10] * 8 + [300, "-300.01"], "nine": [10] * 8 + [9999]}
    daybook_df = make_daybook(
        spark,
        *(
            make_bill(1, None, "A", amount, name)
            for name in amounts_by_ledger
            for amount in amounts_by_ledger[name]
        ),
    )
    assert to_multiset(quality.find_amount_outliers(daybook_df)) == to_multiset(
        [(10, 1, "A", "ten", Decimal("-300.01"), 10, 10)]
    )


def test_flags_pan_issues_and_groups_vendors_by_shared_pan(spark):
    entries = [
        ("A", FIRM, f"27{PERSON}1Z5"),
        ("B", PERSON.lower(), None),
        ("C", "12345", None),
        ("D", FIRM, None),
    ]
    entries += [("d", None, None), ("E", "EEEPE5555E", None)]
    master_df = make_df(
        spark,
        schemas.LEDGER_MASTER,
        [dict(zip(("name", "tax_number", "gstin"), row)) for row in entries],
    )
    assert to_multiset(identities.find_master_pan_issues(master_df)) == to_multiset(
        [
            (1, "gstin_differs", "A", FIRM),
            (3, "malformed", "C", "12345"),
            (4, "shadowed", "D", FIRM),
        ]
    )
    assert to_multiset(identities.group_vendor_identities(master_df)) == to_multiset(
        [("a", "a", 3, 2), ("b", "a", 3, 2), ("d", "a", 3, 2), ("e", "e", 1, 1)]
    )


def test_labels_each_line_quality_issue(spark):
    (valid_line,) = make_bill(1, "2024-04-01", "A", 5, year_from=APRIL)
    fields_by_issue = {
        "repeated_line": {},
        "missing_key": {"voucher_key": None},
        "missing_date": {"voucher_date": None},
        "missing_amount": {"amount": None},
        "missing_ledger": {"ledger": "\xa0"},
        "missing_group": {"ledger_group": ""},
        "outside_year": {"voucher_date": date(2024, 3, 31)},
        "group_spelling": {"ledger_group": EXPENSE.upper()},
    }
    checked_df = quality.with_line_issues(
        make_daybook(
            spark,
            [valid_line, *(valid_line | fields for fields in fields_by_issue.values())],
        )
    )
    assert [row.issues for row in checked_df.orderBy("seq").collect()] == [
        [],
        *([label] for label in fields_by_issue),
    ]


def test_frequent_party_share_threshold_is_inclusive(spark):
    parties = [
        "a",
        " A",
        "b",
        "c",
        "d",
        "e",
        "f",
        "g",
        "h",
        "i",
        None,
        " ",
        "Unassigned",
    ]
    daybook_df = make_df(
        spark, schemas.DAYBOOK, [{"party": party} for party in parties]
    )
    assert to_multiset(
        profiles.find_frequent_parties(daybook_df, Decimal("0.2"))
    ) == to_multiset([("A", 2, 10)])


def test_finds_all_duplicate_sections(spark):
    rates_df = make_df(
        spark,
        schemas.SECTION_RATES,
        [{"section": f"S{i % 60}"} for i in range(120)] + RATES,
    )
    assert to_multiset(rules.repeated_sections(rates_df)) == to_multiset(
        (f"S{i}", 2, 61 + i) for i in range(60)
    )


def test_daybook_streams_on_worked_example(spark, worked):
    assert to_multiset(streams.stream_booked_tax(spark, worked)) == to_multiset(
        [
            (APRIL, "Alpha", 1, 400, 0),
            (MAY, "Beta", 1, 6600, 0),
            (JUNE, "Gamma", 1, 250, 250),
        ]
    )
    assert to_multiset(streams.stream_vendor_totals(spark, worked)) == to_multiset(
        [
            ("Alpha", "194C", 2, 50000, 50000),
            ("Beta", "194C", 1, Decimal("30000.50"), Decimal("69999.50")),
            ("Beta", "194J", 1, 60000, -10000),
            ("Gamma", "194D", 1, 1000, -1000),
        ]
    )
    assert to_multiset(streams.stream_threshold_alerts(spark, worked)) == to_multiset(
        [("Beta", "194J", 6, 3, 60000, 50000)]
    )
    assert to_multiset(streams.stream_new_ledgers(spark, worked)) == to_multiset(
        [("tea", "Tea", 10)]
    )


def test_change_feed_streams(spark, tmp_path):
    def make_version(key, alter_id, day, fetched_day, event="Altered"):
        metadata = {
            "updated_date": JULY,
            "fetched_at": datetime(2024, 7, fetched_day, 23, tzinfo=UTC),
        }
        return make_bill(
            key,
            day,
            "Alpha",
            10 * alter_id,
            alter_id=alter_id,
            last_event=event,
            seq=10 * key + alter_id,
            **metadata,
        )

    changes = make_version(1, 2, "2024-06-30", 2) * 2 + make_version(
        1, 1, "2024-06-30", 3
    )
    changes += make_version(2, 1, "2024-07-01", 9) + make_version(
        2, 2, "2024-04-01", 1, "Deleted"
    )
    write_table(tmp_path, schemas.DAYBOOK_CHANGES, changes)
    stream_versions = streams.stream_voucher_versions
    stream_backdated = streams.stream_backdated_changes
    assert to_multiset(stream_versions(spark, str(tmp_path))) == to_multiset(
        [(1, 2, 2, False, 1, 20), (2, 2, 2, True, 0, 0)]
    )
    assert to_multiset(stream_backdated(spark, str(tmp_path))) == to_multiset(
        [(JULY, APRIL, 3, 1, 1)]
    )
