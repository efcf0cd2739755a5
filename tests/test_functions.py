from datetime import date
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from katauti.functions import accounts, dates, money, pan, text
from katauti.operators.returns import section_heading, vendor_banner


def assert_column_function(
    spark, function, cases, data_type="string", column_name="value"
):
    df = spark.createDataFrame(
        [(value,) for value in cases], f"{column_name} {data_type}"
    )
    assert dict(df.select(column_name, function(col(column_name))).collect()) == cases


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text(text.WHITE_SPACE + "aZ9~!-/é\x00\x1c\N{ZERO WIDTH SPACE}क", max_size=8),
        min_size=40,
    )
)
def test_name_normalisation_matches_python_reference(spark, names):
    def expected_values(name):
        stripped = name.strip(text.WHITE_SPACE)
        ascii_chars = (
            " " if c in text.WHITE_SPACE else c if c.isascii() and c.isalnum() else ""
            for c in name.lower()
        )
        return (
            stripped,
            not stripped,
            stripped.lower().replace(" ", ""),
            " ".join("".join(ascii_chars).split()),
        )

    functions = text.strip, text.is_blank, text.party_key, text.ledger_key
    assert_column_function(
        spark,
        lambda column: struct(*(fn(column) for fn in functions)),
        {name: expected_values(name) for name in names},
    )


def test_ledger_key(spark):
    assert_column_function(
        spark,
        text.ledger_key,
        {"Fix & Mend A/c": "fix mend ac", "किराया": "", None: None},
    )


def test_round_away_differs_from_ceiling(spark):
    cases = {"0": 0, "1": 1, "1.00005": 1, "1.0001": 2, "-1.2": -2, "-1.00005": -1}
    assert_column_function(
        spark,
        money.round_away,
        {Decimal(amount): tax for amount, tax in cases.items()},
        "decimal(20,8)",
    )


def test_tax_on_maximum_amount_is_exact(spark):
    rate = lit(Decimal("999.9999"))
    cases = {Decimal("9999999999999999.99"): 99999990000000000}
    assert_column_function(
        spark,
        lambda amount: money.round_away(money.percent_of(amount, rate)),
        cases,
        "decimal(18,2)",
    )


def test_parse_amount(spark):
    valid_cases = {
        "1,23,456.50": Decimal("123456.50"),
        "\N{MINUS SIGN}1,000": -1000,
        "-0.005": Decimal("-0.01"),
    }
    assert_column_function(
        spark,
        money.parse_amount,
        valid_cases | dict.fromkeys(["", "(5)", "1e3", ".5", "5.", "5\n", "9" * 17]),
    )


def test_short_amount_formats_with_one_or_two_decimals(spark):
    cases = {
        Decimal(35000): "35000.0",
        Decimal("10.50"): "10.5",
        Decimal("10.25"): "10.25",
        Decimal(0): "0.0",
    }
    assert_column_function(spark, money.short_amount, cases, "decimal(18,2)")


def test_parse_payment_date(spark):
    invalid_cases = dict.fromkeys(
        ["31-02-2024", "01/04/2024", "01-04-24", "1-1-0000", "1-4-2024 x"]
    )
    assert_column_function(
        spark, dates.parse_payment_date, {"1-4-2024": date(2024, 4, 1), **invalid_cases}
    )


def test_fiscal_year_and_deposit_due_date_at_april_boundary(spark):
    march, april = date(2025, 3, 31), date(2025, 4, 1)
    assert_column_function(spark, dates.fiscal_year, {march: 2024, april: 2025}, "date")
    assert_column_function(
        spark,
        dates.deposit_due_date,
        {march: date(2025, 4, 30), april: date(2025, 5, 7)},
        "date",
    )


def test_parses_section_headings_and_vendor_banners(spark):
    assert_column_function(
        spark,
        section_heading,
        {"194c - x": "194C", "194-I": "194", "194IA - x": None, "x 194C -": None},
    )
    valid_banners = {
        "A: B :AAAPA1111A": ("A: B", "AAAPA1111A"),
        ":AAAPA1111A": (None, "AAAPA1111A"),
    }
    assert_column_function(
        spark,
        vendor_banner,
        valid_banners
        | dict.fromkeys(["A\nB : AAAPA1111A", "A : aaapa1111a", "A : AAAPA1111A."]),
    )


def test_is_tax_line(spark):
    cases = {
        "tds on rent": True,
        "TDS 192B": True,
        "TDS192": True,
        "TDS on Salary": False,
        "TDS-192": False,
    }
    lines_df = spark.createDataFrame(
        [(name, " duties & TAXES") for name in cases],
        "ledger string, ledger_group string",
    )
    assert dict(lines_df.select("ledger", accounts.is_tax_line()).collect()) == cases


def test_pan_detection_and_extraction(spark):
    assert_column_function(
        spark,
        pan.could_be_pan,
        {"1234": True, "a1b2c3d4": True, "APPLIED123": False, "१२३४": False},
    )
    assert_column_function(
        spark, pan.embedded_pan, {" 27BBBCB2222B": "BBBCB2222B", "27BBBCB2222": None}
    )
