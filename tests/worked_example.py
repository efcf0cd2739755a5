"""Synthetic test data: a book with six vouchers and one tax return, small enough to audit by hand."""

from katauti import schemas
from tests.builders import (
    RETURN_HEADER,
    body_xml,
    make_docx,
    make_export_csv,
    make_export_workbook,
    return_blocks,
    make_voucher,
    write_table,
)

EXPENSE = "Indirect Expenses"
CREDITOR = "Sundry Creditors"
TAX = "Duties & Taxes"


def _make_journal_voucher(voucher_key, voucher_date, party, *postings):
    return make_voucher(
        voucher_key, voucher_date, party, *postings, voucher_type="Journal", alter_id=1
    )


DAYBOOK = [
    *_make_journal_voucher(
        1,
        "2024-04-10",
        "Alpha",
        (EXPENSE, "Freight", -40000),
        (CREDITOR, "Alpha", 39600),
        (TAX, "TDS", 400),
    ),
    *_make_journal_voucher(
        2, "2024-04-20", None, (EXPENSE, "Freight", -10000), (CREDITOR, "Alpha", 10000)
    ),
    *_make_journal_voucher(
        3,
        "2024-05-05",
        "Beta",
        (EXPENSE, "Legal Fees", -60000),
        (EXPENSE, "Freight", "-30000.50"),
    ),
    *_make_journal_voucher(
        3, "2024-05-05", "Beta", (CREDITOR, "Beta", "83400.50"), (TAX, "TDS", 6600)
    ),
    *_make_journal_voucher(
        4,
        "2024-05-15",
        None,
        (EXPENSE, "Tea", -500),
        ("Cash-in-Hand", "Cash", 490),
        (TAX, "TDS", 10),
    ),
    *_make_journal_voucher(
        5, "2024-06-01", "Gamma", (CREDITOR, "Gamma", -250), (TAX, "TDS", 250)
    ),
    *_make_journal_voucher(
        6,
        "2024-07-01",
        "Gamma",
        (EXPENSE, "Cover", -1000),
        (CREDITOR, "Gamma", 600),
        (CREDITOR, "Gamma", 400),
    ),
]
LEDGER_MASTER_ROWS = [
    {"name": "Alpha", "tax_number": "AAAPA1111A"},
    {"name": "Beta", "gstin": "27BBBCB2222B1Z5"},
    {"name": "Gamma"},
]
CACHE = [
    {"ledger": "Freight", "section": "194C"},
    {"ledger": "Legal Fees", "section": "194J"},
    {"ledger": "Cover", "section": "194D"},
]
RATES = [
    {
        "section": "194C",
        "rate": "2",
        "rate_individual": "1",
        "limit1": "100000",
        "limit2": "30000",
    },
    {"section": "194J", "rate": "10", "rate_individual": "10", "limit1": "50000"},
    {"section": "194Q", "rate": "0.1", "rate_individual": "0.1", "limit1": "5000000"},
]


def _make_deduction_table(vendor_header, *cells):
    return [
        RETURN_HEADER,
        [vendor_header] * 5,
        list(cells),
        ["Total", *cells[1:3], "", ""],
    ]


RETURN_CONTENT = (
    "194C - Contracts",
    _make_deduction_table(
        "Alpha : AAAPA1111A", "10-04-2024", "40,000.00", "400.00", "00011", "07-05-2024"
    ),
    "194j - Fees",
    _make_deduction_table(
        "Beta LLP : BBBCB2222B",
        "5-5-2024",
        "60,000.00",
        "6,000.00",
        "00012",
        "07-06-2024",
    ),
    "194I - Rent",
    _make_deduction_table(
        "Delta : DDDFD4444D",
        "31-05-2024",
        "7,00,000.00",
        "70,000.00",
        "00013",
        "08-06-2024",
    ),
)


def write_worked_example(folder):
    write_table(folder, schemas.DAYBOOK, DAYBOOK)
    write_table(folder, schemas.LEDGER_MASTER, LEDGER_MASTER_ROWS)
    write_table(folder, schemas.SECTION_CACHE, CACHE)
    write_table(folder, schemas.SECTION_RATES, RATES)
    write_table(
        folder, schemas.RETURN_BLOCKS, return_blocks("q1.docx", *RETURN_CONTENT)
    )
    return str(folder)


def book_files(book, daybook=DAYBOOK):
    """Return the example book's export files as a mapping of relative path to file content."""
    lines = [
        {**line, "voucher_date": line["voucher_date"].isoformat()} for line in daybook
    ]
    return {
        f"{book}/Daybook.xlsx": make_export_workbook(schemas.DAYBOOK, lines),
        f"{book}/Ledger.xlsx": make_export_workbook(
            schemas.LEDGER_MASTER, LEDGER_MASTER_ROWS
        ),
        f"{book}/cache.csv": make_export_csv(schemas.SECTION_CACHE, CACHE),
        f"{book}/rates.csv": make_export_csv(schemas.SECTION_RATES, RATES),
        f"{book}/return 1.docx": make_docx(body_xml(*RETURN_CONTENT)),
    }
