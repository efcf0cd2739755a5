"""Small test tables in which nearly every row is an edge case.

All data is synthetic, including the malformed replies and the mistyped names and IDs.
"""

import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal

from katauti import schemas
from tests.builders import RETURN_HEADER, return_blocks, write_table

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE = "\N{IDEOGRAPHIC SPACE}"
MINUS = "\N{MINUS SIGN}"

VENDORS = [
    *(
        "Alpha",
        "Alpha",
        "Alpha",
        "alpha",
        f" ALPHA{NO_BREAK}",
        "Al pha",
        "Beta & Co",
        "Beta &Co",
    ),
    *(
        "Bêta & Co",
        "Gämma",
        "Gamma",
        "Gmma",
        "डेल्टा",
        "डेल्ट",
        'Eps, "E"',
        "Zeta\nLtd",
        "Eta",
    ),
    *(
        "Theta",
        "x",
        "\N{TEACUP WITHOUT HANDLE} Tea",
        "Unassigned",
        " Unassigned",
        "NA",
        "",
        WIDE,
        None,
    ),
]
LEDGERS = [
    *(
        "Goods",
        "Goods",
        "GOODS!",
        "Freight",
        f"freight{NO_BREAK}",
        "Legal Fees",
        "Legal - Fees",
        "Rent",
        "Wages",
    ),
    *(
        "Cover",
        "Tea",
        "Shop rent main road",
        "Main road shop rent due",
        "Road hire work",
        "Rental",
        "New Fees",
    ),
    *("Fees fees legal", "Lower goods", "Odd one", "किराया", "--", "", None),
]
TAX_LEDGERS = [
    "TDS Due",
    " tds due",
    "TDS 192B",
    "TDS-192",
    "TDS_192",
    "TDS é192",
    "TDS on Salary",
    "GST",
    None,
]
GROUPS = [
    *(
        "Direct Expenses",
        "Indirect Expenses",
        "Purchase Accounts",
        "Fixed Assets",
        "direct expenses",
        "Fixed Assets ",
    ),
    *(
        "Sundry Creditors",
        f"SUNDRY CREDITORS{WIDE}",
        "Unsecured Loans",
        "Duties & Taxes",
        "Duties & Taxes",
    ),
    *("\tduties & taxes", "Duties  & Taxes", "Bank Accounts", " ", None),
]
AMOUNTS = "0 -0.01 400 400 -400 -1000.05 -30000 -30000 -2600000 1900000 -123456789012.34".split()
DATES = [
    *map(
        date.fromisoformat,
        "2024-03-31 2024-04-01 2024-04-08 2024-04-16 2024-08-05 1924-04-02".split(),
    ),
    None,
]
PANS = [
    "AAAPA1111A",
    " aaapa1111a ",
    "BBBCB2222B",
    "CCCPC3333C",
    "DDDFD4444D",
    "1234",
    "APPLIED",
    "१२३४",
    "",
    None,
]
GSTINS = [
    "27BBBCB2222B1Z5",
    " 27cccpc3333c",
    "27EEECE5555",
    "27FFFCF6666F1Z5",
    None,
    None,
    None,
]
NARRATIONS = [
    None,
    "",
    " ",
    "NA",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf\r",
    "a\\b\\",
    "#hash",
    '""',
    "\\N",
    "é" * 9000,
]
SECTIONS = {
    **{
        "Goods": "194Q",
        "Lower goods": "194q",
        "Freight": "194C",
        "Legal Fees": "194J",
        "Rent": "194I",
    },
    **{
        "Wages": " 192",
        "Cover": "194D",
        "Tea": " ",
        "Odd one": "NONE",
        "Shop rent main road": "na",
        None: "194C",
    },
}
RATES = [
    ("194C", "9", "9", "1", None),
    (f"{NO_BREAK}194C", "2", " 1 ", "100000", "30000"),
    ("194J", "10.00005", "7.5", "9000000", "1000.05"),
    ("194Q", "0.1", "+0.1", "4000000.005", "n/a"),
    ("194I", "1000", "-2", "6,00,000", "400.50"),
    ("194q", "1e2", ".5", "5.", ""),
    (" ", "1", "1", "1", "1"),
]


def _generate_daybook_lines(choice, num_lines, voucher_keys):
    for _ in range(num_lines):
        group = choice(GROUPS)
        group_lower = (group or "").lower()
        ledgers = (
            TAX_LEDGERS
            if "tax" in group_lower
            else VENDORS if "cred" in group_lower or "loan" in group_lower else LEDGERS
        )
        amount = choice([*AMOUNTS, None])
        yield {
            "voucher_key": choice([choice(voucher_keys)] * 8 + [7, None]),
            "alter_id": choice([1, 2, 3, None]),
            "voucher_date": choice(DATES),
            "voucher_type": choice(["Journal", "Payment", None]),
            "ledger": choice(ledgers),
            "amount": amount and Decimal(amount),
            "ledger_group": group,
            "party": choice([choice(VENDORS), choice(VENDORS), None]),
            "narration": choice(NARRATIONS),
            "last_event": choice(["Altered"] * 6 + ["Deleted", "deleted", None]),
            "updated_date": choice(DATES),
            "year_from": choice([date(2024, 4, 1), None]),
            "year_to": choice([date(2024, 6, 30), None]),
            "company_number": choice(["01", "", None]),
        }


def _generate_return_blocks(choice, source, num_blocks):
    def make_row(header):
        invalid_dates = ["31-02-2024", "1-4-24", "1-1-0000", "TOTAL", None]
        values = {
            RETURN_HEADER[0]: choice(["1-4-2024", " 05-08-2024"] * 8 + invalid_dates),
            RETURN_HEADER[1]: choice(
                ["30,000", "1,23,456.505", f"{MINUS}1,000"] * 4
                + ["(5)", "1e3", "9" * 17, ""]
            ),
            RETURN_HEADER[2]: choice(
                ["400", "400.00", "-400", "+300", "0"] * 3 + ["nil"]
            ),
            RETURN_HEADER[3]: choice(["007", "7", None]),
            RETURN_HEADER[4]: choice(
                ["7-5-2024", "08-05-2024", "01-03-2024", "1-1-2025", "pending", ""]
            ),
        }
        detail_row = [values.get((name or "").strip(), "x") for name in header]
        banner = f"{choice(VENDORS) or ''}{choice([':', ' : ', ':a:', ' \n:\n'])}{choice(PANS[:6])}"
        return choice(
            [detail_row] * 9
            + [[banner, f" {banner}"]] * 3
            + [[banner], detail_row[:3], [], None, [None, ""]]
        )

    def make_table():
        header = choice(
            [RETURN_HEADER] * 4
            + [
                [*RETURN_HEADER, None, f" {RETURN_HEADER[2]}"],
                RETURN_HEADER[:4],
                RETURN_HEADER[::-1],
            ]
            + [["Date of Payment", *RETURN_HEADER[1:]], []]
        )
        return [header, *(make_row(header) for _ in range(choice([0, 4, 15])))]

    paragraphs = [
        "194C - Works",
        " 194j-Fees",
        f"194Q{NO_BREAK}- Goods",
        "194IA - Land",
        "194-I",
        "Note",
        "",
        None,
    ]
    return return_blocks(
        source,
        *(
            choice([make_table(), make_table(), choice(paragraphs)])
            for _ in range(num_blocks)
        ),
    )


def _generate_classifier_calls(choice):
    for batch_id in range(24):
        requested_ledgers = [choice(LEDGERS) for _ in range(choice([0, 3, 6]))]
        values = [
            "194C",
            "194Q",
            "194J ",
            " ",
            192,
            None,
            1.5,
            True,
            ["194C"],
            {"a": 1},
        ]
        reply = json.dumps(
            {
                choice([name, name.upper()]): choice(values)
                for name in [*requested_ledgers, *requested_ledgers, "Stray"]
                if name
            }
        )
        variants = [
            f"\n{reply} ",
            reply[:-1],
            f"```{reply}```",
            f"[{reply}]",
            f"{reply} done",
            "{}",
            None,
        ]
        reply = choice([reply] * 4 + variants)
        yield from [
            {"batch_id": batch_id, "asked": requested_ledgers, "reply": reply}
        ] * choice([1, 2])


def write_edge_case_tables(folder, seed=1):
    rng = random.Random(seed)
    choice = rng.choice

    def write_shuffled(table, rows):
        """Write the rows in random order, with non-contiguous ``seq`` values."""
        rows = [{"seq": 3 * i - 50, **row} for i, row in enumerate(rows)]
        write_table(folder, table, rng.sample(rows, len(rows)))

    voucher_keys = [*range(-5, 260), 2**63 - 1, -(2**63)]
    lines = list(_generate_daybook_lines(choice, 900, voucher_keys))
    write_shuffled(schemas.DAYBOOK, lines + lines[:40:2] + lines[:4])
    fetch_times = datetime(2024, 4, 2, 23, 30, tzinfo=UTC), datetime(
        2024, 4, 3, 0, 30, tzinfo=UTC
    )
    changes = [
        {
            **line,
            "seq": i,
            "alter_id": choice([2, 4, 4, 4, None]),
            "fetched_at": fetch_times[i % 2],
        }
        for i, line in enumerate(_generate_daybook_lines(choice, 200, range(230, 280)))
    ]
    write_shuffled(schemas.DAYBOOK_CHANGES, changes + changes[::5])
    names = [*VENDORS[3:8], *VENDORS[9::2], None]
    master = [
        {"name": choice(names), "tax_number": choice(PANS), "gstin": choice(GSTINS)}
        for _ in range(30)
    ]
    write_shuffled(schemas.LEDGER_MASTER, master)
    cache = [
        {"ledger": "Freight", "section": "194H"},
        {"ledger": "Moved", "section": "194C", "ledger_norm": "rental"},
    ]
    write_shuffled(
        schemas.SECTION_CACHE,
        cache
        + [{"ledger": name, "section": section} for name, section in SECTIONS.items()],
    )
    write_shuffled(
        schemas.SECTION_RATES,
        (
            dict(zip(schemas.SECTION_RATES.columns[1:], rate, strict=True))
            for rate in RATES
        ),
    )
    override_values = {
        "applicable": [" yes", "NO", "Check", None],
        "section": [None, " ", " 194Q", "NA"],
        "reason": [" Why ", ""],
    }
    write_shuffled(
        schemas.VENDOR_OVERRIDES,
        (
            {
                "vendor": choice(VENDORS[5:]),
                **{name: choice(values) for name, values in override_values.items()},
            }
            for _ in range(9)
        ),
    )
    keywords = {
        "hire work": " 194C ",
        "RENT": "194I",
        "fees": None,
        "--": "194C",
        None: "194J",
        "rent": "X",
    }.items()
    write_shuffled(
        schemas.SECTION_KEYWORDS,
        ({"keyword": keyword, "section": section} for keyword, section in keywords),
    )
    write_shuffled(schemas.CLASSIFIER_REPLIES, _generate_classifier_calls(choice))
    write_shuffled(
        schemas.RETURN_BLOCKS,
        _generate_return_blocks(choice, "long", 90)
        + _generate_return_blocks(choice, "é", 20)
        + _generate_return_blocks(choice, "", 10),
    )
    return str(folder)


def write_empty_tables(folder):
    tables = (
        schemas.DAYBOOK,
        schemas.DAYBOOK_CHANGES,
        schemas.RETURN_BLOCKS,
        *schemas.RULE_TABLES,
    )
    for table in (*tables, schemas.SECTION_KEYWORDS, schemas.CLASSIFIER_REPLIES):
        write_table(folder, table, [])
    for name in ("export_workbooks", "return_documents", "rule_files"):
        write_table(folder, schemas.FILES, [], name)
    return str(folder)
