"""Tests for ingesting workbooks, Word documents and rule files. The corrupt files are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from katauti import schemas
from katauti.errors import MissingInputError, SchemaError
from katauti.plans import ingest, results, steps
from katauti.sources.inputs import AuditInputs, read_input
from tests.builders import (
    RETURN_HEADER,
    to_multiset,
    body_xml,
    make_docx,
    paragraph_xml,
    sheet_xml,
    write_files,
    make_xlsx,
)
from tests.worked_example import RETURN_CONTENT

HEADERS = [
    "$Amount",
    "$Key",
    "$Date",
    "Extra",
    "$LedgerName",
    "$Led_Group",
    "$Party_LedName",
]


def get_unusable_file_statuses(result, table_name):
    return {
        row.path or row.book: row.status
        for row in result[f"{table_name}_{results.UNUSABLE_FILES}"].collect()
    }


def test_daybook_ingestion_casts_cells_and_reports_unusable_files(
    spark, tmp_path, output
):
    rows = [
        HEADERS,
        [-10.005, 1, 45383.75, None, " Tea & <Co> "],
        ["see note", 2.5, "2024-02-30", None, ""],
        [],
        ["1.2E3", "3.0", "2024-04-02"],
        [1e30, 1e30, 1e9, "only here"],
    ]
    sparse_row = '<row r="9"><c r="E9" t="s"><v>0</v></c><c r="G9" t="str"><f>A1</f><v>Sum</v></c></row>'
    shared_strings = (
        "<si><r><t>Two </t></r><r><t>runs_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    )
    valid_xlsx = make_xlsx(
        {"Notes": sheet_xml([["other"]]), "Sheet1": sheet_xml(rows) + sparse_row},
        shared_strings,
    )
    files = {
        "a+b 100%/export.XLSX": valid_xlsx,
        "a+b 100%/ledger.xlsx": valid_xlsx,
        "cut/daybook.xlsx": valid_xlsx[:200],
        "torn/daybook.xlsx": make_xlsx({"Export": sheet_xml(rows) + "<row>"}),
        "headless/daybook.xlsx": make_xlsx({"Export": sheet_xml([[], *rows])}),
        "respelled/daybook.xlsx": make_xlsx(
            {"Export": sheet_xml([[header.lower() for header in HEADERS]])}
        ),
    }
    result = ingest.ingest_daybooks(
        spark, write_files(tmp_path / "my books", files), output
    )
    daybook_df = result["daybook"]
    assert to_multiset(
        daybook_df.select(
            "seq", "voucher_key", "voucher_date", "amount", "ledger", "party"
        )
    ) == to_multiset(
        [
            (2, 1, date(2024, 4, 1), Decimal("-10.01"), " Tea & <Co> ", None),
            (3, None, None, None, None, None),
            (5, 3, date(2024, 4, 2), 1200, None, None),
            (6, None, None, None, None, None),
            (9, None, None, None, "Two runs\r", "Sum"),
        ]
    )
    assert set(daybook_df.select("path", "book", "narration").collect()) == {
        ("a+b 100%/export.XLSX", "a+b 100%", "")
    }
    assert get_unusable_file_statuses(result, "daybook") == {
        "cut/daybook.xlsx": "unreadable",
        "torn/daybook.xlsx": "unreadable",
        "headless/daybook.xlsx": "bad_header",
        "respelled/daybook.xlsx": "bad_header",
    }


def test_ledger_header_matching_ignores_case_and_surrounding_whitespace(
    spark, tmp_path, output
):
    rows = [
        [" $partygstin ", "$NAME", "$IncomeTaxNumber", "Other"],
        [None, " Alpha", 1234],
        [None, None, None, "x"],
    ]
    folder = write_files(
        tmp_path / "in", {"one/ledger.xlsx": make_xlsx({"Export": sheet_xml(rows)})}
    )
    ledger_df = ingest.ingest_ledger_masters(spark, folder, output)["ledger_master"]
    assert to_multiset(ledger_df.drop("path")) == to_multiset(
        [("one", 2, " Alpha", "1234", None), ("one", 3, None, None, None)]
    )


def test_word_files_are_split_into_blocks_in_document_order(spark, tmp_path, output):
    def cell_xml(text, properties=""):
        return f"<tc><tcPr>{properties}</tcPr>{paragraph_xml(text)}</tc>"

    heading = "<p><pPr><tabs><tab/></tabs></pPr><r><t> a</t><tab/></r><hyperlink><r><br/><t>b </t></r></hyperlink></p>"
    grid_span = '<gridSpan w:val="2"/>'
    vmerge_start = '<vMerge w:val="restart"/>'
    vmerge_continue = "<vMerge/>"
    table = (
        f"<tbl><tr>{cell_xml('wide', grid_span)}{cell_xml('tall', vmerge_start)}</tr>"
        f"<tr>{cell_xml('x')}{cell_xml('y')}{cell_xml('', vmerge_continue)}</tr>"
        f"<tr><tc>{body_xml('one', [['nested']], 'two')}</tc></tr></tbl>"
    )
    folder = write_files(
        tmp_path / "in",
        {"b/q1.docx": make_docx(f"{heading}<p/>{table}<sectPr/>"), "b/q2.docx": b"PK"},
    )
    result = ingest.scan_return_blocks(spark, folder, output)
    assert to_multiset(result["return_blocks"].drop("source")) == to_multiset(
        [
            (0, 0, "paragraph", "a\t\nb", None),
            (1, 0, "paragraph", "", None),
            (2, 0, "table_row", None, ["wide", "wide", "tall"]),
            (2, 1, "table_row", None, ["x", "y", "tall"]),
            (2, 2, "table_row", None, ["one\ntwo"]),
        ]
    )
    assert get_unusable_file_statuses(result, "return_blocks") == {
        "b/q2.docx": "unreadable"
    }


def test_parser_state_does_not_leak_between_return_documents(spark, tmp_path, output):
    valid_docx = make_docx(body_xml(*RETURN_CONTENT))
    orphan_table = [
        RETURN_HEADER,
        ["1-4-2024", "1", "1", "", ""],
        ["soon", "1", "1", "", ""],
    ]
    docx_without_banner = make_docx(body_xml(orphan_table, "194H - x", orphan_table))
    files = {
        "b/1.docx": valid_docx,
        "b/2.docx": docx_without_banner,
        "b/3.docx": valid_docx,
        "b/4.docx": b"?",
    }
    result = steps.run_return_parsing(
        spark, AuditInputs(return_documents=write_files(tmp_path / "in", files)), output
    )
    filed_df = result[results.FILED]
    assert dict(filed_df.groupBy("source").count().collect()) == {
        "b/1.docx": 3,
        "b/2.docx": 1,
        "b/3.docx": 3,
    }
    assert filed_df.where("source = 'b/2.docx'").select(
        "section", "vendor"
    ).first() == ("194H", None)
    assert [row.reason for row in result[results.REJECTED_ROWS].collect()] == [
        "bad_date"
    ]
    assert [row.path for row in result[results.UNUSABLE_FILES].collect()] == [
        "b/4.docx"
    ]


def test_rule_ingestion_preserves_raw_text_and_row_order(spark, tmp_path, output):
    files = {
        "a/rates.csv": b"Limit 2,Section,Rate,Rate for individual,Limit 1\r\n,NA, 2 ,1,5\r\n",
        "a/cache.csv": '\N{BOM}Ledger,TDS Section\n\n"x, ""y""\r\nz",194C\n,\nshort\n'.encode(),
        "a/overrides.csv": b"Vendor\n",
        "b/cache.csv": b"Ledger,TDS Section\n\xff,194C\n",
        "b/overrides.csv": b"vendor\nAlpha\n",
    }
    result = ingest.ingest_rules(spark, write_files(tmp_path / "in", files), output)
    assert to_multiset(
        result["rules"].select(
            "kind", "seq", "section", "rate", "limit2", "ledger", "ledger_norm"
        )
    ) == to_multiset(
        [
            ("rates", 1, "NA", " 2 ", None, None, None),
            ("cache", 1, "194C", None, None, 'x, "y"\r\nz', None),
            ("cache", 2, None, None, None, None, None),
            ("cache", 3, None, None, None, "short", None),
        ]
    )
    assert get_unusable_file_statuses(result, "rules") == {
        "b/cache.csv": "unreadable",
        "b/overrides.csv": "bad_header",
        "b": "missing",
    }


def test_missing_folder_or_malformed_single_input_raises(spark, tmp_path, output):
    with pytest.raises(MissingInputError):
        ingest.ingest_daybooks(spark, str(tmp_path / "nowhere"), output)
    folder = write_files(tmp_path / "in", {"mine.csv": b"Section\n194C\n"})
    with pytest.raises(SchemaError, match="lacks Rate"):
        read_input(spark, schemas.SECTION_RATES, f"{folder}/mine.csv")
