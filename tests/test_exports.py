import csv
import zipfile
from pathlib import Path
from xml.etree import ElementTree

from pyspark.sql import functions as F

from katauti.operators.rules import cached_sections
from katauti.plans import exports
from katauti.plans.book_folders import Books
from katauti.queries import audits
from katauti.queries.dataset import Dataset
from katauti.schemas import SECTION_CACHE
from katauti.sinks.csv_reports import write_csv_report
from katauti.sinks.workbooks import Sheet, write_workbooks
from katauti.sources.formats.grids import SPREADSHEET_NS, iter_sheet_rows
from katauti.sources.inputs import read_input
from tests.awkward import NARRATIONS
from tests.builders import to_multiset, make_df, write_files
from tests.worked_example import book_files

# Synthetic strings that commonly break file writers.
EDGE_CASE_STRINGS = [
    *NARRATIONS,
    "\x00",
    "\N{BOM}x",
    "_x0041_",
    "=1+1",
    "<&>",
    '"',
    '\\"',
    "\n",
    "a,",
    "null",
    "x" * 40_000,
]


def test_csv_report_round_trips_text_in_order_and_overwrites_previous_output(
    spark, output, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (position, text, text) for position, text in enumerate(EDGE_CASE_STRINGS * 5)
    ]
    report_df = spark.createDataFrame(
        rows[::-1], "position bigint, vendor string, narration string"
    )
    write_csv_report(report_df.union(report_df), output, ["position"])
    assert to_multiset(
        write_csv_report(report_df, output, ["position"])
    ) == to_multiset(rows)

    part_files = sorted(Path(output).glob("*.csv"))
    records = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += [
                (int(record["position"]), record["narration"])
                for record in csv.DictReader(csv_file)
            ]
    assert len(part_files) > 1
    assert records == [(position, text or "") for position, text, _ in rows]


def test_workbook_cells_preserve_text_and_types(spark, output):
    texts = [text for text in EDGE_CASE_STRINGS if text]
    rows = [
        ("../a b", position, text, 5, None, True)
        for position, text in enumerate(texts, 1)
    ]
    sheet_df = spark.createDataFrame(
        rows, "book string, position int, text string, tax int, gap int, flag boolean"
    )
    (written_file,) = write_workbooks(
        sheet_df.limit(1), {"A & B": Sheet(sheet_df, sheet_df.columns[2:])}, output
    ).collect()
    path = Path(output) / written_file.path
    assert list(Path(output).iterdir()) == [path]

    header, *data_rows = (
        cells for _, cells in iter_sheet_rows(path.read_bytes(), "A & B")
    )
    assert list(header.values()) == ["text", "tax", "gap", "flag"]
    assert data_rows == [{1: text, 2: "5", 4: "1"} for text in texts]
    with zipfile.ZipFile(path) as archive:
        xml_parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    last_row = xml_parts["xl/worksheets/sheet1.xml"].find(f"{SPREADSHEET_NS}sheetData")[
        -1
    ]
    assert [cell.get("t") for cell in last_row] == ["inlineStr", "n", "b"]


def test_long_report_is_split_across_workbooks_and_empty_report_still_writes_a_file(
    spark, tmp_path, output
):
    report_df = Books.load(
        spark, write_files(tmp_path / "in", book_files("long"))
    ).books_report
    books_df = spark.createDataFrame([("long",), ("quiet",)], "book string")
    result = exports.export_workbooks(
        exports.BOOKS_WORKBOOK, books_df, report_df, output, rows_per_sheet=2
    )
    assert result.figures == {"files": 4, "further_volumes": 2}
    assert to_multiset(result[exports.BOOKS_WORKBOOK.totals_table]) == to_multiset(
        [
            ("long", "Month-wise Reco", 5, 7001, 13850, -6849),
            ("long", "Vendor-wise Summary", 3, 7001, 13850, -6849),
            ("quiet", "Month-wise Reco", 0, 0, 0, 0),
            ("quiet", "Vendor-wise Summary", 0, 0, 0, 0),
        ]
    )

    filtered_df = report_df.where("vendor = 'Alpha'")
    exports.export_workbooks(
        exports.BOOKS_WORKBOOK,
        books_df.where("book = 'long'"),
        filtered_df,
        output,
        rows_per_sheet=2,
    )
    files = (Path(output) / exports.BOOKS_WORKBOOK.name).glob("*.xlsx")
    assert {
        path.stem: len(list(iter_sheet_rows(path.read_bytes(), "Month-wise Reco")))
        for path in files
    } == {
        "book-long": 2,
        "book-long+1": 0,
        "book-long+2": 0,
        "book-quiet": 1,
    }


def test_exported_cache_can_be_reloaded_as_input(spark, output, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    entries = [
        {"ledger": f"Item {i % 7}", "section": f"S{i}", "in_use": "Yes"}
        for i in range(70)
    ]
    exports.export_section_cache(make_df(spark, SECTION_CACHE, entries), output)
    assert len(list(Path(output, exports.CACHE_CSV).glob("*.csv"))) > 1
    reloaded_df = read_input(spark, SECTION_CACHE, f"{output}/{exports.CACHE_CSV}")
    assert to_multiset(cached_sections(reloaded_df)) == to_multiset(
        (f"item {i}", f"S{63 + i}") for i in range(7)
    )


def test_totals_of_both_workbook_sheets_match_filing_report(spark, small):
    report_df = Books.load(
        spark, Dataset(spark, small).book_files
    ).filing_report.fillna(0)
    totals = (
        report_df.groupBy("book")
        .agg(*map(F.sum, ("calculated", "booked", "filed")))
        .collect()
    )
    assert totals
    assert to_multiset(
        audits.export_book_workbooks(spark, small).drop("sheet", "data_rows")
    ) == to_multiset(totals * 2)
