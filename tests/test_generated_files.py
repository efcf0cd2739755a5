"""Tests comparing the ingestion jobs on generated files with a reference reader that loads each file into memory."""

import csv
import io
import re
import zipfile
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

import pyarrow.parquet as pq

from katauti import schemas
from katauti.plans.ingest import LINE_COLUMNS
from katauti.queries import ingestion
from tests.builders import to_multiset


def iter_archives(folder, table_name, kind):
    for file in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist():
        if file["kind"] == kind and zipfile.is_zipfile(io.BytesIO(file["content"])):
            yield file, zipfile.ZipFile(io.BytesIO(file["content"]))


def parse_xml_part(archive, part_name):
    return ElementTree.fromstring(archive.read(part_name))


def read_sheet_records(archive):
    """Return a workbook's headers and a mapping from each data row's number to its values keyed by header."""
    sheet_rel_ids = {
        sheet.get("name"): list(sheet.attrib.values())[-1]
        for sheet in parse_xml_part(archive, "xl/workbook.xml")[0]
    }
    rel_targets = {
        rel.get("Id"): rel.get("Target")
        for rel in parse_xml_part(archive, "xl/_rels/workbook.xml.rels")
    }
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [
            "".join(item.itertext())
            for item in parse_xml_part(archive, "xl/sharedStrings.xml")
        ]
        if has_shared_strings
        else []
    )
    rows = {}
    for cell in parse_xml_part(
        archive,
        f"xl/{rel_targets[sheet_rel_ids.get('Sheet1', next(iter(sheet_rel_ids.values())))]}",
    ).iterfind(".//{*}c"):
        column, row_number = re.match(r"(\D+)(\d+)", cell.get("r")).groups()
        text = "".join(cell.itertext())
        rows.setdefault(int(row_number), {})[column] = (
            shared_strings[int(text)] if cell.get("t") == "s" else text
        )
    headers = rows.pop(1)
    return set(headers.values()), {
        n: {name: row.get(col) for col, name in headers.items()}
        for n, row in rows.items()
    }


def parse_typed_value(text, data_type):
    if text is None or data_type == "string":
        return text
    if data_type == "date":
        return (
            date.fromisoformat(text)
            if "-" in text
            else date(1899, 12, 30) + timedelta(int(text))
        )
    return (
        Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if re.fullmatch(r"[-.\d]+", text)
        else None
    )


def test_daybook_ingestion_matches_reference_reader(spark, medium):
    fields = [field for field in schemas.DAYBOOK.fields if field.name in LINE_COLUMNS]
    expected = []
    for file, archive in iter_archives(medium, "export_workbooks", "daybook"):
        headers, records = read_sheet_records(archive)
        if all(
            field.header in headers
            for field in fields
            if field.name in schemas.DAYBOOK.needed
        ):
            for seq, row in records.items():
                values = (
                    parse_typed_value(row.get(field.header, ""), field.type)
                    for field in fields
                )
                expected.append((file["path"], file["book"], seq, *values))
    assert expected
    assert to_multiset(
        ingestion.ingest_daybook_workbooks(spark, medium)
    ) == to_multiset(expected)


def test_ledger_ingestion_matches_reference_reader(spark, medium):
    required_headers = ("$name", "$incometaxnumber", "$partygstin")
    expected = []
    for file, archive in iter_archives(medium, "export_workbooks", "ledger"):
        for seq, row in read_sheet_records(archive)[1].items():
            normalised_row = {
                header.strip().lower(): value for header, value in row.items()
            }
            if normalised_row.keys() >= set(required_headers):
                expected.append(
                    (
                        file["path"],
                        file["book"],
                        seq,
                        *map(normalised_row.get, required_headers),
                    )
                )
    assert expected
    assert to_multiset(ingestion.ingest_ledger_workbooks(spark, medium)) == to_multiset(
        expected
    )


def test_return_document_scan_matches_reference_reader(spark, medium):
    def extract_text(paragraph):
        whitespace_by_tag = {"tab": "\t", "br": "\n"}
        return "".join(
            whitespace_by_tag.get(element.tag.partition("}")[2], element.text or "")
            for element in paragraph.iter()
        )

    def extract_cells(row, previous_cells):
        texts = []
        for cell in row.iterfind("{*}tc"):
            vmerge = cell.find(".//{*}vMerge")
            grid_span = cell.find(".//{*}gridSpan")
            cell_text = "\n".join(map(extract_text, cell.iterfind("{*}p"))).strip()
            value = (
                previous_cells[len(texts)]
                if vmerge is not None and not vmerge.attrib
                else cell_text
            )
            texts += [value] * (
                1 if grid_span is None else int(*grid_span.attrib.values())
            )
        return texts

    expected = []
    for file, archive in iter_archives(medium, "return_documents", "return"):
        for block_no, block in enumerate(
            parse_xml_part(archive, "word/document.xml")[0]
        ):
            if block.tag.endswith("}p"):
                expected.append(
                    (
                        file["path"],
                        block_no,
                        0,
                        "paragraph",
                        extract_text(block).strip(),
                        None,
                    )
                )
            for row_no, row in enumerate(block.iterfind("{*}tr")):
                expected.append(
                    (
                        file["path"],
                        block_no,
                        row_no,
                        "table_row",
                        None,
                        extract_cells(row, expected[-1][-1]),
                    )
                )
    assert expected
    assert to_multiset(ingestion.scan_return_documents(spark, medium)) == to_multiset(
        expected
    )


def test_rule_file_ingestion_matches_reference_reader(spark, medium):
    tables = {
        "rates": schemas.SECTION_RATES,
        "cache": schemas.SECTION_CACHE,
        "overrides": schemas.VENDOR_OVERRIDES,
    }
    columns = dict.fromkeys(
        field.name for table in tables.values() for field in table.exported_fields
    )
    expected = []
    for file in pq.read_table(f"{medium}/rule_files.parquet").to_pylist():
        headers = columns | {
            field.name: field.header for field in tables[file["kind"]].exported_fields
        }
        reader = csv.DictReader(
            io.StringIO(file["content"].decode("utf-8-sig"), newline="")
        )
        if all(
            headers[name] in reader.fieldnames
            for name in tables[file["kind"]].needed[1:]
        ):
            for seq, row in enumerate(reader, 1):
                values = (row.get(header) or None for header in headers.values())
                expected.append(
                    (file["path"], file["book"], file["kind"], seq, *values)
                )
    assert expected
    assert to_multiset(ingestion.ingest_rule_files(spark, medium)) == to_multiset(
        expected
    )
