"""Builders for small test tables and Office files. All names, IDs and amounts are synthetic."""

import io
import zipfile
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from katauti import schemas
from katauti.operators.returns import HEADERS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    schemas.MONEY: pa.decimal128(18, 2),
}

RETURN_HEADER = list(HEADERS.values())
OOXML_NS_PREFIX = "http://schemas.openxmlformats.org"


def make_arrow_table(table, rows):
    """Build an Arrow table from dicts. Missing columns are null, and ``seq`` defaults to the 1-based row number."""
    schema = pa.schema(
        [(field.name, ARROW_TYPES[field.type]) for field in table.fields]
    )
    return pa.Table.from_pylist(
        [{"seq": seq, **row} for seq, row in enumerate(rows, 1)], schema
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_table(folder, table, rows, name=None):
    path = Path(folder) / f"{name or table.name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    rows = rows.collect() if hasattr(rows, "sparkSession") else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def make_voucher(key, day, party, *postings, **columns):
    """Build the lines of one voucher from ``(group, ledger, amount)`` postings."""
    common_fields = {
        "voucher_key": key,
        "voucher_date": day and date.fromisoformat(day),
        "party": party,
        **columns,
    }
    return [
        {
            **common_fields,
            "ledger_group": group,
            "ledger": ledger,
            "amount": Decimal(amount),
        }
        for group, ledger, amount in postings
    ]


def return_blocks(source, *blocks):
    """Build the block rows of a return document. A string is a paragraph, and a list of cell lists is a table."""
    rows = []
    for block_no, block in enumerate(blocks):
        block_key = {"source": source, "block_no": block_no}
        if isinstance(block, list):
            rows += [
                {**block_key, "row_no": n, "kind": "table_row", "cells": cells}
                for n, cells in enumerate(block)
            ]
        else:
            rows.append({**block_key, "row_no": 0, "kind": "paragraph", "text": block})
    return rows


def _relationships_xml(*relationships):
    entries = "".join(
        f'<Relationship Id="r{n}" Type="{OOXML_NS_PREFIX}/officeDocument/2006/relationships/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    return f'<Relationships xmlns="{OOXML_NS_PREFIX}/package/2006/relationships">{entries}</Relationships>'


def _make_office_package(main_part, parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in {
            "_rels/.rels": _relationships_xml(("officeDocument", main_part)),
            **parts,
        }.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def sheet_xml(rows):
    def cell_xml(value):
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return "".join(f"<row>{''.join(map(cell_xml, row))}</row>" for row in rows)


def make_xlsx(sheets, shared_strings=""):
    """Build an XLSX workbook from each sheet's row XML and the shared strings XML."""
    namespaces = f'xmlns="{OOXML_NS_PREFIX}/spreadsheetml/2006/main" xmlns:r="{OOXML_NS_PREFIX}/officeDocument/2006/relationships"'
    sheet_entries = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    relationships = [("worksheet", f"s{n}.xml") for n in range(len(sheets))] + [
        ("sharedStrings", "/xl/strings.xml")
    ]
    parts = {
        "xl/workbook.xml": f"<workbook {namespaces}><sheets>{sheet_entries}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _relationships_xml(*relationships),
        "xl/strings.xml": f"<sst {namespaces}>{shared_strings}</sst>",
    }
    for n, rows_xml in enumerate(sheets.values()):
        parts[f"xl/s{n}.xml"] = (
            f"<worksheet {namespaces}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    return _make_office_package("xl/workbook.xml", parts)


def make_export_grid(table, rows):
    fields = table.exported_fields
    return [
        [field.header for field in fields],
        *([row.get(field.name) for field in fields] for row in rows),
    ]


def make_export_workbook(table, rows):
    return make_xlsx({"Sheet1": sheet_xml(make_export_grid(table, rows))})


def make_export_csv(table, rows):
    return "\n".join(
        ",".join(value or "" for value in row) for row in make_export_grid(table, rows)
    ).encode()


def paragraph_xml(text):
    return f"<p><r><t>{escape(text)}</t></r></p>"


def body_xml(*blocks):
    def row_xml(cells):
        return (
            f"<tr>{''.join(f'<tc>{paragraph_xml(cell)}</tc>' for cell in cells)}</tr>"
        )

    return "".join(
        (
            f"<tbl>{''.join(map(row_xml, block))}</tbl>"
            if isinstance(block, list)
            else paragraph_xml(block)
        )
        for block in blocks
    )


def make_docx(body):
    namespace = f"{OOXML_NS_PREFIX}/wordprocessingml/2006/main"
    document = f'<document xmlns="{namespace}" xmlns:w="{namespace}"><body>{body}</body></document>'
    return _make_office_package("word/document.xml", {"word/document.xml": document})


def write_files(folder, files):
    for name, content in files.items():
        path = Path(folder) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(folder)
