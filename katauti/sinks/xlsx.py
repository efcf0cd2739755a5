"""Stream sorted rows into ``.xlsx`` files. Runs on executors and imports nothing from the package."""

import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyarrow.fs import FileSystem

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Matches characters that XML cannot preserve, and underscores that would be misread as an _xHHHH_ escape sequence.
NEEDS_ESCAPE_PATTERN = re.compile(
    f"[\x00-\x08\x0b-\x1f{chr(0xFFFE)}{chr(0xFFFF)}]|_(?=x[0-9a-fA-F]{{4}})"
)

# Sheet name -> column header -> cell type (text, number or boolean).
SheetSchemas = Mapping[str, Mapping[str, str]]
TEXT, NUMBER, BOOLEAN = "inlineStr", "n", "b"

# XLSX requires at least one sheet, so an empty workbook gets this placeholder.
BLANK_SHEET_NAME = "Nothing to report"

WRITTEN_FILES_SCHEMA = pa.schema(
    {
        "book": pa.string(),
        "volume": pa.int64(),
        "path": pa.string(),
        "sheets": pa.list_(pa.string()),
    }
)


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _row_xml(
    row_number: int, values: Iterable[str | None], cell_types: Iterable[str]
) -> bytes:
    cells = []
    for index, (value, cell_type) in enumerate(zip(values, cell_types, strict=True)):
        if value is None:
            continue
        text = escape(
            NEEDS_ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", value)
        )
        body = (
            f'<is><t xml:space="preserve">{text}</t></is>'
            if cell_type == TEXT
            else f"<v>{text}</v>"
        )
        cells.append(
            f'<c r="{_column_letters(index)}{row_number}" t="{cell_type}">{body}</c>'
        )
    return f'<row r="{row_number}">{"".join(cells)}</row>'.encode()


def _relationships_xml(kind: str, targets: Sequence[str]) -> str:
    relationships = (
        f'<Relationship Id="rId{n}" Type="{RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
        for n, target in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{PACKAGE_NS}/relationships">{"".join(relationships)}</Relationships>'


def _write_metadata_parts(archive: zipfile.ZipFile, parts: Mapping[str, str]) -> None:
    """Write the content types, workbook and relationship parts that register the sheets."""
    paths = [f"/{part}" for part in parts.values()]
    overrides_xml = "".join(
        f'<Override PartName="{path}" ContentType="{CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
        for path in paths
    )
    archive.writestr(
        "[Content_Types].xml",
        f'<Types xmlns="{PACKAGE_NS}/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{CONTENT_TYPE_PREFIX}.sheet.main+xml"/>{overrides_xml}</Types>',
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in enumerate(parts, 1)
    )
    workbook_xml = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    archive.writestr("xl/workbook.xml", workbook_xml)
    archive.writestr(
        "_rels/.rels", _relationships_xml("officeDocument", ["xl/workbook.xml"])
    )
    archive.writestr(
        "xl/_rels/workbook.xml.rels", _relationships_xml("worksheet", paths)
    )


def write_workbook(
    target: BinaryIO,
    sheets: SheetSchemas,
    rows: Iterable[Mapping],
    always: Iterable[str],
) -> list[str]:
    """Write one workbook and return the names of the sheets written.

    Rows have ``sheet`` and ``cells`` keys and must be grouped by sheet. Empty sheets are omitted unless listed in
    ``always``.
    """
    parts = {
        name: f"xl/worksheets/sheet{sheet_number}.xml"
        for sheet_number, name in enumerate([*sheets, BLANK_SHEET_NAME], 1)
    }
    written_sheets = set()
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:

        def write_sheet(name: str, sheet_rows: Iterable[Mapping]) -> None:
            columns = sheets.get(name, {})
            with archive.open(parts[name], "w") as stream:
                stream.write(
                    f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>'.encode()
                )
                stream.write(_row_xml(1, columns, [TEXT] * len(columns)))
                for row_number, row in enumerate(sheet_rows, 2):
                    stream.write(_row_xml(row_number, row["cells"], columns.values()))
                stream.write(b"</sheetData></worksheet>")
            written_sheets.add(name)

        for name, sheet_rows in groupby(
            filter(itemgetter("sheet"), rows), itemgetter("sheet")
        ):
            write_sheet(name, sheet_rows)
        for name in set(always) - written_sheets:
            write_sheet(name, ())
        if not written_sheets:
            write_sheet(BLANK_SHEET_NAME, ())
        _write_metadata_parts(
            archive,
            {name: part for name, part in parts.items() if name in written_sheets},
        )
    return [name for name in sheets if name in written_sheets]


def write_batches(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    sheets: SheetSchemas,
    always: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Write one workbook per ``path`` and yield a record for each file with its sheet names.

    Each file is written to a temporary path and renamed only once it is complete.
    """
    filesystem, directory = FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    )
    rows = (row for batch in batches for row in batch.to_pylist())
    for (book, volume, path), book_rows in groupby(
        rows, itemgetter("book", "volume", "path")
    ):
        temp_path = f"{directory}/.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as target:
            sheet_names = write_workbook(target, sheets, book_rows, always)
        filesystem.move(temp_path, f"{directory}/{path}")
        yield pa.record_batch(
            [[book], [volume], [path], [sheet_names]], schema=WRITTEN_FILES_SCHEMA
        )
