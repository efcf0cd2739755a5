"""Parse worksheets and CSV files into numbered rows and select columns by header."""

import csv
import io
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

from katauti.sources.formats.office import open_office_file, read_relationships

SPREADSHEET_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
VALUE, INLINE, TEXT = (SPREADSHEET_NS + tag for tag in ("v", "is", "t"))
RELATIONSHIP_ID_ATTR = (
    "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
)
ESCAPED_CHAR_PATTERN = re.compile("_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")

XML_CHUNK_BYTES = 1 << 14

# Pairs of (row number, non-empty cells keyed by column number).
NumberedRows = Iterator[tuple[int, Mapping[int, str]]]


class Layout(NamedTuple):
    """Read options for a worksheet or CSV file.

    Attributes:
        headers: The headers of the columns to select.
        needed: The required headers. A file missing any of them is invalid.
        loose: Whether to ignore case and surrounding whitespace when matching headers.
        absent: The fill value for columns missing from the file.
        sheet: The sheet to read. Falls back to the first sheet if the workbook has none with this name.
    """

    headers: tuple[str, ...]
    needed: tuple[str, ...]
    loose: bool
    absent: str | None
    sheet: str

    def spelling(self, header: str) -> str:
        return header.strip().lower() if self.loose else header


class MissingHeadersError(Exception):
    """Raised when a worksheet or CSV file is missing a header required by its layout."""


def _iter_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Yield each fully parsed element with the given tag, discarding it after use.

    The tree is built without a Python callback per cell. Only the last child at each depth can still be open, so all
    earlier siblings are pruned after each chunk.
    """
    builder = ElementTree.TreeBuilder()
    root = builder.start("tree", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(XML_CHUNK_BYTES):
            parser.feed(chunk)
            parent = root
            while len(parent) and parent.tag != tag:
                for child in parent[:-1]:
                    yield from (child,) if child.tag == tag else child.iter(tag)
                del parent[:-1]
                parent = parent[0]
    parser.close()
    yield from root.iter(tag)


def _parse_rich_text(element: Element) -> str:
    if len(element) == 1 and element[0].tag == TEXT:
        text = element[0].text or ""
    else:
        text = "".join(
            run.text or ""
            for run in element.findall(TEXT)
            or element.findall(f"{SPREADSHEET_NS}r/{TEXT}")
        )
    return (
        ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_cell_text(cell: Element, shared_strings: list[str]) -> str | None:
    single_child_tag = cell[0].tag if len(cell) == 1 else None
    if (
        single_child_tag != VALUE
        and (
            inline_string := (
                cell[0] if single_child_tag == INLINE else cell.find(INLINE)
            )
        )
        is not None
    ):
        return _parse_rich_text(inline_string)
    value = cell[0].text if single_child_tag == VALUE else cell.findtext(VALUE)
    cell_type = cell.get("t")
    if value and cell_type == "s":
        return shared_strings[int(value)]
    if value and cell_type == "d":
        return value.partition("T")[0]
    return value


def _column_number(letters: str) -> int:
    """Convert column letters to a 1-based number (``A`` is 1, ``AA`` is 27). Return 0 if the cell has no reference."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def iter_sheet_rows(content: bytes, sheet_name: str) -> NumberedRows:
    """Yield the non-empty rows of the named sheet, falling back to the first sheet. Row numbers are 1-based."""
    archive, workbook_part = open_office_file(content)
    parts = read_relationships(archive, workbook_part)
    sheets = ElementTree.fromstring(archive.read(workbook_part)).findall(
        f"{SPREADSHEET_NS}sheets/{SPREADSHEET_NS}sheet"
    )
    sheet = next(
        (sheet for sheet in sheets if sheet.get("name") == sheet_name), sheets[0]
    )
    string_elements = (
        _iter_elements(archive, parts["sharedStrings"], f"{SPREADSHEET_NS}si")
        if "sharedStrings" in parts
        else ()
    )
    shared_strings = [_parse_rich_text(element) for element in string_elements]
    row_number, column_cache = 0, {}
    for row in _iter_elements(
        archive, parts[sheet.attrib[RELATIONSHIP_ID_ATTR]], f"{SPREADSHEET_NS}row"
    ):
        row_number = int(row.get("r", row_number + 1))
        column, values = 0, {}
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            column = (
                column_cache.get(letters)
                or column_cache.setdefault(letters, _column_number(letters))
                or column + 1
            )
            if value := _parse_cell_text(cell, shared_strings):
                values[column] = value
        if values:
            yield row_number, values


def iter_csv_rows(content: bytes) -> NumberedRows:
    """Yield CSV records, skipping blank lines. Row numbers are 0-based."""
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    records = csv.reader(
        io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline=""), strict=True
    )
    for row_number, record in enumerate(filter(None, records)):
        yield row_number, {
            column: value for column, value in enumerate(record) if value
        }


def select_layout_columns(
    rows: NumberedRows, header_row_number: int, layout: Layout
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield the data rows projected to the layout's columns. Duplicate headers resolve to the first occurrence."""
    row_number, first_row = next(rows, (header_row_number, {}))
    header_row = first_row if row_number == header_row_number else {}
    column_by_header = {
        layout.spelling(header): column
        for column, header in reversed(header_row.items())
    }
    if missing := [
        header
        for header in layout.needed
        if layout.spelling(header) not in column_by_header
    ]:
        # Counting rows consumes the whole file, so any later corruption is reported instead of the missing headers.
        raise MissingHeadersError(
            f"lacks {', '.join(missing)} above its {sum(1 for _ in rows)} rows"
        )
    selected_columns = [
        column_by_header.get(layout.spelling(header)) for header in layout.headers
    ]
    for row_number, values in rows:
        yield row_number, [
            layout.absent if column is None else values.get(column)
            for column in selected_columns
        ]
