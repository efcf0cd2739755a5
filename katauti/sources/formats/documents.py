"""Parse Word files into paragraphs and table rows."""

from collections.abc import Iterator, Mapping
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from katauti.sources.formats.office import open_office_file

WORD_NS = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
BODY, PARAGRAPH, RUN, TEXT, TABLE, ROW, CELL = (
    WORD_NS + tag for tag in ("body", "p", "r", "t", "tbl", "tr", "tc")
)

RUN_SYMBOLS = {
    f"{WORD_NS}tab": "\t",
    f"{WORD_NS}br": "\n",
    f"{WORD_NS}cr": "\n",
    f"{WORD_NS}noBreakHyphen": "-",
}
TOP_LEVEL_PATHS = ([BODY, PARAGRAPH], [BODY, TABLE], [BODY, TABLE, ROW])


def _iter_top_level_elements(content: bytes) -> Iterator[Element]:
    """Yield each top-level paragraph, table row and table once it is fully parsed, clearing it after use."""
    archive, document_part = open_office_file(content)
    tag_stack: list[str] = []
    with archive.open(document_part) as stream:
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start":
                tag_stack.append(element.tag)
                continue
            if tag_stack[1:] in TOP_LEVEL_PATHS:
                yield element
                element.clear()
            tag_stack.pop()


def _text(node: Element) -> str:
    """Concatenate the text of a paragraph's runs, including hyperlinks but excluding tracked deletions."""
    if node.tag == RUN:
        return "".join(
            (child.text or "") if child.tag == TEXT else RUN_SYMBOLS.get(child.tag, "")
            for child in node
        )
    return "".join(_text(child) for child in node if child.tag != f"{WORD_NS}del")


def _get_int_property(element: Element | None, default: int) -> int:
    return default if element is None else int(element.get(f"{WORD_NS}val", default))


def _extract_row_texts(
    row: Element, previous_texts: Mapping[int, str]
) -> dict[int, str]:
    """Return a row's cell texts keyed by grid column.

    Horizontally merged cells repeat their text in each column. Vertically merged cells inherit it from the row above.
    """
    column = _get_int_property(row.find(f"{WORD_NS}trPr/{WORD_NS}gridBefore"), 0)
    texts = {}
    for cell in row.iterfind(CELL):
        text = "\n".join(map(_text, cell.iterfind(PARAGRAPH)))
        vertical_merge = cell.find(f"{WORD_NS}tcPr/{WORD_NS}vMerge")
        if (
            vertical_merge is not None
            and vertical_merge.get(f"{WORD_NS}val") != "restart"
        ):
            text = previous_texts.get(column, text)
        for _ in range(
            _get_int_property(cell.find(f"{WORD_NS}tcPr/{WORD_NS}gridSpan"), 1)
        ):
            texts[column] = text
            column += 1
    return texts


def iter_document_blocks(
    content: bytes,
) -> Iterator[tuple[int, int, str | None, list[str] | None]]:
    """Yield ``(block_no, row_no, text, cells)``, with ``text`` set for paragraphs and ``cells`` for table rows."""
    block_no, row_no, row_texts = 0, 0, {}
    for element in _iter_top_level_elements(content):
        if element.tag == ROW:
            row_texts = _extract_row_texts(element, row_texts)
            yield block_no, row_no, None, list(row_texts.values())
            row_no += 1
            continue
        if element.tag == PARAGRAPH:
            yield block_no, 0, _text(element), None
        block_no, row_no, row_texts = block_no + 1, 0, {}
