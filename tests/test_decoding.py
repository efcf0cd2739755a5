"""Tests for decoding many small files and very large files."""

import tracemalloc

import pyarrow as pa

from katauti.sources.formats.batches import decode_batches
from katauti.sources.formats.grids import Layout, iter_sheet_rows
from tests.builders import sheet_xml, make_xlsx


def test_small_files_are_combined_into_one_batch():
    metadata = {"path": "daybook.xlsx", "format": "xlsx", "kind": "daybook"}
    files = [
        {
            **metadata,
            "book": f"b{n}",
            "content": make_xlsx({"S": sheet_xml([["Name"], [f"b{n}"]])}),
        }
        for n in range(100)
    ]
    layouts = {("xlsx", "daybook"): Layout(("Name",), ("Name",), False, None, "S")}
    (decoded_batch,) = decode_batches([pa.RecordBatch.from_pylist(files)], layouts)
    actual = [
        (row["book"], row["status"] or row["cells"])
        for row in decoded_batch.to_pylist()
    ]
    assert actual == [
        (file["book"], content) for file in files for content in ([file["book"]], "ok")
    ]


def test_large_sheet_is_streamed_with_bounded_memory():
    content = make_xlsx(
        {"S": sheet_xml([[row_number, "text"] for row_number in range(1, 30_001)])}
    )
    tracemalloc.start()
    try:
        assert (
            sum(
                values == {1: str(row_number), 2: "text"}
                for row_number, values in iter_sheet_rows(content, "S")
            )
            == 30_000
        )
        assert tracemalloc.get_traced_memory()[1] < 1_500_000
    finally:
        tracemalloc.stop()
