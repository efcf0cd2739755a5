"""Write and read Excel workbooks in parallel, one per book."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, explode, format_string, lit, regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BooleanType, DataType, NumericType

from katauti import storage
from katauti.errors import AuditError
from katauti.functions.money import coalesce_zero
from katauti.functions.text import safe_file_name
from katauti.operators.joins import lacking_key, lookup, union_by_name
from katauti.schemas import Field, Table
from katauti.sinks import xlsx
from katauti.sources.files import (
    WORKBOOK,
    FileKind,
    decode_files,
    list_files,
    repartition_for_decoding,
)

cloudpickle.register_pickle_by_value(xlsx)

# The XLSX row limit per sheet, excluding the header row.
ROWS_PER_SHEET = 1_048_575


class Sheet(NamedTuple):
    """Worksheet data. ``rows`` contains ``book``, the output ``columns``, and a 1-based ``position`` per book."""

    rows: DataFrame
    columns: Sequence[str]


def _xlsx_cell_type(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return xlsx.NUMBER
    return xlsx.BOOLEAN if isinstance(data_type, BooleanType) else xlsx.TEXT


def _workbook_path() -> Column:
    return format_string(
        "book-%s%s.xlsx",
        safe_file_name("book"),
        F.expr("if(volume = 0, '', concat('+', volume))"),
    )


def _write_workbook_files(
    rows: DataFrame,
    folder: str,
    sheet_schemas: xlsx.SheetSchemas,
    always: Sequence[str],
) -> DataFrame:
    write_partition = partial(
        xlsx.write_batches, folder=folder, sheets=sheet_schemas, always=always
    )
    partitioned_df = (
        rows.withColumn("path", _workbook_path())
        .repartition("path")
        .sortWithinPartitions("path", "sheet", "position")
    )
    return storage.stage(
        partitioned_df.mapInArrow(
            write_partition, from_arrow_schema(xlsx.WRITTEN_FILES_SCHEMA)
        ),
        "workbooks",
    )


def _blank_stale_files(books: DataFrame, written_files: DataFrame, folder: str) -> None:
    """Overwrite existing files of ``books`` that this run did not write with blank workbooks."""
    name, volume = (
        regexp_extract("path", r"\Abook-([^+]*)(?:\+([1-9][0-9]*))?\.xlsx\z", group)
        for group in (1, 2)
    )
    stale_files = lacking_key(
        list_files(books.sparkSession, folder, WORKBOOK), written_files, ["path"]
    )
    stale_files = stale_files.select(
        name.alias("name"), coalesce_zero(volume.try_cast("bigint")).alias("volume")
    )
    files_to_blank = lookup(
        stale_files,
        books.select("book", safe_file_name("book").alias("name")),
        ["name"],
        "inner",
    )
    _write_workbook_files(
        files_to_blank.selectExpr(
            "book", "volume", "string(NULL) AS sheet", "0 AS position"
        ),
        folder,
        {},
        (),
    )


def write_workbooks(
    books: DataFrame,
    sheets: Mapping[str, Sheet],
    folder: str,
    rows_per_sheet: int = ROWS_PER_SHEET,
    empty_sheets: bool = True,
) -> DataFrame:
    """Overwrite the workbooks of ``books`` and return each file's ``book``, ``volume``, ``path`` and ``sheets``.

    If ``books`` has a ``ready`` column, only books where it is true get a workbook. A book that exceeds the sheet row
    limit is split into multiple files (volumes), written in parallel. Files are never deleted: stale files of these
    books from a previous run are overwritten with blank workbooks so that no outdated figures remain.
    """
    sheet_schemas = {
        name: {
            column: _xlsx_cell_type(sheet.rows.schema[column].dataType)
            for column in sheet.columns
        }
        for name, sheet in sheets.items()
    }

    def to_cell_rows(name: str, sheet: Sheet) -> DataFrame:
        cell_exprs = (
            f"int({column})" if cell_type == xlsx.BOOLEAN else column
            for column, cell_type in sheet_schemas[name].items()
        )
        return sheet.rows.select(
            "book",
            F.expr(f"(position - 1) div {rows_per_sheet} AS volume"),
            lit(name).alias("sheet"),
            "position",
            F.expr(
                f"array({', '.join(f'string({expr})' for expr in cell_exprs)}) AS cells"
            ),
        )

    spark = books.sparkSession
    ready_books = books.where("ready") if "ready" in books.columns else books
    rows = union_by_name(
        ready_books.selectExpr("book", "0L AS volume"),
        *(to_cell_rows(*item) for item in sheets.items()),
    )
    is_rerun = storage.exists(spark, folder)
    folder = storage.qualify_location(spark, folder)
    storage.make_folder(spark, folder)
    written_files = _write_workbook_files(
        rows, folder, sheet_schemas, list(sheets) if empty_sheets else ()
    )
    if is_rerun:
        _blank_stale_files(books, written_files, folder)
    return written_files


def read_workbooks(
    written_files: DataFrame,
    sheets: Mapping[str, Sheet],
    folder: str,
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> dict[str, DataFrame]:
    """Read ``written_files`` back into one DataFrame per sheet, with ``book``, ``position`` and the sheet's columns."""
    file_kinds = []
    for name, sheet in sheets.items():
        dtypes = dict(sheet.rows.dtypes)
        fields = tuple(
            Field(f"cell_{column}", dtypes[column], column) for column in sheet.columns
        )
        file_kinds.append(
            FileKind(name, WORKBOOK, table=Table(name, fields, ()), sheet=name)
        )
    location = concat(
        lit(f"{storage.qualify_location(written_files.sparkSession, folder)}/"), "path"
    )
    files = repartition_for_decoding(written_files).withColumns(
        {"format": lit(WORKBOOK), "kind": explode("sheets"), "location": location}
    )
    decoded = decode_files(files, file_kinds, complete=True)
    if failure := decoded.unusable().first():
        raise AuditError(
            f"The workbook {failure.path} cannot be read back: {failure.cause}."
        )

    def extract_sheet_rows(kind: FileKind) -> DataFrame:
        columns = (f"cell_{column} AS {column}" for column in sheets[kind.name].columns)
        rows = lookup(
            decoded.rows(kind), written_files.select("path", "volume"), ["path"]
        )
        return rows.selectExpr(
            "book", f"volume * {rows_per_sheet} + seq - 1 AS position", *columns
        )

    return {kind.name: extract_sheet_rows(kind) for kind in file_kinds}
