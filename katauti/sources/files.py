"""Read the workbooks, Word returns and rule files of multiple books into DataFrames.

Each file is a row with ``path``, ``book``, ``format``, ``kind`` and a ``version`` that changes when the file does.
Files from a Parquet table also have ``content``; files from a directory of book folders have ``location`` instead.
They are decoded once, in parallel, into a staged table of string cells. Every typed table is a projection of it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, sha2, transform
from pyspark.sql.pandas.types import from_arrow_schema

from katauti import storage
from katauti.errors import MissingInputError
from katauti.functions.text import strip
from katauti.schemas import (
    DAYBOOK,
    FILES,
    LEDGER_MASTER,
    SECTION_CACHE,
    SECTION_RATES,
    VENDOR_OVERRIDES,
    Field,
    Table,
)
from katauti.sources import formats
from katauti.sources.formats.batches import DECODED_SCHEMA, decode_batches
from katauti.sources.formats.folders import (
    ENTRIES_SCHEMA,
    FILE_LISTING_SCHEMA,
    list_entries,
    top_entries,
)
from katauti.sources.formats.grids import Layout
from katauti.sources.tables import read_table

cloudpickle.register_pickle_by_value(formats)

WORKBOOK, DOCUMENT, CSV = FORMATS = ("xlsx", "docx", "csv")


@dataclass(frozen=True)
class FileKind:
    """A kind of file in a book's folder. ``name_pattern`` is a regex matching a word in the lowercased file name."""

    name: str
    format: str
    name_pattern: str = ""
    table: Table | None = None
    optional: bool = False
    sheet: str = "Sheet1"

    def holds(self) -> Column:
        return (col("format") == self.format) & (col("kind") == self.name)


DAYBOOK_FILE = FileKind("daybook", WORKBOOK, "day.?books?", DAYBOOK)
LEDGER_FILE = FileKind("ledger", WORKBOOK, "ledgers?", LEDGER_MASTER)
RETURN_FILE = FileKind("return", DOCUMENT)
RATES_FILE = FileKind("rates", CSV, "rates", SECTION_RATES)
CACHE_FILE = FileKind("cache", CSV, "cache|mappings?", SECTION_CACHE, optional=True)
OVERRIDES_FILE = FileKind(
    "overrides", CSV, "overrides?|vendors", VENDOR_OVERRIDES, optional=True
)

RULE_FILE_KINDS = (RATES_FILE, CACHE_FILE, OVERRIDES_FILE)
FILE_KINDS = (DAYBOOK_FILE, LEDGER_FILE, RETURN_FILE, *RULE_FILE_KINDS)

# Day 0 for Excel serial dates, and the range of serial dates covering years 1 to 9999.
EXCEL_EPOCH = "1899-12-30"
EXCEL_SERIAL_DATE_RANGE = (-693_593, 2_958_465)

# Numbers with up to this many digits can be cast to each type without overflow.
SAFE_CAST_DIGITS = {"date": 6, "int": 9, "bigint": 18}


def _build_layout(kind: FileKind, complete: bool) -> Layout:
    fields = kind.table.exported_fields
    return Layout(
        headers=tuple(field.header for field in fields),
        needed=tuple(
            field.header
            for field in fields
            if complete or field.name in kind.table.needed
        ),
        loose=kind is LEDGER_FILE,
        absent="" if kind is DAYBOOK_FILE else None,
        sheet=kind.sheet,
    )


def _build_layouts(
    kinds: Sequence[FileKind], complete: bool = False
) -> dict[tuple[str, str], Layout]:
    return {
        (kind.format, kind.name): _build_layout(kind, complete)
        for kind in kinds
        if kind.table
    }


def _cast_cell_sql(index: int, field: Field) -> str:
    """Build a SQL expression that casts a cell to the field's type, or to null if the cast fails.

    Failed casts throw exceptions inside Spark and high-precision decimals are slow, so empty and digit-only cells
    take a fast path that avoids both.
    """
    cell = f"cells[{index}]"
    decimal_expr = f"try_cast({cell} AS decimal(38,18))"
    is_safe_integer = (
        f"{cell} RLIKE r'\\A[0-9]{{1,{SAFE_CAST_DIGITS.get(field.type)}}}\\z'"
    )
    if field.type == "date":
        cast_expr = (
            f"CASE WHEN {is_safe_integer} THEN date_add(DATE '{EXCEL_EPOCH}', try_cast({cell} AS int))"
            f" WHEN {cell} RLIKE r'\\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\z' THEN try_cast({cell} AS date)"
            f" WHEN floor({decimal_expr}) BETWEEN {EXCEL_SERIAL_DATE_RANGE[0]} AND {EXCEL_SERIAL_DATE_RANGE[1]}"
            f" THEN date_add(DATE '{EXCEL_EPOCH}', int(floor({decimal_expr}))) END"
        )
    elif field.type in ("int", "bigint"):
        integer_expr = f"if({decimal_expr} % 1 = 0, try_cast({decimal_expr} AS {field.type}), NULL)"
        cast_expr = (
            f"if({is_safe_integer}, try_cast({cell} AS {field.type}), {integer_expr})"
        )
    else:
        cast_expr = f"try_cast({cell} AS {field.type})"
    cast_expr = (
        cast_expr if field.type == "string" else f"if({cell} != '', {cast_expr}, NULL)"
    )
    return f"{cast_expr} AS {field.name}"


def list_folder_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List a fully qualified folder's direct children as ``path`` and ``is_folder``, partitioned across all cores."""
    # Spark has no size estimate for an RDD, so it will not plan a broadcast of anything derived from one.
    seed_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(folder,)], 1), "folder string"
    )
    return _repartition_by_path(
        seed_df.mapInArrow(
            partial(top_entries, folder=folder), from_arrow_schema(ENTRIES_SCHEMA)
        )
    )


def list_files(
    spark: SparkSession, location: str, *file_formats: str, kind: FileKind | None = None
) -> DataFrame:
    """Recursively list the files at a location that have one of the given extensions (case-insensitive).

    ``path`` is relative to the root folder. ``book`` is the first path segment, or the root folder's name for
    top-level files. Book folders are listed in parallel. ``kind`` is the fallback for files whose kind cannot be
    inferred from their name.
    """
    if not storage.exists(spark, location):
        raise MissingInputError(f"There is no file or folder at {location}.")
    folder = storage.qualify_location(spark, location).rstrip("/")
    seed_df = spark.range(1, numPartitions=1)
    if storage.is_file(spark, location):
        folder, _, file_name = folder.rpartition("/")
        entries_df = seed_df.select(
            lit(file_name).alias("path"), lit(False).alias("is_folder")
        )
    else:
        entries_df = _repartition_by_path(
            seed_df.mapInArrow(
                partial(top_entries, folder=folder), from_arrow_schema(ENTRIES_SCHEMA)
            )
        )
    patterns = {
        (file_kind.format, file_kind.name): file_kind.name_pattern
        for file_kind in FILE_KINDS
        if file_kind.format in file_formats
    }
    fallback_kind = kind.name if kind else "other"
    list_partition = partial(
        list_entries,
        folder=folder,
        patterns=patterns,
        layouts=_build_layouts(FILE_KINDS),
        other_kind=fallback_kind,
    )
    return storage.stage(
        entries_df.mapInArrow(list_partition, from_arrow_schema(FILE_LISTING_SCHEMA)),
        "file-list",
    )


def is_file_table(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _repartition_by_path(files_df: DataFrame) -> DataFrame:
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "path"
    )


def repartition_for_decoding(files_df: DataFrame) -> DataFrame:
    """Repartition across all cores if the scan has few partitions, since decoding costs far more than reading."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df
        if files_df.rdd.getNumPartitions() >= 2 * parallelism
        else _repartition_by_path(files_df)
    )


def read_files(
    spark: SparkSession, location: str, *file_formats: str, kind: FileKind | None = None
) -> DataFrame:
    """Return one row per file from a single-format ``.parquet`` file table, a directory tree or a single file."""
    if not is_file_table(location):
        return repartition_for_decoding(
            list_files(spark, location, *file_formats, kind=kind)
        )
    (file_format,) = file_formats
    metadata_columns = {"format": lit(file_format), "version": sha2("content", 256)}
    return repartition_for_decoding(
        read_table(spark, FILES, location).withColumns(metadata_columns)
    )


@dataclass(frozen=True)
class DecodedFiles:
    """The result of :func:`decode_files`. Invalid files have a status row but no data rows."""

    decoded: DataFrame

    def statuses(self) -> DataFrame:
        """Return one row per file with its ``status`` (``ok``, ``unreadable`` or ``bad_header``) and ``cause``."""
        return self.decoded.where("status IS NOT NULL").select(
            "path", "book", "format", "kind", "status", "cause"
        )

    def unusable(self) -> DataFrame:
        return self.statuses().where("status != 'ok'")

    def rows(self, kind: FileKind) -> DataFrame:
        """Return typed rows from all workbooks or rule files of one kind. ``seq`` is the row's position in its file."""
        cast_exprs = [
            _cast_cell_sql(index, field)
            for index, field in enumerate(kind.table.exported_fields)
        ]
        rows_df = self.decoded.where(kind.holds() & isnull("status"))
        return rows_df.selectExpr(
            "path", "book", "kind", "position AS seq", *cast_exprs
        )

    def return_blocks(self) -> DataFrame:
        """Return the paragraphs and table rows of all Word files. ``block_no`` and ``row_no`` give document order."""
        return self.decoded.where(f"format = '{DOCUMENT}' AND status IS NULL").select(
            "book",
            col("path").alias("source"),
            col("position").cast("int").alias("block_no"),
            "row_no",
            expr("if(cells IS NULL, 'paragraph', 'table_row') AS kind"),
            strip("text").alias("text"),
            transform("cells", strip).alias("cells"),
        )


def decode_files(
    files_df: DataFrame, kinds: Sequence[FileKind] = FILE_KINDS, complete: bool = False
) -> DecodedFiles:
    """Decode files of mixed formats in a single pass. If ``complete``, all of a table's headers are required."""
    files_df = files_df.select(
        "path",
        "book",
        "format",
        "kind",
        *sorted({"content", "location"} & set(files_df.columns)),
    )
    decoded_df = files_df.mapInArrow(
        partial(decode_batches, layouts=_build_layouts(kinds, complete)),
        from_arrow_schema(DECODED_SCHEMA),
    )
    return DecodedFiles(storage.stage(decoded_df, "decoded-files"))
