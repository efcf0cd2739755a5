"""Configure one taxpayer's input sources and read them in any supported format."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from katauti import schemas, storage
from katauti.concurrency import run_concurrently
from katauti.errors import MissingInputError, SchemaError
from katauti.operators.ordered import with_row_number
from katauti.operators.rules import Rulebook
from katauti.schemas import Table
from katauti.sources.files import (
    CSV,
    DAYBOOK_FILE,
    FILE_KINDS,
    FileKind,
    decode_files,
    read_files,
)
from katauti.sources.jdbc import Database, read_database_table
from katauti.sources.tables import conform_schema, empty_table, read_parquet

logger = logging.getLogger(__name__)

Source = str | Database | DataFrame

# Matches voucher keys that can safely be cast to integers. Excludes leading zeros, which the cast would drop.
INTEGER_PATTERN = r"\A-?(0|[1-9][0-9]{0,17})(\.0*)?\z"


def _detect_export_kind(
    spark: SparkSession, table: Table, location: str
) -> FileKind | None:
    """Return the table's file kind if the location is an exported file or a folder of CSV part files, else None."""
    for kind in FILE_KINDS:
        if kind.table is table:
            matches_extension = location.lower().endswith(f".{kind.format}")
            return (
                kind
                if matches_extension
                or (
                    kind.format == CSV
                    and storage.has_files_with_extension(spark, location, CSV)
                )
                else None
            )
    return None


def _read_exported(
    spark: SparkSession, kind: FileKind, location: str, complete: bool
) -> DataFrame:
    files_df = read_files(spark, location, kind.format).withColumn(
        "kind", lit(kind.name)
    )
    decoded = decode_files(files_df, complete=complete)
    if invalid_file := decoded.unusable().first():
        raise SchemaError(
            f"Cannot use {location} as the {kind.table.name} table: {invalid_file.cause}."
        )
    df = decoded.rows(kind)
    if kind is DAYBOOK_FILE:
        string_keys_df = decoded.rows(replace(kind, table=kind.table.with_text_keys()))
        df = (
            df
            if string_keys_df.where(
                ~col("voucher_key").rlike(INTEGER_PATTERN)
            ).isEmpty()
            else string_keys_df
        )
    if storage.is_file(spark, location):
        return df
    return with_row_number(
        df.withColumnRenamed("seq", "seq_in_part"), ["path", "seq_in_part"], "seq"
    )


def read_input(
    spark: SparkSession,
    table: Table,
    source: Source | None,
    *,
    scope: Sequence[str] = (),
    optional: bool = False,
    complete: bool = False,
) -> DataFrame:
    """Read a table from a database, a Parquet location, an exported ``.xlsx`` or ``.csv`` file, or CSV part files.

    A missing input raises an error, or returns an empty DataFrame if it is ``optional``. A workbook's voucher keys are
    read as integers if they all match ``INTEGER_PATTERN``, and as strings otherwise.
    """
    if isinstance(source, DataFrame):
        return conform_schema(source, table, scope=scope, complete=complete)
    if isinstance(source, Database):
        return read_database_table(spark, source, table)
    if optional and not (source and storage.exists(spark, source)):
        logger.warning(
            "There is no %s table%s; going on without it.",
            table.name,
            f" at {source}" if source else "",
        )
        return empty_table(spark, table.ddl).withColumns(
            dict.fromkeys(scope, lit(None))
        )
    if source is None:
        raise MissingInputError(f"No location was given for the {table.name} table.")
    kind = _detect_export_kind(spark, table, source)
    df = (
        _read_exported(spark, kind, source, complete)
        if kind
        else read_parquet(spark, source, table.name)
    )
    return conform_schema(df, table, scope=scope, complete=complete)


@dataclass(frozen=True)
class AuditInputs:
    """The source of each audit input. A job requires only the inputs it reads.

    Provide returns as either ``return_blocks`` (a table of paragraphs and table rows) or ``return_documents``
    (a Word file, a folder of Word files or a file table).
    """

    daybook: Source | None = None
    ledger_master: Source | None = None
    section_cache: Source | None = None
    section_rates: Source | None = None
    vendor_overrides: Source | None = None
    return_blocks: Source | None = None
    return_documents: str | None = None

    @classmethod
    def in_folder(cls, folder: str) -> "AuditInputs":
        """Create inputs that point to ``<folder>/<table>.parquet``."""
        table_names = (
            "daybook",
            "ledger_master",
            "section_cache",
            "section_rates",
            "vendor_overrides",
            "return_blocks",
        )
        return cls(**{name: f"{folder}/{name}.parquet" for name in table_names})

    def require(self, spark: SparkSession, name: str) -> None:
        """Raise ``MissingInputError`` if the named input is unset or its location does not exist."""
        source = getattr(self, name)
        if source is None or (
            isinstance(source, str) and not storage.exists(spark, source)
        ):
            raise MissingInputError(
                f"The input {name} is missing{f' at {source}' if source else ''}."
            )

    def read(
        self, spark: SparkSession, *tables: Table, scope: Sequence[str] = ()
    ) -> list[DataFrame]:
        """Read several inputs concurrently. Only the vendor overrides are optional."""

        def load_table(table: Table) -> DataFrame:
            optional = table is schemas.VENDOR_OVERRIDES
            return read_input(
                spark, table, getattr(self, table.name), scope=scope, optional=optional
            )

        return run_concurrently(
            spark, *(partial(load_table, table) for table in tables)
        )

    def rulebook(self, spark: SparkSession, scope: Sequence[str] = ()) -> Rulebook:
        return Rulebook.from_tables(
            *self.read(spark, *schemas.RULE_TABLES, scope=scope), scope
        )
