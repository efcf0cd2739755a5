"""Bulk-load exported files into typed tables. Unusable files are skipped and recorded with the failure reason.

Each job's ``source`` is a folder of files, a single file, or a ``.parquet`` table with one row per file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from katauti.operators.joins import lacking_key, union_by_name
from katauti.plans.results import UNUSABLE_FILES, JobResult, finish_job, job
from katauti.schemas import DAYBOOK, LEDGER_MASTER, RETURN_BLOCKS
from katauti.sinks.tables import OutputFolder
from katauti.sources import files
from katauti.sources.files import decode_files, read_files

RULES = "rules"

LINE_COLUMNS = (
    "voucher_key",
    "voucher_date",
    "voucher_type",
    "ledger",
    "amount",
    "ledger_group",
    "party",
    "narration",
)


def _write_ingested_table(
    output: str, name: str, df: DataFrame, errors_df: DataFrame
) -> JobResult:
    error_table = f"{name}_{UNUSABLE_FILES}"
    tables = OutputFolder(df.sparkSession, output).write_report(
        {name: df, error_table: errors_df}
    )
    return finish_job(
        f"Loaded {name}",
        tables,
        rows=tables[name].count(),
        unusable_files=tables[error_table].count(),
    )


@job
def ingest_daybooks(spark: SparkSession, source: str, output: str) -> JobResult:
    """Load the columns required by the audit rules from daybook workbooks. ``seq`` is the row number in the sheet."""
    kind = files.DAYBOOK_FILE
    decoded = decode_files(
        read_files(spark, source, kind.format, kind=kind).where(kind.holds())
    )
    lines = decoded.rows(kind).select("path", "book", "seq", *LINE_COLUMNS)
    return _write_ingested_table(output, DAYBOOK.name, lines, decoded.unusable())


@job
def ingest_ledger_masters(spark: SparkSession, source: str, output: str) -> JobResult:
    """Load names and tax IDs from ledger master workbooks, ignoring case and surrounding whitespace in headers."""
    kind = files.LEDGER_FILE
    decoded = decode_files(
        read_files(spark, source, kind.format, kind=kind).where(kind.holds())
    )
    ledgers = decoded.rows(kind).select("path", "book", *LEDGER_MASTER.needed)
    return _write_ingested_table(
        output, LEDGER_MASTER.name, ledgers, decoded.unusable()
    )


@job
def scan_return_blocks(spark: SparkSession, source: str, output: str) -> JobResult:
    """Parse Word returns into paragraphs and table rows."""
    decoded = decode_files(read_files(spark, source, files.DOCUMENT))
    return _write_ingested_table(
        output,
        RETURN_BLOCKS.name,
        decoded.return_blocks().drop("book"),
        decoded.unusable(),
    )


@job
def ingest_rules(spark: SparkSession, source: str, output: str) -> JobResult:
    """Load rate, cache and override files as text. Only the rates file is required; books without one are reported."""
    decoded = decode_files(read_files(spark, source, files.CSV))
    statuses = decoded.statuses()
    books_without_rates = lacking_key(
        statuses.select("book").distinct(),
        statuses.where(files.RATES_FILE.holds()),
        ["book"],
    )
    error_fields = {
        "kind": files.RATES_FILE.name,
        "status": "missing",
        "cause": "the book has no rates file",
    }
    errors_df = union_by_name(
        decoded.unusable(),
        books_without_rates.withColumns(
            {name: lit(value) for name, value in error_fields.items()}
        ),
    )
    return _write_ingested_table(
        output,
        RULES,
        union_by_name(*map(decoded.rows, files.RULE_FILE_KINDS)),
        errors_df,
    )
