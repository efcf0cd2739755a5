"""Ingestion queries: extracts, exported files, validation and incremental changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from katauti.plans import book_folders, extract, ingest, maintenance
from katauti.queries.dataset import Dataset
from katauti.schemas import DAYBOOK, DAYBOOK_CHANGES, LEDGER_MASTER, RETURN_BLOCKS
from katauti.sources.files import decode_files


def extract_daybook(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the daybook for the audit and return every voucher line with its month."""
    data = Dataset(spark, folder)
    return extract.extract_daybook(spark, data.inputs.daybook, data.output)[
        DAYBOOK.name
    ]


def extract_ledger_master(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the ledger master for the audit and return it."""
    data = Dataset(spark, folder)
    return extract.extract_ledger_master(spark, data.inputs.ledger_master, data.output)[
        LEDGER_MASTER.name
    ]


def ingest_daybook_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all daybook workbooks and return their lines with typed columns."""
    data = Dataset(spark, folder)
    return ingest.ingest_daybooks(spark, data.book_files.workbooks, data.output)[
        DAYBOOK.name
    ]


def ingest_ledger_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all ledger master workbooks and return the ledger names and tax IDs."""
    data = Dataset(spark, folder)
    return ingest.ingest_ledger_masters(spark, data.book_files.workbooks, data.output)[
        LEDGER_MASTER.name
    ]


def scan_return_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the paragraphs and table rows from all tax returns in Word format."""
    data = Dataset(spark, folder)
    return ingest.scan_return_blocks(spark, data.book_files.returns, data.output)[
        RETURN_BLOCKS.name
    ]


def ingest_rule_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every book's rate, cache and override files and return their records."""
    data = Dataset(spark, folder)
    return ingest.ingest_rules(spark, data.book_files.rules, data.output)[ingest.RULES]


def check_book_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each book's required input files exist and are readable."""
    files = book_folders.read_book_files(spark, Dataset(spark, folder).book_files)
    return book_folders.check_books(decode_files(files).statuses())


def validate_daybook(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the daybook and return one row per quarantined line and issue."""
    data = Dataset(spark, folder)
    quarantined = maintenance.validate_daybook(spark, data.inputs.daybook, data.output)[
        maintenance.QUARANTINED_LINES
    ]
    return quarantined.select("seq", explode("issues").alias("issue"), "voucher_key")


def merge_voucher_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daybook after upserting the latest version of each changed voucher."""
    data = Dataset(spark, folder)
    merge_result = maintenance.merge_changes(
        spark, data.inputs.daybook, data.location(DAYBOOK_CHANGES.name), data.output
    )
    return merge_result[maintenance.MERGED_DAYBOOK]
