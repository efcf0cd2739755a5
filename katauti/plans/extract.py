"""Extract the daybook and ledger master unchanged, so the audit does not have to query the accounting system again."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from katauti import storage
from katauti.errors import AuditError
from katauti.functions.dates import month_bucket
from katauti.plans.results import JobResult, finish_job, job
from katauti.schemas import DAYBOOK, LEDGER_MASTER, Table
from katauti.sinks.tables import OutputFolder
from katauti.sources.inputs import Source, read_input

SOURCE_MARKER = "_source"


def is_extract_current(
    folder: OutputFolder, table: Table, source: Source | None
) -> bool:
    """Return whether the extract exists and, if ``source`` is a path, matches its current fingerprint."""
    if not folder.has(table.name):
        return False
    if not isinstance(source, str):
        return True
    stored_fingerprint = storage.read_marker(
        folder.spark, folder.path(f"{table.name}/{SOURCE_MARKER}")
    )
    return stored_fingerprint == storage.fingerprint(folder.spark, source)


def _write_extract(
    df: DataFrame,
    table: Table,
    source: Source,
    output: str,
    split_by: Sequence[str] = (),
) -> JobResult:
    spark = df.sparkSession
    folder = OutputFolder(spark, output)
    fingerprint = ""
    if isinstance(source, str):
        source_path, target_path = (
            f"{storage.qualify_location(spark, path)}/"
            for path in (source, folder.path(table.name))
        )
        if source_path.startswith(target_path):
            raise AuditError(
                f"The {table.name} cannot be extracted from {source}, which the extract would replace."
            )
        fingerprint = storage.fingerprint(spark, source)
    observation = Observation()
    written_df = folder.write(table.name, df, split_by, observation)
    storage.write_marker(
        spark, folder.path(f"{table.name}/{SOURCE_MARKER}"), fingerprint
    )
    return finish_job(
        f"Landed {table.name}",
        {table.name: written_df},
        rows=observation.get["rows"],
        columns=len(written_df.columns),
    )


@job
def extract_daybook(spark: SparkSession, source: Source, output: str) -> JobResult:
    """Copy every voucher line from a database or files into the ``daybook`` table, partitioned by month."""
    lines = read_input(spark, DAYBOOK, source, complete=True).withColumn(
        "month", month_bucket("voucher_date")
    )
    return _write_extract(lines, DAYBOOK, source, output, split_by=["month"])


@job
def extract_ledger_master(
    spark: SparkSession, source: Source, output: str
) -> JobResult:
    """Copy the ledger list from a database or files into the ``ledger_master`` table."""
    return _write_extract(
        read_input(spark, LEDGER_MASTER, source, complete=True),
        LEDGER_MASTER,
        source,
        output,
    )
