"""Daybook maintenance jobs: quarantine invalid lines, merge incremental changes and restate the tax."""

from pyspark.sql import DataFrame, SparkSession

from katauti.analysis.quality import with_line_issues
from katauti.analysis.what_if import compute_tax_changes
from katauti.concurrency import run_concurrently
from katauti.operators.changes import (
    upsert_vouchers,
    get_latest_versions,
    filter_unversioned_changes,
)
from katauti.operators.expenses import compute_withholding, compute_withholding_lines
from katauti.options import DEFAULT_OPTIONS, AuditOptions
from katauti.plans.results import EXPENSES, JobResult, finish_job, job
from katauti.schemas import DAYBOOK, DAYBOOK_CHANGES
from katauti.sinks.tables import OutputFolder, SnapshotTable
from katauti.sources.inputs import AuditInputs, Source, read_input
from katauti.sources.tables import check_schema, read_parquet

CLEAN_LINES = "clean_daybook"
QUARANTINED_LINES = "quarantined_daybook"
MERGED_DAYBOOK = "merged_daybook"
LATEST_VERSIONS = "newest_versions"
QUARANTINED_CHANGES = "quarantined_changes"
RESTATEMENT = "restatement"


@job
def validate_daybook(spark: SparkSession, location: str, output: str) -> JobResult:
    """Validate a daybook's schema and split its lines into a clean table and a quarantine table with ``issues``."""
    daybook = read_parquet(spark, location, DAYBOOK.name)
    check_schema(daybook, DAYBOOK)
    lines_with_issues = with_line_issues(daybook)
    tables = OutputFolder(spark, output).write_report(
        {
            CLEAN_LINES: lines_with_issues.where("size(issues) = 0").drop("issues"),
            QUARANTINED_LINES: lines_with_issues.where("size(issues) > 0"),
        }
    )
    return finish_job(
        "Daybook validated", tables, quarantined=tables[QUARANTINED_LINES].count()
    )


@job
def merge_changes(
    spark: SparkSession, daybook: Source, changes: Source, output: str
) -> JobResult:
    """Upsert the changes from this run and all earlier runs against ``output``, and write the merged daybook.

    The latest version of every changed voucher is persisted, including deletes, so the change feed may arrive in any
    number of batches, out of order and with duplicates. Both stored tables are updated atomically.
    """
    folder = OutputFolder(spark, output)
    lines = read_input(spark, DAYBOOK, daybook)
    change_batch = read_input(spark, DAYBOOK_CHANGES, changes)
    versions_table = SnapshotTable(folder, LATEST_VERSIONS)
    quarantine_table = SnapshotTable(folder, QUARANTINED_CHANGES)
    latest_versions, quarantined = run_concurrently(
        spark,
        lambda: versions_table.write(
            get_latest_versions(versions_table.followed_by(change_batch))
        ),
        lambda: quarantine_table.write(
            filter_unversioned_changes(quarantine_table.followed_by(change_batch))
        ),
    )
    merged = SnapshotTable(folder, MERGED_DAYBOOK).write(
        upsert_vouchers(lines, latest_versions)
    )
    return finish_job(
        "Changes merged",
        {MERGED_DAYBOOK: merged, QUARANTINED_CHANGES: quarantined},
        rows=merged.count(),
    )


@job
def restate_withholding(
    spark: SparkSession,
    inputs: AuditInputs,
    changes: Source,
    output: str,
    options: AuditOptions = DEFAULT_OPTIONS,
) -> JobResult:
    """Merge the changes, refresh the stored expense table, and report the changes in tax due.

    The expense table is fully recomputed because a single new line can push a vendor over a threshold, which changes
    the tax for earlier months, and also shifts all subsequent row numbers.
    """
    folder = OutputFolder(spark, output)
    daybook = read_input(spark, DAYBOOK, inputs.daybook)
    rules = inputs.rulebook(spark)

    def recompute_expenses() -> DataFrame:
        merged = merge_changes(spark, daybook, changes, output)[MERGED_DAYBOOK]
        return folder.write(EXPENSES, compute_withholding(merged, rules, options))

    before, after = run_concurrently(
        spark,
        lambda: compute_withholding_lines(daybook, rules, options),
        recompute_expenses,
    )
    tax_changes = folder.write(RESTATEMENT, compute_tax_changes(before, after))
    return finish_job(
        "Tax restated",
        {EXPENSES: after, RESTATEMENT: tax_changes},
        changed_groups=tax_changes.count(),
    )
