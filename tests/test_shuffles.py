"""Tests for shuffle volume. Full daybook rows are wide, so jobs must shuffle only the rows they need to co-locate."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import expr

from katauti import schemas
from katauti.operators.booked import build_booked_tax
from katauti.operators.exceptions import find_multi_creditor_lines
from katauti.operators.vouchers import build_voucher_profile
from katauti.plans import audit, extract, maintenance, results
from katauti.sources.inputs import AuditInputs
from katauti.storage import stage
from tests.effort import measure_execution

LINES, NARRATION_BYTES = 2000, 4096
MAX_SHUFFLE_BYTES = LINES * NARRATION_BYTES // 10


@pytest.fixture
def wide_daybook(spark, tmp_path, configure):
    """Write synthetic two-line vouchers with long narrations. Only the first has creditor lines, which are duplicates."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    digests_expr = f"transform(sequence(1, {NARRATION_BYTES // 64}), n -> sha2(concat(n, '/', greatest(id, 1)), 256))"
    column_exprs = {
        "seq": "id",
        "voucher_key": "id div 2",
        "voucher_date": "add_months(DATE '2024-04-01', int(id div 2 % 12))",
        "ledger": "'Alpha'",
        "ledger_group": "if(id < 2, 'Sundry Creditors', 'Bank Accounts')",
        "amount": "1",
        "narration": f"array_join({digests_expr}, '')",
    }
    columns = (
        expr(column_exprs.get(name, "NULL")).cast(data_type).alias(name)
        for name, data_type, _ in schemas.DAYBOOK.fields
    )
    spark.range(LINES, numPartitions=2).select(*columns).write.parquet(
        path := str(tmp_path / "daybook.parquet")
    )
    return path


def test_validation_shuffles_only_duplicate_candidates(spark, wide_daybook, output):
    run = measure_execution(
        spark, lambda: maintenance.validate_daybook(spark, wide_daybook, output)
    )
    assert run.result[maintenance.QUARANTINED_LINES].select(
        "seq", "issues"
    ).collect() == [(1, ["repeated_line"])]
    assert run.result[maintenance.CLEAN_LINES].count() == LINES - 1
    assert 0 < run.shuffled_bytes < MAX_SHUFFLE_BYTES


def test_resumed_audit_shuffles_only_multi_creditor_lines(
    spark, wide_daybook, worked, output
):
    job = audit.Audit(
        spark, replace(AuditInputs.in_folder(worked), daybook=wide_daybook), output
    )
    job.run_through("sections")
    run = measure_execution(spark, lambda: job.run_through("withholding", resume=True))
    assert sorted(
        row.seq for row in job.folder.read(results.MULTI_CREDITOR_LINES).collect()
    ) == [0, 1]
    assert 0 < run.shuffled_bytes < MAX_SHUFFLE_BYTES


def test_daybook_extract_partitions_by_month_without_shuffle(
    spark, wide_daybook, output
):
    original_conf = spark.conf.getAll
    run = measure_execution(
        spark, lambda: extract.extract_daybook(spark, wide_daybook, output)
    )
    assert run.result.figures["rows"] == run.result["daybook"].count() == LINES
    assert (
        len({path.split("/")[-2] for path in run.result["daybook"].inputFiles()}) == 12
    )
    assert run.shuffled_bytes == 0
    assert spark.conf.getAll == original_conf


def test_multi_creditor_lookup_with_string_keys_shuffles_only_matching_lines(
    spark, wide_daybook
):
    daybook = spark.read.parquet(wide_daybook).withColumn(
        "voucher_key", expr("concat('V', voucher_key)")
    )
    run = measure_execution(
        spark,
        find_multi_creditor_lines(daybook, build_voucher_profile(daybook)).collect,
    )
    assert sorted((row.seq, row.voucher_key) for row in run.result) == [
        (0, "V0"),
        (1, "V0"),
    ]
    assert 0 < run.shuffled_bytes < MAX_SHUFFLE_BYTES


def test_creditor_lines_without_booked_tax_are_not_shuffled(spark, wide_daybook):
    column_overrides = {
        "voucher_key": expr("concat('V', voucher_key)"),
        "ledger": expr(
            "CASE seq WHEN 0 THEN 'TDS on Rent' WHEN 1 THEN 'Alpha' ELSE narration END"
        ),
        "ledger_group": expr("if(seq = 0, 'Duties & Taxes', 'Sundry Creditors')"),
    }
    daybook = spark.read.parquet(wide_daybook).withColumns(column_overrides)
    run = measure_execution(
        spark,
        build_booked_tax(
            daybook, vouchers=stage(build_voucher_profile(daybook), "vouchers")
        ).collect,
    )
    assert [(row.voucher_key, row.vendor, row.entry_type) for row in run.result] == [
        ("V0", "Alpha", "Fallback")
    ]
    assert 0 < run.shuffled_bytes < MAX_SHUFFLE_BYTES
