"""Tests for job input and output contracts: clear errors, idempotent reruns, and recovery after interruption."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, trunc

from katauti import schemas, storage
from katauti.errors import AuditError, MissingInputError, SchemaError
from katauti.options import AuditOptions
from katauti.plans import audit, extract, maintenance, results, steps
from katauti.sinks.tables import SCHEMA_MARKER_FILE, OutputFolder, SnapshotTable
from katauti.sources.inputs import AuditInputs
from tests.builders import to_multiset, sheet_xml, write_files, write_table, make_xlsx
from tests.expected import actual_result, expected_result
from tests.worked_example import DAYBOOK, book_files


def test_extracts_preserve_rows_and_are_idempotent(spark, awkward, output):
    inputs = AuditInputs.in_folder(awkward)
    for _ in range(2):
        daybook_result = extract.extract_daybook(spark, inputs.daybook, output)
        master_result = extract.extract_ledger_master(
            spark, inputs.ledger_master, output
        )
    source_df = spark.read.parquet(inputs.daybook)
    assert actual_result(daybook_result["daybook"]) == actual_result(
        source_df.withColumn("month", trunc("voucher_date", "month"))
    )
    assert actual_result(master_result["ledger_master"]) == actual_result(
        spark.read.parquet(inputs.ledger_master)
    )
    assert daybook_result.figures == {"rows": source_df.count(), "columns": 31}
    assert (Path(output) / f"daybook/month={date(2024, 4, 1)}").is_dir()
    with pytest.raises(AuditError, match="would replace"):
        extract.extract_daybook(spark, f"{output}/daybook", output)


def test_extract_is_stale_after_source_changes(spark, tmp_path, output):
    folder = OutputFolder(spark, output)
    table = schemas.LEDGER_MASTER
    source = write_table(tmp_path, table, [{"name": "Alpha"}])
    assert not extract.is_extract_current(folder, table, source)
    extract.extract_ledger_master(spark, source, output)
    assert extract.is_extract_current(folder, table, source)
    assert extract.is_extract_current(folder, table, None)
    write_table(tmp_path, table, [{"name": "Alpha"}, {"name": "Beta"}])
    assert not extract.is_extract_current(folder, table, source)


def test_schema_error_names_missing_or_mistyped_column(spark, worked, tmp_path, output):
    daybook = spark.read.parquet(f"{worked}/daybook.parquet")
    with pytest.raises(SchemaError, match="narration"):
        extract.extract_daybook(spark, daybook.drop("narration"), output)
    daybook.withColumn("amount", col("amount").cast("double")).write.parquet(
        str(tmp_path / "floats")
    )
    with pytest.raises(SchemaError, match="amount is double"):
        maintenance.validate_daybook(spark, str(tmp_path / "floats"), output)


def test_schema_error_names_missing_workbook_columns(spark, tmp_path, output):
    sheet_rows = [["$Name", "$IncomeTaxNumber", "$PartyGSTIN"], ["Alpha"]]
    write_files(tmp_path, {"Ledger.xlsx": make_xlsx({"Sheet1": sheet_xml(sheet_rows)})})
    with pytest.raises(SchemaError, match=r"lacks .*\$Parent"):
        extract.extract_ledger_master(spark, str(tmp_path / "Ledger.xlsx"), output)


def test_audit_supports_workbook_with_string_voucher_keys(
    spark, worked, tmp_path, output
):
    write_files(
        tmp_path,
        book_files(
            "b",
            [{**line, "voucher_key": f"V{line['voucher_key']}"} for line in DAYBOOK],
        ),
    )
    job = audit.Audit(
        spark,
        replace(AuditInputs.in_folder(worked), daybook=f"{tmp_path}/b/Daybook.xlsx"),
        output,
    )
    assert job.run().figures.items() >= {"vouchers": 6, "calculated": 7001}.items()
    assert to_multiset(job.folder.read(results.UNCONSIDERED_VOUCHERS)) == to_multiset(
        [("V4", "Journal")]
    )


@pytest.mark.parametrize(
    "name", ["daybook", "ledger_master", "section_cache", "section_rates"]
)
def test_error_names_missing_input(spark, worked, output, name):
    inputs = replace(AuditInputs.in_folder(worked), **{name: f"{worked}/nowhere"})
    with pytest.raises(MissingInputError, match=name):
        steps.run_withholding(spark, inputs, output)


def test_step_fails_before_writing_when_dependency_is_missing(spark, worked, output):
    inputs = AuditInputs.in_folder(worked)
    with pytest.raises(MissingInputError, match=results.EXPENSES):
        steps.run_books_reconciliation(spark, inputs, output)
    with pytest.raises(MissingInputError, match=results.EXPENSES):
        steps.run_filing_reconciliation(spark, output)
    with pytest.raises(MissingInputError, match="return_blocks"):
        audit.Audit(spark, replace(inputs, return_blocks=None), output).run()
    assert not Path(output).exists()


def test_single_audit_rejects_multi_book_scope(spark, worked, output):
    with pytest.raises(AuditError, match="one taxpayer"):
        audit.Audit(
            spark,
            AuditInputs.in_folder(worked),
            output,
            AuditOptions(scope=schemas.BOOK),
        )


def test_empty_result_creates_no_table_but_clears_existing_one(spark, output):
    folder = OutputFolder(spark, output)
    folder.write_unless_empty("list", spark.range(0))
    assert not Path(folder.path("list")).exists()
    assert folder.write_unless_empty("list", spark.range(3)).count() == 3
    folder.write_unless_empty("list", spark.range(0))
    assert folder.read("list").isEmpty()


def test_partition_values_need_not_be_valid_directory_names(spark, output):
    names = [
        "",
        "é",
        "è",
        "a/b",
        "a_b",
        "..",
        "_x",
        "x" * 300,
        "x" * 301,
        "1",
        "01",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    books_df = spark.createDataFrame([(name,) for name in names], "book string")
    folder = OutputFolder(spark, output)
    for _ in range(2):
        folder.replace_parts("books", books_df, books_df)
    assert to_multiset(folder.read("books")) == to_multiset(books_df)
    assert len(list(Path(folder.path("books")).glob("book_folder=*"))) == len(names)


def test_unmanaged_directory_is_not_overwritten(spark, output):
    user_file = Path(output) / "daybook" / "notes.txt"
    user_file.parent.mkdir(parents=True)
    user_file.write_text("keep")
    with pytest.raises(AuditError, match="will not be replaced"):
        OutputFolder(spark, output).write("daybook", spark.range(1))
    assert user_file.read_text() == "keep"


def test_failed_write_leaves_snapshot_intact(spark, output):
    table = SnapshotTable(OutputFolder(spark, output), "state")
    for _ in range(3):
        table.write(table.followed_by(spark.range(2)))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id")
        )
    assert table.read().count() == 6
    assert table.write(table.followed_by(spark.range(2))).count() == 8


def test_releasing_scratch_deletes_only_data_staged_inside_context(spark):
    retained_df = storage.stage(spark.range(3), "kept")
    with storage.releasing_scratch(spark):
        released_path, *_ = storage.stage(spark.range(3), "released").inputFiles()
    assert not storage.exists(spark, released_path)
    assert retained_df.count() == 3


def test_cluster_requires_shared_scratch_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(AuditError, match=storage.CHECKPOINT_DIR_KEY):
        storage.new_scratch_location(cluster_session, "lines")


def test_resumed_audit_skips_completed_steps(spark, worked, output):
    requested_ledgers = []

    def classifier(uncached_df):
        requested_ledgers.extend(row.ledger for row in uncached_df.collect())
        return uncached_df.withColumn("section", lit("194D"))

    job = audit.Audit(
        spark, AuditInputs.in_folder(worked), output, classifier=classifier
    )
    assert job.run_through("books") == ["inputs", "sections", "withholding", "books"]

    # Simulate an interrupted write, which leaves a marker file without its trailing newline.
    marker = Path(job.folder.path(results.BOOKED)) / SCHEMA_MARKER_FILE
    marker.with_name(f".{SCHEMA_MARKER_FILE}.crc").unlink()
    marker.write_text(marker.read_text()[:20])
    assert job.run_through("filing", resume=True) == ["books", "filing"]
    assert (
        job.run(resume=True).figures.items()
        >= {"calculated": 7001, "filed": 76400, "cached_keys": 4}.items()
    )

    reconfigured_job = replace(job, options=AuditOptions(large_buyer=True))
    assert reconfigured_job.run_through("sections", resume=True) == [
        "inputs",
        "sections",
    ]
    assert requested_ledgers == ["Tea"]


def test_every_line_is_either_clean_or_quarantined(spark, awkward, output):
    result = maintenance.validate_daybook(spark, f"{awkward}/daybook.parquet", output)
    combined_df = result[maintenance.CLEAN_LINES].unionByName(
        result[maintenance.QUARANTINED_LINES].drop("issues")
    )
    assert actual_result(combined_df) == actual_result(
        spark.read.parquet(f"{awkward}/daybook.parquet")
    )


def test_merge_is_idempotent_and_independent_of_batching(spark, awkward, output):
    changes_df = spark.read.parquet(f"{awkward}/daybook_changes.parquet")
    for batch_filter in ("seq % 2 = 1", "seq % 2 = 0", "seq % 3 = 0"):
        result = maintenance.merge_changes(
            spark, f"{awkward}/daybook.parquet", changes_df.where(batch_filter), output
        )
    assert actual_result(result[maintenance.MERGED_DAYBOOK]) == expected_result(
        "merge_voucher_changes", awkward
    )
    invalid_df = changes_df.where("voucher_key IS NULL OR alter_id IS NULL").distinct()
    assert to_multiset(result[maintenance.QUARANTINED_CHANGES]) == to_multiset(
        invalid_df
    )


def test_restated_expenses_match_full_recompute_of_merged_daybook(
    spark, awkward, output
):
    inputs = AuditInputs.in_folder(awkward)
    changes_path = f"{awkward}/daybook_changes.parquet"
    result = maintenance.restate_withholding(
        spark, inputs, changes_path, output, AuditOptions(large_buyer=True)
    )
    rule_tables = {
        table.name: pq.read_table(getattr(inputs, table.name))
        for table in schemas.RULE_TABLES
    }
    merged_daybook = (
        SnapshotTable(OutputFolder(spark, output), maintenance.MERGED_DAYBOOK)
        .read()
        .toArrow()
    )
    assert actual_result(result[results.EXPENSES]) == expected_result(
        "compute_withholding", daybook=merged_daybook, **rule_tables
    )
