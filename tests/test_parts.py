"""Tests for tables partitioned by book."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from katauti.plans.book_audits import run_book_audits
from katauti.plans.book_folders import audit_book_folders
from katauti.plans.book_sections import classify_book_ledgers
from katauti.sinks import parts
from katauti.sinks.tables import OutputFolder
from tests.builders import to_multiset, write_files
from tests.effort import measure_execution
from tests.worked_example import book_files


def make_book_rows(spark, num_books, num_rows):
    columns = (
        "id AS seq",
        "CAST(id / 4 AS decimal(28,2)) AS tax",
        "date_add(DATE '0001-01-01', int(id)) AS month",
    )
    return spark.range(num_rows).selectExpr(
        f"string(id % {num_books}) AS book", *columns, "array('x') AS cells"
    )


def test_task_count_is_independent_of_book_count(spark, output):
    def count_tasks(num_books):
        df = make_book_rows(spark, num_books, 600)
        folder = OutputFolder(spark, f"{output}/{num_books}")
        books_df = df.select("book")
        run = measure_execution(
            spark,
            lambda: [
                to_multiset(folder.replace_parts("list", df, books_df))
                for _ in range(2)
            ],
        )
        assert run.result == [to_multiset(df)] * 2
        return run.tasks

    assert count_tasks(300) == count_tasks(3)


def test_partitions_spanning_arrow_batches_are_standard_parquet(
    spark, output, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    folder = OutputFolder(spark, output)
    df = make_book_rows(spark, 20, 420)
    assert to_multiset(
        folder.replace_parts("list", df, make_book_rows(spark, 21, 21).select("book"))
    ) == to_multiset(df)
    assert to_multiset(
        spark.read.parquet(folder.path("list")).drop("book_folder")
    ) == to_multiset(df)
    assert len(list(Path(folder.path("list")).glob("book_folder=*/*"))) == 20


def test_new_column_is_null_in_untouched_partitions(spark, output):
    folder = OutputFolder(spark, output)
    df = make_book_rows(spark, 2, 2).select("book", "seq")
    folder.replace_parts("list", df.select("book"), df.select("book"))
    update_df = df.where("book = '1'")
    assert to_multiset(
        folder.replace_parts("list", update_df, update_df.select("book"))
    ) == to_multiset([("0", None), ("1", 1)])


def test_partition_overwrite_works_on_table_written_by_spark_fallback(spark, output):
    folder = OutputFolder(spark, output)
    df = make_book_rows(spark, 3, 6)
    with patch.object(parts, "can_open", return_value=False):
        folder.replace_parts("list", df, df.select("book"))
    stored_df = folder.replace_parts(
        "list", df.where("seq = 0"), df.where("seq < 2").select("book")
    )
    assert to_multiset(stored_df) == to_multiset(df.where("seq = 0 OR book = '2'"))
    assert not parts.can_open("unknown://store/audits")


@pytest.mark.parametrize(
    "job", [run_book_audits, audit_book_folders, classify_book_ledgers]
)
def test_job_does_not_list_partition_files_on_driver(spark, tmp_path, output, job):
    tables = job(spark, write_files(tmp_path / "in", book_files("a")), output).tables
    assert {name: df.inputFiles() for name, df in tables.items()} == dict.fromkeys(
        tables, []
    )
    assert {path.name for path in Path(output).glob("*/book_folder=a/*")} == {
        parts.FILE_NAME
    }


def test_read_prunes_unselected_columns(spark, output):
    folder = OutputFolder(spark, output)
    df = make_book_rows(spark, 1, 6)
    folder.replace_parts("list", df, df.select("book"))
    (path,) = Path(folder.path("list")).glob("book_folder=*/*")
    # Deliberately corrupt the first column so that reading it would fail.
    path.write_bytes(path.read_bytes()[:4] + b"\xff" * 12 + path.read_bytes()[16:])
    assert to_multiset(folder.read("list", ["tax", "seq"])) == to_multiset(
        df.select("tax", "seq")
    )


def test_only_large_partitions_have_dictionary_encoding_and_statistics(spark, output):
    df = spark.range(1000).selectExpr(
        "if(id < 5, 'small', 'large') AS book", "id AS seq"
    )
    assert to_multiset(
        OutputFolder(spark, output).replace_parts("list", df, df.select("book"))
    ) == to_multiset(df)
    paths = sorted(Path(output).glob("list/book_folder=*/*"))
    column_chunks = [pq.read_metadata(path).row_group(0).column(0) for path in paths]
    assert [
        (chunk.has_dictionary_page, chunk.is_stats_set) for chunk in column_chunks
    ] == [(True, True), (False, False)]
