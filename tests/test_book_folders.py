"""Tests for processing multiple books in a single job. The corrupt input files are synthetic."""

from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pyarrow.compute as pc
import pytest
from pyspark.errors import PySparkException

from katauti import schemas
from katauti.classify.keywords import KeywordRules
from katauti.plans import audit, book_audits, book_deliveries, book_sections, results
from katauti.plans.book_folders import BOOK_STATUS, Books, audit_book_folders
from katauti.queries import audits
from katauti.queries.dataset import Dataset
from katauti.sinks.tables import OutputFolder
from katauti.sources import files
from katauti.sources.formats.grids import iter_sheet_rows
from tests.builders import (
    to_multiset,
    make_export_csv,
    make_export_workbook,
    make_df,
    make_voucher,
    write_files,
)
from tests.expected import expected_result
from tests.worked_example import DAYBOOK, EXPENSE, LEDGER_MASTER_ROWS, book_files


def test_multi_book_audit_matches_single_book_reports(spark, medium):
    books = Books.load(spark, Dataset(spark, medium).book_files)
    inputs = {
        kind.table.name: books.decoded.rows(kind)
        for kind in files.FILE_KINDS
        if kind.table
    }
    # The reference query assumes a large buyer; for a small buyer, goods ledgers have no section.
    inputs["section_cache"] = inputs["section_cache"].replace("194Q", "NA", "section")
    tables = {
        name: df.toArrow()
        for name, df in (
            inputs | {"return_blocks": books.decoded.return_blocks()}
        ).items()
    }
    expected = Counter()
    for (book,) in books.status.where("ready").select("book").collect():
        book_tables = {
            name: table.filter(pc.field("book") == book)
            for name, table in tables.items()
        }
        expected.update(
            {
                (book, *row): count
                for row, count in expected_result("reconcile_filing", **book_tables)[
                    1
                ].items()
            }
        )
    assert expected
    assert to_multiset(audits.audit_book_folders(spark, medium)) == expected


def test_status_reports_why_books_are_not_ready(spark, tmp_path):
    contents = {}
    for book in ("fine", "bare", "doubled", "broken", "lacking"):
        contents |= book_files(book)
    del contents["bare/cache.csv"], contents["lacking/rates.csv"]
    contents["fine/return 2.docx"] = contents["fine/return 1.docx"]
    contents["doubled/old daybook.xlsx"] = contents["doubled/Daybook.xlsx"]
    contents |= {
        "broken/return 2.docx": b"cut",
        "broken/overrides.csv": b"Name\n",
        "broken/Ledger.xlsx": b"",
    }
    books = Books.load(spark, write_files(tmp_path, contents))
    assert to_multiset(books.status) == to_multiset(
        [
            ("fine", "ok", "ok", "ok", "ok", "ok", "missing", True),
            ("bare", "ok", "ok", "ok", "ok", "missing", "missing", True),
            ("doubled", "several", "ok", "ok", "ok", "ok", "missing", False),
            (
                "broken",
                "ok",
                "unreadable",
                "unreadable",
                "ok",
                "ok",
                "bad_header",
                False,
            ),
            ("lacking", "ok", "ok", "ok", "missing", "ok", "missing", False),
        ]
    )
    assert to_multiset(books.scorecards()) == to_multiset(
        [("fine", 7001, 7000, 152800, 3, 1, 0, 0), ("bare", 0, 7000, 76400, 3, 0, 0, 0)]
    )


def test_rerun_overwrites_only_partitions_of_input_books(spark, tmp_path, output):
    audit_book_folders(
        spark,
        write_files(tmp_path / "first", book_files("007") | book_files("b=2")),
        output,
    )
    corrected_files = book_files("007") | {
        "007/Ledger.xlsx": make_export_workbook(
            schemas.LEDGER_MASTER,
            [*LEDGER_MASTER_ROWS, {"name": "Gamma", "tax_number": "1234"}],
        ),
        "007/overrides.csv": make_export_csv(
            schemas.VENDOR_OVERRIDES, [{"vendor": "Beta", "applicable": "No"}]
        ),
    }
    result = audit_book_folders(
        spark, write_files(tmp_path / "second", corrected_files), output
    )
    read_output = OutputFolder(spark, output).read
    assert result.figures == {"audited": 1, "not_ready": 0}
    assert dict(read_output(results.EXPENSES).groupBy("book").sum("tax").collect()) == {
        "007": 400,
        "b=2": 7001,
    }
    assert to_multiset(read_output(results.MISSING_PANS)) == to_multiset(
        [("b=2", "Gamma")]
    )
    assert read_output(BOOK_STATUS).count() == 2


def test_file_discovery_includes_empty_and_unusually_named_files(spark, tmp_path):
    contents = (
        book_files("_acme")
        | book_files("no cache")
        | book_files("no return")
        | book_files("odd")
    )
    contents |= {
        "no cache/cache.csv": b"",
        "no return/return 2.docx": b"",
        "odd/~$Daybook.xlsx": b"a lock file",
    }
    contents["odd/.old/~q2.DOCX"] = contents["odd/return 1.docx"]
    contents["odd/TDSRates.csv"] = contents.pop("odd/rates.csv")
    contents["odd/cache of rates.csv"] = contents.pop("odd/cache.csv")
    contents["odd/corporates override.csv"] = b"Vendor,TDS Applicable\nBeta,No\n"
    books = Books.load(spark, write_files(tmp_path, contents))
    assert to_multiset(books.decoded.unusable().select("path")) == to_multiset(
        [("no cache/cache.csv",), ("no return/return 2.docx",)]
    )
    assert to_multiset(
        books.scorecards().select("book", "calculated", "filed")
    ) == to_multiset([("_acme", 7001, 76400), ("odd", 400, 152800)])


def get_file_mtimes(output, book):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(output).glob(f"*/book_folder={book}/*")
    }


def test_failed_or_empty_overwrite_preserves_other_partitions(spark, output):
    folder = OutputFolder(spark, output)
    df = spark.createDataFrame([("a", 1), ("b", 2)], "book string, tax int")
    folder.replace_parts("list", df, df.select("book"))
    mtimes_before = get_file_mtimes(output, "b")
    book_a_df = df.where("book = 'a'")
    with pytest.raises(PySparkException):
        folder.replace_parts(
            "list",
            book_a_df.selectExpr("book", "int(raise_error(book)) AS tax"),
            book_a_df.select("book"),
        )
    assert to_multiset(folder.read("list")) == to_multiset(df)
    assert to_multiset(
        folder.replace_parts("list", df.limit(0), book_a_df.select("book"))
    ) == to_multiset([("b", 2)])
    assert get_file_mtimes(output, "b") == mtimes_before != {}


def test_large_buyer_flag_and_section_cache_are_scoped_per_book(
    spark, tmp_path, output
):
    daybook = DAYBOOK + make_voucher(
        7, "2024-08-01", "Beta", (EXPENSE, "Steel", -6_000_000)
    )
    contents = (
        book_files("large", daybook)
        | book_files("small", daybook)
        | book_files("new")
        | {"bad/x.docx": b""}
    )
    del contents["new/cache.csv"]
    input_dir = write_files(tmp_path / "in", contents)
    classifier_calls = []

    def classifier(uncached_df):
        classifier_calls.append(sorted(row.ledger for row in uncached_df.collect()))
        return KeywordRules(
            make_df(
                spark,
                schemas.SECTION_KEYWORDS,
                [{"keyword": "steel", "section": "194Q"}],
            )
        )(uncached_df)

    large_buyers_df = spark.createDataFrame([("large", True)], schemas.LARGE_BUYERS.ddl)
    result = book_audits.run_book_audits(
        spark, input_dir, output, large_buyers_df, classifier
    )
    assert result[audit.OVERVIEW].count() == 3 * len(audit.REPORTS)
    assert to_multiset(
        result[audit.OVERVIEW].where(f"report = '{results.EXPENSES}'").drop("report")
    ) == to_multiset(
        [("large", True, 7, 8001), ("small", False, 7, 7001), ("new", False, 6, 0)]
    )
    assert to_multiset(
        result[results.SECTION_MAP].where("ledger IN ('Steel', 'Cover')").drop("ledger")
    ) == to_multiset(
        [(book, "cover", "194D", "cache", None, 3) for book in ("large", "small")]
        + [(book, "steel", "194Q", "classifier", 1, 4) for book in ("large", "small")]
        + [("new", "cover", "NA", "none", 1, None)]
    )
    assert result[audit.RUN_COUNTS].where("book = 'large'").first()[1:] == (
        5,
        4,
        1,
        7,
        7,
        3,
    )

    rerun_result = book_sections.classify_book_ledgers(
        spark, input_dir, output, classifier
    )
    assert classifier_calls == [
        ["Cover", "Freight", "Legal Fees", "Steel", "Tea"],
        ["Cover", "Freight", "Legal Fees", "Tea"],
    ]
    assert to_multiset(rerun_result[book_sections.UNCLASSIFIED_BOOKS]) == to_multiset(
        [("bad", "missing", "missing")]
    )


def test_reaudits_only_books_with_changed_files(spark, tmp_path, output):
    contents = (
        book_files("same")
        | book_files("more")
        | book_files("broken")
        | book_files("gone")
    )
    input_dir = write_files(
        tmp_path / "in", contents | {"late/rates.csv": b"", "never/rates.csv": b""}
    )
    book_audits.reaudit_changed_books(spark, input_dir, output)
    mtimes_before = get_file_mtimes(output, "same")
    write_files(
        input_dir,
        book_files("late")
        | {"more/q2.docx": contents["more/return 1.docx"], "broken/rates.csv": b"?"},
    )
    for name in book_files("gone"):
        Path(input_dir, name).unlink()

    with patch.object(
        book_audits, "_actions", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        book_audits.reaudit_changed_books(spark, input_dir, output)
    result = book_audits.reaudit_changed_books(spark, input_dir, output)
    assert to_multiset(result[book_audits.BOOK_ACTIONS].drop("ready")) == to_multiset(
        [
            ("same", "kept", 0),
            ("more", "reaudited", 1),
            ("broken", "withdrawn", 1),
            ("gone", "withdrawn", 0),
            ("late", "new", 5),
            ("never", "not_ready", 0),
        ]
    )
    filed_by_book = dict(
        result[results.FILING_REPORT].groupBy("book").sum("filed").collect()
    )
    assert filed_by_book == {"same": 76400, "more": 152800, "late": 76400}
    assert get_file_mtimes(output, "same") == mtimes_before != {}


def test_registers_are_exported_in_display_order(spark, tmp_path, output):
    reversed_daybook = sorted(DAYBOOK, key=lambda line: -line["voucher_key"])
    input_dir = write_files(tmp_path / "in", book_files("a", reversed_daybook))
    registers = book_deliveries.export_registers(spark, input_dir, output)

    def collect_column(register, name):
        return [row[name] for row in registers[register].orderBy("position").collect()]

    assert collect_column("expenses", "tax") == [400, 0, 6000, 601, 0, 0]
    assert collect_column("expenses", "position") == [1, 2, 3, 4, 5, 6]
    assert collect_column("booked", "month_label") == ["Jun-24", "May-24", "Apr-24"]
    assert collect_column("filed", "challan_no") == ["00011", "00012", "00013"]


def test_reexporting_corrected_book_clears_stale_discrepancies(spark, tmp_path, output):
    def export_and_count_rows(daybook):
        input_dir = write_files(
            tmp_path / "in", book_files("a", daybook) | book_files("clean", DAYBOOK[:3])
        )
        sheets = book_deliveries.export_discrepancies(spark, input_dir, output).tables
        return {name: df.count() for name, df in sheets.items()}

    assert list(export_and_count_rows(DAYBOOK).items()) == [
        ("Unassigned Vendors", 1),
        ("Missing PAN", 1),
        ("Multiple Creditors in Key", 3),
        ("Not Considered", 1),
    ]
    assert set(export_and_count_rows(DAYBOOK[:3]).values()) == {0}
    assert [
        list(iter_sheet_rows(path.read_bytes(), ""))
        for path in Path(output).glob("*/*.xlsx")
    ] == [[], [], []]
