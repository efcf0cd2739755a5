import json
from pathlib import Path

import pytest

from katauti import cli
from tests.builders import write_files
from tests.worked_example import book_files


@pytest.fixture
def command(spark, output, capsys):
    def run_cli(*args):
        exit_code = cli.run(
            spark, cli.build_parser().parse_args([*args, "--output", output])
        )
        captured = capsys.readouterr()
        return json.loads(captured.out) if exit_code == 0 else captured.err

    return run_cli


def test_steps_run_individually_on_exported_files(command, tmp_path, output):
    book_dir = f"{write_files(tmp_path, book_files('book'))}/book"
    assert "run its step first" in command("filing")
    extract_metrics = command(
        "extract",
        "--daybook",
        f"{book_dir}/Daybook.xlsx",
        "--ledger-master",
        f"{book_dir}/Ledger.xlsx",
    )
    assert extract_metrics["rows"] == 17
    assert (
        command("sections", "--section-cache", f"{book_dir}/cache.csv")["ledgers"] == 4
    )
    assert command("withholding", "--section-rates", f"{book_dir}/rates.csv") == {
        "vouchers": 6,
        "rows": 6,
    }
    assert command("books", "--booked-once")["booked"] == "7250.00"
    assert command("returns", "--return-documents", f"{book_dir}/return 1.docx") == {
        "rows": 3
    }
    assert command("filing") == {
        "calculated": 7001,
        "booked": "13850.00",
        "filed": "76400.00",
    }
    assert command("export") == {"files": 1, "further_volumes": 0}
    assert len(list(Path(output).glob("*/*.xlsx"))) == 2
    (cache_file,) = Path(output).glob("lists/section_cache/*.csv")
    assert cache_file.read_text().splitlines()[:2] == [
        "Ledger,TDS Section,In Use,Ledger_norm",
        "Freight,194C,Yes,freight",
    ]
    assert [
        part_file.read_text()
        for part_file in Path(output).glob("lists/missing_pan_vendors/*.csv")
    ] == ["vendor\nGamma\n"]


def test_book_audits_read_large_buyer_flags_from_file(command, tmp_path):
    source_dir = write_files(tmp_path / "books", book_files("a") | {"b/rates.csv": b""})
    write_files(tmp_path, {"flags.csv": b"book,large_buyer\na,yes\n"})
    metrics = command(
        "book-audits", source_dir, "--large-buyers", str(tmp_path / "flags.csv")
    )
    assert metrics == {
        "audited": 1,
        "not_ready": 1,
        "newly_classified": 0,
        "left_out": 1,
    }


def test_stream_processes_available_data_and_terminates(command, worked):
    assert command("stream", "booked-tax", f"{worked}/daybook.parquet") == {"rows": 3}
