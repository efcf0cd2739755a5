"""Check that each stream matches its batch SQL result when run in micro-batches and restarted after a mid-batch failure."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from katauti import schemas
from katauti.queries import filings, streams
from katauti.queries.dataset import LARGE_BUYER
from katauti.sources.inputs import AuditInputs
from katauti.streaming import tables
from katauti.streaming.changes import BackdatedChangeStream, VoucherVersionStream
from katauti.streaming.daybook import (
    BookedTaxStream,
    NewLedgerStream,
    ThresholdAlertStream,
    VendorTotalsStream,
)
from katauti.streaming.returns import ReturnIntakeStream
from tests.builders import to_multiset, body_xml, make_docx, make_df, write_files
from tests.expected import actual_result, expected_result
from tests.worked_example import DAYBOOK, RETURN_CONTENT

ONE_FILE_PER_BATCH = {"maxFilesPerTrigger": "1"}

# SQL statement name -> (job class, source table, whether input must be ordered, function returning extra arguments).
JOBS = {
    "stream_booked_tax": (BookedTaxStream, "daybook", False, lambda inputs: ()),
    "stream_vendor_totals": (
        VendorTotalsStream,
        "daybook",
        False,
        lambda inputs: (inputs, LARGE_BUYER),
    ),
    "stream_threshold_alerts": (
        ThresholdAlertStream,
        "daybook",
        True,
        lambda inputs: (inputs, LARGE_BUYER),
    ),
    "stream_new_ledgers": (
        NewLedgerStream,
        "daybook",
        True,
        lambda inputs: (inputs.section_cache,),
    ),
    "stream_voucher_versions": (
        VoucherVersionStream,
        "daybook_changes",
        False,
        lambda inputs: (),
    ),
    "stream_backdated_changes": (
        BackdatedChangeStream,
        "daybook_changes",
        False,
        lambda inputs: (),
    ),
}


def make_failing_job(job_class, failing_batch_id):
    """Return a job subclass that fails after writing the given batch but before committing it to the checkpoint."""

    class FailingJob(job_class):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            if batch_id == failing_batch_id:
                raise InterruptedError("stopped for the test")

    return FailingJob


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_batching_and_restarts(
    spark, awkward, tmp_path, output, monkeypatch, name
):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)
    job_class, source_table, requires_order, get_extra_args = JOBS[name]
    rows = pq.read_table(f"{awkward}/{source_table}.parquet")
    rows = rows.sort_by("seq") if requires_order else rows
    source = tmp_path / "feed"
    batch_size = len(rows) // 3 + 1
    source.mkdir()
    for batch_id in range(3):
        pq.write_table(
            rows.slice(batch_id * batch_size, batch_size),
            source / f"{batch_id}.parquet",
        )
        os.utime(source / f"{batch_id}.parquet", (1_700_000_000 + batch_id,) * 2)

    args = spark, str(source), output, *get_extra_args(AuditInputs.in_folder(awkward))
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        make_failing_job(job_class, 1)(
            *args, read_options=ONE_FILE_PER_BATCH
        ).catch_up()
    assert actual_result(
        job_class(*args, read_options=ONE_FILE_PER_BATCH).catch_up()
    ) == expected_result(name, awkward)


def test_returns_are_ingested_exactly_once_at_any_age_and_corrupt_files_are_quarantined(
    spark, tmp_path, output
):
    content = make_docx(body_xml(*RETURN_CONTENT))
    # cut.docx is deliberately truncated to simulate a corrupt file.
    source = write_files(
        tmp_path / "in box",
        {"a/q1.docx": content, "a/cut.docx": content[:99], "a/0.docx": b""},
    )
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        make_failing_job(ReturnIntakeStream, 0)(spark, source, output).catch_up()
    job = ReturnIntakeStream(spark, source, output)
    job.catch_up()
    write_files(source, {"a/q2.docx": content, "_b/q1.docx": content})
    os.utime(Path(source) / "_b/q1.docx", (1_000_000_000,) * 2)
    totals_df = (
        job.catch_up()
        .where("section = '194C'")
        .select("book", "documents", "deductions", "filed")
    )
    assert to_multiset(totals_df) == to_multiset([("a", 2, 2, 800), ("_b", 1, 1, 400)])
    assert job.deductions.read().count() == 9
    assert {row.path for row in job.unreadable_files().collect()} == {
        "a/cut.docx",
        "a/0.docx",
    }


def test_paths_read_per_batch_do_not_grow_over_time(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)
    read_parquet = DataFrameReader.parquet
    paths_by_batch = []
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda self, *paths: paths_by_batch[-1].extend(paths)
        or read_parquet(self, *paths),
    )
    job = BookedTaxStream(spark, output, output)
    for batch_id in range(8):
        paths_by_batch.append([])
        lines = [{**line, "voucher_key": batch_id * 10_000} for line in DAYBOOK[:3]]
        job.process(make_df(spark, schemas.DAYBOOK, lines), batch_id)
    assert len(paths_by_batch[7]) == len(paths_by_batch[3])
    assert len(list(Path(output, job.totals.name).glob("slot-*"))) == 4
    assert to_multiset(job.result().drop("month")) == to_multiset(
        [("Alpha", 8, 3200, 0)]
    )


def test_streaming_return_totals_match_batch_totals(spark, small):
    expected_df = (
        filings.parse_return_documents(spark, small)
        .groupBy("book", "month", "section")
        .sum("amount_paid", "tax")
    )
    assert to_multiset(
        streams.stream_return_intake(spark, small).drop("documents", "deductions")
    ) == to_multiset(expected_df)
