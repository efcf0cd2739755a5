"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from katauti.queries.dataset import LARGE_BUYER, Dataset
from katauti.schemas import DAYBOOK_CHANGES
from katauti.streaming.changes import BackdatedChangeStream, VoucherVersionStream
from katauti.streaming.daybook import (
    BookedTaxStream,
    NewLedgerStream,
    ThresholdAlertStream,
    VendorTotalsStream,
)
from katauti.streaming.returns import ReturnIntakeStream


def stream_voucher_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each changed voucher."""
    dataset = Dataset(spark, folder)
    return VoucherVersionStream(
        spark, dataset.location(DAYBOOK_CHANGES.name), dataset.output
    ).catch_up()


def stream_backdated_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return, per day, the changes made to vouchers after their quarter ended."""
    dataset = Dataset(spark, folder)
    return BackdatedChangeStream(
        spark, dataset.location(DAYBOOK_CHANGES.name), dataset.output
    ).catch_up()


def stream_vendor_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vendor's spend per section and the amount remaining under the threshold."""
    dataset = Dataset(spark, folder)
    return VendorTotalsStream(
        spark, dataset.inputs.daybook, dataset.output, dataset.inputs, LARGE_BUYER
    ).catch_up()


def stream_threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line at which each vendor first reaches a section's threshold."""
    dataset = Dataset(spark, folder)
    return ThresholdAlertStream(
        spark, dataset.inputs.daybook, dataset.output, dataset.inputs, LARGE_BUYER
    ).catch_up()


def stream_booked_tax(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booked tax per month and vendor."""
    dataset = Dataset(spark, folder)
    return BookedTaxStream(spark, dataset.inputs.daybook, dataset.output).catch_up()


def stream_new_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the queue of expense ledgers missing from the section cache."""
    dataset = Dataset(spark, folder)
    return NewLedgerStream(
        spark, dataset.inputs.daybook, dataset.output, dataset.inputs.section_cache
    ).catch_up()


def stream_return_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest incoming Word tax returns and return the filed totals per book, month and section."""
    dataset = Dataset(spark, folder)
    return ReturnIntakeStream(
        spark, dataset.book_files.returns, dataset.output
    ).catch_up()
