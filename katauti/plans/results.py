"""Output table names, the job result type and shared job helpers."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from katauti.storage import releasing_scratch

logger = logging.getLogger(__name__)

SECTION_MAP = "map_ledger_sections"
EXPENSES = "compute_withholding"
UNASSIGNED_LINES = "unassigned_expense_lines"
MISSING_PANS = "missing_pan_vendors"
MULTI_CREDITOR_LINES = "multi_creditor_vouchers"
BOOKED = "booked_tax_ledger"
UNCONSIDERED_VOUCHERS = "unconsidered_tax_vouchers"
BOOKS_REPORT = "reconcile_books"
BOOKS_SUMMARY = "books_vendor_summary"
FILED = "parse_returns"
FILING_REPORT = "reconcile_filing"
FILING_SUMMARY = "filing_vendor_pan_summary"

SECTION_CACHE = "section_cache"
TAX_LEDGERS = "tax_ledgers_used"
REJECTED_ROWS = "return_rejects"
UNUSABLE_FILES = "unusable_files"
REPEATED_SECTIONS = "repeated_sections"
VOUCHER_PROFILE = "voucher_profile"
LEDGER_PROFILE = "ledger_profile"


@dataclass(frozen=True)
class JobResult:
    """A job's persisted output ``tables`` and its metrics (counts and totals) in ``figures``."""

    tables: dict[str, DataFrame]
    figures: dict[str, Any] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def __or__(self, other: "JobResult") -> "JobResult":
        return JobResult(self.tables | other.tables, self.figures | other.figures)


def job(func: Callable[..., JobResult]) -> Callable[..., JobResult]:
    """Decorate a job so that its intermediate tables are cleaned up on exit. The job must persist all its results."""

    @wraps(func)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> JobResult:
        with releasing_scratch(spark):
            return func(spark, *args, **kwargs)

    return wrapper


def finish_job(title: str, tables: dict[str, DataFrame], **figures: Any) -> JobResult:
    """Log a job's metrics and return them with its tables as a :class:`JobResult`."""
    logger.info(
        "%s: %s",
        title,
        ", ".join(f"{name} {value}" for name, value in figures.items()) or "done",
    )
    return JobResult(tables, figures)
