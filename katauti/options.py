"""Configuration options that affect audit results."""

from dataclasses import dataclass
from decimal import Decimal

from katauti.functions.pan import PAN_PATTERN

COMPANY_YEAR = ("company_number", "fiscal_year")


@dataclass(frozen=True)
class ReturnLayout:
    """Regex patterns for a heading (group 1 is the section) and a banner (groups 1 and 2 are name and PAN).

    The default pattern does not match a heading such as ``194IA -``, so its rows stay under the previous section.
    """

    heading: str = r"(?U)\A([0-9]{3}[A-Za-z]?)\s*-"
    banner: str = rf"(?U)\A([^\n]*)(?:\n\s*)?:\s*({PAN_PATTERN})\z"


DEFAULT_LAYOUT = ReturnLayout()


@dataclass(frozen=True)
class AuditOptions:
    """Options that control how the audit rules are applied.

    Attributes:
        large_buyer: Whether the prior year's turnover exceeded 10 crore, which makes goods purchases (194Q) taxable.
        purchase_threshold: Value of goods purchases per vendor, in rupees, that is exempt under 194Q.
        tolerance: Maximum difference, in rupees, that is not flagged.
        booked_once: Report a vendor's booked tax only on its first section row of each month. Booked tax has no
            section, so by default it is duplicated on every section row and summaries count every copy.
        filed_once: Allocate each filed amount to a single vendor name in the books. By default it is duplicated for
            every name that shares the PAN.
        scope: Columns present in every input that separate unrelated books. They are added to every join and
            grouping key, so one job can audit many taxpayers.
        limit_scope: Expense line columns, such as ``COMPANY_YEAR``, that partition vendor totals. The master and
            the rules remain shared across these partitions.
        return_layout: Patterns that identify headings and vendor banners in the returns.
    """

    large_buyer: bool = False
    purchase_threshold: Decimal = Decimal(5_000_000)
    tolerance: Decimal = Decimal(1)
    booked_once: bool = False
    filed_once: bool = False
    scope: tuple[str, ...] = ()
    limit_scope: tuple[str, ...] = ()
    return_layout: ReturnLayout = DEFAULT_LAYOUT


DEFAULT_OPTIONS = AuditOptions()
