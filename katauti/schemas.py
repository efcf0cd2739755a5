"""Input table schemas, including each column's header in exported files."""

from dataclasses import dataclass, replace
from typing import NamedTuple

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"
PERCENT = "decimal(7,4)"

# Key columns that isolate each taxpayer's data when several are audited in one run.
BOOK = ("book",)


class Field(NamedTuple):
    name: str
    type: str
    header: str | None = None


@dataclass(frozen=True)
class Table:
    """Input table schema. ``needed`` lists the columns required by the rules; the others are optional."""

    name: str
    fields: tuple[Field, ...]
    needed: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def exported_fields(self) -> list[Field]:
        return [field for field in self.fields if field.header]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def with_text_keys(self) -> "Table":
        """Return a copy with ``voucher_key`` typed as string, for accounting systems that use text keys."""
        fields = (
            field._replace(type="string") if field.name == "voucher_key" else field
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))


# Row position in the source. This is the ordering column for every "first" and "last" in the rules.
SEQ = Field("seq", "bigint")

# Columns of the accounting system's voucher-line view.
VOUCHER_LINE_FIELDS = (
    Field("voucher_key", "bigint", "$Key"),
    Field("master_id", "bigint", "$MasterId"),
    Field("alter_id", "bigint", "$AlterID"),
    Field("voucher_number", "string", "$VoucherNumber"),
    Field("voucher_date", "date", "$Date"),
    Field("voucher_type", "string", "$VoucherTypeName"),
    Field("line_no", "int", "$Led_Lineno"),
    Field("entry_side", "string", "$Type"),
    Field("ledger", "string", "$LedgerName"),
    Field("amount", MONEY, "$Amount"),
    Field("ledger_parent", "string", "$Led_Parent"),
    Field("ledger_group", "string", "$Led_Group"),
    Field("party", "string", "$Party_LedName"),
    Field("voucher_gstin", "string", "$Vch_GSTIN"),
    Field("ledger_gstin", "string", "$Led_GSTIN"),
    Field("party_gst_type", "string", "$Party_GST_Type"),
    Field("gst_classification", "string", "$GST_Classification"),
    Field("narration", "string", "$Narration"),
    Field("entered_by", "string", "$EnteredBy"),
    Field("last_event", "string", "$LastEventinVoucher"),
    Field("updated_date", "date", "$UpdatedDate"),
    Field("updated_time", "string", "$UpdatedTime"),
    Field("ledger_nature", "string", "$Nature_Led"),
    Field("ledger_mid", "bigint", "$Led_MID"),
    Field("company_name", "string", "$CompanyName"),
    Field("year_from", "date", "$Year_from"),
    Field("year_to", "date", "$Year_to"),
    Field("company_number", "string", "$Company_number"),
    Field("data_path", "string", "$Path"),
)

DAYBOOK = Table(
    "daybook",
    (SEQ, *VOUCHER_LINE_FIELDS),
    needed=(
        "seq",
        "voucher_key",
        "voucher_date",
        "ledger",
        "amount",
        "ledger_group",
        "party",
    ),
)

DAYBOOK_CHANGES = Table(
    "daybook_changes",
    (SEQ, Field("fetched_at", "timestamp"), *VOUCHER_LINE_FIELDS),
    needed=(*DAYBOOK.needed, "alter_id", "last_event"),
)

# Columns of the accounting system's ledger list.
LEDGER_MASTER = Table(
    "ledger_master",
    (
        SEQ,
        Field("bank_last_import_date", "date", "$BankLastImportStmtDate"),
        Field("name", "string", "$Name"),
        Field("tax_number", "string", "$IncomeTaxNumber"),
        Field("gst_registration_type", "string", "$GSTRegistrationType"),
        Field("parent", "string", "$Parent"),
        Field("gstin", "string", "$PartyGSTIN"),
        Field("payment_address", "string", "$VirtualPaymentAddress"),
        Field("bank_statement_format", "string", "$BankLastFetchStmtFormat"),
        Field("transfer_mode", "string", "$DefaultTransferMode"),
        Field("withdraw_voucher_type", "string", "$DefaultWithdrawVchType"),
        Field("deposit_voucher_type", "string", "$DefaultDepositVchType"),
        Field("contra_voucher_type", "string", "$DefaultContraVchType"),
        Field("bank_account", "string", "$BankLastFetchBalAcctNum"),
        Field("bank_match_config", "string", "$BankPerfectMatchConfig"),
        Field("deposit_series", "string", "$DefaultNumSeriesDeposit"),
        Field("withdraw_series", "string", "$DefaultNumSeriesWithdrawl"),
        Field("transfer_series", "string", "$DefaultNumSeriesInternalTransfer"),
        Field("advice_emails", "string", "$PymtAdvCCEmailIds"),
        Field("bank_auto_reconcile", "string", "$BankIsReconcilePerfectMatches"),
        Field("advice_online", "string", "$IsPymtAdvOnline"),
        Field("advice_cc", "string", "$IsPymtAdvCCEnabled"),
        Field("advice_billwise", "string", "$IsIncludePymtAdvBillWise"),
        Field("bank_balance", MONEY, "$BankLastFetchBalance"),
        Field("bank_balance_time", "string", "$BankLastFetchBalanceDateTime"),
        Field("master_type", "string", "Type"),
    ),
    needed=("seq", "name", "tax_number", "gstin"),
)

# Columns of the three manually maintained rule files.
SECTION_CACHE = Table(
    "section_cache",
    (
        SEQ,
        Field("ledger", "string", "Ledger"),
        Field("section", "string", "TDS Section"),
        Field("in_use", "string", "In Use"),
        Field("ledger_norm", "string", "Ledger_norm"),
    ),
    needed=("seq", "ledger", "section"),
)

SECTION_RATES = Table(
    "section_rates",
    (
        SEQ,
        Field("section", "string", "Section"),
        Field("rate", "string", "Rate"),
        Field("rate_individual", "string", "Rate for individual"),
        Field("limit1", "string", "Limit 1"),
        Field("limit2", "string", "Limit 2"),
    ),
    needed=("seq", "section", "rate", "rate_individual", "limit1", "limit2"),
)

VENDOR_OVERRIDES = Table(
    "vendor_overrides",
    (
        SEQ,
        Field("vendor", "string", "Vendor"),
        Field("applicable", "string", "TDS Applicable"),
        Field("section", "string", "TDS Section"),
        Field("reason", "string", "Reason"),
    ),
    needed=("seq", "vendor"),
)

RULE_TABLES = (LEDGER_MASTER, SECTION_CACHE, SECTION_RATES, VENDOR_OVERRIDES)

SECTION_KEYWORDS = Table(
    "section_keywords",
    (SEQ, Field("keyword", "string"), Field("section", "string")),
    needed=("seq", "keyword", "section"),
)

CLASSIFIER_REPLIES = Table(
    "classifier_replies",
    (
        Field("batch_id", "bigint"),
        Field("received_at", "timestamp"),
        Field("asked", "array<string>"),
        Field("reply", "string"),
    ),
    needed=("batch_id", "asked", "reply"),
)

RETURN_BLOCKS = Table(
    "return_blocks",
    (
        Field("source", "string"),
        Field("block_no", "int"),
        Field("row_no", "int"),
        Field("kind", "string"),
        Field("text", "string"),
        Field("cells", "array<string>"),
    ),
    needed=("source", "block_no", "row_no", "kind", "text", "cells"),
)

LARGE_BUYERS = Table(
    "large_buyers",
    (Field("book", "string"), Field("large_buyer", "boolean")),
    needed=("book", "large_buyer"),
)

# Workbooks, Word tax returns and rule files stored as binary content in a table, one row per file.
FILES = Table(
    "files",
    (
        Field("path", "string"),
        Field("book", "string"),
        Field("kind", "string"),
        Field("content", "binary"),
    ),
    needed=("path", "book", "kind", "content"),
)
