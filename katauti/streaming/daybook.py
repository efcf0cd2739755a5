"""Streaming jobs over incoming voucher lines."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, lit, min_by, struct

from katauti import schemas
from katauti.classify.cache import filter_named_expense_lines
from katauti.errors import AuditError
from katauti.functions.accounts import is_creditor_line, is_expense_line, has_party
from katauti.functions.money import coalesce_zero
from katauti.functions.sections import NO_SECTION
from katauti.functions.text import ledger_key
from katauti.operators import expenses, rules
from katauti.operators.booked import FALLBACK, build_booked_tax
from katauti.operators.joins import semi_join, lacking_key, lookup
from katauti.operators.ordered import SlicedWindow
from katauti.operators.vouchers import (
    select_expense_lines,
    filter_keyed_lines,
    resolve_vendor,
    with_roles,
)
from katauti.options import DEFAULT_OPTIONS, AuditOptions
from katauti.schemas import MONEY, MONEY_SUM
from katauti.sinks.tables import OutputFolder
from katauti.sources.inputs import AuditInputs, Source, read_input
from katauti.sources.tables import conform_schema
from katauti.storage import stage
from katauti.streaming.runtime import StreamJob, deduplicate_stream
from katauti.streaming.tables import AppendTable, UpsertTable

VENDOR_SECTION_KEY = ("vendor", "section")
KEYS_PER_RANGE = 1024

STORED_LINE_SCHEMA = ", ".join(
    f"{name} {data_type}"
    for name, data_type, _ in schemas.DAYBOOK.fields
    if name in schemas.DAYBOOK.needed
)


def record_voucher_revisions(
    lines_df: DataFrame, batch_id: int, folder: OutputFolder
) -> DataFrame:
    """Persist a batch's lines and return the current and previous state of each affected voucher.

    The current state has ``sign`` 1 and the previous state -1. Running a batch operator with ``sign`` as its scope
    therefore yields the additions and retractions to apply to the totals, however a late line changes its voucher.

    A small index maps each voucher key range to the batches that contain it, so only earlier batches that may hold
    lines of the affected vouchers are read.
    """
    lines_table = AppendTable(folder, "voucher_lines", STORED_LINE_SCHEMA)
    new_lines_df = lines_table.append(lines_df, batch_id)
    range_index = UpsertTable(
        folder,
        "voucher_ranges",
        "key_range bigint, batches array<bigint>",
        ["key_range"],
    )
    ranges_df = new_lines_df.selectExpr(
        f"voucher_key div {KEYS_PER_RANGE} AS key_range"
    ).distinct()
    index_entries_df = range_index.rows_for(ranges_df, batch_id)
    candidate_batch_ids = (
        index_entries_df.select(explode("batches").alias("batch"))
        .agg(collect_set("batch"))
        .first()[0]
    )
    updated_batches = expr(f"array_append(coalesce(batches, array()), {batch_id}L)")
    range_index.upsert(
        lookup(ranges_df, index_entries_df, ["key_range"]).withColumn(
            "batches", updated_batches
        ),
        batch_id,
    )
    previous_lines_df = semi_join(
        lines_table.read_batches(candidate_batch_ids), new_lines_df, ["voucher_key"]
    )
    revisions_df = new_lines_df.withColumn("sign", lit(1)).unionByName(
        previous_lines_df.withColumn("sign", explode(lit([1, -1])))
    )
    return conform_schema(revisions_df, schemas.DAYBOOK, scope=["sign"])


@dataclass
class BookedTaxStream(StreamJob):
    """Aggregate booked tax per month and vendor. A late line may change its voucher's vendor, sign or entry type."""

    @property
    def totals(self) -> UpsertTable:
        columns = f"month date, vendor string, entries bigint, booked {MONEY_SUM}, fallback {MONEY_SUM}"
        return UpsertTable(self.folder, "booked_totals", columns, ("month", "vendor"))

    def stream(self) -> DataFrame:
        lines_df = with_roles(self.read_source(schemas.DAYBOOK)).where(
            "is_expense OR is_creditor OR is_tax"
        )
        return lines_df.select(*schemas.DAYBOOK.needed)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        entries_df = build_booked_tax(
            record_voucher_revisions(batch_df, batch_id, self.folder), ["sign"]
        )
        deltas_df = entries_df.dropna(subset=["month", "vendor"]).selectExpr(
            "month",
            "vendor",
            "sign AS entries",
            "sign * tax AS booked",
            f"if(entry_type = '{FALLBACK}', sign * tax, 0) AS fallback",
        )
        self.totals.upsert(self.totals.plus(deltas_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().where("entries > 0")


@dataclass
class RulebookStream(StreamJob):
    """Base class for streams that use the section cache, rates and overrides from ``inputs``.

    These tables are snapshotted to the output folder on first start, so retractions after a restart use the same
    rules as the original additions. Changing the rules requires a new output folder.
    """

    inputs: AuditInputs
    options: AuditOptions = DEFAULT_OPTIONS

    def __post_init__(self) -> None:
        if self.options.scope or self.options.limit_scope:
            raise AuditError(
                "A stream keeps one total per vendor and section; run one for each book, company or year."
            )

    @cached_property
    def lookups(self) -> dict[str, DataFrame]:
        cleaners = {
            schemas.SECTION_CACHE: rules.cached_sections,
            schemas.SECTION_RATES: rules.clean_rates,
            schemas.VENDOR_OVERRIDES: rules.overrides_in_force,
        }
        if all(self.folder.has(table.name) for table in cleaners):
            return {table.name: self.folder.read(table.name) for table in cleaners}
        raw_inputs = zip(
            cleaners.items(), self.inputs.read(self.spark, *cleaners), strict=True
        )
        return self.folder.write_report(
            {table.name: clean(df) for (table, clean), df in raw_inputs}
        )

    def with_sections(self, lines_df: DataFrame) -> DataFrame:
        sections_df = self.lookups[schemas.SECTION_CACHE.name]
        overrides_df = self.lookups[schemas.VENDOR_OVERRIDES.name]
        return expenses.resolve_section(
            lines_df, sections_df, overrides_df, self.options
        )

    def with_limits(self, df: DataFrame) -> DataFrame:
        return expenses.attach_rates(df, self.lookups[schemas.SECTION_RATES.name])


@dataclass
class VendorTotalsStream(RulebookStream):
    """Track spend per vendor and section, and the remaining ``headroom`` under the section's limit."""

    @property
    def totals(self) -> UpsertTable:
        columns = f"vendor string, section string, lines bigint, vendor_total {MONEY_SUM}, headroom {MONEY_SUM}"
        return UpsertTable(self.folder, "vendor_totals", columns, VENDOR_SECTION_KEY)

    def stream(self) -> DataFrame:
        lines_df = filter_keyed_lines(self.read_source(schemas.DAYBOOK)).where(
            is_expense_line() | is_creditor_line()
        )
        return lines_df.select(*schemas.DAYBOOK.needed)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Expense lines with a party are final. Only the rest can be reassigned by a late-arriving creditor line.
        is_final = is_expense_line() & has_party()
        final_df = select_expense_lines(batch_df.where(is_final)).selectExpr(
            "1 AS sign", "party AS vendor", "ledger", "amount"
        )
        revised_df = resolve_vendor(
            record_voucher_revisions(batch_df.where(~is_final), batch_id, self.folder),
            ["sign"],
        )
        deltas_df = (
            self.with_sections(
                revised_df.select(final_df.columns).unionByName(final_df)
            )
            .where(col("section") != NO_SECTION)
            .selectExpr(
                *VENDOR_SECTION_KEY, "sign AS lines", "sign * amount AS vendor_total"
            )
        )
        totals_df = self.with_limits(self.totals.plus(deltas_df, batch_id))
        self.totals.upsert(
            totals_df.withColumn("headroom", col("limit1") - F.abs("vendor_total")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.totals.read().where("lines > 0")


@dataclass
class ThresholdAlertStream(RulebookStream):
    """Emit one alert per vendor and section, at the first line where the running total reaches the section's limit.

    Only lines with a party are counted. Files must arrive in ``seq`` order; row order within a batch does not matter.
    """

    @property
    def alerts(self) -> AppendTable:
        columns = f"vendor string, section string, seq bigint, voucher_key bigint, running_total {MONEY_SUM}"
        return AppendTable(self.folder, "alerts", f"{columns}, limit1 {MONEY}")

    @property
    def spend(self) -> UpsertTable:
        columns = f"vendor string, section string, spent {MONEY_SUM}, alerts bigint"
        return UpsertTable(self.folder, "running_spend", columns, VENDOR_SECTION_KEY)

    def stream(self) -> DataFrame:
        lines_df = select_expense_lines(self.read_source(schemas.DAYBOOK)).where(
            has_party()
        )
        return lines_df.selectExpr(
            "seq", "voucher_key", "party AS vendor", "ledger", "amount"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = self.with_limits(self.with_sections(batch_df)).where("limit1 > 0")
        lines_df = stage(
            lines_df.select(
                *VENDOR_SECTION_KEY, "seq", "voucher_key", "amount", "limit1"
            ),
            "watched-lines",
        )
        unalerted_df = lookup(
            lines_df, self.spend.rows_for(lines_df, batch_id), VENDOR_SECTION_KEY
        ).where(coalesce_zero("alerts") == 0)
        running_sum_df = SlicedWindow(
            unalerted_df, VENDOR_SECTION_KEY, ["seq"], outline=lines_df
        ).sum_before("amount", "earlier")
        breaches_df = (
            running_sum_df.withColumn(
                "running_total", coalesce_zero("spent") + col("earlier") + col("amount")
            )
            .where("abs(running_total) >= limit1")
            .groupBy(*VENDOR_SECTION_KEY)
            .agg(
                F.min(struct("seq", "voucher_key", "running_total", "limit1")).alias(
                    "first"
                )
            )
        )
        new_alerts_df = self.alerts.append(
            breaches_df.select(*VENDOR_SECTION_KEY, "first.*"), batch_id
        )
        deltas_df = lines_df.selectExpr(
            *VENDOR_SECTION_KEY, "amount AS spent", "0 AS alerts"
        ).unionByName(
            new_alerts_df.selectExpr(*VENDOR_SECTION_KEY, "0 AS spent", "1 AS alerts")
        )
        self.spend.upsert(self.spend.plus(deltas_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


@dataclass
class NewLedgerStream(StreamJob):
    """Queue each expense ledger key missing from ``cache`` for classification, once, with its first-seen spelling."""

    cache: Source | None

    @property
    def queue(self) -> AppendTable:
        return AppendTable(
            self.folder,
            "ledger_queue",
            "ledger_key string, ledger string, first_seq bigint",
        )

    def stream(self) -> DataFrame:
        lines_df = filter_named_expense_lines(
            self.read_source(schemas.DAYBOOK)
        ).withColumn("ledger_key", ledger_key("ledger"))
        first_seen_aggs = min_by("ledger", "seq").alias("ledger"), F.min("seq").alias(
            "first_seq"
        )
        return deduplicate_stream(lines_df, ["ledger_key"], *first_seen_aggs)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        cache_df = read_input(
            self.spark, schemas.SECTION_CACHE, self.cache, optional=True
        )
        self.queue.append(
            lacking_key(
                batch_df, rules.normalize_cache_entries(cache_df), ["ledger_key"]
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.queue.read()
