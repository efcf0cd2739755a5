"""Build lookups from the manually maintained tables (ledger master, section cache, rates, overrides).

Each ``normalize_*_entries`` function cleans a table's rows and derives their join key. Lookups are deduplicated by
key, keeping the last row, so joining to one can never duplicate expense lines.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, when

from katauti.functions.money import coalesce_zero, parse_number
from katauti.functions.pan import (
    INDIVIDUAL_HOLDER_TYPE,
    PAN_NOT_FOUND,
    could_be_pan,
    embedded_pan,
    pan_holder_type,
)
from katauti.functions.sections import fill_blank_section
from katauti.functions.text import (
    normalize_lower,
    ledger_key,
    party_key,
    strip,
    strip_to_null,
)
from katauti.operators.joins import get_latest_per_key
from katauti.schemas import MONEY, PERCENT

# Reason text for the lines of a vendor that has an override.
OVERRIDE_PREFIX = "Hardcoded - "
OVERRIDE_WITHOUT_REASON = "Reason Not Provided"


@dataclass(frozen=True)
class Rulebook:
    """The four lookup tables required by the tax calculation."""

    pans: DataFrame
    sections: DataFrame
    rates: DataFrame
    overrides: DataFrame

    @classmethod
    def from_tables(
        cls,
        master: DataFrame,
        cache: DataFrame,
        rates: DataFrame,
        overrides: DataFrame,
        scope: Sequence[str] = (),
    ) -> "Rulebook":
        return cls(
            pan_directory(master, scope),
            cached_sections(cache, scope),
            clean_rates(rates, scope),
            overrides_in_force(overrides, scope),
        )


def resolve_pan(master: DataFrame) -> DataFrame:
    """Return named master rows with a ``party_key`` and a ``pan``, taken from the tax number or else the GSTIN."""
    tax_number = strip("tax_number")
    gstin_pan = embedded_pan("gstin")
    use_tax_number = could_be_pan(tax_number)
    use_gstin = could_be_pan(gstin_pan)
    return master.where("name IS NOT NULL").withColumns(
        {
            "party_key": party_key("name"),
            "pan": when(use_tax_number, tax_number)
            .when(use_gstin, gstin_pan)
            .otherwise(PAN_NOT_FOUND),
            "pan_source": when(use_tax_number, "tax_number")
            .when(use_gstin, "gstin")
            .otherwise("none"),
        }
    )


def pan_directory(master: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one PAN per party key, using the last master row even if it has no PAN."""
    keys = [*scope, "party_key"]
    latest = get_latest_per_key(
        resolve_pan(master).select(*keys, "seq", "name", "pan", "pan_source"), keys
    )
    return latest.drop("seq").withColumn(
        "individual", pan_holder_type("pan") == INDIVIDUAL_HOLDER_TYPE
    )


def cache_key() -> Column:
    """Return a cache row's stored key, falling back to a key derived from the ledger name for legacy rows."""
    return coalesce("ledger_norm", ledger_key("ledger"))


def normalize_cache_entries(cache: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    section = fill_blank_section(col("section")).alias("section")
    return cache.select(*scope, "seq", cache_key().alias("ledger_key"), section).where(
        "ledger_key IS NOT NULL"
    )


def cached_sections(cache: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the latest section per ledger key. A blank section is a valid classification and maps to ``NA``."""
    return get_latest_per_key(
        normalize_cache_entries(cache, scope), [*scope, "ledger_key"]
    ).drop("seq")


def normalize_rate_entries(rates: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    def parse_number_or_zero(name: str, decimal_type: str) -> Column:
        return (
            coalesce_zero(parse_number(strip(name), decimal_type))
            .cast(decimal_type)
            .alias(name)
        )

    return rates.select(
        *scope,
        "seq",
        strip_to_null("section").alias("section"),
        parse_number_or_zero("rate", PERCENT),
        parse_number_or_zero("rate_individual", PERCENT),
        parse_number_or_zero("limit1", MONEY),
        parse_number(strip("limit2"), MONEY).alias("limit2"),
    ).where("section IS NOT NULL")


def clean_rates(rates: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one typed rule per section: two percentage rates, a vendor-total limit and a per-line limit."""
    return get_latest_per_key(
        normalize_rate_entries(rates, scope), [*scope, "section"]
    ).drop("seq")


def repeated_sections(rates: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Find duplicate sections in a rate table, with their count (``rows``) and the row that applies (``kept_seq``)."""
    by_section = normalize_rate_entries(rates, scope).groupBy(*scope, "section")
    return by_section.agg(
        count("*").alias("rows"), F.max("seq").alias("kept_seq")
    ).where("rows > 1")


def normalize_override_entries(overrides: DataFrame) -> DataFrame:
    return overrides.where("vendor IS NOT NULL").withColumn(
        "vendor_key", normalize_lower("vendor")
    )


def overrides_in_force(overrides: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the latest auditor override per vendor. A null forced section or applicability defers to the rules."""
    applicable = normalize_lower("applicable")
    reason = coalesce(strip_to_null("reason"), lit(OVERRIDE_WITHOUT_REASON))
    normalized = normalize_override_entries(overrides).select(
        *scope,
        "vendor_key",
        col("seq").alias("override_seq"),
        strip_to_null("section").alias("forced_section"),
        when(applicable.isin("yes", "no"), applicable == "yes").alias(
            "forced_applicable"
        ),
        concat(lit(OVERRIDE_PREFIX), reason).alias("forced_reason"),
    )
    return get_latest_per_key(normalized, [*scope, "vendor_key"], "override_seq")
