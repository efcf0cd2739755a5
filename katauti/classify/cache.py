"""Section cache operations: find unclassified ledgers and append classifier results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, min_by

from katauti.classify import Classifier
from katauti.functions.accounts import is_expense_line
from katauti.functions.money import coalesce_zero
from katauti.functions.sections import NO_SECTION, fill_blank_section
from katauti.functions.text import ledger_key, format_yes_no
from katauti.operators.joins import join_group_value, lacking_key, lookup, union_by_name
from katauti.operators.ordered import with_row_number
from katauti.operators.rules import normalize_cache_entries, cache_key, cached_sections
from katauti.operators.vouchers import build_ledger_profile
from katauti.storage import stage

NAMES_PER_CALL = 10


def filter_named_expense_lines(daybook: DataFrame) -> DataFrame:
    return daybook.where(is_expense_line() & isnotnull("ledger"))


def select_expense_ledgers(profile: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each expense ledger spelling in a ledger profile, with its key and the ``seq`` of its first line."""
    expense_ledgers = profile.where("first_seq IS NOT NULL")
    return expense_ledgers.select(
        *scope, "ledger", "first_seq", ledger_key("ledger").alias("ledger_key")
    )


def get_distinct_ledgers(daybook: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return a daybook's distinct expense ledgers, in the format of :func:`select_expense_ledgers`."""
    return select_expense_ledgers(
        build_ledger_profile(filter_named_expense_lines(daybook), scope), scope
    )


def select_canonical_spelling(
    ledgers: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate ledgers by key, keeping the spelling that appears first in the daybook."""
    return ledgers.groupBy(*scope, "ledger_key").agg(
        min_by("ledger", "first_seq").alias("ledger"),
        F.min("first_seq").alias("first_seq"),
    )


def find_uncached_ledgers(
    ledgers: DataFrame, cache: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key from :func:`get_distinct_ledgers` that is missing from the cache."""
    # Avoid an anti join: Spark would push it down to the daybook lines and compute the key for every line.
    cached_keys = (
        normalize_cache_entries(cache, scope)
        .selectExpr(*scope, "ledger_key", "true AS cached")
        .distinct()
    )
    joined = lookup(
        select_canonical_spelling(ledgers, scope), cached_keys, [*scope, "ledger_key"]
    )
    return joined.where("cached IS NULL").drop("cached")


def assign_batches(
    uncached: DataFrame, batch_size: int = NAMES_PER_CALL, scope: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``batch_no``, in order of first appearance."""
    numbered = with_row_number(uncached, ["first_seq"], "batch_no", scope)
    return numbered.withColumn("batch_no", expr(f"(batch_no - 1) div {batch_size} + 1"))


def _deduplicate_across_scopes(uncached: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Deduplicate uncached keys across books, numbering them by book and then by first appearance."""
    numbered = with_row_number(uncached, [*scope, "first_seq"], "_place").withColumn(
        "first_seq", col("_place")
    )
    return stage(select_canonical_spelling(numbered), "questions")


def classify_ledgers(
    uncached: DataFrame, classifier: Classifier | None, scope: Sequence[str] = ()
) -> DataFrame:
    """Run the classifier once and keep at most one section per requested key."""
    if classifier is None:
        return uncached.limit(0).withColumn("section", lit(NO_SECTION))
    uncached = stage(uncached, "uncached-ledgers")
    classified = classifier(
        _deduplicate_across_scopes(uncached, scope) if scope else uncached
    )
    classified = classified.groupBy("ledger_key").agg(
        fill_blank_section(F.max("section")).alias("section")
    )
    return stage(lookup(uncached, classified, ["ledger_key"], "inner"), "answers")


def normalize_cache(cache: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Convert the cache to its storage schema: every row has a key, and ``added`` is true only for classifier results."""
    key_col = cache_key().alias("ledger_norm")
    added_col = lit(False).alias("added")
    return cache.select(*scope, "seq", "ledger", "section", key_col, added_col)


def append_cache(
    cache: DataFrame, new_entries: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Append entries to a normalized cache in ``seq`` order, renumbering them from after the cache's highest ``seq``."""
    max_seq = cache.groupBy(*scope).agg(F.max("seq").alias("_last"))
    numbered = join_group_value(
        with_row_number(new_entries, ["seq"], "_place", scope), max_seq, scope
    )
    return cache.unionByName(
        numbered.withColumn("seq", coalesce_zero("_last") + col("_place")).drop(
            "_last", "_place"
        )
    )


def merge_stored_cache(
    cache: DataFrame, stored_cache: DataFrame | None, scope: Sequence[str] = ()
) -> DataFrame:
    """Append the entries of a previous run's stored cache whose keys are missing from a normalized cache."""
    if stored_cache is None:
        return cache
    missing_entries = lacking_key(
        stored_cache.drop("in_use"), cache, [*scope, "ledger_norm"]
    )
    return stage(append_cache(cache, missing_entries, scope), "cache")


def mark_in_use(
    cache: DataFrame, ledgers: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Flag whether this run's daybook uses the key of each row in a normalized cache. Rows are never removed."""
    used_keys = ledgers.selectExpr(
        *scope, "ledger_key AS ledger_norm", "true AS used"
    ).distinct()
    flagged = lookup(cache, used_keys, [*scope, "ledger_norm"]).withColumn(
        "in_use", format_yes_no(col("used"))
    )
    return flagged.select(
        *scope, "seq", "ledger", "section", "ledger_norm", "in_use", "added"
    )


def refresh_cache(
    ledgers: DataFrame,
    cache: DataFrame,
    classified: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Append classifier results to a normalized cache and flag the entries in use."""
    new_entries = classified.selectExpr(
        *scope,
        "first_seq AS seq",
        "ledger",
        "section",
        "ledger_key AS ledger_norm",
        "true AS added",
    )
    return mark_in_use(append_cache(cache, new_entries, scope), ledgers, scope)


def build_section_map(
    ledgers: DataFrame,
    cache: DataFrame,
    classified: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Map each ledger spelling to its section and ``origin`` (``cache``, ``classifier`` or ``none``)."""
    known_sections = union_by_name(
        cached_sections(cache, scope).withColumn("origin", lit("cache")),
        classified.selectExpr(
            *scope, "ledger_key", "section", "'classifier' AS origin"
        ),
    )
    mapped = lookup(
        ledgers.select(*scope, "ledger", "ledger_key"),
        known_sections,
        [*scope, "ledger_key"],
    )
    return mapped.fillna({"section": NO_SECTION, "origin": "none"})
