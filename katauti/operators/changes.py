"""Apply a change data capture (CDC) feed of created, altered and deleted vouchers to a daybook.

A *version* is the set of feed rows with the same voucher key and alter id. It is a full snapshot of the voucher.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from katauti.operators.joins import semi_join, lacking_key, lookup
from katauti.storage import stage

DELETED = "Deleted"
IS_VERSIONED = "voucher_key IS NOT NULL AND alter_id IS NOT NULL"


def filter_unversioned_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct rows that cannot be applied because their voucher key or alter id is null."""
    return changes.where(f"NOT ({IS_VERSIONED})").distinct()


def get_latest_versions(changes: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each voucher's latest version, including deletes."""
    versioned = changes.where(IS_VERSIONED)
    latest_ids = versioned.groupBy("voucher_key").agg(
        F.max("alter_id").alias("alter_id")
    )
    return lookup(
        versioned, latest_ids, ["voucher_key", "alter_id"], "left_semi"
    ).distinct()


def upsert_vouchers(daybook: DataFrame, latest_versions: DataFrame) -> DataFrame:
    """Upsert or delete whole vouchers using the output of :func:`get_latest_versions`.

    A version is skipped unless it is newer than the daybook's. ``origin`` records whether a line came from the
    ``daybook`` or a ``change``; ``seq`` is unique only within an origin.
    """
    current_versions = daybook.groupBy("voucher_key").agg(
        F.max("alter_id").alias("exported_id")
    )
    incoming_versions = latest_versions.groupBy("voucher_key", "alter_id").agg(
        bool_or(col("last_event").eqNullSafe(DELETED)).alias("deleted")
    )
    effective = lookup(incoming_versions, current_versions, ["voucher_key"]).where(
        "exported_id IS NULL OR alter_id > exported_id"
    )
    effective = stage(effective.select("voucher_key", "deleted"), "effective-versions")
    unchanged = lacking_key(daybook, effective, ["voucher_key"]).selectExpr(
        "'daybook' AS origin", "*"
    )
    upserts = semi_join(
        latest_versions, effective.where("NOT deleted"), ["voucher_key"]
    )
    return unchanged.unionByName(
        upserts.selectExpr("'change' AS origin", *daybook.columns)
    )
