"""Vendor entity resolution: PAN validation, grouping names by taxpayer, and fuzzy matching against the master."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    struct,
    upper,
)

from katauti.functions.accounts import UNASSIGNED
from katauti.functions.pan import PAN_NOT_FOUND, embedded_pan, is_well_formed_pan
from katauti.functions.text import normalize_upper, true_condition_names, party_key
from katauti.operators.components import connected_components
from katauti.operators.joins import lookup
from katauti.operators.rules import pan_directory, resolve_pan
from katauti.operators.similarity import edit_distance_join
from katauti.operators.vouchers import resolve_vendor
from katauti.storage import stage


def find_master_pan_issues(master: DataFrame) -> DataFrame:
    """Return master rows whose PAN is malformed, differs from the one in their GSTIN, or is shadowed by a later row."""
    entries = (
        resolve_pan(master)
        .where("pan_source != 'none'")
        .withColumn("pan", upper("pan"))
    )
    effective_pans = pan_directory(master).select(
        "party_key", upper("pan").alias("pan_in_force")
    )
    pan = col("pan")
    issues = true_condition_names(
        {
            "malformed": ~is_well_formed_pan(pan),
            "gstin_differs": upper(embedded_pan("gstin")) != pan,
            "shadowed": col("pan_in_force") != pan,
        }
    )
    return lookup(entries, effective_pans, ["party_key"]).select(
        "seq", explode(issues).alias("issue"), "name", "pan"
    )


def group_vendor_identities(master: DataFrame) -> DataFrame:
    """Group party keys that are connected by well-formed PANs, directly or transitively.

    The graph nodes are PANs rather than names: each name adds edges between its PANs. Most names have a single PAN
    and add no edge, and a placeholder PAN shared by thousands of names is a single node.
    """
    candidate_pan = explode(
        array(normalize_upper("tax_number"), upper(embedded_pan("gstin")))
    )
    party_pans = master.dropna(subset="name").select(
        party_key("name").alias("party_key"), candidate_pan.alias("node")
    )
    party_pans = stage(
        party_pans.where(is_well_formed_pan(col("node"))).distinct(), "pan-claims"
    )
    multi_pan_parties = (
        party_pans.groupBy("party_key")
        .agg(F.min("node").alias("hub"), count("*").alias("pans"))
        .where("pans > 1")
    )
    edges = lookup(party_pans, multi_pan_parties, ["party_key"], "inner").selectExpr(
        "hub AS left", "node AS right"
    )
    members = lookup(party_pans, connected_components(edges), ["node"])
    members = stage(
        members.withColumn("component", coalesce("component", "node")), "pan-groups"
    )
    groups = members.groupBy("component").agg(
        F.min("party_key").alias("group_key"),
        count_distinct("party_key").alias("names"),
        count_distinct("node").alias("pans"),
    )
    return lookup(members.drop("node").distinct(), groups, ["component"]).drop(
        "component"
    )


def suggest_missing_pans(daybook: DataFrame, pans: DataFrame) -> DataFrame:
    """For each vendor missing from the master, suggest the closest entry with a PAN within an edit distance of 2."""
    pans = stage(pans, "pan-directory")
    vendors = (
        resolve_vendor(daybook)
        .where(col("vendor") != UNASSIGNED)
        .select("vendor")
        .distinct()
    )
    unmatched_vendors = lookup(
        vendors.withColumn("party_key", party_key("vendor")),
        pans,
        ["party_key"],
        "left_anti",
    )
    unmatched_vendors = stage(
        unmatched_vendors.withColumnRenamed("party_key", "typed_key"), "unknown-vendors"
    )
    known_pans = pans.where(col("pan") != PAN_NOT_FOUND)
    fuzzy_matches = edit_distance_join(
        unmatched_vendors.select("typed_key").distinct(), known_pans.select("party_key")
    )
    best_matches = fuzzy_matches.groupBy("typed_key").agg(
        count("*").alias("candidates"),
        F.min(struct("edits", "party_key")).alias("best"),
    )
    suggestions = lookup(
        best_matches.select("typed_key", "candidates", "best.*"),
        known_pans,
        ["party_key"],
    )
    return lookup(unmatched_vendors, suggestions, ["typed_key"]).selectExpr(
        "vendor",
        "coalesce(candidates, 0) AS candidates",
        "name AS suggested_name",
        "pan AS suggested_pan",
        "edits",
    )
