"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from katauti import schemas
from katauti.classify.replies import parse_replies
from katauti.operators.joins import lacking_key, lookup
from katauti.operators.reconcile import (
    condensed_three_way,
    reconcile_three_way,
    summarize_by_vendor_pan,
)
from katauti.options import AuditOptions
from katauti.queries import audits, books, filings, withholding
from katauti.queries.dataset import Dataset


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def capture_executed_plans(spark, action):
    """Run an action and return the physical operator descriptions of every query it executed."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).collect()
    first_id = get_last_execution_id() + 1
    action()
    graphs = (
        status_store.planGraph(execution_id).allNodes()
        for execution_id in range(first_id, get_last_execution_id() + 1)
    )
    return [
        nodes.apply(index).desc() for nodes in graphs for index in range(nodes.size())
    ]


@pytest.mark.parametrize("join", [lookup, lacking_key])
def test_skewed_key_is_split_when_lookup_is_too_large_to_broadcast(
    spark, configure, join
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    lines_df = spark.range(90_000).selectExpr(
        "string(if(id % 3 = 0, 0, id % 999)) AS vendor", "xxhash64(id) AS amount"
    )
    lookup_df = lines_df.groupBy("vendor").agg(F.max("amount").alias("largest"))
    aggregated_df = (
        join(lines_df, lookup_df.where("vendor != '1'"), ["vendor"])
        .groupBy("vendor")
        .max()
    )
    aggregated_df.collect()
    assert "skew=true" in get_executed_plan(aggregated_df)


@pytest.mark.parametrize(
    "query",
    [
        withholding.calculated_by_month,
        books.books_vendor_summary,
        filings.filed_by_month,
    ],
)
def test_rules_avoid_python_udfs_cross_joins_and_single_partition(spark, small, query):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition",
        get_executed_plan(query(spark, small)),
    )


def test_vendor_resolution_prunes_columns_and_pushes_down_filters(
    spark, small, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(
        Dataset(spark, small).sectioned_lines().select("vendor", "section", "amount")
    )
    assert "narration" not in plan
    assert re.search(r"PushedFilters: \[[^\n]*In\(ledger_group", plan)


def test_top_vendor_variances_applies_group_limit_before_shuffle(spark, small):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(filings.top_vendor_variances(spark, small)),
    )


@pytest.mark.parametrize(
    ("query", "daybook", "most"),
    [
        (withholding.compute_withholding, "/daybook.parquet]", 4),
        (audits.run_full_audit, "/daybook]", 6),
    ],
)
def test_daybook_scan_count_is_bounded(spark, small, configure, query, daybook, most):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    operators = capture_executed_plans(spark, lambda: query(spark, small))
    assert (
        0
        < sum(
            operator.startswith("FileScan") and daybook in operator
            for operator in operators
        )
        <= most
    )


def test_long_returns_are_joined_to_headers_once(spark, small):
    operators = capture_executed_plans(
        spark, lambda: filings.parse_returns(spark, small)
    )
    assert any("_cut_group" in operator for operator in operators)
    assert (
        sum(
            "Join" in operator and "_lookup_block_no" in operator
            for operator in operators
        )
        == 1
    )


def test_replies_are_parsed_once(spark, small):
    assert (
        get_executed_plan(
            parse_replies(Dataset(spark, small).read(schemas.CLASSIFIER_REPLIES))
        ).count("ArrowEvalPython")
        == 1
    )


def make_vendors_sharing_pan(spark, num_shared, pan_expr):
    """Build `num_shared` vendors with the same PAN, plus two with PANs from `pan_expr`. Each vendor's tax equals its ID."""
    columns = (
        "DATE '2024-04-01' AS month",
        "string(id) AS vendor",
        "'194C' AS section",
        "'Yes' AS applicable",
    )
    measures = "id AS tax", "1 AS amount", "1 AS amount_paid"
    return spark.range(num_shared + 2).selectExpr(
        *columns, f"if(id < {num_shared}, 'SAME', string({pan_expr})) AS pan", *measures
    )


@pytest.mark.parametrize(
    "options", [AuditOptions(), AuditOptions(booked_once=True, filed_once=True)]
)
def test_condensed_report_summary_matches_full_report_summary(spark, options):
    expenses = make_vendors_sharing_pan(spark, 5, "id")
    filed = make_vendors_sharing_pan(spark, 3, "nullif(id + 2, 6)")
    args = (
        expenses,
        make_vendors_sharing_pan(spark, 7, "id").where("vendor != '2'"),
        filed,
        options,
    )
    full_df, condensed_df = (
        summarize_by_vendor_pan(build_report(*args))
        for build_report in (reconcile_three_way, condensed_three_way)
    )
    assert condensed_df.dtypes == full_df.dtypes
    assert set(condensed_df.collect()) == set(full_df.collect())


def test_condensed_report_aggregates_shared_pan_without_join_fanout(spark):
    expenses = make_vendors_sharing_pan(spark, 100_000, "id")
    filed = make_vendors_sharing_pan(spark, 100_000, "id + 1")
    condensed_df = condensed_three_way(expenses, expenses.limit(0), filed)
    assert condensed_df.count() == 100_003
    (row,) = summarize_by_vendor_pan(condensed_df).where("vendor = '7'").collect()
    assert (row.amount_books, row.calculated, row.booked, row.filed) == (
        100_000,
        700_000,
        0,
        sum(range(100_000)),
    )


def test_shared_pan_join_fanout_is_spread_across_partitions(spark):
    expenses = make_vendors_sharing_pan(spark, 2000, "id")
    filed = make_vendors_sharing_pan(spark, 2000, "id + 1")
    report_df = reconcile_three_way(expenses, expenses.limit(0), filed)
    partition_stats = (
        report_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum(expr("calculated * filed")))
        .collect()
    )
    assert sum(row_count for _, row_count, _ in partition_stats) == 2000 * 2000 + 3
    assert (
        sum(product_sum or 0 for *_, product_sum in partition_stats)
        == sum(range(2000)) ** 2 + 2001 * 2000
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 2000 * 2000 / 4
