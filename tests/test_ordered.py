"""Check SlicedWindow against a plain Python loop over the sorted rows."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from katauti.operators import ordered
from katauti.operators.ordered import SlicedWindow, with_row_number
from tests.builders import to_multiset

SCHEMA = "owner string, day string, seq bigint, value bigint"


@pytest.fixture(scope="module")
def rows():
    choice = random.Random(3).choice
    owners = ["hot"] * 12 + [None] * 5 + ["", 'qu"ote\\', "é", "z"]
    return [
        (
            choice(owners),
            choice(["a", "B", "é", None]),
            seq,
            choice([None] * 6 + [-3, 5]),
        )
        for seq in range(600)
    ]


def sort_and_group_by_owner(rows):
    rows = sorted(
        rows,
        key=lambda row: [(value is not None, value or "") for value in row[:2]]
        + [row[2]],
    )
    return [list(group) for _, group in groupby(rows, lambda row: row[0])]


@pytest.mark.parametrize("slices", [1, 5, 200])
def test_results_are_independent_of_slice_count(
    spark, rows, configure, monkeypatch, slices
):
    configure({"spark.sql.shuffle.partitions": str(slices)})
    monkeypatch.setattr(ordered, "MIN_ROWS_PER_SHARE", 1)
    window = SlicedWindow(
        spark.createDataFrame(rows, SCHEMA), ["owner"], ["day", "seq"]
    )
    expected_sums = []
    expected_last_values = []
    expected_ranks = []
    for group in sort_and_group_by_owner(rows):
        for index, (*_, seq, _) in enumerate(group):
            preceding_values = [row[3] for row in group[:index] if row[3] is not None]
            expected_sums.append((seq, sum(preceding_values)))
            expected_last_values.append(
                (seq, preceding_values[-1] if preceding_values else None)
            )
            expected_ranks.append((seq, index + 1))
    assert to_multiset(
        window.sum_before("value", "result").select("seq", "result")
    ) == to_multiset(expected_sums)
    assert to_multiset(
        window.last_before({"value": "result"}).select("seq", "result")
    ) == to_multiset(expected_last_values)
    assert to_multiset(window.rank("result").select("seq", "result")) == to_multiset(
        expected_ranks
    )


def test_last_before_forward_fills_across_empty_slices(spark):
    all_keys_df = spark.range(1000).selectExpr("'one' AS owner", "id AS seq")
    endpoints_df = all_keys_df.where("seq IN (0, 999)").withColumn(
        "value", col("seq") + 7
    )
    filled_df = SlicedWindow(
        endpoints_df, ["owner"], ["seq"], outline=all_keys_df
    ).last_before({"value": "result"})
    assert dict(filled_df.select("seq", "result").collect()) == {0: None, 999: 7}


def test_rank_is_equal_for_ties_and_leaves_gaps(spark):
    ranked_df = SlicedWindow(
        spark.range(300).selectExpr("id div 3 AS key"), [], ["key"]
    ).rank("position")
    assert to_multiset(ranked_df) == to_multiset(
        (i // 3, i // 3 * 3 + 1) for i in range(300)
    )


def test_single_hot_key_is_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    numbered_df = with_row_number(
        spark.range(50_000).selectExpr("'hot' AS owner", "id * id AS seq"),
        ["seq"],
        "n",
        ["owner"],
    )
    partition_sizes = (
        numbered_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count_if(col("n") > 0))
    )
    assert max(size for _, size in partition_sizes.collect()) < 50_000 / 5
