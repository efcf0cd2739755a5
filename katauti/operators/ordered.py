"""Ordered window functions for skewed groups that are too large for one task.

A Spark window sends a whole group to one task, and adaptive query execution never splits it. This module samples the
data to find groups larger than an average partition and range-partitions them into slices at sampled boundary keys.
Each slice is windowed separately, and the carry-over from the group's earlier slices (a sum, count or last value) is
joined in from a table with one row per boundary. If no group is that large, this reduces to a plain window.

The result is exact for any set of boundaries. The boundaries are literals in the query plan, so a task retried after
an executor loss assigns every row to the same slice.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    last,
    lit,
    when,
    xxhash64,
)

from katauti.operators.joins import union_by_name
from katauti.storage import stage

# These bound the size of the collected sample and the broadcast carry-over table. Slices are hash-partitioned across
# tasks, so each is sized at a quarter of a partition to keep a few collisions from causing skew.
MAX_RANGE_PARTITIONS = 10_000
SAMPLES_PER_PARTITION = 16
SAMPLES_PER_SLICE = 4

# Use fewer partitions for a small table when the session is tuned for large ones.
MIN_RANGE_PARTITIONS = 8
MIN_ROWS_PER_SHARE = 10_000


def _get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _last_non_null(value: str) -> Column:
    return last(value, ignorenulls=True)


class SlicedWindow:
    """A window over ``source``, partitioned by ``groups`` and sorted by ``order``, ascending with nulls first.

    ``order`` must be unique within a group, except for :meth:`rank`. ``source`` is scanned once each for the sample,
    the carry-over values and the result, so it should be materialized or cheap to recompute.

    Groups larger than an average shuffle partition are sliced. For an expensive source, pass ``outline``, a cheaper
    DataFrame with a similar key distribution. It is sampled instead, and the source is computed only once.
    """

    def __init__(
        self,
        source: DataFrame,
        groups: Sequence[str],
        order: Sequence[str],
        *,
        outline: DataFrame | None = None,
    ):
        group_expr = f"struct({', '.join(groups)})" if groups else "0"
        self._key = expr(
            f"named_struct('group', {group_expr}, 'place', struct({', '.join(order)}))"
        )
        self._key_type = source.select(self._key).schema[0].dataType.simpleString()
        self._cuts = self._choose_cuts(
            source if outline is None else outline, [*groups, *order]
        )
        self._source = (
            stage(source, "window-source")
            if self._cuts and outline is not None
            else source
        )
        self._window = Window.partitionBy("_slice", *groups).orderBy(*order)
        self._earlier_rows = self._window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_before(self, value: str, output_col: str) -> DataFrame:
        """Add the running sum of ``value`` over the group's preceding rows, which is 0 for the first row."""
        rows = self._with_carries(self._source, {output_col: f"sum({value})"}, F.sum)
        zero = lit(0)
        total = coalesce(F.sum(value).over(self._earlier_rows), zero) + coalesce(
            output_col, zero
        )
        return rows.withColumn(output_col, total).drop("_slice")

    def last_before(self, columns: Mapping[str, str]) -> DataFrame:
        """For each ``value: output_col`` pair, add the last non-null value among the group's preceding rows."""
        agg_exprs = {
            output_col: f"max_by({value}, nvl2({value}, _key.place, NULL))"
            for value, output_col in columns.items()
        }
        rows = self._with_carries(self._source, agg_exprs, _last_non_null)
        return rows.withColumns(
            {
                output_col: coalesce(
                    _last_non_null(value).over(self._earlier_rows), output_col
                )
                for value, output_col in columns.items()
            }
        ).drop("_slice")

    def rank(self, output_col: str, rows: DataFrame | None = None) -> DataFrame:
        """Add each row's 1-based rank within its group, which equals the row number if there are no ties.

        ``rows`` may be the source's rows with additional expensive columns; it is scanned only once.
        """
        rows = self._with_carries(
            self._source if rows is None else rows, {output_col: "count(*)"}, F.sum
        )
        group_rank = F.rank().over(self._window) + expr(f"coalesce({output_col}, 0L)")
        return rows.withColumn(output_col, group_rank).drop("_slice")

    def _choose_cuts(self, rows: DataFrame, columns: Sequence[str]) -> list[str]:
        """Return sorted boundary keys as JSON, from a fixed-size sample of the minimum-hash row in each bucket."""
        num_partitions = min(
            _get_shuffle_partitions(rows.sparkSession), MAX_RANGE_PARTITIONS
        )
        sample_size = num_partitions * SAMPLES_PER_PARTITION
        sample = (
            rows.withColumn("_draw", xxhash64(self._key))
            .groupBy(expr(f"pmod(_draw, {sample_size})"))
            .agg(
                count("*").alias("_rows"),
                *(expr(f"min_by({column}, _draw) AS {column}") for column in columns),
            )
            .select(self._key.alias("key"), "_rows")
            .orderBy("key")
            .limit(sample_size)
            .selectExpr(
                "xxhash64(key.group) AS group", "to_json(key) AS key", "_rows AS rows"
            )
            .collect()
        )
        num_partitions = min(
            num_partitions,
            max(
                MIN_RANGE_PARTITIONS,
                sum(row.rows for row in sample) // MIN_ROWS_PER_SHARE,
            ),
        )
        avg_partition_samples = len(sample) / num_partitions
        step = max(
            1,
            math.ceil(
                avg_partition_samples * SAMPLES_PER_SLICE / SAMPLES_PER_PARTITION
            ),
        )
        samples_per_group = Counter(row.group for row in sample)
        return [
            row.key
            for row in sample[step::step]
            if samples_per_group[row.group] > avg_partition_samples
        ]

    def _as_array(self, boundaries: Sequence[str]) -> Column:
        return from_json(lit(f"[{','.join(boundaries)}]"), f"array<{self._key_type}>")

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add ``_key`` and ``_slice``, the number of boundaries less than or equal to the key.

        This is a binary search with one projection per bit, which unlike a higher-order function supports codegen.
        """
        rows = rows.withColumns({"_key": self._key, "_slice": lit(0)})
        for bit in reversed(range(len(self._cuts).bit_length())):
            pivots = self._as_array(self._cuts[(1 << bit) - 1 :: 2 << bit])
            next_bit = when(get(pivots, "_slice") <= col("_key"), 1).otherwise(0)
            rows = rows.withColumn("_slice", col("_slice") * 2 + next_bit)
        return rows

    def _with_carries(
        self,
        rows: DataFrame,
        agg_exprs: Mapping[str, str],
        combine: Callable[[str], Column],
    ) -> DataFrame:
        """Add ``_slice`` and one carry-over column per aggregate, combined over the group's earlier slices."""
        if not self._cuts:
            return rows.withColumns(
                {"_slice": lit(0), **dict.fromkeys(agg_exprs, lit(None))}
            )
        # Only the group containing a boundary continues into the next slice. Empty slices propagate its carry-over.
        slice_ids = rows.sparkSession.range(
            len(self._cuts), numPartitions=1
        ).selectExpr("int(id) AS _slice")
        boundary_group = get(self._as_array(self._cuts), "_slice")["group"]
        cumulative_window = Window.partitionBy("_cut_group").orderBy("_slice")
        carries = (
            union_by_name(self._with_slice(self._source), slice_ids)
            .withColumn("_runs_on", col("_key.group") == boundary_group)
            .groupBy("_slice")
            .agg(
                *(
                    expr(f"{agg_expr} FILTER (WHERE _runs_on) AS {name}")
                    for name, agg_expr in agg_exprs.items()
                )
            )
            .withColumn("_cut_group", boundary_group)
            .withColumns(
                {name: combine(name).over(cumulative_window) for name in agg_exprs}
            )
            .withColumnRenamed("_slice", "_cut")
        )
        join_condition = expr("_slice <=> _cut + 1 AND _key.group <=> _cut_group")
        return (
            self._with_slice(rows)
            .join(broadcast(carries), join_condition, "left")
            .drop("_key", "_cut", "_cut_group")
        )


def with_row_number(
    df: DataFrame, order: Sequence[str], output_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group, or over the whole table. ``order`` must be unique within a group."""
    return SlicedWindow(df, groups, order).rank(output_col)
