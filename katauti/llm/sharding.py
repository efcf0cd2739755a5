"""Assign groups of documents to size-balanced shards, largest group first.

Longest-processing-time (LPT) scheduling assigns each group, in descending order of size, to the least-loaded shard.
A single heap does not scale to every group in a corpus, so only the few heavy groups, which determine the balance,
share one. The rest are hash-partitioned into lanes. Each lane runs its own heap, initialized with its proportional
share of the heavy groups' loads, so that together the lanes even out the remaining imbalance. With one lane this is
identical to sequential LPT scheduling.
"""

import heapq
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from katauti.llm.documents import materialize, unwrap_documents
from katauti.operators.joins import lookup
from katauti.operators.ordered import with_row_number

# A group is heavy if it exceeds the mean shard size divided by this value, so there are at most this many per shard.
HEAVY_GROUP_DIVISOR = 256


def _schedule_groups(
    groups: DataFrame, lane: Column, initial_loads: Sequence[int], total_size: int
) -> DataFrame:
    """Assign each group a shard, given the groups' ``total_size`` in bytes and the shards' ``initial_loads``."""

    def schedule_lane(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("group", "ascending")])
        lane_fraction = pc.sum(table["size"]).as_py() / max(total_size, 1)
        num_shards = len(initial_loads)
        # Rotate the tie-break order per lane so that the lanes' remainders do not accumulate on the same shards.
        heap = sorted(
            (load * lane_fraction, (shard - key[0].as_py()) % num_shards, shard)
            for shard, load in enumerate(initial_loads)
        )
        assignments = []
        for size in table["size"].to_pylist():
            load, tie_breaker, shard = heap[0]
            heapq.heapreplace(heap, (load + size, tie_breaker, shard))
            assignments.append(shard)
        return table.select(["group", "size"]).append_column(
            "shard", pa.array(assignments, pa.int32())
        )

    return (
        groups.withColumn("lane", lane)
        .groupBy("lane")
        .applyInArrow(schedule_lane, "group long, size long, shard int")
    )


def assign_shards(
    docs: DataFrame,
    shards: int,
    group: Column,
    size: Column,
    groups_per_lane: int = 50_000,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive index in it. Rows of a ``group`` are co-located.

    A group larger than the mean shard size gets its own shard, and the other shards are balanced. Within a shard,
    groups are ordered by hash. Null is treated as a regular group, a null size counts as 0, and duplicate rows get
    separate slots. See :mod:`katauti.llm` for how other columns and empty tables are handled. No text column is needed.
    """
    if shards < 1:
        raise ValueError("shards must be positive.")
    keyed = docs.select(
        struct("*").alias("document"),
        col("doc_id").alias("id"),
        xxhash64(group).alias("group"),
        coalesce(size.cast("long"), lit(0)).alias("size"),
        monotonically_increasing_id().alias("row"),
    )
    keyed = materialize(keyed, "rows")
    groups = materialize(
        keyed.groupBy("group").agg(F.sum("size").alias("size")), "groups"
    )
    num_groups, total_size = groups.agg(
        count("*"), coalesce(F.sum("size"), lit(0))
    ).first()

    is_heavy = col("size") > total_size // (shards * HEAVY_GROUP_DIVISOR)
    heavy_groups = materialize(
        _schedule_groups(groups.where(is_heavy), lit(0), [0] * shards, total_size),
        "heavy-groups",
    )
    load_by_shard = dict(heavy_groups.groupBy("shard").sum("size").collect())
    loads = [load_by_shard.get(shard, 0) for shard in range(shards)]
    light_groups = _schedule_groups(
        groups.where(~is_heavy),
        pmod("group", num_groups // groups_per_lane + 1),
        loads,
        total_size - sum(loads),
    )

    assigned = lookup(
        keyed.select("group", "id", "row"),
        heavy_groups.unionByName(light_groups).drop("size"),
        ["group"],
    )
    numbered = with_row_number(
        materialize(assigned, "placed"), ["group", "id", "row"], "number", ["shard"]
    )
    sharded = keyed.select("document", "row").join(
        numbered.select("row", "shard", "number"), "row"
    )
    return unwrap_documents(
        sharded, {"shard": col("shard"), "slot": col("number").cast("long") - 1}
    )


def write_shards(sharded: DataFrame, location: str) -> None:
    """Write a new Parquet directory partitioned by ``shard``. Reading a shard's files in name order gives slot order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(location, partitionBy="shard")
