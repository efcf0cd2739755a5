import heapq
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

from katauti.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import TextGenerator, make_df, make_edge_case_rows


def run_sharding(spark, rows, num_shards, **options):
    return assign_shards(
        make_df(spark, rows), num_shards, col("text"), length("text"), **options
    )


def validate_and_get_shard_loads(sharded_df, rows):
    """Assert that groups are co-located, slots are contiguous and the row count matches; return the sorted shard loads."""
    slots_by_shard = defaultdict(list)
    shard_by_text = {}
    loads = defaultdict(int)
    for row in sharded_df.collect():
        assert shard_by_text.setdefault(row.text, row.shard) == row.shard
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += len(row.text or "")
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sum(map(len, slots_by_shard.values())) == len(rows)
    return sorted(loads.values())


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(1)
    texts = [generator.text(int(generator.paretovariate(1.5)) + 2) for _ in range(3000)]
    return list(enumerate(texts + generator.choices(texts[:50], k=500)))


def test_single_lane_matches_sequential_lpt_schedule(spark, rows):
    group_sizes, heap = defaultdict(int), [0] * 5
    for _, text in rows:
        group_sizes[text] += len(text)
    for size in sorted(group_sizes.values(), reverse=True):
        heapq.heapreplace(heap, heap[0] + size)
    assert validate_and_get_shard_loads(run_sharding(spark, rows, 5), rows) == sorted(
        heap
    )


def test_multiple_lanes_isolate_skewed_group_and_balance_other_shards(spark, rows):
    rows = rows + [(1, "the same row over and over again")] * 3000
    *other_loads, max_load = validate_and_get_shard_loads(
        run_sharding(spark, rows, 5, groups_per_lane=400), rows
    )
    assert max_load == 3000 * 32
    assert other_loads[-1] < 1.01 * other_loads[0]


def test_edge_case_rows_are_written_in_slot_order(spark, tmp_path):
    rows = make_edge_case_rows(TextGenerator(2))
    sharded_df = run_sharding(spark, rows, 3)
    validate_and_get_shard_loads(sharded_df, rows)
    write_shards(sharded_df, str(tmp_path / "shards"))
    shard_dirs = sorted((tmp_path / "shards").glob("shard=*"))
    slots_by_file = [
        [
            pq.read_table(part)["slot"].to_pylist()
            for part in sorted(d.glob("*.parquet"))
        ]
        for d in shard_dirs
    ]
    slots_by_shard = [sum(parts, []) for parts in slots_by_file]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
