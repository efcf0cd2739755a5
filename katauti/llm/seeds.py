"""Find seeds (hashes of short text spans) that occur in more than one document.

Nearly all seeds are unique, and one row per seed would be larger than the corpus itself. Seeds are therefore packed
into binary columns for the shuffle, one row per hash bucket, and only the shared ones are passed downstream.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from katauti.llm.arrays import coalesce_batches, mix64, find_runs
from katauti.llm.documents import DOC_KEY, materialize
from katauti.llm.texts import iter_chunks
from katauti.operators.joins import lookup

SEEDS_PER_BATCH = 400_000
NUMBER_TYPES = {"int": np.int32, "long": np.int64}


def _pack_by_bucket(
    batch: pa.RecordBatch, row_indices: np.ndarray, buckets: np.ndarray
) -> pa.RecordBatch:
    """Group the rows at ``row_indices`` into one row per bucket, serializing each column's values as bytes."""
    buckets, row_indices = np.divmod(
        np.sort(buckets * batch.num_rows + row_indices), batch.num_rows
    )
    starts, _ = find_runs(buckets)
    parts = {
        name: np.split(batch[name].to_numpy()[row_indices], starts[1:])
        for name in batch.column_names
    }
    packed = {
        name: pa.array([part.tobytes() for part in column], pa.binary())
        for name, column in parts.items()
    }
    return pa.record_batch({"bucket": buckets[starts].astype(np.int32), **packed})


def _sort_by_seed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices sorted by seed, a mask of those whose seed is in multiple documents, and each seed's start."""
    seeds = batch["seed"].to_numpy()
    order = np.argsort(seeds)
    starts, lengths = find_runs(seeds[order])
    ids = batch["id"].to_numpy()[order]
    return (
        order,
        np.repeat(
            np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts), lengths
        ),
        starts,
    )


def _partition_seeds(batch: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
    """Hash-partition seeds into buckets, salting those already known to be shared within this batch.

    For a shared seed, one occurrence goes to the unsalted bucket to match occurrences from other batches, and the
    whole group goes to a salted bucket. This limits skew: a seed that is in every document adds only one entry per
    batch to its unsalted bucket.
    """
    order, is_shared, starts = _sort_by_seed(batch)
    is_unsalted = ~is_shared
    is_unsalted[starts] = True
    seeds = batch["seed"].to_numpy().view(np.uint64)
    unsalted_idx = order[is_unsalted]
    salted_idx = order[is_shared]
    bucket_ids = mix64(
        np.concatenate((seeds[unsalted_idx], seeds[salted_idx] + seeds.sum()))
    ) % np.uint64(buckets)
    return _pack_by_bucket(
        batch, np.concatenate((unsalted_idx, salted_idx)), bucket_ids.view(np.int64)
    )


def _filter_shared_seeds(bucket: pa.Table, schema: Mapping[str, str]) -> pa.Table:
    packed = {name: b"".join(bucket[name].to_pylist()) for name in schema}
    batch = pa.record_batch(
        {
            name: np.frombuffer(packed[name], NUMBER_TYPES[dtype])
            for name, dtype in schema.items()
        }
    )
    order, is_shared, _ = _sort_by_seed(batch)
    return pa.table(batch.take(order[is_shared]))


def estimate_bucket_count(docs: DataFrame, expected_rows: int) -> int:
    """Return enough buckets for each one's share of ``expected_rows`` to fit in a task, and at least one per core."""
    return max(
        expected_rows // SEEDS_PER_BATCH + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def find_shared_occurrences(
    docs: DataFrame,
    find_seeds: Callable[[pa.RecordBatch], pa.RecordBatch],
    fields: Mapping[str, str],
    expected_rows: int,
) -> DataFrame:
    """Return all occurrences of seeds found under more than one document ID. An occurrence may appear twice.

    ``find_seeds`` maps a chunk of keyed documents to rows of ``seed``, ``id`` and ``fields``, about ``expected_rows``
    in total. The result has the same columns.
    """
    buckets = estimate_bucket_count(docs, expected_rows)
    schema = {"seed": "long", "id": "long", **fields}

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(
            map(find_seeds, iter_chunks(batches)), SEEDS_PER_BATCH
        ):
            yield _partition_seeds(batch, buckets)

    # Sort so that a retried task forms the same batches and assigns its seeds to the same buckets.
    occurrences = (
        docs.sortWithinPartitions(DOC_KEY)
        .mapInArrow(
            partition_batches,
            "bucket int, " + ", ".join(f"{name} binary" for name in schema),
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _filter_shared_seeds(bucket, schema),
            ", ".join(map(" ".join, schema.items())),
        )
    )
    return materialize(occurrences, "shared-seeds")


def with_first_occurrence(
    occurrences: DataFrame, fields: Mapping[str, str]
) -> DataFrame:
    """Add ``first``, a struct of the seed's first occurrence, and ``count``, the seed's row count, to each row."""
    seed_stats = occurrences.groupBy("seed").agg(
        F.min(struct("id", *fields)).alias("first"), count("*").alias("count")
    )
    return lookup(occurrences, seed_stats, ["seed"], "inner")


def find_shared_seeds(
    docs: DataFrame,
    find_seeds: Callable[[pa.RecordBatch], pa.RecordBatch],
    fields: Mapping[str, str],
    expected_rows: int,
) -> DataFrame:
    """Run :func:`find_shared_occurrences` and add the columns from :func:`with_first_occurrence`."""
    return with_first_occurrence(
        find_shared_occurrences(docs, find_seeds, fields, expected_rows), fields
    )
