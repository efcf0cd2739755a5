"""Pair every later occurrence of a seed with its first, where nearly every word of the corpus starts a seed.

As ordinary rows the seeds and their hits would outweigh the corpus many times. So both travel packed as bytes, one row
per bucket, and a seed's first holder is found in the bucket where its occurrences meet. Only a seed that crowds a batch
takes a join: its first occurrence there goes to the bucket alone, and the crowd is told the answer afterwards.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from katauti.llm.arrays import run_start_mask, coalesce_batches, mix64, find_runs
from katauti.llm.documents import DOC_KEY, materialize
from katauti.llm.seeds import SEEDS_PER_BATCH, estimate_bucket_count
from katauti.llm.texts import iter_chunks
from katauti.operators.joins import lookup

# No seed adds more entries than this to its bucket from one batch.
HOT_SEED_THRESHOLD = 8

# Records are packed and handed on about this many at a time, so that a task holds no second copy of them all.
PACK_BATCH_SIZE = 20_000

POSITION_FIELDS = dict.fromkeys(
    ["variant", "word", "length", "first_byte", "n_bytes"], "int"
)
LOCATION_FIELDS = [("id", "i8"), *((name, "i4") for name in POSITION_FIELDS)]
OCCURRENCE_DTYPE = np.dtype([("seed", "i8"), *LOCATION_FIELDS, ("leads_crowd", "?")])
HIT_DTYPE = np.dtype(
    [
        *LOCATION_FIELDS[:3],
        *((f"source_{name}", kind) for name, kind in LOCATION_FIELDS),
    ]
)

# A parcel holds a bucket's ``seeds`` or ``hits``, or the ``crowd`` or the ``first`` occurrence of one ``seed``.
PACKED_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "bucket": pa.int64(),
        "seed": pa.int64(),
        "packed": pa.binary(),
    }
)
PackedBatches = Iterator[pa.RecordBatch]


def _pack_records(
    kind: str,
    records: np.ndarray,
    chosen: np.ndarray,
    starts: np.ndarray,
    **labels: np.ndarray,
) -> PackedBatches:
    """A row for each stretch of the ``chosen`` records, with their first bytes, then their second, which packs well."""
    bounds = [*starts.tolist(), len(chosen)]
    for first, count in zip(*find_runs(starts // PACK_BATCH_SIZE), strict=True):
        parts = (
            records.take(chosen[start:end])
            for start, end in pairwise(bounds[first : first + count + 1])
        )
        packed = [
            part.view(np.uint8).reshape(-1, part.itemsize).T.copy().tobytes()
            for part in parts
        ]
        columns = dict.fromkeys(("bucket", "seed"), pa.nulls(count, pa.int64()))
        columns |= {
            name: values[first : first + count] for name, values in labels.items()
        }
        yield pa.record_batch(
            {"kind": [kind] * count, **columns, "packed": packed}, PACKED_SCHEMA
        )


def _unpack_records(packed: pa.Array, layout: np.dtype) -> np.ndarray:
    parts = [
        np.frombuffer(part, np.uint8).reshape(layout.itemsize, -1).T
        for part in packed.to_pylist()
    ]
    records = np.empty(sum(map(len, parts)), layout)
    if parts:
        np.concatenate(parts, out=records.view(np.uint8).reshape(-1, layout.itemsize))
    return records


def _hash_to_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(keys.astype(np.uint64)) % np.uint64(buckets)).view(np.int64)


def _pack_by_bucket(
    kind: str, records: np.ndarray, chosen: np.ndarray, keys: np.ndarray, buckets: int
) -> PackedBatches:
    places = np.sort(_hash_to_bucket(keys, buckets) << 32 | chosen)
    starts, _ = find_runs(places >> 32)
    return _pack_records(
        kind, records, places & 0xFFFFFFFF, starts, bucket=places[starts] >> 32
    )


def _find_first_occurrences(rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each seed of occurrences that are sorted by it, its start, its number of rows and its first occurrence."""
    starts, counts = find_runs(rows["seed"])
    least = np.ones(len(rows), bool)
    for name in (*DOC_KEY, "word"):
        values = np.where(least, rows[name], np.iinfo(rows.dtype[name]).max)
        least &= values == np.repeat(np.minimum.reduceat(values, starts), counts)
    return (
        starts,
        counts,
        rows.take(np.maximum.reduceat(least * np.arange(len(rows)), starts)),
    )


def _hot_seed_mask(seeds: pa.Array) -> np.ndarray:
    ordered = np.sort(seeds.to_numpy())
    frequent = ordered[HOT_SEED_THRESHOLD:][
        ordered[HOT_SEED_THRESHOLD:] == ordered[:-HOT_SEED_THRESHOLD]
    ]
    return pc.is_in(seeds, pa.array(frequent[run_start_mask(frequent)])).to_numpy(
        zero_copy_only=False
    )


def _partition_occurrences(found: pa.RecordBatch, buckets: int) -> PackedBatches:
    """Send each occurrence to the bucket of its seed. Crowds pass through salted buckets unopened."""
    rows = np.zeros(found.num_rows, OCCURRENCE_DTYPE)
    for name in found.column_names:
        rows[name] = found[name].to_numpy()
    crowded = _hot_seed_mask(found["seed"])
    crowds = rows.take(np.flatnonzero(crowded)[np.argsort(rows["seed"][crowded])])
    starts, _, leaders = _find_first_occurrences(crowds)
    leaders["leads_crowd"] = True
    salted = _hash_to_bucket(leaders["seed"] + rows["seed"].sum(), buckets)
    yield from _pack_records(
        "crowd",
        crowds,
        np.arange(len(crowds)),
        starts,
        bucket=salted,
        seed=leaders["seed"],
    )
    slots = np.flatnonzero(crowded)[: len(leaders)]
    rows[slots], crowded[slots] = leaders, False
    yield from _pack_by_bucket(
        "seeds", rows, np.flatnonzero(~crowded), rows["seed"][~crowded], buckets
    )


def _emit_hits(
    rows: np.ndarray, counts: np.ndarray, firsts: np.ndarray, buckets: int
) -> PackedBatches:
    """Pair each run of ``counts`` occurrences with one of the ``firsts``, and send the hits to their documents."""
    sources = np.repeat(np.arange(len(firsts)), counts)
    later = np.flatnonzero(rows["id"] > firsts["id"][sources])
    sources = sources[later]
    hits = np.empty(len(later), HIT_DTYPE)
    for name in HIT_DTYPE.names:
        hits[name] = (
            rows[name][later]
            if name in OCCURRENCE_DTYPE.names
            else firsts[name.removeprefix("source_")][sources]
        )
    return _pack_by_bucket(
        "hits", hits, np.arange(len(hits)), hits["id"] + hits["variant"], buckets
    )


def _resolve_bucket(bucket: pa.Table, buckets: int) -> pa.Table:
    """The hits among a bucket's seeds, the first holders that crowds wait for, and the crowds that pass through."""
    rows = _unpack_records(
        bucket.filter(pc.equal(bucket["kind"], "seeds"))["packed"], OCCURRENCE_DTYPE
    )
    seeds = rows["seed"].copy()
    order = np.argsort(seeds)
    opens = run_start_mask(seeds[order])
    rows = rows.take(
        order[~(opens & np.roll(opens, -1)) | rows["leads_crowd"].copy()[order]]
    )
    starts, counts, firsts = _find_first_occurrences(rows)
    awaited = firsts.compress(np.logical_or.reduceat(rows["leads_crowd"], starts))
    each = np.arange(len(awaited))
    answers = _pack_records("first", awaited, each, each, seed=awaited["seed"])
    crowds = bucket.filter(pc.equal(bucket["kind"], "crowd")).cast(PACKED_SCHEMA)
    settled = [
        *_emit_hits(rows, counts, firsts, buckets),
        *answers,
        *crowds.to_batches(),
    ]
    return pa.Table.from_batches(settled) if settled else PACKED_SCHEMA.empty_table()


def _emit_hot_seed_hits(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> PackedBatches:
    for crowds in batches:
        counts = (
            pc.binary_length(crowds["packed"]).to_numpy() // OCCURRENCE_DTYPE.itemsize
        )
        for start, length in zip(
            *find_runs(np.cumsum(counts) // SEEDS_PER_BATCH), strict=True
        ):
            rows, firsts = (
                _unpack_records(crowds[name].slice(start, length), OCCURRENCE_DTYPE)
                for name in ("packed", "first")
            )
            yield from _emit_hits(rows, counts[start : start + length], firsts, buckets)


def find_packed_hits(
    docs: DataFrame,
    find_seeds: Callable[[pa.RecordBatch], pa.RecordBatch],
    expected: int,
    buckets: int,
) -> DataFrame:
    """Each occurrence of a seed whose first holder has a smaller id, beside that first one. A hit may be listed twice.

    ``find_seeds`` maps a chunk of keyed documents to rows of ``seed``, ``id`` and :data:`PLACE`, about ``expected`` in
    all. The hits are ``packed`` for :func:`unpacked_hits`, and all those of a document have the same ``bucket``.
    """
    seed_buckets = estimate_bucket_count(docs, expected)
    parcel = from_arrow_schema(PACKED_SCHEMA)

    def deal(batches: Iterator[pa.RecordBatch]) -> PackedBatches:
        for found in coalesce_batches(
            map(find_seeds, iter_chunks(batches)), SEEDS_PER_BATCH
        ):
            yield from _partition_occurrences(found, seed_buckets)

    # The sort makes a task that is run again form the same batches, and so deal its seeds as before.
    dealt = docs.sortWithinPartitions(DOC_KEY).mapInArrow(deal, parcel)
    settled = materialize(
        dealt.groupBy("bucket").applyInArrow(
            lambda rows: _resolve_bucket(rows, buckets), parcel
        ),
        "hits",
    )
    firsts = settled.where("kind = 'first'").selectExpr("seed", "packed AS first")
    crowds = lookup(
        settled.where("kind = 'crowd'").select("seed", "packed"),
        firsts,
        ["seed"],
        "inner",
    )
    told = materialize(
        crowds.mapInArrow(partial(_emit_hot_seed_hits, buckets=buckets), parcel),
        "crowd-hits",
    )
    return settled.where("kind = 'hits'").union(told).select("bucket", "packed")


def unpack_hits(parcels: pa.Table) -> pa.RecordBatch:
    """Rows of :func:`packed_hits` as a document's key and ``word`` beside the id and place of the source."""
    hits = _unpack_records(parcels["packed"], HIT_DTYPE)
    return pa.record_batch(
        {name: np.ascontiguousarray(hits[name]) for name in HIT_DTYPE.names}
    )
