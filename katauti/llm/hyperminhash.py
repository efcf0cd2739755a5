"""HyperMinHash sketches (Yu and Weber, 2017): MinHash in 16 bits per bucket.

A set's hashes are partitioned into buckets. Each bucket's register encodes its minimum hash like a floating-point
number: the count of leading zeros and the bits that follow. Two registers match if the sets share that minimum hash,
or through a collision whose probability depends on the set sizes.
"""

import numpy as np

from katauti.llm.arrays import mix64

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_BYTES = 2

# Number of hash bits that a double can represent exactly.
VALUE_BITS = 53


def _densify(registers: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its probe sequence, which is the same for all sets."""
    flat_registers = registers.ravel()
    is_filled = filled.ravel()
    empty_indices = np.flatnonzero(~filled & filled.any(axis=1, keepdims=True))
    num_probes = 0
    while len(empty_indices):
        probes = np.arange(
            num_probes * NUM_BUCKETS,
            (2 * num_probes + 1) * NUM_BUCKETS,
            dtype=np.uint64,
        ).reshape(-1, NUM_BUCKETS)
        bucket_ids = empty_indices % NUM_BUCKETS
        source_indices = (mix64(probes + 1) % NUM_BUCKETS).astype(np.int32)[
            :, bucket_ids
        ] + (empty_indices - bucket_ids).astype(np.int32)
        source_indices = source_indices[
            is_filled[source_indices].argmax(axis=0), np.arange(len(empty_indices))
        ]
        flat_registers[empty_indices] = flat_registers[source_indices]
        empty_indices = empty_indices[~is_filled[source_indices]]
        num_probes = 2 * num_probes + 1
    return flat_registers.reshape(registers.shape)


def build_sketches(
    hashes: np.ndarray, set_indices: np.ndarray, num_sets: int
) -> np.ndarray:
    """Build one row of registers per set from the 64-bit hashes of its elements."""
    min_hashes = np.full(num_sets * NUM_BUCKETS, np.inf)
    values = (hashes >> (64 - VALUE_BITS)).astype(np.float64)
    np.minimum.at(
        min_hashes,
        set_indices * NUM_BUCKETS + (hashes % NUM_BUCKETS).view(np.int64),
        values,
    )
    filled = np.isfinite(min_hashes)
    fraction, exponent = np.frexp(np.where(filled, np.maximum(min_hashes, 1), 1))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    registers = (VALUE_BITS - exponent).astype(np.uint16) << MANTISSA_BITS | mantissa
    return _densify(
        registers.reshape(num_sets, NUM_BUCKETS), filled.reshape(num_sets, NUM_BUCKETS)
    )


def collision_probability(
    size: np.ndarray | int, other_size: np.ndarray | int
) -> np.ndarray:
    """Return the probability that a register matches between disjoint sets of the given sizes.

    The minimum hashes are exponentially distributed, and each register value covers a range roughly proportional to
    its magnitude. Integrating the two densities over those ranges gives this closed form.
    """
    ratio = np.maximum(size, NUM_BUCKETS) / np.maximum(other_size, NUM_BUCKETS)
    return ratio / (1 + ratio) ** 2 / (2 * np.log(2) * (1 << MANTISSA_BITS))


def estimate_jaccard(
    num_matches: np.ndarray, size: np.ndarray | int, other_size: np.ndarray | int
) -> np.ndarray:
    """Estimate Jaccard similarity from the number of matching registers, corrected for expected collisions."""
    collision_prob = collision_probability(size, other_size)
    return (num_matches / NUM_BUCKETS - collision_prob) / (1 - collision_prob)
