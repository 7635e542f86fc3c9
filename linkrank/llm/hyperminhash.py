"""HyperMinHash sketches (Yu and Weber, 2017): MinHash with each minimum stored as a 16-bit floating-point number.

A set's hashes are partitioned into buckets. Each bucket's *register* encodes its minimum hash as the number of
leading zeros and the next few bits (the mantissa). A register is 0 for an empty bucket, and larger for a smaller hash.
"""

import numpy as np

from linkrank.llm.arrays import BYTE_HASHES, mix64, offsets_to_row_indices
from linkrank.llm.words import Hashes

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Number of hash bits used as the value; a double represents them exactly.
VALUE_BITS = 52

# Maximum false negative rate: the probability that two sets exactly at the threshold share no band.
MISS_RATE = 5e-6

# Candidates are still verified if their estimate is within this many standard errors below the threshold.
ESTIMATE_MARGIN = 5.5

# Fixed random probe sequence for each bucket, used to fill it from another bucket when it is empty.
PROBES = np.argsort(
    mix64(BYTE_HASHES[:, None] * BYTE_HASHES + BYTE_HASHES), axis=1
).astype(np.uint8)


def sketch(sets: Hashes) -> np.ndarray:
    """Build HyperMinHash sketches, with one row of registers per set."""
    buckets = (sets.values >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    fractions, bit_lengths = np.frexp(
        ((sets.values & np.uint64(2**VALUE_BITS - 1)) | np.uint64(1)).astype(float)
    )
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int32)
    values = ((VALUE_BITS - bit_lengths + 1) << MANTISSA_BITS) | (
        2**MANTISSA_BITS - 1 - mantissas
    )
    registers = np.zeros((len(sets.offsets) - 1) * BUCKETS, np.uint16)
    np.maximum.at(
        registers,
        offsets_to_row_indices(sets.offsets) * BUCKETS + buckets,
        values.astype(np.uint16),
    )
    return registers.reshape(-1, BUCKETS)


def band_width(threshold: float) -> int:
    """Return the largest number of registers per band that satisfies ``MISS_RATE``, to minimize false positives."""
    valid_widths = [
        width
        for width in range(1, 33)
        if (1 - threshold**width) ** (BUCKETS // width) <= MISS_RATE
    ]
    return max(valid_widths, default=1)


def bands(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute one hash per LSH band of ``width`` registers.

    Sketches are densified first (Shrivastava, 2017); otherwise small sets would match on their empty buckets.
    """
    densified = registers.astype(np.uint64)
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for attempt in range(BUCKETS):
        if not len(rows):
            break
        probed_values = registers[rows, PROBES[buckets, attempt]]
        densified[rows, buckets] = probed_values + np.uint64((attempt + 1) << 16)
        rows = rows[probed_values == 0]
        buckets = buckets[probed_values == 0]
    n_bands = BUCKETS // width
    return (
        mix64(densified + BYTE_HASHES)[:, : n_bands * width]
        .reshape(-1, n_bands, width)
        .sum(axis=2)
        .view(np.int64)
    )


def leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return, for each set size, the probability that a bucket's minimum hash has 0, 1, 2, ... leading zeros."""
    survival_probs = np.exp(
        sizes[:, None] * np.log1p(-(0.5 ** np.arange(VALUE_BITS + 1)) / BUCKETS)
    )
    return np.diff(survival_probs, axis=1)


def estimate(
    query: np.ndarray,
    candidates: np.ndarray,
    query_probs: np.ndarray,
    candidate_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity of a query sketch to each candidate, and the number of buckets used.

    Unlike full hashes, registers can collide by chance. The estimate subtracts the expected number of collisions
    between disjoint sets of the same sizes.
    """
    n_matches = ((candidates == query) & (query > 0)).sum(axis=1)
    n_buckets = np.maximum(((candidates | query) > 0).sum(axis=1), 1)
    expected_collisions = candidate_probs @ query_probs * BUCKETS / 2**MANTISSA_BITS
    return np.maximum(n_matches - expected_collisions, 0) / n_buckets, n_buckets


def may_reach_threshold(
    estimates: np.ndarray, n_buckets: np.ndarray, threshold: float
) -> np.ndarray:
    """Return whether the true similarity could reach the threshold, allowing for estimation error."""
    return (
        estimates
        >= threshold
        - ESTIMATE_MARGIN * np.sqrt(threshold * (1 - threshold) / n_buckets)
        - 1 / n_buckets
    )
