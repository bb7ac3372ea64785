"""HyperMinHash sketches (Yu and Weber, 2020) of sets of 64-bit hashes.

The leading bits of a hash select one of ``N_BUCKETS`` buckets. Each bucket stores the remaining
bits of its minimum hash in a compact floating-point form: the leading-zero count and the bits after
the first set bit. A register has 16 bits: a flag, five bits for the count and ten for the mantissa.

The flag marks an empty bucket. Densification (Shrivastava, 2017) fills it with another bucket's
value, so that the LSH bands of short texts don't all collide. Estimates ignore densified values.
"""

from functools import cache

import numpy as np

from stancelens.llm.arrays import mix64, offsets_to_segment_ids

N_BUCKETS = 256
REGISTER_DTYPE = np.dtype("<u2")

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_MAX_ZEROS = 31
_DENSIFIED_FLAG = 1 << 15
# For each bucket, the order in which to probe other buckets for a value when it is empty.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(N_BUCKETS * N_BUCKETS)).reshape(N_BUCKETS, N_BUCKETS)
)


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers for each set of ``hashes`` delimited by ``offsets``."""
    min_hashes = np.ones((len(offsets) - 1) * N_BUCKETS)
    slots = offsets_to_segment_ids(offsets) * N_BUCKETS + (
        hashes >> (64 - _BUCKET_BITS)
    ).astype(np.int64)
    np.minimum.at(min_hashes, slots, (hashes << _BUCKET_BITS >> 11) * 2.0**-53)
    fraction, exponent = np.frexp(min_hashes.clip(min=2.0 ** -(_MAX_ZEROS + 1)))
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    raw_registers = np.where(
        min_hashes < 1, -exponent << _MANTISSA_BITS | mantissa, _DENSIFIED_FLAG
    ).astype(REGISTER_DTYPE)
    registers = raw_registers.copy()
    empty_slots = np.flatnonzero(
        (min_hashes == 1) & np.repeat(np.diff(offsets) > 0, N_BUCKETS)
    )
    for source_buckets in _DENSIFICATION_ORDER.T:
        buckets = empty_slots % N_BUCKETS
        source_values = raw_registers[empty_slots - buckets + source_buckets[buckets]]
        registers[empty_slots] = source_values | _DENSIFIED_FLAG
        if not len(empty_slots := empty_slots[source_values == _DENSIFIED_FLAG]):
            break
    return registers.reshape(-1, N_BUCKETS)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity from pairs of sketches, correcting for random collisions."""
    n_occupied = np.count_nonzero(left & right < _DENSIFIED_FLAG, axis=-1).clip(min=1)
    n_matches = np.count_nonzero((left == right) & (right < _DENSIFIED_FLAG), axis=-1)
    n_collisions = expected_collisions(left_sizes, right_sizes)
    return ((n_matches - n_collisions) / (n_occupied - n_collisions)).clip(0, 1)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions for disjoint sets of about these sizes."""
    return _build_collision_table()[_round_log2(left_sizes), _round_log2(right_sizes)]


def _round_log2(sizes: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(sizes, 1)).round().astype(int)


@cache
def _build_collision_table() -> np.ndarray:
    """Tabulate expected collisions by log2 set size, summing probabilities over register values."""
    steps = 1 + np.arange((1 << _MANTISSA_BITS) + 1) / (1 << _MANTISSA_BITS)
    bin_edges = np.outer(0.5 ** np.arange(1, _MAX_ZEROS + 2), steps)
    survival_probs = np.exp(
        np.multiply.outer(2.0 ** np.arange(33), np.log1p(-bin_edges / N_BUCKETS))
    )
    value_probs = -np.diff(survival_probs).reshape(len(survival_probs), -1)
    return N_BUCKETS * value_probs @ value_probs.T


def jaccard_lower_bound(similarity: float) -> float:
    """Return a bound five standard errors below ``similarity``; its estimates are rarely lower."""
    return (
        similarity
        - 5 * np.sqrt(similarity * (1 - similarity) / N_BUCKETS)
        - 1 / N_BUCKETS
    )


def registers_per_band(similarity: float, max_miss_rate: float) -> int:
    """Return the largest band width that misses at most ``max_miss_rate`` of pairs at ``similarity``."""
    widths = range(N_BUCKETS, 1, -1)
    return next(
        (w for w in widths if (1 - similarity**w) ** (N_BUCKETS // w) <= max_miss_rate),
        1,
    )
