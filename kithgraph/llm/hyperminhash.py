"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017)."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kithgraph.llm.batches import lengths_to_offsets

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
EMPTY = 0

# Per-bucket probe order for filling an empty register from another bucket.
_DENSIFICATION_ORDER = np.random.default_rng(0).permuted(
    np.tile(np.arange(BUCKETS, dtype=np.uint8), (BUCKETS, 1)), axis=1
)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that mixes every input bit across the output."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A non-blank text with fewer than `width`
    words produces a single shingle.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.not_equal(tokens.flatten(), "")
    words = pc.dictionary_encode(tokens.flatten().filter(non_empty))
    text_indices = pc.list_parent_indices(tokens).filter(non_empty)
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_counts = np.bincount(text_indices, minlength=len(texts))

    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded_hashes = np.zeros(len(words) + width * len(texts), np.uint64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padded_hashes[np.arange(len(words)) + width * text_indices.to_numpy()] = (
        word_hashes[words.indices.to_numpy()]
    )
    shingles = padded_hashes
    for offset in range(1, width):
        shingles = _splitmix64(shingles[:-1]) + padded_hashes[offset:]

    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(lengths_to_offsets(word_counts + width), shingle_counts)
    )
    return [hashes[_find_run_starts(hashes)] for hashes in sorted_shingles]


def build_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of 16-bit registers per shingle set.

    The high bits of a hash select its bucket. Each register encodes the bucket's minimum hash as its
    leading-zero count plus one, followed by the mantissa bits after the first set bit.
    """
    hashes = np.concatenate(shingle_sets)
    register_indices = np.repeat(
        np.arange(len(shingle_sets)) * BUCKETS, [len(hashes) for hashes in shingle_sets]
    )
    register_indices += (hashes >> 64 - BUCKET_BITS).astype(np.int64)
    is_min = _find_run_starts(register_indices)
    mantissas, exponents = np.frexp(
        np.maximum(hashes[is_min] << BUCKET_BITS >> 11, 1) / 2.0**53
    )
    registers = np.full(len(shingle_sets) * BUCKETS, EMPTY, np.uint16)
    registers[register_indices[is_min]] = 1 - exponents << MANTISSA_BITS | (
        (2 * mantissas - 1) * 2**MANTISSA_BITS
    ).astype(int)
    return registers.reshape(-1, BUCKETS)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. Each leading-zero count covers a
    power-of-two interval, which the mantissa divides into equal bins. This sums the probability that
    both minima fall in the same bin.
    """
    rate = size / BUCKETS
    other_rates = other_sizes[:, None] / BUCKETS
    interval_starts = 0.5 ** np.arange(1, 33)
    tail_probs = np.exp(-(rate + other_rates) * interval_starts)
    collision_probs = (
        interval_starts
        / 2**MANTISSA_BITS
        * rate
        * other_rates
        / (rate + other_rates)
        * (tail_probs - tail_probs**2)
    )
    return BUCKETS * collision_probs.sum(axis=1)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between one non-empty set and several others.

    Return the collision-corrected estimates and the number of buckets used for each.
    """
    num_used = (other_registers | registers != EMPTY).sum(axis=1)
    num_matches = (other_registers == registers).sum(axis=1) - (BUCKETS - num_used)
    return (num_matches - expected_collisions(size, other_sizes)) / num_used, num_used


def choose_band_shape(threshold: float, max_miss_rate: float) -> tuple[int, int]:
    """Return the LSH (number of bands, registers per band).

    Uses the longest bands whose false negative rate at `threshold` is at most `max_miss_rate`.
    """
    for band_length in range(16, 0, -1):
        num_bands = math.ceil(
            math.log(max_miss_rate)
            / math.log1p(-min(threshold**band_length, 1 - max_miss_rate))
        )
        if num_bands * band_length <= BUCKETS:
            return num_bands, band_length
    raise ValueError(
        f"{BUCKETS} registers cannot find pairs of similarity {threshold} that surely"
    )


def compute_band_keys(
    registers: np.ndarray, num_bands: int, band_length: int
) -> np.ndarray:
    """Hash each LSH band of each non-empty sketch.

    Short texts leave buckets empty, which would cause false matches, so empty buckets are first filled
    from other buckets (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017).
    """
    densified = registers[:, : num_bands * band_length].copy()
    rows, buckets = np.nonzero(densified == EMPTY)
    for source_buckets in _DENSIFICATION_ORDER.T:
        if not len(rows):
            break
        densified[rows, buckets] = fill_values = registers[
            rows, source_buckets[buckets]
        ]
        rows = rows[fill_values == EMPTY]
        buckets = buckets[fill_values == EMPTY]
    keys = np.arange(1, num_bands + 1, dtype=np.uint64)
    for offset in range(band_length):
        keys = _splitmix64(keys) + densified[:, offset::band_length]
    return _splitmix64(keys).view(np.int64)
