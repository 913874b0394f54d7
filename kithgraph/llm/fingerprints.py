"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using Spark expressions.

A fingerprint is a list of (position, hash) entries sampled from a text's k-grams based only on local
context. Two texts that share `gram + window - 1` consecutive tokens share a hash within that span.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.evaluation import evaluate_once
from kithgraph.llm.frames import bind_once, sanitized_text

# Thai, Lao, kana and Chinese characters, which are written without spaces.
UNSPACED_SCRIPTS = r"[\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}]"
EVERY_CHARACTER = r"\S"

# Hashes are compared on their high bits, leaving the low bits of a long to encode the position.
_POSITION_MASK = 2**31 - 1


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _combine_hashes(so_far: Column, entering: Column, tokens: int) -> Column:
    return _rotate_left(so_far, tokens).bitwiseXOR(entering)


def _zip_with_offset(
    left: Column,
    right: Column,
    offset: int,
    combine: Callable[[Column, Column], Column],
) -> Column:
    """Combine each `left[i]` with `right[i + offset]`, or with null if that index is out of bounds."""
    return F.zip_with(
        left, F.slice(right, offset + 1, F.size(right)), lambda x, y: combine(x, y)
    )


def rolling_hashes(tokens: Column, gram_size: int) -> Column:
    """Return the cyclic polynomial hash of the `gram_size` token hashes starting at each position.

    The hash is null where too few tokens remain. Appending a token rotates the hash by one bit and XORs
    in the token. Spark has no prefix scan over arrays, so all positions are computed together, combining
    the hashes of whole subsequences where possible.
    """
    if gram_size == 1:
        return tokens
    if gram_size % 2:
        return _zip_with_offset(
            rolling_hashes(tokens, gram_size - 1),
            tokens,
            gram_size - 1,
            partial(_combine_hashes, tokens=1),
        )
    half_size = gram_size // 2
    combine_halves = partial(_combine_hashes, tokens=half_size)
    return bind_once(
        rolling_hashes(tokens, half_size),
        lambda hashes: _zip_with_offset(hashes, hashes, half_size, combine_halves),
    )


def _sliding_window_min(keys: Column, window: int) -> Column:
    """Return the minimum of the `window` keys starting at each position, computed from two overlapping halves."""
    if window == 1:
        return keys
    return bind_once(
        _sliding_window_min(keys, window - window // 2),
        lambda mins: _zip_with_offset(mins, mins, window // 2, F.least),
    )


def select_fingerprints(hashes: Column, num_grams: Column, window: int) -> Column:
    """Select the minimum of each sliding window over the first `num_grams` hashes.

    Ties go to the rightmost hash, and the selected positions are deduplicated.
    """
    # Subtracting the position breaks ties in favour of the rightmost hash.
    keys = F.transform(
        F.slice(hashes, 1, num_grams),
        lambda value, pos: value.bitwiseOR(_POSITION_MASK) - pos,
    )
    min_keys = F.slice(
        _sliding_window_min(keys, window),
        1,
        F.greatest(num_grams - (window - 1), F.lit(1)),
    )
    positions = F.transform(
        F.array_distinct(min_keys),
        lambda key: F.bitwise_not(key).bitwiseAND(_POSITION_MASK),
    )
    return F.transform(
        positions,
        lambda pos: F.struct(pos.alias("position"), hashes[pos].alias("hash")),
    )


@dataclass(frozen=True)
class Winnowing:
    """Winnowing configuration: `gram` tokens per k-gram, with one selected per `window` consecutive k-grams.

    Tokens are words, except that each character matching the `single` pattern is a separate token.
    """

    gram: int = 5
    window: int = 8
    single: str = UNSPACED_SCRIPTS

    def __post_init__(self):
        if not 0 < self.gram < 64 or self.window < 1:
            raise ValueError("gram must be from 1 to 63, and window positive")

    @property
    def guarantee(self) -> int:
        """Minimum match length, in tokens, that is guaranteed to be detected."""
        return self.gram + self.window - 1

    def marks(self, text: Column) -> Column:
        def fingerprint_tokens(tokens: Column) -> Column:
            # Pad so that a text with fewer than `gram` tokens still produces one k-gram.
            padded = F.concat(
                tokens,
                F.array_repeat(F.lit(0).cast("bigint"), self.gram - F.size(tokens)),
            )
            num_grams = F.greatest(
                F.size(tokens) - (self.gram - 1), F.least(F.size(tokens), F.lit(1))
            )
            hashes = bind_once(
                padded, lambda padded_tokens: rolling_hashes(padded_tokens, self.gram)
            )
            return bind_once(
                hashes,
                lambda gram_hashes: select_fingerprints(
                    gram_hashes, num_grams, self.window
                ),
            )

        spaced_text = F.regexp_replace(F.lower(text), self.single, " $0 ")
        words = F.array_remove(F.split(spaced_text, r"\s+"), "")
        return bind_once(
            F.transform(words, lambda word: F.xxhash64(word)), fingerprint_tokens
        )


def add_fingerprints(docs: DataFrame, winnowing: Winnowing = Winnowing()) -> DataFrame:
    """Add `marks`, the fingerprint of the full text, with zero-based token positions.

    Case and spacing are ignored. A null or blank text has an empty fingerprint, and a text shorter than
    one window has a single entry. All rows are preserved, including duplicates, and empty input
    produces empty output. No shuffle is required.
    """
    return docs.withColumn("marks", evaluate_once(winnowing.marks(sanitized_text())))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as `position:hash` pairs, with the hash in hexadecimal."""
    return F.array_join(
        F.transform(
            fingerprint,
            lambda entry: F.concat_ws(":", entry["position"], F.hex(entry["hash"])),
        ),
        " ",
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size, union_size = (
        F.size(set_op(left["hash"], right["hash"]))
        for set_op in (F.array_intersect, F.array_union)
    )
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def find_matching_positions(left: Column, right: Column) -> Column:
    """Return (position, other_position) for each shared hash, using its first occurrence in each fingerprint."""

    def to_sort_keys(
        fingerprint: Column, encode_position: Callable[[Column], Column]
    ) -> Column:
        return F.transform(
            fingerprint,
            lambda entry: F.struct(
                entry["hash"].alias("hash"),
                encode_position(entry["position"]).alias("at"),
            ),
        )

    def find_matches(merged: Column) -> Column:
        def match_with_next(entry: Column, index: Column) -> Column:
            next_entry = F.get(merged, index + 1)
            pair = F.struct(
                F.bitwise_not(entry["at"]).alias("position"),
                next_entry["at"].alias("other_position"),
            )
            return F.when(
                (entry["hash"] == next_entry["hash"])
                & (entry["at"] < 0)
                & (next_entry["at"] >= 0),
                pair,
            )

        return F.sort_array(F.array_compact(F.transform(merged, match_with_next)))

    # Encode the left positions as negatives so that a hash's first occurrences on both sides sort adjacently.
    return bind_once(
        F.sort_array(
            F.concat(to_sort_keys(left, F.bitwise_not), to_sort_keys(right, F.positive))
        ),
        find_matches,
    )
