"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

If the distance to a suffix's previous occurrence is at most its length, the two occurrences touch or
overlap and form a square (tandem repeat) with that distance as its period. No closer occurrence exists,
so the period is minimal. The square extends backwards as far as the occurrences match, and each
subsequent matching word extends it into a run.
"""

import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.batches import to_list_array, make_arrow_udf, lengths_to_offsets
from kithgraph.llm.characters import is_single_long_text, get_utf8_view, iter_words
from kithgraph.llm.frames import add_struct_fields, sanitized_text
from kithgraph.llm.suffix_automaton import iter_repeated_suffixes

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = (
    "runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WORDS_AT_ONCE = 1 << 18


def _iter_phrase_hashes(
    words: np.ndarray, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's offset and the hashes of all `width`-word phrases that start in the chunk."""
    for offset in range(0, len(words) - width + 1, WORDS_AT_ONCE):
        hashes = words[offset : offset + WORDS_AT_ONCE + width - 1].astype(np.uint64)
        hashed_width = 1
        while hashed_width < width:
            step = min(hashed_width, width - hashed_width)
            mixed = hashes[:-step] * _HASH_MULTIPLIER
            hashes = (mixed ^ mixed >> 29) + hashes[step:]
            hashed_width = hashed_width + step
        yield offset, hashes


def _find_repeated_phrase_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted, distinct phrase hashes that occur more than once."""
    all_hashes = np.empty(max(0, len(words) - width + 1), np.uint64)
    for offset, hashes in _iter_phrase_hashes(words, width):
        all_hashes[offset : offset + len(hashes)] = hashes
    all_hashes.sort()
    is_duplicate = all_hashes[1:] == all_hashes[:-1]
    is_duplicate[1:] &= ~is_duplicate[:-1]
    return all_hashes[1:][is_duplicate]


def _repeated_phrase_mask(words: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of words in repeated `width`-word phrases. Hash collisions can only cause false positives."""
    repeated = _find_repeated_phrase_hashes(words, width)
    mask = np.zeros(len(words), bool)
    for offset, hashes in _iter_phrase_hashes(words, width) if len(repeated) else ():
        starts = np.flatnonzero(
            repeated.take(np.searchsorted(repeated, hashes), mode="clip") == hashes
        )
        coverage_deltas = np.zeros(len(hashes) + width, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + width] -= 1
        mask[offset : offset + len(hashes) + width - 1] |= (
            np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
        )
    return mask


def _assign_word_ids(words: Iterable[bytes]) -> array:
    """Dictionary-encode the words, assigning a unique integer ID to each distinct word."""
    return array("i", map(defaultdict(count().__next__).__getitem__, words))


def _join_words(words: Iterator[bytes]) -> bytearray:
    text = bytearray(next(words, b""))
    while chunk := list(islice(words, WORDS_AT_ONCE)):
        text += b" " + b" ".join(chunk)
    return text


def _build_result_array(
    run_records: list[tuple[int, int, int, int]], collapsed: pa.Array
) -> pa.StructArray:
    """Build one result row per text from ordered (text index, start, length, period) records."""
    text_indices, *fields = np.array(run_records, np.int64).reshape(-1, 4).T
    runs = to_list_array(
        np.bincount(text_indices, minlength=len(collapsed)),
        pa.StructArray.from_arrays(fields, _RUN_FIELDS),
    )
    return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"])


@dataclass(frozen=True)
class RepetitionConfig:
    """Detection thresholds: a run needs at least `min_length` words and `min_repeats` copies of its minimal period."""

    min_length: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_length < 1 or self.min_repeats < 2:
            raise ValueError("min_length must be positive, and min_repeats at least 2")

    def runs(self, words: Sequence[int]) -> list[tuple[int, int, int]]:
        """Return all runs as (start, length, period), sorted by start and then period."""
        run_lengths = {}
        for end, period, match_length in iter_repeated_suffixes(words):
            length = match_length + period
            if length >= self.min_repeats * period and length >= self.min_length:
                run_lengths[end + 1 - length, period] = length
        return [
            (start, length, period)
            for (start, period), length in sorted(run_lengths.items())
        ]

    def _stretches(
        self, words: np.ndarray, text_offsets: Sequence[int] = (0,)
    ) -> np.ndarray:
        """Return the candidate (start, end) spans. No word outside them can be part of a run.

        A run is covered by two copies of the same phrase, offset by one period, so each of its words lies
        in a long repeated phrase. Ordinary prose has no such phrases and skips the suffix automaton.
        """
        mask = _repeated_phrase_mask(
            words, self.min_length - self.min_length // self.min_repeats
        )
        bounds = np.union1d(
            np.flatnonzero(np.diff(mask, prepend=False, append=False)), text_offsets
        )
        spans = np.column_stack([bounds[:-1], bounds[1:]])
        return spans[mask[bounds[:-1]] & (np.diff(bounds) >= self.min_length)]

    def _examine_together(self, texts: pa.Array) -> pa.StructArray:
        # Blank text splits into a single empty word, which joins back into an empty string.
        word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        word_counts = word_lists.value_lengths().to_numpy()
        words = pc.dictionary_encode(word_lists.flatten()).indices.to_numpy()
        offsets = lengths_to_offsets(word_counts)
        text_indices = np.repeat(np.arange(len(texts), dtype=np.int64), word_counts)

        run_records = []
        keep_mask = np.ones(len(words), bool)
        for span_start, span_end in self._stretches(
            words | text_indices << 32, offsets
        ):
            for start, length, period in self.runs(
                memoryview(words[span_start:span_end])
            ):
                run_records.append(
                    (
                        text_indices[span_start],
                        span_start + start - offsets[text_indices[span_start]],
                        length,
                        period,
                    )
                )
                keep_mask[span_start + start + period : span_start + start + length] = (
                    False
                )
        retained_words = to_list_array(
            np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32),
            word_lists.flatten().filter(keep_mask),
        )
        return _build_result_array(
            run_records, pc.binary_join(retained_words, pa.scalar(" ", texts.type))
        )

    def _examine_alone(self, texts: pa.Array) -> pa.StructArray:
        """Stream one long text in three passes: checksum words, find exact runs in candidate spans, and collapse."""
        data = get_utf8_view(texts, 0)
        checksums = np.fromiter(map(zlib.crc32, iter_words(data)), np.uint32)
        spans = self._stretches(checksums)
        keep_mask = np.ones(len(checksums), bool)
        del checksums

        run_records = []
        words = iter_words(data)
        consumed = 0
        for span_start, span_end in spans:
            for start, length, period in self.runs(
                _assign_word_ids(
                    islice(words, span_start - consumed, span_end - consumed)
                )
            ):
                run_records.append((0, span_start + start, length, period))
                keep_mask[span_start + start + period : span_start + start + length] = (
                    False
                )
            consumed = span_end
        return _build_result_array(
            run_records,
            pa.array(
                [_join_words(compress(iter_words(data), memoryview(keep_mask)))],
                texts.type,
            ),
        )

    def examine(self, texts: pa.Array) -> pa.StructArray:
        """Return the `runs` and `collapsed` form of each text in a batch slice."""
        return (
            self._examine_alone(texts)
            if is_single_long_text(texts)
            else self._examine_together(texts)
        )


def find_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Add `runs`, the periodic runs in the full text, and `collapsed`, the text with each cut to its first period.

    Words are split on ASCII whitespace and indexed from 0. A run is (start, length, period): a maximal
    span of words whose minimal period is `period`. Runs may nest or overlap and are sorted by start,
    then period. The collapsed text drops every word past the first period of any run and joins the rest
    with single spaces. Null or blank text has no runs and collapses to an empty string.

    All rows are preserved, including duplicates, and empty input gives empty output. No shuffle is needed.
    Existing columns with the same names are replaced. Long texts are processed in chunks and need about
    14 bytes per word on top of the result, plus an automaton that grows with the longest span of
    repeated phrases.
    """
    return add_struct_fields(
        docs,
        make_arrow_udf(docs.sparkSession, config.examine, _RESULT_SCHEMA)(
            sanitized_text()
        ),
    )


def collapse_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Collapse runs in `text`, preserving all rows and columns. Nulls and texts without runs are unchanged."""
    with_runs = find_runs(docs.select("text", F.struct("*").alias("row")), config)
    text = F.when(F.size("runs") > 0, F.col("collapsed")).otherwise(F.col("text"))
    return with_runs.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def strongest_run(runs: Column) -> Column:
    """Return the first run with the highest length/period ratio (compared exactly), or null if there are no runs."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_exponent)
