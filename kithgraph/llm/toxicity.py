"""Sentence-level toxicity detection from document-level labels (multiple-instance learning).

A document is a bag of sentences and is toxic if any sentence is, so its probability is the noisy-OR of
the sentence probabilities. Fitting it to the labels attributes toxicity to individual sentences.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.batches import (
    to_list_array,
    make_arrow_udf,
    iter_batch_slices,
    lengths_to_offsets,
)
from kithgraph.llm.characters import (
    LOOKAHEAD,
    CharacterWindow,
    extract_spans,
    get_utf8_view,
    windows,
)
from kithgraph.llm.examples import downweight_duplicates, sample_examples
from kithgraph.llm.frames import add_struct_fields, sanitized_text
from kithgraph.llm.noisy_or import fit_noisy_or, hazard

# A cue is a whole word or a prefix of one of these lengths. Prefixes also match inflected forms.
STEM_LENGTHS = range(3, 9)

_SENTENCE_TERMINATORS = ".!?…"
_SENTENCE_BREAKS = "\n\r。！？"
# Kana and Chinese characters, which are written without spaces; each counts as a word.
_UNSPACED_SCRIPT_RANGE = (0x3040, 0x9FFF)

_HASH_BASE = 0x9E3779B97F4A7C15
# Common words pass any significance test in a large sample, so a cue must also exceed this odds ratio.
_MIN_ODDS_RATIO = 3
# A cue must occur in at least two toxic texts. The shares of a text's duplicates sum to about 1.
_MIN_TOXIC_SUPPORT = 1.5
# Cue counts are pre-aggregated over slices of this size before the shuffle.
_COUNT_SLICE_BYTES = 2 << 20

_RESULT_SCHEMA = "toxicity double, offending array<struct<start bigint, end bigint, score double, sentence string>>"


class _WindowWords:
    """The words that start in a character window, with their offsets and window-relative sentence indices.

    Words with the same first `LOOKAHEAD` characters are treated as equal.
    """

    def __init__(self, window: CharacterWindow):
        codes = window.codes
        in_word = window.of_category("LMN")
        in_spaced_word = in_word & (
            (codes < _UNSPACED_SCRIPT_RANGE[0]) | (codes > _UNSPACED_SCRIPT_RANGE[1])
        )
        is_boundary = ~(in_spaced_word[:-1] & in_spaced_word[1:])
        starts = 1 + np.flatnonzero(is_boundary & in_word[1:])
        ends = 1 + np.flatnonzero(is_boundary & in_word[:-1])
        starts_in_window = window.own[starts]
        self.starts = starts[starts_in_window]
        self.ends = np.minimum(ends, starts + LOOKAHEAD)[starts_in_window]

        is_sentence_end = window.among(_SENTENCE_BREAKS)
        is_sentence_end[:-1] |= (
            window.among(_SENTENCE_TERMINATORS)[:-1] & window.of_category("ZC")[1:]
        )
        self.sentence_ends = np.flatnonzero(is_sentence_end & window.own)
        self.sentence = np.searchsorted(self.sentence_ends, self.starts)
        self._sums = np.cumsum(
            codes * np.cumprod(np.full(len(codes), _HASH_BASE, np.uint64))
        )
        self._unshift = np.cumprod(
            np.full(len(codes), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            (self._sums[ends - 1] - self._sums[starts - 1]) * self._unshift[starts - 1]
        ).view(np.int64)

    def cues(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, cue hashes) for whole words, then for each stem length."""
        yield np.arange(len(self.starts)), ~self._hash(self.starts, self.ends)
        for length in STEM_LENGTHS:
            word_indices = np.flatnonzero(self.ends - self.starts >= length)
            yield word_indices, self._hash(
                self.starts[word_indices], self.starts[word_indices] + length
            )

    def hits(self, target_cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (word indices, cue indices) for all occurrences of `target_cues`, in word order."""
        word_indices, hashes = map(np.concatenate, zip(*self.cues()))
        cue_indices = (
            pc.index_in(hashes, pa.array(target_cues, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        matches = np.flatnonzero(cue_indices >= 0)
        matches = matches[np.argsort(word_indices[matches], kind="stable")]
        return word_indices[matches], cue_indices[matches]


def _extract_sentences(
    texts: pa.Array, text_indices: np.ndarray, spans: np.ndarray, scores: np.ndarray
) -> pa.ListArray:
    """Return each text's spans as (start, end, score, sentence), with surrounding whitespace trimmed."""
    counts = np.bincount(text_indices, minlength=len(texts))
    span_offsets, parts = lengths_to_offsets(counts), []
    for text_index in np.flatnonzero(counts):
        parts += extract_spans(
            get_utf8_view(texts, text_index),
            spans[span_offsets[text_index] : span_offsets[text_index + 1]],
        )
    byte_offsets = np.int32(lengths_to_offsets([len(part) for part in parts]))
    sentences = pa.StringArray.from_buffers(
        len(parts), pa.py_buffer(byte_offsets), pa.py_buffer(b"".join(parts))
    )
    sentences = pc.utf8_rtrim_whitespace(sentences)
    ends = spans[:, 0] + pc.utf8_length(sentences).to_numpy()
    sentences = pc.utf8_ltrim_whitespace(sentences)
    fields = {
        "start": ends - pc.utf8_length(sentences).to_numpy(),
        "end": ends,
        "score": scores,
        "sentence": sentences,
    }
    return to_list_array(
        counts, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with cue hashes, their weights, and `leak`, the baseline hazard not attributed to any sentence."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def _weigh_sentences(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (text indices, spans, weights) for sentences with cues. Unfinished sentences carry over to the next window."""
        pending_start, pending_weight = 1, 0.0
        for window in windows(texts):
            words = _WindowWords(window)
            word_indices, cue_indices = words.hits(self.cues)
            sentence_indices = np.append(0, words.sentence[word_indices])
            contributions = np.append(pending_weight, self.weights[cue_indices])
            weights = np.bincount(
                sentence_indices, contributions, len(words.sentence_ends) + 1
            )
            starts = np.append(pending_start, window.skipped + words.sentence_ends + 1)
            pending_start = starts[-1]
            pending_weight = weights[-1]

            nonzero_indices = np.flatnonzero(weights[:-1])
            text_indices = window.text_at(words.sentence_ends[nonzero_indices])
            yield text_indices, starts[
                nonzero_indices[:, None] + [0, 1]
            ] - window.text_starts[text_indices, None], weights[nonzero_indices]

    def judge(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        text_indices, spans, weights = map(
            np.concatenate, zip(*self._weigh_sentences(texts))
        )
        hazards = hazard(weights)
        toxicity = -np.expm1(
            -self.leak - np.bincount(text_indices, hazards, len(texts))
        )
        scores = -np.expm1(-hazards)

        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_indices, scores)
        is_offending = (toxicity[text_indices] >= threshold) & (
            scores >= np.minimum(threshold, max_scores[text_indices])
        )
        offending = _extract_sentences(
            texts, text_indices[is_offending], spans[is_offending], scores[is_offending]
        )
        return pa.StructArray.from_arrays(
            [toxicity, offending], ["toxicity", "offending"]
        )


def _count_cues(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of `share` per cue, over toxic and over all examples. Each word counts once per text."""
    for batch in iter_batch_slices(batches, _COUNT_SLICE_BYTES):
        shares = batch["share"].to_numpy()
        seen = np.empty(0, np.int64)
        for window in windows(batch["text"]):
            words = _WindowWords(window)
            cue_groups = list(words.cues())
            text_indices = window.text_at(words.starts)
            unique_keys, first_indices = np.unique(
                cue_groups[0][1] + text_indices, return_index=True
            )
            insert_positions = np.searchsorted(seen, unique_keys)
            is_new = insert_positions == np.searchsorted(seen, unique_keys, "right")
            seen = np.insert(seen, insert_positions[is_new], unique_keys[is_new])
            is_first_occurrence = np.zeros(len(text_indices), bool)
            is_first_occurrence[first_indices[is_new]] = True

            word_indices, hashes = map(np.concatenate, zip(*cue_groups))
            hashes = hashes[is_first_occurrence[word_indices]]
            cue_text_indices = text_indices[
                word_indices[is_first_occurrence[word_indices]]
            ]
            occurrences = pa.table(
                {
                    "cue": hashes,
                    "toxic": (shares * batch["label"].to_numpy())[cue_text_indices],
                    "uses": shares[cue_text_indices],
                }
            )
            totals = occurrences.group_by("cue", use_threads=False).aggregate(
                [("toxic", "sum"), ("uses", "sum")]
            )
            yield from totals.rename_columns(occurrences.column_names).to_batches()


def _select_informative_cues(examples: DataFrame) -> pa.Table:
    """Return (cue, evidence) for cues overrepresented in toxic examples, where `evidence` is the log-likelihood ratio."""
    toxic_length_sql, total_length_sql = (
        f"coalesce(sum({factor} * length(text)), 0)"
        for factor in ("share * label", "share")
    )
    base_rate = examples.selectExpr(
        f"double(float(({toxic_length_sql} + 1) / ({total_length_sql} + 2)))"
    ).first()[0]
    counts = examples.select("text", "label", "share").mapInArrow(
        _count_cues, "cue bigint, toxic double, uses double"
    )
    totals = counts.groupBy("cue").agg(
        *(F.round(F.sum(name), 6).alias(name) for name in ("toxic", "uses"))
    )
    rate = F.col("toxic") / F.col("uses")
    non_toxic_term = F.when(
        rate < 1, (1 - rate) * F.log((1 - rate) / (1 - base_rate))
    ).otherwise(0)
    log_likelihood_ratio = (
        F.col("uses") * (rate * F.log(rate / base_rate) + non_toxic_term)
    ).alias("evidence")
    exceeds_min_odds_ratio = rate * (1 - base_rate) > _MIN_ODDS_RATIO * base_rate * (
        1 - rate
    )
    informative_cues = totals.filter(
        (F.col("toxic") > _MIN_TOXIC_SUPPORT) & exceeds_min_odds_ratio
    )
    return informative_cues.select("cue", log_likelihood_ratio).toArrow().sort_by("cue")


def _build_cue_bags(texts: pa.Array, cues: np.ndarray) -> pa.ListArray:
    counts = np.zeros(len(texts), int)
    bags = []
    sentence_offset = 0
    last_sentence = -1
    for window in windows(texts):
        words = _WindowWords(window)
        word_indices, cue_indices = words.hits(cues)
        sentence_indices = np.append(
            last_sentence, sentence_offset + words.sentence[word_indices]
        )
        bags.append(np.where(np.diff(sentence_indices) > 0, ~cue_indices, cue_indices))
        counts += np.bincount(
            window.text_at(words.starts[word_indices]), minlength=len(texts)
        )
        sentence_offset = sentence_offset + len(words.sentence_ends)
        last_sentence = sentence_indices[-1]
    return to_list_array(counts, np.concatenate(bags))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    penalty: float = 20.0,
    steps: int = 500,
) -> ToxicityModel:
    """Train a model on at most `max_examples` whole documents. `labels` is (doc_id, label), with 1 for toxic.

    Duplicates and near-duplicates share the weight of one example. Spark counts all words and stems in
    the examples, and those overrepresented in toxic examples become features. Cues with weaker evidence
    are regularized more strongly by `penalty`, so a spurious word gets zero weight when a better cue
    explains its documents. With no toxic examples, the model flags nothing as toxic.
    """
    labels = labels.withColumn("label", F.col("label").cast("int"))
    examples = downweight_duplicates(sample_examples(docs, labels, max_examples))
    informative_cues = _select_informative_cues(examples)
    cues = informative_cues["cue"].to_numpy()
    cue_penalties = (
        penalty / np.maximum(informative_cues["evidence"].to_numpy(), 1e-3) ** 2
    )
    matched_cues = make_arrow_udf(
        docs.sparkSession, lambda texts: _build_cue_bags(texts, cues), "array<int>"
    )("text")
    bags = examples.select(
        "doc_id",
        "label",
        F.expr("weight * share AS weight"),
        matched_cues.alias("cues"),
    )
    weights, leak = fit_noisy_or(bags, cue_penalties, steps)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `toxicity`, the probability that any sentence in the text is toxic, and the `offending` sentences.

    Sentences are (start, end, score, sentence), with zero-based code point offsets. A text that reaches
    the threshold reports the sentences that also reach it, or its highest-scoring ones if none do. Null texts
    and texts without cues score only the small leak term. Long texts are processed in windows, with the same
    result. All rows are kept, including duplicates, and there is no shuffle. Empty input gives empty output.
    """
    score_udf = make_arrow_udf(
        docs.sparkSession, lambda texts: model.judge(texts, threshold), _RESULT_SCHEMA
    )
    return add_struct_fields(docs, score_udf(sanitized_text()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with toxicity below the threshold, unchanged."""
    scored = score_toxicity(
        docs.select("text", F.struct("*").alias("row")), model, threshold
    )
    return scored.filter(F.col("toxicity") < threshold).select("row.*")
