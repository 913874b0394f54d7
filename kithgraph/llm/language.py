"""Language identification using error-correcting output codes.

Each language has a codeword, and one binary classifier over character n-grams predicts each bit.
Decoding is loss-weighted (Escalera, Pujol and Radeva, "On the decoding process in ternary
error-correcting output codes", 2010): each bit is weighted by its accuracy on that language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.batches import to_list_array, make_arrow_udf, iter_batch_slices
from kithgraph.llm.characters import CharacterWindow, windows
from kithgraph.llm.examples import sample_examples
from kithgraph.llm.frames import add_struct_fields, sanitized_text

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EXAMPLES_PER_LEARNER = 2000
_EPOCHS = 4
_LEARNING_RATE = 0.5


def build_codewords(num_languages: int) -> np.ndarray:
    """Build one -1/+1 codeword per language: an exhaustive code for up to six, else the best of 50 random codes."""
    if num_languages <= 6:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2.0 - 1
    balanced_splits = np.tile(
        np.resize([1.0, -1.0], num_languages)[:, None],
        math.ceil(8 * math.log2(num_languages)),
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(50))
    return min(
        candidates,
        key=lambda codewords: (codewords @ codewords.T)[
            np.triu_indices(num_languages, 1)
        ].max(),
    )


def _count_ngrams(window: CharacterWindow) -> tuple[np.ndarray, np.ndarray]:
    """Return (distinct keys, counts) for within-word n-grams. Each key packs a text index and a hash bucket."""
    text_ids = np.repeat(
        np.arange(len(window.text_starts) - 1, dtype=np.uint32),
        np.diff(window.text_starts),
    )
    in_word = window.of_category("LM")
    own = window.own[1:]
    code_points = np.append(
        np.where(in_word, window.codes, 1), np.ones(MAX_NGRAM_LENGTH, np.uint32)
    )

    # An n-gram may start or end on a word separator, and is assigned to its second character's text and window.
    size = len(text_ids)
    text_ids = text_ids << BUCKET_BITS
    keys = [
        (text_ids | code_points[1 : size + 1] * _HASH_MULTIPLIER >> 32 - BUCKET_BITS)[
            own & in_word[1:]
        ]
    ]
    hashes = code_points[:size] * _HASH_MULTIPLIER
    is_valid = own & (in_word[:-1] | in_word[1:])
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = (
            hashes ^ hashes >> 15 ^ code_points[offset : offset + size]
        ) * _HASH_MULTIPLIER
        keys.append((text_ids | hashes >> 32 - BUCKET_BITS)[is_valid])
        is_valid &= code_points[offset : offset + size] > 1
    return np.unique(np.concatenate(keys), return_counts=True)


class _NgramFeatures:
    """One sparse, L2-normalized vector per text: the square roots of its hashed n-gram counts across all windows."""

    def __init__(self, texts: pa.Array):
        self.has_letter = np.zeros(len(texts), bool)
        keys = None
        counts = None
        for window in windows(texts):
            self.has_letter |= np.logical_or.reduceat(
                window.of_category("L"), window.text_starts[:-1]
            )
            new_keys, new_counts = _count_ngrams(window)
            if keys is not None:
                new_keys, inverse_indices = np.unique(
                    np.append(keys, new_keys), return_inverse=True
                )
                new_counts = np.bincount(inverse_indices, np.append(counts, new_counts))
            keys, counts = new_keys, new_counts
        self.texts = (keys >> BUCKET_BITS).astype(np.intp)
        self.buckets = (keys % 2**BUCKET_BITS).astype(np.intp)
        self.values = np.sqrt(
            counts / np.bincount(self.texts, counts)[self.texts]
        ).astype(np.float32)

    def by_text(self) -> list[tuple[np.ndarray, np.ndarray]]:
        bounds = np.searchsorted(self.texts, np.arange(len(self.has_letter) + 1))
        return [
            (self.buckets[start:end], self.values[start:end])
            for start, end in zip(bounds, bounds[1:])
        ]

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-odds of each bit for each text."""
        return np.array(
            [
                values @ weights.take(buckets, axis=0)
                for buckets, values in self.by_text()
            ],
            float,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `weights` has one column per bit; `trust` is each bit's weight in each language's loss."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Return each language's probability, which decreases with the weighted logistic loss of its codeword."""
        positive_weights = self.trust * (self.code > 0)
        negative_weights = self.trust * (self.code < 0)
        losses = (
            np.logaddexp(0, -margins) @ positive_weights.T
            + np.logaddexp(0, margins) @ negative_weights.T
        )
        # Two codewords differ in about half their bits, so twice the loss difference approximates their log-odds.
        odds = np.exp(-2 * (losses - losses.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)

    def identify(self, texts: pa.Array, min_score_gap: float) -> pa.StructArray:
        features = _NgramFeatures(texts)
        probs = self.chances(features.margins(self.weights))
        is_determined = features.has_letter & (self.languages != [UNDETERMINED])
        second_score, best_score = np.sort(
            np.pad(probs * is_determined[:, None], ((0, 0), (1, 0)))
        )[:, -2:].T
        predictions = np.where(
            is_determined,
            np.array(self.languages, object)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        fields = {
            "language": predictions,
            "language_score": best_score,
            "ambiguous": best_score - second_score < min_score_gap,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _train_bit_classifiers(
    batches: Iterator[pa.RecordBatch], codewords: np.ndarray
) -> pa.Table:
    """Fit a logistic regression per bit on one shard using AdaGrad, and return (bucket, weights) rows.

    Raw texts are not retained in memory.
    """
    examples_by_id = {}
    for batch in iter_batch_slices(batches):
        examples_by_id |= zip(
            batch["doc_id"].to_pylist(),
            zip(_NgramFeatures(batch["text"]).by_text(), batch["label"].to_pylist()),
        )
    vectors, labels = zip(*map(examples_by_id.get, sorted(examples_by_id)))
    targets = codewords[list(labels)].astype(np.float32)
    weights = np.zeros((2**BUCKET_BITS, codewords.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-4)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for index in rng.permutation(len(vectors)):
            buckets, values = vectors[index]
            current_weights = weights.take(buckets, axis=0)
            gradients = np.outer(
                values, (np.tanh(values @ current_weights / 2) - targets[index]) / 2
            )
            squared_grad_sums[buckets] = updated_sums = (
                squared_grad_sums.take(buckets, axis=0) + gradients**2
            )
            weights[buckets] = current_weights - _LEARNING_RATE * gradients / np.sqrt(
                updated_sums
            )
    used_buckets = np.flatnonzero(weights.any(axis=1))
    return pa.table(
        {
            "bucket": used_buckets,
            "weights": to_list_array(
                [codewords.shape[1]] * len(used_buckets), weights[used_buckets].ravel()
            ),
        }
    )


def _train_averaged_weights(
    examples: DataFrame, codewords: np.ndarray, num_learners: int
) -> np.ndarray:
    """Train each learner on its own shard of the examples and return the averaged weights."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _train_bit_classifiers(batches, codewords).to_batches()

    shards = examples.withColumn(
        "learner", F.pmod(F.hash("doc_id"), F.lit(num_learners))
    ).repartition(64, "learner")
    shard_weights = shards.groupBy("learner").applyInArrow(
        train_shard, "bucket bigint, weights array<float>"
    )
    means_sql = ", ".join(
        f"float(sum(weights[{bit}]) / {num_learners})"
        for bit in range(codewords.shape[1])
    )
    averaged = (
        shard_weights.groupBy("bucket")
        .agg(F.expr(f"array({means_sql}) AS weights"))
        .toArrow()
    )
    weights = np.zeros((2**BUCKET_BITS, codewords.shape[1]), np.float32)
    weights[averaged["bucket"].to_numpy()] = np.reshape(
        averaged["weights"].combine_chunks().flatten(), (-1, codewords.shape[1])
    )
    return weights


def _compute_bit_accuracy(
    examples: DataFrame, codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the Laplace-smoothed accuracy of each bit classifier on each language's examples."""

    def predict(texts: pa.Array) -> pa.ListArray:
        return to_list_array(
            [codewords.shape[1]] * len(texts),
            pa.array(_NgramFeatures(texts).margins(weights).ravel() > 0),
        )

    bits = make_arrow_udf(examples.sparkSession, predict, "array<boolean>")("text")
    predictions = examples.select("label", bits.alias("bits")).selectExpr(
        "label", "posexplode(bits) AS (bit, is_set)"
    )
    positive_rates = predictions.groupBy("label", "bit").agg(
        F.expr("(count_if(is_set) + 1) / (count(*) + 2)")
    )
    accuracy = np.zeros_like(codewords)
    for language, bit, positive_rate in positive_rates.collect():
        accuracy[language, bit] = (
            positive_rate if codewords[language, bit] > 0 else 1 - positive_rate
        )
    return accuracy


def train_language_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 12_000
) -> LanguageModel:
    """Train a language classifier on at most `max_examples` full documents.

    `labels` has columns (doc_id, label), where the label is the language. Training runs on the
    executors; only the model, which has a fixed size per bit, is collected to the driver.
    """
    examples = sample_examples(docs, labels, max_examples)
    class_counts = dict(examples.groupBy("label").count().collect())
    languages = sorted(class_counts) or [UNDETERMINED]
    codewords = build_codewords(len(languages))
    if len(languages) == 1:
        return LanguageModel(
            languages, codewords, np.zeros((2**BUCKET_BITS, 0), np.float32), codewords
        )
    examples = examples.withColumn(
        "label", F.array_position(F.lit(languages), F.col("label")) - 1
    )
    weights = _train_averaged_weights(
        examples,
        codewords,
        math.ceil(sum(class_counts.values()) / _EXAMPLES_PER_LEARNER),
    )
    accuracy = _compute_bit_accuracy(examples, codewords, weights)
    return LanguageModel(
        languages, codewords, weights, accuracy / accuracy.sum(axis=1, keepdims=True)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Add the predicted `language` of the full text, its probability `language_score`, and an `ambiguous` flag.

    A prediction is ambiguous if the top two probabilities differ by less than `min_score_gap`. Ties go
    to the first language in sort order. The result is `und` with score 0 if the text is null or has no
    letters, or if the model was trained on no languages.

    Long texts are processed in windows, which bounds memory without changing the result. All rows are
    preserved, including duplicates, and empty input produces empty output. No shuffle is required.
    """
    result_schema = "language string, language_score double, ambiguous boolean"
    identify_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: model.identify(texts, min_score_gap),
        result_schema,
    )
    return add_struct_fields(docs, identify_udf(sanitized_text()))
