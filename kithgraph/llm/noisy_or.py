"""Fit a noisy-OR model of sentence-level cue weights from bag-level labels (multiple-instance learning).

A bag is a list of cue indices in sentence order. The first index of each sentence is bitwise inverted.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.plans.scratch import measure
from kithgraph.settings import Setting

# Up to this many cue occurrences, bags are collected to the driver once. Above it, Spark sums gradients at every step.
MAX_LOCAL_CUE_OCCURRENCES = Setting("spark.kithgraph.llm.localCueUses", 4_000_000)

# The total cue weight at which a sentence has about a 50% probability of being positive.
EVEN_ODDS_WEIGHT = 6.0

GradientFunction = Callable[[np.ndarray], np.ndarray]


def hazard(weight: np.ndarray) -> np.ndarray:
    """Return -log P(sentence is negative). This is 0 without cues, so length alone is never penalized."""
    return np.logaddexp(0, weight - EVEN_ODDS_WEIGHT) - np.logaddexp(
        0, -EVEN_ODDS_WEIGHT
    )


def _make_local_gradient(bags: pa.Table | pa.RecordBatch) -> GradientFunction:
    """Build the log loss gradient function for these bags, with respect to the cue weights followed by log(leak)."""
    encoded_cues = pc.list_flatten(bags["cues"]).to_numpy()
    is_sentence_start = encoded_cues < 0
    cues = np.where(is_sentence_start, ~encoded_cues, encoded_cues).astype(np.intp)
    sentence_indices = np.cumsum(is_sentence_start) - 1
    bag_indices = pc.list_parent_indices(bags["cues"]).to_numpy()[is_sentence_start]
    is_positive = bags["label"].to_numpy() > 0
    sample_weights = bags["weight"].to_numpy()

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        sentence_weights = np.bincount(sentence_indices, params[cues])
        leak = np.exp(params[-1])
        hazards = leak + np.bincount(bag_indices, hazard(sentence_weights), len(bags))
        bag_grads = sample_weights * np.where(
            is_positive, -1 / np.expm1(np.minimum(hazards, 50)), 1
        )
        sentence_grads = bag_grads[bag_indices] / (
            1 + np.exp(EVEN_ODDS_WEIGHT - sentence_weights)
        )
        return np.append(
            np.bincount(cues, sentence_grads[sentence_indices], len(params) - 1),
            leak * bag_grads.sum(),
        )

    return compute_gradient


def _make_distributed_gradient(bags: DataFrame) -> GradientFunction:
    def compute_gradient(params: np.ndarray) -> np.ndarray:
        def sum_partition_gradients(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                (_make_local_gradient(batch)(params) for batch in batches),
                np.zeros(len(params)),
            )
            yield pa.record_batch(
                {"cue": np.flatnonzero(total), "slope": total[total != 0]}
            )

        sums = (
            bags.mapInArrow(sum_partition_gradients, "cue bigint, slope double")
            .groupBy("cue")
            .sum("slope")
            .toArrow()
        )
        return np.bincount(*(column.to_numpy() for column in sums.columns), len(params))

    return compute_gradient


def fit_noisy_or(
    bags: DataFrame, l1_penalties: np.ndarray, steps: int
) -> tuple[np.ndarray, float]:
    """Fit non-negative cue weights and the leak term with projected Adam on (doc_id, label, weight, cues).

    Each cue has its own L1 penalty, which drives most weights to zero.
    """
    # Round to single precision to drop the low-order digits that vary with summation order.
    aggregates = F.min("doc_id").alias("doc_id"), F.expr(
        "double(float(sum(weight))) AS weight"
    )
    bags, stats = measure(
        bags.groupBy("label", "cues").agg(*aggregates),
        uses="coalesce(sum(size(cues)), 0)",
    )
    is_small = stats["uses"] <= MAX_LOCAL_CUE_OCCURRENCES.get(bags.sparkSession)
    compute_gradient = (
        _make_local_gradient(bags.toArrow().sort_by("doc_id").combine_chunks())
        if is_small
        else _make_distributed_gradient(bags)
    )

    params = np.append(np.ones(len(l1_penalties)), -4.0)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        # Regularize the leak with a prior of two negative pseudo-bags and one low-weight positive one.
        gradient = compute_gradient(params) + np.append(
            l1_penalties, 2 * np.exp(params[-1]) - 0.1
        )
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        params -= (
            0.3 * (1 - step / steps) * first_moment / (np.sqrt(second_moment) + 1e-12)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(np.exp(params[-1]))
