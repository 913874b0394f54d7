"""Bounded stratified sampling of labelled documents for classifier training."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.hashing import uniform_hash_sql
from kithgraph.llm import hyperminhash
from kithgraph.llm.batches import to_list_array, make_arrow_udf
from kithgraph.llm.characters import (
    is_single_long_text,
    iter_text_chunks,
    get_utf8_view,
)
from kithgraph.llm.frames import sanitized_text
from kithgraph.plans.scratch import materialize

MAX_CLASSES = 1024
_EXAMPLES_PER_TASK = 1000
# The prefilter keeps about twice each class's quota plus this margin, so the final sample has enough candidates.
_OVERSAMPLE_MARGIN = 64
# Texts with similarity 0.8 almost always collide in at least one LSH band; those with 0.2 rarely do.
_SHINGLE_WIDTH, _BANDS, _BAND_LENGTH = 5, 12, 4


def _allocate_class_quotas(class_counts: dict, max_examples: int) -> dict:
    """Split `max_examples` evenly across classes, reallocating unused quota from small classes to larger ones."""
    quotas = {}
    for label in sorted(class_counts, key=class_counts.get):
        quotas[label] = min(
            class_counts[label],
            (max_examples - sum(quotas.values())) / (len(class_counts) - len(quotas)),
        )
    return quotas


def sample_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return a materialized stratified sample with columns (doc_id, text, label, weight).

    The sample has `max_examples` full documents, or all labelled documents if there are fewer. Quotas
    are split evenly across classes, so rare classes are included in full, and the weights restore the
    original class proportions.

    `labels` has columns (doc_id, label). Null IDs and null labels are dropped. Duplicate IDs resolve
    to their maximum label and maximum text. Sampling is deterministic, based on a hash of the ID.
    """
    doc_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    doc_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    class_counts = dict(
        doc_labels.groupBy("label").count().orderBy("label").take(MAX_CLASSES + 1)
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"labels may take at most {MAX_CLASSES} values")

    quotas = _allocate_class_quotas(class_counts, max_examples)
    overall_rate = sum(quotas.values()) / max(sum(class_counts.values()), 1)
    class_rates = F.create_map(
        *(
            F.lit(x)
            for label in class_counts
            for x in (label, quotas[label] / class_counts[label])
        )
    )
    sampled_labels = (
        doc_labels.withColumns(
            {
                "rate": class_rates[F.col("label")] if class_counts else F.lit(1.0),
                "draw": F.expr(uniform_hash_sql("doc_id")),
            }
        )
        .filter(
            f"draw < {2 + _OVERSAMPLE_MARGIN / max(quotas.values(), default=1)}D * rate"
        )
        .orderBy(F.expr("if(rate < 1, draw / rate, 0D)"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label", "rate")
        .agg(F.max(sanitized_text()).alias("text"))
        .select(
            "doc_id", "text", "label", (overall_rate / F.col("rate")).alias("weight")
        )
    )
    return materialize(
        examples.coalesce(max(1, math.ceil(sum(quotas.values()) / _EXAMPLES_PER_TASK)))
    )


def _min_shingle_per_bucket(text_bytes: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash per bucket for a long text, processed in chunks.

    The few shingles that span a chunk boundary are missed, which has a negligible effect.
    """
    min_hashes = np.empty(0, np.uint64)
    for chunk in iter_text_chunks(text_bytes):
        hashes = np.sort(
            np.append(
                min_hashes,
                hyperminhash.build_shingle_sets(pa.array([chunk]), _SHINGLE_WIDTH)[0],
            )
        )
        min_hashes = hashes[
            np.unique(hashes >> 64 - hyperminhash.BUCKET_BITS, return_index=True)[1]
        ]
    return min_hashes


def _compute_band_keys(texts: pa.Array) -> pa.ListArray:
    if is_single_long_text(texts):
        registers = hyperminhash.build_sketches(
            [_min_shingle_per_bucket(get_utf8_view(texts, 0))]
        )
    else:
        registers = hyperminhash.build_sketches(
            hyperminhash.build_shingle_sets(texts, _SHINGLE_WIDTH)
        )
    return to_list_array(
        [_BANDS] * len(texts),
        hyperminhash.compute_band_keys(registers, _BANDS, _BAND_LENGTH).ravel(),
    )


def downweight_duplicates(examples: DataFrame) -> DataFrame:
    """Add `share` = 1 / n, where n counts the example and its near-duplicates with the same label.

    Without this, every word in a heavily duplicated text would look like strong evidence for its label.
    """
    band_keys_udf = make_arrow_udf(
        examples.sparkSession, _compute_band_keys, "array<bigint>"
    )
    bands = examples.withColumn("keys", band_keys_udf("text")).selectExpr(
        "doc_id", "label", "explode(keys) AS key"
    )
    bands = materialize(bands)
    # Both broadcasts are small: at most a few rows per example.
    collisions = bands.join(
        F.broadcast(bands.groupBy("label", "key").count().filter("count > 1")),
        ["label", "key"],
    )
    duplicate_weights = materialize(
        collisions.groupBy("doc_id").agg(F.expr("1 / max(count) AS share"))
    )
    return examples.join(F.broadcast(duplicate_weights), "doc_id", "left").fillna(
        1.0, ["share"]
    )
