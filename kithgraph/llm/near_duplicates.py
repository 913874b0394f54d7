"""Detect near-duplicate documents with HyperMinHash LSH and verify candidates on their full shingle sets."""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm import hyperminhash
from kithgraph.llm.batches import to_list_array, make_arrow_udf, lengths_to_offsets
from kithgraph.llm.frames import (
    add_struct_fields,
    filter_by_ids,
    deduplicate_by_key,
    sanitized_text,
)
from kithgraph.llm.linking import link_within_groups
from kithgraph.llm.prefix_filter import group_by_rare_shingles
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import skew_join
from kithgraph.settings import Setting

# All members of a bucket above this size become candidates, so they are compared once rather than per band.
LARGE_BUCKET_THRESHOLD = Setting("spark.kithgraph.llm.crowdedBucket", 64)

# A pair is pruned only if its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 5.5
_SLICE_BYTES = 4 << 20


def _to_register_matrix(registers: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), np.uint16).reshape(
        -1, hyperminhash.BUCKETS
    )


def _count_shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Count each non-empty set's shingles that occur in another set, an upper bound on its pairwise overlap."""
    _, shingle_indices, doc_frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    return np.add.reduceat(
        (doc_frequencies > 1)[shingle_indices],
        lengths_to_offsets([len(hashes) for hashes in sets])[:-1],
        dtype=np.int64,
    )


@dataclass(frozen=True)
class Similarity:
    """Match texts whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    `miss_chance` is the LSH false negative rate at the threshold. It is far lower for more similar pairs.
    """

    width: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        sets = hyperminhash.build_shingle_sets(texts, self.width)
        fields = {
            "n_shingles": [len(hashes) for hashes in sets],
            "digest": [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets],
            "registers": [row.tobytes() for row in hyperminhash.build_sketches(sets)],
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def bands(self, registers: pa.Array) -> pa.ListArray:
        num_bands, band_length = hyperminhash.choose_band_shape(
            self.threshold, self.miss_chance
        )
        keys = hyperminhash.compute_band_keys(
            _to_register_matrix(registers), num_bands, band_length
        )
        return to_list_array([num_bands] * len(keys), keys.ravel())

    def full_sets(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashes.tobytes()
                for hashes in hyperminhash.build_shingle_sets(texts, self.width)
            ]
        )

    def _plausible(
        self, registers: np.ndarray, sizes: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        estimates, used_registers = hyperminhash.estimate_jaccard(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        # An extra margin of one register covers the correction term when the variance is zero.
        margin = (
            _STANDARD_ERRORS
            * np.sqrt(self.threshold * (1 - self.threshold) / used_registers)
            + 1 / used_registers
        )
        return candidates[estimates >= self.threshold - margin]

    def by_estimate(self, items: pa.Table):
        """Return an approximate matcher that accepts every pair the sketches cannot rule out."""
        registers = _to_register_matrix(items["registers"])
        sizes = items["n_shingles"].to_numpy()
        return lambda row, candidates: self._plausible(
            registers, sizes, row, candidates
        )

    def by_full_sets(self, items: pa.Table):
        """Return an exact Jaccard matcher that first prunes pairs by overlap bound and sketch estimate."""
        sets = [
            np.frombuffer(data, np.uint64) for data in items["shingles"].to_pylist()
        ]
        registers = hyperminhash.build_sketches(sets)
        sizes = np.array([len(hashes) for hashes in sets])
        max_overlap, (numerator, denominator) = (
            _count_shared_shingles(sets),
            Fraction(str(self.threshold)).as_integer_ratio(),
        )

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
            merged = np.sort(np.concatenate([left, right]), kind="stable")
            overlap = int(np.count_nonzero(merged[1:] == merged[:-1]))
            return denominator * overlap >= numerator * (len(merged) - overlap)

        def find_matches(row: int, candidates: np.ndarray) -> list[int]:
            min_overlap = np.floor(
                self.threshold / (1 + self.threshold) * (sizes[row] + sizes[candidates])
            )
            eligible = candidates[
                np.minimum(max_overlap[row], max_overlap[candidates]) >= min_overlap
            ]
            likely_matches = (
                self._plausible(registers, sizes, row, eligible)
                if len(eligible)
                else eligible
            )
            return [
                candidate
                for candidate in likely_matches
                if meets_threshold(sets[row], sets[candidate])
            ]

        return find_matches


def _select_candidate_groups(members: DataFrame) -> DataFrame:
    """Return (group, doc_id, size, first_id) for multi-member groups, deduplicating groups by membership."""
    groups = members.groupBy("group").agg(
        F.expr("count(*) AS size"),
        F.expr("min(doc_id) AS first_id"),
        F.expr("bit_xor(xxhash64(doc_id)) AS roster"),
    )
    distinct_groups = (
        groups.filter("size > 1")
        .groupBy("size", "first_id", "roster")
        .agg(F.min("group").alias("group"))
    )
    return skew_join(members, materialize(distinct_groups.drop("roster")), ["group"])


def _find_lsh_candidates(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (doc_id, label) clusters of sets sharing band keys, pruning pairs in small buckets by sketch estimate."""
    members = materialize(
        _select_candidate_groups(sets.selectExpr("explode(bands) AS group", "doc_id"))
    )
    is_large_bucket = F.col("size") > LARGE_BUCKET_THRESHOLD.get(sets.sparkSession)
    small_buckets = members.filter(~is_large_bucket).select(
        "group", "doc_id", F.lit(2 * hyperminhash.BUCKETS).alias("bytes")
    )
    sketches = sets.select("doc_id", "n_shingles", "registers")
    large_buckets = members.filter(is_large_bucket)
    return link_within_groups(
        small_buckets,
        sketches,
        similarity.by_estimate,
        given=large_buckets.select("first_id", "doc_id"),
    )


def _to_hash_lists(full_sets: pa.Array) -> pa.ListArray:
    sets = [np.frombuffer(data, np.int64) for data in full_sets.to_pylist()]
    return to_list_array([len(hashes) for hashes in sets], np.concatenate(sets))


def _link_by_rare_shingles(
    tangled: DataFrame, full_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find exact links in large groups of similar but mostly non-matching candidates, such as templated pages."""
    unpack = make_arrow_udf(
        tangled.sparkSession, _to_hash_lists, "array<bigint>", _SLICE_BYTES
    )
    sets = (
        tangled.select("doc_id", "label")
        .join(full_sets, "doc_id")
        .withColumn("shingles", unpack("shingles"))
    )
    members = _select_candidate_groups(
        materialize(group_by_rare_shingles(sets, similarity.threshold))
    )
    members = materialize(
        members.select("group", "doc_id").join(
            full_sets.select("doc_id", "bytes"), "doc_id"
        )
    )
    return link_within_groups(members, full_sets.drop("bytes"), similarity.by_full_sets)


def _link_distinct_sets(
    texts: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (doc_id, component_id) for the representative of each distinct shingle set that has a match."""
    candidates = _find_lsh_candidates(sets, similarity)

    # Links stay within candidate clusters, so only candidate texts are reread, and once rather than per band.
    shingles = make_arrow_udf(
        texts.sparkSession, similarity.full_sets, "binary", _SLICE_BYTES
    )(sanitized_text())
    full_sets = filter_by_ids(texts, candidates, "left_semi").select(
        "doc_id", shingles.alias("shingles")
    )
    full_sets = materialize(full_sets.withColumn("bytes", F.length("shingles")))
    members = materialize(
        candidates.toDF("doc_id", "group").join(
            full_sets.select("doc_id", "bytes"), "doc_id"
        )
    )
    fallback_linker = partial(
        _link_by_rare_shingles, full_sets=full_sets, similarity=similarity
    )
    linked = link_within_groups(
        members, full_sets.drop("bytes"), similarity.by_full_sets, fallback_linker
    )
    component_ids = linked.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return skew_join(linked, component_ids, ["label"]).drop("label")


def _label_duplicates(docs: DataFrame, similarity: Similarity) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketch_schema = "n_shingles bigint, digest binary, registers binary"
    sketch = make_arrow_udf(spark, similarity.sketches, sketch_schema, _SLICE_BYTES)(
        sanitized_text()
    )
    sketched = materialize(add_struct_fields(texts, sketch).drop("text"))
    is_eligible = F.expr("doc_id IS NOT NULL AND n_shingles > 0")

    # Deduplicate identical shingle sets, keeping the lowest doc_id as the representative.
    sets = (
        sketched.filter(is_eligible)
        .groupBy("digest", "n_shingles", "registers")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    sets = materialize(
        sets.withColumn(
            "bands",
            make_arrow_udf(spark, similarity.bands, "array<bigint>")("registers"),
        )
    )
    components = sets.join(
        _link_distinct_sets(texts, sets, similarity), "doc_id", "left"
    )
    by_digest = components.select(
        "digest", F.coalesce("component_id", "doc_id").alias("component_id")
    )

    grouped = skew_join(
        sketched.filter(is_eligible).drop("registers"), by_digest, ["digest"]
    ).drop("digest")
    ineligible = sketched.filter(~is_eligible).selectExpr(
        "doc_id", "n_shingles", "doc_id AS component_id"
    )
    return grouped.unionByName(ineligible).withColumn(
        "kept", F.expr("doc_id <=> component_id")
    )


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept). Each component's lowest id identifies it and is marked `kept`.

    Null texts and texts without words have no shingles and never match. Rows with a null id never match
    and are kept. Rows sharing an id are deduplicated to the greatest text. Texts are not truncated,
    other columns are ignored, and empty input produces empty output.
    """
    return _label_duplicates(
        deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text"), similarity
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the documents that `find_near_duplicates` marks as `kept`, preserving all columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    return filter_by_ids(
        docs,
        materialize(
            _label_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
        ),
        "left_anti",
    )
