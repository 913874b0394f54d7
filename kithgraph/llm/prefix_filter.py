"""Prefix filtering: regroup candidate sets by their rarest shingles to avoid matches on shared boilerplate.

With shingles ranked from most to least frequent, two sets that share n shingles must share one of rank
n or higher in both (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.plans.ordered import add_row_numbers
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import skew_join

# Prevents floating-point rounding from dropping pairs that are exactly at the threshold.
_EPSILON = 1e-6


def group_by_rare_shingles(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Assign sets to candidate groups, returning (group, doc_id) rows.

    Any two sets with different labels and a Jaccard similarity of at least `threshold` share a group.
    `shingle_sets` has columns (doc_id, label, shingles), where `shingles` is an array of distinct hashes.
    """
    postings = materialize(
        shingle_sets.selectExpr(
            "doc_id", "label", "size(shingles) AS size", "explode(shingles) AS group"
        )
    )
    shared_shingles = materialize(
        postings.groupBy("group")
        .agg(F.expr("-count(*) AS rarity"))
        .filter("rarity < -1")
    )
    ranked = add_row_numbers(
        skew_join(postings, shared_shingles, ["group"]),
        ["doc_id"],
        ["rarity", "group"],
        "rank",
    )
    prefixes = materialize(
        ranked.filter(F.col("rank") + _EPSILON >= threshold * F.col("size"))
    )

    groups = prefixes.groupBy("group").agg(
        F.min("size").alias("smallest"), F.expr("min(label) < max(label) AS divided")
    )
    # The smallest set in a group gives a lower bound on the overlap required with any member.
    min_overlap = threshold / (1 + threshold) * (F.col("size") + F.col("smallest"))
    members = skew_join(prefixes, materialize(groups.filter("divided")), ["group"])
    return members.filter(F.col("rank") + _EPSILON >= min_overlap).select(
        "group", "doc_id"
    )
