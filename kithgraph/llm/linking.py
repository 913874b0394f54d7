"""Find connected components under a similarity predicate within groups of any size.

Candidate pairs are never materialized as rows. Each task processes a tile of one or two bounded
blocks of a group and emits only a spanning forest. Multi-block groups take up to three passes:

1. Partition the group by two independent hashes, so highly similar members merge across all blocks.
2. Compare the minority members (those outside the main component) with a few main-component blocks.
3. Compare the remaining minority members with every block, covering all cross-component pairs.

A large group of duplicates therefore takes linear work. Groups with too many minority members for
the third pass to stay linear are delegated to the caller's fallback linker, if one is provided.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.graph.components import label_connected_components
from kithgraph.plans.scratch import materialize, measure
from kithgraph.plans.skew import skew_join
from kithgraph.settings import Setting

# Approximate maximum number of members per block. Blocks hold fewer when members are large.
BLOCK_MEMBERS = Setting("spark.kithgraph.llm.blockMembers", 256)
BLOCK_BYTES = 16 << 20
PROBED_BLOCKS = 16
MAX_MINORITY_BLOCKS = 16
_LINKS_PER_TASK = 1_000_000

# Takes a tile's items and builds a function that returns the candidate rows matching a given row.
MatcherFactory = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]
# Takes the (doc_id, label, main) members of groups with too many minority blocks and returns id pairs to link.
FallbackLinker = Callable[[DataFrame], DataFrame]


def _find_spanning_links(tile: pa.Table, matcher_factory: MatcherFactory) -> pa.Table:
    """Return a spanning forest over the labels of a tile's matching rows, skipping already connected rows."""
    labels = tile["label"].to_numpy()
    find_matches = matcher_factory(tile)
    unvisited, roots, linked_labels = np.arange(len(tile)), [], []
    while len(unvisited):
        root = labels[unvisited[0]]
        frontier, unvisited = (
            list(unvisited[labels[unvisited] == root]),
            unvisited[labels[unvisited] != root],
        )
        while frontier and len(unvisited):
            if matched_labels := set(labels[find_matches(frontier.pop(), unvisited)]):
                reached = np.array(
                    [label in matched_labels for label in labels[unvisited]]
                )
                frontier.extend(unvisited[reached])
                unvisited = unvisited[~reached]
                roots += [root] * len(matched_labels)
                linked_labels += matched_labels
    return pa.table(
        {"one": np.array(roots, np.int64), "other": np.array(linked_labels, np.int64)}
    )


def _compare_within_tiles(
    assignments: DataFrame, items: DataFrame, matcher_factory: MatcherFactory
) -> DataFrame:
    """Return the links found within each tile, given (group, doc_id, label, tiles) `assignments`."""
    tiles = (
        assignments.join(items, "doc_id")
        .withColumn("tile", F.explode("tiles"))
        .drop("tiles")
    )
    grouped = tiles.groupBy("group", "tile")
    return grouped.applyInArrow(
        lambda tile: _find_spanning_links(tile, matcher_factory),
        "one bigint, other bigint",
    )


def _label_components(links: DataFrame) -> DataFrame:
    links, stats = measure(links, links="count(*)")
    edges = links.selectExpr("0L AS scope", "one", "other").coalesce(
        math.ceil((stats["links"] + 1) / _LINKS_PER_TASK)
    )
    return label_connected_components(edges).selectExpr("node AS doc_id", "label")


def _find_multi_label_groups(members: DataFrame) -> DataFrame:
    """Return (group, main, stray_blocks, blocks) for groups with more than one distinct label."""
    component_sizes = members.groupBy("group", "label").agg(
        F.sum("bytes").alias("bytes")
    )
    totals = component_sizes.groupBy("group").agg(
        F.expr("max(struct(bytes, label)).label AS main"),
        F.expr(f"ceil((sum(bytes) - max(bytes)) / {BLOCK_BYTES}) AS stray_blocks"),
        F.expr(f"ceil(max(bytes) / {BLOCK_BYTES}) AS main_blocks"),
    )
    return totals.filter("stray_blocks > 0").selectExpr(
        "* EXCEPT (main_blocks)", "stray_blocks + main_blocks AS blocks"
    )


def _assign_minority_tiles(members: DataFrame, exhaustive: bool) -> DataFrame:
    """Assign tiles pairing each minority block with all other blocks if `exhaustive`, else with a few main blocks."""
    block = "if(label = main, stray_blocks + pmod(draw, blocks - stray_blocks), pmod(draw, stray_blocks)) AS block"
    start, end = (
        ("0", "blocks")
        if exhaustive
        else ("stray_blocks", f"least(blocks, stray_blocks + {PROBED_BLOCKS})")
    )
    paired_blocks = f"if(label = main, sequence(0, stray_blocks - 1), array_remove(sequence({start}, {end} - 1), block))"
    tiles = f"transform({paired_blocks}, other -> least(block, other) * blocks + greatest(block, other)) AS tiles"
    assigned = members.selectExpr("*", "xxhash64(doc_id) AS draw", block).filter(
        f"block < {end}"
    )
    return assigned.selectExpr("group", "doc_id", "label", tiles)


def link_within_groups(
    members: DataFrame,
    items: DataFrame,
    matcher_factory: MatcherFactory,
    fallback_linker: FallbackLinker | None = None,
    given: DataFrame | None = None,
) -> DataFrame:
    """Return (doc_id, label) for documents with a match in any group. Connected documents share a label.

    `members` is a materialized (group, doc_id, bytes) DataFrame. `items` has one row per doc_id, of roughly
    `bytes` size, with the columns `matcher_factory` needs. Id pairs in `given` are linked without comparison.
    """
    min_bytes = BLOCK_BYTES // BLOCK_MEMBERS.get(members.sparkSession)
    members = members.withColumn("bytes", F.greatest("bytes", F.lit(min_bytes)))
    group_sizes = members.groupBy("group").agg(
        F.expr(f"ceil(sum(bytes) / {BLOCK_BYTES}) AS blocks")
    )
    large_groups, stats = measure(group_sizes.filter("blocks > 1"), groups="count(*)")
    hashed_tiles = "array(pmod(xxhash64(group, doc_id), blocks), blocks + pmod(xxhash64(doc_id, group), blocks))"
    assignments = skew_join(members, large_groups, ["group"], "left").selectExpr(
        "group",
        "doc_id",
        "doc_id AS label",
        f"if(blocks IS NULL, array(0L), {hashed_tiles}) AS tiles",
    )
    links = _compare_within_tiles(assignments, items, matcher_factory)
    labels = _label_components(links if given is None else links.union(given))
    if not stats["groups"]:
        return labels

    large_group_members = skew_join(
        members, large_groups.select("group"), ["group"], "left_semi"
    )
    for last_pass in (False, True):
        labelled = materialize(
            large_group_members.join(labels, "doc_id", "left").withColumn(
                "label", F.coalesce("label", "doc_id")
            )
        )
        multi_label_groups, stats = measure(
            _find_multi_label_groups(labelled),
            blocks="max(blocks)",
            stray_blocks="max(stray_blocks)",
        )
        if not stats["blocks"]:
            break
        exhaustive = last_pass or stats["blocks"] <= PROBED_BLOCKS
        labelled = skew_join(labelled, multi_label_groups, ["group"])
        if (
            last_pass
            and fallback_linker
            and stats["stray_blocks"] > MAX_MINORITY_BLOCKS
        ):
            needs_fallback = F.col("stray_blocks") > MAX_MINORITY_BLOCKS
            labelled, labels = labelled.filter(~needs_fallback), labels.union(
                fallback_linker(labelled.filter(needs_fallback))
            )
        labels = _label_components(
            _compare_within_tiles(
                _assign_minority_tiles(labelled, exhaustive), items, matcher_factory
            ).union(labels)
        )
        if exhaustive:
            break
    return labels
