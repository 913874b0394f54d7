"""Exact top-k set overlap search per user, without generating a row for every pair.

A group contains the users who have all its `shared` items (initially none), split into blocks by ascending id.
Each querying user (seeker) probes the first block and keeps its top k matches. Lower ids win ties, so later
candidates must exceed the k-th overlap, which sets the threshold `bar`. Seekers with too few remaining items
to reach it stop. The others repeat the search in subgroups, one per possible next shared item.
Thresholds rise and groups shrink, so the number of blocks probed depends on the seeker's set size rather
than the number of users. If a group has fewer blocks than that, the seeker scans all of them instead.
"""

import math
import sys
from functools import cache, reduce
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.plans.ordered import add_row_numbers
from kithgraph.plans.scratch import materialize, measure
from kithgraph.plans.skew import explode_range, skew_join
from kithgraph.plans.tiles import visit_blocks
from kithgraph.settings import SET_BLOCK_SIZE

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PROBE_COLUMNS = ["shared", "user_id", "rest", "need", "bar"]
_PROBE_RESULT_SCHEMA = (
    "shared array<bigint>, user_id bigint, rest array<bigint>, need bigint, unmet bigint,"
    " others array<bigint>, overlaps array<bigint>, bar bigint, move string"
)
# Minimum cost of moving to a subgroup of any size, as a fraction of the cost of probing a full block.
_SHUFFLE_COST = 0.05


def _choose_search_strategy(
    missing: int, item_frequencies: list[float], remaining_blocks: int
) -> str:
    """Choose whether to stop ("retire"), search subgroups ("split") or scan the remaining blocks ("sweep").

    `missing` is the number of additional shared items needed to reach the threshold. `item_frequencies`
    holds each remaining item's relative frequency in the first block. It only affects the cost
    estimate; both search strategies are exact.
    """
    slack = len(item_frequencies) - missing
    if not remaining_blocks or slack < 0:
        return "retire"
    traversal_cost = 0
    for depth in range(1, missing + 1):
        num_subgroups = math.comb(slack + depth, depth)
        if (
            traversal_cost
            + num_subgroups
            * max(
                remaining_blocks * fmean(item_frequencies[: slack + depth]) ** depth,
                _SHUFFLE_COST,
            )
            < remaining_blocks
        ):
            return "split"
        if (traversal_cost := traversal_cost + num_subgroups) >= remaining_blocks:
            break
    return "sweep"


def _probe_block(seekers: pa.Table, block: pa.Table) -> pa.Table:
    """Return each seeker's top matches in one block, with its updated threshold and next search strategy."""
    block = block.sort_by("user_id")
    empty_postings = np.empty(0, int)
    user_ids = block["user_id"].to_numpy()
    depth = len(block["shared"][0])
    items = pc.list_flatten(block["rest"]).to_numpy()
    sort_indices = np.argsort(items, kind="stable")
    unique_items, offsets = np.unique(items[sort_indices], return_index=True)
    row_indices = pc.list_parent_indices(block["rest"]).to_numpy()[sort_indices]
    inverted_index = dict(
        zip(unique_items.tolist(), np.split(row_indices, offsets[1:]))
    )

    @cache
    def find_top_k(
        remaining_items: tuple[int, ...], k: int, threshold: int, remaining_blocks: int
    ) -> tuple:
        posting_lists = [
            inverted_index.get(item, empty_postings) for item in remaining_items
        ]
        match_counts = np.bincount(
            np.concatenate([empty_postings, *posting_lists]), minlength=len(user_ids)
        )
        kth_count = np.count_nonzero(np.bincount(match_counts)[::-1].cumsum() >= k) - 1
        top_indices = np.flatnonzero(match_counts >= max(kth_count, threshold - depth))
        top_indices = top_indices[
            np.argsort(-match_counts[top_indices], kind="stable")[:k]
        ]
        if len(top_indices) == k:
            threshold = depth + int(match_counts[top_indices[-1]]) + 1
        strategy = _choose_search_strategy(
            threshold - depth,
            [len(postings) / len(user_ids) for postings in posting_lists],
            remaining_blocks,
        )
        return (
            user_ids[top_indices],
            depth + match_counts[top_indices],
            threshold,
            strategy,
        )

    search_args = (seekers[name].to_pylist() for name in ("need", "bar", "unmet"))
    result_columns = zip(
        *map(find_top_k, map(tuple, seekers["rest"].to_pylist()), *search_args)
    )
    passthrough_columns = {
        name: seekers[name] for name in ("shared", "user_id", "rest", "need", "unmet")
    }
    return pa.table(
        passthrough_columns
        | dict(
            zip(["others", "overlaps", "bar", "move"], map(pa.array, result_columns))
        )
    )


def _run_block_probes(seekers: DataFrame, candidates: DataFrame) -> DataFrame:
    return visit_blocks(
        seekers, candidates, ["shared", "block"], _probe_block, _PROBE_RESULT_SCHEMA
    )


def _expand_subgroups(df: DataFrame) -> DataFrame:
    """Emit one row per possible next shared item that leaves enough items to reach the threshold `bar`."""
    exploded = df.selectExpr(
        "*", "explode(sequence(0, int(size(shared) + size(rest) - bar))) AS skipped"
    )
    subgroup_columns = {
        "shared": F.expr("shared || array(rest[skipped])"),
        "rest": F.expr("slice(rest, skipped + 2, size(rest))"),
    }
    return exploded.withColumns(subgroup_columns).drop("skipped")


def _prune_members(candidates: DataFrame, seekers: DataFrame) -> DataFrame:
    """Keep candidates with enough items to reach their group's lowest seeker threshold, added as `bar`."""
    min_thresholds = materialize(
        seekers.groupBy("shared").agg(F.min("bar").alias("bar"))
    )
    with_thresholds = skew_join(
        candidates.select("shared", "user_id", "rest"), min_thresholds, ["shared"]
    )
    return with_thresholds.filter("size(shared) + size(rest) >= bar")


def _search_groups(seekers: DataFrame, candidates: DataFrame) -> DataFrame:
    results = []
    while True:
        numbered = add_row_numbers(candidates, ["shared"], ["user_id"], "place")
        block_sql = (
            f"(place - 1) div {SET_BLOCK_SIZE.get(candidates.sparkSession)} AS block"
        )
        candidates = materialize(
            numbered.selectExpr("shared", "user_id", "rest", block_sql)
        )
        groups = materialize(
            candidates.groupBy("shared").agg(
                F.max("block").alias("unmet"), F.expr("0L AS block")
            )
        )
        probe_results, strategy_counts = measure(
            _run_block_probes(skew_join(seekers, groups, ["shared"]), candidates),
            sweep="count_if(move = 'sweep')",
            split="count_if(move = 'split')",
        )
        results.append(probe_results)
        if strategy_counts["sweep"]:
            scan_probes = explode_range(
                probe_results.filter("move = 'sweep'").select(*_PROBE_COLUMNS, "unmet"),
                "unmet",
                "block",
            )
            results.append(
                _run_block_probes(
                    scan_probes.withColumn("unmet", F.expr("0L")), candidates
                )
            )
        if not strategy_counts["split"]:
            return reduce(DataFrame.union, results)
        split_probes = probe_results.filter("move = 'split'").select(*_PROBE_COLUMNS)
        seekers = _expand_subgroups(split_probes)
        candidates = _prune_members(
            _expand_subgroups(
                _prune_members(candidates.filter("block > 0"), split_probes)
            ),
            seekers,
        ).drop("bar")


def best_overlaps(
    sets: DataFrame, size: int, user_limits: DataFrame, min_overlap: int
) -> DataFrame:
    """Return (user_id, other_id, overlap) for each user's top matches by overlap, breaking ties by lowest id.

    `user_limits` holds (user_id, need), the number of matches to find per user. `sets` is a materialized
    (user_id, items) table in which `size` rows have at least `min_overlap` items. All arrays must use the
    same item order, ideally rarest first. Self-matches are included. The result may contain extra rows
    and duplicate `other_id` values, but never overstates an overlap.
    """
    candidates = sets.filter(f"size(items) >= {min_overlap}").selectExpr(
        "CAST(array() AS array<bigint>) AS shared", "user_id", "items AS rest"
    )
    seekers = candidates.join(user_limits, "user_id").selectExpr(
        "*", f"{min_overlap}L AS bar"
    )
    if size <= SET_BLOCK_SIZE.get(sets.sparkSession):
        probe_results = _run_block_probes(
            seekers.selectExpr("*", "0L AS unmet", "0L AS block"),
            candidates.selectExpr("*", "0L AS block"),
        )
    else:
        probe_results = _search_groups(materialize(seekers), candidates)
    return probe_results.selectExpr(
        "user_id", "inline(arrays_zip(others, overlaps)) AS (other_id, overlap)"
    )
