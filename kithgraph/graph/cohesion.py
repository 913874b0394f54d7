"""Cohesive subgraphs: k-cores, k-trusses and maximal cliques."""

import sys
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.evaluation import evaluate_once
from kithgraph.functions.formats import id_list
from kithgraph.graph.block_arrays import Block, Mail, from_gaps, to_gaps, totals
from kithgraph.graph.blocks import Blocks, State
from kithgraph.graph.kernels import upward_cliques
from kithgraph.graph.twins import TwinGroups
from kithgraph.operators.links import LINK_KEYS, canonical_pair_sql
from kithgraph.operators.network import Network
from kithgraph.operators.triangles import OrientedAdjacency
from kithgraph.plans.scratch import LoopState, materialize, share
from kithgraph.plans.skew import skew_join, join_endpoints
from kithgraph.settings import SHUFFLE_PARTITIONS

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TRIANGLE_EDGES = (("low", "mid"), ("low", "high"), ("mid", "high"))


def _send_level_updates(block: Block, state: State) -> Mail:
    """Send count deltas to the neighbours of changed users: +1 at the new level and -1 at the previous one."""
    level = state["level"]
    if (decrease := state.pop("fall", None)) is None:
        return block.send_tagged(np.arange(block.size), level, np.ones_like(level))
    changed = np.flatnonzero(decrease)
    levels = np.c_[level[changed], level[changed] + decrease[changed]].ravel()
    return block.send_tagged(changed.repeat(2), levels, np.tile([1, -1], len(changed)))


def _update_core_levels(block: Block, state: State, mail: Mail) -> None:
    """Update each user's `level` to the largest k such that at least k neighbours have level k or higher.

    Neighbours are counted by their offset below the user's level; those at a higher level count as offset 0.
    """
    previous_level = state["level"]
    indices, levels, counts = block.receive_tagged(mail)
    histogram = indices, np.maximum(previous_level[indices] - levels, 0), counts
    if "friends" in state:
        histogram = map(
            np.append,
            (*from_gaps(state["sizes"], state["gaps"]), state["friends"]),
            histogram,
        )
    indices, offsets, counts = totals(*histogram)
    indices, offsets, counts = (
        values[counts > 0] for values in (indices, offsets, counts)
    )
    sizes = np.bincount(indices)
    running_total = np.cumsum(counts)
    cumulative_counts = (
        running_total - (running_total - counts)[np.cumsum(sizes) - sizes][indices]
    )
    level = np.zeros_like(previous_level)
    np.maximum.at(
        level, indices, np.minimum(previous_level[indices] - offsets, cumulative_counts)
    )
    decrease = previous_level - level
    indices, offsets, counts = totals(
        indices, np.maximum(offsets - decrease[indices], 0), counts
    )
    state["sizes"], state["gaps"] = to_gaps(indices, offsets)
    state.update(
        level=level, fall=decrease, friends=counts, active=np.count_nonzero(decrease)
    )


def _sum_friend_counts(state: State) -> np.ndarray:
    return np.add.reduceat(state["friends"], np.cumsum(state["sizes"]) - state["sizes"])


def compute_core_numbers(network: Network) -> DataFrame:
    """Return the k-core decomposition as (user_id, friend_count, core_number).

    Each user's level starts at their degree and is lowered to the largest k such that at least k
    neighbours have level k or higher, until convergence (Montresor et al., "Distributed
    k-Core Decomposition", 2013). Neighbours are counted by level, so no adjacency list is collected in one place.
    The counts persist across iterations, so after the first only users whose level decreases send messages.
    """
    with Blocks.of(network) as blocks:
        return blocks.finish(
            blocks.settle(
                network.counts.toDF("user_id", "level"),
                _send_level_updates,
                _update_core_levels,
            ),
            lambda block, state: (block.ids, _sum_friend_counts(state), state["level"]),
            "user_id bigint, friend_count bigint, core_number bigint",
        )


def _count_edge_support(triangles: DataFrame) -> DataFrame:
    edges = triangles.selectExpr(
        "stack(3, low, mid, low, high, mid, high) AS (one, other)"
    )
    return edges.groupBy("one", "other").agg(F.count("*").alias("support_count"))


def find_truss_edges(adjacency: OrientedAdjacency, min_support: int = 3) -> DataFrame:
    """Return (user_a, user_b, support_count) for the largest subgraph with `min_support` or more triangles per edge.

    Triangles are enumerated once. Those with an edge below the threshold are then pruned until convergence.
    """
    loop = LoopState(adjacency.triangles())
    size = loop.advance(loop.rows, size="count(*)")["size"]
    previous_size = None
    while size and size != previous_size:
        weak_edges = share(
            _count_edge_support(loop.rows)
            .filter(f"support_count < {min_support}")
            .select("one", "other")
        )
        triangles = loop.rows
        for join_keys in _TRIANGLE_EDGES:
            triangles = skew_join(
                triangles,
                weak_edges.toDF(*join_keys),
                join_keys,
                "left_anti",
                keys_like=loop.rows,
            )
        size, previous_size = loop.advance(triangles, size="count(*)")["size"], size
    return _count_edge_support(loop.rows).selectExpr(
        *canonical_pair_sql("one", "other"), "support_count"
    )


def _build_oriented_adjacency(network: Network, twins: TwinGroups) -> DataFrame:
    """Return (user_id, friends, skipped): sorted higher-degree neighbours, and those excluded from the user's search."""
    ranked_edges = join_endpoints(network.links, twins.users(), ends=LINK_KEYS)
    edges_by_user = ranked_edges.filter(
        "(friend_count_a, user_id) < (friend_count_b, friend_id)"
    ).groupBy("user_id")
    sorted_friends = F.expr(
        "sort_array(collect_list(struct(friend_count_b, friend_id))).friend_id AS friends"
    )
    skipped_friends = F.expr(
        "collect_list(if(popular_a AND (spare_a OR spare_b), friend_id, null)) AS skipped"
    )
    return materialize(edges_by_user.agg(sorted_friends, skipped_friends))


def _build_neighbourhood_edges(adjacency: DataFrame, min_size: int) -> DataFrame:
    """Return (low, mid, dense, exceptions): the edges from each higher-degree neighbour of a user to the later ones.

    Each row stores either the later neighbours adjacent to `mid` or their complement, whichever is smaller, so
    rows in a dense cluster are nearly empty. Users who cannot start a clique of `min_size` are pruned.
    """
    # Adjacency lists are expensive to process relative to their byte size, so spread them across all partitions.
    num_partitions = SHUFFLE_PARTITIONS.get(adjacency.sparkSession)
    exploded = (
        adjacency.filter(f"size(friends) - size(skipped) >= {min_size - 1}")
        .selectExpr("user_id", "array_except(friends, skipped) AS friends")
        .repartition(num_partitions, "user_id")
        .selectExpr("user_id AS low", "friends", "posexplode(friends) AS (place, mid)")
        .selectExpr(
            "low", "place", "mid", "slice(friends, place + 2, size(friends)) AS later"
        )
    )
    joined = skew_join(
        exploded,
        adjacency.selectExpr("user_id AS mid", "friends AS onward"),
        ["mid"],
        "left",
    )
    joined = joined.withColumn(
        "apart", evaluate_once(F.expr("coalesce(array_except(later, onward), later)"))
    )
    edges = joined.withColumn(
        "dense", F.expr("2 * size(apart) < size(later)")
    ).selectExpr(
        *("low", "place", "mid", "dense"),
        "if(dense, apart, array_except(later, apart)) AS exceptions",
        "size(later) - size(apart) + 2 AS size_limit",
    )
    candidates = edges.repartition(num_partitions, "low").selectExpr(
        "*", "max(size_limit) OVER (PARTITION BY low) AS largest"
    )
    sorted_edges = candidates.filter(f"largest >= {min_size}").sortWithinPartitions(
        "low", "place"
    )
    return sorted_edges.select("low", "mid", "dense", "exceptions")


def find_maximal_cliques(network: Network, min_size: int = 5) -> DataFrame:
    """Return (member_ids, member_count) for each maximal clique of at least `min_size`, which must be 3 or more.

    Each clique is enumerated from its lowest-degree member, using only that user's higher-degree neighbours, so
    a hub's full adjacency list is never searched. A candidate that can be extended by a lower-degree user
    also appears in that user's search and is dropped as non-maximal. High-degree users search only
    `min_size` members of each twin group, which is enough for every qualifying clique to meet the size threshold.
    """
    twins = TwinGroups(network, keep=min_size)
    find_cliques = partial(upward_cliques, min_size=min_size - 1)
    edges = _build_neighbourhood_edges(
        _build_oriented_adjacency(network, twins), min_size
    )
    candidates = materialize(
        edges.mapInArrow(find_cliques, "low bigint, others array<bigint>")
    )
    cliques = twins.unfold(
        candidates.selectExpr("low", "array_append(others, low) AS members")
    )
    maximal = cliques.join(
        twins.unfold(candidates.toDF("low", "members")).distinct(),
        "members",
        "left_anti",
    )
    return maximal.select(
        id_list(F.col("members")), F.expr("bigint(size(members))")
    ).toDF("member_ids", "member_count")
