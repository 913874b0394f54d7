"""Community detection using label propagation and modularity optimization."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.graph.block_arrays import Block, Mail, run_starts, totals
from kithgraph.graph.blocks import Blocks, State
from kithgraph.graph.components import find_friend_components, assign_group_ids
from kithgraph.operators.links import PAIR_KEYS, symmetrize_pairs, canonical_pair_sql
from kithgraph.operators.network import Network
from kithgraph.plans.ordered import add_preceding_aggregates
from kithgraph.plans.scratch import materialize, measure, share
from kithgraph.plans.skew import skew_join, join_endpoints

# So many labels change in these initial iterations that caching the votes is not worthwhile.
_FULL_RECOUNT_STEPS = 3


def _propagate_labels(network: Network, steps: int) -> DataFrame:
    """Return (user_id, label). After the initial iterations, receivers cache the votes and only changes are sent."""

    def send_labels(block: Block, state: State) -> Mail:
        votes = np.arange(block.size), state["label"], np.ones(block.size, np.int64)
        return block.send_tagged(*votes, changed=state.get("changed"))

    def update_labels(block: Block, state: State, mail: Mail) -> None:
        self_votes = (
            np.arange(block.size),
            state["label"],
            np.ones(block.size, np.int64),
        )
        indices, labels, votes = totals(
            *map(np.append, self_votes, block.receive_tagged(mail))
        )
        starts = run_starts(indices)
        has_max_votes = votes == np.maximum.reduceat(votes, starts)[indices]
        state["label"] = np.maximum.reduceat(
            np.where(has_max_votes, labels, labels.min()), starts
        )

    def send_changed_labels(block: Block, state: State) -> Mail:
        return send_labels(block, state) if "changed" in state else []

    def update_labels_incrementally(block: Block, state: State, mail: Mail) -> None:
        previous_labels = state["label"]
        update_labels(block, state, block.amended(mail))
        state["changed"] = state.get("changed", False) | (
            state["label"] != previous_labels
        )

    def get_output_columns(block: Block, state: State) -> tuple[np.ndarray, np.ndarray]:
        return block.ids, state["label"]

    initial_labels = network.counts.selectExpr("user_id", "bigint(user_id) AS label")
    warmup_steps = min(steps, _FULL_RECOUNT_STEPS)
    with Blocks.of(network) as blocks:
        warmup_state = blocks.run(
            initial_labels, send_labels, update_labels, warmup_steps
        )
        with blocks.with_standing_mail(
            warmup_state.rows, send_labels
        ) as blocks_with_votes:
            final_state = blocks_with_votes.run(
                warmup_state.rows,
                send_changed_labels,
                update_labels_incrementally,
                steps - warmup_steps,
            )
            labels = blocks.finish(
                final_state, get_output_columns, "user_id bigint, label bigint"
            )
        warmup_state.discard()
        return labels


def detect_label_communities(network: Network, steps: int = 10) -> DataFrame:
    """Return (user_id, community_id, community_size) using synchronous label propagation.

    In each iteration, every user adopts the most frequent label among their neighbours and themselves.
    Ties are broken by the highest label, so the result is deterministic.
    """
    labels = _propagate_labels(network, steps)
    sizes = labels.groupBy("label").agg(F.count("*").alias("community_size"))
    return skew_join(labels, sizes, ["label"]).selectExpr(
        "user_id", "label AS community_id", "community_size"
    )


def _aggregate_edges_by_label(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum edge `weight` by endpoint labels. Unlabelled endpoints keep their original id."""
    relabelled = join_endpoints(edges, labels, "left").selectExpr(
        *canonical_pair_sql("coalesce(label_a, user_a)", "coalesce(label_b, user_b)"),
        "weight",
    )
    return relabelled.groupBy(*PAIR_KEYS).agg(F.sum("weight").alias("weight"))


def _modularity_gain_sql(total_weight: int, target_volume: str) -> str:
    """Return SQL for the modularity gain of merging a source community (`giver`) into a target of the given volume."""
    return f"weight / {total_weight}D - giver_volume / {total_weight}D * ({target_volume}) / {2 * total_weight}D"


def _find_best_merges(edges: DataFrame, total_weight: int) -> DataFrame:
    """For each source community (`giver`), find the larger neighbour (`taker`) with the highest positive gain."""
    volumes = (
        symmetrize_pairs(edges, "weight")
        .groupBy("user_id")
        .agg(F.sum("weight").alias("volume"))
    )
    endpoints_sql = "struct(volume_a AS volume, user_a AS id), struct(volume_b AS volume, user_b AS id)"
    candidates = join_endpoints(
        edges.filter("user_a <> user_b"), share(volumes)
    ).selectExpr(
        "weight",
        f"least({endpoints_sql}).id AS giver",
        f"least({endpoints_sql}).volume AS giver_volume",
        f"greatest({endpoints_sql}).id AS taker",
        f"greatest({endpoints_sql}).volume AS taker_volume",
    )
    best_sql = f"max(struct({_modularity_gain_sql(total_weight, 'taker_volume')} AS gain, taker, weight, giver_volume, taker_volume)) AS best"
    return (
        candidates.groupBy("giver")
        .agg(F.expr(best_sql))
        .select("giver", "best.*")
        .filter("gain > 0")
    )


def _select_compatible_merges(candidates: DataFrame, total_weight: int) -> DataFrame:
    """Return (giver, taker) merges that increase modularity when applied together, including the best candidate.

    A community is either a merge source or a target, whichever has the higher gain. A target accepts sources in
    descending order of gain while the gain stays positive, accounting for the volume of the preceding sources.
    """
    best_incoming = candidates.groupBy(F.expr("taker AS giver")).agg(
        F.expr("max(struct(gain, giver)) AS received")
    )
    outgoing = share(
        candidates.join(best_incoming, "giver", "left").filter(
            "received IS NULL OR struct(gain, giver) > received"
        )
    )
    eligible = skew_join(
        outgoing, outgoing.selectExpr("giver AS taker"), ["taker"], "left_anti"
    )
    aggregates = {"taken": ("sum", "giver_volume")}
    ranked = add_preceding_aggregates(
        eligible, ["taker"], ["gain", "giver"], aggregates, descending=True
    )
    return ranked.filter(
        f"{_modularity_gain_sql(total_weight, 'taker_volume + coalesce(taken, 0)')} > 0"
    ).select("giver", "taker")


def detect_modularity_communities(
    network: Network, tolerance: float = 0.001, label_steps: int = 10
) -> DataFrame:
    """Return (user_id, community_id) for connected communities where no merge improves modularity by `tolerance`.

    Label propagation provides the initial communities, which are split into connected components
    and then merged greedily. Neither operation can decrease modularity.
    """
    labelled_edges = join_endpoints(
        network.friendships, _propagate_labels(network, label_steps)
    )
    components = find_friend_components(labelled_edges.filter("label_a = label_b"))
    all_users = network.counts.join(components, "user_id", "left")
    labels = materialize(
        all_users.selectExpr("user_id", "coalesce(component_id, user_id) AS label")
    )
    edges, edge_metrics = measure(
        _aggregate_edges_by_label(
            network.friendships.selectExpr("*", "1L AS weight"), labels
        ),
        total="sum(weight)",
    )

    while edge_metrics["total"]:
        candidates, merge_metrics = measure(
            _find_best_merges(edges, edge_metrics["total"]),
            gain="coalesce(max(gain), 0)",
        )
        if merge_metrics["gain"] == 0 or merge_metrics["gain"] < tolerance * (1 - 1e-9):
            break
        merges = materialize(
            _select_compatible_merges(candidates, edge_metrics["total"])
        )
        edges = materialize(
            _aggregate_edges_by_label(edges, merges.toDF("user_id", "label"))
        )
        joined = skew_join(labels, merges.toDF("label", "taker"), ["label"], "left")
        labels = materialize(
            joined.selectExpr("user_id", "coalesce(taker, label) AS label")
        )
    return assign_group_ids(labels).selectExpr("user_id", "group_id AS community_id")
