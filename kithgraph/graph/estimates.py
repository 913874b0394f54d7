"""Sketch- and sample-based estimates of metrics that are expensive to compute exactly relative to the input size.

All randomness is derived from hashes of ids, so the estimates are deterministic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.hashing import uniform_hash_sql
from kithgraph.graph.block_arrays import Block, Mail
from kithgraph.graph.blocks import Blocks, State
from kithgraph.graph.messages import Messenger, merging, own
from kithgraph.graph.searches import compute_source_reach
from kithgraph.operators.links import PAIR_KEYS, filter_valid_links
from kithgraph.operators.network import Network
from kithgraph.operators.triangles import OrientedAdjacency
from kithgraph.plans.scratch import materialize, measure, share
from kithgraph.plans.skew import skew_join, join_endpoints

_COARSE_SKETCH_REGISTERS = 32
_FIRST_SOURCES, _SOURCES_AT_ONCE = 256, 512


def _hll_estimate_sql(sketch: str) -> str:
    """Return SQL for a HyperLogLog estimate. The self-union makes it independent of insertion order."""
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def estimate_most_listed(links: DataFrame, top_n: int = 100) -> DataFrame:
    """Return (friend_id, lister_estimate) for the ids on the most friend lists, using one shuffle of the raw links."""
    sketches = (
        filter_valid_links(links)
        .groupBy("friend_id")
        .agg(F.hll_sketch_agg("user_id", 14).alias("listers"))
    )
    estimates = sketches.selectExpr(
        "friend_id", f"{_hll_estimate_sql('listers')} AS lister_estimate"
    )
    return estimates.orderBy(F.desc("lister_estimate"), "friend_id").limit(top_n)


def estimate_triangle_count(
    adjacency: OrientedAdjacency, relative_error: float = 0.01
) -> DataFrame:
    """Return one row (friendship_count, triangle_estimate) with a relative standard error of at most `relative_error`.

    Each edge is sampled with probability `rate` times the maximum number of triangles it could start.
    No sampled edge can then contribute more than 1 / rate, which bounds the variance for any graph
    structure. The rate increases until the bound is met; at 1 the count is exact.
    """
    required_samples = relative_error**-2
    friendship_count, max_triangles = adjacency.lists.selectExpr(
        "coalesce(sum(size(friends)), 0)",
        "coalesce(sum(size(friends) / 2 * (size(friends) - 1)), 0)",
    ).first()
    rate = min(1.0, 10 * required_samples / max(max_triangles, 1))
    while True:
        edges = adjacency.friend_steps().selectExpr(
            "*", f"least(1, {rate}D * (size(friends) - 1)) AS chance"
        )
        sampled = adjacency.close(
            edges.filter(f"{uniform_hash_sql('low', 'mid')} < chance")
        )
        result, metrics = measure(
            sampled.selectExpr(
                f"{friendship_count}L AS friendship_count",
                "bigint(round(coalesce(sum(size(highs) / chance), 0))) AS triangle_estimate",
            ),
            triangles="max(triangle_estimate)",
        )
        if rate == 1 or rate * metrics["triangles"] >= required_samples:
            return result
        rate = min(1.0, 100 * rate, 2 * required_samples / max(metrics["triangles"], 1))


def estimate_tie_strength(network: Network, sample_size: int = 256) -> DataFrame:
    """Return (user_a, user_b, overlap_estimate): the Jaccard similarity of the endpoints' neighbour sets.

    Each user's sample holds the roughly `sample_size` neighbours with the lowest hashes, so the cost per edge
    does not grow with endpoint degree. Lists no longer than `sample_size` are compared exactly.
    """
    high_degree_users = share(network.counts.filter(f"friend_count > {sample_size}"))
    sampled_links = skew_join(
        network.links, high_degree_users, ["user_id"], "left"
    ).filter(
        f"friend_count IS NULL OR {uniform_hash_sql('friend_id')} * friend_count < {sample_size}"
    )
    samples = sampled_links.groupBy("user_id").agg(
        F.collect_list("friend_id").alias("sample"),
        F.expr("coalesce(max(friend_count), count(*)) AS size"),
    )
    # Mutual friends appear in both samples at the sampling rate of the longer list.
    mutual_count_sql = """coalesce(least(size_a - 1, size_b - 1, greatest(size_a, size_b) * if(
        size_a > size_b,
        size(array_intersect(sample_a, sample_b)) / size(sample_a),
        size(array_intersect(sample_b, sample_a)) / size(sample_b))), 0)"""
    overlaps = join_endpoints(
        network.friendships, materialize(samples), "left"
    ).selectExpr("*", f"{mutual_count_sql} AS common")
    return overlaps.selectExpr(
        *PAIR_KEYS,
        "coalesce(common / (size_a + size_b - common), 0) AS overlap_estimate",
    )


def _estimate_reach(network: Network, hops: int, precision: int) -> DataFrame:
    """Return (user_id, reach_1, reach_2, ...): the number of other users within each distance, exact for one hop.

    Each iteration merges the neighbours' HyperLogLog sketches of 2^precision registers (Boldi et al.,
    "HyperANF", 2011). Low-cardinality sketches stay compact.
    """
    steps = [
        merging(
            [f"hll_sketch_agg(sender, {precision}) AS ball", "count(*) - 1 AS reach_1"],
            ["ball", "reach_1"],
        )
    ]
    for hop in range(2, hops + 1):
        previous_cols = [f"reach_{previous_hop}" for previous_hop in range(1, hop)]
        reach_sql = f"greatest({previous_cols[-1]}, {_hll_estimate_sql('ball')} - 1) AS reach_{hop}"
        steps.append(
            merging(
                ["hll_union_agg(ball) AS ball", *map(own, previous_cols)],
                ["ball", *previous_cols, reach_sql],
            )
        )
    messenger = Messenger.of(network)
    loop = messenger.loop(network.counts)
    loop.advance(messenger.chain(loop.rows, steps).drop("ball"))
    return loop.rows


def estimate_two_hop_reach(network: Network, precision: int = 12) -> DataFrame:
    """Return (user_id, friend_count, reach_estimate), counting distinct friends and friends of friends."""
    return _estimate_reach(network, 2, precision).toDF(
        "user_id", "friend_count", "reach_estimate"
    )


def _estimate_coarse_reach(blocks: Blocks, network: Network, hops: int) -> DataFrame:
    """Return (user_id, reach_1, reach_2, ...) like `_estimate_reach`, using small sketches with about 20% error."""
    num_registers = _COARSE_SKETCH_REGISTERS

    def send_sketches(block: Block, state: State) -> Mail:
        if "ball" not in state:
            state["ball"] = np.uint8(
                state.pop("rank")
                * (state.pop("register") == np.arange(num_registers)[:, None])
            )
        return block.send(state["ball"], np.maximum)

    def merge_sketches(block: Block, state: State, mail: Mail) -> None:
        registers = state["ball"] = np.maximum(
            state["ball"], block.receive(mail, np.maximum)
        )
        hop = state["hop"] = state.get("hop", 0) + 1
        if hop > 1:
            raw_estimate = (
                0.7213
                / (1 + 1.079 / num_registers)
                * num_registers**2
                / (0.5**registers).sum(axis=0)
            )
            num_zeros = (registers == 0).sum(axis=0)
            estimate = np.where(
                (raw_estimate < 2.5 * num_registers) & (num_zeros > 0),
                num_registers * np.log(num_registers / np.maximum(num_zeros, 1)),
                raw_estimate,
            )
            state[f"reach_{hop}"] = np.maximum(
                state[f"reach_{hop - 1}"], np.rint(estimate).astype(np.int64) - 1
            )

    initial_state = network.counts.selectExpr(
        "user_id",
        "friend_count AS reach_1",
        f"pmod(xxhash64(user_id), {num_registers}) AS register",
        f"1 + int(-log2(1 - {uniform_hash_sql('user_id', '1')})) AS rank",
    )
    reach_cols = [f"reach_{hop}" for hop in range(1, hops + 1)]
    return blocks.finish(
        blocks.run(initial_state, send_sketches, merge_sketches, hops),
        lambda block, state: (block.ids, *(state[name] for name in reach_cols)),
        ", ".join(f"{name} bigint" for name in ("user_id", *reach_cols)),
    )


def _estimate_total_reach(
    blocks: Blocks, coarse_reach: DataFrame, relative_error: float
) -> np.ndarray:
    """Estimate the sum of all users' reach at each distance, with a relative standard error of at most `relative_error`.

    Users are sampled with probability proportional to their share of the coarse totals, so a small cluster with
    many of the pairs is not missed. The probabilities increase until the error bound is met; at 1 the sums are exact.
    """
    reach_cols = coarse_reach.columns[1:]
    coarse_totals = np.array(
        coarse_reach.selectExpr(
            *(f"sum(double({name}))" for name in reach_cols)
        ).first()
    )
    weight_sql = f"({' + '.join(f'{name} / {total}D' for name, total in zip(reach_cols, coarse_totals))}) / {len(reach_cols)}"
    exact_reach, sample_size = {}, _FIRST_SOURCES
    while True:
        candidates = coarse_reach.selectExpr(
            "*", f"least(1D, {sample_size} * {weight_sql}) AS chance"
        )
        sampled = sorted(
            candidates.filter(f"{uniform_hash_sql('user_id', '2')} < chance").collect()
        )
        new_ids = [row.user_id for row in sampled if row.user_id not in exact_reach]
        for batch in (
            new_ids[start : start + _SOURCES_AT_ONCE]
            for start in range(0, len(new_ids), _SOURCES_AT_ONCE)
        ):
            slots = coarse_reach.sparkSession.createDataFrame(
                pa.table({"user_id": batch, "slot": range(len(batch))})
            )
            users = coarse_reach.join(F.broadcast(slots), "user_id", "left")
            exact_reach.update(
                zip(
                    batch,
                    compute_source_reach(blocks, users, len(batch), len(reach_cols)),
                )
            )
        probs = np.array([[row.chance] for row in sampled])
        weighted_exact = [exact_reach[row.user_id] for row in sampled] / probs
        weighted_coarse = [row[1:-1] for row in sampled] / probs
        ratios = weighted_exact.sum(axis=0) / weighted_coarse.sum(axis=0)
        variances = (
            (1 - probs) * (weighted_exact - ratios * weighted_coarse) ** 2
        ).sum(axis=0)
        if (np.sqrt(variances) <= relative_error * weighted_exact.sum(axis=0)).all():
            return ratios * coarse_totals
        sample_size *= 2


def estimate_distance_profile(
    network: Network, hops: int = 6, precision: int = 11
) -> DataFrame:
    """Return (hops, pair_estimate): the number of user pairs within each distance, exact for one hop.

    The standard error is at most that of sketches with 2^precision registers. Sending those along every
    edge would cost kilobytes per edge per hop. Instead, coarse sketches estimate each user's reach, and
    exact searches from sampled users correct the sketch error (a ratio estimator).
    """
    pair_counts = np.zeros(hops)
    with Blocks.of(network) as blocks:
        if blocks.users:
            pair_counts = (
                _estimate_total_reach(
                    blocks,
                    _estimate_coarse_reach(blocks, network, hops),
                    1.04 / 2 ** (precision / 2),
                )
                / 2
            )
    monotonic_counts = np.maximum.accumulate(np.rint(pair_counts))
    stack_args = ", ".join(
        f"{hop}L, {int(count)}L" for hop, count in enumerate(monotonic_counts, 1)
    )
    return network.counts.sparkSession.range(1).selectExpr(
        f"stack({hops}, {stack_args}) AS (hops, pair_estimate)"
    )
