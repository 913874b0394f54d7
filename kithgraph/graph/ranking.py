"""PageRank and TrustRank scores over the link graph."""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.graph.block_arrays import Block, Mail
from kithgraph.graph.blocks import Blocks, State
from kithgraph.operators.network import Network
from kithgraph.plans.loops import STEPS_PER_CHECKPOINT
from kithgraph.plans.scratch import measure

DAMPING = 0.85

# A user whose residual is below this fraction of the convergence threshold sends no update.
_CONVERGENCE_FRACTION = 1 / 64
# Deltas are quantized to _SENT_BITS significant bits, and residuals are rounded to a multiple of _GRAIN.
_SENT_BITS, _GRAIN = 8, 2.0**-40


def compute_pagerank(
    links: DataFrame, damping: float = DAMPING, tolerance: float = 0.001
) -> DataFrame:
    """Return PageRank as (user_id, score), with each score accurate to the relative `tolerance`.

    `links` must be cleaned and materialized. Rank from dangling nodes is distributed uniformly and
    only scales the solution, so it is omitted and the scores are normalized at the end. Iterations
    use the over-relaxation factor that is optimal for reciprocal links, which halves the iteration
    count. If the graph is too asymmetric to benefit, the solver falls back to unrelaxed iterations,
    which always converge.

    Only score deltas are sent, quantized to a few bits. The quantization error stays in the residual
    (`owed`) and is propagated later, so no rank is lost. Late iterations, needed only by a few slowly
    converging clusters, send very little data.
    """
    endpoints = links.selectExpr(
        "stack(2, user_id, 1, friend_id, 0) AS (user_id, listed)"
    )
    degree_aggs = F.expr("sum(listed) AS friend_count"), F.expr(
        "sum(1 - listed) AS lister_count"
    )
    users, stats = measure(
        endpoints.groupBy("user_id").agg(*degree_aggs), size="count(*)"
    )
    # A score's error is at most the largest relative residual times the mean length of the paths
    # contributing to it. That length is below this bound, and normalization can double the error.
    max_mean_path_length = (2 + math.log(stats["size"] + 1)) / (1 - damping)
    threshold = tolerance / (2 * max_mean_path_length)

    def send(block: Block, state: State, relaxation: float) -> Mail:
        if "share" in state:
            active = abs(
                state["owed"]
            ) > _CONVERGENCE_FRACTION * threshold * np.maximum(
                state["score"], 1 - damping
            )
            raw_delta = active * (
                relaxation * state["owed"] / state["parts"]
                + (relaxation - 1) * state["share"]
            )
        else:
            raw_delta = 1 / state["parts"]
        mantissas, exponents = np.frexp(raw_delta)
        delta = np.ldexp(np.rint(mantissas * 2**_SENT_BITS), exponents - _SENT_BITS)
        delta = state["share"] = np.where(delta == 0, 0.0, delta)
        state["score"] += delta * state["parts"]
        state["owed"] -= delta * state["parts"]
        return block.send(delta)

    def receive(block: Block, state: State, messages: Mail) -> None:
        residual = state["owed"] = (
            np.rint((state["owed"] + damping * block.receive(messages)) / _GRAIN)
            * _GRAIN
        )
        target = state["score"] + residual
        state["correction"] = (abs(residual) / np.maximum(target, 1 - damping)).max()
        state.update(gap=abs(residual).sum(), total=target.sum())

    start = users.selectExpr(
        "user_id",
        "greatest(friend_count, 1) AS parts",
        "0D AS score",
        f"{1 - damping}D AS owed",
    )
    with Blocks(links, users, "greatest(friend_count, lister_count)") as blocks:
        loop, relaxation, prev_residual_norm = (
            blocks.loop(start),
            2 / (1 + math.sqrt(1 - damping**2)),
            math.inf,
        )
        while True:
            metrics = loop.advance(
                blocks.chain(
                    loop.rows,
                    partial(send, relaxation=relaxation),
                    receive,
                    STEPS_PER_CHECKPOINT,
                ),
                correction="coalesce(max(figures.correction), 0)",
                gap="coalesce(sum(figures.gap), 0)",
                total="coalesce(sum(figures.total), 1)",
            )
            if metrics["correction"] <= threshold:
                break
            if metrics["gap"] > prev_residual_norm * damping**STEPS_PER_CHECKPOINT:
                relaxation = 1.0
            prev_residual_norm = metrics["gap"]
        total = metrics["total"]
        return blocks.finish(
            loop,
            lambda block, state: (block.ids, (state["score"] + state["owed"]) / total),
            "user_id bigint, score double",
        )


def compute_trust_rank(
    network: Network, labels: DataFrame, steps: int = 20, damping: float = DAMPING
) -> DataFrame:
    """Return (user_id, trust) after propagating trust from accounts labeled genuine for `steps` iterations."""
    labeled_users = network.counts.join(labels, "user_id", "left")
    users, stats = measure(
        labeled_users.selectExpr(
            "user_id", "friend_count", "is_fake <=> false AS trusted"
        ),
        trusted="count_if(trusted)",
    )
    seed_trust = 1 / max(stats["trusted"], 1)

    def send(block: Block, state: State) -> Mail:
        return block.send(state.pop("trust") / state["friend_count"])

    def receive(block: Block, state: State, messages: Mail) -> None:
        state["trust"] = (1 - damping) * seed_trust * state[
            "trusted"
        ] + damping * block.receive(messages)

    with Blocks.of(network) as blocks:
        loop = blocks.run(
            users.selectExpr("*", f"if(trusted, {seed_trust}D, 0) AS trust"),
            send,
            receive,
            steps,
        )
        return blocks.finish(
            loop,
            lambda block, state: (block.ids, state["trust"]),
            "user_id bigint, trust double",
        )
