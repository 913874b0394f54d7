"""Bit-parallel breadth-first search (BFS) from hundreds of sources in one pass, using one bit per source.

Input users need a `slot` column: the zero-based source index, or null for users that are not sources.
"""

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from kithgraph.graph.block_arrays import Block, Mail
from kithgraph.graph.blocks import Blocks, Send, State

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INITIAL_STATE_COLUMNS = ["user_id", "coalesce(slot, -1) AS slot"]
# Per-hop source counts take less space than the distance sums, so they are buffered for up to this many hops.
_MAX_STORED_HOPS = 32


def _make_frontier_sender(num_words: int) -> Send:
    def send(block: Block, state: State) -> Mail:
        if (slots := state.pop("slot", None)) is not None:
            bits = np.uint64(1) << (slots % 64).astype(np.uint64)
            source_masks = bits * (slots // 64 == np.arange(num_words)[:, None])
            state.update(seen=source_masks, news=source_masks, hops=0)
        frontier = state.pop("news")
        return block.send(frontier, np.bitwise_or)

    return send


def _advance_frontier(block: Block, state: State, messages: Mail) -> np.ndarray:
    """Advance the BFS by one hop and return each user's bitmask of newly discovered sources."""
    frontier = block.receive(messages, np.bitwise_or) & ~state["seen"]
    state.update(
        seen=state["seen"] | frontier,
        news=frontier,
        hops=state["hops"] + 1,
        active=np.count_nonzero(frontier),
    )
    return frontier


def compute_source_reach(
    blocks: Blocks, users: DataFrame, num_sources: int, hops: int
) -> np.ndarray:
    """Return, for each source, the exact number of other users within each distance from 1 to `hops`."""

    def receive(block: Block, state: State, messages: Mail) -> None:
        frontier = _advance_frontier(block, state, messages)
        counts = [
            np.count_nonzero(frontier[slot // 64] & np.uint64(1 << slot % 64))
            for slot in range(num_sources)
        ]
        state["met"] = np.array([*state.get("met", []), *counts])

    loop = blocks.run(
        users.selectExpr(*_INITIAL_STATE_COLUMNS),
        _make_frontier_sender(-(-num_sources // 64)),
        receive,
        hops,
    )
    cells = blocks.finish(
        loop,
        lambda _, state: (np.arange(hops * num_sources), state["met"]),
        "cell bigint, met bigint",
    )
    counts = [total for _, total in sorted(cells.groupBy("cell").sum("met").collect())]
    return np.reshape(counts, (hops, num_sources)).cumsum(axis=0).T


def aggregate_source_distances(
    blocks: Blocks, users: DataFrame, num_words: int
) -> DataFrame:
    """Return, per user, the count of sources at distance d >= 2 and the sums of 1/d and 1/d^2 over them."""

    def compute_sums(state: State) -> np.ndarray:
        hops = state["hops"] - np.arange(len(state["arrivals"]), dtype=float)
        return (
            state.get("sums", 0) + ((hops > 1) / hops ** np.c_[:3]) @ state["arrivals"]
        )

    def receive(block: Block, state: State, messages: Mail) -> None:
        new_source_counts = np.bitwise_count(
            _advance_frontier(block, state, messages)
        ).sum(axis=0, dtype=np.uint32)
        state["arrivals"] = np.array([new_source_counts, *state.get("arrivals", [])])
        if len(state["arrivals"]) == _MAX_STORED_HOPS:
            state.update(sums=compute_sums(state), arrivals=state["arrivals"][:0])

    def build_columns(block: Block, state: State) -> tuple[np.ndarray, ...]:
        source_counts, inverse_sums, inverse_square_sums = compute_sums(state)
        return (
            block.ids,
            source_counts.astype(np.int64),
            inverse_sums,
            inverse_square_sums,
        )

    loop = blocks.settle(
        users.selectExpr(*_INITIAL_STATE_COLUMNS),
        _make_frontier_sender(num_words),
        receive,
    )
    return blocks.finish(
        loop,
        build_columns,
        "user_id bigint, met bigint, nearness double, squares double",
    )
