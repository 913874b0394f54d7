"""Executor-side Python kernels for connected components and cliques, each run on a bounded subgraph."""

import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import and_, itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGE_BATCH_SIZE = 1_000_000
_CLIQUE_BATCH_SIZE = 1000


def _tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _EDGE_BATCH_SIZE:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _dense_rank(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """For each node from 0 to num_nodes - 1, return the lowest node in its connected component."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left][roots_differ]
        right = root[right][roots_differ]
    return root


def local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce edges (scope, one, other, one_rank, other_rank) to (scope, node, root, root_rank).

    A node's root is the lowest-ranked node reachable through the current batch of edges. Ranks
    must be unique across nodes.
    """
    for edges in _tables(batches):
        scope, node, rank = (
            np.concatenate([edges[name].to_numpy() for name in names])
            for names in (
                ("scope", "scope"),
                ("one", "other"),
                ("one_rank", "other_rank"),
            )
        )
        # Index the distinct (scope, node) pairs by ascending rank; `rows` maps each index to a representative row.
        node_index = _dense_rank(_dense_rank(scope) * len(node) + _dense_rank(rank))
        rows = np.empty(node_index.max() + 1, np.int64)
        rows[node_index] = np.arange(len(node))
        root = rows[_find_component_roots(*np.split(node_index, 2), len(rows))]
        yield pa.record_batch(
            {
                "scope": scope[rows],
                "node": node[rows],
                "root": node[root],
                "root_rank": rank[root],
            }
        )


def _bitset_indices(bitset: int) -> list[int]:
    """Return the indices of the set bits."""
    return [index for index, bit in enumerate(bin(bitset)[:1:-1]) if bit == "1"]


def _enumerate_maximal_cliques(adjacency: list[int], min_size: int) -> Iterator[int]:
    """Run Bron-Kerbosch with pivoting over bitsets. An explicit stack avoids the recursion limit on large cliques."""
    stack = [(0, (1 << len(adjacency)) - 1, 0)]
    while stack:
        clique, candidates, excluded = stack.pop()
        if (clique | candidates).bit_count() < min_size:
            continue
        if not candidates:
            if not excluded:
                yield clique
            continue
        # Nodes adjacent to all other candidates are in every maximal clique on this branch, so add them in one step.
        if universal := [
            node
            for node in _bitset_indices(candidates)
            if candidates & ~adjacency[node] == 1 << node
        ]:
            mask = sum(1 << node for node in universal)
            stack.append(
                (
                    clique | mask,
                    candidates ^ mask,
                    reduce(and_, (adjacency[node] for node in universal), excluded),
                )
            )
            continue
        pivot = max(
            _bitset_indices(candidates | excluded),
            key=lambda node: (candidates & adjacency[node]).bit_count(),
        )
        for node in _bitset_indices(candidates & ~adjacency[pivot]):
            stack.append(
                (
                    clique | 1 << node,
                    candidates & adjacency[node],
                    excluded & adjacency[node],
                )
            )
            candidates, excluded = candidates ^ 1 << node, excluded | 1 << node


def _build_adjacency_bitsets(edges: list[dict]) -> list[int]:
    """For each edge's `mid`, return a bitset of its neighbours among the other edges' `mid` nodes."""
    index_by_user = {edge["mid"]: i for i, edge in enumerate(edges)}
    matrix = np.zeros((len(edges), len(edges)), bool)
    for i, edge in enumerate(edges):
        matrix[i, i + 1 :] = edge["dense"]
        matrix[i, [index_by_user[user] for user in edge["exceptions"]]] = not edge[
            "dense"
        ]
    return [
        int.from_bytes(row, "little")
        for row in np.packbits(matrix | matrix.T, axis=1, bitorder="little")
    ]


def upward_cliques(
    batches: Iterable[pa.RecordBatch], min_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield maximal cliques as (low, others) from sorted edges (low, mid, dense, exceptions).

    If `dense` is true, `mid` is adjacent to all later mids of its `low` except `exceptions`; otherwise only to those.
    """
    schema = pa.schema({"low": pa.int64(), "others": pa.list_(pa.int64())})
    buffer = []
    for low, group in groupby(
        (edge for batch in batches for edge in batch.to_pylist()), itemgetter("low")
    ):
        edges = list(group)
        for clique in _enumerate_maximal_cliques(
            _build_adjacency_bitsets(edges), min_size
        ):
            buffer.append(
                {
                    "low": low,
                    "others": sorted(edges[i]["mid"] for i in _bitset_indices(clique)),
                }
            )
            if len(buffer) == _CLIQUE_BATCH_SIZE:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer = []
    yield pa.RecordBatch.from_pylist(buffer, schema)
