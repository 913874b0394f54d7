"""Find minimum-cost edits that give conversations a valid role order, reusing work across common suffixes.

A signature has one symbol per row: `s`, `u` or `a` for the role's initial and `o` for any other role,
uppercase if the text is truncated, or `x` if the row must be deleted. Merging common suffixes turns the
signatures into a directed acyclic word graph with one entry node per signature. The remaining edits
depend only on the node and the grammar state, so they are computed once per (node, state) pair.
"""

from collections.abc import Iterable, Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.batches import iter_batch_slices

INVALID_SYMBOL = "x"
INSERT_COST = 2
REROLE_COST = 2
DELETE_COST = 3
TRUNCATED_COST = 1

# States of the grammar (s?(ua)+)?, with each state's expected role and its transition on that role.
_OPENING, _PROMPTED, _ASKED, _ANSWERED = _STATES = range(4)
_EXPECTED_ROLES = "uuau"
_NEXT_STATES = (_ASKED, _ASKED, _ANSWERED, _ASKED)

# An edit script is an audit string that also encodes target roles: u and a for Rerole, U and A for Insert.
SCRIPT_LETTERS, AUDIT_LETTERS = "uaUA", "RRII"


class _Move(NamedTuple):
    """The first edit of an optimal audit suffix. Candidates differ in `initial`, so cost ties break in ASCII order."""

    cost: int
    initial: str
    letter: str
    state: int


class _Node(NamedTuple):
    """The optimal move per state. Costs exclude the `rise` offsets of this node and all subsequent nodes."""

    rise: int
    moves: tuple[_Move, ...]


def _relax_insertions(moves: list[_Move]) -> _Node:
    """Build a node by relaxing insertion edges over the best non-insertion moves.

    Two insertions complete an exchange, so further insertions cannot lower the cost.
    """
    for state in [*_STATES, *_STATES]:
        next_state = _NEXT_STATES[state]
        moves[state] = min(
            moves[state],
            _Move(
                INSERT_COST + moves[next_state].cost,
                "I",
                _EXPECTED_ROLES[state].upper(),
                next_state,
            ),
        )
    min_cost = min(moves).cost
    return _Node(
        min_cost, tuple(move._replace(cost=move.cost - min_cost) for move in moves)
    )


def _best_consuming_move(symbol: str, state: int, next_node: _Node) -> _Move:
    """Return the minimum-cost move that consumes one row, including the remaining cost from `next_node`."""
    role = symbol.lower()
    truncation_cost = TRUNCATED_COST * symbol.isupper()
    candidates = [_Move(DELETE_COST, "D", "D", state)]
    if symbol != INVALID_SYMBOL:
        candidates.append(
            _Move(
                REROLE_COST + truncation_cost,
                "R",
                _EXPECTED_ROLES[state],
                _NEXT_STATES[state],
            )
        )
    if role == _EXPECTED_ROLES[state]:
        candidates.append(_Move(truncation_cost, "K", "K", _NEXT_STATES[state]))
    if role == "s" and state == _OPENING:
        candidates.append(_Move(truncation_cost, "K", "K", _PROMPTED))
    return min(
        move._replace(cost=move.cost + next_node.moves[move.state].cost)
        for move in candidates
    )


class SuffixGraph:
    """A suffix graph built incrementally from signatures sorted by their reversed strings.

    In this order a node is never revisited once it leaves the current path, so only the latest
    signature's path is stored. Nodes whose costs differ by a constant are equivalent and share one object.
    """

    def __init__(self):
        non_accepting_cost = 2 * INSERT_COST + 1
        end_node = _relax_insertions(
            [
                _Move(
                    non_accepting_cost * (state in (_PROMPTED, _ASKED)), "", "", state
                )
                for state in _STATES
            ]
        )
        self._path = [end_node]
        self._ending = ""
        self._register = {}
        self.nodes = 0

    def _enter(self, reversed_signature: str) -> None:
        common_length = len(commonprefix([self._ending, reversed_signature]))
        del self._path[common_length + 1 :]
        for symbol in reversed_signature[common_length:]:
            edge = symbol, self._path[-1]
            if (node := self._register.get(edge)) is None:
                node = self._register[edge] = _relax_insertions(
                    [_best_consuming_move(symbol, state, edge[1]) for state in _STATES]
                )
            self._path.append(node)
        self._ending, self.nodes = (
            reversed_signature,
            self.nodes + len(reversed_signature) - common_length,
        )

    def solve(self, signature: str) -> tuple[int, str]:
        """Return the minimum repair cost of a signature and the corresponding edit script."""
        self._enter(signature[::-1])
        edits = []
        rows_left = len(signature)
        state = _OPENING
        while (move := self._path[rows_left].moves[state]).initial:
            edits.append(move.letter)
            rows_left = rows_left - (move.initial != "I")
            state = move.state
        return sum(node.rise for node in self._path) + self._path[-1].moves[
            _OPENING
        ].cost, "".join(edits)


def _solve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    graph = SuffixGraph()
    for batch in iter_batch_slices(batches):
        costs, scripts = zip(*map(graph.solve, batch["signature"].to_pylist()))
        yield pa.record_batch(
            {"signature": batch["signature"], "cost": costs, "script": scripts}
        )


def find_min_cost_scripts(conversations: DataFrame) -> DataFrame:
    """Return (signature, cost, script) for each distinct `signature`.

    Range partitioning on the reversed signature gives each task complete branches of the graph.
    Only the path at the boundary between two partitions is computed in both.
    """
    signatures = (
        conversations.select("signature")
        .distinct()
        .withColumn("ending", F.reverse("signature"))
    )
    sorted_signatures = (
        signatures.repartitionByRange("ending")
        .sortWithinPartitions("ending")
        .select("signature")
    )
    return sorted_signatures.mapInArrow(
        _solve_partition, "signature string, cost bigint, script string"
    )
