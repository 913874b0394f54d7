"""Tests for conversation repair. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest

from kithgraph.llm.conversations import plan_repair
from kithgraph.llm.repair_automaton import AUDIT_LETTERS, SCRIPT_LETTERS, SuffixGraph
from tests.helpers import collect_by_key, collect_row_counts, read_table_rows
from tests.llm import plain
from tests.llm.samples import (
    generate_chat_turns,
    create_conversations_df,
    get_physical_plan,
    generate_text,
)


def group_by_conversation(rows) -> dict[int, list[tuple]]:
    grouped = defaultdict(list)
    for conv_id, *rest in rows:
        grouped[conv_id].append(tuple(rest))
    return grouped


def test_short_signatures_get_min_cost_audit_with_lexicographic_tie_break():
    signatures = [
        "".join(symbols)
        for length in range(5)
        for symbols in product("suaoxUS", repeat=length)
    ]
    graph = SuffixGraph()
    for signature in sorted(signatures, key=lambda signature: signature[::-1]):
        rows = [
            (s.lower(), "" if s == "x" else f"{i}{'.' * s.islower()}")
            for i, s in enumerate(signature)
        ]
        cost, script = graph.solve(signature)
        assert (
            cost,
            script.translate(str.maketrans(SCRIPT_LETTERS, AUDIT_LETTERS)),
        ) == plain.repair(rows)[:2]
    assert graph.nodes == len(signatures) - 1


def test_repair_prefers_early_insertion_on_cost_tie(spark):
    rows = [
        (0, "system", "Be brief"),
        (1, "user", "Hi!"),
        (2, "user", "Hi!"),
        (5, "user", "So?"),
        (6, "user", "Yes."),
    ]
    repair = plan_repair(create_conversations_df(spark, [(7, *row) for row in rows]))
    assert repair.report().collect() == [(7, 2, 0, 1, 1, 3, 8, "KKDIKR")]
    assert [row[1:] for row in repair.turns().orderBy("turn").collect()] == [
        (0, "system", "Be brief", "K", 0),
        (1, "user", "Hi!", "K", 1),
        (2, "assistant", "", "I", None),
        (3, "user", "So?", "K", 5),
        (4, "assistant", "Yes.", "R", 6),
    ]


def test_repair_matches_reference_on_edge_cases_and_skewed_input(spark, both_sizes):
    rng = random.Random(0)
    rows = [
        row
        for conv_id in [None, *range(80)]
        for row in generate_chat_turns(conv_id, rng.randint(1, 9), rng)
    ]
    rows += generate_chat_turns(-(2**63), len(rows) // 2, rng) + [
        (99, 1, "user", generate_text(1, 30_000)),
        (98, None, None, None),
    ]
    repair = plan_repair(create_conversations_df(spark, rows + rows[::17]))

    grouped = group_by_conversation(rows + rows[::17])
    assert collect_by_key(repair.report(digests=True)) == {
        conv_id: plain.build_repair_report(turns) for conv_id, turns in grouped.items()
    }
    repaired = {
        conv_id: plain.repair(plain.sort_turns(turns))[2]
        for conv_id, turns in grouped.items()
    }
    expected = {
        (conv_id, turn, *row): 1
        for conv_id, turns in repaired.items()
        for turn, row in enumerate(turns)
    }
    assert collect_row_counts(repair.turns().drop("edit", "original_turn")) == expected


def test_text_is_shuffled_once_and_only_for_repaired_turns(spark, corpus_dir):
    repair = plan_repair(spark.read.parquet(f"{corpus_dir}/conversations.parquet"))
    assert "text" not in get_physical_plan(repair.report())
    assert get_physical_plan(repair.turns()).count("Exchange hashpartitioning") == 2

    grouped = group_by_conversation(read_table_rows(corpus_dir, "conversations"))
    assert collect_by_key(repair.report(digests=True)) == {
        conv_id: plain.build_repair_report(turns) for conv_id, turns in grouped.items()
    }


@pytest.mark.parametrize(
    "turns, gaps",
    [([-(2**63), 2**63 - 1], 2**63 - 1), ([2**63 - 1], 0), ([None, None], 0)],
)
def test_extreme_turn_numbers_do_not_overflow(spark, turns, gaps):
    assert (
        plan_repair(
            create_conversations_df(spark, [(1, turn, "user", "Hi.") for turn in turns])
        )
        .report()
        .first()
        .gaps
        == gaps
    )


def test_empty_input_returns_empty_results(spark):
    repair = plan_repair(create_conversations_df(spark, []))
    assert repair.report(digests=True).collect() == repair.turns().collect() == []
