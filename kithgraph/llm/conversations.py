"""Repair conversations so that each is an optional system prompt followed by complete exchanges.

Diagnosis shuffles only digests and reduces each conversation to a signature with one symbol per row.
Edits are planned on these signatures, and the texts are shuffled once, when the edits are applied. A
conversation too long for one task is always sorted in slices; only its symbols and its audit string
are collected into single values.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.batches import SLICE_ROWS, iter_batch_slices
from kithgraph.llm.frames import sanitized_text
from kithgraph.llm.repair_automaton import (
    AUDIT_LETTERS,
    SCRIPT_LETTERS,
    INVALID_SYMBOL,
    find_min_cost_scripts,
)
from kithgraph.plans.ordered import collect_sorted, add_row_numbers
from kithgraph.plans.scratch import materialize, measure
from kithgraph.plans.skew import HotKeys, skew_join

# Row symbols by defect type, indexed by role: system, user, assistant, other.
_SOUND = "suao"
_TRUNCATED = "SUAO"
_BLANK = "1234"
_DUPLICATE = "5678"

# Null-safe join key: the conversation ID plus an is-null flag, so that null IDs match each other.
_KEY_COLUMNS = ["number", "nameless"]
_CONV_ID_SQL = "if(nameless, null, number) AS conv_id"


def _normalize_turns(turns: DataFrame) -> DataFrame:
    return turns.select(
        F.expr("coalesce(bigint(conv_id), 0) AS number"),
        F.isnull("conv_id").alias("nameless"),
        F.col("turn").cast("bigint"),
        F.expr("make_valid_utf8(coalesce(role, '')) AS role"),
        sanitized_text().alias("text"),
    )


def _collect_role_symbols(turns: DataFrame, tied_turns: DataFrame | None) -> DataFrame:
    """Collect each conversation's `symbols` in row order. Only `tied_turns` need their text as a tiebreaker."""
    turns = (
        turns.withColumn("tied", F.lit(False))
        if tied_turns is None
        else skew_join(turns, tied_turns, ["moment"], "left")
    )
    turn_metadata = turns.selectExpr(
        *(*_KEY_COLUMNS, "turn", "role"),
        "if(tied, text, '') AS tie",
        "unhex(md5(text)) AS digest",
        r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text), 1) AS last",
    )
    numbered_turns = add_row_numbers(
        turn_metadata, [*_KEY_COLUMNS, "role", "digest"], ["turn"], "sighting"
    )
    symbol_sql = f"""substr(
        CASE WHEN last = '' THEN '{_BLANK}' WHEN sighting > 1 THEN '{_DUPLICATE}'
             WHEN last IN ('.', '!', '?') THEN '{_SOUND}' ELSE '{_TRUNCATED}' END,
        CASE left(role, 1) WHEN 's' THEN 1 WHEN 'u' THEN 2 WHEN 'a' THEN 3 ELSE 4 END, 1)"""
    items = numbered_turns.selectExpr(
        *_KEY_COLUMNS,
        f"struct(turn, role, tie, sighting, {symbol_sql} AS symbol) AS item",
    )
    aggregated = collect_sorted(
        items,
        _KEY_COLUMNS,
        "item",
        "symbols",
        render=lambda sorted_items: F.array_join(sorted_items["symbol"], ""),
    )
    return aggregated.selectExpr(*_KEY_COLUMNS, "replace(symbols, ',', '') AS symbols")


def _diagnose_conversations(turns: DataFrame) -> DataFrame:
    """Compute each conversation's defect counts and `signature`."""
    turns = turns.withColumn("moment", F.xxhash64(*_KEY_COLUMNS, "turn"))
    turn_keys = turns.groupBy(*_KEY_COLUMNS, "turn").agg(
        F.expr("min(xxhash64(text)) <> max(xxhash64(text)) AS tied")
    )
    turn_keys, metrics = measure(turn_keys, ties="count_if(tied)")
    tied_turns = (
        turn_keys.filter("tied")
        .select(F.xxhash64(*_KEY_COLUMNS, "turn").alias("moment"), "tied")
        .distinct()
    )
    gap_count_sql = f"coalesce(try_subtract(max(turn) - (count(turn) - 1), min(turn)), if(count(turn) = 0, 0, {2**63 - 1}))"
    gaps = turn_keys.groupBy(*_KEY_COLUMNS).agg(F.expr(f"{gap_count_sql} AS gaps"))

    roles_sql = (
        f"translate(symbols, '{_TRUNCATED}{_BLANK}{_DUPLICATE}', '{_SOUND * 3}')"
    )
    defect_symbols = {"blank": _BLANK, "duplicate": _DUPLICATE, "truncated": _TRUNCATED}
    return gaps.join(
        _collect_role_symbols(
            turns, materialize(tied_turns) if metrics["ties"] else None
        ),
        _KEY_COLUMNS,
    ).selectExpr(
        *(*_KEY_COLUMNS, "gaps"),
        *(
            f"bigint(length(regexp_replace(symbols, '[^{symbols}]+', ''))) AS {name}"
            for name, symbols in defect_symbols.items()
        ),
        f"length(regexp_replace({roles_sql}, '[sa](?=u)|u(?=a)', '')) - 1L AS illegal",
        f"regexp_replace(symbols, '[{_BLANK}{_DUPLICATE}]', '{INVALID_SYMBOL}') AS signature",
    )


def _hash_repaired_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple]:
        rows = (
            row
            for batch in iter_batch_slices(batches)
            for row in zip(*batch.to_pydict().values())
        )
        for key, lines in groupby(rows, itemgetter(0, 1)):
            digest = hashlib.sha256(next(lines)[2])
            for *_, line in lines:
                digest.update(b"\n" + line)
            yield *key, digest.hexdigest()

    digest_rows = iter_digests()
    while chunk := list(islice(digest_rows, SLICE_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), [*_KEY_COLUMNS, "repaired_sha256"])


@dataclass(frozen=True)
class RepairPlan:
    """Repair plan for a table of conversations."""

    rows: DataFrame
    plans: DataFrame
    hot: HotKeys

    def _repaired(self) -> DataFrame:
        numbered_turns = add_row_numbers(
            self.rows, _KEY_COLUMNS, ["turn", "role", "text"], "position", self.hot
        )
        # A step is one row's edit plus any preceding insertions. The last step also includes trailing insertions.
        steps = self.plans.selectExpr(
            *_KEY_COLUMNS,
            "regexp_extract_all(script, '[UA]*[DKua]([UA]*$)?', 0) AS steps",
        )
        if self.hot:
            exploded_steps = steps.selectExpr(
                *_KEY_COLUMNS, "posexplode(steps) AS (position, step)"
            )
            joined = numbered_turns.join(
                exploded_steps.withColumn("position", F.col("position") + 1),
                [*_KEY_COLUMNS, "position"],
            )
        else:
            joined = numbered_turns.join(steps.hint("merge"), _KEY_COLUMNS).withColumn(
                "step", F.expr("steps[position - 1]")
            )
        edits = joined.selectExpr(
            "*", "posexplode(split(step, '')) AS (part, letter)"
        ).filter("letter <> 'D'")
        return edits.selectExpr(
            *(*_KEY_COLUMNS, "position", "part"),
            "CASE lower(letter) WHEN 'u' THEN 'user' WHEN 'a' THEN 'assistant' ELSE role END AS role",
            "if(letter IN ('U', 'A'), '', text) AS text",
            f"translate(letter, '{SCRIPT_LETTERS}', '{AUDIT_LETTERS}') AS edit",
            "if(letter IN ('U', 'A'), null, turn) AS original_turn",
        )

    def turns(self) -> DataFrame:
        """Return the repaired (conv_id, turn, role, text, edit, original_turn), numbered consecutively from 0.

        `edit` is the first letter of Keep, Rerole or Insert. Fully deleted conversations are omitted.
        """
        renumbered = add_row_numbers(
            self._repaired(), _KEY_COLUMNS, ["position", "part"], "turn", self.hot
        )
        return renumbered.selectExpr(
            _CONV_ID_SQL, "turn - 1 AS turn", "role", "text", "edit", "original_turn"
        )

    def report(self, digests: bool = False) -> DataFrame:
        """Return (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) for each conversation.

        `gaps` counts the missing turn numbers between the minimum and maximum, capped at the largest
        bigint. `illegal` counts the role transitions other than su, ua and au (by role initial).

        `digests` adds `repaired_sha256`, the hash of the repaired `role:text` lines joined by newlines.
        The hash cannot be parallelized, so each conversation is streamed through a single task, which
        holds only a few lines in memory at a time.
        """
        plans = self.plans.withColumn(
            "audit", F.translate("script", SCRIPT_LETTERS, AUDIT_LETTERS)
        ).drop("script")
        if digests:
            sorted_turns = (
                self._repaired()
                .repartition(*_KEY_COLUMNS)
                .sortWithinPartitions(*_KEY_COLUMNS, "position", "part")
            )
            lines = sorted_turns.selectExpr(
                *_KEY_COLUMNS, "binary(role || ':' || text) AS line"
            )
            hashes = lines.mapInArrow(
                _hash_repaired_lines,
                "number bigint, nameless boolean, repaired_sha256 string",
            )
            plans = plans.join(hashes, _KEY_COLUMNS, "left").fillna(
                {"repaired_sha256": hashlib.sha256().hexdigest()}
            )
        return plans.selectExpr(_CONV_ID_SQL, f"* EXCEPT ({', '.join(_KEY_COLUMNS)})")


def plan_repair(turns: DataFrame) -> RepairPlan:
    """Plan the minimum-cost edits that make each conversation's role sequence match `(s?(ua)+)?`.

    `turns` has columns (conv_id, turn, role, text). Rows are ordered by turn (nulls first), role and
    text. Each row is assigned the first defect that applies: blank, duplicate (same role and text as
    an earlier row) or truncated (does not end in `.`, `!` or `?`).

    Edit costs are 0 for Keep, 2 for Rerole (to user or assistant), 2 for Insert (an empty turn) and 3
    for Delete. Blanks and duplicates must be deleted, and retaining a truncated row adds 1. The audit
    string lists the first letter of each edit; ties go to the smallest audit string in ASCII order.

    Null roles and texts are treated as empty, rows with a null ID form one conversation, and repeated
    rows count as duplicates. Texts are compared in full and other columns are ignored. Empty input
    produces empty output.
    """
    normalized = _normalize_turns(turns)
    diagnostics = materialize(_diagnose_conversations(normalized))
    plans = skew_join(
        diagnostics, materialize(find_min_cost_scripts(diagnostics)), ["signature"]
    ).drop("signature")
    return RepairPlan(
        normalized,
        plans,
        HotKeys.from_weights(diagnostics, _KEY_COLUMNS, "length(signature)"),
    )
