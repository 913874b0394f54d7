"""Plain Python reference implementations of the corpus operators, for small inputs."""

import hashlib
import re
from fractions import Fraction
from itertools import groupby, pairwise

import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def spark_hash(text: str) -> int:
    return to_signed_int64(xxhash.xxh64_intdigest(text.encode(), seed=42))


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def runs(
    words: list, min_length: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each periodic run by checking every period at every position."""
    min_period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            count = len(list(group))
            if is_match and count + period >= max(min_length, min_repeats * period):
                min_period_by_span.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words: list[str], detected_runs: list[tuple]) -> str:
    dropped_positions = {
        i
        for start, length, period in detected_runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def run_digests(words: list[str]) -> tuple:
    detected_runs = runs(words)
    top_run = max(detected_runs, key=lambda run: Fraction(*run[1:]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in detected_runs
    )
    return (
        len(detected_runs),
        *top_run_stats,
        sha256(serialized_runs),
        sha256(collapsed(words, detected_runs)),
    )


def detect_faults(rows: list[tuple[str, str]]) -> list[str | None]:
    def classify_fault(index: int, text: str) -> str | None:
        if not split_words(text):
            return "blank"
        if rows[index] in rows[:index]:
            return "duplicate"
        return None if split_words(text)[-1][-1] in ".!?" else "truncated"

    return [classify_fault(i, text) for i, (_, text) in enumerate(rows)]


def repair(rows: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Return (cost, audit, repaired rows) for ordered (role, text) rows.

    Uses a forward search that keeps all minimum-cost candidates.
    """

    def get_role_initials(candidate: tuple) -> str:
        return "".join(role[:1] or "?" for role, _ in candidate[2])

    def prune_candidates(candidates: list[tuple]) -> list[tuple]:
        valid = [
            candidate
            for candidate in candidates
            if re.fullmatch("s?(ua)*u?", get_role_initials(candidate))
        ]
        min_costs = {
            get_role_initials(candidate)[-1:]: candidate[0]
            for candidate in sorted(valid, reverse=True)
        }
        # Among audits of equal cost and length, only the lexicographically smallest can be a prefix of the optimum.
        tied = (
            candidate
            for candidate in sorted(valid, reverse=True)
            if candidate[0] == min_costs[get_role_initials(candidate)[-1:]]
        )
        return list(
            {
                (get_role_initials(candidate)[-1:], len(candidate[1])): candidate
                for candidate in tied
            }.values()
        )

    def apply_edits(candidates: list[tuple], edits: list[tuple]) -> list[tuple]:
        return prune_candidates(
            [
                tuple(acc + delta for acc, delta in zip(candidate, edit))
                for candidate in candidates
                for edit in edits
            ]
        )

    def apply_insertions(candidates: list[tuple]) -> list[tuple]:
        for _ in range(3):
            candidates = apply_edits(
                candidates,
                [(0, "", []), (2, "I", [("user", "")]), (2, "I", [("assistant", "")])],
            )
        return candidates

    candidates = apply_insertions([(0, "", [])])
    for (role, text), fault in zip(rows, detect_faults(rows)):
        edits, truncation_cost = [(3, "D", [])], int(fault == "truncated")
        if fault in (None, "truncated"):
            edits += [
                (truncation_cost, "K", [(role, text)]),
                *(
                    (2 + truncation_cost, "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ),
            ]
        candidates = apply_insertions(apply_edits(candidates, edits))
    return min(
        candidate
        for candidate in candidates
        if re.fullmatch("(s?(ua)+)?", get_role_initials(candidate))
    )


def sort_turns(turns: list[tuple]) -> list[tuple[str, str]]:
    """Sort one conversation's (turn, role, text) rows and return their (role, text) pairs."""
    return [
        row[2:]
        for row in sorted(
            (turn is not None, turn, role or "", text or "")
            for turn, role, text in turns
        )
    ]


def build_repair_report(turns: list[tuple]) -> tuple:
    rows = sort_turns(turns)
    turn_numbers = {turn for turn, *_ in turns} - {None}
    cost, audit, repaired = repair(rows)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(detect_faults(rows).count, ("blank", "duplicate", "truncated")),
        sum(
            role[:1] + next_role[:1] not in ("su", "ua", "au")
            for (role, _), (next_role, _) in pairwise(rows)
        ),
        cost,
        audit,
        sha256("\n".join(f"{role}:{text}" for role, text in repaired)),
    )


def winnow(text: str, gram: int = 5, window: int = 8) -> list[tuple[int, int]]:
    """Return the (position, hash) fingerprint of each n-gram window. Hashes are compared by their top 33 bits."""
    normalized_text = re.sub(r"[\u0e00-\u0eff\u3040-\u9fff]", r" \g<0> ", text.lower())
    tokens = [spark_hash(word) % 2**64 for word in split_words(normalized_text)]
    tokens += [0] * (gram - len(tokens)) * bool(tokens)
    hashes = []
    for start in range(len(tokens) - gram + 1):
        gram_hash = 0
        for token in tokens[start : start + gram]:
            gram_hash = (gram_hash << 1 | gram_hash >> 63) % 2**64 ^ token
        hashes.append(gram_hash)
    windows = (
        range(len(hashes))[start : start + window]
        for start in range(max(len(hashes) - window + 1, 1))
    )
    selected_positions = {
        min(reversed(positions), key=lambda i: to_signed_int64(hashes[i]) >> 31)
        for positions in windows
        if positions
    }
    return [(i, hashes[i]) for i in sorted(selected_positions)]


def build_fingerprint_report(docs: list[tuple], edit_fn) -> list[tuple]:
    def compute_jaccard(left: list, right: list) -> float:
        left, right = (
            {value for _, value in fingerprints} for fingerprints in (left, right)
        )
        return len(left & right) / len(left | right) if left | right else 1.0

    normalized_docs = [(doc_id, text or "") for doc_id, text in docs]
    normalized_docs.sort(
        key=lambda doc: (
            doc[0] is not None,
            doc[0],
            hashlib.md5(doc[1].encode()).digest(),
        )
    )
    report = []
    for (doc_id, text), (_, next_text) in zip(
        normalized_docs, normalized_docs[1:] + normalized_docs[:1]
    ):
        original_fingerprints, edited_fingerprints, next_fingerprints = map(
            winnow, (text, edit_fn(text, next_text), next_text)
        )
        formatted = (
            " ".join(f"{position}:{value:X}" for position, value in fingerprints)
            for fingerprints in (original_fingerprints, edited_fingerprints)
        )
        similarities = compute_jaccard(
            original_fingerprints, edited_fingerprints
        ), compute_jaccard(original_fingerprints, next_fingerprints)
        report.append(
            (
                doc_id,
                len(text),
                sha256(edit_fn(text, next_text)),
                *formatted,
                *similarities,
            )
        )
    return report
