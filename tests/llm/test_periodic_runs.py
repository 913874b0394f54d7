import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.llm import characters, periodic_runs, queries
from kithgraph.llm.periodic_runs import RepetitionConfig, collapse_runs, find_runs
from kithgraph.llm.suffix_automaton import iter_repeated_suffixes
from tests.helpers import collect_by_key
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_physical_plan,
    generate_text,
    generate_chunk_boundary_texts,
    measure_peak_memory_mb,
)


def fibonacci_word(length: int) -> str:
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def generate_nested_repeats(rng: random.Random, depth: int = 3) -> list[str]:
    if not depth:
        return rng.choices("abcé", k=rng.randint(1, 3))
    parts = (
        generate_nested_repeats(rng, depth - 1) * rng.randint(1, 4)
        for _ in range(rng.randint(1, 2))
    )
    return [word for part in parts for word in part[rng.randint(0, 1) :]]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_repeated_suffixes_report_most_recent_previous_occurrence(words):
    expected = set()
    for end in range(len(words)):
        longest_match = 0
        for previous_end in reversed(range(end)):
            match_length = next(
                (
                    n
                    for n in range(previous_end + 1)
                    if words[end - n] != words[previous_end - n]
                ),
                previous_end + 1,
            )
            if match_length > longest_match:
                longest_match = match_length
                expected.add((end, end - previous_end, match_length))
    assert sorted(iter_repeated_suffixes(words)) == sorted(expected)


@pytest.mark.parametrize(
    "letters",
    [fibonacci_word(20_000), "".join("a" * n + "b" for n in range(200, 0, -1))],
)
def test_adversarial_texts_yield_fewer_than_n_log_n_segments(letters):
    assert sum(1 for _ in iter_repeated_suffixes(letters.encode())) < len(
        letters
    ) * math.log2(len(letters))


@pytest.mark.parametrize("limits", [(24, 3), (1, 2), (7, 2), (10, 4)])
def test_runs_and_collapsed_texts_match_brute_force(spark, limits):
    rng = random.Random(limits[0])
    word_lists = [generate_nested_repeats(rng) for _ in range(200)] + [
        list(fibonacci_word(600))
    ]
    word_lists += [
        ([*map(str, range(period))] * 30)[:length]
        for period in range(1, 11)
        for length in range(22, 32)
    ]
    docs_df = documents(
        spark,
        [
            (i, rng.choice([" ", "\n\t", "\v"]).join(words))
            for i, words in enumerate(word_lists)
        ],
    )
    for row in find_runs(docs_df, RepetitionConfig(*limits)).collect():
        expected = plain.runs(word_lists[row.doc_id], *limits)
        assert (row.runs, row.collapsed) == (
            expected,
            plain.collapsed(word_lists[row.doc_id], expected),
        )


def test_run_digests_report_earliest_strongest_run(spark):
    texts = [
        "a b " * 12 + "x " + "c d e " * 12,
        "a b " * 12 + "x " + "c d e " * 12 + "c",
        "a " * 23,
        None,
    ]
    actual = collect_by_key(
        queries.compute_run_digests(
            documents(spark, list(enumerate(texts)), clashing=True)
        )
    )
    assert actual == {
        i: plain.run_digests(plain.split_words(text)) for i, text in enumerate(texts)
    }
    assert [actual[i][:5] for i in range(3)] == [
        (2, 0, 24, 2, 12000),
        (2, 25, 37, 3, 12333),
        (0, *[None] * 4),
    ]


def test_finds_long_period_at_end_of_very_long_text(spark):
    prefix = f"{generate_text(1, 200_000)} START"
    repeat_unit = f"{generate_text(2, 20_000)} AGAIN"
    (row,) = find_runs(
        documents(spark, [(1, " ".join([prefix, *[repeat_unit] * 3]))])
    ).collect()
    assert (row.runs, row.collapsed) == (
        [(200_001, 60_003, 20_001)],
        f"{prefix} {repeat_unit}",
    )


@pytest.mark.parametrize("limits", [(24, 3), (1, 2), (7, 2)])
@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()], ids=str)
def test_runs_match_brute_force_with_small_chunks(monkeypatch, limits, kind):
    monkeypatch.setattr(characters, "WINDOW_BYTES", 3)
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 5)
    rng = random.Random(limits[0])
    texts = [
        rng.choice([" ", "\n\t", "\v"]).join(generate_nested_repeats(rng))
        for _ in range(60)
    ]
    texts += [
        f" {prefix} {generate_text(seed, 30)} {suffix}\f"
        for seed, (prefix, suffix) in enumerate(zip(texts[:20], texts[20:]))
    ]
    texts += [
        " \r\n" * 9,
        "a\x1cb\x85c\u00a0d " * 30,
        *(text[:2000] for text in generate_chunk_boundary_texts()),
    ]
    for i, text in enumerate(texts):
        (actual,) = (
            RepetitionConfig(*limits)
            .examine(pa.array(texts, kind)[i : i + 1])
            .to_pylist()
        )
        expected = plain.runs(plain.split_words(text), *limits)
        assert [tuple(run.values()) for run in actual["runs"]] == expected
        assert actual["collapsed"] == plain.collapsed(plain.split_words(text), expected)


def test_checksum_collision_does_not_create_false_run(monkeypatch):
    monkeypatch.setattr(characters, "WINDOW_BYTES", 3)
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    text = " ".join(["plumless"] * 20 + ["buckeroo"] * 20)
    assert RepetitionConfig().examine(pa.array([text])).to_pylist() == [
        {"runs": [], "collapsed": text}
    ]


def test_50_mb_text_is_collapsed_using_under_300_mb():
    char_codes = np.random.default_rng(0).integers(
        ord("a"), ord("z"), 7 * 7_200_000, np.uint8
    )
    char_codes[6::7] = ord(" ")
    middle = char_codes.tobytes().decode()
    (actual,), peak_mb = measure_peak_memory_mb(
        RepetitionConfig().examine, "Oh " * 30 + middle + "la di " * 20
    )
    assert [tuple(run.values()) for run in actual["runs"].as_py()] == [
        (0, 30, 1),
        (7_200_030, 40, 2),
    ]
    assert peak_mb < 300 and zlib.crc32(actual["collapsed"].as_buffer()) == zlib.crc32(
        f"Oh {middle}la di".encode()
    )


def test_edge_case_rows_are_unchanged_and_plan_has_no_shuffle(spark, odd_docs, no_docs):
    rows = find_runs(odd_docs.withColumnRenamed("label", "runs")).collect()
    assert [(row.doc_id, row.runs, row.collapsed) for row in rows] == [
        (doc_id, [], " ".join(plain.split_words(text)))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    cleaned_df = collapse_runs(
        odd_docs.union(
            documents(spark, [(None, "Oh " + "la " * 40 + "\nend")] * 2, True)
        )
    )
    assert (
        cleaned_df.collect()
        == odd_docs.collect()
        + documents(spark, [(None, "Oh la end")] * 2, True).collect()
    )
    assert get_physical_plan(cleaned_df).count(
        "EvalPython"
    ) <= 2 and "Exchange" not in get_physical_plan(cleaned_df)
    assert find_runs(no_docs).collect() == []


def test_rejects_min_repeats_of_one():
    with pytest.raises(ValueError):
        RepetitionConfig(min_repeats=1)
