import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kithgraph.llm import fingerprints, queries
from kithgraph.llm.fingerprints import EVERY_CHARACTER, Winnowing, add_fingerprints
from kithgraph.llm.successors import with_successors
from tests.helpers import make_df, collect_row_counts
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_physical_plan,
    generate_text,
)


def rotate_left(value: int, bits: int) -> int:
    return (value << bits | value >> 64 - bits) % 2**64


def apply_to_arrays(spark, arrays, function) -> list:
    df = make_df(spark, "items array<bigint>", [(items,) for items in arrays])
    return [result for (result,) in df.select(function(F.col("items"))).collect()]


def compare_fingerprints(spark, pairs, winnowing):
    pairs_df = make_df(spark, "one string, other string", pairs)
    fingerprints_df = pairs_df.select(
        *(winnowing.marks(F.col(name)).alias(name) for name in pairs_df.columns)
    )
    return fingerprints_df.select(
        fingerprints.fingerprint_similarity(*fingerprints_df),
        fingerprints.find_matching_positions(*fingerprints_df),
    ).collect()


@pytest.mark.parametrize("gram", [1, 5, 12])
def test_rolling_hashes_match_sequential_reference(spark, gram):
    tokens = [random.Random(seed).getrandbits(63) for seed in range(40)]
    rolling_hash, expected = 0, []
    for i, token in enumerate(tokens):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ token
            ^ (rotate_left(tokens[i - gram], gram) if i >= gram else 0)
        )
        expected.append(rolling_hash)
    (actual,) = apply_to_arrays(
        spark, [tokens], lambda items: fingerprints.rolling_hashes(items, gram)
    )
    assert [value % 2**64 for value in actual if value is not None] == expected[
        gram - 1 :
    ]


@pytest.mark.parametrize("window", [1, 4, 7])
def test_selects_rightmost_minimum_of_each_window(spark, window):
    rng = random.Random(window)
    hash_arrays = [
        [rng.randint(-2, 2) << 40 for _ in range(size)] for size in range(30)
    ]
    actual = apply_to_arrays(
        spark,
        hash_arrays,
        lambda items: fingerprints.select_fingerprints(items, F.size(items), window),
    )
    for hashes, selected in zip(hash_arrays, actual):
        windows = (
            range(len(hashes))[start : start + window]
            for start in range(max(len(hashes) - window + 1, 1))
        )
        expected_positions = {
            min(reversed(positions), key=hashes.__getitem__)
            for positions in windows
            if positions
        }
        assert selected == [(i, hashes[i]) for i in sorted(expected_positions)]


def test_shared_run_of_guaranteed_length_matches_at_correct_offset(spark):
    winnowing = Winnowing()
    runs = [
        generate_text(seed, winnowing.guarantee if seed < 50 else winnowing.gram - 1)
        for seed in range(60)
    ]
    pairs = [
        (
            f"{generate_text(i, i, 'bcd')} {run} {generate_text(i, 9, 'bcd')}",
            f"{generate_text(i, 7, 'xyz')} {run}",
        )
        for i, run in enumerate(runs)
    ]
    results = compare_fingerprints(spark, pairs, winnowing)
    for prefix_length, (similarity, matches) in enumerate(results[:50]):
        assert 0 < similarity < 1 and {
            left_pos - right_pos for left_pos, right_pos in matches
        } == {prefix_length - 7}
    assert results[50:] == [(0, [])] * 10


def test_tokenization_ignores_case_and_whitespace_and_supports_character_tokens(spark):
    cjk_text = generate_text(1, 30, "漢字文語かなカナ").replace(" ", "")
    same, blank, edited = compare_fingerprints(
        spark,
        [("A  b\nC", "a b c"), ("", " "), (cjk_text, "語" + cjk_text)],
        Winnowing(),
    )
    assert (same[0], blank[0]) == (1, 1) and edited[0] > 0.8
    ((_, matches),) = compare_fingerprints(
        spark, [("adorunrunrun", "xx ado run run")], Winnowing(5, 4, EVERY_CHARACTER)
    )
    assert {right_pos - left_pos for left_pos, right_pos in matches} == {2}


def test_edge_case_rows_are_fingerprinted_without_python_udf_or_shuffle(
    odd_docs, no_docs
):
    result_df = add_fingerprints(odd_docs).withColumn(
        "shown", fingerprints.format_fingerprint(F.col("marks"))
    )
    rows = result_df.collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_DOCUMENTS
    assert [len(row.marks) for row in rows[:4]] == [0, 0, 0, 1] and len(
        {row.shown for row in rows[4:8]}
    ) == 1
    positions = [
        -1,
        *(fingerprint.position for fingerprint in rows[9].marks),
        30_000 - 4,
    ]
    assert all(
        0 < current - previous <= 8
        for previous, current in zip(positions, positions[1:])
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    assert add_fingerprints(no_docs).collect() == []


OVERLAPPING_DOCUMENTS = [
    (100 - 7 * n, f"{generate_text(n, 60)} {generate_text(n + 1, 60)}")
    for n in range(300)
]


@pytest.mark.parametrize(
    "rows",
    [
        EDGE_CASE_DOCUMENTS + OVERLAPPING_DOCUMENTS,
        OVERLAPPING_DOCUMENTS,
        OVERLAPPING_DOCUMENTS[:1],
        [],
    ],
    ids=["odd", "unique", "single", "empty"],
)
def test_fingerprint_report_matches_reference_winnowing(spark, rows):
    report_df = queries.fingerprint_report(
        documents(spark, rows, clashing=True),
        lambda text, other_text: F.concat(other_text, text),
    )
    assert (
        "Python" not in get_physical_plan(report_df)
        and get_physical_plan(report_df).count("Exchange") <= 1
    )
    assert collect_row_counts(report_df) == Counter(
        plain.build_fingerprint_report(rows, lambda text, other_text: other_text + text)
    )


def test_skewed_id_is_spread_across_partitions_and_duplicate_rows_are_shuffled_once(
    spark, crowded
):
    rows = [(None, str(n)) for n in range(900)] + [(7, "same")] * 900
    paired_df = with_successors(
        documents(spark, rows), lambda df: df.withColumn("task", F.spark_partition_id())
    )
    actual = paired_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert Counter((row.next_doc_id, row.next_text) for row in actual) == Counter(rows)
    assert sum(row.text == row.next_text for row in actual) == 899
    assert max(Counter(row.task for row in actual if row.doc_id is None).values()) < 600
