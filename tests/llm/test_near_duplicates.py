import itertools
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kithgraph.llm import hyperminhash, queries
from kithgraph.llm.linking import BLOCK_MEMBERS, link_within_groups
from kithgraph.llm.near_duplicates import (
    LARGE_BUCKET_THRESHOLD,
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from kithgraph.llm.prefix_filter import group_by_rare_shingles
from tests.helpers import collect_by_key, make_df, collect_row_counts, session_settings
from tests.llm.samples import documents, apply_random_edits, generate_text


def shingles(text: str, width: int) -> set:
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def cluster_brute_force(texts: list[str], width: int, threshold_percent: int) -> dict:
    shingle_sets, labels = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for left, right in itertools.combinations(range(len(texts)), 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= threshold_percent * len(shingle_sets[left] | shingle_sets[right]):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return {
        i: (len(shingle_sets[i]), label, label == i) for i, label in enumerate(labels)
    }


def generate_overlapping_sets(
    size: int, shared: int, rng: np.random.Generator
) -> list[np.ndarray]:
    hashes = rng.integers(2**64, size=2 * size - shared, dtype=np.uint64)
    return [np.sort(hashes[:size]), np.sort(hashes[-size:])]


def test_shingles_are_distinct_word_ngrams_split_on_ascii_whitespace():
    texts = ["", " \n", "a", "A\vb", "a b c a b c a", "a\u00a0b É é", "b a", "a b"]
    shingle_sets = hyperminhash.build_shingle_sets(pa.array(texts), 3)
    assert [len(hashes) for hashes in shingle_sets] == [
        len(shingles(text, 3)) for text in texts
    ]
    assert shingle_sets[3] == shingle_sets[7] != shingle_sets[6]


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 5 << 56 | 0b0001_1100000001 << 42
    (registers,) = hyperminhash.build_sketches(
        [np.array([min_hash, min_hash + 2**55], np.uint64)]
    )
    assert {i: value for i, value in enumerate(registers) if value} == {
        5: 4 << 10 | 0b1100000001
    }


@pytest.mark.parametrize(
    "size, shared, tolerance", [(20, 18, 5e-3), (3000, 2700, 3e-3), (3000, 0, 8e-5)]
)
def test_corrected_jaccard_estimate_is_unbiased(size, shared, tolerance):
    rng, estimates = np.random.default_rng(0), []
    for _ in range(2000):
        left_sketch, right_sketch = hyperminhash.build_sketches(
            generate_overlapping_sets(size, shared, rng)
        )
        estimates.append(
            hyperminhash.estimate_jaccard(
                left_sketch, size, right_sketch[None], np.array([size])
            )[0]
        )
    assert np.mean(estimates) == pytest.approx(
        shared / (2 * size - shared), abs=tolerance
    )


@pytest.mark.parametrize("size", [9, 90, 900])
def test_lsh_bands_match_pairs_at_threshold_but_not_disjoint_pairs(size):
    rng = np.random.default_rng(size)
    for shared in (size * 8 // 9, 0):
        shingle_sets = [
            hashes
            for _ in range(1000)
            for hashes in generate_overlapping_sets(size, shared, rng)
        ]
        band_keys = hyperminhash.compute_band_keys(
            hyperminhash.build_sketches(shingle_sets),
            *hyperminhash.choose_band_shape(0.8, 1e-6),
        )
        assert (band_keys[::2] == band_keys[1::2]).any(axis=1).sum() == (
            1000 if shared else 0
        )


def test_large_clusters_chains_and_borderline_pairs_match_brute_force(spark, crowded):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(22)]
    texts = [
        apply_random_edits(generate_text(1, 150), rng.randrange(8), rng)
        for _ in range(90)
    ] + [generate_text(2, 50)] * 40
    texts += itertools.accumulate(
        range(25),
        lambda text, _: apply_random_edits(text, 2, rng),
        initial=generate_text(3, 150),
    )
    texts += [
        " ".join(words),
        " ".join(words[:19]),
        " ".join(words[4:]),
        "a b",
        "A  B",
        "b a",
    ]
    rng.shuffle(texts)
    with session_settings(
        spark, {BLOCK_MEMBERS.key: 16, LARGE_BUCKET_THRESHOLD.key: 40}
    ):
        actual = collect_by_key(
            find_near_duplicates(
                documents(spark, list(enumerate(texts))), Similarity(3, 0.85)
            )
        )
    assert actual == cluster_brute_force(texts, 3, 85)


def test_finds_all_links_in_large_sparsely_connected_group(spark):
    def match_by_last_two_digits(tile):
        ids = tile["doc_id"].to_numpy()
        return lambda row, candidates: candidates[
            ids[candidates] % 100 == ids[row] % 100
        ]

    members_df = make_df(
        spark,
        "group bigint, doc_id bigint, bytes bigint",
        [(0, i, 1) for i in range(160)],
    )
    with session_settings(spark, {BLOCK_MEMBERS.key: 8}):
        labels = collect_by_key(
            link_within_groups(
                members_df, members_df.select("doc_id"), match_by_last_two_digits
            )
        )
    assert len(labels) == 2 * len(set(labels.values())) == 120
    assert all(labels[i] == labels[i + 100] for i in range(60))


def test_large_duplicate_group_needs_linear_comparisons_in_bounded_blocks(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def match_all(tile):
        assert len(tile) < 2 * BLOCK_MEMBERS.default
        return lambda row, candidates: comparisons.add(len(candidates)) or candidates

    members_df = spark.range(20_000).selectExpr(
        "0L AS group", "id AS doc_id", "1 AS bytes"
    )
    labels = collect_by_key(
        link_within_groups(members_df, members_df.select("doc_id"), match_all)
    )
    assert (len(labels), len(set(labels.values()))) == (
        20_000,
        1,
    ) and comparisons.value <= 2 * 20_000


@pytest.mark.parametrize(
    "own_words, block",
    [(11, 4), (40, 4), (11, BLOCK_MEMBERS.default), (25, BLOCK_MEMBERS.default)],
)
def test_templated_pages_are_clustered_exactly_without_all_pairs_comparison(
    spark, own_words, block
):
    comparisons = spark.sparkContext.accumulator(0)

    class CountingSimilarity(Similarity):
        def _plausible(self, registers, sizes, row, candidates):
            comparisons.add(len(candidates))
            return super()._plausible(registers, sizes, row, candidates)

    pages = [
        f"{generate_text(0, 100)} {generate_text(i, own_words)}" for i in range(1, 1201)
    ]
    texts = pages + [f"{page} again" for page in pages[:100]]
    with session_settings(spark, {BLOCK_MEMBERS.key: block}):
        actual = collect_by_key(
            find_near_duplicates(
                documents(spark, list(enumerate(texts))), CountingSimilarity(3, 0.85)
            )
        )
    assert {i: group for i, (_, group, _) in actual.items()} == {
        i: i % len(pages) for i in range(len(texts))
    }
    assert comparisons.value < 30 * len(texts)


def test_full_set_comparison_finds_all_similar_pairs_in_tile():
    rng = random.Random(8)
    texts = [
        apply_random_edits(generate_text(i % 3, 60), rng.randrange(4), rng)
        for i in range(60)
    ] + ["a", "a", "b"]
    shingle_sets = [shingles(text, 3) for text in texts]
    similarity = Similarity(3, 0.85)
    find_matches = similarity.by_full_sets(
        pa.table({"shingles": similarity.full_sets(pa.array(texts))})
    )
    for row, row_shingles in enumerate(shingle_sets):
        candidates = np.delete(np.arange(len(shingle_sets)), row)
        assert find_matches(row, candidates) == [
            j
            for j in candidates
            if 100 * len(row_shingles & shingle_sets[j])
            >= 85 * len(row_shingles | shingle_sets[j])
        ]


def test_every_similar_pair_shares_a_rare_shingle_group(spark, crowded):
    rng = random.Random(5)
    shingle_sets = [set(rng.sample(range(24), rng.randint(14, 22))) for _ in range(40)]
    shingle_sets += [set(range(100, 120)), set(range(100, 116)), {200}, {200}, {201}]
    rows = [(i, i, [*hashes]) for i, hashes in enumerate(shingle_sets)]
    shingles_df = make_df(
        spark, "doc_id bigint, label bigint, shingles array<bigint>", rows
    )
    groups = collect_by_key(
        group_by_rare_shingles(shingles_df, 0.8)
        .groupBy("doc_id")
        .agg(F.collect_set("group"))
    )
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        if 5 * len(left_set & right_set) >= 4 * len(left_set | right_set):
            assert set(groups[left_id]) & set(groups[right_id])
    assert len(shingle_sets) - 1 not in groups


def test_edge_case_rows_get_expected_groups(odd_docs):
    rows = list(collect_row_counts(find_near_duplicates(odd_docs)).elements())
    assert [row for row in rows if not row[3]] == [(6, 56, 5, False)]
    assert {
        (1, 0, 1, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (None, 56, None, True),
        (7, 29_996, 7, True),
    } < set(rows)
    assert len(rows) == odd_docs.count() - 1


def test_drop_near_duplicates_handles_empty_input(no_docs):
    deduplicated_df = drop_near_duplicates(no_docs)
    assert (deduplicated_df.columns, deduplicated_df.collect()) == (no_docs.columns, [])


def test_sample_corpus_groups_match_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
        expected = conn.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    assert sorted(
        collect_row_counts(queries.near_duplicate_groups(spark, corpus_dir)).elements()
    ) == sorted(expected)
