import numpy as np
import pytest

from kithgraph.llm import neighbours, queries
from kithgraph.llm.neighbours import (
    BLOCK_BITS,
    MAX_DISTINCT_DIMENSIONS,
    SLICE_BITS,
    build_index,
    find_nearest_neighbours,
)
from kithgraph.llm.one_bit_codes import Codes, QueryLookupTable
from tests.helpers import session_settings, read_table_rows
from tests.llm.samples import with_clashing_columns


def vectors(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )


def test_quantized_cosine_estimates_are_unbiased_and_within_error_bounds(spark):
    embeddings = np.random.default_rng(0).normal(0.5, 1, (400, 48))
    subindex = build_index(vectors(spark, list(enumerate(embeddings.tolist()))))[48]
    entries = subindex.entries.toArrow().sort_by("vec_id")
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    lookup_table = QueryLookupTable(subindex.quantizer, embeddings)
    codes = Codes.of(entries)
    standardized_errors = (
        lookup_table.cosines(codes) - unit_vectors @ unit_vectors.T
    ) / lookup_table.errors(codes)
    assert {len(code) for code in entries["code"].to_pylist()} == {32}
    assert (
        abs(standardized_errors.mean()) < 0.05
        and 0.8 < standardized_errors.std() < 1.1
        and (abs(standardized_errors) < 3).mean() > 0.99
    )


@pytest.mark.parametrize("slice_rows", [8192, 70])
def test_recall_against_brute_force_over_many_tiles(spark, sample_root, slice_rows):
    ids, embeddings, _ = map(
        np.array, zip(*read_table_rows(sample_root / "sf0.1", "embeddings"))
    )
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    with session_settings(
        spark, {BLOCK_BITS.key: 256 * 300, SLICE_BITS.key: 256 * slice_rows}
    ):
        rows = queries.similar_vectors(
            spark, str(sample_root / "sf0.1"), every=5
        ).collect()

    actual = {(row.query_id, row.vec_id): row.score for row in rows}
    expected = {}
    for query_idx in np.flatnonzero(ids % 5 == 0):
        cosines = np.where(
            ids == ids[query_idx], -2, unit_vectors @ unit_vectors[query_idx]
        )
        expected |= {
            (ids[query_idx], ids[neighbour_idx]): cosines[neighbour_idx]
            for neighbour_idx in np.argsort(-cosines)[:5]
        }
    hits = actual.keys() & expected.keys()
    assert len(rows) == len(expected) and len(hits) > 0.98 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-12) for pair in hits
    )


@pytest.mark.parametrize("slice_rows", [8192, 2])
def test_ties_are_broken_by_lowest_id(spark, slice_rows):
    duplicates_df = vectors(spark, [(i, [0.1, 0.7, -0.3]) for i in range(200, 0, -1)])
    with session_settings(spark, {SLICE_BITS.key: 256 * slice_rows}):
        rows = (
            find_nearest_neighbours(
                build_index(duplicates_df), duplicates_df.filter("vec_id = 2"), 3
            )
            .orderBy("rank")
            .collect()
        )
    assert [(row.rank, row.vec_id) for row in rows] == [(1, 1), (2, 3), (3, 4)]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = vectors(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_embeddings, 10)]
    )
    rows = sorted(
        find_nearest_neighbours(build_index(vectors_df), vectors_df).collect()
    )
    assert [row[:3] for row in rows] == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 2),
        (3, 2, 1),
    ]
    assert [row.score for row in rows[:2]] == pytest.approx([0.5**0.5, -1])


def test_codes_are_scanned_without_vectors_and_few_vectors_are_fetched(
    spark, monkeypatch
):
    def spy(grid, queries_df, entries_df, *args):
        calls.append(("embedding" in entries_df.columns, entries_df.count()))
        return original_method(grid, queries_df, entries_df, *args)

    calls = []
    original_method = neighbours._TileGrid._meet
    monkeypatch.setattr(neighbours._TileGrid, "_meet", spy)
    vectors_df = vectors(
        spark,
        list(enumerate(np.random.default_rng(0).normal(size=(5000, 64)).tolist())),
    )
    assert (
        find_nearest_neighbours(
            build_index(vectors_df), vectors_df.filter("vec_id < 3")
        ).count()
        == 15
    )
    assert [row_count for has_vectors, row_count in calls if not has_vectors] == [
        5000,
        5000,
    ]
    assert sum(row_count for has_vectors, row_count in calls if has_vectors) < 1000


def test_search_is_exact_for_near_duplicates_with_indistinguishable_codes(spark):
    embeddings = np.random.default_rng(0).normal(size=(900, 16))
    embeddings[:300] = embeddings[0] + embeddings[:300] / 100
    vectors_df = vectors(spark, list(enumerate(embeddings.tolist())))
    rows = (
        find_nearest_neighbours(
            build_index(vectors_df), vectors_df.filter("vec_id < 300")
        )
        .orderBy("query_id", "rank")
        .collect()
    )
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    assert [row.vec_id for row in rows] == np.argsort(
        -unit_vectors[:300] @ unit_vectors.T
    )[:, 1:6].ravel().tolist()


def test_search_only_compares_vectors_of_same_dimension(spark):
    vectors_df = vectors(
        spark, [(i, [1.0, float(i)] + [1.0] * (i > 6)) for i in range(9)]
    )
    rows = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id > 5"), 2
    ).collect()
    assert sorted(row[:3] for row in rows) == [
        (6, 1, 5),
        (6, 2, 4),
        (7, 1, 8),
        (8, 1, 7),
    ]
    with pytest.raises(ValueError):
        build_index(
            vectors(
                spark,
                [(i, [1.0] * (i + 1)) for i in range(MAX_DISTINCT_DIMENSIONS + 1)],
            )
        )


def test_empty_index_returns_no_neighbours(spark):
    assert (
        find_nearest_neighbours(
            build_index(vectors(spark, [])), vectors(spark, [(1, [1.0])])
        ).collect()
        == []
    )
