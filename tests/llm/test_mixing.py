import random
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from kithgraph.llm import queries
from kithgraph.llm.mixing import allocate_capped_budget, plan_mix, assign_cyclic_weights
from tests.helpers import collect_by_key, make_df, collect_row_counts
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)

SOURCES = ["web", "web", "web", "books", "Books", "é", "🙂", "￿", "", None]
ROWS = [
    (100 + i, SOURCES[i % 10], generate_text(i, 5 + i % 40 * (i % 10 < 5)))
    for i in range(300)
]
ROWS += [(doc_id, "odd", text) for doc_id, text in EDGE_CASE_DOCUMENTS] + [
    (1000, "mute", None)
]


def create_source_documents_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "doc_id bigint, source string, text string", rows)
    )


def create_weights_df(spark, *weights):
    return spark.createDataFrame(list(weights), "source string, weight double")


@pytest.mark.parametrize("share", [0, 0.3, 0.99, 1, 2])
def test_capped_targets_match_iterative_redistribution(spark, share):
    rng = random.Random(1)
    sources = {
        i: (2.0 ** rng.randint(-6, 6), float(rng.randrange(1000))) for i in range(60)
    }
    budget = share * sum(cap for _, cap in sources.values())
    targets, excess = dict.fromkeys(sources, 0.0), budget
    while excess and (
        unsaturated_weights := {
            i: weight for i, (weight, cap) in sources.items() if targets[i] < cap
        }
    ):
        uncapped_targets = {
            i: targets[i] + excess * weight / sum(unsaturated_weights.values())
            for i, weight in unsaturated_weights.items()
        }
        targets |= {
            i: min(target, sources[i][1]) for i, target in uncapped_targets.items()
        }
        excess = sum(target - targets[i] for i, target in uncapped_targets.items())
    sources_df = spark.createDataFrame(
        [(i, *weight_and_cap) for i, weight_and_cap in sources.items()],
        ["name", "weight", "cap"],
    )
    assert collect_by_key(
        allocate_capped_budget(sources_df.coalesce(1), budget).select("name", "target")
    ) == pytest.approx(targets)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sorted_sources = ["", "Books", "books", "mute", "odd", "web", "é", "￿", "🙂", None]
    assert collect_by_key(
        assign_cyclic_weights(create_source_documents_df(spark, ROWS), [5, 2, 1])
    ) == dict(zip(sorted_sources, [5, 2, 1] * 4))


@pytest.mark.parametrize("odd", [True, False], ids=["odd", "sample"])
def test_source_mix_matches_reference_sql_and_approximates_targets(
    spark, corpus_dir, tmp_path, both_sizes, odd
):
    if odd:
        corpus_dir = str(tmp_path)
        create_source_documents_df(spark, ROWS).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
    result_df = queries.source_mix(spark, corpus_dir)
    with duckdb.connect() as conn:
        conn.register(
            "documents", spark.read.parquet(f"{corpus_dir}/documents.parquet").toArrow()
        )
        assert collect_row_counts(result_df) == Counter(
            conn.sql(queries.SOURCE_MIX_SQL).fetchall()
        )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)

    rows_by_source = defaultdict(list)
    for row in result_df.collect():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        assert max(row.copies for row in rows) <= min(
            3, 1 + min(row.copies for row in rows)
        )
    first_rows = [rows[0] for rows in rows_by_source.values()]
    assert sum(row.target for row in first_rows) == pytest.approx(
        sum(row.source_size for row in first_rows)
    )
    assert not odd or any(0 < row.target == 3 * row.source_size for row in first_rows)


def test_mixed_corpus_contains_allocated_copies_regardless_of_partitioning(spark):
    docs_df = create_source_documents_df(spark, ROWS).withColumn(
        "epoch", F.lit("extra")
    )
    weights_df = create_weights_df(
        spark,
        ("web", 1.0),
        ("web", 1.0),
        (None, 9.0),
        ("odd", 9.0),
        ("é", float("nan")),
        ("", -1.0),
    )
    mix = plan_mix(docs_df, weights_df, budget=8000, max_epochs=2.5, seed=3)
    assert collect_by_key(
        mix.sources().filter("target > 0").select("source", "weight")
    ) == {"web": 2, None: 9, "odd": 9}

    mixed_df = mix.documents(docs_df)
    assert mixed_df.columns == docs_df.columns
    word_counts = Counter()
    allocated_counts = Counter()
    for row in mixed_df.collect():
        assert row.epoch in range(3) and row.size == "extra"
        word_counts[row.doc_id] += len(plain.split_words(row.text))
    for row in mix.allotments().collect():
        allocated_counts[row.doc_id] += row.taken
    assert word_counts == allocated_counts

    same_seed_df, different_seed_df = (
        plan_mix(docs_df.repartition(5), weights_df, 8000, 2.5, seed).allotments()
        for seed in (3, 4)
    )
    assert (
        collect_row_counts(mix.allotments())
        == collect_row_counts(same_seed_df)
        != collect_row_counts(different_seed_df)
    )


def test_empty_documents_or_weights_produce_empty_mix(spark):
    empty_df = create_source_documents_df(spark, [])
    docs_df = create_source_documents_df(spark, ROWS[:5])
    assert (
        plan_mix(empty_df, assign_cyclic_weights(empty_df, [1])).allotments().collect()
        == []
    )
    assert (
        plan_mix(docs_df, create_weights_df(spark)).documents(docs_df).collect() == []
    )
    with pytest.raises(ValueError):
        plan_mix(docs_df, create_weights_df(spark), max_epochs=0)
