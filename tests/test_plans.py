"""Check that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from kithgraph.functions.formats import id_list
from kithgraph.plans.loops import clone_session_without_aqe
from kithgraph.plans.ordered import collect_sorted, add_preceding_aggregates
from kithgraph.plans.scratch import LoopState, materialize, scratch_scope
from kithgraph.plans.skew import (
    HotKeys,
    explode_range,
    prefiltered_left_join,
    join_in_tiles,
    join_many,
    skew_join,
)
from kithgraph.queries import pairs, people
from tests.helpers import collect_by_key, make_df, collect_row_counts, session_settings

ROWS = (
    [(7, n) for n in range(300)]
    + [(None, n) for n in range(300, 340)]
    + [(n % 50, n) for n in range(340, 500)]
)


@pytest.fixture
def skewed(spark):
    return make_df(
        spark, "key bigint, n bigint", random.Random(1).sample(ROWS, len(ROWS))
    )


def _get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_hot_keys_match_regardless_of_integer_width(skewed, crowded):
    hot_keys = HotKeys.find(skewed, ["key"])
    int_key_df = skewed.selectExpr("int(key) AS key")
    assert set(
        collect_row_counts(int_key_df.filter(hot_keys.contains(int_key_df, ["key"])))
    ) == {(7,), (None,)}


def test_hot_key_detection_skips_small_inputs(skewed):
    assert not HotKeys.find(skewed, ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, skewed, crowded, how):
    lookup_df = make_df(
        spark,
        "key bigint, word string",
        [(7, "hot"), (7, "twice"), (8, "cold"), (None, "null")],
    )
    assert collect_row_counts(
        skew_join(skewed, lookup_df, ["key"], how)
    ) == collect_row_counts(skewed.join(lookup_df, "key", how))


def test_skew_join_distributes_hot_key_across_partitions(spark, skewed, crowded):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        joined_df = skew_join(skewed, make_df(spark, "key bigint", [(7,)]), ["key"])
        partition_sizes = collect_row_counts(joined_df.select(F.spark_partition_id()))
    assert sum(partition_sizes.values()) > 300 > 1.5 * max(partition_sizes.values())


@pytest.mark.parametrize("join", [join_many, join_in_tiles])
def test_joins_with_hot_keys_on_both_sides(skewed, crowded, join):
    right_df = skewed.filter("n % 3 = 0").selectExpr(
        "if(n < 150, 8, key) AS key", "n AS m"
    )
    assert collect_row_counts(join(skewed, right_df, ["key"])) == collect_row_counts(
        skewed.join(right_df, "key")
    )


def test_prefiltered_left_join_matches_standard_left_join(spark, skewed):
    keys_df = make_df(spark, "n bigint", [(1,), (400,), (-1,)])
    assert collect_by_key(prefiltered_left_join(keys_df, skewed, ["n"])) == {
        1: 7,
        400: 0,
        -1: None,
    }


def test_explode_range(spark, crowded):
    result_df = explode_range(
        make_df(spark, "last bigint", [(1,), (20,), (45,)]), "last", "n"
    )
    assert collect_row_counts(result_df) == Counter(
        (last, n) for last in (1, 20, 45) for n in range(1, last + 1)
    )


@pytest.mark.parametrize("descending", [False, True])
def test_preceding_aggregates_accumulate_across_slices(skewed, crowded, descending):
    aggregates = {
        "total": ("sum", "n"),
        "high": ("max", "n"),
        "rare": ("min", "if(n % 97 = 0, n, null)"),
    }
    expected = Counter()
    for key, n in ROWS:
        preceding = [
            m
            for row_key, m in ROWS
            if row_key == key and (m > n if descending else m < n)
        ]
        sparse_min = min((m for m in preceding if m % 97 == 0), default=None)
        expected[
            key,
            n,
            sum(preceding) if preceding else None,
            max(preceding, default=None),
            sparse_min,
        ] += 1
    assert (
        collect_row_counts(
            add_preceding_aggregates(skewed, ["key"], ["n"], aggregates, descending)
        )
        == expected
    )


def test_collect_sorted_preserves_order_across_slices(skewed, crowded):
    items_df = skewed.selectExpr("key", "if(n < 100, null, n) AS n")
    expected_lists = {
        key: [n for row_key, n in ROWS if row_key == key and n >= 100]
        for key, _ in ROWS
    }
    assert collect_by_key(collect_sorted(items_df, ["key"], "n", "ns")) == {
        key: (ns, len(ns)) for key, ns in expected_lists.items()
    }
    expected_rendered = {
        key: (",".join(map(str, ns)), len(ns)) for key, ns in expected_lists.items()
    }
    assert (
        collect_by_key(collect_sorted(items_df, ["key"], "n", "ns", render=id_list))
        == expected_rendered
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, skewed):
    outer_dir = _get_table_dir(materialize(skewed))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert outer_dir.is_relative_to(urlparse(checkpoint_dir).path)
    with scratch_scope(spark):
        scoped_dir = _get_table_dir(materialize(skewed))
        assert scoped_dir.exists()
    assert outer_dir.exists()
    assert not scoped_dir.exists()


def test_loop_state_deletes_only_its_own_previous_iterations(skewed):
    initial_df = materialize(skewed)
    loop = LoopState(initial_df)
    assert loop.advance(loop.rows.filter("n < 10"), size="count(*)") == {"size": 10}
    first_iteration_dir = _get_table_dir(loop.rows)
    loop.advance(loop.rows.filter("n < 5"))
    assert _get_table_dir(initial_df).exists()
    assert not first_iteration_dir.exists()
    assert loop.rows.count() == 5


def test_loops_and_jobs_do_not_modify_caller_session(spark, odd_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    loop = LoopState(
        pairs.friend_pairs(session, odd_dir),
        session=clone_session_without_aqe(session, 0),
    )
    loop.advance(loop.rows.selectExpr("spark_partition_id() AS task"))
    assert {row.task for row in loop.rows.collect()} == {0, 1}
    assert loop.rows.sparkSession is session
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize(
    "query", [pairs.top_pairs, pairs.requested_mutual_details, people.friend_age_stats]
)
def test_reports_avoid_python_udfs_and_use_only_equi_joins(
    spark, odd_dir, capsys, query
):
    query(spark, odd_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "CartesianProduct", "NestedLoop")
    )


def test_friend_pairs_uses_one_shuffle_and_predicate_pushdown(spark, odd_dir, capsys):
    pairs.friend_pairs(spark, odd_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(friend_id)]" in plan
