import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kithgraph.llm import queries
from kithgraph.llm.sharding import plan_shards, write_shards
from tests.helpers import collect_by_key, make_df, read_table_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_DOCUMENTS


def group_by_shard(plan_df) -> dict[int, list]:
    """Group rows by shard, asserting that each shard's slots are contiguous from 0."""
    shards = defaultdict(list)
    for row in sorted(plan_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def reference_kd_tree_shards(docs: list[tuple], num_shards: int) -> dict[int, int]:
    """Map each doc_id to a shard using a recursive k-d tree over individual (doc_id, text, *metadata) rows."""
    coordinates = {}
    sizes = {text: len(text.encode()) + 8 for _, text, *_ in docs}
    for _, text, *metadata in docs:
        coordinates[text] = [
            *map(min, metadata, coordinates.get(text, metadata)),
            sizes[text],
        ]
    shard_bytes = sum(sizes[text] for _, text, *_ in docs) / num_shards

    def compute_spreads(node: list[tuple]) -> list[float]:
        axes = zip(*(coordinates[text] for _, text in node))
        return [
            len(set(axis)) - 1 if isinstance(axis[0], str) else max(axis) - min(axis)
            for axis in axes
        ]

    def split_node(
        node: list[tuple], first_shard: int, shard_count: int, byte_offset: int
    ) -> dict[int, int]:
        if shard_count == 1 or not node:
            return {doc_id: first_shard for doc_id, _ in node}
        widths = [
            spread / (extent or 1)
            for spread, extent in zip(compute_spreads(node), extents)
        ]
        node.sort(
            key=lambda doc: (
                coordinates[doc[1]][widths.index(max(widths))],
                plain.spark_hash(doc[1]),
                doc[0],
            )
        )
        offsets = list(
            accumulate((sizes[text] for _, text in node), initial=byte_offset)
        )
        candidates = sorted(
            (abs(offset - (first_shard + shard_count // 2) * shard_bytes), idx)
            for idx, offset in enumerate(offsets)
        )
        error, idx = next(
            (error, idx)
            for error, idx in candidates
            if idx in (0, len(node)) or node[idx - 1][1] != node[idx][1]
        )
        idx = idx if error <= max(sizes.values()) / 2 else candidates[0][1]
        left = split_node(node[:idx], first_shard, shard_count // 2, byte_offset)
        return left | split_node(
            node[idx:],
            first_shard + shard_count // 2,
            shard_count - shard_count // 2,
            offsets[idx],
        )

    root = [doc[:2] for doc in docs]
    extents = compute_spreads(root)
    return split_node(root, 0, num_shards, 0)


def test_sample_shards_match_reference_kd_tree_and_colocate_duplicates(
    spark, sample_root
):
    docs = [row[:4] for row in read_table_rows(sample_root / "sf0.1", "documents")]
    actual = collect_by_key(
        queries.shard_layout(spark, str(sample_root / "sf0.1")).select(
            "doc_id", "shard"
        )
    )
    assert actual == reference_kd_tree_shards(docs, 24)
    assert len({(text, actual[doc_id]) for doc_id, text, *_ in docs}) == len(
        {text for _, text, *_ in docs}
    )


def test_duplicate_groups_match_reference_even_when_larger_than_a_shard(spark, crowded):
    rng = random.Random(0)
    texts = [f"{n}" * rng.randint(1, 9) for n in range(150)]
    texts += [
        text
        for text, count in zip(texts[100:], [300, 60, 25, 25, 9, 9, 9, 3, 3, 1])
        for _ in range(count)
    ]
    docs = [
        (i, text, rng.choice("abcd"), rng.randrange(50)) for i, text in enumerate(texts)
    ]
    docs_df = make_df(
        spark, "doc_id bigint, text string, source string, year bigint", docs
    )
    shards = group_by_shard(plan_shards(docs_df, ["source", "year"], shards=7))
    assert {
        row.doc_id: row.shard for rows in shards.values() for row in rows
    } == reference_kd_tree_shards(docs, 7)

    sizes = [sum(row.size for row in rows) for rows in shards.values()]
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, abs=max(map(len, texts)) + 8)
    assert (
        1
        < len(
            {(texts[row.doc_id], row.shard) for rows in shards.values() for row in rows}
        )
        - len(set(texts))
        < 7
    )


def test_each_node_splits_on_its_widest_dimension(spark):
    grid_df = spark.range(64).selectExpr(
        "id AS doc_id",
        "lpad(id, 2) AS text",
        "id div 8 AS x",
        "date_add(date'2020-01-01', int(id % 8)) AS day",
    )
    shards = group_by_shard(plan_shards(grid_df, ["x", "day"], target_bytes=160))
    quadrants = [
        {(row.x // 4, (row.day.day - 1) // 4) for row in rows}
        for rows in shards.values()
    ]
    assert quadrants == [{(0, 0)}, {(0, 1)}, {(1, 0)}, {(1, 1)}]


def test_heavily_duplicated_row_is_split_across_shards(spark, crowded):
    docs_df = spark.range(600).selectExpr(
        "greatest(id, 299) AS doc_id", "string(doc_id) AS text", "'one' AS source"
    )
    shards = group_by_shard(plan_shards(docs_df, ["source"], shards=3))
    assert [len(rows) for rows in shards.values()] == [200] * 3


def test_duplicates_are_colocated_only_if_shards_stay_balanced(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "lpad(if(id < 2700, id div 450, id div 3), 4) AS text"
    )
    shards = group_by_shard(plan_shards(docs_df, ["doc_id"], shards=3))
    assert [len(rows) for rows in shards.values()] == pytest.approx(
        [1000] * 3, rel=0.02
    )
    assert (
        len(
            {
                (row.doc_id // 3, row.shard)
                for rows in shards.values()
                for row in rows
                if row.doc_id >= 2700
            }
        )
        == 100
    )


def test_writes_all_edge_case_rows_in_slot_order(odd_docs, tmp_path):
    docs_df = odd_docs.withColumn(
        "weight", F.expr("CASE doc_id WHEN 4 THEN double('nan') WHEN 7 THEN 1 END")
    )
    plan_df = plan_shards(docs_df, ["weight", "label"], shards=2)
    write_shards(docs_df, plan_df, str(tmp_path / "shards"))
    written = [
        pq.read_table(path).to_pylist()
        for path in sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    ]
    assert [[row["doc_id"] for row in rows] for rows in written] == [
        [row.doc_id for row in rows] for rows in group_by_shard(plan_df).values()
    ]
    assert Counter(
        (row["doc_id"], row["text"], row["size"], row["record"])
        for rows in written
        for row in rows
    ) == Counter(
        (doc_id, text, len((text or "").encode()) + 8, "extra")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )


def test_empty_input_yields_no_shards_and_invalid_sizing_raises(no_docs):
    assert plan_shards(no_docs, [], shards=2).collect() == []
    for sizing_kwargs in ({}, {"shards": 0}, {"shards": 2, "target_bytes": 5}):
        with pytest.raises(ValueError):
            plan_shards(no_docs, [], **sizing_kwargs)


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(spark, corpus_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text, *_ in read_table_rows(corpus_dir, "documents")
    }
    shards = group_by_shard(queries.shard_layout(spark, corpus_dir))
    rows = [row for shard_rows in shards.values() for row in shard_rows]
    assert sorted(row[:3] for row in rows) == [
        (i, len(text) + 8, zlib.crc32(text)) for i, text in sorted(texts.items())
    ]
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )

    max_group_bytes = max(
        (len(text) + 8) * count for text, count in Counter(texts.values()).items()
    )
    sizes = [sum(row.size for row in shards[shard]) for shard in range(24)]
    assert all(abs(size - sum(sizes) / 24) <= max_group_bytes for size in sizes)
