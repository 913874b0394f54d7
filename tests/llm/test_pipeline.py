import pytest

import corpus_pipeline
from kithgraph.llm import queries
from kithgraph.llm.corpus import Corpus, is_held_out
from tests.helpers import collect_by_key, make_df, collect_row_counts
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, generate_text

CLEAN = {i: generate_text(i, 20 + i) for i in range(100, 220)}
# Synthetic examples of toxic text (a made-up insult) and low-quality text (keyword stuffing).
TOXIC = {
    i: f"{generate_text(i, 60)} Away with you, grubbo! {generate_text(-i, 30)}"
    for i in range(300, 330)
}
JUNK = {i: f"{generate_text(i, 1)} $$$ " * (i - 380) for i in range(400, 430)}
DUPLICATES = {
    500: CLEAN[200],
    501: f"{CLEAN[200]} {generate_text(1, 9)}",
    502: CLEAN[210].replace(". ", ".\n", 1),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus of known test cases with all held-out labels flipped, and return its path."""
    output_dir = tmp_path_factory.mktemp("corpus")
    rows = [*(CLEAN | TOXIC | JUNK | DUPLICATES).items(), *EDGE_CASE_DOCUMENTS]
    documents(spark, rows, clashing=True).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    label_rows = [(i, int(i not in JUNK), int(i in TOXIC)) for i, _ in rows] + [
        (100, None, None)
    ]
    labels_df = make_df(
        spark, "doc_id bigint, quality bigint, toxic bigint", label_rows
    )
    flipped_columns = {
        name: labels_df[name].bitwiseXOR(is_held_out(name).cast("int"))
        for name in ("quality", "toxic")
    }
    labels_df.withColumns(flipped_columns).write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def test_drops_toxic_junk_and_duplicate_documents_and_packs_clean_ones_once(
    spark, data_dir
):
    packed_counts = collect_row_counts(
        corpus_pipeline.run(spark, data_dir).filter("start = 0").select("doc_id")
    )
    assert {
        i: count for (i,), count in packed_counts.items() if i in range(100, 600)
    } == dict.fromkeys(CLEAN, 1)
    assert (packed_counts[(5,)], packed_counts[(6,)]) == (1, 0)


def test_deduplication_removes_only_duplicate_edge_case_rows(spark, data_dir, odd_docs):
    deduplicated_df = corpus_pipeline.remove_near_duplicates(spark, odd_docs, data_dir)
    assert deduplicated_df.columns == odd_docs.columns
    assert sorted(
        row[0]
        for row in (
            collect_row_counts(odd_docs) - collect_row_counts(deduplicated_df)
        ).elements()
    ) == [5, 6]


def test_every_stage_handles_empty_input(spark, data_dir, no_docs):
    *filtered_dfs, packed_df = (
        stage(spark, no_docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert [(df.columns, df.collect()) for df in filtered_dfs] == [
        (no_docs.columns, [])
    ] * 3
    assert packed_df.collect() == []


def test_pipeline_returns_no_rows_for_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        Corpus(spark, data_dir).table(name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_labels_do_not_affect_scores(spark, data_dir, tmp_path, query, label):
    corpus = Corpus(spark, data_dir)
    labels_df = corpus.table("labels")
    flipped_df = labels_df.withColumn(
        label, labels_df[label].bitwiseXOR(is_held_out(label).cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    corpus.documents().write.parquet(f"{tmp_path}/documents.parquet")
    scores_before, scores_after = (
        collect_by_key(
            query(spark, input_dir).filter("doc_id > 5").select("doc_id", "score")
        )
        for input_dir in (data_dir, str(tmp_path))
    )
    assert scores_after == pytest.approx(scores_before)
