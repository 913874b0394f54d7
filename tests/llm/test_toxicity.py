import random
import re

import numpy as np
import pyarrow as pa
import pytest

from kithgraph.llm import characters, queries, toxicity
from kithgraph.llm.examples import downweight_duplicates, sample_examples
from kithgraph.llm.noisy_or import (
    EVEN_ODDS_WEIGHT,
    MAX_LOCAL_CUE_OCCURRENCES,
    fit_noisy_or,
)
from kithgraph.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.helpers import collect_by_key, session_settings, read_table_rows
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    create_labels_df,
    get_physical_plan,
    generate_text,
    generate_chunk_boundary_texts,
    measure_peak_memory_mb,
)

# Synthetic insults for the tests: one stem with several suffixes.
INSULTS = ["grubbo", "grubbins", "grubbster", "grubbly"]

COUNT_INPUT_COLUMNS = ["text", "label", "share"]
CUE_COUNTS_SCHEMA = pa.schema(
    {"cue": pa.int64(), "toxic": pa.float64(), "uses": pa.float64()}
)


@pytest.fixture(scope="module")
def model(spark):
    texts = {i: generate_text(i, 40 + i % 50) for i in range(100, 300)}
    toxic = {
        i: f"{texts[i]} You {INSULTS[i // 5 % 4]} {generate_text(-i, 20)}"
        for i in texts
        if i % 5 == 0
    }
    clean = {
        i: f"{text} You {generate_text(-i, 20)}"
        for i, text in texts.items()
        if i not in toxic
    }
    docs_df = documents(
        spark, [*toxic.items(), *clean.items(), *EDGE_CASE_DOCUMENTS], clashing=True
    )
    labels = (
        [(i, int(i in toxic)) for i in texts]
        + [(doc_id, 0) for doc_id, _ in EDGE_CASE_DOCUMENTS]
        + [(2, 1)]
    )
    return train_toxicity(docs_df, create_labels_df(spark, labels))


def score_texts(spark, model, *texts, threshold=0.5):
    return score_toxicity(
        documents(spark, list(enumerate(texts))), model, threshold
    ).collect()


def test_locates_offending_sentences_with_unseen_inflections(spark, model):
    text = "İ 🙂 fine.  What a GRUBBERINO! Calm 3.5 seas\n\ngrubbo"
    (row,) = score_texts(spark, model, text)
    assert [span.sentence for span in row.offending] == ["What a GRUBBERINO!", "grubbo"]
    assert all(text[span.start : span.end] == span.sentence for span in row.offending)


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    (row,) = score_texts(spark, model, "A grubbo. Quiet. More grubbins.", threshold=0)
    clean_prob = np.exp(-model.leak) * np.prod(
        [1 - span.score for span in row.offending]
    )
    assert len(row.offending) == 2 and 1 - row.toxicity == pytest.approx(
        clean_prob, rel=1e-3
    )


def test_long_text_is_flagged_only_when_toxic_sentence_is_appended(spark, model):
    clean, toxic = score_texts(
        spark,
        model,
        generate_text(1, 50_000),
        generate_text(1, 50_000) + " Go away, grubbo.",
    )
    assert clean.toxicity < 0.5 < toxic.toxicity
    assert (clean.offending, [span.sentence for span in toxic.offending]) == (
        [],
        ["Go away, grubbo."],
    )


def test_toxic_near_duplicates_do_not_mask_other_insults_or_flag_benign_words(spark):
    rng = random.Random(0)
    benign_text = generate_text(0, 800, letters="abcdefhiklmnoprstuv")
    examples = [(f"{generate_text(i, 60)} You too.", 0) for i in range(1, 200)]
    examples += [
        (f"{generate_text(i, 60)} You {INSULTS[i % 4]}.", 1) for i in range(200, 240)
    ]
    examples += [
        (f"{apply_random_edits(benign_text, i % 3, rng)} You wuzzock.", 1)
        for i in range(120)
    ]
    texts, labels = (list(enumerate(column)) for column in zip(*examples))
    model = train_toxicity(documents(spark, texts), create_labels_df(spark, labels))
    insult_row, benign_row = score_texts(spark, model, "Such a grubbster.", benign_text)
    assert benign_row.toxicity < 0.5 < insult_row.toxicity


def cue_hash(letters: str) -> int:
    return plain.to_signed_int64(
        sum(ord(letter) * toxicity._HASH_BASE**i for i, letter in enumerate(letters, 1))
    )


def weight_to_probability(weight: float) -> float:
    return 1 - (1 + np.exp(-EVEN_ODDS_WEIGHT)) / (1 + np.exp(weight - EVEN_ODDS_WEIGHT))


def test_scores_and_sentences_match_reference_noisy_or(spark, corpus_dir):
    stem_weights = {"thth": 0.4, "anst": 2.5, "ément": 3.0}
    word_weights = {"the": 0.1, "und": 1.5}
    cues = [*map(cue_hash, stem_weights), *(~cue_hash(word) for word in word_weights)]
    model = ToxicityModel(
        np.array(cues), np.array([*stem_weights.values(), *word_weights.values()]), 0.01
    )

    def get_weight(word: str) -> float:
        return word_weights.get(word, 0) + sum(
            value for stem, value in stem_weights.items() if word.startswith(stem)
        )

    for row in score_toxicity(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), model
    ).collect():
        sentences = [
            sentence.strip()
            for sentence in re.split(r"(?<=[.!?…])(?=\s)|[\n\r]", row.text)
        ]
        probs = [
            weight_to_probability(
                sum(map(get_weight, re.findall(r"[^\W_]+", sentence.lower())))
            )
            for sentence in sentences
        ]
        assert row.toxicity == pytest.approx(
            1 - np.exp(-0.01) * np.prod(np.subtract(1, probs))
        )
        threshold = min(0.5, max(probs)) if row.toxicity >= 0.5 else 2
        required, allowed = (
            {s for s, prob in zip(sentences, probs) if prob > threshold + eps}
            for eps in (1e-9, -1e-9)
        )
        assert required <= {
            span.sentence for span in row.offending
        } <= allowed and bool(row.offending) == bool(allowed)


def test_fit_minimizes_reference_loss_and_local_matches_distributed(spark):
    rng = random.Random(0)
    bags = [
        [rng.sample(range(4), rng.randint(1, 2)) for _ in range(rng.randrange(3))]
        for _ in range(300)
    ]
    labels = [
        int(rng.random() < (0.8 if any(0 in cues for cues in bag) else 0.05))
        for bag in bags
    ]
    flat_bags = [
        [cue for first, *rest in bag for cue in (~first, *rest)] for bag in bags
    ]
    schema = "doc_id bigint, label int, weight double, cues array<int>"
    penalties = np.ones(4)
    examples_df = spark.createDataFrame(
        [(i, labels[i], 1.0, flat_bags[i]) for i in range(300)], schema
    )

    def loss(values: np.ndarray) -> float:
        clean_probs = np.exp(-leak) * np.array(
            [
                np.prod([1 - weight_to_probability(values[cues].sum()) for cues in bag])
                for bag in bags
            ]
        )
        return (
            penalties @ values
            - np.log(np.where(labels, 1 - clean_probs, clean_probs)).sum()
        )

    weights, leak = fit_noisy_or(examples_df, penalties, 500)
    perturbations = np.vstack([np.eye(4), -np.eye(4)]) / 20
    assert weights.argmax() == 0 and all(
        loss(weights) <= loss(np.maximum(weights + delta, 0)) for delta in perturbations
    )
    local_fit = np.append(*fit_noisy_or(examples_df, penalties, 8))
    with session_settings(spark, {MAX_LOCAL_CUE_OCCURRENCES.key: 0}):
        assert np.append(*fit_noisy_or(examples_df, penalties, 8)) == pytest.approx(
            local_fit
        )


def test_learns_rare_insult_despite_thousands_of_more_frequent_cues(spark):
    rng = random.Random(0)
    toxic_words = (
        generate_text(0, 3000, letters="bcdfghkmpvwxz").replace(".", "").split()
    )
    examples = [(f"{generate_text(i, 2500)} You too.", 0) for i in range(1, 200)]
    examples += [
        (f"{'. '.join(rng.sample(toxic_words, 1500))}. You grubbo.", 1)
        for _ in range(40)
    ]
    examples += [(f"{generate_text(-i, 30)} You wuzzock.", 1) for i in range(1, 5)]
    texts, labels = (list(enumerate(column)) for column in zip(*examples))
    (row,) = score_texts(
        spark,
        train_toxicity(documents(spark, texts), create_labels_df(spark, labels)),
        "Wuzzock.",
    )
    assert row.toxicity > 0.5


def test_downweights_duplicates_without_dropping_examples(spark):
    texts = [generate_text(1, 200)] * 4 + [generate_text(2, 200)]
    examples_df = sample_examples(
        documents(spark, list(enumerate(texts))),
        create_labels_df(spark, enumerate([1, 1, 1, 0, 1])),
        9,
    )
    assert collect_by_key(
        downweight_duplicates(examples_df).select("doc_id", "share")
    ) == dict(enumerate([1 / 3] * 3 + [1, 1]))


@pytest.mark.parametrize("window_bytes", [301, 1000])
def test_window_size_does_not_affect_scores_sentences_or_training_counts(
    model, monkeypatch, window_bytes
):
    def compute_outputs(text: str) -> tuple:
        texts = pa.array([text])
        counts = pa.Table.from_batches(
            toxicity._count_cues(
                [pa.record_batch([texts, [1], [0.5]], COUNT_INPUT_COLUMNS)]
            ),
            CUE_COUNTS_SCHEMA,
        )
        totals = counts.group_by("cue").aggregate([("uses", "sum")]).sort_by("cue")
        return (
            model.judge(texts, 0.5).to_pylist(),
            toxicity._build_cue_bags(texts, model.cues).to_pylist(),
            totals,
        )

    expected = list(map(compute_outputs, generate_chunk_boundary_texts()))
    monkeypatch.setattr(characters, "WINDOW_BYTES", window_bytes)
    assert list(map(compute_outputs, generate_chunk_boundary_texts())) == expected


@pytest.mark.parametrize("stop", [".", ""], ids=["sentences", "one sentence"])
def test_scoring_50_mb_text_keeps_peak_memory_under_300_mb(model, stop):
    text = (
        f"{generate_text(1, 8200).replace('.', stop)} 🙂{stop} " * 1020
        + "Go away, grubbo."
    )
    (result,), peak_mb = measure_peak_memory_mb(
        lambda texts: model.judge(texts, 0.5), text
    )
    (span,) = result["offending"]
    assert len(text) > 50e6 and peak_mb < 300
    assert (span["start"].as_py(), span["end"].as_py()) == (
        len(text) - 16 if stop else 0,
        len(text),
    )


def test_drop_toxic_preserves_edge_case_rows_with_single_udf_pass(spark, model):
    docs_df = documents(
        spark,
        [*EDGE_CASE_DOCUMENTS, (None, "grubbo"), (11, "grubbo"), (11, "grubbo")],
        clashing=True,
    )
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.collect() == docs_df.collect()[:-3]
    )
    assert get_physical_plan(filtered_df).count(
        "EvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


def test_model_trained_on_empty_input_flags_nothing(spark, odd_docs, no_docs):
    empty_model = train_toxicity(no_docs, create_labels_df(spark, []))
    assert drop_toxic(odd_docs, empty_model).count() == len(EDGE_CASE_DOCUMENTS)
    assert score_toxicity(no_docs, empty_model).collect() == []


def test_per_class_recall_on_held_out_sample_documents(spark, sample_root):
    labels = {
        doc_id: toxic
        for doc_id, _, toxic in read_table_rows(sample_root / "sf0.1", "labels")
    }
    rows = (
        queries.toxicity_scores(spark, str(sample_root / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    for label, min_recall in ((0, 0.98), (1, 0.91)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if labels.get(row.doc_id) == label
                ]
            )
            > min_recall
        )
    assert all(bool(row.offending) == row.predicted for row in rows)
