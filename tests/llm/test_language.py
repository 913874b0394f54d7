import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from kithgraph.llm import characters, queries
from kithgraph.llm.corpus import is_held_out
from kithgraph.llm.language import (
    BUCKET_BITS,
    LanguageModel,
    build_codewords,
    identify_language,
    train_language_model,
)
from tests.helpers import collect_by_key, read_table_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_labels_df,
    generate_text,
    generate_chunk_boundary_texts,
    measure_peak_memory_mb,
)

ALPHABETS = [
    "aeilnorst",
    "aeikmpu",
    "äöbdgeh",
    "αβγδεο",
    "абвгео",
    "aocxyz",
    "eijqvw",
    "漢字文語かな",
]


@pytest.fixture(scope="module")
def model(spark):
    alphabet_by_id = {i: ALPHABETS[i % len(ALPHABETS)] for i in range(100, 260)}
    docs_df = documents(
        spark,
        [(i, generate_text(i, 40, alphabet)) for i, alphabet in alphabet_by_id.items()]
        + EDGE_CASE_DOCUMENTS,
        clashing=True,
    )
    return train_language_model(
        docs_df,
        create_labels_df(
            spark, [*alphabet_by_id.items(), (1, ALPHABETS[0]), (4, None)], "string"
        ),
    )


@pytest.mark.parametrize("languages, errors", [(2, 0), (4, 1), (6, 7), (7, 4), (60, 5)])
def test_decoding_corrects_bit_errors(languages, errors):
    codewords = build_codewords(languages)
    margins = 3 * codewords * np.where(np.arange(codewords.shape[1]) < errors, -1, 1)
    probabilities = LanguageModel(
        [], codewords, None, np.full(codewords.shape, 1 / codewords.shape[1])
    ).chances(margins)
    assert probabilities.argmax(axis=1).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits_per_language():
    codewords = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([[2.0, -3.0]])
    uniform_weights = np.full((2, 2), 0.5)
    reliability_weights = np.array([[0.9, 0.1], [0.5, 0.5]])
    assert [
        LanguageModel([], codewords, None, bit_weights).chances(margins).argmax()
        for bit_weights in (uniform_weights, reliability_weights)
    ] == [1, 0]


def test_classifies_unseen_texts_and_flags_mixed_or_unknown_languages(spark, model):
    texts = [generate_text(1, 20, alphabet) for alphabet in ALPHABETS]
    rows = identify_language(
        documents(spark, list(enumerate([*texts, texts[3] + texts[4], "שלום"]))), model
    ).collect()
    assert [(row.language, row.ambiguous) for row in rows[:-2]] == [
        (alphabet, False) for alphabet in ALPHABETS
    ]
    assert (
        rows[-2].language in ALPHABETS[3:5]
        and rows[-2].ambiguous
        and rows[-1].ambiguous
    )


def test_edge_case_rows_are_undetermined_only_without_letters(model, odd_docs):
    rows = identify_language(odd_docs, model).collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_DOCUMENTS
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.language != "und") == (0 < row.language_score <= 1) == has_letter
    assert len({round(row.language_score, 6) for row in rows[4:8]}) == 1


def get_ngram_bucket(ngram: str) -> int:
    hash_value = 0
    for char in ngram:
        hash_value = (hash_value ^ hash_value >> 15 ^ ord(char)) * 0x9E3779B1 % 2**32
    return hash_value >> 32 - BUCKET_BITS


def test_predictions_match_reference_implementation(spark, model):
    texts = [
        generate_text(i, 1 + i % 4, first + second)
        for i, (first, second) in enumerate(zip(ALPHABETS * 3, ALPHABETS[3:] * 5))
    ]
    for row in identify_language(
        documents(spark, list(enumerate(texts))), model
    ).collect():
        words = [
            f"\x01{word}\x01"
            for word in regex.findall(r"[\p{L}\p{M}]+", row.text.lower())
        ]
        ngrams = (
            word[start : start + size]
            for word in words
            for size in range(1, 5)
            for start in range(len(word) - size + 1)
        )
        counts = Counter(get_ngram_bucket(ngram) for ngram in ngrams if ngram != "\x01")
        margins = sum(
            (count / counts.total()) ** 0.5 * model.weights[bucket]
            for bucket, count in counts.items()
        )
        losses = [
            bit_weights @ np.log1p(np.exp(-codeword * margins))
            for codeword, bit_weights in zip(model.code, model.trust)
        ]
        probabilities = np.sort(
            np.exp(-2 * np.array(losses)) / np.exp(-2 * np.array(losses)).sum()
        )
        assert (row.language, row.ambiguous) == (
            model.languages[np.argmin(losses)],
            probabilities[-1] - probabilities[-2] < 0.5,
        )
        assert row.language_score == pytest.approx(probabilities[-1], rel=1e-4)


@pytest.mark.parametrize("window_bytes", [301, 1000])
def test_chunking_does_not_change_predictions_or_scores(
    model, monkeypatch, window_bytes
):
    expected = [
        model.identify(pa.array([text]), 0.5)
        for text in generate_chunk_boundary_texts()
    ]
    monkeypatch.setattr(characters, "WINDOW_BYTES", window_bytes)
    assert [
        model.identify(pa.array([text]), 0.5)
        for text in generate_chunk_boundary_texts()
    ] == expected


def test_50_mb_text_is_classified_in_full_using_under_300_mb(model):
    text = (
        f"{generate_text(1, 8000)} " * 20
        + f"{generate_text(1, 8000, ALPHABETS[3])} " * 560
    )
    (prediction,), peak_mb = measure_peak_memory_mb(
        lambda texts: model.identify(texts, 0.5), text
    )
    assert (
        len(text.encode()) > 50e6
        and peak_mb < 300
        and prediction["language"].as_py() == ALPHABETS[3]
    )


def test_handles_models_trained_on_zero_or_one_language(spark, odd_docs, no_docs):
    empty_model = train_language_model(no_docs, create_labels_df(spark, [], "string"))
    assert {
        (row.language, row.language_score)
        for row in identify_language(odd_docs, empty_model).collect()
    } == {("und", 0)}
    single_language_model = train_language_model(
        odd_docs, create_labels_df(spark, [(5, "xx")], "string")
    )
    assert {
        row.language
        for row in identify_language(odd_docs, single_language_model).collect()
    } == {"und", "xx"}
    assert identify_language(no_docs, single_language_model).collect() == []


def test_predicts_held_out_languages_without_label_leakage(spark, corpus_dir, tmp_path):
    true_labels = {
        doc_id: lang for doc_id, _, lang, *_ in read_table_rows(corpus_dir, "documents")
    }
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs_df = docs_df.withColumn(
        "lang", F.when(is_held_out("lang"), "hidden").otherwise(docs_df.lang)
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    predictions = collect_by_key(queries.document_languages(spark, str(tmp_path)))
    assert {i: row[0] for i, row in predictions.items()} == {
        i: zlib.crc32(str(i).encode()) % 5 == 0 for i in true_labels
    }
    assert (
        np.mean(
            [
                lang == true_labels[i]
                for i, (held_out, lang, *_) in predictions.items()
                if held_out
            ]
        )
        > 0.97
    )
