from itertools import pairwise

import numpy as np
import pytest
import regex

from kithgraph.llm import queries, rule_ensemble
from kithgraph.llm.corpus import Corpus
from kithgraph.llm.examples import sample_examples
from kithgraph.llm.quality import filter_by_quality, score_quality, train_quality
from kithgraph.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    fit_lasso_logistic,
)
from tests.helpers import read_table_rows
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_labels_df,
    get_physical_plan,
)

WORD_COUNT_MODEL = RuleEnsemble(-1.0, {(Condition("word_count", True, 10.5),): 3.0})


def test_sampling_is_bounded_keeps_minority_class_and_ignores_partitioning(spark):
    docs_df = documents(
        spark, [(i, f"text {i}") for i in range(500)] * 2 + [(None, "nameless")]
    )
    labels_df = create_labels_df(
        spark, [(i, int(i < 10)) for i in range(600)] + [(None, 1), (20, None), (3, 0)]
    )
    examples = sample_examples(docs_df, labels_df, 100).collect()
    assert len({row.doc_id for row in examples}) == len(examples) == 100
    assert sorted(row.doc_id for row in examples if row.label) == list(range(10))
    weights = {row.label: row.weight for row in examples}
    assert weights[0] / weights[1] == pytest.approx(490 / 90)
    assert sample_examples(docs_df, labels_df, 500).count() == 500
    assert sorted(
        sample_examples(docs_df.repartition(5), labels_df.repartition(2), 100).collect()
    ) == sorted(examples)


def test_lasso_converges_to_optimum_and_drops_uninformative_rules():
    rng = np.random.default_rng(1)
    rule_matches = rng.random((30, 2000)) < 0.3
    labels = 1.0 * (
        rng.random(2000)
        < 1 / (1 + np.exp(1 - 3.0 * rule_matches[0] + 2.0 * rule_matches[1]))
    )
    intercept, weights = fit_lasso_logistic(
        rule_matches, labels, np.ones(2000), np.full(30, 30.0)
    )
    gradients = rule_matches @ (
        1 / (1 + np.exp(-intercept - weights @ rule_matches)) - labels
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradients[:2] == pytest.approx([-30, 30], rel=0.03)
        and abs(gradients[2:]).max() < 30
    )


def test_lasso_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(rule_ensemble, "MAX_SWEEPS", 3)
    with pytest.raises(ArithmeticError):
        fit_lasso_logistic(
            np.eye(2, dtype=bool), np.array([0.0, 1.0]), np.ones(2), np.zeros(2)
        )


def test_ensemble_learns_conjunction_with_few_rules_and_scores_in_spark(spark):
    features = np.random.default_rng(2).random((4, 3000))
    labels = (features[0] > 0.6) & (features[1] <= 0.5)
    model = fit_rule_ensemble(
        dict(zip("abcd", features[:, :2000])),
        labels[:2000],
        np.ones(2000),
        trees=40,
        penalty=0.05,
    )
    assert len(model.weights) <= 12
    assert "a > 0.6" in str(model) or "a > 0.59" in str(model)

    held_out_df = spark.createDataFrame(
        features[:, 2000:].T.tolist(), list("abcd")
    ).selectExpr("struct(*) AS measures")
    scores = np.array(
        [score for (score,) in held_out_df.select(model.score("measures")).collect()]
    )
    assert ((scores >= 0.5) == labels[2000:]).mean() > 0.99


def test_computes_statistics_for_short_text(spark):
    stats = (
        score_quality(
            documents(spark, [(1, "Ab ab ab.\n#1 word word\n#1 word word")]),
            WORD_COUNT_MODEL,
        )
        .first()
        .statistics
    )
    assert (stats.word_count, stats.words_per_line) == (9, 3)
    assert (stats.capital_share, stats.digit_share, stats.symbol_share) == (
        1 / 35,
        2 / 35,
        2 / 35,
    )
    assert (
        stats.stutter_share,
        stats.repeated_triple_share,
        stats.repeated_line_share,
    ) == (2 / 9, 1 / 9, 1 / 3)


def reference_statistics(text: str) -> dict[str, float]:
    def duplicate_ratio(items: list) -> float:
        return 1 - len(set(items)) / len(items)

    words = plain.split_words(text)
    lines = [line for line in text.split("\n") if line]
    char_classes = {
        "capital": r"\p{Lu}",
        "digit": r"\p{N}",
        "symbol": r"[\p{S}#%&*@_\\]",
        "punctuation": r"\p{P}",
    }
    return {
        f"{name}_share": len(regex.findall(pattern, text)) / len(text)
        for name, pattern in char_classes.items()
    } | {
        "word_count": len(words),
        "characters_per_word": len(text) / len(words),
        "words_per_line": len(words) / len(lines),
        "full_stops_per_word": text.count(".") / len(words),
        "short_word_share": sum(len(word.encode()) <= 3 for word in words) / len(words),
        "stutter_share": sum(word == next_word for word, next_word in pairwise(words))
        / len(words),
        "repeated_word_share": duplicate_ratio(words),
        "repeated_triple_share": duplicate_ratio(
            [tuple(words[i : i + 3]) for i in range(len(words))]
        ),
        "repeated_line_share": duplicate_ratio(lines),
    }


def test_scores_match_rules_applied_to_reference_statistics(spark, corpus_dir):
    corpus = Corpus(spark, corpus_dir)
    model = corpus.quality_model()
    for row in score_quality(corpus.documents(), model).collect():
        stats = reference_statistics(row.text)
        assert row.statistics.asDict() == pytest.approx(stats)
        matched_rules = (
            rule
            for rule in model.weights
            if all(
                (stats[name] > threshold) == above for name, above, threshold in rule
            )
        )
        assert row.quality == pytest.approx(
            1
            / (
                1
                + np.exp(-model.intercept - sum(map(model.weights.get, matched_rules)))
            )
        )


def test_edge_case_rows_are_scored_in_jvm_and_left_unchanged(odd_docs):
    rows = score_quality(odd_docs, WORD_COUNT_MODEL).collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_DOCUMENTS
    assert rows[0].quality == rows[1].quality and set(rows[0].statistics) == {0}

    filtered_df = filter_by_quality(odd_docs, WORD_COUNT_MODEL)
    assert filtered_df.columns == odd_docs.columns
    assert [(row.doc_id, row.quality) for row in filtered_df.collect()] == [
        (i, "extra") for i in (5, 5, 6, None, 7)
    ]
    plan = get_physical_plan(filtered_df)
    assert (
        "Python" not in plan and "Exchange" not in plan and plan.count("xxhash64") == 1
    )


def test_score_is_constant_for_empty_or_single_class_labels(spark, odd_docs, no_docs):
    assert train_quality(no_docs, create_labels_df(spark, [])) == RuleEnsemble(0.0, {})
    single_class_model = train_quality(
        odd_docs, create_labels_df(spark, [(1, 1), (5, 1), (7, 1), (4, None)])
    )
    assert single_class_model.intercept > 0 and not single_class_model.weights
    assert filter_by_quality(no_docs, single_class_model).collect() == []


def test_per_class_recall_on_held_out_sample_documents(spark, corpus_dir):
    labels = {
        doc_id: quality for doc_id, quality, _ in read_table_rows(corpus_dir, "labels")
    }
    rows = queries.quality_scores(spark, corpus_dir).collect()
    assert len(rows) == len(read_table_rows(corpus_dir, "documents"))
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and labels.get(row.doc_id) == label
                ]
            )
            > 0.9
        )
