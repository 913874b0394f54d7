"""Score text quality entirely in the JVM, using learned rules over simple text statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.evaluation import evaluate_once
from kithgraph.llm.examples import sample_examples
from kithgraph.llm.frames import bind_once, sanitized_text
from kithgraph.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble


def _share(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1))


def _duplicate_ratio(items: Column) -> Column:
    return _share(F.size(items) - F.size(F.array_distinct(items)), F.size(items))


def _build_statistics_struct(parts: Column) -> Column:
    words = parts["words"]
    lines = parts["lines"]
    char_count = parts["characters"]
    word_count = F.size(words)

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(parts["marks"], f"[^{char_class}]+", ""))

    trigram_hashes = F.transform(
        words,
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )
    features = {
        "word_count": word_count,
        "characters_per_word": _share(char_count, word_count),
        "words_per_line": _share(word_count, F.size(lines)),
        "capital_share": _share(count_chars(r"\p{Lu}"), char_count),
        "digit_share": _share(count_chars(r"\p{N}"), char_count),
        "symbol_share": _share(count_chars(r"\p{S}#%&*@_\\"), char_count),
        "punctuation_share": _share(count_chars(r"\p{P}"), char_count),
        "full_stops_per_word": _share(count_chars(".。"), word_count),
        "short_word_share": _share(
            F.size(F.filter(words, lambda word: F.octet_length(word) <= 3)), word_count
        ),
        "stutter_share": _share(
            F.size(F.filter(words, lambda word, i: word == F.get(words, i + 1))),
            word_count,
        ),
        "repeated_word_share": _duplicate_ratio(words),
        "repeated_triple_share": bind_once(trigram_hashes, _duplicate_ratio),
        "repeated_line_share": _duplicate_ratio(lines),
    }
    return F.struct(
        *(value.cast("double").alias(name) for name, value in features.items())
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of language-independent statistics for the full, non-null text. All are 0 for empty text."""
    parts = F.struct(
        F.length(text).alias("characters"),
        F.array_remove(F.split(text, r"\s+"), "").alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        # Most characters are lowercase letters or spaces, so stripping them makes each later count cheap.
        F.regexp_replace(text, r"[a-z \p{Ll}]+", "").alias("marks"),
    )
    return bind_once(parts, _build_statistics_struct)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    trees: int = 40,
    penalty: float = 0.005,
) -> RuleEnsemble:
    """Train a rule ensemble on at most `max_examples` labelled documents.

    `labels` has columns (doc_id, label), where 1 means high quality. Only the sampled examples'
    statistics are collected to the driver. A higher `penalty` selects fewer rules. With no labels,
    every text scores 0.5 and therefore passes the default filter.
    """
    examples = sample_examples(docs, labels, max_examples).withColumn(
        "statistics", text_statistics(F.col("text"))
    )
    table = examples.drop("text").toArrow().sort_by("doc_id")
    statistics = table["statistics"].combine_chunks()
    columns = {
        field.name: statistics.field(field.name).to_numpy() for field in statistics.type
    }
    return fit_rule_ensemble(
        columns, table["label"].to_numpy(), table["weight"].to_numpy(), trees, penalty
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add `statistics` for the full text and `quality`, the probability that it is high quality.

    No shuffle is needed. Null text is scored as an empty string. All rows are preserved, including
    duplicates, and empty input gives empty output.
    """
    with_statistics = docs.withColumn(
        "statistics", evaluate_once(text_statistics(sanitized_text()))
    )
    return with_statistics.withColumn("quality", model.score("statistics"))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Return the unmodified rows whose quality score is at least `threshold`."""
    scored = score_quality(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("quality") >= threshold).select("row.*")
