"""Predefined corpus queries. Each takes (spark, data_dir) and reports on a full table in that directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.llm import bpe
from kithgraph.llm.corpus import Corpus, is_held_out
from kithgraph.llm.fingerprints import (
    add_fingerprints,
    format_fingerprint,
    fingerprint_similarity,
)
from kithgraph.llm.language import identify_language
from kithgraph.llm.mixing import plan_mix, assign_cyclic_weights
from kithgraph.llm.near_duplicates import Similarity, find_near_duplicates
from kithgraph.llm.neighbours import build_index, find_nearest_neighbours
from kithgraph.llm.packing import pack_documents, explode_pieces
from kithgraph.llm.periodic_runs import find_runs, strongest_run
from kithgraph.llm.quality import score_quality
from kithgraph.llm.sharding import plan_shards
from kithgraph.llm.successors import with_successors
from kithgraph.llm.toxicity import score_toxicity
from kithgraph.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from kithgraph.llm.vocabularies import resolve_vocabulary_path

PACKING_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def pack_into_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences and return one row per piece, with its `ids` and their checksum."""
    sequences = pack_documents(
        docs,
        resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_into_pieces(Corpus(spark, data_dir).documents(), tokenizer_dir).drop(
        "ids"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using rules trained on the quality labels."""
    corpus = Corpus(spark, data_dir)
    scored = score_quality(corpus.documents(), corpus.quality_model())
    return scored.select(
        "doc_id",
        is_held_out("quality"),
        F.expr("quality AS score"),
        F.expr("int(quality >= 0.5) AS predicted"),
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i : i + 2], ' '))
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicates(
        Corpus(spark, data_dir).documents(), Similarity(width=3, threshold=0.85)
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of the token IDs and the decoded text."""
    vocabulary = bpe.load_vocabulary(
        spark, resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return bpe.round_trip(Corpus(spark, data_dir).documents(), vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def similar_vectors(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """Return the five nearest neighbours among all embeddings for each vector whose ID is divisible by `every`."""
    vectors = Corpus(spark, data_dir).table("embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % every == 0), count=5
    )


def shard_layout(spark: SparkSession, data_dir: str, num_shards: int = 24) -> DataFrame:
    """Return each document's position in shards of equal byte size, clustered by language, source and size."""
    docs = (
        Corpus(spark, data_dir).documents().select("doc_id", "text", "lang", "source")
    )
    with_checksums = docs.withColumn("text_crc32", F.expr("crc32(coalesce(text, ''))"))
    return plan_shards(
        with_checksums, ["lang", "source"], shards=num_shards
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(null) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and offending sentences, using a model trained on toxic labels."""
    corpus = Corpus(spark, data_dir)
    scored = score_toxicity(corpus.documents(), corpus.toxicity_model())
    predicted = F.expr("int(toxicity >= 0.5) AS predicted")
    return scored.select(
        "doc_id",
        is_held_out("toxic"),
        F.expr("toxicity AS score"),
        predicted,
        "offending",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone and flag ambiguous predictions."""
    corpus = Corpus(spark, data_dir)
    predictions = identify_language(corpus.documents(), corpus.language_model())
    return predictions.select(
        "doc_id",
        is_held_out("lang"),
        F.expr("language AS lang_pred"),
        F.expr("language_score AS score"),
        "ambiguous",
    )


def fingerprint_report(
    docs: DataFrame, edit: Callable[[Column, Column], Column]
) -> DataFrame:
    """Report each document's fingerprint similarity to `edit(text, next_text)` and to the next document.

    Rows are paired by `with_successors`: all rows are preserved, null text is treated as empty, and
    other columns are ignored.
    """
    paired = with_successors(docs, add_fingerprints).withColumnRenamed(
        "marks", "own_marks"
    )
    column_updates = {
        "n_chars": F.length("text").cast("bigint"),
        "text": edit(F.col("text"), F.col("next_text")),
    }
    original_fingerprint, edited_fingerprint, next_fingerprint = map(
        F.col, ("own_marks", "marks", "next_marks")
    )
    return add_fingerprints(paired.withColumns(column_updates)).select(
        "doc_id",
        "n_chars",
        F.sha2("text", 256).alias("edited_sha256"),
        format_fingerprint(original_fingerprint).alias("fingerprint"),
        format_fingerprint(edited_fingerprint).alias("edited_fingerprint"),
        fingerprint_similarity(original_fingerprint, edited_fingerprint).alias(
            "near_edited"
        ),
        fingerprint_similarity(original_fingerprint, next_fingerprint).alias(
            "near_next"
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the URL rules, falling back to the host link graph."""
    return classify_urls(Corpus(spark, data_dir).table("pages"), URL_RULES)


SOURCE_MIX_SQL = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
           md5(concat_ws(':', 0, doc_id, coalesce(text, ''))) AS draw
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, 3::DOUBLE * source_size AS cap,
           [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3]::DOUBLE AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT 0::DOUBLE AS level
    UNION
    SELECT (sum(source_size) - sum(if(weight * level > cap, cap, 0))) / sum(weight) FILTER (weight * level <= cap)
    FROM levels, sources GROUP BY level
), queued AS (
    SELECT doc_id, size, source_size, sized.source, least(cap, weight * level) AS target,
           if(source_size = 0, 0, floor(target / source_size))::BIGINT AS epochs,
           sum(size) OVER (PARTITION BY sized.source ORDER BY draw)
               - sum(size) OVER (PARTITION BY sized.source, draw) / 2 AS middle
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source,
         (SELECT max(level) AS level FROM levels)
), drawn AS (
    SELECT *, epochs + (middle < target - epochs * source_size)::INT AS copies FROM queued
)
SELECT doc_id, size, source_size, target, size * copies AS taken, copies, source FROM drawn
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix with cyclic source weights 5, 2, 1."""
    docs = Corpus(spark, data_dir).documents()
    return plan_mix(
        docs, assign_cyclic_weights(docs, [5, 2, 1]), max_epochs=3
    ).allotments()


def compute_run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, highest-exponent run, and digests of its runs and collapsed text."""
    with_runs = find_runs(docs.select("doc_id", "text")).withColumn(
        "best", strongest_run(F.col("runs"))
    )
    run_lines_sql = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return with_runs.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "best.*",
        "1000 * best.length div best.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
