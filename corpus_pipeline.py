"""Turn raw documents into packed training sequences: filter by toxicity and quality, deduplicate, then pack.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the corpus tables. The classifiers are trained
on that directory's labelled documents and applied to `docs`. The filters return retained rows unchanged;
see the underlying operators for how nulls, duplicates, extra columns and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.llm.corpus import Corpus
from kithgraph.llm.near_duplicates import Similarity, drop_near_duplicates
from kithgraph.llm.quality import filter_by_quality
from kithgraph.llm.queries import pack_into_pieces
from kithgraph.llm.toxicity import drop_toxic
from kithgraph.plans.scratch import LoopState


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose probability of containing a toxic sentence exceeds 0.5. Null and empty texts are kept."""
    return drop_toxic(docs, Corpus(spark, sf_dir).toxicity_model())


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model classifies as low quality. Null text is treated as empty."""
    return filter_by_quality(docs, Corpus(spark, sf_dir).quality_model())


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs, Similarity(width=5, threshold=0.8))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of a packed sequence, with its token ids. Null text yields only the end token."""
    return pack_into_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage reads the previous stage's Parquet output."""
    corpus = LoopState(Corpus(spark, sf_dir).documents())
    for _, stage in STAGES:
        corpus.advance(stage(spark, corpus.rows, sf_dir))
    return corpus.rows
