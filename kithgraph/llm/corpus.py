"""Read the tables in a corpus directory and train the models used by the built-in jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.llm.language import LanguageModel, train_language_model
from kithgraph.llm.quality import train_quality
from kithgraph.llm.rule_ensemble import RuleEnsemble
from kithgraph.llm.toxicity import ToxicityModel, train_toxicity

# Maps each label column to (number of folds, fold held out for evaluation).
HELD_OUT_FOLDS = {"quality": (3, 1), "toxic": (5, 0), "lang": (5, 0)}


def is_held_out(label_col: str) -> Column:
    num_folds, held_out_fold = HELD_OUT_FOLDS[label_col]
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == held_out_fold).alias(
        "held_out"
    )


class Corpus:
    """A directory of Parquet tables, each named `<name>.parquet`.

    The tables are documents (doc_id, text, lang, source), labels (doc_id, quality, toxic), embeddings
    (vec_id, embedding), pages (page_id, url, html) and conversations (conv_id, turn, role, text).
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def documents(self) -> DataFrame:
        return self.table("documents")

    def _training_labels(self, table_name: str, label_col: str) -> DataFrame:
        return (
            self.table(table_name)
            .filter(~is_held_out(label_col))
            .select("doc_id", F.col(label_col).alias("label"))
        )

    def quality_model(self) -> RuleEnsemble:
        return train_quality(
            self.documents(), self._training_labels("labels", "quality")
        )

    def toxicity_model(self) -> ToxicityModel:
        return train_toxicity(
            self.documents(), self._training_labels("labels", "toxic")
        )

    def language_model(self) -> LanguageModel:
        return train_language_model(
            self.documents(), self._training_labels("documents", "lang")
        )
