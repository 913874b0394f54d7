"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage and gives Spark accurate size
statistics, so later joins broadcast it only if it is actually small.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kithgraph.plans.loops import bind_to_session
from kithgraph.plans.sizing import has_small_inputs, is_plain_scan
from kithgraph.sources import files


def _make_unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex}"


_folder_name = ContextVar("scratch_folder_name", default=_make_unique_name("kithgraph"))


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kithgraph-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch folder under the shared checkpoint directory."""
    return (
        f"{_get_checkpoint_root(spark)}/{_folder_name.get()}/{_make_unique_name(label)}"
    )


def _delete_scratch_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch folder that this module created earlier in the same run."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder within the block and delete it on exit.

    Write results out before leaving the block: DataFrames created inside are not valid afterwards.
    """
    root = _get_checkpoint_root(spark)
    name = _make_unique_name("kithgraph")
    token = _folder_name.set(name)
    try:
        yield
    finally:
        _folder_name.reset(token)
        _delete_scratch_folder(spark, f"{root}/{name}")


def _write(
    rows: DataFrame, path: str, metrics: dict[str, str]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
        )
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized_df, observation.get if metrics else {}


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a scratch table and return a DataFrame that scans it."""
    return measure(rows)[0]


def measure(rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the given SQL aggregates in the same pass."""
    return _write(rows, make_scratch_path(rows.sparkSession, "table"), metrics)


def share(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for reuse, unless the inputs are small enough that recomputing is cheaper."""
    return rows if has_small_inputs(rows) else materialize(rows)


def prepare_for_sampling(rows: DataFrame) -> DataFrame:
    """Materialize `rows` ahead of a sampling pass. Small inputs and plain scans are recomputed instead."""
    return rows if has_small_inputs(rows) or is_plain_scan(rows) else materialize(rows)


class LoopState:
    """Checkpointed state of an iterative job. Each checkpoint deletes the previous one unless `keep_all` is set.

    Iterations run with the configuration of `session`, if provided.
    """

    def __init__(
        self,
        rows: DataFrame,
        keep_all: bool = False,
        session: SparkSession | None = None,
    ):
        self.rows = rows
        self._session = session
        self._keep_all = keep_all
        self._paths = []

    def advance(self, rows: DataFrame, **metrics: str) -> dict:
        """Checkpoint `rows` as the next state and return the values of the given SQL aggregates."""
        spark = rows.sparkSession
        path = make_scratch_path(spark, "step")
        materialized_df, metric_values = _write(
            bind_to_session(rows, self._session or spark), path, metrics
        )
        self.rows = bind_to_session(materialized_df, spark)
        if not self._keep_all:
            self.discard()
        self._paths.append(path)
        return metric_values

    def discard(self) -> None:
        """Delete all checkpoints that this loop has written so far."""
        while self._paths:
            _delete_scratch_folder(self.rows.sparkSession, self._paths.pop())
