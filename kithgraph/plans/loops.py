"""Isolated Spark sessions for loops that run the same query plan in every iteration."""

import math

from pyspark.sql import DataFrame, SparkSession

from kithgraph.settings import SHUFFLE_PARTITIONS

# Number of iterations run as one job between checkpoints, and therefore the most lost on failure.
STEPS_PER_CHECKPOINT = 8

_MIN_BYTES_PER_TASK = 128 << 10
_TARGET_BYTES_PER_TASK = 4 << 20


def clone_session_without_aqe(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Clone the session with adaptive query execution disabled and shuffle partitions sized for the input.

    Replanning after every stage has no benefit in a fixed-plan loop and doubles the runtime of a short
    iteration. The caller's session and any other jobs using it are unaffected.
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(input_bytes / _MIN_BYTES_PER_TASK),
    )
    target_partitions = max(
        2, usable_cores, math.ceil(input_bytes / _TARGET_BYTES_PER_TASK)
    )
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set("spark.sql.adaptive.enabled", "false")
    cloned_session.conf.set("spark.sql.codegen.useIdInClassName", "false")
    cloned_session.conf.set(
        SHUFFLE_PARTITIONS.key, min(target_partitions, SHUFFLE_PARTITIONS.get(spark))
    )
    return cloned_session


def clone_session_with_shuffle_cleanup(spark: SparkSession) -> SparkSession:
    """Clone the session and configure it to delete each job's shuffle files as soon as the job ends.

    Otherwise the files accumulate across iterations until garbage collection triggers their cleanup.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
    return cloned_session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind a DataFrame to `session` so it executes with that session's configuration."""
    if df.sparkSession is session:
        return df
    dataset_companion = getattr(
        getattr(session._jvm.org.apache.spark.sql.classic, "Dataset$"), "MODULE$"
    )
    return DataFrame(
        dataset_companion.ofRows(
            session._jsparkSession, df._jdf.queryExecution().analyzed()
        ),
        session,
    )
