"""Recommended Spark settings for these jobs. They affect performance only, not results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Without this, Spark averages shuffle block sizes above 2000 partitions and cannot detect skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_RUNTIME_SETTINGS = {
    # Use AQE skew join optimization as a fallback for the library's own salting.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ids compress well and lists explode into many rows, so even 1 MB of input is worth parallelizing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "512k",
    # Let stages with identical generated code reuse one compiled, JIT-warmed class.
    "spark.sql.codegen.useIdInClassName": "false",
    # Late rows are never dropped, so streaming state is unbounded. Keep it on disk with changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def recommended_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the recommended runtime settings that are not already set on the session."""
    unset_keys = [key for key in _RUNTIME_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _RUNTIME_SETTINGS[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_session(
    name: str = "kithgraph", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, unless overridden by the caller or the cluster."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**_STARTUP_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
    for key, value in _RUNTIME_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark
