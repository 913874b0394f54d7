"""Size checks for choosing between a plain plan and a skew-aware one."""

import re

from pyspark.sql import DataFrame

from kithgraph.settings import SMALL_INPUT_BYTES


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is the size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, allowance: int = 0) -> bool:
    """Return whether auto-broadcast is enabled and `df` fits within its threshold or `allowance` bytes."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimate_size_bytes(df) <= max(threshold, allowance)


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether every input of the plan is small enough that key skew cannot overload a task."""
    threshold = SMALL_INPUT_BYTES.get(df.sparkSession)
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        int(leaves.apply(i).stats().sizeInBytes()) <= threshold
        for i in range(leaves.size())
    )


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the optimized plan contains no join, aggregation or window."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return not re.search(r"^[ :+-]*(Join|Aggregate|Window) ", plan, re.MULTILINE)
