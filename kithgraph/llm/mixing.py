"""Mix sources to target weights by capped water-filling, using only Spark expressions.

A word budget is allocated to sources in proportion to their weights. Each source is capped at
`max_epochs`, and any excess is redistributed to the others. A source is then read for as many full
epochs as fit its target, plus a final partial epoch that samples documents in a seeded random order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.llm.frames import sanitized_text
from kithgraph.plans.ordered import add_row_numbers
from kithgraph.plans.scratch import materialize, measure
from kithgraph.plans.skew import skew_join

# Wrapping the source in a struct makes the join key null-safe.
_ORIGIN_SQL = "named_struct('source', string(source)) AS origin"
# Sampling keys (`draw`) have 60 bits. Successive passes of the cutoff search leave this many bits unresolved.
_RADIX_SHIFTS = (60, 50, 36, 0)
_COPY_COUNT_SQL = "epochs + int(coalesce(draw <= last_draw, false))"


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace without building an array."""
    return F.length(
        F.regexp_replace(F.regexp_replace(text, r"\S+\s*", "x"), r"\s+", "")
    ).cast("bigint")


def _sampling_key(seed: int) -> Column:
    """Return a document's pseudorandom sort key, which is stable across partitioning and retries."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), "doc_id", sanitized_text()))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint").alias("draw")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `cycle` round-robin to sources in code point order, nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("nameless", F.isnull("source"))
    )
    ranked = add_row_numbers(sources, [], ["nameless", "source"], "rank")
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("rank") - 1) % len(cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def allocate_capped_budget(sources: DataFrame, budget: float) -> DataFrame:
    """Add `target` to a materialized DataFrame: each row's share of the budget by `weight`, limited to its `cap`.

    Each pass caps the rows over their limit and redistributes the remainder. A pass is a single
    aggregation, so this scales to any row count. If every row is capped, the remaining budget is unused.
    """
    prev_capped_count, budget_per_weight = -1, 0.0
    while True:
        is_capped = F.col("weight") * budget_per_weight > F.col("cap")
        capped_count, capped_total, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * budget_per_weight, "cap")
            )
        prev_capped_count = capped_count
        budget_per_weight = max(
            budget_per_weight, (budget - (capped_total or 0)) / uncapped_weight
        )


def _find_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return (origin, last_draw): the sampling key at which each source's cumulative size is closest to `rest`.

    Radix selection avoids sorting or collecting a source. Each pass buckets the sizes by the next bits
    of the sampling key, then narrows to the bucket where the cumulative size reaches `rest`.
    """
    buckets = targets.selectExpr("origin", "0L AS lot", "rest")
    for shift, next_shift in pairwise(_RADIX_SHIFTS):
        bucket_docs = skew_join(
            sizes.withColumn("lot", F.shiftright("draw", shift)),
            buckets.drop("size"),
            ["origin", "lot"],
        )
        sub_buckets = bucket_docs.groupBy(
            "origin", "rest", F.shiftright("draw", next_shift).alias("lot")
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("origin").orderBy("lot")
        ) - F.col("size")
        totals = sub_buckets.agg(F.sum("size").alias("size")).withColumn(
            "rest", F.col("rest") - preceding_size
        )
        buckets = materialize(totals.filter("rest > 0 AND rest <= size"))
    return buckets.selectExpr("origin", "lot - int(rest <= size / 2) AS last_draw")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that reads each source for `epochs` full epochs, plus a partial epoch up to `last_draw`."""

    quotas: DataFrame
    sizes: DataFrame
    seed: int

    def sources(self) -> DataFrame:
        """Return (source, weight, source_size, target, epochs), one row per source."""
        return self.quotas.select(
            "origin.source", "weight", "source_size", "target", "epochs"
        )

    def allotments(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, copies, source), one row per input row."""
        return skew_join(self.sizes, self.quotas, ["origin"]).selectExpr(
            *("doc_id", "size", "source_size", "target"),
            *(
                f"size * ({_COPY_COUNT_SQL}) AS taken",
                f"{_COPY_COUNT_SQL} AS copies",
                "origin.source",
            ),
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, repeating each of the planned `docs` once per zero-based `epoch` that includes it.

        All columns are preserved except an existing `epoch`. Texts are not shuffled if the quotas can be broadcast.
        """
        keyed = docs.select(
            F.struct("*").alias("row"), F.expr(_ORIGIN_SQL), _sampling_key(self.seed)
        )
        sampled = skew_join(keyed, self.quotas, ["origin"]).filter(
            f"{_COPY_COUNT_SQL} > 0"
        )
        repeated = sampled.selectExpr(
            "row", f"explode(sequence(0L, {_COPY_COUNT_SQL} - 1)) AS epoch"
        )
        return repeated.select(
            F.col("row").withField("epoch", F.col("epoch")).alias("row")
        ).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of (doc_id, source, text) by (source, weight), totalling `budget` words (default: the corpus size).

    Documents are sampled whole, at most ceil(`max_epochs`) times. A source deviates from its target by
    at most half its longest document. Rows with the same id and text are counted separately but sampled
    together. Null text counts as zero words; null ids and sources are valid values. Missing, non-positive
    and non-finite weights are ignored, and sources with no valid weight are excluded. Multiple weights for
    a source are summed. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < max_epochs < math.inf and 0 <= (budget or 0) < math.inf):
        raise ValueError(
            "max_epochs must be positive, the budget not negative, and both finite"
        )
    sized_docs = docs.select(
        "doc_id",
        F.expr(_ORIGIN_SQL),
        word_count(sanitized_text()).alias("size"),
        _sampling_key(seed),
    )
    sizes, stats = measure(sized_docs, words="coalesce(sum(size), 0)")

    valid_weights = weights.selectExpr(_ORIGIN_SQL, "double(weight) AS weight").filter(
        "weight > 0 AND weight < double('inf')"
    )
    source_sizes = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = source_sizes.join(
        valid_weights.groupBy("origin").agg(F.sum("weight").alias("weight")),
        "origin",
        "left",
    )
    sources = materialize(
        sources.fillna(0.0, ["weight"]).withColumn(
            "cap", F.col("source_size") * float(max_epochs)
        )
    )
    targets = allocate_capped_budget(
        sources, stats["words"] if budget is None else budget
    ).selectExpr(
        "*",
        "coalesce(floor(try_divide(target, source_size)), 0L) AS epochs",
        "target - epochs * source_size AS rest",
    )
    quotas = targets.join(
        _find_sampling_cutoffs(sizes, targets), "origin", "left"
    ).drop("cap", "rest")
    return MixPlan(materialize(quotas), sizes, seed)
