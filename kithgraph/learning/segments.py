"""User segmentation by age, oldest friend's age and friend count.

Runs k-means over the distinct feature vectors, weighted by user count, as there are far fewer of
them than users. It is implemented with aggregations because MLlib's centroid initialization depends
on how the rows are partitioned and may leave a segment empty.
"""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.hashing import uniform_hash_sql
from kithgraph.operators.ages import add_friend_ages
from kithgraph.plans.loops import bind_to_session, clone_session_without_aqe
from kithgraph.plans.scratch import measure
from kithgraph.plans.sizing import estimate_size_bytes
from kithgraph.sources import files

MEASURES = ("age", "max_friend_age", "friend_count")
_FEATURE_EXPRESSIONS = ("age", "max_friend_age", "ln(friend_count)")
_COORDINATE_COLUMNS = ("_x", "_y", "_z")

# Round away floating-point differences caused by nondeterministic summation order.
_ROUNDING_DIGITS = 9


@dataclass(frozen=True)
class Segmentation:
    """Standardization parameters for the three features, and the segment centroids in standardized space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def scale(self, df: DataFrame) -> DataFrame:
        """Add the standardized feature columns. A feature with zero variance is set to 0."""
        scaling = zip(
            _COORDINATE_COLUMNS, _FEATURE_EXPRESSIONS, self.means, self.deviations
        )
        z_scores = (
            f"coalesce(try_divide({expr} - {mean}D, {std}D), 0) AS {x}"
            for x, expr, mean, std in scaling
        )
        return df.selectExpr("*", *z_scores)

    def nearest(self) -> str:
        """Return SQL for a struct of the squared `distance` to the nearest centroid and its `segment` index."""
        distances = [
            " + ".join(
                f"pow({x} - {c}D, 2)" for x, c in zip(_COORDINATE_COLUMNS, centroid)
            )
            for centroid in self.centres
        ]
        candidates = (
            f"struct({expr} AS distance, {i}L AS segment)"
            for i, expr in enumerate(distances or ["1D"])
        )
        return f"array_min(array({', '.join(candidates)}))"

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `segment_id` to a DataFrame that has the `MEASURES` columns."""
        return self.scale(df).selectExpr(
            *df.columns, f"{self.nearest()}.segment AS segment_id"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, f"{path}/segmentation.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        return cls(**files.read_json(spark, f"{path}/segmentation.json"))


def _seed_centroids(model: Segmentation, points: DataFrame, k: int) -> Segmentation:
    """Add centroids until there are `k`, sampling points by weight times squared distance (k-means++)."""
    while len(model.centres) < k:
        sampling_weight = f"weight * {model.nearest()}.distance"
        priority = f"{sampling_weight} / (1e-18 - log1p(-{uniform_hash_sql(*MEASURES, str(len(model.centres)))}))"
        centroid = points.selectExpr(
            f"max(struct({priority}, array({', '.join(_COORDINATE_COLUMNS)})))"
        ).first()[0][1]
        model = replace(model, centres=[*model.centres, centroid])
    return model


def _fit_kmeans(
    model: Segmentation, points: DataFrame, k: int, tolerance: float
) -> Segmentation:
    """Run Lloyd's algorithm until an update would reassign at most a `tolerance` fraction of the users."""
    mean_sql = ", ".join(
        f"round(sum(weight * {x}) / sum(weight), {_ROUNDING_DIGITS})"
        for x in _COORDINATE_COLUMNS
    )
    aggs = [F.expr(f"array({mean_sql}) AS mean"), F.expr("sum(weight) AS users")]
    aggs.append(F.expr("sum(if(segment = before, 0, weight)) AS moved"))
    prev_model = None
    while True:
        model = _seed_centroids(model, points, k)
        assignments = points.selectExpr(
            "*",
            f"{model.nearest()}.segment AS segment",
            f"{(prev_model or model).nearest()}.segment AS before",
        )
        segments = sorted(assignments.groupBy("segment").agg(*aggs).collect())
        if prev_model and sum(row.moved for row in segments) <= tolerance * sum(
            row.users for row in segments
        ):
            return prev_model
        prev_model = model if len(segments) == k else None
        model = replace(model, centres=[row.mean for row in segments])


def _per_axis_array_sql(aggregate: str) -> str:
    values = (
        f"coalesce(round({aggregate}({feature}), {_ROUNDING_DIGITS}), 0)"
        for feature in _FEATURE_EXPRESSIONS
    )
    return f"array({', '.join(values)})"


def segment_users(
    links: DataFrame,
    ages: DataFrame,
    model_path: str,
    num_segments: int = 5,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return (user_id, age, max_friend_age, friend_count, segment_id) for users with both ages known."""
    friend_stats = (
        add_friend_ages(links, ages)
        .groupBy("user_id")
        .agg(F.max("age").alias("max_friend_age"), F.count("*").alias("friend_count"))
    )
    users, scaling = measure(
        ages.join(friend_stats.filter("max_friend_age IS NOT NULL"), "user_id"),
        means=_per_axis_array_sql("avg"),
        deviations=_per_axis_array_sql("stddev_pop"),
    )
    model = Segmentation(centres=[], **scaling)
    points, stats = measure(
        model.scale(users.groupBy(*MEASURES).agg(F.count("*").alias("weight"))),
        size="count(*)",
    )
    if stats["size"]:
        points = bind_to_session(
            points,
            clone_session_without_aqe(links.sparkSession, estimate_size_bytes(points)),
        )
        model = _fit_kmeans(model, points, min(num_segments, stats["size"]), tolerance)
    model.save(links.sparkSession, model_path)
    return model.assign(users)
