"""Predict users' ages from their friends' ages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.learning.models import fit_regression, is_held_out, save_model
from kithgraph.operators.ages import add_friend_ages
from kithgraph.operators.links import symmetrize_pairs
from kithgraph.operators.triangles import OrientedAdjacency
from kithgraph.plans.scratch import measure

_IRLS_ITERATIONS = 3


def build_friend_age_features(
    adjacency: OrientedAdjacency, ages: DataFrame
) -> DataFrame:
    """Return the mean and quartiles of friends' ages for each user with a friend, or nulls if none are known.

    The quartiles are weighted so that friends with more mutual friends contribute more.
    """
    friend_ages = add_friend_ages(
        symmetrize_pairs(adjacency.common_counts(), "common_count"), ages
    )
    histogram = friend_ages.groupBy("user_id", "age").agg(
        F.count("age").alias("friends"),
        F.expr("sum(if(age IS NULL, 0, 1 + least(common_count, 3))) AS weight"),
    )
    window = "PARTITION BY user_id ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND"
    cdf_sql = f"try_divide(sum(weight) OVER ({window} CURRENT ROW), sum(weight) OVER ({window} UNBOUNDED FOLLOWING))"
    return (
        histogram.selectExpr("*", f"{cdf_sql} AS reached")
        .groupBy("user_id")
        .agg(
            F.expr("try_divide(sum(age * friends), sum(friends)) AS mean"),
            F.expr("min(if(reached >= 0.25, age, null)) AS lower"),
            F.expr(
                "(min(if(reached >= 0.5, age, null)) + min(if(reached > 0.5, age, null))) / 2 AS middle"
            ),
            F.expr("min(if(reached >= 0.75, age, null)) AS upper"),
        )
    )


def infer_ages(
    adjacency: OrientedAdjacency, ages: DataFrame, model_path: str
) -> DataFrame:
    """Return (user_id, age, held_out, predicted_age) for every user with a friend.

    Self-reported birth dates contain outliers, so the model minimizes absolute error using iteratively
    reweighted least squares (IRLS). It is saved with its holdout mean absolute error and that of a
    baseline, the unweighted mean friend age. If there are no training labels, all predictions are null.
    """
    feature_df = build_friend_age_features(
        adjacency, ages.filter(f"NOT {is_held_out('user_id')}")
    ).join(ages, "user_id", "left")
    training_age = "if(held_out, null, age)"
    dataset, stats = measure(
        feature_df.selectExpr(
            "*", f"age IS NOT NULL AND {is_held_out('user_id')} AS held_out"
        ),
        mean=f"avg({training_age})",
    )
    if stats["mean"] is None:
        return dataset.selectExpr(
            "user_id", "age", "held_out", "CAST(null AS double) AS predicted_age"
        )

    def clipped_median_offset_sql(column: str) -> str:
        return f"if(isnull(middle), 0, greatest(-10, least(10, {column} - middle)))"

    median, baseline = (
        f"coalesce({column}, {stats['mean']}D)" for column in ("middle", "mean")
    )
    features = [f"greatest(0, least(110, {median}))", baseline, "isnull(middle)"]
    features += [
        clipped_median_offset_sql(column) for column in ("lower", "upper", "mean")
    ]
    training = dataset.filter("age IS NOT NULL AND NOT held_out")
    fitted = training.selectExpr("*", f"{median} AS predicted_age")
    for _ in range(_IRLS_ITERATIONS):
        model = fit_regression(
            fitted,
            features,
            "age",
            "1 / greatest(abs(age - predicted_age), 0.5)",
            "predicted_age",
        )
        fitted = model.transform(training)

    predictions = model.transform(dataset)
    errors = predictions.filter("held_out").selectExpr(
        "avg(abs(age - predicted_age)) AS mean_absolute_error",
        f"avg(abs(age - {baseline})) AS baseline_error",
    )
    save_model(ages.sparkSession, model_path, model, errors.first().asDict())
    return predictions.select("user_id", "age", "held_out", "predicted_age")
