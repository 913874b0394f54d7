"""Fake account detection using graph features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.learning.models import is_held_out, learn_scores
from kithgraph.operators.structure import compute_clustering_by_user
from kithgraph.operators.triangles import OrientedAdjacency
from kithgraph.plans.scratch import materialize

UNRECIPROCATED_RATIO = "unreturned / (unreturned + friend_count)"

FEATURES = (
    UNRECIPROCATED_RATIO,
    f"pow({UNRECIPROCATED_RATIO}, 2)",
    "log1p(unreturned)",
    "log1p(friend_count)",
    "log1p(admirers)",
    "log1p(triangle_count)",
    "clustering",
)


def build_account_features(links: DataFrame) -> DataFrame:
    """Return friend, triangle and unreciprocated in/out link counts for each user with an outgoing link."""
    adjacency = OrientedAdjacency(links)
    unreciprocated = adjacency.lists.selectExpr(
        "user_id", "explode(listed) AS friend_id"
    ).union(adjacency.lists.selectExpr("explode(listers)", "user_id"))
    endpoints = unreciprocated.selectExpr(
        "stack(2, user_id, true, friend_id, false) AS (user_id, outward)"
    )
    counts = endpoints.groupBy("user_id").agg(
        F.expr("count_if(outward) AS unreturned"),
        F.expr("count_if(NOT outward) AS admirers"),
    )
    return (
        compute_clustering_by_user(adjacency)
        .join(counts, "user_id", "full")
        .fillna(0)
        .filter("unreturned + friend_count > 0")
    )


def score_accounts(links: DataFrame, labels: DataFrame, model_path: str) -> DataFrame:
    """Train a model on moderator labels and return (user_id, is_fake, held_out, score).

    The model is saved with its holdout AUC and that of a baseline, the unreciprocated link ratio.
    """
    labeled = build_account_features(links).join(labels, "user_id", "left")
    dataset = materialize(
        labeled.selectExpr(
            "*", f"is_fake IS NOT NULL AND {is_held_out('user_id')} AS held_out"
        )
    )
    scored = learn_scores(
        dataset, FEATURES, UNRECIPROCATED_RATIO, "is_fake", model_path
    )
    return scored.select("user_id", "is_fake", "held_out", "score")
