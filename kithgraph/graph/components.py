"""Connected components of the full graph and of each user's ego network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.graph.kernels import local_roots
from kithgraph.operators.links import symmetrize_pairs
from kithgraph.operators.triangles import OrientedAdjacency
from kithgraph.plans.scratch import materialize, measure, share
from kithgraph.plans.skew import HotKeys, skew_join


def label_connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Assign a component `label` to each (scope, node), given edges (scope, one, other).

    Each scope is an independent graph. Every task finds the components of its local edges, each node
    takes the lowest-ranked root found by any task as its representative, and the contracted graph is
    solved recursively. Ranks are rehashed at each level, which removes a constant fraction of the nodes, so even
    a long path needs few levels (Bögeholz et al., "In-database connected component analysis", 2020).
    """
    # Hashing a single bigint is a bijection, so node ranks cannot collide.
    ranked_edges = edges.selectExpr(
        "scope",
        "one",
        "other",
        f"xxhash64({depth}, one) AS one_rank",
        f"xxhash64({depth}, other) AS other_rank",
    )
    node_roots = materialize(
        ranked_edges.mapInArrow(
            local_roots, "scope bigint, node bigint, root bigint, root_rank bigint"
        )
    )
    labels, metrics = measure(
        node_roots.groupBy("scope", "node").agg(
            F.min_by("root", "root_rank").alias("label"),
            F.expr("min(root) <> max(root) AS torn"),
        ),
        torn="count_if(torn)",
    )
    labels = labels.drop("torn")
    if not metrics["torn"]:
        return labels

    root_edges = skew_join(
        node_roots, labels.toDF("scope", "node", "one"), ["scope", "node"]
    ).select("scope", "root", "one")
    contracted = skew_join(
        root_edges.distinct(), labels.toDF("scope", "root", "other"), ["scope", "root"]
    )
    remaining_edges = contracted.filter("one <> other").selectExpr(
        "scope", "least(one, other) AS one", "greatest(one, other) AS other"
    )
    parent_labels = label_connected_components(
        remaining_edges.distinct(), depth + 1
    ).toDF("scope", "label", "upper_label")
    joined = skew_join(labels, parent_labels, ["scope", "label"], "left")
    return share(
        joined.selectExpr("scope", "node", "coalesce(upper_label, label) AS label")
    )


def assign_group_ids(labels: DataFrame) -> DataFrame:
    """Map (user_id, label) to (user_id, group_id, group_size), where group_id is the group's lowest user id."""
    groups = labels.groupBy("label").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(labels, groups, ["label"]).select(
        "user_id", "group_id", "group_size"
    )


def find_friend_components(friendships: DataFrame) -> DataFrame:
    """Return (user_id, component_id, component_size), identifying each component by its lowest user id."""
    labels = label_connected_components(
        friendships.selectExpr("0L AS scope", "user_a AS one", "user_b AS other")
    )
    return assign_group_ids(labels.selectExpr("node AS user_id", "label")).toDF(
        "user_id", "component_id", "component_size"
    )


def find_ego_circles(adjacency: OrientedAdjacency) -> DataFrame:
    """Return (user_id, circle_id, circle_size) for the connected components among each user's friends."""
    edges = share(adjacency.triangles()).selectExpr(
        "stack(3, low, mid, high, mid, low, high, high, low, mid) AS (scope, one, other)"
    )
    # Co-locate each user's edges so the first recursion level resolves all but the highest-degree users.
    salted_edges = HotKeys.find(edges, ["scope"]).scatter(edges, ["scope"], "lane")
    labels = label_connected_components(
        salted_edges.repartition("scope", "lane").sortWithinPartitions("scope")
    )

    friends = (
        symmetrize_pairs(adjacency.friendships())
        .toDF("scope", "node")
        .join(labels, ["scope", "node"], "left")
    )
    circles = friends.groupBy("scope", F.coalesce("label", "node")).agg(
        F.min("node").alias("circle_id"), F.count("*").alias("circle_size")
    )
    return circles.selectExpr("scope AS user_id", "circle_id", "circle_size")
