"""The undirected friendship graph, built from reciprocal links."""

from functools import cached_property

from pyspark.sql import DataFrame

from kithgraph.operators.links import symmetrize_pairs, friend_counts, friendships
from kithgraph.plans.scratch import materialize


class Network:
    """Tables derived from raw links, each built on first access and reused across metrics."""

    def __init__(self, links: DataFrame):
        self._raw_links = links

    @classmethod
    def of_tables(cls, friendships: DataFrame, counts: DataFrame) -> "Network":
        """Create a network from already materialized `friendships` and `counts` tables."""
        network = cls(symmetrize_pairs(friendships))
        network.friendships, network.counts = friendships, counts
        return network

    @cached_property
    def friendships(self) -> DataFrame:
        """One (user_a, user_b) row per friendship."""
        return materialize(friendships(self._raw_links))

    @cached_property
    def links(self) -> DataFrame:
        """Two (user_id, friend_id) rows per friendship, one in each direction."""
        return symmetrize_pairs(self.friendships)

    @cached_property
    def counts(self) -> DataFrame:
        """One (user_id, friend_count) row per user with at least one friend."""
        return materialize(friend_counts(self.links))
