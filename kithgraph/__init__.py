"""Friendship-network analytics on Spark: mutual friends, friends' ages and graph metrics."""

__version__ = "0.1.0"
