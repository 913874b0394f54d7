"""Materialized views that are updated incrementally with each batch instead of being recomputed."""
