"""Batch jobs that write their results: text reports, loads, exports and merges."""
