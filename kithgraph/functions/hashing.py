"""Deterministic hash-based pseudorandom numbers, so retried tasks produce the same values."""


def uniform_hash_sql(*exprs: str) -> str:
    """Return SQL that hashes the given SQL expressions to a uniform value in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({', '.join(exprs)}), 11) / {2**53}D)"
