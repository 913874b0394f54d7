"""One-bit vector quantization with a random rotation (Gao and Long, "RaBitQ", 2024).

Each vector is encoded as the signs of its rotated residual from the centroid, plus three scalars. These
give an unbiased estimate of its inner product with any query, and a bound on that estimate's error.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CODE_SCHEMA = "code binary, scale float, shift float, error float"

_BYTE_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * np.float32(2) - 1
)


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to matrix rows, scaling each by a power of two to avoid overflow without changing cosines."""
    rows = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(abs(rows).max(axis=1, keepdims=True))[1])


def l2_norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=-1))


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / l2_norms(rows)[:, None]


class Codes(NamedTuple):
    """A columnar batch of quantized entries, with each code stored as a row of bytes."""

    vec_id: np.ndarray
    code: np.ndarray
    scale: np.ndarray
    shift: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> "Codes":
        columns = {name: entries[name].to_numpy() for name in cls._fields}
        return cls(
            **columns
            | {
                "code": np.frombuffer(b"".join(columns["code"]), np.uint8).reshape(
                    len(entries), -1
                )
            }
        )

    def at(self, rows: slice | np.ndarray) -> "Codes":
        return Codes(*(column[rows] for column in self))


@dataclass(frozen=True)
class Quantizer:
    """A quantizer defined by the centroid of the unit vectors and a random rotation into one dimension per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: pa.Array, min_bits: int, seed: int) -> "Quantizer":
        centroid = normalize_rows(to_scaled_matrix(sample)).mean(axis=0)
        gaussian = np.random.default_rng(seed).normal(
            size=(8 * math.ceil(max(min_bits, len(centroid)) / 8), len(centroid))
        )
        return cls(centroid, np.float32(np.linalg.qr(gaussian)[0].T))

    def encode(self, vectors: pa.Array) -> pa.StructArray:
        residuals = normalize_rows(to_scaled_matrix(vectors)) - self.centre
        rotated = residuals @ self.rotation
        norms = l2_norms(residuals)
        bits = self.rotation.shape[1]
        # The cosine between a residual and its code measures how well quantization preserves the residual.
        fidelity = np.clip(
            abs(rotated).sum(axis=1) / (np.maximum(norms, 1e-30) * math.sqrt(bits)),
            1e-6,
            1,
        )
        fields = {
            "code": [row.tobytes() for row in np.packbits(rotated > 0, axis=1)],
            "scale": np.float32(norms / (fidelity * math.sqrt(bits))),
            "shift": np.float32(residuals @ self.centre),
            "error": np.float32(
                norms * np.sqrt((1 - fidelity**2) / (bits - 1)) / fidelity
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class QueryLookupTable:
    """Precomputed lookup tables for scoring a batch of queries against packed codes.

    Each byte position has a table mapping its 256 values to partial inner products with each query,
    quantized so that any sum fits in int16. Codes are never unpacked.
    """

    def __init__(self, quantizer: Quantizer, queries: np.ndarray):
        unit_queries = normalize_rows(queries)
        residuals = np.float32(unit_queries - quantizer.centre)
        rotated = residuals @ quantizer.rotation
        self._base = np.float32(unit_queries @ quantizer.centre)
        self._radii = l2_norms(residuals)
        self._steps = np.maximum(abs(rotated).sum(axis=1), 1e-20) / (
            2**15 - rotated.shape[1] // 8
        )
        self._tables = np.rint(
            _BYTE_SIGNS @ (rotated.T / self._steps).reshape(-1, 8, len(queries))
        ).astype(np.int16)

    def cosines(self, codes: Codes) -> np.ndarray:
        """Return estimated cosine similarities, with one row per entry and one column per query."""
        totals = np.zeros((len(codes.code), len(self._steps)), np.int16)
        for table, values in zip(self._tables, codes.code.T):
            totals += table.take(values, axis=0)
        cosines = totals * self._steps
        cosines *= codes.scale[:, None]
        cosines += codes.shift[:, None]
        cosines += self._base
        return cosines

    def errors(self, codes: Codes, z_score: float = 1.0) -> np.ndarray:
        """Return a margin of `z_score` standard errors for each estimate from `cosines`."""
        return np.outer(z_score * codes.error, self._radii)
