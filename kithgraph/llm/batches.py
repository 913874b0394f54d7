"""Helpers for running vectorized code in Spark tasks on Arrow slices of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 384 << 10
SLICE_ROWS = 4096


def slice_batch(
    batch: pa.Array | pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator:
    """Yield consecutive slices within `max_bytes` and `SLICE_ROWS`. A single oversized row is never split."""
    if len(batch) > 1 and (batch.nbytes > max_bytes or len(batch) > SLICE_ROWS):
        mid = len(batch) // 2
        yield from slice_batch(batch[:mid], max_bytes)
        yield from slice_batch(batch[mid:], max_bytes)
    elif len(batch):
        yield batch


def iter_batch_slices(batches: Iterable, max_bytes: int = SLICE_BYTES) -> Iterator:
    """Yield slices of a task's batches, releasing unused Arrow pool memory to the OS after each slice."""
    for batch in batches:
        for batch_slice in slice_batch(batch, max_bytes):
            yield batch_slice
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(lengths, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class _PickleByValue:
    """Pickles a value together with its code, which a plain broadcast would require to be importable."""

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model of bounded size to the Python workers, which cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create a UDF from a function that maps an Arrow array to another of equal length."""
    broadcast_func = broadcast_model(spark, func)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_func.value, iter_batch_slices(batches, max_bytes))

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()
