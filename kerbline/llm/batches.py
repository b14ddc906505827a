"""Utilities for running NumPy and Arrow kernels on size-bounded slices inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_SIZE = 2**20


class _SelfContainedPickle:
    """Wrapper that unpickles as the wrapped value, even on executors without this package installed."""

    def __init__(self, value: object):
        self._payload = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._payload,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model or vocabulary of bounded size. Each worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


def sliced_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies ``kernel`` to slices of strings or lists, regardless of Spark's batch size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(get_sizes(batch), slice_size):
                yield kernel(batch[row_slice])
                # Workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, return_type)


def get_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list. Nulls have size 0."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    return (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
        .astype(np.int64)
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def make_list_array(sizes: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
