"""Helpers for running NumPy code over size-bounded Arrow batches on the executors."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchframe.sources.library import ship_library

# Bytes of text that a task converts to arrays at a time. A larger value gets its own slice.
SLICE_BYTES = 3 * 2**20


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``batch_fn`` with ``mapInArrow``, shipping this library so executors need no install.

    Each task releases unused memory when it finishes, because idle Python workers share a host
    with a JVM that may need its full memory allocation.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batch_fn(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_column(
    df: DataFrame,
    column: str,
    compute_fn: Callable[[pa.Array], Sequence[Any]],
    result_ddl: str,
    slice_bytes: int = SLICE_BYTES,
    finish: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Replace ``column`` with the columns ``compute_fn`` derives from it, typed by ``result_ddl``.

    Each task calls ``finish`` after its last slice.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_fields = [field for field in df.schema if field.name != column]
    passthrough_names = [field.name for field in passthrough_fields]
    result_names = result_schema.names
    result_types = to_arrow_schema(result_schema).types

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, slice_bytes):
            results = zip(compute_fn(batch[column]), result_types, strict=True)
            columns = [batch[name] for name in passthrough_names] + [
                _to_arrow_array(*pair) for pair in results
            ]
            yield pa.record_batch(columns, names=passthrough_names + result_names)
        finish()

    return map_batches(
        df, transform_batches, StructType(passthrough_fields + result_schema.fields)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that hold about ``slice_bytes`` of a string or list column."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            sizes = 8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(
                np.int64
            )
        else:
            sizes = pc.binary_length(values).fill_null(0).to_numpy()
        offsets, start = lengths_to_offsets(sizes), 0
        while start < len(batch):
            max_stop = (
                np.searchsorted(offsets, offsets[start] + slice_bytes, side="right") - 1
            )
            stop = max(start + 1, int(max_stop))
            yield batch.slice(start, stop - start)
            start = stop


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment of ``values`` along the first axis; an empty segment sums to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0, dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    ends = np.cumsum(lengths)
    shifts = np.repeat(starts - ends + lengths, lengths)
    return shifts + np.arange(len(shifts))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from the raw bytes of each segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and flattened values of a list array, treating null lists as empty."""
    return (
        lengths_to_offsets(pc.list_value_length(list_array).fill_null(0).to_numpy()),
        list_array.flatten(),
    )


def _to_arrow_array(values: Any, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
