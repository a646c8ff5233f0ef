"""Helpers for Python tasks: input selection, batch slicing, ragged arrays and worker state."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from skytypes.functions.sqltext import quoted

SLICE_BYTES = 1 << 20


def text_or_empty(column: str) -> Column:
    """Cast a column to valid UTF-8 text, replacing null with the empty string."""
    return coalesce(make_valid_utf8(col(quoted(column)).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    doc_id = col(quoted(id_column)).cast("long")
    return docs.select(doc_id.alias("doc_id"), text_or_empty(text_column).alias("text"))


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that lazily evaluates ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size. The created object may
    keep a cache, but results must not depend on its contents.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about ``target_bytes`` of a text or binary column."""
    for batch in batches:
        # Workers are reused across stages, and Arrow would otherwise retain all freed memory.
        pa.default_memory_pool().release_unused()
        end_offsets = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
        for start, stop in pairwise(run_bounds(end_offsets // target_bytes)):
            yield batch.slice(start, stop - start)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + length - 1``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each segment ``values[bounds[i]:bounds[i + 1]]`` into one binary value."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def unpack_binary(
    column: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into values and bounds. The inverse of :func:`pack_binary`."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize
