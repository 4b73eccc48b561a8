"""Utilities for processing Arrow batches of text with bounded memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20


def bounded_slices(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries to limit the size of ``column`` in each slice.

    Each slice holds up to about ``SLICE_BYTES`` bytes (or elements, for a list column), plus one row.
    """
    for batch in batches:
        values = batch.column(column)
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_ids = (
            np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_BYTES
        )
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, stop in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def iter_tuples(batch: pa.RecordBatch | pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(batch[column].to_pylist() for column in columns))


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes between consecutive offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


class WorkerCachedBroadcast[Tool]:
    """Broadcast plain data from which each Python worker builds an object once and caches it across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Tool], *arguments: object
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Tool:
        state = self._shared.value
        if "tool" not in state:
            state["tool"] = self._build(*state["arguments"])
        return state["tool"]
