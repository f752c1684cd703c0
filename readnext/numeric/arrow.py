"""Helpers for regrouping Arrow batches within a task and converting columns to and from matrices."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from readnext.numeric.sparse import Rows, SparseRows

BatchMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

HELD_OUTPUT_BYTES = 256 << 20
_MAX_BUFFER_MEMORY_BYTES = 8 << 20


def vectors_to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> Rows:
    """Convert a column of non-null dense or sparse vectors to a matrix. Sparse width defaults to the smallest that fits."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not pa.types.is_struct(vectors.type):
        values = vectors.flatten().to_numpy().astype(np.float64, copy=False)
        return values.reshape(len(vectors), -1 if len(vectors) else width or 0)
    index_lists = vectors.field("slots")
    offsets = index_lists.offsets.to_numpy()
    indices = index_lists.flatten().to_numpy()
    width = int(indices.max(initial=-1)) + 1 if width is None else width
    return SparseRows(
        offsets - offsets[0],
        indices,
        vectors.field("weights").flatten().to_numpy(),
        width,
    )


def matrix_to_vectors(rows: Rows) -> pa.Array:
    """Convert a matrix to a column of vectors, preserving its dense or sparse layout."""
    if isinstance(rows, np.ndarray):
        return to_list_array(np.arange(len(rows) + 1) * rows.shape[1], rows.ravel())
    fields = [
        to_list_array(rows.offsets, rows.slots),
        to_list_array(rows.offsets, rows.weights),
    ]
    return pa.StructArray.from_arrays(fields, ["slots", "weights"])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build a list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield one table per value of the integer column ``key``. Rows with the same key must be contiguous."""

    def split_into_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries.tolist(), len(batch)])
            )

    for _, group in groupby(split_into_runs(), lambda run: run[key][0].as_py()):
        yield pa.Table.from_batches(group)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, flushing each once it reaches ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def with_buffered_output(func: BatchMap) -> BatchMap:
    """Wrap a ``mapInArrow`` function to buffer its output until the input ends or the buffer is full.

    Input and output share one TCP connection with the JVM. On some Linux kernels it can hang indefinitely when a task
    writes many megabytes while its input is backed up, so tasks with large output should flush as rarely as possible.
    Buffered output beyond a few megabytes spills to a task-local temporary file.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output, is_full = iter(func(batches)), True
        while is_full:
            with tempfile.SpooledTemporaryFile(_MAX_BUFFER_MEMORY_BYTES) as buffer:
                pending, buffered_bytes = [], 0
                while (
                    buffered_bytes < HELD_OUTPUT_BYTES
                    and (batch := next(output, None)) is not None
                ):
                    buffer.write(message := batch.serialize())
                    pending.append((len(message), batch.schema))
                    buffered_bytes += batch.nbytes
                is_full = buffered_bytes >= HELD_OUTPUT_BYTES
                buffer.seek(0)
                yield from (
                    pa.ipc.read_record_batch(buffer.read(length), schema)
                    for length, schema in pending
                )

    return wrapper
