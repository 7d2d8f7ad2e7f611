"""Helpers for Arrow batches within a task: rebatching by size or key, and conversion to and from NumPy."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listing_ledger.llm.ragged import lengths_to_bounds, run_bounds

# Small enough for the arrays derived from a text slice to fit in the CPU cache.
SLICE_BYTES = 1 << 19
_BYTES_PER_ROW = 32


def column(table: pa.Table | pa.RecordBatch, name: str) -> pa.Array:
    """Return a column as a single contiguous array."""
    values = table[name]
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert non-null numeric or boolean columns to NumPy arrays."""
    return [column(table, name).to_numpy(zero_copy_only=False) for name in names]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of non-null string or binary values."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the offsets of a list array. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_bounds(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array with the bytes of each segment delimited by ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(bounds * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build a list array with one list per segment delimited by ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_single_list_array(values: pa.Array) -> pa.Array:
    """Wrap all values in a list array of length one."""
    return to_list_array(values, np.array([0, len(values)]))


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as one binary value."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(rows: pa.Array, dtype) -> np.ndarray:
    """Decode the output of :func:`matrix_to_binary` into a matrix."""
    return flatten_bytes(rows)[0].view(dtype).reshape(len(rows), -1)


def is_first_occurrence(values: pa.Array) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each value."""
    codes = values.dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return evenly sized slices of up to roughly ``target_bytes`` each, without splitting any text."""
    offsets = lengths_to_bounds(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    )
    num_slices = -(-offsets[-1] // target_bytes)
    slice_bounds = run_bounds(offsets[:-1] * num_slices // max(offsets[-1], 1)).tolist()
    return map(slice, slice_bounds, slice_bounds[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each ``text`` column holds up to roughly ``target_bytes``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], target_bytes)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by an integer ``key``, splitting at the first key change after every ``min_rows`` rows."""
    buffer, buffered_rows, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        group_starts = run_bounds(keys)[int(keys[0] == last_key) : -1]
        start = 0
        while (
            index := np.searchsorted(group_starts, start + min_rows - buffered_rows)
        ) < len(group_starts):
            yield pa.Table.from_batches([*buffer, batch[start : group_starts[index]]])
            buffer = []
            buffered_rows = 0
            start = group_starts[index]
        buffer.append(batch[start:])
        buffered_rows = buffered_rows + len(batch) - start
        last_key = keys[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)
