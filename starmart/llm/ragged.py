"""Ragged arrays stored as one flat array, where segment ``i`` is ``bounds[i]:bounds[i + 1]``."""

import numpy as np
import pyarrow as pa


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def bounds_from_segment_ids(
    sorted_segment_ids: np.ndarray, n_segments: int
) -> np.ndarray:
    return np.searchsorted(sorted_segment_ids, np.arange(n_segments + 1))


def segment_ids_from_bounds(bounds: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    bounds = bounds_from_lengths(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_reduce(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each segment with ``ufunc``, returning 0 for empty segments."""
    non_empty = np.diff(bounds) > 0
    reduced = ufunc.reduceat(values, bounds[:-1][non_empty])
    result = np.zeros(len(non_empty), reduced.dtype)
    result[non_empty] = reduced
    return result


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def as_binaries(values: np.ndarray, byte_bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(byte_bounds.astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_bounds) - 1, buffers)


def as_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
