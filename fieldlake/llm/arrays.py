"""NumPy and Arrow helpers shared by the executor-side code of several operators.

Variable-length segments are stored as one flat array plus *offsets*: the start index of each
segment, followed by the total length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

# An odd constant with well-distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the offsets of consecutive segments with the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that differ from the previous row in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def runs(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(mark_run_starts(*columns)), len(columns[0]))


def index_within_run(column: np.ndarray) -> np.ndarray:
    """Return each row's zero-based index within its run of equal values."""
    offsets = runs(column)
    return np.arange(len(column)) - np.repeat(offsets[:-1], np.diff(offsets))


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value. Hashes are deterministic across tasks."""
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` integers, in O(log width) passes."""
    hashes = values.astype(np.uint64, copy=False) * HASH_MULTIPLIER
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        mixed = hashes[:-step] * HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        mixed *= HASH_MULTIPLIER
        hashes = mixed
        current_width = current_width + step
    return hashes


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy view of the segments of ``data`` as an Arrow binary array."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary_array(
    values: pa.Array, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat ``dtype`` view of non-null binary or string values, and its offsets."""
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    values = values.cast(pa.binary())
    _, offset_buf, data_buf = values.buffers()
    offsets = np.frombuffer(
        offset_buf, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    flat = np.frombuffer(data_buf[offsets[0] : offsets[-1]], dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def to_struct_array(**fields) -> pa.Array:
    """Build an Arrow struct array from named columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_struct_list_array(offsets: np.ndarray, **fields) -> pa.Array:
    """Build one list of structs per segment from named flat columns."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), to_struct_array(**fields)
    )


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, one at a time. Intended for rows holding a whole tree, graph or shard."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]
