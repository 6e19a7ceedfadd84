"""NumPy and Arrow helpers for processing text on Python workers in batches of a few megabytes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous slices totalling at most `max_size`. Oversized items get their own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        limit = ends[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield slice(start, stop)
        start = stop


def text_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.StringArray]]:
    """Yield (row slice, whole texts) batches of about `max_bytes`. Nulls become empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for row_slice in split_by_size(sizes, max_bytes):
        batch = texts[row_slice].cast(pa.string()).fill_null("")
        yield row_slice, (
            batch.combine_chunks() if isinstance(batch, pa.ChunkedArray) else batch
        )


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit each text."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to cumulative offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one row per input array."""
    values = np.concatenate(arrays) if arrays else np.empty(0, dtype)
    offsets = lengths_to_offsets(np.array([len(array) for array in arrays], np.int64))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.astype(dtype, copy=False)
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array whose rows are the bytes of `data[offsets[i] : offsets[i + 1]]`."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(column: pa.Array | pa.ChunkedArray, dtype: type | str) -> np.ndarray:
    """Decode a binary column into a flat NumPy array of `dtype`."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
