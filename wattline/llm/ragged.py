"""Ragged array helpers that represent Arrow text and id list columns as flat values and offsets."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STRETCH_BYTES = 4 << 20


def split_batch(batch: pa.Array, sizes: pa.Array, size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of a batch, each exceeding `size` by at most one row."""
    for start, end in chunk_ranges(sizes.fill_null(0), size):
        yield batch[start:end]


def chunk_ranges(sizes: np.ndarray | pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose total sizes exceed `size` by at most one item."""
    chunk_ids = np.cumsum(sizes, dtype=np.int64) // size
    return pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(chunk_ids)])


def sizes_to_offsets(sizes: np.ndarray | pa.Array) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(
        offsets[-1], dtype=np.int32
    )


def flatten_lists(
    lists: pa.ListArray, missing: int = -1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of integer lists, treating null lists as empty."""
    sizes = pc.list_value_length(lists).fill_null(0)
    return sizes_to_offsets(sizes), lists.flatten().fill_null(missing).to_numpy()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return the offsets and concatenated bytes of `texts`, treating nulls as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return offsets - offsets[0], data[offsets[0] : offsets[-1]].to_pybytes()


def unflatten_bytes(
    data: bytes | bytearray | pa.Buffer, offsets: np.ndarray
) -> pa.BinaryArray:
    """Build a binary array without copying the bytes. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def encode_parts(
    data: bytes,
    text_offsets: np.ndarray,
    is_boundary: np.ndarray,
    encode: Callable[[pa.BinaryArray], pa.ListArray],
) -> pa.ListArray:
    """Split each text at `is_boundary`, encode the parts and concatenate their ids.

    `is_boundary` must be true at all `text_offsets`. Very long texts are processed in chunks.
    """
    id_offsets = np.zeros(len(text_offsets), np.int32)
    values = bytearray()
    start = 0
    while start < len(data):
        end = min(start + _STRETCH_BYTES, len(data))
        end += is_boundary[end:].argmax()
        boundaries = start + np.flatnonzero(is_boundary[start : end + 1])
        part_offsets, ids = flatten_lists(encode(unflatten_bytes(data, boundaries)))
        id_offsets += part_offsets[
            boundaries.searchsorted(text_offsets.clip(start, end))
        ]
        values += ids.data
        start = end
    return pa.ListArray.from_arrays(id_offsets, np.frombuffer(values, np.int32))


def decode_ids(
    vocab: pa.BinaryArray, offsets: np.ndarray, ids: np.ndarray
) -> pa.BinaryArray:
    """Look up each row's `ids` in `vocab` and concatenate the bytes."""
    _, offset_buffer, data = vocab.take(ids).buffers()
    return unflatten_bytes(data, np.frombuffer(offset_buffer, np.int32)[offsets])


def packed(lists: pa.ListArray, n_ids: int) -> pa.BinaryArray:
    """Pack lists of ids below `n_ids` into bytes to avoid per-element serialization in Spark."""
    offsets, ids = flatten_lists(lists)
    dtype = _id_dtype(n_ids)
    return unflatten_bytes(ids.astype(dtype).tobytes(), offsets * dtype.itemsize)


def unpack_lists(column: pa.BinaryArray, n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `packed` into offsets and values, as returned by `flatten_lists`."""
    offsets, data = flatten_bytes(column)
    dtype = _id_dtype(n_ids)
    return offsets // dtype.itemsize, np.frombuffer(data, dtype)


def _id_dtype(n_ids: int) -> np.dtype:
    return np.min_scalar_type(n_ids - 1).newbyteorder("<")
