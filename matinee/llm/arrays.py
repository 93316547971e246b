"""Helpers for handling Arrow columns as ragged NumPy arrays (flat values plus row offsets)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of bytes or list items a task processes at once, which bounds its memory use.
SLICE_SIZE = 1 << 20


def batch_slices(sizes: np.ndarray, size: int = SLICE_SIZE) -> list[slice]:
    """Return slices of consecutive rows whose ``sizes`` sum to roughly ``size``."""
    starts = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // size, prepend=-1))
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def slice_arrays(
    columns: Iterable[pa.Array], size: int = SLICE_SIZE
) -> Iterator[pa.Array]:
    """Split text or list columns at row boundaries into slices of about ``size`` bytes or items."""
    for column in columns:
        length_fn = (
            pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        )
        yield from (
            column[rows]
            for rows in batch_slices(length_fn(column).fill_null(0).to_numpy(), size)
        )


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_col: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes in ``text_col``."""
    for batch in batches:
        lengths = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in batch_slices(lengths, size))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened items of ``lists`` and their offsets, treating nulls as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges with the given ``starts``, ``lengths`` and ``step``."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return sliding ``width``-byte windows as little-endian integers, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data), f"<u{width}", padded, strides=(1,))
