"""Dense vector operations on ``array<double>`` columns, and executor-side array helpers."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, arrow_udf, expr, lit, zip_with
from pyspark.sql.types import ArrayType, DoubleType


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix. Null elements become NaN."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float64).ravel())


class RaggedArray:
    """A flattened ``list<struct>`` column. ``owner`` holds the row index of each item."""

    def __init__(self, lists: pa.ChunkedArray):
        self.items = lists.combine_chunks().flatten()
        self.lengths = (
            pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self.starts = self.lengths.cumsum() - self.lengths
        self.owner = np.arange(len(lists)).repeat(self.lengths)

    def __getitem__(self, field: str) -> np.ndarray:
        return self.items.field(field).to_numpy(zero_copy_only=False)


def to_struct_lists(
    lengths: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build lists of structs from flat ``fields`` and row ``lengths``. Inverse of `RaggedArray`."""
    items = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), items
    )


def batch_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return slices of consecutive rows whose ``sizes`` sum to roughly ``target_size``."""
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // target_size, prepend=-1)
    )
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and their inverse indices.

    Packs each key and its position into one integer for sorting, which is faster than
    ``np.unique``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    keys = packed >> index_bits
    order = packed & ((1 << index_bits) - 1)
    is_new = np.ones(len(keys), bool)
    is_new[1:] = keys[1:] != keys[:-1]
    inverse = np.empty_like(order)
    inverse[order] = is_new.cumsum() - 1
    return keys[is_new.nonzero()[0]], inverse


def find_indices(
    values: pa.ChunkedArray | np.ndarray, value_set: pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``queries`` in the ascending ``keys``, returning matched query and key indices."""
    key_indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    (query_indices,) = (keys[key_indices] == queries).nonzero()
    return query_indices, key_indices[query_indices]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = (starts - sizes.cumsum() + sizes).repeat(sizes)
    return offsets + np.arange(len(offsets))


def map_vectors(
    vector: Column | str, func: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply ``func`` to each batch of vectors. It takes and returns a matrix of row vectors."""

    @arrow_udf(ArrayType(DoubleType()))
    def map_batch(vectors: pa.Array) -> pa.Array:
        return to_list_array(func(to_matrix(vectors)))

    return map_batch(vector)


def dot(left: Column | str, right: Column | str) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def vector_sum(vector_col: str, dim: int, scale: str = "1") -> Column:
    """Sum ``vector_col`` times the column ``scale``, with partial aggregation before shuffling."""
    sums = ", ".join(f"sum({vector_col}[{i}] * {scale})" for i in range(dim))
    return expr(f"array({sums})")
