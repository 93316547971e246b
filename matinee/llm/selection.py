"""Select the k-th smallest key of a table by weighted median of medians (Saukas and Song 1998).

Each partition reports the median and count of its remaining keys. The count-weighted median of
these medians has at least a quarter of all remaining keys on either side, so each iteration
discards at least a quarter, regardless of data skew. Keys are never sorted or shuffled, and the
driver collects two rows per partition per iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

from matinee.scratch import materialize, release

# Limit on the keys a task buffers. Larger partitions are summarized in multiple chunks.
HELD_KEYS = 1 << 21
# Rematerialize the remaining keys once they drop to this fraction of those scanned, if that saves
# at least `HELD_KEYS` per iteration. This bounds total reads to a small multiple of the table size.
REWRITE_SHARE = 1 / 8

Key = tuple[int, ...]


class Median(NamedTuple):
    key: Key
    n_keys: int


def select_kth_key(keys_df: DataFrame, place: int) -> Key:
    """Return the row at 1-based position ``place`` when ordered by all columns.

    Columns must be non-null integers. ``keys_df`` is scanned once per iteration and should be
    materialized. Duplicate rows are counted separately.
    """
    medians = _medians_around(keys_df, None)[1]
    n_scanned = n_remaining = _total_keys(medians)
    if not 1 <= place <= n_remaining:
        raise ValueError(f"There is no place {place} among {n_remaining} keys.")
    scanned_df = keys_df.select("*")
    bounds = [lit(True), lit(True)]
    while True:
        pivot = weighted_median(medians)
        below, above = _medians_around(scanned_df.filter(bounds[0] & bounds[1]), pivot)
        if place <= _total_keys(below):
            medians, bounds[1] = below, ~is_at_least(keys_df.columns, pivot)
        elif place > (n_skipped := n_remaining - _total_keys(above)):
            medians, bounds[0], place = (
                above,
                ~is_at_most(keys_df.columns, pivot),
                place - n_skipped,
            )
        else:
            release(scanned_df)
            return pivot
        n_remaining = _total_keys(medians)
        if n_remaining <= min(n_scanned * REWRITE_SHARE, n_scanned - HELD_KEYS):
            remaining_df = materialize(scanned_df.filter(bounds[0] & bounds[1]))
            release(scanned_df)
            scanned_df, n_scanned = remaining_df, n_remaining


def weighted_median(medians: list[Median]) -> Key:
    """Return the smallest median at which the cumulative key count reaches half the total."""
    sorted_medians = sorted(medians)
    total = _total_keys(medians)
    cumulative_counts = accumulate(median.n_keys for median in sorted_medians)
    return next(
        median.key
        for median, n in zip(sorted_medians, cumulative_counts)
        if 2 * n >= total
    )


def is_at_most(columns: list[str], key: Key) -> Column:
    return array(*columns) <= array(*map(lit, key))


def is_at_least(columns: list[str], key: Key) -> Column:
    return array(*columns) >= array(*map(lit, key))


def _total_keys(medians: list[Median]) -> int:
    return sum(median.n_keys for median in medians)


def _medians_around(keys_df: DataFrame, pivot: Key | None) -> list[list[Median]]:
    """Return the per-partition medians of the keys below and above ``pivot``.

    If ``pivot`` is None, all keys count as above. Medians and counts for both sides are computed
    in the same pass, so each iteration needs only one scan.
    """
    rows = keys_df.mapInArrow(
        partial(_summarize_partition, pivot=pivot),
        "side bigint, key array<bigint>, n_keys bigint",
    ).collect()
    return [
        [Median(tuple(row.key), row.n_keys) for row in rows if row.side == side]
        for side in (-1, 1)
    ]


def _summarize_partition(
    batches: Iterator[pa.RecordBatch], pivot: Key | None
) -> Iterator[pa.RecordBatch]:
    for keys in _buffer_keys(batches):
        sides = np.full(keys.shape[1], int(pivot is None))
        for column, value in reversed(list(zip(keys, pivot or ()))):
            sides[column < value], sides[column > value] = -1, 1
        for side in (-1, 1):
            if n_keys := np.count_nonzero(sides == side):
                median = _lower_median(keys[:, sides == side])
                yield pa.record_batch(
                    {"side": [side], "key": [median], "n_keys": [n_keys]}
                )


def _buffer_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a partition's keys in chunks of shape (n_columns, n_keys)."""
    buffer, n_keys = [], 0
    for batch in batches:
        buffer.append(
            np.array([column.to_numpy() for column in batch.columns], np.int64)
        )
        if (n_keys := n_keys + len(batch)) >= HELD_KEYS:
            yield np.hstack(buffer)
            buffer, n_keys = [], 0
    if buffer:
        yield np.hstack(buffer)


def _lower_median(keys: np.ndarray) -> list[int]:
    """Return the lower median in linear time, using each column to break ties in the previous."""
    rank = (keys.shape[1] - 1) // 2
    for column in range(len(keys)):
        value = np.partition(keys[column], rank)[rank]
        rank -= np.count_nonzero(keys[column] < value)
        keys = keys[:, keys[column] == value]
    return keys[:, 0].tolist()
