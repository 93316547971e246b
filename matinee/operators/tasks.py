"""Partition rows by task ID and process them in bounded-size blocks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from matinee.operators import parcels
from matinee.operators.waves import run_in_waves
from matinee.scratch import materialize

# Maximum lookup entries referenced per task, and the minimum that justifies a separate task.
TASK_ENTRIES = 16_000_000
MIN_TASK_ENTRIES = 200_000
# Broadcast threshold, measured in total lookup table entries.
SHARED_ENTRIES = 2_000_000

TaskFunction = Callable[[pa.Table, pa.Table], pa.Table]


class LookupTable:
    """A lookup table keyed by its first column, with at most ``n_entries`` entries."""

    def __init__(self, rows: DataFrame, n_entries: int):
        self.key = rows.columns[0]
        self.is_shared = n_entries <= SHARED_ENTRIES
        sc = rows.sparkSession.sparkContext
        self.rows = (
            sc.broadcast(rows.toArrow()) if self.is_shared else materialize(rows)
        )

    def run(
        self,
        rows: DataFrame,
        keys: Column,
        n_refs: float,
        task_fn: TaskFunction,
        schema: str,
    ) -> DataFrame:
        """Call ``task_fn`` with each block of ``rows`` and its lookup records.

        Each call receives at least the records referenced by the block's ``keys``. Rows are
        hash-partitioned by their first column. ``n_refs`` is the total number of entries they
        reference, including duplicates.
        """
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_tasks = math.ceil(
            max(n_refs / TASK_ENTRIES, min(n_cores, n_refs / MIN_TASK_ENTRIES), 1)
        )
        task_id = pmod(xxhash64(rows.columns[0]), lit(n_tasks)).cast("int")
        if self.is_shared:
            return _apply_with_broadcast(
                rows.withColumn("task", task_id), self.rows, n_tasks, task_fn, schema
            )
        empty_table = to_arrow_schema(self.rows.schema).empty_table()

        def process_block(
            block: pa.Table, batches: Iterator[pa.Table]
        ) -> Iterator[pa.Table]:
            records = pa.concat_tables(list(batches) or [empty_table]).combine_chunks()
            pa.default_memory_pool().release_unused()
            yield task_fn(block, records)

        def run_wave(wave_df: DataFrame, n_blocks: int) -> DataFrame:
            routes = parcels.build_routes(
                wave_df.select(explode(keys).alias(self.key), "task"), self.key
            )
            packed = parcels.send(self.rows, routes, self.rows.columns)
            return parcels.apply_per_task_packed(
                wave_df, packed, n_blocks, process_block, schema
            )

        return run_in_waves(
            materialize(rows).withColumn("task", task_id), n_tasks, run_wave
        )


def run_tasks_with_broadcast(
    df: DataFrame,
    lookup_df: DataFrame,
    n_tasks: int,
    task_fn: TaskFunction,
    schema: str,
) -> DataFrame:
    """Call ``task_fn`` with each ``task`` group of ``df`` and all of ``lookup_df``.

    ``lookup_df`` must be small enough to broadcast.
    """
    shared = df.sparkSession.sparkContext.broadcast(lookup_df.toArrow())
    return _apply_with_broadcast(df, shared, n_tasks, task_fn, schema)


def _apply_with_broadcast(
    df: DataFrame, shared: Broadcast, n_tasks: int, task_fn: TaskFunction, schema: str
) -> DataFrame:
    return (
        df.repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(
            lambda rows: task_fn(rows.drop_columns("task"), shared.value), schema
        )
    )
