"""Run tasks in sequential waves to limit how much shuffle data is on disk at once."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from matinee.operators import parcels
from matinee.scratch import materialize, materialize_parts, release

# Maximum tasks with shuffle data on disk at once. Must not exceed the routing bitmask width.
WAVE_TASKS = 48

LookupWaveRunner = Callable[[DataFrame, int, DataFrame, DataFrame | None], DataFrame]


def run_in_waves(
    df: DataFrame, n_tasks: int, run_wave: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Call ``run_wave`` on at most ``WAVE_TASKS`` tasks at a time, renumbered from 0 in each wave.

    Every task may need the same record, and both task and record counts grow with the input. Each
    wave's shuffle data is released once its result is materialized, which bounds the number of
    copies of any record on disk.
    """
    if n_tasks <= WAVE_TASKS:
        return run_wave(df, n_tasks)
    wave_size, waves = _split_into_waves(df, n_tasks)
    return materialize_parts(run_wave(wave, wave_size) for wave in waves)


def run_in_waves_with_lookup(
    df: DataFrame,
    n_tasks: int,
    lookup_df: DataFrame,
    join_key: str,
    run_wave: LookupWaveRunner,
) -> DataFrame:
    """Run tasks as in `run_in_waves`, with lookups into ``lookup_df`` on ``join_key``.

    ``run_wave`` also receives the first two arguments of `parcels.send`. Lookup records are joined
    to their routes once rather than in every wave.
    """
    references = df.filter(col(join_key).isNotNull())
    if n_tasks <= WAVE_TASKS:
        return run_wave(
            df, n_tasks, lookup_df, parcels.build_routes(references, join_key)
        )
    wave_size, waves = _split_into_waves(df, n_tasks)
    masks = [f"mask_{i}" for i in range(len(waves))]
    mask_exprs = [
        expr(
            f"bit_or(shiftleft(1L, task % {wave_size})) FILTER (WHERE task div {wave_size} = {i}) {mask}"
        )
        for i, mask in enumerate(masks)
    ]
    routed = materialize(
        lookup_df.join(references.groupBy(join_key).agg(*mask_exprs), join_key)
    )

    def get_wave_records(mask: str) -> DataFrame:
        route_cols = lit(0).alias("word"), col(mask).alias("mask")
        return routed.filter(col(mask).isNotNull()).select(
            *lookup_df.columns, *route_cols
        )

    result = materialize_parts(
        run_wave(wave, wave_size, get_wave_records(mask), None)
        for wave, mask in zip(waves, masks)
    )
    release(routed)
    return result


def _split_into_waves(df: DataFrame, n_tasks: int) -> tuple[int, list[DataFrame]]:
    wave_size = math.ceil(n_tasks / math.ceil(n_tasks / WAVE_TASKS))
    task_id = col("task")
    return wave_size, [
        df.withColumn("task", task_id - offset).filter(
            task_id.between(0, wave_size - 1)
        )
        for offset in range(0, n_tasks, wave_size)
    ]
