"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results are written as Parquet rather than cached: they survive executor loss, they truncate
the lineage of iterative jobs, and their file size tells the planner whether a join side is small
enough to broadcast. Larger results are shuffled, and since they enter the join as plain scans,
adaptive query execution can split skewed partitions.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import Any
from weakref import WeakKeyDictionary, WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from matinee.session import COMPRESSION, writing
from matinee.sources.files import Location

_scope_paths: ContextVar[list[str] | None] = ContextVar("written", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_materialized_unions: WeakSet[DataFrame] = WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="matinee-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def make_scratch_path(spark: SparkSession) -> str:
    """Return a new path for an intermediate result, deleted by any enclosing ``scratch_scope``."""
    path = make_unique_path(spark, "scratch")
    if (scope_paths := _scope_paths.get()) is not None:
        scope_paths.append(path)
    return path


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and return a scan of it, using the ``reader`` session if given."""
    spark = reader or rows.sparkSession
    path = make_scratch_path(spark)
    with writing(rows.sparkSession):
        rows.write.mode("errorifexists").option("compression", COMPRESSION).parquet(
            path
        )
    materialized = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, n=count("*"))
    return materialized, metrics["n"]


def materialize_parts(parts: Iterable[DataFrame]) -> DataFrame:
    """Materialize ``parts`` sequentially and return their union."""
    union_df = reduce(DataFrame.union, map(materialize, parts))
    _materialized_unions.add(union_df)
    return union_df


def ensure_materialized(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless already materialized."""
    return (
        rows
        if rows in _materialized_paths or rows in _materialized_unions
        else materialize(rows)
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Others are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            Location(df.sparkSession, path).remove()


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate results it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, compute())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` created inside the block."""
    scope_paths: list[str] = []
    token = _scope_paths.set(scope_paths)
    try:
        yield
    finally:
        _scope_paths.reset(token)
        for path in scope_paths:
            Location(spark, path).remove()


def run_concurrently(*steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads so their Spark jobs can use idle executors."""
    # Threads inherit the caller's job group and tags, so cancellation propagates to their jobs.
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
        return [future.result() for future in futures]
