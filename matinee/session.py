"""Spark session setup and default configuration for the jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# These settings only affect performance and load balancing, not results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied while the library writes a table, even in an externally created session: skewed join
# partitions are split, and shuffle files are deleted as soon as the write completes.
WRITE_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Parquet compression codec for intermediate results and unbucketed tables.
COMPRESSION = "zstd"

_lock = Lock()
_active_writers: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("matinee").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    """Apply ``WRITE_SETTINGS``, restoring the original values when the last active writer exits."""
    with _lock:
        if not _active_writers[spark]:
            _saved_settings[spark] = _swap_settings(spark, WRITE_SETTINGS)
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                _swap_settings(spark, _saved_settings.pop(spark))


def _swap_settings(spark: SparkSession, settings: Mapping[str, str]) -> dict[str, str]:
    previous_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    return previous_settings
