"""Access to a job's input data and output tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from functools import cached_property
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from matinee import __version__
from matinee.operators.stop_words import StopWords
from matinee.scratch import make_unique_path
from matinee.sources import csv_files
from matinee.sources.files import Location
from matinee.sources.parquet import read_table, stream_table
from matinee.sources.schemas import CSV_KINDS
from matinee.sources.store import Table

log = logging.getLogger("matinee")


class Workspace:
    """Reads inputs from ``data_dir`` and manages output tables under ``out_dir``.

    Inputs are read from ``<name>.parquet``. Movies, ratings and tags fall back to ``movies.csv``,
    ``ratings.csv`` and ``tags.csv``. If ``out_dir`` is omitted, tables are written to a new
    subdirectory of the checkpoint directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data = Location(spark, data_dir)
        self.out_dir = (
            str(out_dir).rstrip("/") if out_dir else make_unique_path(spark, "output")
        )
        self._inputs: dict[str, DataFrame] = {}
        self._signatures: dict[str, str] = {}
        self._building: dict[str, Lock] = {}

    def within(self, subdir: str, **overrides: DataFrame) -> Workspace:
        """Return a child workspace that writes to ``subdir`` and applies the input ``overrides``."""
        child = Workspace(self.spark, self.data.path, f"{self.out_dir}/{subdir}")
        child._inputs, child._signatures = self._inputs | overrides, self._signatures
        return child

    def signatures(self, inputs: Sequence[str]) -> list[str]:
        """Return a fingerprint per input that changes whenever one of its files changes."""
        return [self._signature(source) for source in map(self.source, inputs)]

    def csv(self, name: str) -> Location:
        return self.data / f"{CSV_KINDS[name]}.csv"

    def source(self, name: str) -> Location:
        parquet_source = self.data / f"{name}.parquet"
        is_csv_only = (
            name in CSV_KINDS
            and not parquet_source.exists()
            and self.csv(name).exists()
        )
        return self.csv(name) if is_csv_only else parquet_source

    def read(self, name: str) -> DataFrame:
        """Read an input with its declared schema. CSV files are parsed once and stored as a table."""
        if name not in self._inputs:
            source = self.source(name)
            # Record the signature before listing files, so a file arriving in between counts as new.
            self._signature(source)
            if source.path.endswith(".csv"):
                self._inputs[name] = csv_files.restore_raw_table(
                    self.prepared(name), name
                )
            else:
                self._inputs[name] = read_table(source, name)
        return self._inputs[name]

    def prepared(self, name: str, schema: dict[str, str] | None = None) -> DataFrame:
        """Return the persisted, normalized form of a CSV input. Pass ``schema`` if already known."""

        def build() -> DataFrame:
            return csv_files.normalize_table(
                csv_files.read_csv(self.csv(name), name, schema), name
            )

        return self.stage(
            f"prepared_{CSV_KINDS[name]}",
            build,
            [],
            files=self._signature(self.csv(name)),
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return stream_table(self.data / f"{name}.parquet", name, files_per_batch)

    @cached_property
    def stop_words(self) -> StopWords:
        """The ``stop_words`` input, or Spark's default English list if that input is missing."""
        if self.source("stop_words").exists():
            return StopWords(self.read("stop_words"))
        return StopWords.english(self.spark)

    def table(self, name: str, bucket_by: str | None = None) -> Table:
        return Table(self.spark, f"{self.out_dir}/{name}", bucket_by)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the persisted rows."""
        return self.table(name).replace(df)

    def report(self, name: str, metrics: DataFrame) -> None:
        """Publish a small table of run metrics and log up to 20 of its rows."""
        for row in self.publish(name, metrics).take(20):
            log.info("%s: %s", name, row.asDict())

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        inputs: Sequence[str],
        bucket_by: str | None = None,
        **settings: Any,
    ) -> DataFrame:
        """Return the table ``name``, building it unless up to date for ``inputs`` and ``settings``.

        This lets jobs share models, and lets an interrupted job resume after its last completed
        stage.
        """
        label = self._label(inputs, settings)
        table = self.table(name, bucket_by)
        with self._building.setdefault(name, Lock()):
            if table.label() == label:
                return table.read()
            log.info("Building %s", table.path)
            return table.replace(build(), label)

    def has(self, name: str, inputs: Sequence[str], **settings: Any) -> bool:
        """Return whether `stage` would reuse the persisted table ``name``."""
        return self.table(name).label() == self._label(inputs, settings)

    def _label(self, inputs: Sequence[str], settings: dict[str, Any]) -> str:
        provenance = [__version__, self.signatures(inputs), settings]
        return json.dumps(provenance, sort_keys=True, default=str)

    def _signature(self, source: Location) -> str:
        if source.path not in self._signatures:
            self._signatures[source.path] = source.signature()
        return self._signatures[source.path]
