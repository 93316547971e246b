"""Versioned output tables with atomic commits.

A table is a directory of immutable Parquet parts and numbered manifests, each listing the parts
in one version of the table. A write adds a part and then commits a manifest. If a job fails in
between, the previous version stays current. Committed parts are never overwritten or deleted.
Each table supports only one writer at a time.

The cost of a small write is proportional to its size. Large parts are bucketed by key, so a lookup
of a few keys scans only a few buckets, and small parts are compacted with each other rather than
into the large ones.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from matinee.session import COMPRESSION, writing
from matinee.sources.files import Location

# Compact the newest parts when the part count exceeds this limit.
MAX_PARTS = 16
BUCKET_BYTES = 1 << 26
MAX_BUCKETS = 1 << 16

Record = dict[str, Any]


class Table:
    """A versioned Parquet table. Writes that pass a streaming ``batch`` ID are idempotent.

    ``bucket_by`` is the lookup column for `read_for` and must be part of every upsert key.
    """

    def __init__(self, spark: SparkSession, path: str, bucket_by: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.bucket_by = bucket_by

    def exists(self) -> bool:
        return bool(self._current())

    def n_writes(self) -> int:
        return self._current().get("number", 0)

    def version(self) -> str:
        """Return a version identifier that changes with every write."""
        return f"version {self.n_writes()}"

    def label(self) -> str | None:
        """Return the caller-supplied source label from the last `replace`."""
        return self._current().get("label")

    def read(self) -> DataFrame:
        if not (manifest := self._current()):
            raise FileNotFoundError(f"No table has been published at {self.path}.")
        return self._rows(manifest)

    def read_for(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose ``bucket_by`` value appears in ``rows``.

        If the table does not exist yet, return an empty DataFrame with the schema of ``rows``.
        """
        if not (manifest := self._current()):
            return rows.limit(0)
        buckets = None
        if (
            max_buckets := max(part["rows"]["n_buckets"] for part in manifest["parts"])
        ) > 1:
            buckets = [
                r[0]
                for r in rows.select(self._bucket(max_buckets)).distinct().collect()
            ]
        stored = self._rows(manifest, buckets)
        keys = rows.select(self.bucket_by).distinct()
        return stored.join(keys, self.bucket_by, "semi").select(*stored.columns)

    def read_or_start(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, initializing it from ``build_fn`` if it does not exist."""
        return self.read() if self.exists() else self.replace(build_fn())

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        manifest = {
            "schema": rows.schema.jsonValue(),
            "parts": [{"rows": self._write(rows)}],
        }
        self._commit({**manifest, "label": label, "number": self.n_writes()})
        return self._rows(manifest)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        if (manifest := self._next(rows, batch)) is not None:
            self._add(manifest, {"rows": self._write(rows)})

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        batch: int | None = None,
        touched: DataFrame | None = None,
    ) -> None:
        """Insert ``rows``, replacing all stored rows with a matching ``key``.

        To also delete keys that have no replacement rows, pass all affected keys as ``touched``.
        """
        if (manifest := self._next(rows, batch)) is None:
            return
        part = {"rows": self._write(rows)}
        if touched is not None and manifest["parts"]:
            part["keys"] = self._write(touched.select(*key), part["rows"]["n_buckets"])
        self._add({**manifest, "key": list(key)}, part)

    def _add(self, manifest: Record, new_part: Record) -> None:
        parts = [*manifest["parts"], new_part]
        if len(parts) > MAX_PARTS:
            sizes, start = [part["rows"]["n_bytes"] for part in parts], len(parts) - 2
            # Limit write amplification: compact an older part only with at least as much new data.
            while start and sizes[start - 1] <= sum(sizes[start:]):
                start -= 1
            to_compact = {**manifest, "parts": parts[start:]}
            compacted = {"rows": self._write(self._rows(to_compact))}
            if start and any("keys" in part for part in parts[start:]):
                affected_keys = self._claims(to_compact, 0).drop("_owner")
                compacted["keys"] = self._write(
                    affected_keys, compacted["rows"]["n_buckets"]
                )
            parts[start:] = [compacted]
        self._commit({**manifest, "parts": parts})

    def _rows(self, manifest: Record, buckets: list[int] | None = None) -> DataFrame:
        dirs = [part["rows"] for part in manifest["parts"]]
        if "key" not in manifest or len(dirs) == 1:
            return self._scan(manifest, dirs, buckets)
        part_dfs = [self._scan(manifest, [part_dir], buckets) for part_dir in dirs]
        return (
            _union_with_index(part_dfs, "_part", 0)
            .join(self._claims(manifest, 1, buckets), manifest["key"], "left")
            .filter(col("_part") >= coalesce("_owner", lit(0)))
            .select(*part_dfs[0].columns)
        )

    def _claims(
        self, manifest: Record, start: int, buckets: list[int] | None = None
    ) -> DataFrame:
        """Return each key in the parts from ``start`` on, with its latest part as ``_owner``."""
        key_dfs = [
            self._scan(manifest, [part.get("keys", part["rows"])], buckets).select(
                *manifest["key"]
            )
            for part in manifest["parts"][start:]
        ]
        grouped = _union_with_index(key_dfs, "_owner", start).groupBy(*manifest["key"])
        return grouped.agg(F.max("_owner").alias("_owner"))

    def _scan(
        self, manifest: Record, dirs: list[Record], buckets: list[int] | None
    ) -> DataFrame:
        paths = []
        for part_dir in dirs:
            path = f"{self.path}/{part_dir['name']}"
            if part_dir["n_buckets"] == 1 or buckets is None:
                paths.append(path)
            else:
                targets = {
                    f"bucket={bucket % part_dir['n_buckets']}" for bucket in buckets
                }
                paths += [
                    f"{path}/{n}"
                    for n in Location(self.spark, path).names()
                    if n in targets
                ]
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(self.bucket_by), lit(n_buckets))

    def _current(self) -> Record:
        """Return the latest manifest, or an empty dict if there is none.

        Version numbers are contiguous, so an exponential search avoids listing the directory.
        """
        upper = 1
        while self._file(upper).exists():
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        latest = upper // 2 + bisect(
            candidates, False, key=lambda n: not self._file(n).exists()
        )
        return json.loads(self._file(latest).read_text()) if latest else {}

    def _file(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/_versions/{number:012d}.json")

    def _next(self, rows: DataFrame, batch: int | None) -> Record | None:
        """Return the base manifest for the next write, or None if ``batch`` was already applied."""
        manifest = self._current() or {
            "schema": rows.schema.jsonValue(),
            "parts": [],
            "number": 0,
        }
        if batch is None:
            return manifest
        return (
            None
            if batch <= manifest.get("batch", batch - 1)
            else {**manifest, "batch": batch}
        )

    def _write(self, rows: DataFrame, n_buckets: int | None = None) -> Record:
        """Write a part directory. The bucket count defaults to a power of two based on its size."""
        name = f"part-{uuid.uuid4().hex}"
        part_dir = Location(self.spark, self.path) / name
        writer = rows.write
        if (n_buckets or 1) > 1:
            df = rows.withColumn("bucket", self._bucket(n_buckets)).hint(
                "rebalance", "bucket"
            )
            writer = df.write.partitionBy("bucket")
        # Buckets are sized in bytes, so stronger compression would make each lookup scan more rows.
        if not self.bucket_by:
            writer = writer.option("compression", COMPRESSION)
        with writing(rows.sparkSession):
            writer.parquet(part_dir.path)
        n_bytes = part_dir.size()
        if n_buckets or not self.bucket_by or n_bytes <= BUCKET_BYTES:
            return {"name": name, "n_bytes": n_bytes, "n_buckets": n_buckets or 1}
        n_needed = min(1 << (n_bytes // BUCKET_BYTES).bit_length(), MAX_BUCKETS)
        bucketed = self._write(
            self.spark.read.schema(rows.schema).parquet(part_dir.path), n_needed
        )
        part_dir.remove()
        return bucketed

    def _commit(self, manifest: Record) -> None:
        number = manifest["number"] + 1
        self._file(number).create_text(json.dumps({**manifest, "number": number}))


def _union_with_index(dfs: list[DataFrame], name: str, start: int) -> DataFrame:
    indexed_dfs = [
        df.withColumn(name, lit(index)) for index, df in enumerate(dfs, start)
    ]
    return reduce(DataFrame.union, indexed_dfs)
