"""Read the corpus tables and locate the tokenizer files used by the queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matinee.llm.tiles import target_partition_bytes
from matinee.sources.files import Location


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning it if it is too small to use all cores."""
    source = Location(spark, data_dir) / f"{name}.parquet"
    df = spark.read.parquet(source.path)
    n_cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) < n_cores and source.size() < target_partition_bytes(spark):
        return df.repartition(n_cores)
    return df


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(tokenizer_dir, name)
