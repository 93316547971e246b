"""Tiled pairwise comparison of two arbitrarily large groups of rows, with bounded task size.

Both groups are hash-partitioned into blocks, and each pair of blocks forms a tile. Only input rows
are shuffled; row pairs exist only within a task.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)


def target_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    setting = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    number, unit = re.fullmatch(r"(\d+)([kmgt]?)b?", setting.strip().lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


def hash_to_block(key: Column | str, n_blocks: Column | str) -> Column:
    return pmod(xxhash64(key), n_blocks)


def explode_blocks(n_blocks: str) -> Column:
    """Generate one row per block ID, from 0 to ``n_blocks - 1``."""
    return explode(sequence(lit(0).cast("bigint"), col(n_blocks) - 1))


def replicate_to_tiles(df: DataFrame, key: Column | str) -> DataFrame:
    """Replicate each row to every tile that pairs its block with a block of the other group.

    Each row specifies its ``group`` with ``n_blocks`` blocks and an ``other_group`` with
    ``other_blocks`` blocks, which may be the same group. These columns are replaced by ``tile``
    and ``side``. Two rows in a tile should be compared if their sides sum to 0: a tile has sides
    -1 and 1, or only side 0 when a block is paired with itself.
    """
    own_block = struct(col("group"), hash_to_block(key, "n_blocks").alias("block"))
    other_block = struct(col("other_group").alias("group"), col("block"))
    return (
        df.withColumn("block", explode_blocks("other_blocks"))
        .withColumns(
            {
                "tile": array(
                    least(own_block, other_block), greatest(own_block, other_block)
                ).cast("string"),
                "side": when(own_block < other_block, -1)
                .when(own_block > other_block, 1)
                .otherwise(0),
            }
        )
        .drop("group", "n_blocks", "other_group", "other_blocks", "block")
    )


def apply_per_tile(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``tile``."""

    def process_tile(tile: pa.Table) -> pa.Table:
        return func(tile.drop_columns("tile"))

    return df.groupBy("tile").applyInArrow(process_tile, schema)
