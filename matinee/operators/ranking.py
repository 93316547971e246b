"""Skew-tolerant ranking within groups. No single task sorts an entire large group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from matinee.functions.scores import quantize_score
from matinee.scratch import materialize

# Largest k for which Spark applies a window group limit before shuffling for a ranking window.
GROUP_LIMIT = 1000
NUM_SALT_BUCKETS = 64


def top_k(
    rows: DataFrame, by: Sequence[str], score: Column | str, tie: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a ``rank``, breaking ties by ascending ``tie``."""
    order_by = [quantize_score(score).desc(), tie]

    def rank_and_limit(df: DataFrame, *keys: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("rank", rank).filter(col("rank") <= k)

    if k > GROUP_LIMIT:
        rows = rank_and_limit(rows, *by, pmod(xxhash64(tie), lit(NUM_SALT_BUCKETS)))
    return rank_and_limit(rows, *by)


def number_rows(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "place",
) -> DataFrame:
    """Add a 1-based row number within each group, and the ``group_size``.

    Range partitioning spreads a large group over many tasks. Each task numbers its own partition,
    and the window that computes the offsets runs only over per-partition row counts.
    """
    group_keys = ["_all", *by]
    partitioned = materialize(
        rows.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {
                "_all": lit(True),
                "_stretch": spark_partition_id(),
                "_at": monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*group_keys)
    n_preceding = F.sum("_rows").over(group_window.orderBy("_stretch")) - col("_rows")
    offsets = (
        partitioned.groupBy(*group_keys, "_stretch")
        .agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
        .select(
            *by,
            "_stretch",
            (n_preceding - col("_first") + 1).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    row_number = (col("_at") + col("_shift")).alias(output_col)
    return partitioned.join(offsets, [*by, "_stretch"]).select(
        *rows.columns, row_number, "group_size"
    )


def add_exclusive_cumsum(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over preceding group rows, partitioned as in `number_rows`."""
    partition_keys = [*by, "_stretch"]
    partitioned = materialize(
        rows.repartitionByRange(*by, *order_by).withColumn(
            "_stretch", spark_partition_id()
        )
    )

    def sum_preceding(keys: Sequence[str], *sort_cols: Column | str) -> Column:
        window = Window.partitionBy(*keys).orderBy(*sort_cols)
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(value_col)

    partition_sums = partitioned.groupBy(*partition_keys).agg(
        F.sum(value_col).alias(value_col)
    )
    offsets = partition_sums.select(
        *partition_keys, sum_preceding(by, "_stretch").alias("_shift")
    )
    cumsum = col("_shift") + sum_preceding(partition_keys, *order_by)
    return partitioned.join(offsets, partition_keys).select(
        *rows.columns, cumsum.alias(output_col)
    )


def first_places(rows: DataFrame, count: Column) -> DataFrame:
    """Explode each row over ``place`` 1 to ``count``, for an equi-join with numbered rows."""
    row_numbers = sequence(lit(1).cast("bigint"), count.cast("bigint"))
    return rows.filter(count > 0).withColumn("place", explode(row_numbers))
