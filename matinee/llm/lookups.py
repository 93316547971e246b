"""Lookup joins that use salting to handle skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from matinee.llm.columns import unique_column_name

# Minimum target number of rows per salt bucket.
MIN_LANE_ROWS = 4096
# Limits the broadcast size: buckets are sized so that at most this many keys need more than one.
MAX_HOT_KEYS = 100_000


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: str, rows_per_key: Column, salt: Column
) -> DataFrame:
    """Left join ``rows`` to a materialized ``lookup_df`` with one row per key, salting hot keys.

    ``rows_per_key`` is evaluated on ``lookup_df`` and gives each key's row count in ``rows``. A hot
    key's rows are bucketed by a hash of ``salt`` and its lookup row is replicated to each bucket,
    so no single task receives the whole key, regardless of session configuration. Rows with a null
    key never match and are also spread across partitions.
    """
    total_rows = lookup_df.agg(F.sum(rows_per_key)).first()[0] or 0
    n_buckets = ceil(rows_per_key / max(MIN_LANE_ROWS, total_rows // MAX_HOT_KEYS + 1))
    bucket_col = unique_column_name(rows, "lane")
    salt_hash = xxhash64(salt)
    hot_keys = lookup_df.filter(n_buckets > 1).select(on, n_buckets.alias(bucket_col))
    bucket_id = pmod(salt_hash, coalesce(bucket_col, lit(1)))
    salted = rows.join(broadcast(hot_keys), on, "left").withColumn(
        bucket_col, when(col(on).isNull(), salt_hash).otherwise(bucket_id)
    )
    replicated = lookup_df.withColumn(
        bucket_col, explode(sequence(lit(0).cast("bigint"), n_buckets - 1))
    )
    return salted.join(replicated, [on, bucket_col], "left").drop(bucket_col)


def look_up(
    rows: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    on: str,
    salt: Column | None = None,
) -> tuple[DataFrame, str]:
    """Attach the ``lookup_df`` row whose ``on`` equals ``key`` as a struct, or null if unmatched.

    Returns the joined DataFrame and the name of the struct column. If ``salt`` is given, uses
    `salted_join`, and ``lookup_df`` must have each key's row count in a ``copies`` column.
    """
    key_col = unique_column_name(rows, "key")
    match_col = unique_column_name(rows, "found")
    lookup_structs = lookup_df.select(
        col(on).alias(key_col), struct(*lookup_df.drop(on).columns).alias(match_col)
    )
    keyed = rows.withColumn(key_col, key)
    if salt is None:
        joined = keyed.join(lookup_structs, key_col, "left")
    else:
        joined = salted_join(
            keyed, lookup_structs, key_col, col(match_col)["copies"], salt
        )
    return joined.drop(key_col), match_col
