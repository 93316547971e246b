"""The user-item matrix in long format, and other views of the raw ratings.

A *cell* is a user's highest positive rating for a movie. The rating models are trained on cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from matinee.functions.ratings import USER_MOVIE_KEY, is_valid_rating, is_rated
from matinee.functions.scores import l2_norm
from matinee.scratch import materialize_with_count

# Target rows per aggregation task. Nearly every row is a distinct pair, so this drives task memory.
TASK_ROWS = 1_000_000
# Maximum rows per key that a window may sort in a single task.
GROUP_ROWS = 100_000

Step = Callable[[DataFrame], DataFrame]


def repartition_by_size(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition large inputs by ``keys``, scaling with ``n_rows`` to keep task size bounded."""
    return (
        rows
        if n_rows <= TASK_ROWS
        else rows.repartition(_partition_count(rows, n_rows), *keys)
    )


def apply_by_group_size(
    rows: DataFrame, key: str, small: Step, large: Step
) -> DataFrame:
    """Apply ``large`` to the rows of hot keys and ``small`` to the rest. ``key`` must not be null.

    ``small`` receives rows partitioned by ``key``, so its windows and aggregations need no further
    shuffle.
    """
    hot_keys, n_hot = materialize_with_count(
        rows.groupBy(key).count().filter(col("count") > GROUP_ROWS)
    )
    small_result = small(
        repartition_by_size(
            rows.join(hot_keys, key, "anti") if n_hot else rows, rows.count(), key
        )
    )
    return (
        small_result.unionByName(large(rows.join(hot_keys, key, "semi")))
        if n_hot
        else small_result
    )


def by_pair(ratings: DataFrame, condition: Column | None, *aggs: Column) -> DataFrame:
    """Aggregate the rows matching ``condition`` by user and movie, keeping task size bounded.

    Large inputs are range-partitioned and kept sorted. Each partition then holds a few users with
    nearly all their pairs, so later per-user sums are computed map-side, before the shuffle. A very
    large user history is still split across partitions.
    """
    rows = ratings if condition is None else ratings.filter(condition)
    n_rows = ratings.count()
    if n_rows <= TASK_ROWS:
        return rows.groupBy(*USER_MOVIE_KEY).agg(*aggs)
    partitioned = rows.repartitionByRange(
        _partition_count(rows, n_rows), *USER_MOVIE_KEY
    )
    return (
        partitioned.groupBy(*USER_MOVIE_KEY)
        .agg(*aggs)
        .sortWithinPartitions(*USER_MOVIE_KEY)
    )


def collapse(ratings: DataFrame, *more: Column) -> DataFrame:
    """Deduplicate ratings to each pair's highest rating (including 0) and its source row count."""
    max_rating = F.max("rating").alias("rating")
    return by_pair(
        ratings, is_valid_rating(), max_rating, count("*").alias("n_rows"), *more
    )


def rated_cells(ratings: DataFrame, *more: Column) -> DataFrame:
    """Return ``user_id, movie_id, rating`` for every cell, plus any aggregates in ``more``."""
    return by_pair(ratings, is_rated(), F.max("rating").alias("rating"), *more)


def new_or_increased_cells(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming cells that are new or have a higher rating than the existing ones."""
    old_ratings = existing.select(*USER_MOVIE_KEY, col("rating").alias("before"))
    is_new_or_higher = col("before").isNull() | (col("rating") > col("before"))
    return (
        incoming.join(old_ratings, USER_MOVIE_KEY, "left")
        .filter(is_new_or_higher)
        .select(*incoming.columns)
    )


def diff_matrices(old: DataFrame, new: DataFrame) -> DataFrame:
    """Add ``old_rating`` and an ``outcome`` (inserted, raised or kept) to every row of ``new``."""
    outcome = (
        when(col("old_rating").isNull(), "inserted")
        .when(col("rating") > col("old_rating"), "raised")
        .otherwise("kept")
    )
    old_ratings = old.select(*USER_MOVIE_KEY, col("rating").alias("old_rating"))
    return new.join(old_ratings, USER_MOVIE_KEY, "left").withColumn("outcome", outcome)


def to_sparse_rows(matrix: DataFrame) -> DataFrame:
    """Return one row per user: ascending ``movie_ids``, their ``ratings`` and the L2 ``norm``."""
    cell = when(col("rating") > 0, struct("movie_id", "rating"))
    return (
        matrix.groupBy("user_id")
        .agg(
            sort_array(collect_list(cell)).alias("cells"),
            l2_norm("rating").alias("norm"),
        )
        .select(
            "user_id",
            col("cells.movie_id").alias("movie_ids"),
            col("cells.rating").alias("ratings"),
            "norm",
        )
    )


def to_wide_rows(matrix: DataFrame, width: int) -> DataFrame:
    """Pivot the ``width`` most rated movies into zero-filled columns, and include their ids."""
    popularity = matrix.groupBy("movie_id").count().orderBy(desc("count"), "movie_id")
    movie_ids = lit([row.movie_id for row in popularity.take(width)]).cast(
        "array<bigint>"
    )

    def pivot_column(index: int) -> Column:
        rating = when(col("movie_id") == get(movie_ids, index), col("rating"))
        return coalesce(F.max(rating), lit(0.0)).alias(f"top_{index + 1}")

    return (
        matrix.groupBy("user_id")
        .agg(*map(pivot_column, range(width)))
        .withColumn("movie_ids", movie_ids)
    )


def top_ratings_per_user(ratings: DataFrame, top_n: int) -> DataFrame:
    """Return each user's ``top_n`` rows by rating. Duplicates are kept and ranked separately."""
    rank = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("rating"), "movie_id")
    )
    ranked = ratings.filter(is_valid_rating()).select(
        "user_id", rank.alias("rank"), "movie_id", "rating"
    )
    return ranked.filter(col("rank") <= top_n)


def _partition_count(rows: DataFrame, n_rows: int) -> int:
    return max(
        math.ceil(n_rows / TASK_ROWS), rows.sparkSession.sparkContext.defaultParallelism
    )
