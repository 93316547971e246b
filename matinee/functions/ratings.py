"""Filter predicates for ratings tables.

Spark orders NaN above every number, so the upper bound on ratings also excludes NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

MAX_RATING = 5.0
MIN_LIKE_RATING = 4.0
USER_MOVIE_KEY = ["user_id", "movie_id"]


def has_ids() -> Column:
    return col("user_id").isNotNull() & col("movie_id").isNotNull()


def is_valid_rating() -> Column:
    """Match rows that are valid for the user-item matrix: non-null ids and a rating from 0 to 5."""
    return has_ids() & col("rating").between(0, MAX_RATING)


def is_rated() -> Column:
    """Match valid rows with a positive rating, since the rating models treat 0 as unrated."""
    return is_valid_rating() & (col("rating") > 0)


def is_like(min_rating: float | Column = MIN_LIKE_RATING) -> Column:
    return has_ids() & col("rating").between(min_rating, MAX_RATING)


def is_false_or_null(condition: Column) -> Column:
    """Match rows that a filter on ``condition`` would drop, including those where it is null."""
    return ~condition.eqNullSafe(True)
