"""Data quality checks for the three input tables: data dictionary rules and cross-table checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from matinee.functions.genres import NO_GENRES
from matinee.functions.ratings import (
    MAX_RATING,
    USER_MOVIE_KEY,
    is_false_or_null,
    has_ids,
)
from matinee.functions.text import WORD_PATTERN
from matinee.functions.times import is_valid_epoch
from matinee.scratch import materialize

CHECKS = {
    "ratings": ["null_id", "bad_rating", "bad_time", "unlisted_movie", "repeated_pair"],
    "movie_tags": ["null_id", "unlisted_movie", "blank_tag"],
    "movies": ["no_title", "no_genres", "never_rated"],
}


def failing_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return failing rows with their ``failed_checks`` and count of identical rows (``copies``).

    When a user-movie key repeats, every row except one copy of the earliest counts as a duplicate.
    """
    sort_key = struct("load_day", "ts", "rating")
    distinct_rows = materialize(
        ratings.groupBy(*ratings.columns).agg(count("*").alias("copies"))
    )
    duplicate_keys = materialize(
        distinct_rows.filter(has_ids())
        .groupBy(*USER_MOVIE_KEY)
        .agg(F.sum("copies").alias("n"))
        .filter(col("n") > 1)
        .drop("n")
    )
    earliest_rows = materialize(
        distinct_rows.join(duplicate_keys, USER_MOVIE_KEY)
        .groupBy(*USER_MOVIE_KEY)
        .agg(F.min(sort_key).alias("original"))
    )
    n_duplicates = when(col("original").isNull(), 0).otherwise(
        col("copies") - sort_key.eqNullSafe(col("original")).cast("int")
    )
    copies_by_flag = create_map(
        lit(True), n_duplicates, lit(False), col("copies") - n_duplicates
    )
    flagged = (
        distinct_rows.join(earliest_rows, USER_MOVIE_KEY, "left")
        .select(*ratings.columns, explode(copies_by_flag).alias("is_repeat", "copies"))
        .filter(col("copies") > 0)
    )
    checks = {
        "null_id": ~has_ids(),
        "bad_rating": is_false_or_null(col("rating").between(0, MAX_RATING)),
        "bad_time": is_false_or_null(is_valid_epoch(col("ts"))),
        "unlisted_movie": _is_unmatched_movie(),
        "repeated_pair": col("is_repeat"),
    }
    return _filter_failed_rows(
        _look_up(flagged, movies), checks, [*ratings.columns, "copies"]
    )


def failing_tags(tags: DataFrame, movies: DataFrame) -> DataFrame:
    checks = {
        "null_id": ~has_ids(),
        "unlisted_movie": _is_unmatched_movie(),
        "blank_tag": is_false_or_null(col("tag").rlike(WORD_PATTERN)),
    }
    return _filter_failed_rows(_look_up(tags, movies), checks, tags.columns)


def failing_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    checks = {
        "no_title": is_false_or_null(col("title") != ""),
        "no_genres": is_false_or_null(~col("genres").isin("", NO_GENRES)),
        "never_rated": _is_unmatched_movie(),
    }
    return _filter_failed_rows(
        _look_up(movies, ratings.select("movie_id").distinct()), checks, movies.columns
    )


def summarize_checks(
    table_name: str, table: DataFrame, failed_rows: DataFrame
) -> DataFrame:
    """Return ``table_name, check_name, n_rows, n_failed`` for each check on the table."""
    copies = col("copies") if "copies" in failed_rows.columns else lit(1)

    def count_failures(check: str) -> Column:
        failed_copies = when(array_contains("failed_checks", check), copies)
        return coalesce(F.sum(failed_copies), lit(0)).alias(check)

    totals = map(count_failures, CHECKS[table_name])
    n_rows = table.agg(count("*")).scalar()
    counts = failed_rows.agg(*totals).unpivot(
        [], CHECKS[table_name], "check_name", "n_failed"
    )
    return counts.select(
        lit(table_name).alias("table_name"),
        "check_name",
        n_rows.alias("n_rows"),
        "n_failed",
    )


def _look_up(rows: DataFrame, reference: DataFrame) -> DataFrame:
    return rows.join(
        reference.select("movie_id", lit(True).alias("found")), "movie_id", "left"
    )


def _is_unmatched_movie() -> Column:
    return col("movie_id").isNotNull() & col("found").isNull()


def _filter_failed_rows(
    rows: DataFrame, checks: Mapping[str, Column], columns: list[str]
) -> DataFrame:
    failed_checks = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    return rows.filter(greatest(*checks.values())).select(
        *columns, failed_checks.alias("failed_checks")
    )
