"""Movie catalog metadata lookups and change data capture (CDC)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct

from matinee.functions.genres import parse_genres, genres_to_text


def describe(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` and space-separated ``genres``; both are null for movies not in the catalog."""
    details = movies.select("movie_id", "title", genres_to_text().alias("genres"))
    return df.join(details, "movie_id", "left").select(*df.columns, "title", "genres")


def with_genre_set(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``genres`` as a set, which is empty for movies not in the catalog."""
    return df.join(movies.select("movie_id", "genres"), "movie_id", "left").withColumn(
        "genres", parse_genres()
    )


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one row per movie and ``genre``."""
    return movies.select("movie_id", "title", explode(parse_genres()).alias("genre"))


def is_known_change() -> Column:
    return col("change_kind").isin("upsert", "delete")


def init_catalog(movies: DataFrame) -> DataFrame:
    """Add the change-tracking columns that ``apply_changes`` maintains."""
    return movies.withColumns(
        {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "change_id": lit(None).cast("bigint"),
            "deleted": lit(False),
        }
    )


def apply_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest version of each movie in ``changes``, by change time, then arrival order.

    Deletes leave a tombstone row so that an older, late-arriving update cannot restore the movie.
    """
    updates = changes.filter(is_known_change())
    updates = updates.withColumn("deleted", col("change_kind") == "delete").select(
        *catalog.columns
    )
    # Structs compare field by field, and null sorts first.
    version = struct("changed_at", "change_id", "deleted", "title", "genres")
    versions = catalog.join(updates, "movie_id", "semi").unionByName(updates)
    return (
        versions.groupBy("movie_id")
        .agg(F.max(version).alias("last"))
        .select("movie_id", "last.*")
        .select(*catalog.columns)
    )


def current_movies(catalog: DataFrame) -> DataFrame:
    return catalog.filter(~col("deleted")).select(
        "movie_id", "title", "genres", "change_id"
    )
