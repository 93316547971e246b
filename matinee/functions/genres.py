"""Column expressions for the catalogue's pipe-separated genres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    coalesce,
    greatest,
    lit,
    replace,
    size,
    split,
)

NO_GENRES = "(no genres listed)"


def genres_to_text(genres: Column | str = "genres") -> Column:
    """Convert pipe-separated genres to space-separated text."""
    return replace(genres, lit("|"), lit(" "))


def parse_genres(genres: Column | str = "genres") -> Column:
    """Return the distinct genres verbatim, or an empty array for null and ``NO_GENRES``."""
    genre_array = split(coalesce(genres, lit("")), r"\|")
    return array_except(genre_array, lit(["", NO_GENRES]))


def genre_jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two genre sets, or 0 if both are empty."""
    n_shared = size(array_intersect(left, right))
    return n_shared / greatest(size(left) + size(right) - n_shared, lit(1))
