"""Similarity search index for the content model.

Many movies have identical documents, typically just a common set of genres. They are deduplicated
into one *group*, identified by its lowest movie id. Searches compare groups and expand them to
movies only at the end, taking only as many members as the result needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, least, lit

from matinee.operators.nearest import best_matches
from matinee.operators.ranking import first_places, top_k
from matinee.operators.sparse import as_matches, as_queries, fingerprint
from matinee.scratch import materialize


def group_members(movies: DataFrame, vectors: DataFrame) -> DataFrame:
    """Group ``movies`` with identical vectors and return ``movie_id, group_id, group_size``.

    ``vectors`` has columns ``movie_id, term, weight`` and may include other movies.
    """
    fingerprints = vectors.groupBy("movie_id").agg(fingerprint("term").alias("print"))
    fingerprinted_movies = materialize(
        movies.join(fingerprints, "movie_id", "left")
        .select("movie_id", "print.*")
        .fillna(0)
    )
    aggregations = F.min("movie_id").alias("group_id"), count("*").alias("group_size")
    groups = fingerprinted_movies.groupBy("high", "low").agg(*aggregations)
    return fingerprinted_movies.join(groups, ["high", "low"]).drop("high", "low")


def group_vectors(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the vector of each group's representative movie as ``group_id, term, weight``."""
    representatives = members.filter(col("movie_id") == col("group_id"))
    return vectors.join(representatives, "movie_id", "semi").withColumnRenamed(
        "movie_id", "group_id"
    )


@dataclass(frozen=True)
class ContentIndex:
    """One vector per group, plus the movie-to-group mapping.

    ``vectors``: ``group_id, term, weight``. Movies without terms form a group with no rows here.
    ``members``: ``movie_id, group_id, group_size``.
    ``offered``: optional ``group_id`` allowlist; by default a search may match any group.
    """

    vectors: DataFrame
    members: DataFrame
    offered: DataFrame | None = None

    @classmethod
    def build(cls, movies: DataFrame, vectors: DataFrame) -> ContentIndex:
        """Index ``movies`` from ``movie_id, term, weight`` rows, which may include other movies."""
        members = materialize(group_members(movies, vectors))
        return cls(materialize(group_vectors(members, vectors)), members)

    @property
    def groups(self) -> DataFrame:
        """One ``group_id, group_size`` row per group."""
        representatives = self.members.filter(col("movie_id") == col("group_id"))
        return representatives.select("group_id", "group_size")

    def as_queries(self) -> DataFrame:
        return as_queries(self.vectors, "group_id", "term")

    def as_matches(self) -> DataFrame:
        if self.offered is None:
            return as_matches(self.vectors, "group_id", "term")
        return as_matches(
            self.vectors.join(self.offered, "group_id", "semi"), "group_id", "term"
        )

    def closest(self, queries: DataFrame) -> DataFrame:
        """Return the ``k`` nearest groups for each group ``query_id``, including self-matches."""
        return best_matches(
            self.as_queries().join(queries, "query_id"), self.as_matches()
        )

    def first_members(
        self, scored: DataFrame, max_take: int, *extra_cols: str
    ) -> DataFrame:
        """Expand each ``query_id, match_id, score, take`` row to the group's first ``take`` movies.

        A null ``match_id`` means the whole catalog, whose first movies pad short results. ``take``
        must not exceed ``max_take``, as only that many members are ranked per group.
        """
        sizes = self.groups.withColumnRenamed("group_id", "match_id")
        size = coalesce("group_size", self.members.agg(count("*")).scalar())
        slots = first_places(
            scored.join(sizes, "match_id", "left"), least("take", size)
        )
        memberships = self.members.withColumn(
            "group_id", explode(array("group_id", lit(None)))
        )
        ranked_members = top_k(
            memberships, ["group_id"], lit(0), "movie_id", max_take
        ).select("movie_id", "group_id", col("rank").cast("bigint").alias("at"))
        join_cond = col("match_id").eqNullSafe(col("group_id")) & (
            col("place") == col("at")
        )
        return slots.join(ranked_members, join_cond).select(
            "query_id", *extra_cols, "movie_id", "score"
        )
