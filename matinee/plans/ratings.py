"""Jobs that profile and reshape the ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matinee.functions.ratings import MIN_LIKE_RATING, is_like
from matinee.operators import content_lists, graph, matrix, profiling
from matinee.plans import stages
from matinee.plans.workspace import Workspace


def ratings_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report table sizes, user-item matrix shape and sparsity, and typical ratings per user."""
    return stages.profile(Workspace(spark, data_dir, out_dir))


def approx_ratings_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and overall distinct users, movies and matrix cells from stored sketches."""
    workspace = Workspace(spark, data_dir, out_dir)
    sketches = workspace.stage(
        "monthly_sketches",
        lambda: profiling.monthly_sketches(workspace.read("ratings")),
        stages.RATING_INPUTS,
    )
    return profiling.sketch_estimates(sketches)


def approx_activity_quantiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of the rating counts per user and per movie."""
    return profiling.activity_quantiles(
        Workspace(spark, data_dir, out_dir).read("ratings"), percents
    )


def ratings_per_user(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count every user's ratings and distinct movies."""
    return profiling.user_activity(
        profiling.pair_totals(Workspace(spark, data_dir, out_dir).read("ratings"))
    )


def user_item_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate ratings by user and movie, keeping the highest rating."""
    return matrix.collapse(Workspace(spark, data_dir, out_dir).read("ratings"))


def user_rating_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the full user-item matrix as one sparse row per user."""
    return matrix.to_sparse_rows(user_item_matrix(spark, data_dir, out_dir))


def user_item_pivot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, width: int = 10
) -> DataFrame:
    """Pivot the matrix to zero-filled wide format for the most rated movies."""
    return matrix.to_wide_rows(user_item_matrix(spark, data_dir, out_dir), width)


def user_top_rated(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, top_n: int = 5
) -> DataFrame:
    """List every user's top-rated movies with title and genres."""
    return stages.top_rated(Workspace(spark, data_dir, out_dir), top_n)


def liked_movies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_rating: float = MIN_LIKE_RATING,
) -> DataFrame:
    """List every user's liked catalog movies with their content scoring weights."""
    workspace = Workspace(spark, data_dir, out_dir)
    likes = (
        workspace.read("ratings")
        .filter(is_like(min_rating))
        .join(workspace.read("movies"), "movie_id", "semi")
    )
    return content_lists.viewing_history(likes, min_rating)


def user_genre_affinity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize every user's ratings by genre."""
    workspace = Workspace(spark, data_dir, out_dir)
    return profiling.genre_affinity(stages.cells(workspace), workspace.read("movies"))


def dense_core_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_cells: int = 5,
) -> DataFrame:
    """Return the matrix's k-core, where every user and movie has at least ``min_cells`` ratings."""
    return graph.k_core(stages.cells(Workspace(spark, data_dir, out_dir)), min_cells)
