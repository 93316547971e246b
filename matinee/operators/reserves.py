"""Incremental top-k neighbour maintenance with a bounded reserve per movie (after Yi et al. 2003).

A movie's *reserve* is its neighbour list, followed by extra candidates and an upper bound on all
other movies. Its rows are ``movie_id, rank, neighbor_id, similarity, kind, square``, of these kinds:

``self``     the movie itself at rank 1, with its squared L2 norm in ``square``.
``exact``    a neighbour with its exact similarity.
``at_most``  a neighbour with only an upper bound on its similarity.
``rest``     a bound that no movie outside the reserve outranks. If absent, none of them is similar.

Ratings in the user-movie matrix (``cells``) only increase, so norms grow and the similarity of a
pair with an unchanged dot product can only decrease, which keeps the bound valid. A changed pair
has its exact delta added to its stored similarity, or to the bound if none is stored. A list is
correct if all its entries are exact. Only the other lists, flagged ``is_open``, are recomputed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    stack,
    struct,
    when,
)

from matinee.functions.columns import select_as
from matinee.functions.ratings import MAX_RATING, USER_MOVIE_KEY
from matinee.functions.scores import SCORE_SCALE
from matinee.operators import nearest
from matinee.operators.item_cf import LINK, NEIGHBORS
from matinee.operators.ranking import top_k
from matinee.operators.sparse import as_matches, as_queries, divide_by_norms
from matinee.scratch import materialize, materialize_with_metrics

# These affect performance only: rows per reserve, and the maximum changed ratings per user to join
# with that user's history. The movies of a user above the limit are recomputed instead.
RESERVE = 2 * NEIGHBORS
MAX_RISES = 256
# A movie is also recomputed if its changed pairs outnumber its ratings by more than this, which
# keeps the pair count of any batch proportional to the size of the stored model.
MAX_PAIRS = 128

COLUMNS = ["movie_id", "rank", "neighbor_id", "similarity", "kind", "square"]

_union_by_name = partial(
    reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
)


def build(cells: DataFrame) -> DataFrame:
    """Build the reserves of all rated movies from scratch."""
    squared_norms = cells.groupBy("movie_id").agg(
        F.sum(F.pow("rating", 2)).alias("square")
    )
    movies = materialize(squared_norms).withColumn("is_open", lit(True))
    return _recompute_reserves(cells, cells, movies, nearest.best_matches)


def select_top_neighbors(reserves: DataFrame) -> DataFrame:
    """Return the neighbour model: ``movie_id, rank, neighbor_id, similarity``."""
    return reserves.filter(col("rank") <= NEIGHBORS).select(COLUMNS[:4])


def merge_user_histories(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` ratings into users' ``existing`` ones, keeping the highest per key.

    Returns ``user_id, movie_id, rating, rise``, where ``rise`` is the increase in the rating.
    """
    return (
        _union_by_name([existing.withColumn("before", col("rating")), incoming])
        .groupBy(USER_MOVIE_KEY)
        .agg(
            F.max("rating").alias("rating"),
            (F.max("rating") - coalesce(F.max("before"), lit(0.0))).alias("rise"),
        )
    )


def product_changes(changed: DataFrame) -> DataFrame:
    """Compute dot product deltas (``movie_id, neighbor_id, change``) from `merge_user_histories`.

    A product of two ratings grows by the increase in each times the midpoint of the other, so a
    changed rating is joined only with the same user's ratings. If there is an ``is_open`` column,
    pairs with both movies flagged are skipped, because both lists will be recomputed.
    """
    midpoint = col("rating") - col("rise") / 2
    needs_recompute = col("is_open") if "is_open" in changed.columns else lit(False)
    neighbor_ratings = select_as(
        changed,
        user_id="user_id",
        neighbor_id="movie_id",
        midpoint=midpoint,
        other_open=needs_recompute,
    )
    return (
        changed.filter(col("rise") > 0)
        .join(neighbor_ratings, "user_id")
        .filter(
            (col("movie_id") != col("neighbor_id"))
            & ~(needs_recompute & col("other_open"))
        )
        .select(*LINK, (col("rise") * col("midpoint")).alias("change"))
    )


def update_reserves(reserves: DataFrame, changed: DataFrame) -> DataFrame:
    """Apply ``changed`` (from `merge_user_histories`); ``is_open`` flags the lists to recompute."""
    increases = changed.filter(col("rise") > 0)
    counts = count("*").alias("n_cells"), count_if(col("rise") > 0).alias("n_rises")
    user_counts = materialize(
        changed.groupBy("user_id").agg(*counts).filter(col("n_rises") > 0)
    )
    heavy_users = materialize(
        user_counts.filter(col("n_rises") > MAX_RISES).select("user_id")
    )
    movies_to_recompute = _find_movies_to_recompute(
        reserves, changed.join(user_counts, "user_id")
    )
    movie_stats = materialize(
        _compute_movie_norms(reserves, increases, movies_to_recompute)
    )
    flagged = changed.join(movie_stats.select("movie_id", "facts.is_open"), "movie_id")
    deltas = product_changes(materialize(flagged.join(heavy_users, "user_id", "anti")))
    self_pairs = select_as(increases, movie_id="movie_id", neighbor_id="movie_id")
    pairs = (
        _build_pair_updates(_union_by_name([reserves, deltas, self_pairs]))
        .join(movie_stats.toDF("movie_id", "own"), "movie_id")
        .filter(~col("own.is_open") | (col("movie_id") == col("neighbor_id")))
        .join(movie_stats.toDF("neighbor_id", "other"), "neighbor_id")
    )

    movie = col("own")
    neighbor = col("other")
    stored_score = col("known")
    is_self = col("movie_id") == col("neighbor_id")
    is_bound = col("bound_of").isNotNull()
    old_score = coalesce(stored_score, least(movie.rest, neighbor.rest))
    new_score = old_score * movie.shrink * neighbor.shrink + col("change") / sqrt(
        movie.square * neighbor.square
    )
    # A rescaled bound may round differently from scores it tied with, so add one quantization step.
    bound = when(movie.shrink == 1, stored_score).otherwise(
        movie.rest * movie.shrink + 1 / SCORE_SCALE
    )
    pair_kind = when(coalesce("is_exact", old_score == 0), "exact").otherwise("at_most")
    entries = select_as(
        pairs,
        movie_id="movie_id",
        neighbor_id="neighbor_id",
        similarity=when(is_self, 1.0)
        .when(is_bound, bound)
        .otherwise(least(new_score, lit(1.0))),
        kind=when(is_self, "self").when(is_bound, "rest").otherwise(pair_kind),
        square=when(is_self, movie.square),
        is_open=movie.is_open,
    )
    return _rank_and_prune(entries)


def revise(reserves: DataFrame, changed: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the result of `update_reserves` and count the lists that need recomputing."""
    n_to_recompute = count_if(col("is_open") & (col("rank") == 1))
    updated, metrics = materialize_with_metrics(
        update_reserves(reserves, changed), n=n_to_recompute
    )
    return updated, metrics["n"]


def repair_reserves(
    reserves: DataFrame, n_to_recompute: int, cells: DataFrame
) -> DataFrame:
    """Recompute the lists flagged by `update_reserves` from the histories of their raters."""
    if not n_to_recompute:
        return reserves.select(COLUMNS)
    movies = reserves.filter(col("kind") == "self").select(
        "movie_id", "square", "is_open"
    )
    query_ratings = materialize(
        cells.join(movies.filter("is_open"), "movie_id", "semi")
    )
    if n_to_recompute <= nearest.FEW_QUERIES:
        search_fn = _search_with_broadcast
    else:
        cells = materialize(
            cells.join(query_ratings.select("user_id").distinct(), "user_id", "semi")
        )
        search_fn = nearest.best_matches
    valid_reserves = reserves.filter("NOT is_open").select(COLUMNS)
    return valid_reserves.union(
        _recompute_reserves(query_ratings, cells, movies, search_fn)
    )


def _build_pair_updates(rows: DataFrame) -> DataFrame:
    """Combine each pair's stored similarity from both reserves with its total ``change``.

    Emits a row for each movie that lists the pair, or for both if it changed. Bound (``rest``) rows
    pass through unmerged.
    """
    kind = col("kind")
    is_forward = col("movie_id") <= col("neighbor_id")
    change = coalesce(F.sum("change"), lit(0.0))
    merged = rows.groupBy(
        least(*LINK).alias("low"),
        greatest(*LINK).alias("high"),
        when(kind == "rest", col("movie_id")).alias("bound_of"),
    ).agg(
        F.min("similarity").alias("known"),
        bool_or(kind == "exact").alias("is_exact"),
        change.alias("change"),
        (bool_or(is_forward) | (change > 0)).alias("forth"),
        (bool_or(~is_forward) | (change > 0)).alias("back"),
    )
    both_directions = stack(lit(2), "low", "high", "forth", "high", "low", "back")
    return merged.select("*", both_directions.alias(*LINK, "is_needed")).filter(
        "is_needed"
    )


def _find_movies_to_recompute(reserves: DataFrame, changed: DataFrame) -> DataFrame:
    """Find movies too costly to update incrementally, from per-user ``n_cells`` and ``n_rises``."""
    n_pairs = when(col("rise") > 0, col("n_cells") - 1).otherwise(col("n_rises"))
    self_rows = reserves.filter(col("kind") == "self")
    min_rating_count = col("square") / MAX_RATING**2
    costs = [
        select_as(changed, movie_id="movie_id", excess=n_pairs, n_rises="n_rises"),
        select_as(self_rows, movie_id="movie_id", excess=-min_rating_count),
    ]
    exceeds_limits = (F.sum("excess") > MAX_PAIRS) | (F.max("n_rises") > MAX_RISES)
    return (
        _union_by_name(costs)
        .groupBy("movie_id")
        .agg(exceeds_limits.alias("crowded"))
        .filter("crowded")
    )


def _compute_movie_norms(
    reserves: DataFrame, increases: DataFrame, movies_to_recompute: DataFrame
) -> DataFrame:
    """Compute the per-movie statistics used to rescale similarities.

    ``square`` is the new squared norm, ``shrink`` the old norm divided by the new, and ``rest`` the
    previous upper bound.
    """
    bound = when(col("kind") == "rest", col("similarity") + 1 / SCORE_SCALE)
    squared_norm_delta = col("rise") * (2 * col("rating") - col("rise"))
    self_and_bound_rows = reserves.filter(col("kind").isin("self", "rest"))
    stats = _union_by_name(
        [
            select_as(
                self_and_bound_rows, movie_id="movie_id", before="square", rest=bound
            ),
            select_as(increases, movie_id="movie_id", growth=squared_norm_delta),
            select_as(movies_to_recompute, movie_id="movie_id", is_open=lit(True)),
        ]
    ).fillna({"before": 0.0, "rest": 0.0, "growth": 0.0, "is_open": False})
    squared_norm = F.sum("before") + F.sum("growth")
    return stats.groupBy("movie_id").agg(
        struct(
            squared_norm.alias("square"),
            sqrt(F.sum("before") / squared_norm).alias("shrink"),
            F.max("rest").alias("rest"),
            F.max("is_open").alias("is_open"),
        ).alias("facts")
    )


def _rank_and_prune(entries: DataFrame) -> DataFrame:
    """Rank each movie's entries and truncate them at its bound row.

    If the reserve fills up first, its last entry becomes the bound.
    """
    kind = col("kind")
    rank = col("rank")
    movie_window = Window.partitionBy("movie_id")
    score = when(kind == "self", 2.0).otherwise(col("similarity"))
    is_inexact_neighbor = (rank <= NEIGHBORS) & kind.isin("at_most", "rest")
    return (
        top_k(entries, ["movie_id"], score, "neighbor_id", RESERVE)
        .withColumn("kind", when(rank == RESERVE, "rest").otherwise(kind))
        .withColumns(
            {
                "last": F.min(when(kind == "rest", rank).otherwise(RESERVE)).over(
                    movie_window
                ),
                "is_open": bool_or(is_inexact_neighbor | col("is_open")).over(
                    movie_window
                ),
            }
        )
        .filter(rank <= col("last"))
        .select(*COLUMNS, "is_open")
    )


def _search_with_broadcast(
    queries: DataFrame, matches: DataFrame, norms: DataFrame
) -> DataFrame:
    """Search with materialized queries, so small ones are broadcast and ratings only scanned."""
    normalized_queries = materialize(divide_by_norms(queries, "query_id", norms))
    return nearest.best_matches_for_few_queries(
        normalized_queries, divide_by_norms(matches, "match_id", norms), RESERVE
    )


def _recompute_reserves(
    query_ratings: DataFrame,
    cells: DataFrame,
    movies: DataFrame,
    search_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Recompute reserves for ``movies`` flagged ``is_open``, given their ``query_ratings``."""
    query_ratings, cells = (
        df.withColumn("weight", col("rating")) for df in (query_ratings, cells)
    )
    search_options = lit(RESERVE - 1).alias("k"), col("movie_id").alias("exclude")
    matches = search_fn(
        as_queries(query_ratings, "movie_id", "user_id", *search_options),
        as_matches(cells, "movie_id", "user_id"),
        norms=movies.select("movie_id", sqrt("square")),
    )
    kind = when(col("rank") == col("k"), "rest").otherwise("exact")
    neighbor_rows = matches.select(
        "query_id",
        col("rank") + 1,
        "match_id",
        least("score", lit(1.0)),
        kind,
        lit(None),
    )
    self_rows = movies.filter("is_open").select(
        "movie_id", lit(1), "movie_id", lit(1.0), lit("self"), "square"
    )
    return neighbor_rows.union(self_rows).toDF(*COLUMNS)
