"""Item-based collaborative filtering: movies are similar if the same users rate them similarly.

The model is a table of links ``movie_id, rank, neighbor_id, similarity``. A user's predicted rating
for a movie is the similarity-weighted mean of their ratings of that movie's neighbours.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from matinee.functions.columns import select_as
from matinee.functions.ratings import USER_MOVIE_KEY
from matinee.functions.scores import l2_norm, weighted_mean
from matinee.operators import pair_scan
from matinee.operators.block_join import upper_triangle
from matinee.operators.nearest import approximate_matches, best_matches
from matinee.operators.sparse import as_matches, as_queries, l2_normalize, with_norm
from matinee.operators.votes import most_voted
from matinee.scratch import materialize_and_clean_up, materialize

NEIGHBORS = 20
LINK = ["movie_id", "neighbor_id"]
MOVIE_PAIR = ["movie_id", "other_id"]
# Target maximum number of one user's cells collected into a single row.
BASKET = 512
# Up to this many co-rated pairs in total, it is faster to enumerate and aggregate them directly.
FEW_PRODUCTS = 5_000_000


def movie_vectors(cells: DataFrame) -> DataFrame:
    """Return each movie's L2-normalized rating vector."""
    return l2_normalize(cells, "movie_id", "rating").select(*USER_MOVIE_KEY, "weight")


def movie_norms(cells: DataFrame) -> DataFrame:
    """Return ``movie_id, norm`` for each movie whose rating vector has a positive L2 norm."""
    norms = cells.groupBy("movie_id").agg(l2_norm("rating").alias("norm"))
    return materialize(norms.filter(col("norm") > 0))


def neighbors(
    cells: DataFrame,
    k: int = NEIGHBORS,
    include_self: bool = True,
    *,
    store: bool = True,
) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours, with itself ranked first if ``include_self``.

    Callers that write the result within a ``scratch_scope`` can pass ``store=False`` to skip
    materializing it.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")

    def find_neighbors() -> DataFrame:
        vectors = cells.withColumn("weight", col("rating"))
        norms = movie_norms(cells)
        links = select_as(
            best_matches(*_build_search_inputs(vectors, k - include_self), norms=norms),
            movie_id="query_id",
            rank="rank",
            neighbor_id="match_id",
            similarity=least("score", lit(1.0)),
        )
        return _prepend_self(links, norms) if include_self else links

    return (
        materialize_and_clean_up(cells.sparkSession, find_neighbors)
        if store
        else find_neighbors()
    )


def approximate_neighbors(cells: DataFrame, k: int, depth: int) -> DataFrame:
    """Find up to ``k`` other movies per movie among its raters' top ``depth`` movies by weight."""
    matches = approximate_matches(
        *_build_search_inputs(materialize(movie_vectors(cells)), k), k, depth
    )
    return select_as(
        matches,
        movie_id="query_id",
        neighbor_id="match_id",
        rank="rank",
        similarity=least("score", lit(1.0)),
    )


def centered_neighbors(cells: DataFrame, k: int, min_common: int) -> DataFrame:
    """Find neighbours by adjusted cosine similarity, which subtracts each user's mean rating."""
    user_means = materialize(cells.groupBy("user_id").agg(avg("rating").alias("mean")))
    deviations = cells.join(user_means, "user_id").withColumn(
        "deviation", col("rating") - col("mean")
    )
    vectors = materialize(
        l2_normalize(deviations, "movie_id", "deviation", min_norm=1e-9).select(
            *USER_MOVIE_KEY, "weight"
        )
    )
    matches = best_matches(
        *_build_search_inputs(vectors, k), min_score=1e-6, min_shared=min_common
    )
    return select_as(
        matches,
        movie_id="query_id",
        rank="rank",
        neighbor_id="match_id",
        n_common="shared",
        similarity=least("score", lit(1.0)),
    )


def similarity_matrix(cells: DataFrame) -> DataFrame:
    """Return the cosine matrix's upper triangle: ``movie_id, other_id, n_common, similarity``."""
    user_counts = cells.groupBy("user_id").count()
    if (user_counts.agg(F.sum(F.pow("count", 2) / 2)).first()[0] or 0) > FEW_PRODUCTS:
        vectors = cells.withColumn("weight", col("rating"))
        sides = [
            as_side(vectors, "movie_id", "user_id")
            for as_side in (as_queries, as_matches)
        ]
        return select_as(
            upper_triangle(*sides, partial(with_norm, norms=movie_norms(cells))),
            movie_id="query_id",
            other_id="match_id",
            n_common="shared",
            similarity=least("score", lit(1.0)),
        )
    return (
        _co_rating_products(movie_vectors(cells), cells)
        .groupBy(*MOVIE_PAIR)
        .agg(
            count("*").alias("n_common"),
            least(F.sum("product"), lit(1.0)).alias("similarity"),
        )
    )


def diff_links(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return every link in either model with both ranks and a status: added, dropped or kept."""
    status = (
        when(col("old_rank").isNull(), "added")
        .when(col("new_rank").isNull(), "dropped")
        .otherwise("kept")
    )
    return (
        old.select(*LINK, col("rank").alias("old_rank"))
        .join(
            new.select(*LINK, col("rank").alias("new_rank"), "similarity"), LINK, "full"
        )
        .withColumn("status", status)
    )


def join_neighbor_ratings(
    pairs: DataFrame, cells: DataFrame, links: DataFrame
) -> DataFrame:
    """Join each user-movie pair to the user's ``rating`` of each ``neighbor_id`` of that movie."""
    neighbor_ratings = cells.select(
        "user_id", col("movie_id").alias("neighbor_id"), "rating"
    )
    links = links.withColumnRenamed("rank", "neighbor_rank")
    if not pair_scan.has_many_pairs(pairs):
        return pairs.join(links, "movie_id").join(
            neighbor_ratings, ["user_id", "neighbor_id"]
        )
    # Shuffle the rating histories to the neighbour lists' blocks, as ratings compress far better.
    renames = {"movie_id": "query_id", "user_id": "match_id", "neighbor_id": "feature"}
    inputs = [df.withColumnsRenamed(renames) for df in (pairs, links, neighbor_ratings)]
    return pair_scan.join_shared_features(*inputs).withColumnsRenamed(
        dict(zip(renames.values(), renames))
    )


def predict(pairs: DataFrame, cells: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``predicted_rating`` and ``support`` to ``pairs``, both 0 if no neighbour is rated."""
    predictions = (
        join_neighbor_ratings(pairs.select(*USER_MOVIE_KEY).distinct(), cells, links)
        .groupBy(*USER_MOVIE_KEY)
        .agg(
            weighted_mean("rating", "similarity").alias("predicted_rating"),
            count("*").cast("int").alias("support"),
        )
    )
    scored_pairs = pairs.join(materialize(predictions), USER_MOVIE_KEY, "left").fillna(
        0, ["predicted_rating", "support"]
    )
    return scored_pairs.select(*pairs.columns, "predicted_rating", "support")


def recommend(cells: DataFrame, links: DataFrame, top_n: int | Column) -> DataFrame:
    """Return each user's top unrated movies: ``user_id, rank, movie_id, predicted_rating``.

    ``top_n`` may be a column of ``cells`` that sets a per-user limit.
    """
    matches = most_voted(
        _ratings_as_queries(cells, top_n),
        _reverse_links(links, col("similarity").alias("mass")),
    )
    return _to_recommendations(matches, "predicted_rating")


def recommend_boosted(
    cells: DataFrame, links: DataFrame, factors: DataFrame, top_n: int
) -> DataFrame:
    """Recommend by ``score``, the prediction times the movie's ``factor``; 0 excludes the movie."""

    def with_factor(df: DataFrame) -> DataFrame:
        return df.join(factors, "movie_id", "left").fillna({"factor": 1.0})

    boosted_links = (
        with_factor(links)
        .filter(col("factor") > 0)
        .withColumns(
            {"mass": col("similarity"), "similarity": col("similarity") * col("factor")}
        )
    )
    reversed_links = materialize(_reverse_links(boosted_links, "mass"))
    recs = _to_recommendations(
        most_voted(_ratings_as_queries(cells, top_n), reversed_links), "score"
    )
    predicted = (col("score") / col("factor")).alias("predicted_rating")
    return with_factor(recs).select(
        "user_id", "rank", "movie_id", predicted, "factor", "score"
    )


def recommend_recent(
    cells: DataFrame, links: DataFrame, half_life: float, top_n: int
) -> DataFrame:
    """Recommend by summed votes, each halved for every ``half_life`` before the user's latest cell.

    ``cells`` must have a ``ts`` column. A cell with a null ``ts`` contributes no score but still
    counts as rated.
    """
    latest = materialize(cells.groupBy("user_id").agg(F.max("ts").alias("latest")))
    decay = F.pow(0.5, (col("latest") - col("ts")) / half_life)
    decayed = materialize(
        cells.join(latest, "user_id").select(
            *USER_MOVIE_KEY, (col("rating") * decay).alias("rating")
        )
    )
    return _to_recommendations(
        most_voted(_ratings_as_queries(decayed, top_n), _reverse_links(links)), "score"
    )


def _prepend_self(links: DataFrame, movies: DataFrame) -> DataFrame:
    """Insert each of the ``movies`` at rank 1 of its own neighbour list."""
    self_links = movies.select("movie_id", lit(1), "movie_id", lit(1.0))
    rank = (col("rank") + 1).alias("rank")
    return links.select("movie_id", rank, "neighbor_id", "similarity").union(self_links)


def _co_rating_products(vectors: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the weight ``product`` for each unordered pair of movies rated by the same user.

    A user's history is collected into one basket and exploded into pairs locally. To mitigate skew,
    long histories are split into several baskets, and each pair of baskets is joined into its own
    row so that the work is spread over many tasks.
    """
    basket_counts = cells.groupBy("user_id").agg(
        ceil(count("*") / BASKET).alias("n_baskets")
    )
    baskets = (
        vectors.join(
            materialize(basket_counts.filter(col("n_baskets") > 1)), "user_id", "left"
        )
        .fillna({"n_baskets": 1})
        .groupBy(
            "user_id", "n_baskets", pmod(xxhash64("movie_id"), "n_baskets").alias("own")
        )
        .agg(collect_list(struct("movie_id", "weight")).alias("basket"))
    )
    within_basket = baskets.select(
        "basket", posexplode("basket").alias("at", "cell")
    ).select("cell.*", F.slice("basket", 1, col("at")).alias("right"))
    replicated = baskets.filter(col("n_baskets") > 1).select(
        "user_id", "own", explode(sequence(lit(0), col("n_baskets") - 1)), "basket"
    )
    is_upper = col("row") < col("column")
    cross_basket = (
        replicated.toDF("user_id", "row", "column", "left")
        .filter(is_upper)
        .join(
            replicated.toDF("user_id", "column", "row", "right")
            .filter(is_upper)
            .hint("merge"),
            ["user_id", "row", "column"],
        )
        .select(inline("left"), "right")
    )
    pairs = within_basket.union(cross_basket).select(
        "movie_id", "weight", inline("right").alias("other_id", "other_weight")
    )
    return _to_upper_triangle(pairs, col("weight") * col("other_weight"))


def _to_upper_triangle(pairs: DataFrame, product: Column) -> DataFrame:
    ordered_ids = least(*MOVIE_PAIR), greatest(*MOVIE_PAIR)
    return pairs.select(*ordered_ids, product).toDF(*MOVIE_PAIR, "product")


def _build_search_inputs(vectors: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    exclude_self = col("movie_id").alias("exclude")
    return (
        as_queries(vectors, "movie_id", "user_id", lit(k).alias("k"), exclude_self),
        as_matches(vectors, "movie_id", "user_id"),
    )


def _ratings_as_queries(cells: DataFrame, top_n: int | Column) -> DataFrame:
    return cells.select(
        col("user_id").alias("query_id"),
        when(col("rating").isNotNull(), col("movie_id")).alias("feature"),
        col("rating").alias("weight"),
        lit(top_n).alias("k"),
        col("movie_id").alias("exclude"),
    )


def _reverse_links(links: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Reverse the links so that a rated movie maps to the movies that have it as a neighbour."""
    non_self_links = links.filter(col("movie_id") != col("neighbor_id"))
    return as_matches(
        non_self_links.withColumn("weight", col("similarity")),
        "movie_id",
        "neighbor_id",
        *extra_cols,
    )


def _to_recommendations(matches: DataFrame, score: str) -> DataFrame:
    return select_as(
        matches,
        user_id="query_id",
        rank="rank",
        movie_id="match_id",
        **{score: "score"},
    )
