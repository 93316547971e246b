"""Content-based recommendations: rank unseen movies by summed similarity to a user's liked movies.

Nearly every movie shares a genre with something a user liked, so a join on terms would pair users
with the whole catalog. The threshold algorithm (Fagin, Lotem and Naor 2001) gives exact results
without that join:

1. Compute the nearest neighbors of each liked group, once for all users.
2. For each user, page through the neighbor lists of their liked groups until only a few top-k
   candidates remain (`sorted_access`).
3. Compute exact scores for those candidates.

The few users whose top k is unresolved when their lists are exhausted, and those whose history is
too large for one row, fall back to a search by profile vector (the sum of their liked vectors).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from matinee.functions.columns import select_as
from matinee.functions.ratings import MAX_RATING, MIN_LIKE_RATING, has_ids, is_like
from matinee.operators import nearest
from matinee.operators.content_index import ContentIndex
from matinee.operators.matrix import by_pair
from matinee.operators.ranking import top_k
from matinee.operators.shortlists import Vectors, settle
from matinee.operators.sorted_access import FEW, shortlists
from matinee.operators.sparse import MATCH, as_matches, as_queries
from matinee.operators.tasks import LookupTable
from matinee.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    run_concurrently,
)

# These affect performance only: neighbor list length per group, and maximum groups per user row.
LIST_DEPTH = 256
MAX_PARTS = 999


def viewing_history(
    ratings: DataFrame, min_rating: float | Column = MIN_LIKE_RATING
) -> DataFrame:
    """Return every user-movie pair in ``ratings`` with ``n_likes`` and their summed ``weight``."""
    liked = is_like(min_rating)
    weight = F.sum(when(liked, col("rating") / MAX_RATING).otherwise(0.0))
    return by_pair(
        ratings, has_ids(), count_if(liked).alias("n_likes"), weight.alias("weight")
    )


def top_profile_terms(history: DataFrame, vectors: DataFrame, top_n: int) -> DataFrame:
    """Return ``user_id, rank, term, weight`` for the top terms in each user's profile vector."""
    likes = as_queries(
        history.filter(col("weight") > 0), "user_id", "movie_id", lit(top_n).alias("k")
    )
    top_terms = nearest.best_matches(likes, as_matches(vectors, "term", "movie_id"))
    return select_as(
        top_terms, user_id="query_id", rank="rank", term="match_id", weight="score"
    )


def recommend(
    history: DataFrame,
    index: ContentIndex,
    top_n: int | Column,
    include_zero: bool = True,
) -> DataFrame:
    """Return ``user_id, rank, movie_id, content_score`` for every user who liked a catalog movie.

    ``top_n`` may be a column of ``history`` holding a per-user limit. With ``include_zero``, short
    results are padded with zero-score movies.
    """
    history = select_as(
        history,
        query_id="user_id",
        k=lit(top_n).cast("bigint"),
        movie_id="movie_id",
        weight="weight",
        n_likes="n_likes",
    ).filter(col("k") > 0)
    (users, user_metrics), neighbors, vectors = run_concurrently(
        lambda: materialize_with_metrics(
            _eligible_users(history.join(index.members, "movie_id")),
            k=F.max("k"),
            n_liked=F.sum(size(F.filter("parts", lambda part: part.weight > 0))),
            n_groups=F.sum(size("parts") + least("k", lit(LIST_DEPTH)) + FEW),
            n_heavy=count_if("is_heavy"),
        ),
        lambda: _closest_groups(history, index),
        lambda: Vectors.of(index.vectors),
    )
    regular_users = users.filter("NOT is_heavy").drop("is_heavy")
    candidates = shortlists(
        regular_users, user_metrics["n_liked"] or 0, neighbors, LIST_DEPTH
    )
    scored, metrics = materialize_with_metrics(
        settle(candidates, user_metrics["n_groups"] or 0, vectors),
        take=F.max("take"),
        n=count_if("in_doubt"),
    )
    groups = scored.filter("NOT in_doubt").drop("in_doubt")
    max_take = metrics["take"] or 0
    fallback_users = scored.filter("in_doubt").select("query_id", "k", "take")
    if user_metrics["n_heavy"]:
        heavy_users = history.join(
            users.filter("is_heavy"), "query_id", "semi"
        ).groupBy("query_id", "k")
        fallback_users, metrics = materialize_with_metrics(
            fallback_users.union(heavy_users.agg(col("k") + count("*"))),
            take=F.max("take"),
            n=count("*"),
        )
    if metrics["n"]:
        max_take = max(max_take, metrics["take"])
        groups = groups.unionByName(
            _search_by_profile(fallback_users, metrics["n"], max_take, history, index)
        )
    if not include_zero:
        groups = groups.filter(col("match_id").isNotNull())

    unseen = (
        index.first_members(groups, max_take, "k")
        .unionByName(history, allowMissingColumns=True)
        .groupBy("query_id", "k", "movie_id")
        .agg(F.max("score").alias("score"), count("n_likes").alias("n_seen"))
        .filter(col("n_seen") == 0)
    )
    ranked = top_k(
        unseen, ["query_id"], "score", "movie_id", user_metrics["k"] or 0
    ).filter("rank <= k")
    return select_as(
        ranked,
        user_id="query_id",
        rank="rank",
        movie_id="movie_id",
        content_score="score",
    )


def _eligible_users(history: DataFrame) -> DataFrame:
    """Return users with a like and their movies as ``parts``; ``is_heavy`` marks truncated rows."""
    # Truncate before the shuffle so that no task receives all of a very large history.
    truncated = top_k(history, ["query_id"], col("n_likes"), "movie_id", MAX_PARTS + 1)
    return (
        truncated.groupBy("query_id", "k")
        .agg(
            collect_list(struct("group_id", "weight")).alias("parts"),
            (count("*") > MAX_PARTS).alias("is_heavy"),
            F.sum("n_likes").alias("n_likes"),
        )
        .filter(col("n_likes") > 0)
        .drop("n_likes")
    )


def _closest_groups(history: DataFrame, index: ContentIndex) -> LookupTable:
    """Build a nearest-neighbor lookup table for all groups liked by at least one user."""
    liked = history.filter(col("weight") > 0).select("movie_id").distinct()
    groups = select_as(
        index.members.join(liked, "movie_id"), query_id="group_id"
    ).distinct()
    queries, n_queries = materialize_with_count(groups.withColumn("k", lit(LIST_DEPTH)))
    entry = struct("rank", "match_id", "score", "group_size")
    neighbors = (
        index.closest(queries)
        .join(index.groups.withColumnRenamed("group_id", "match_id"), "match_id")
        .groupBy(col("query_id").alias("group_id"))
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return LookupTable(neighbors, n_queries * LIST_DEPTH)


def _search_by_profile(
    users: DataFrame,
    n_users: int,
    max_take: int,
    history: DataFrame,
    index: ContentIndex,
) -> DataFrame:
    """Find each user's top groups by profile vector. Any ``take`` movies include ``k`` unseen."""
    profiles = (
        history.filter(col("weight") > 0)
        .join(users.drop("k"), "query_id")
        .join(index.members, "movie_id")
        .join(index.vectors.withColumnRenamed("weight", "value"), "group_id")
        .groupBy("query_id", col("take").alias("k"), col("term").alias("feature"))
        .agg(F.sum(col("weight") * col("value")).alias("weight"))
    )
    if n_users <= nearest.FEW_QUERIES:
        matches = nearest.best_matches_for_few_queries(
            profiles, index.as_matches(), max_take
        )
    else:
        matches = nearest.best_matches(materialize(profiles), index.as_matches())
    padding = users.withColumn("score", lit(0.0))
    scored = matches.select(*MATCH, "score").join(users, "query_id")
    return scored.unionByName(padding, allowMissingColumns=True)
