"""Model transitions between consecutively rated movies and recommend each user's next movies."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    lag,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from matinee.functions.columns import select_as
from matinee.functions.ratings import USER_MOVIE_KEY, is_valid_rating
from matinee.functions.times import is_valid_epoch
from matinee.operators.activity import bursts
from matinee.operators.matrix import apply_by_group_size
from matinee.operators.ranking import first_places, number_rows, top_k
from matinee.scratch import materialize, materialize_with_count

# Maximum number of targets per movie collected into a single row. Affects performance only.
HEAD = 256


def build_viewing_order(ratings: DataFrame, max_gap: int) -> DataFrame:
    """Sessionize ratings and order each session's movies by their earliest timestamp.

    Returns ``user_id, sitting, movie_id, place, is_last``. A session (``sitting``) ends after more
    than ``max_gap`` seconds without a rating.
    """
    valid_ratings = ratings.filter(is_valid_rating() & is_valid_epoch(col("ts")))
    strategies = [
        partial(fn, max_gap=max_gap) for fn in (_sessionize, _sessionize_by_bursts)
    ]
    numbered = apply_by_group_size(valid_ratings, "user_id", *strategies)
    is_last = (col("place") == col("group_size")).alias("is_last")
    return numbered.select("user_id", "sitting", "movie_id", "place", is_last)


def fit_transitions(order: DataFrame) -> DataFrame:
    """Compute transition probabilities and rank the targets of each source movie.

    Returns ``last_id, movie_id, n_users, probability`` and the rank (``place``) out of ``n_targets``.
    """
    pairs = apply_by_group_size(
        order, "user_id", _extract_transitions, _extract_transitions_by_join
    )
    counts = materialize(
        pairs.groupBy("last_id", "movie_id").agg(count("*").alias("n_users"))
    )
    sort_order = [desc("n_users"), "movie_id"]
    total = F.sum("n_users")

    def rank_small_groups(rows: DataFrame) -> DataFrame:
        ranked = _number_rows_by_window(rows, "last_id", sort_order)
        return ranked.withColumn("total", total.over(Window.partitionBy("last_id")))

    def rank_large_groups(rows: DataFrame) -> DataFrame:
        totals = rows.groupBy("last_id").agg(total.alias("total"))
        return number_rows(rows, ["last_id"], sort_order).join(totals, "last_id")

    return select_as(
        apply_by_group_size(counts, "last_id", rank_small_groups, rank_large_groups),
        last_id="last_id",
        movie_id="movie_id",
        n_users="n_users",
        probability=col("n_users") / col("total"),
        place="place",
        n_targets="group_size",
    )


def recommend(
    order: DataFrame, transitions: DataFrame, seen: DataFrame, top_n: int
) -> DataFrame:
    """Return each user's most likely next movies, excluding ``seen`` user-movie pairs.

    Most users last rated a popular movie with transitions to much of the catalogue. To limit join
    fan-out, each user is matched only to its top targets: ``top_n`` plus their seen movie count.
    """
    users = materialize(
        select_as(order.filter("is_last"), user_id="user_id", last_id="movie_id")
        .join(seen.groupBy("user_id").count(), "user_id")
        .select("user_id", "last_id", (col("count") + top_n).alias("depth"))
    )
    result = _recommend_from_top_targets(
        users.filter(col("depth") <= HEAD), transitions, seen, max(top_n, 0)
    )
    heavy_users, n_heavy_users = materialize_with_count(
        users.filter(col("depth") > HEAD)
    )
    if n_heavy_users:
        result = result.union(
            _recommend_by_joins(heavy_users, transitions, seen, top_n).select(
                result.columns
            )
        )
    return result


def _number_rows_by_window(rows: DataFrame, key: str, order: list) -> DataFrame:
    """Number rows like `number_rows`, using a window. Each group must fit in a single task."""
    window = Window.partitionBy(key)
    row_number = F.row_number().over(window.orderBy(*order)).cast("bigint")
    return rows.withColumns(
        {"place": row_number, "group_size": count("*").over(window)}
    )


def _get_first_timestamps(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "sitting", "movie_id").agg(F.min("ts").alias("ts"))


def _sessionize(ratings: DataFrame, max_gap: int) -> DataFrame:
    window = Window.partitionBy("user_id").orderBy("ts")
    flagged = ratings.withColumn("opens", col("ts") - lag("ts").over(window) > max_gap)
    first_ratings = _get_first_timestamps(
        flagged.withColumn("sitting", count_if("opens").over(window))
    )
    return _number_rows_by_window(first_ratings, "user_id", ["ts", "movie_id"])


def _sessionize_by_bursts(ratings: DataFrame, max_gap: int) -> DataFrame:
    """Sessionize pre-aggregated bursts so that no task sorts a very large history or session."""
    window = Window.partitionBy("user_id").orderBy("first")
    time_buckets = (
        bursts(ratings, max_gap)
        .withColumn("opens", col("first") - lag("last").over(window) > max_gap)
        .select(
            "user_id", floor(col("first") / max_gap), count_if("opens").over(window)
        )
    )
    sessionized = ratings.withColumn("slot", floor(col("ts") / max_gap)).join(
        materialize(time_buckets.toDF("user_id", "slot", "sitting")),
        ["user_id", "slot"],
    )
    return number_rows(
        _get_first_timestamps(sessionized), ["user_id"], ["ts", "movie_id"]
    )


def _extract_transitions(order: DataFrame) -> DataFrame:
    """Return each user's distinct transitions as ``user_id, last_id, movie_id``."""
    previous_id = lag("movie_id").over(
        Window.partitionBy("user_id", "sitting").orderBy("place")
    )
    return (
        order.select("user_id", previous_id.alias("last_id"), "movie_id")
        .dropna()
        .distinct()
    )


def _extract_transitions_by_join(order: DataFrame) -> DataFrame:
    previous = select_as(
        order,
        user_id="user_id",
        sitting="sitting",
        place=col("place") + 1,
        last_id="movie_id",
    )
    pairs = previous.join(order, ["user_id", "sitting", "place"])
    return pairs.select("user_id", "last_id", "movie_id").distinct()


def _recommend_from_top_targets(
    users: DataFrame, transitions: DataFrame, seen: DataFrame, top_n: int
) -> DataFrame:
    """Recommend for users with short histories by filtering an array of top targets per user."""
    target = struct("place", "movie_id", "n_users", "probability")
    top_targets = (
        transitions.filter(col("place") <= HEAD)
        .join(users.groupBy("last_id").agg(F.max("depth").alias("depth")), "last_id")
        .filter(col("place") <= col("depth"))
        .groupBy("last_id")
        .agg(sort_array(collect_list(target)).alias("targets"))
    )
    histories = seen.join(users, "user_id").groupBy("user_id", "last_id")
    candidates = F.slice("targets", 1, size("seen") + top_n)
    unseen = F.filter(candidates, lambda entry: ~array_contains("seen", entry.movie_id))
    rank = (col("pos") + 1).alias("rank")
    return (
        materialize(histories.agg(collect_list("movie_id").alias("seen")))
        .join(materialize(top_targets), "last_id")
        .select("user_id", "last_id", posexplode(F.slice(unseen, 1, top_n)))
        .select(
            "user_id", rank, "last_id", "col.movie_id", "col.n_users", "col.probability"
        )
    )


def _recommend_by_joins(
    users: DataFrame, transitions: DataFrame, seen: DataFrame, top_n: int
) -> DataFrame:
    transitions = transitions.join(
        users.select("last_id").distinct(), "last_id", "semi"
    )
    target_counts = transitions.filter(col("place") == 1).select("last_id", "n_targets")
    unseen = (
        first_places(users.join(target_counts, "last_id"), least("depth", "n_targets"))
        .join(transitions.drop("n_targets"), ["last_id", "place"])
        .join(seen.join(users, "user_id", "semi"), USER_MOVIE_KEY, "anti")
    )
    return top_k(unseen, ["user_id"], lit(0), "place", top_n)
