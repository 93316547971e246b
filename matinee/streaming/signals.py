"""Streaming jobs that derive temporal and contextual signals from ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from matinee.functions.ratings import (
    USER_MOVIE_KEY,
    is_false_or_null,
    is_like,
    is_rated,
)
from matinee.operators import activity
from matinee.operators.ranking import top_k
from matinee.plans.stages import TOP_N
from matinee.plans.workspace import Workspace
from matinee.scratch import materialize, run_concurrently
from matinee.streaming.runner import Flow, run, set_aside

WEEK = ["week_start", "movie_id"]


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    top_n: int = TOP_N,
    max_delay_days: int = 7,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Rank the most liked movies of each week.

    Lateness is based on each row's load date rather than a watermark, so the ranking does not
    depend on how the files are batched.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    ratings = workspace.stream("ratings", files_per_batch)
    on_time = activity.is_on_time(max_delay_days)
    rankings = workspace.table("weekly_chart", bucket_by="week_start")
    counts = workspace.table("weekly_counts", bucket_by="week_start")
    seen_likes = workspace.table("weekly_likers", bucket_by="user_id")
    week = activity.week_start().alias("week_start")
    likes = ratings.filter(on_time & is_like()).select(week, *USER_MOVIE_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_likes = materialize(
            batch_df.distinct().join(
                seen_likes.read_for(batch_df), likes.columns, "anti"
            )
        )
        deltas = new_likes.groupBy(*WEEK).agg(count("*").alias("n_likers"))
        combined = deltas.union(counts.read_for(deltas).join(deltas, WEEK, "semi"))
        updates = materialize(
            combined.groupBy(*WEEK).agg(F.sum("n_likers").alias("n_likers"))
        )
        # Counts only grow, so a movie can enter the top N only in a batch that changes its count.
        combined = updates.union(rankings.read_for(updates).select(*updates.columns))
        candidates = combined.groupBy(*WEEK).agg(F.max("n_likers").alias("n_likers"))
        ranked = top_k(candidates, ["week_start"], "n_likers", "movie_id", top_n)
        # Write each table before those it is derived from, so a partial batch is safe to replay.
        rankings.upsert(
            ranked.select("week_start", "rank", "movie_id", "n_likers"),
            ["week_start"],
            batch_id,
        )
        counts.upsert(updates, WEEK, batch_id)
        seen_likes.append(new_likes, batch_id)

    run(
        workspace,
        Flow("weekly_chart", likes, process_batch),
        set_aside(workspace, "late_ratings", ratings.filter(is_false_or_null(on_time))),
        every=every,
    )
    return rankings.read()


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_gap: int = 1800,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each user's ratings, allowing inactivity gaps of up to ``max_gap`` seconds.

    Spark's session windows close at the watermark, but here an arbitrarily late rating can merge
    two existing sessions. The session table therefore holds the state, and each batch is merged
    into it.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    table = workspace.table("sittings", bucket_by="user_id")

    def process_batch(ratings: DataFrame, batch_id: int) -> None:
        sessions = materialize(activity.bursts(ratings, max_gap))
        merged = activity.merge_sittings(
            sessions.unionByName(table.read_for(sessions)), max_gap
        )
        table.upsert(merged, ["user_id"], batch_id)

    run(
        workspace,
        Flow(
            "sittings",
            workspace.stream("ratings", files_per_batch).drop("load_day"),
            process_batch,
        ),
        every=every,
    )
    return activity.describe_sittings(table.read())


def stream_prediction_feedback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: int = 7,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join prediction requests to subsequent ratings, regardless of arrival order."""
    workspace = Workspace(spark, data_dir, out_dir)
    request_log = workspace.table("feedback_requests", bucket_by="user_id")
    rating_log = workspace.table("feedback_ratings", bucket_by="user_id")
    outcomes = workspace.table("prediction_outcomes")
    requests = workspace.stream("prediction_requests", files_per_batch)
    ratings = (
        workspace.stream("ratings", files_per_batch)
        .filter(is_rated() & col("ts").isNotNull())
        .drop("load_day")
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        is_request = col("request_id").isNotNull()
        new_requests = events.filter(is_request).select(*requests.columns)
        new_ratings = events.filter(~is_request).select(*ratings.columns)
        run_concurrently(
            lambda: request_log.append(new_requests, batch_id),
            lambda: rating_log.append(new_ratings, batch_id),
        )
        matched_requests = request_log.read_for(new_ratings).join(
            new_ratings.select(*USER_MOVIE_KEY).distinct(), USER_MOVIE_KEY
        )
        affected_requests = materialize(
            new_requests.unionByName(matched_requests).distinct()
        )
        join_keys = affected_requests.select(*USER_MOVIE_KEY).distinct()
        matched_ratings = rating_log.read_for(join_keys).join(join_keys, USER_MOVIE_KEY)
        outcomes.upsert(
            activity.first_answers(affected_requests, matched_ratings, days).drop(
                "requested_at"
            ),
            ["request_id"],
            batch_id,
        )

    run(
        workspace,
        Flow(
            "prediction_outcomes",
            requests.unionByName(ratings, allowMissingColumns=True),
            process_batch,
        ),
        every=every,
    )
    return outcomes.read()
