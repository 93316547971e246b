"""Streaming jobs that incrementally update the input tables and movie documents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from matinee.functions.ratings import USER_MOVIE_KEY, is_false_or_null, is_valid_rating
from matinee.operators import documents, matrix
from matinee.plans.workspace import Workspace
from matinee.scratch import materialize, run_concurrently
from matinee.sources import deliveries
from matinee.streaming.runner import Flow, run, set_aside

FILE = ["file_name", "file_kind"]


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest movie, rating and tag CSV lines, tracking accepted and rejected counts per file."""
    workspace = Workspace(spark, data_dir, out_dir)
    audit_table = workspace.table("live_ledger", bucket_by="file_name")

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        validated = materialize(deliveries.check_lines(lines))
        accepted_flag = col("reason").isNull().cast("bigint")
        line_counts = validated.select(
            *FILE,
            accepted_flag.alias("n_accepted"),
            (1 - accepted_flag).alias("n_rejected"),
        )
        zero_counts = (
            lines.select(*FILE, lit(0), lit(0)).toDF(*line_counts.columns).distinct()
        )
        totals = (
            line_counts.union(zero_counts)
            .union(audit_table.read_for(zero_counts))
            .groupBy(*FILE)
            .agg(
                F.sum("n_accepted").alias("n_accepted"),
                F.sum("n_rejected").alias("n_rejected"),
            )
        )
        dfs = {
            kind: deliveries.accepted_rows(validated, kind)
            for kind in deliveries.VALUES
        }
        dfs["quarantine"] = deliveries.refused_lines(validated)
        run_concurrently(
            *[
                partial(workspace.table(f"live_{name}").append, dfs[name], batch_id)
                for name in dfs
            ]
        )
        audit_table.upsert(totals, FILE, batch_id)

    run(
        workspace,
        Flow(
            "live_ledger", workspace.stream("csv_lines", files_per_batch), process_batch
        ),
        every=every,
    )
    return audit_table.read()


def stream_user_item_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the user-item matrix. Uses no watermark, so late ratings still count."""
    workspace = Workspace(spark, data_dir, out_dir)
    ratings = workspace.stream("ratings", files_per_batch)
    table = workspace.table("live_matrix", bucket_by="user_id")
    aggregations = {"rating": F.max, "n_rows": F.sum, "last_load_day": F.max}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = matrix.collapse(batch_df, F.max("load_day").alias("last_load_day"))
        combined = updates.union(
            table.read_for(updates).join(updates, USER_MOVIE_KEY, "semi")
        )
        grouped = matrix.repartition_by_size(
            combined, 2 * batch_df.count(), *USER_MOVIE_KEY
        ).groupBy(*USER_MOVIE_KEY)
        merged = grouped.agg(
            *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
        )
        table.upsert(merged, USER_MOVIE_KEY, batch_id)

    run(
        workspace,
        Flow("live_matrix", ratings, process_batch),
        set_aside(
            workspace,
            "unusable_ratings",
            ratings.filter(is_false_or_null(is_valid_rating())),
        ),
        every=every,
    )
    return table.read()


def stream_content_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each movie's cleaned document. Tags may arrive out of order."""
    workspace = Workspace(spark, data_dir, out_dir)
    movies = workspace.read("movies")
    table = workspace.table("live_documents")
    tag_log = workspace.table("live_document_tags", bucket_by="movie_id")
    tags = (
        workspace.stream("movie_tags", files_per_batch)
        .select("movie_id", "line_no", "tag")
        .dropna()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag_log.append(batch_df, batch_id)
        # The first batch also writes documents for movies that have no tags yet.
        affected_movies = (
            movies.join(batch_df.select("movie_id").distinct(), "movie_id")
            if table.exists()
            else movies
        )
        updates = documents.documents(
            affected_movies, tag_log.read_for(batch_df), workspace.stop_words
        )
        table.upsert(updates, ["movie_id"], batch_id)

    run(workspace, Flow("live_documents", tags, process_batch), every=every)
    return table.read()
