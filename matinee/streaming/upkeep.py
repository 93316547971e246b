"""Streaming jobs that update the neighbor and content models without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.plans.live_content import LiveContentModel
from matinee.plans.live_neighbors import LiveNeighborModel
from matinee.plans.workspace import Workspace
from matinee.streaming.runner import Flow, run


def stream_cf_neighbors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each movie's 20 nearest neighbors. Ratings may arrive out of order.

    The first batch builds the model. Later batches join their matrix entries only to the affected
    users' histories. After each batch, the lists match a full rebuild from all ratings so far.
    """
    workspace = Workspace(spark, data_dir, out_dir).within("streamed_neighbors")
    model = LiveNeighborModel(workspace)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        model.start(batch_df)
        model.take_in(batch_df)

    run(
        workspace,
        Flow("ratings", workspace.stream("ratings", files_per_batch), process_batch),
        every=every,
    )
    return model.links()


def stream_content_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each movie's TF-IDF vector. Tags may arrive out of order.

    Each batch reads and tokenizes only the affected movies' tags. After each batch, the vectors
    match a full rebuild from all tags so far. Catalog changes are applied when the stream starts.
    """
    workspace = Workspace(spark, data_dir, out_dir).within("streamed_vectors")
    movies = workspace.read("movies")
    model = LiveContentModel(workspace)
    tag_log = workspace.table("tag_log", bucket_by="movie_id")
    tags = (
        workspace.stream("movie_tags", files_per_batch)
        .select("movie_id", "line_no", "tag")
        .dropna()
    )
    if tag_log.exists():
        model.start(movies, tag_log.read())
        model.take_in(movies, tag_log.read())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag_log.append(batch_df, batch_id)
        model.start(movies, tag_log.read())
        model.take_in(movies, tag_log.read_for(batch_df), among=batch_df)

    run(workspace, Flow("tags", tags, process_batch), every=every)
    return model.vectors()
