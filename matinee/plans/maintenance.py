"""Jobs that incrementally update stored tables and models.

Each job initializes its table on the first run. Later runs with the same ``out_dir`` resume from
the stored state, and reapplying the same input is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matinee.functions.ratings import USER_MOVIE_KEY
from matinee.operators import catalog, documents, item_cf, matrix, requests, tfidf
from matinee.plans import ingest, stages
from matinee.plans.live_content import LiveContentModel
from matinee.plans.live_neighbors import LiveNeighborModel
from matinee.plans.stages import CUTOFF, TOP_N
from matinee.plans.workspace import Workspace
from matinee.scratch import materialize, run_concurrently


def matrix_merge_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming ratings into the stored user-item matrix, keeping the highest per cell."""
    workspace = Workspace(spark, data_dir, out_dir)
    table = workspace.table("matrix")
    old_matrix, lines = run_concurrently(
        lambda: table.read_or_start(
            lambda: matrix.collapse(workspace.read("ratings")).drop("n_rows")
        ),
        lambda: ingest.ingest_ratings_csv(spark, data_dir, workspace.out_dir),
    )
    incoming_cells = matrix.collapse(lines.filter("accepted")).drop("n_rows")
    table.upsert(
        matrix.new_or_increased_cells(old_matrix, incoming_cells), USER_MOVIE_KEY
    )
    return matrix.diff_matrices(old_matrix, table.read())


def catalog_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a change feed of out-of-order inserts, updates and deletes to the stored catalog."""
    return catalog.current_movies(
        _apply_catalog_edits(Workspace(spark, data_dir, out_dir))
    )


def cf_neighbors_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Update the stored neighbor model with new ratings and report what changed.

    The matrix cells and a bounded reserve of extra neighbors per movie are stored with the model.
    New cells update the reserves, and only the lists they cannot determine are recomputed.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    ratings = workspace.read("ratings")
    is_new = col("load_day") >= lit(cutoff).cast("date")
    model = LiveNeighborModel(workspace)
    model.start(ratings.filter(~is_new))
    old_neighbors = model.links()
    model.take_in(ratings.filter(is_new))
    return item_cf.diff_links(old_neighbors, model.links())


def content_vectors_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the content vectors with catalog changes and new tags, and return them.

    Only movies whose genres or tags changed since the last run are tokenized. Weights are not
    stored, but derived from term counts, document frequencies and three norm sums per movie.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    model = LiveContentModel(workspace)
    tags = workspace.read("movie_tags")
    _, current_movies = run_concurrently(
        lambda: model.start(workspace.read("movies"), tags),
        lambda: materialize(catalog.current_movies(_apply_catalog_edits(workspace))),
    )
    model.take_in(current_movies, tags)
    return model.vectors()


def content_vocabulary_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored term counts and vocabulary for the movies in the catalog change feed."""
    workspace = Workspace(spark, data_dir, out_dir)
    movies = workspace.read("movies")
    tags = workspace.read("movie_tags")
    counts = workspace.table("refreshed_term_counts")
    vocabulary = workspace.table("refreshed_vocabulary")
    changed_ids = materialize(
        workspace.read("movie_changes")
        .filter(catalog.is_known_change())
        .select("movie_id")
        .distinct()
    )

    def load_stored_state() -> tuple[DataFrame, DataFrame]:
        stored_counts = counts.read_or_start(
            lambda: documents.term_counts(movies, tags, workspace.stop_words)
        )
        # The vocabulary is labeled with the version of the counts it aggregates, so it can be
        # rebuilt if a run stopped between the two writes.
        if vocabulary.label() != counts.version():
            vocabulary.replace(
                tfidf.vocabulary(stored_counts, movies.count()), counts.version()
            )
        return stored_counts, vocabulary.read()

    def apply_changes_and_count_terms() -> tuple[DataFrame, int]:
        current_movies = materialize(
            catalog.current_movies(_apply_catalog_edits(workspace))
        )
        changed_movies = current_movies.join(changed_ids, "movie_id", "semi")
        return (
            materialize(
                documents.term_counts(changed_movies, tags, workspace.stop_words)
            ),
            current_movies.count(),
        )

    (old_counts, old_vocabulary), (added_counts, n_movies) = run_concurrently(
        load_stored_state, apply_changes_and_count_terms
    )
    removed_counts = old_counts.join(changed_ids, "movie_id", "semi")
    vocabulary_diff = materialize(
        tfidf.update_vocabulary(old_vocabulary, removed_counts, added_counts, n_movies)
    )
    counts.upsert(added_counts, ["movie_id"], touched=changed_ids)
    new_vocabulary = vocabulary_diff.filter(col("new_df") > 0).select(
        "term", col("new_df").alias("df"), "idf"
    )
    vocabulary.replace(new_vocabulary, counts.version())
    return vocabulary_diff


def recommendation_cache_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: str = CUTOFF,
    min_requests: int = 3,
    top_n: int = TOP_N,
) -> DataFrame:
    """Cache precomputed recommendations for frequent users and refresh stale entries."""
    workspace = Workspace(spark, data_dir, out_dir)
    users = materialize(
        requests.frequent_users(workspace.read("list_requests"), min_requests)
    )
    cache = workspace.table("list_cache")

    def build_entries(cells: DataFrame, neighbors: DataFrame) -> DataFrame:
        return requests.cache_entries(users.select("user_id"), cells, neighbors, top_n)

    # Build the models sequentially so only one neighbor search has shuffle files on disk at a time.
    old_entries = cache.read_or_start(
        lambda: build_entries(*stages.model_before_cutoff(workspace, cutoff))
    )
    new_entries = materialize(
        build_entries(stages.cells(workspace), stages.neighbors(workspace))
    )
    joined = users.join(new_entries, "user_id").join(
        old_entries.toDF("user_id", "earlier"), "user_id", "left"
    )
    result = joined.select(
        "user_id",
        "n_requests",
        "movie_ids",
        (~col("movie_ids").eqNullSafe(col("earlier"))).alias("changed"),
    )
    cache.upsert(result.filter("changed").select("user_id", "movie_ids"), ["user_id"])
    return result


def _apply_catalog_edits(workspace: Workspace) -> DataFrame:
    changes = workspace.read("movie_changes")
    table = workspace.table("catalog")
    stored_catalog = table.read_or_start(
        lambda: catalog.init_catalog(workspace.read("movies"))
    )
    workspace.publish(
        "unknown_changes", changes.filter(~catalog.is_known_change()).distinct()
    )
    table.upsert(catalog.apply_changes(stored_catalog, changes), ["movie_id"])
    return table.read()
