"""Persisted models and recommendations shared by multiple jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log

from matinee.functions.ratings import MIN_LIKE_RATING, is_like
from matinee.operators import (
    catalog,
    content_lists,
    content_search,
    documents,
    evaluation,
    item_cf,
    matrix,
    nearest,
    profiling,
    reserves,
    tfidf,
    tfidf_upkeep,
)
from matinee.operators.content_index import ContentIndex, group_members, group_vectors
from matinee.operators.documents import TermConfig
from matinee.operators.title_index import TitleIndex, count_ngrams, build_title_ngrams
from matinee.plans.workspace import Workspace
from matinee.scratch import materialize, scratch_scope, run_concurrently

RATING_INPUTS = ["ratings"]
CONTENT_INPUTS = ["movies", "movie_tags", "stop_words"]
TOP_N = 10
# Refresh jobs build their initial model from the rows loaded before this date.
CUTOFF = "2024-12-01"


def profile(workspace: Workspace) -> DataFrame:
    inputs = ["movies", "ratings", "movie_tags"]
    return workspace.stage(
        "ratings_profile",
        lambda: profiling.profile(*map(workspace.read, inputs)),
        inputs,
    )


def cells(workspace: Workspace) -> DataFrame:
    return workspace.stage(
        "cells", lambda: matrix.rated_cells(workspace.read("ratings")), RATING_INPUTS
    )


def neighbors(
    workspace: Workspace, k: int = item_cf.NEIGHBORS, include_self: bool = True
) -> DataFrame:
    def build() -> DataFrame:
        if (
            include_self
            and 1 <= k <= item_cf.NEIGHBORS
            and workspace.has("reserves", RATING_INPUTS)
        ):
            return reserves.select_top_neighbors(neighbor_reserves(workspace)).filter(
                col("rank") <= k
            )
        return item_cf.neighbors(cells(workspace), k, include_self)

    return workspace.stage(
        "neighbors", build, RATING_INPUTS, k=k, include_self=include_self
    )


def neighbor_reserves(workspace: Workspace) -> DataFrame:
    """Return neighbor lists with reserve candidates. Once stored, `neighbors` just truncates them."""
    return workspace.stage(
        "reserves", lambda: reserves.build(cells(workspace)), RATING_INPUTS
    )


def refresh_neighbor_reserves(
    old: Workspace, new: Workspace, new_cells: DataFrame
) -> DataFrame:
    """Incrementally build and persist the `neighbor_reserves` of ``new``.

    The cells of ``new`` must be those of ``old`` plus ``new_cells``. Only neighbor lists that
    cannot be resolved from the old reserves are recomputed.
    """

    def update_reserves() -> tuple[DataFrame, int]:
        existing_cells = cells(old).join(
            new_cells.select("user_id").distinct(), "user_id", "semi"
        )
        merged_histories = materialize(
            reserves.merge_user_histories(existing_cells, new_cells)
        )
        return reserves.revise(neighbor_reserves(old), merged_histories)

    def build() -> DataFrame:
        (updated_reserves, n_unresolved), current_cells = run_concurrently(
            update_reserves, lambda: cells(new)
        )
        return reserves.repair_reserves(updated_reserves, n_unresolved, current_cells)

    return new.stage("reserves", build, RATING_INPUTS)


def model_before_cutoff(
    workspace: Workspace, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Return the matrix cells and neighbor lists built from ratings loaded before ``cutoff``."""
    early_ratings = workspace.read("ratings").filter(
        col("load_day") < lit(cutoff).cast("date")
    )
    early_cells = workspace.stage(
        "early_cells",
        lambda: matrix.rated_cells(early_ratings),
        RATING_INPUTS,
        cutoff=cutoff,
    )
    return (
        early_cells,
        workspace.stage(
            "early_neighbors",
            lambda: item_cf.neighbors(early_cells),
            RATING_INPUTS,
            cutoff=cutoff,
        ),
    )


def top_rated(workspace: Workspace, top_n: int = 5) -> DataFrame:
    top_ratings = catalog.describe(
        matrix.top_ratings_per_user(workspace.read("ratings"), top_n),
        workspace.read("movies"),
    )
    return top_ratings.select(
        "user_id", "rank", "movie_id", "title", "rating", "genres"
    )


def cf_recommendations(
    workspace: Workspace,
    top_n: int = TOP_N,
    k: int = item_cf.NEIGHBORS,
    include_self: bool = True,
    user_id: int | None = None,
) -> DataFrame:
    """Return the persisted collaborative filtering recommendations for all users.

    If ``user_id`` is given, compute only that user's recommendations from the persisted model.
    """

    def build() -> DataFrame:
        item_neighbors = neighbors(workspace, k, include_self)
        recommendations = item_cf.recommend(
            _filter_by_ids(cells(workspace), user_id=user_id), item_neighbors, top_n
        )
        return catalog.describe(recommendations, workspace.read("movies"))

    if user_id is not None:
        return build()
    settings = {"top_n": top_n, "k": k, "include_self": include_self}
    return workspace.stage("cf_lists", build, [*RATING_INPUTS, "movies"], **settings)


def title_index(workspace: Workspace) -> TitleIndex:
    """Return the persisted title trigram index, partitioned by trigram."""
    movies = workspace.read("movies")
    postings = workspace.stage(
        "title_index/postings", lambda: build_title_ngrams(movies), ["movies"], "gram"
    )
    counts = workspace.stage(
        "title_index/counts", lambda: count_ngrams(postings), ["movies"]
    )
    return TitleIndex(
        movies, counts, workspace.table("title_index/postings", "gram").read_for
    )


def term_counts(
    workspace: Workspace, term_config: TermConfig = TermConfig()
) -> DataFrame:
    def build() -> DataFrame:
        return documents.term_counts(
            workspace.read("movies"),
            workspace.read("movie_tags"),
            workspace.stop_words,
            term_config,
        )

    return workspace.stage(
        "term_counts", build, CONTENT_INPUTS, "movie_id", terms=term_config
    )


def vocabulary(
    workspace: Workspace, term_config: TermConfig = TermConfig()
) -> DataFrame:
    def build() -> DataFrame:
        return tfidf.vocabulary(
            term_counts(workspace, term_config), workspace.read("movies").count()
        )

    return workspace.stage("vocabulary", build, CONTENT_INPUTS, terms=term_config)


def vectors(workspace: Workspace, term_config: TermConfig = TermConfig()) -> DataFrame:
    def build() -> DataFrame:
        vocab = vocabulary(workspace, term_config)
        return tfidf.vectors(
            term_counts(workspace, term_config), vocab, "movie_id"
        ).drop("tf")

    return workspace.stage(
        "content_vectors", build, CONTENT_INPUTS, "term", terms=term_config
    )


def refresh_vectors(
    old: Workspace, new: Workspace, changed_movies: DataFrame
) -> DataFrame:
    """Incrementally build and persist the `vectors` of ``new``.

    Its inputs must differ from those of ``old`` only in ``changed_movies``. Only those movies are
    tokenized. The others reuse their term counts, and their norms are derived from stored sums.
    """
    term_config = TermConfig()

    def build() -> DataFrame:
        counts, vocab = term_counts(old), vocabulary(old)
        norm_sums = old.stage(
            "norm_sums", lambda: tfidf_upkeep.norm_sums(counts, vocab), CONTENT_INPUTS
        )
        text_inputs = new.read("movies"), new.read("movie_tags")
        changed_inputs = [
            df.join(changed_movies, "movie_id", "semi") for df in text_inputs
        ]
        new_counts = materialize(
            documents.term_counts(*changed_inputs, new.stop_words, term_config)
        )
        update = tfidf_upkeep.revise(
            counts, vocab, norm_sums, changed_movies, new_counts
        )
        return tfidf_upkeep.vectors(
            counts.join(changed_movies, "movie_id", "anti").unionByName(new_counts),
            _upsert(vocab.drop("idf"), update.frequencies, "term"),
            _upsert(norm_sums, materialize(update.sums), "movie_id"),
            new.read("movies").count(),
        )

    return new.stage(
        "content_vectors", build, CONTENT_INPUTS, "term", terms=term_config
    )


def content_index(
    workspace: Workspace, term_config: TermConfig = TermConfig()
) -> ContentIndex:
    def build_members() -> DataFrame:
        if workspace.has("content_vectors", CONTENT_INPUTS, terms=term_config):
            return group_members(
                workspace.read("movies"), vectors(workspace, term_config)
            )
        # Identical term counts give identical vectors, so grouping need not wait for the vocabulary.
        counts = term_counts(workspace, term_config).withColumn("weight", log("tf"))
        return group_members(workspace.read("movies"), counts)

    members, movie_vectors = run_concurrently(
        lambda: workspace.stage(
            "content_index/members", build_members, CONTENT_INPUTS, terms=term_config
        ),
        lambda: vectors(workspace, term_config),
    )
    grouped_vectors = workspace.stage(
        "content_index/vectors",
        lambda: group_vectors(members, movie_vectors),
        CONTENT_INPUTS,
        terms=term_config,
    )
    return ContentIndex(grouped_vectors, members)


def get_anchor_postings(
    workspace: Workspace, anchors: DataFrame, term_config: TermConfig = TermConfig()
) -> DataFrame:
    """Return the `vectors` entries of all movies for the terms that occur in ``anchors``.

    Term counts are partitioned by movie and vectors by term, so both reads use partition pruning:
    the counts on the anchor movies, and the vectors on those movies' terms.
    """
    term_counts(workspace, term_config)
    vectors(workspace, term_config)
    anchor_terms = workspace.table("term_counts", "movie_id").read_for(anchors)
    return workspace.table("content_vectors", "term").read_for(anchor_terms)


def find_similar_to_anchors(
    workspace: Workspace,
    anchors: DataFrame,
    max_anchors: float,
    top_n: int,
    term_config: TermConfig = TermConfig(),
    include_zero: bool = True,
) -> DataFrame:
    """Return the movies most similar to each anchor, with their titles and genres.

    ``anchors`` must hold at most ``max_anchors`` distinct movies from the catalog.
    """
    movies = workspace.read("movies")
    if max_anchors <= nearest.FEW_QUERIES:
        postings = get_anchor_postings(workspace, anchors, term_config)
        matches = content_search.similar_to_few(
            anchors, postings, movies, top_n, include_zero
        )
    else:
        queries = anchors.withColumn("top_n", lit(top_n))
        matches = content_search.similar_movies(
            content_index(workspace, term_config), queries, include_zero
        )
    return catalog.describe(matches, movies).select(
        "anchor_id", "rank", "movie_id", "title", "genres", "similarity"
    )


def similar_movies(
    workspace: Workspace,
    top_n: int = TOP_N,
    term_config: TermConfig = TermConfig(),
    include_zero: bool = True,
    movie_id: int | None = None,
) -> DataFrame:
    """Return the persisted similar-movie lists for all movies.

    If ``movie_id`` is given, compute only that movie's list from the persisted model.
    """

    def build() -> DataFrame:
        anchors = _filter_by_ids(workspace.read("movies"), movie_id=movie_id).select(
            "movie_id"
        )
        max_anchors = math.inf if movie_id is None else 1
        return find_similar_to_anchors(
            workspace, anchors, max_anchors, top_n, term_config, include_zero
        )

    if movie_id is not None:
        return build()
    settings = {"top_n": top_n, "terms": term_config, "include_zero": include_zero}
    return workspace.stage("similar_movies", build, CONTENT_INPUTS, **settings)


def viewing_history(
    workspace: Workspace, min_rating: float = MIN_LIKE_RATING
) -> DataFrame:
    def build() -> DataFrame:
        return content_lists.viewing_history(workspace.read("ratings"), min_rating)

    return workspace.stage(
        "viewing_history", build, RATING_INPUTS, min_rating=min_rating
    )


def content_recommendations(
    workspace: Workspace,
    top_n: int = TOP_N,
    term_config: TermConfig = TermConfig(),
    include_zero: bool = True,
    min_rating: float = MIN_LIKE_RATING,
    user_id: int | None = None,
) -> DataFrame:
    """Return the persisted content-based recommendations for all users.

    If ``user_id`` is given, compute only that user's recommendations from the persisted model.
    """

    def build() -> DataFrame:
        history, index = run_concurrently(
            lambda: viewing_history(workspace, min_rating),
            lambda: content_index(workspace, term_config),
        )
        recommendations = content_lists.recommend(
            _filter_by_ids(history, user_id=user_id), index, top_n, include_zero
        )
        return catalog.describe(recommendations, workspace.read("movies")).select(
            "user_id", "rank", "movie_id", "title", "content_score", "genres"
        )

    if user_id is not None:
        return build()
    settings = {"top_n": top_n, "min_rating": min_rating, "include_zero": include_zero}
    return workspace.stage(
        "content_lists",
        build,
        [*RATING_INPUTS, *CONTENT_INPUTS],
        terms=term_config,
        **settings,
    )


def cf_and_content_recommendations(
    workspace: Workspace, top_n: int = TOP_N, term_config: TermConfig = TermConfig()
) -> list[DataFrame]:
    """Build the collaborative filtering and content-based recommendations concurrently."""
    return run_concurrently(
        lambda: cf_recommendations(workspace, top_n),
        lambda: content_recommendations(workspace, top_n, term_config),
    )


def split(workspace: Workspace, test_one_in: int = 5) -> DataFrame:
    def build() -> DataFrame:
        return evaluation.split_by_time(workspace.read("ratings"), test_one_in)

    return workspace.stage("split", build, RATING_INPUTS, one_in=test_one_in)


def train_test_split(workspace: Workspace, test_one_in: int = 5) -> list[DataFrame]:
    def stage_split(name: str) -> DataFrame:
        split_df = (
            split(workspace, test_one_in).filter(col("split") == name).drop("split")
        )
        return workspace.stage(
            f"{name}_cells", lambda: split_df, RATING_INPUTS, one_in=test_one_in
        )

    return run_concurrently(lambda: stage_split("train"), lambda: stage_split("test"))


def train_neighbors(workspace: Workspace, k: int = item_cf.NEIGHBORS) -> DataFrame:
    def build() -> DataFrame:
        return item_cf.neighbors(train_test_split(workspace)[0], k, store=False)

    with scratch_scope(workspace.spark):
        return workspace.stage("train_neighbors", build, RATING_INPUTS, k=k)


def held_out_likes(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Return the test-set likes and the training cells of their users, who need recommendations."""
    train, test = train_test_split(workspace)
    test_likes = test.filter(is_like())
    train_history = workspace.stage(
        "tested_cells", lambda: train.join(test_likes, "user_id", "semi"), RATING_INPUTS
    )
    return test_likes, train_history


def _upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    return target.join(updates, key, "anti").unionByName(updates)


def _filter_by_ids(df: DataFrame, **ids: int | None) -> DataFrame:
    for column, value in ids.items():
        df = df if value is None else df.filter(col(column) == value)
    return df
