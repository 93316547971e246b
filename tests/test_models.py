"""Test model-fitting and approximate jobs against dense NumPy references and holdout data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from matinee.plans import ratings
from matinee.plans.ratings_sql import CELLS, HAS_IDS, IS_RATED
from matinee.scratch import run_concurrently
from matinee.sources.store import Table
from tests.support import assert_rows, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def run(spark, shared_out):
    return (
        lambda job, data_dir, **kwargs: job(
            spark, data_dir, shared_out(data_dir), **kwargs
        )
        .toArrow()
        .to_pandas()
    )


@pytest.fixture
def stored(spark, shared_out):
    """Return a function that reads a job's output table for a dataset into pandas."""
    return lambda data_dir, name: (
        Table(spark, f"{shared_out(data_dir)}/{name}").read().toArrow().to_pandas()
    )


def compute_score_matrix(model: pd.DataFrame, vector_col: str) -> pd.DataFrame:
    """Return the dot product of every user vector with every movie vector in the model."""
    users, movies = (
        pd.DataFrame(np.stack(entities[vector_col]), entities.entity_id)
        for entities in (model[model.kind == kind] for kind in ("user", "movie"))
    )
    return users @ movies.T


def get_pair_indices(
    scores: pd.DataFrame, pairs: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each pair in ``scores``, skipping unmatched pairs."""
    rows = scores.index.get_indexer(pairs.user_id)
    columns = scores.columns.get_indexer(pairs.movie_id)
    return rows[(rows >= 0) & (columns >= 0)], columns[(rows >= 0) & (columns >= 0)]


def check_top_unseen(actual: pd.DataFrame, scores: pd.DataFrame, seen: pd.DataFrame):
    masked = scores.to_numpy().copy()
    masked[get_pair_indices(scores, seen)] = -np.inf
    top_scores, (rows, columns) = -np.sort(-masked)[:, :10], get_pair_indices(
        scores, actual
    )
    assert len(actual) == np.isfinite(top_scores).sum()
    assert not actual.duplicated(["user_id", "movie_id"]).any()
    for expected in (masked[rows, columns], top_scores[rows, actual["rank"] - 1]):
        assert np.allclose(actual.score, expected, rtol=0, atol=2e-9)


def query(data_dir, sql) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def query_dense_matrix(data_dir, sql, index, columns, values) -> pd.DataFrame:
    return (
        query(data_dir, sql)
        .pivot(index=index, columns=columns, values=values)
        .fillna(0)
    )


def compute_cosine_matrix(vectors: pd.DataFrame) -> np.ndarray:
    """Return pairwise row cosine similarities, masking the diagonal so self-matches rank last."""
    normalized = vectors.to_numpy() / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = normalized @ normalized.T
    np.fill_diagonal(similarities, -2)
    return similarities


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def neighbor_recall(actual: pd.DataFrame, vectors: pd.DataFrame, k: int) -> float:
    """Validate neighbor ranks and similarities, and return recall@k against exact search."""
    key = actual.columns[0]
    exact = compute_cosine_matrix(vectors)
    rows, columns = (
        vectors.index.get_indexer(actual[name]) for name in (key, "neighbor_id")
    )
    assert (
        np.allclose(actual.similarity, exact[rows, columns])
        and (actual.similarity > 0).all()
    )
    assert (
        not actual.duplicated([key, "neighbor_id"]).any() and actual["rank"].max() <= k
    )
    grouped = actual.sort_values([key, "rank"]).groupby(key)
    assert (grouped.cumcount() + 1).eq(
        actual["rank"]
    ).all() and grouped.similarity.diff().max() < 2e-9
    top_scores = -np.sort(-exact, axis=1)[:, :k]
    return (actual.similarity >= top_scores[rows, -1] - 1e-9).sum() / (
        top_scores > 0
    ).sum()


def test_approx_ratings_profile_is_within_tolerance(run, data_dir):
    actual = (
        run(ratings.approx_ratings_profile, data_dir).set_index("period").sort_index()
    )
    exact = query(
        data_dir,
        f"""SELECT coalesce(month, 'all') AS period, count(*) AS n_rows,
                   count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
                   count(DISTINCT (user_id, movie_id)) AS n_cells
            FROM (SELECT *, strftime(load_day, '%Y-%m') AS month FROM ratings WHERE {IS_RATED})
            GROUP BY ROLLUP (month) ORDER BY period""",
    ).set_index("period")
    assert actual.n_rows.equals(exact.n_rows)
    assert np.allclose(actual[exact.columns], exact, rtol=0.05)
    assert np.allclose(
        actual.sparsity, 1 - actual.n_cells / actual.n_users / actual.n_movies
    )


def test_activity_quantiles(run, data_dir):
    actual = run(ratings.approx_activity_quantiles, data_dir)
    ratings_df = query(data_dir, f"FROM ratings WHERE {HAS_IDS}")
    assert len(actual) == 10
    for kind, percentile, n, value in actual.itertuples(index=False):
        counts = ratings_df[f"{kind}_id"].value_counts()
        assert n == len(counts) and value in counts.values
        assert (counts <= value).sum() >= (percentile - 0.5) / 100 * n - 1
        assert (counts < value).sum() <= (percentile + 0.5) / 100 * n + 1


def test_dense_core_matches_iterative_k_core_pruning(run, data_dir):
    cells = query(data_dir, CELLS)
    previous_count = None
    while len(cells) != previous_count:
        previous_count = len(cells)
        for key in ("user_id", "movie_id"):
            cells = cells[cells.groupby(key).rating.transform("size") >= 5]
    assert len(cells)
    assert_rows(
        run(ratings.dense_core_filter, data_dir).itertuples(index=False),
        cells.itertuples(index=False),
    )


def check_decomposition(actual: pd.DataFrame, matrix: pd.DataFrame):
    gram = (matrix.T @ matrix).to_numpy()
    expected = np.sqrt(
        np.linalg.eigvalsh(gram)[::-1][: min(10, np.linalg.matrix_rank(gram))]
    )
    values = actual.groupby("component").singular_value.first().to_numpy()
    vectors = (
        actual.pivot(index="movie_id", columns="component", values="loading")
        .loc[matrix.columns]
        .to_numpy()
    )
    assert values == pytest.approx(expected, rel=1e-3)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-4)
    assert (
        np.linalg.norm(gram @ vectors - vectors * values**2, axis=0) <= 0.01 * values**2
    ).all()


def check_nonnegative_fit(model: pd.DataFrame, cells: pd.DataFrame):
    factors = []
    for kind in ("user", "movie"):
        entities = model[model.kind == kind].set_index("entity_id").sort_index()
        assert entities.n_cells.equals(cells.groupby(f"{kind}_id").size())
        factors.append(np.stack(entities.factors[cells[f"{kind}_id"]].to_numpy()))
    assert np.min(factors) >= 0 and np.shape(factors)[-1] == 10
    assert rmse(
        (factors[0] * factors[1]).sum(axis=1) - cells.rating
    ) <= 0.7 * cells.rating.std(ddof=0)


def check_blend(actual: pd.DataFrame, training_df: pd.DataFrame):
    features = training_df.drop(columns="rating").assign(intercept=1.0)
    weights = np.linalg.lstsq(features, training_df.rating)[0]
    error = rmse(features @ weights - training_df.rating)
    expected = [
        (name, weight, error) for name, weight in zip(features.columns, weights)
    ]
    assert_rows(actual.itertuples(index=False), expected, tolerance=1e-7)
