"""Check incrementally maintained neighbor lists against dense cosine similarities."""

import numpy as np
import pyarrow as pa
import pytest

from matinee.operators import nearest, reserves
from matinee.scratch import materialize
from tests.support import assert_rows, plan_of

PLACES, ROWS = 4, 8


@pytest.fixture(autouse=True)
def short_lists(monkeypatch):
    for name, value in {"NEIGHBORS": PLACES, "RESERVE": ROWS, "MAX_RISES": 5}.items():
        monkeypatch.setattr(reserves, name, value)


def matrix_to_cells(spark, matrix):
    columns = [*matrix.nonzero(), matrix[matrix > 0]]
    return spark.createDataFrame(pa.table(columns, ["user_id", "movie_id", "rating"]))


def compute_cosine_matrix(matrix):
    normalized = matrix / np.linalg.norm(matrix, axis=0).clip(1e-9)
    return normalized.T @ normalized


def assert_reserves_valid(state, matrix):
    """Assert that the top-k neighbors match a full rebuild and all similarity upper bounds hold."""
    cosines = compute_cosine_matrix(matrix)
    rows = state.collect()
    top_k = np.argsort(-cosines.round(9) - np.eye(len(cosines)), kind="stable")[
        :, :PLACES
    ].tolist()
    expected = [
        (movie, rank, neighbor, cosines[movie, neighbor].item())
        for movie, neighbors in enumerate(top_k)
        for rank, neighbor in enumerate(neighbors, 1)
        if cosines[movie, neighbor] > 0
    ]
    assert_rows([row[:4] for row in rows if row.rank <= PLACES], expected)
    assert max(row.rank for row in rows) <= ROWS
    upper_bounds = np.zeros_like(cosines)
    for row in sorted(rows, key=lambda row: row.kind != "rest"):
        neighbor_index = slice(None) if row.kind == "rest" else row.neighbor_id
        upper_bounds[row.movie_id, neighbor_index] = row.similarity
    assert (cosines <= upper_bounds + 1e-9).all()


def apply_rating_changes(spark, state, before, after):
    """Return the updated state and the number of neighbor lists that needed recomputing."""
    histories = materialize(
        reserves.merge_user_histories(
            matrix_to_cells(spark, before), matrix_to_cells(spark, after)
        )
    )
    updated = materialize(reserves.update_reserves(state, histories))
    n_invalidated = updated.filter("is_open AND rank = 1").count()
    return (
        materialize(
            reserves.repair_reserves(
                updated, n_invalidated, matrix_to_cells(spark, after)
            )
        ),
        n_invalidated,
    )


def make_rating_matrix(rng):
    """Generate ratings with one popular movie, a long tail with many ties, and unrated movies."""
    rating_probs = np.append(0.7 / np.arange(1, 71) ** 0.9, np.zeros(10))
    return rng.choice([2.0, 4.0], (150, 80)) * (rng.random((150, 80)) < rating_probs)


def test_incremental_updates_match_full_rebuild(spark, monkeypatch):
    monkeypatch.setattr(nearest, "FEW_QUERIES", 25)
    rng = np.random.default_rng(2)
    matrix = make_rating_matrix(rng)
    matrix[0, 40:60] = 4
    state = materialize(reserves.build(matrix_to_cells(spark, matrix)))
    assert_reserves_valid(state, matrix)
    for users in (
        rng.integers(0, 150, 12),
        np.full(40, 9),
        rng.integers(0, 150, 30),
        [0],
    ):
        before = matrix.copy()
        np.maximum.at(
            matrix, (users, rng.integers(0, 80, len(users))), rng.choice([3.0, 5.0])
        )
        state, _ = apply_rating_changes(spark, state, before, matrix)
        assert_reserves_valid(state, matrix)


def test_new_ratings_of_popular_movie_invalidate_few_neighbor_lists(spark):
    before = np.vstack(
        [make_rating_matrix(np.random.default_rng(3)), np.zeros((10, 80))]
    )
    after = before.copy()
    after[-12:, 0] = 5
    state = materialize(reserves.build(matrix_to_cells(spark, before)))
    state, n_invalidated = apply_rating_changes(spark, state, before, after)
    assert_reserves_valid(state, after)
    assert n_invalidated <= 3


def test_large_batch_is_not_expanded_into_all_pairs(spark, monkeypatch):
    pair_counts = []
    original_product_changes = reserves.product_changes

    def product_changes_spy(histories):
        pair_counts.append((changes := original_product_changes(histories)).count())
        return changes

    monkeypatch.setattr(reserves, "product_changes", product_changes_spy)
    rng = np.random.default_rng(4)
    before = np.vstack([make_rating_matrix(rng), np.zeros((30, 80))])
    after = before.copy()
    after[150:, 10:30] = rng.choice([1.0, 3.0, 5.0], (30, 20))
    after[150, 0] = after[3, 50] = 5
    state = materialize(reserves.build(matrix_to_cells(spark, before)))
    state, n_invalidated = apply_rating_changes(spark, state, before, after)
    assert_reserves_valid(state, after)
    assert 0 < sum(pair_counts) < 30 * 20 and n_invalidated < 60


def test_initial_search_input_plans_contain_no_joins(spark, monkeypatch):
    plans = []
    original_best_matches = nearest.best_matches

    def best_matches_spy(*inputs, **kwargs):
        plans.extend(map(plan_of, inputs))
        return original_best_matches(*inputs, **kwargs)

    monkeypatch.setattr(nearest, "best_matches", best_matches_spy)
    matrix = make_rating_matrix(np.random.default_rng(5))
    assert_reserves_valid(reserves.build(matrix_to_cells(spark, matrix)), matrix)
    assert plans and not any("Join" in plan for plan in plans)
