"""Test the pivot-based range join against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from matinee.llm import embedding_dedup
from matinee.llm.embedding_dedup import group_near_embeddings
from tests.llm.support import (
    collect_columns,
    assert_same_rows,
    brute_force_component_ids,
    table,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"
RESULT_COLUMNS = ("n_links", "component_id", "kept")


def run_embedding_dedup(spark, rows, min_cosine):
    result = group_near_embeddings(
        table(spark, rows, SCHEMA, *RESULT_COLUMNS), min_cosine
    )
    return collect_columns(result, "vec_id", *RESULT_COLUMNS)


def test_finds_each_link_once_across_cells_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 20)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 48)
    monkeypatch.setattr(embedding_dedup, "ROWS_AT_ONCE", 16)
    monkeypatch.setattr(embedding_dedup, "MIN_CORE_ROWS", 5)
    rng = np.random.default_rng(5)
    background = rng.normal(size=(500, 3))
    cluster = rng.normal([3, 1, 0], 0.2, (250, 3))
    vectors = np.vstack(
        [background, cluster, background[:20], np.tile(cluster[0], (30, 1))]
    )
    labels = (vectors[:, 2] * 1e6 % 1 < 0.25).astype(int)
    ids = rng.permutation(len(vectors)).tolist()

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.99) & (labels[:, None] == labels)
    components = brute_force_component_ids(ids, lambda a, b: adjacency[a, b])
    assert 50 < len(set(components)) < 400
    n_links = (adjacency.sum(axis=1) - 1).tolist()
    assert_same_rows(
        run_embedding_dedup(spark, zip(ids, vectors.tolist(), labels.tolist()), 0.99),
        [
            (vec_id, n, root, vec_id == root)
            for vec_id, n, root in zip(ids, n_links, components)
        ],
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    cases = [
        # Cosine similarity is exactly 0.8 between IDs 9 and 8, and 0.96 between IDs 8 and 7.
        ((9, [2.0**900, 0.0], 1), (1, 7, False)),
        ((8, [4.0, 3.0], 1), (2, 7, False)),
        ((7, [3e-300, 4e-300], 1), (1, 7, True)),
        ((6, [4.0, 3.0, 0.0], 1), (0, 6, True)),
        ((5, [4.0, 3.0], None), (0, 5, True)),
        ((4, [4.0, 3.0], None), (0, 4, True)),
        ((3, [4.0, 3.0], 2), (2, 3, True)),
        ((3, [4.0, 3.0], 2), (2, 3, True)),
        ((None, [8.0, 6.0], 2), (2, 3, False)),
        ((None, [1.0] * 5000, 2), (0, None, True)),
        *[
            ((n, vector, 1), (0, n, True))
            for n, vector in enumerate(invalid_vectors, start=10)
        ],
    ]
    assert_same_rows(
        run_embedding_dedup(spark, [row for row, _ in cases], 0.8),
        [(row[0], *expected) for row, expected in cases],
    )


def test_empty_input_and_invalid_threshold(spark):
    assert run_embedding_dedup(spark, [], 0.93) == []
    with pytest.raises(ValueError, match="min_cosine"):
        run_embedding_dedup(spark, [], 1.5)
