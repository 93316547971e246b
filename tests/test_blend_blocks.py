"""Test that content predictions aggregate by term to avoid pairwise work on user histories."""

import numpy as np
import pyarrow as pa

from matinee.models import blend
from tests.support import assert_rows


def test_only_long_documents_use_pairwise_similarity(spark, monkeypatch):
    pair_counts = []
    original_with_similarity = blend.with_similarity

    def spy(pairs, vectors):
        pair_counts.append(pairs.count())
        return original_with_similarity(pairs, vectors)

    def to_df(matrix, *columns):
        return spark.createDataFrame(
            pa.table([*matrix.nonzero(), matrix[matrix > 0]], list(columns))
        )

    limits = {
        "MAX_PAIRED_HISTORY": 22,
        "LONG_DOCUMENT": 20,
        "TASK_CELLS": 150,
        "SHARD_ENTRIES": 70,
    }
    for name, value in (limits | {"with_similarity": spy}).items():
        monkeypatch.setattr(blend, name, value)
    rng = np.random.default_rng(9)
    vectors = rng.random((30, 30)) * (rng.random((30, 30)) < 0.15)
    vectors[0], vectors[1] = 0.1, 0
    ratings = rng.integers(1, 11, (20, 30)) / 2
    split = rng.integers(3, size=(20, 30))
    split_dfs = [
        to_df(ratings * (split == i), "user_id", "movie_id", "rating") for i in (0, 1)
    ]
    actual = blend.content_predictions(
        *split_dfs, to_df(vectors, "movie_id", "term", "weight")
    )

    weighted_sum, total_weight = (
        rows @ vectors @ vectors.T for rows in (ratings * (split == 1), split == 1)
    )
    targets = np.argwhere((split == 0) & (total_weight > 0)).tolist()
    assert_rows(
        actual,
        [
            (*cell, (weighted_sum[*cell] / total_weight[*cell]).item())
            for cell in targets
        ],
    )
    assert sum(pair_counts) < np.count_nonzero(split < 2)
