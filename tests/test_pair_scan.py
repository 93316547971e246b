"""Test that block-based pair lookups return the same results as regular joins."""

import pytest

from matinee.operators import item_cf, pair_scan
from matinee.operators.sparse import dot_products
from tests.support import assert_rows, plan_of


@pytest.fixture
def vectors(spark):
    """Return skewed vectors: vector 0 has all 40 features and the others have about five."""
    df = spark.range(800).filter("id < 40 OR xxhash64(id) % 8 = 0")
    return df.selectExpr(
        "id div 40 AS id", "id % 40 AS feature", "1 + id % 7 / 4 AS weight"
    )


@pytest.fixture
def pairs(spark):
    """Return all pairs of vector IDs, including unknown and null IDs."""
    return spark.range(22 * 22).selectExpr(
        "nullif(id div 22, 21)", "nullif(id % 22, 21)"
    )


def assert_same_in_blocks(compute, monkeypatch, block_rows):
    joined = compute()
    expected = [tuple(row) for row in joined.collect()]
    monkeypatch.setattr(pair_scan, "FEW_PAIRS", 0)
    monkeypatch.setattr(pair_scan, "BLOCK_ROWS", block_rows)
    actual = compute().select(joined.columns)
    assert expected and "MapInArrow" in plan_of(actual)
    assert_rows(actual, expected)


@pytest.mark.parametrize("block_rows", [40, 400])
def test_dot_products_match_for_split_and_unsplit_vectors(
    vectors, pairs, monkeypatch, block_rows
):
    vector_dfs = [vectors.withColumnRenamed("id", key) for key in pair_scan.MATCH]
    pairs = pairs.toDF(*pair_scan.MATCH)
    assert_same_in_blocks(
        lambda: dot_products(pairs, *vector_dfs), monkeypatch, block_rows
    )


def test_join_neighbor_ratings_preserves_duplicate_pairs_and_ratings(
    vectors, pairs, monkeypatch
):
    ratings = vectors.union(vectors.filter("feature = 3")).toDF(
        "user_id", "movie_id", "rating"
    )
    neighbors = vectors.selectExpr(
        "id movie_id", "1 rank", "feature neighbor_id", "weight similarity"
    )
    pairs = pairs.toDF("user_id", "movie_id")
    pairs = pairs.union(pairs.filter("movie_id = 1"))
    assert_same_in_blocks(
        lambda: item_cf.join_neighbor_ratings(pairs, ratings, neighbors),
        monkeypatch,
        40,
    )
