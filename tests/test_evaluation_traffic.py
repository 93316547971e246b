"""Test that holdout evaluation avoids unnecessary shuffles of ratings and neighbor lists."""

from matinee.operators import block_join, item_cf, nearest, pair_scan, parcels
from tests.support import assert_rows


def test_neighbor_lists_are_not_replicated_to_user_blocks(spark, monkeypatch):
    shuffled_columns = set()
    original_send = parcels.send

    def spy(records, *args):
        shuffled_columns.update(records.columns)
        return original_send(records, *args)

    monkeypatch.setattr(parcels, "send", spy)
    monkeypatch.setattr(pair_scan, "FEW_PAIRS", 0)
    pairs = spark.range(3).selectExpr("id user_id", "100L movie_id")
    ratings = spark.range(3).selectExpr("id user_id", "id * 50 movie_id", "4d rating")
    neighbors = spark.range(80).selectExpr(
        "100L movie_id", "id rank", "id neighbor_id", "1 similarity"
    )
    actual = item_cf.join_neighbor_ratings(pairs, ratings, neighbors).select(
        "user_id", "neighbor_rank", "rating"
    )
    assert_rows(actual, [(0, 0, 4.0), (1, 50, 4.0)])
    assert "rating" in shuffled_columns and "similarity" not in shuffled_columns


def test_hot_key_does_not_trigger_reranking_of_all_queries(spark, monkeypatch):
    reranked_ids = set()
    original_top_k = block_join.top_k

    def spy(pairs, *args):
        reranked_ids.update(row.query_id for row in pairs.collect())
        return original_top_k(pairs, *args)

    df = spark.range(1200).filter("id % 20 = 0 OR xxhash64(id) % 9 = 0")
    vectors = df.selectExpr(
        "id div 20 user_id", "id % 20 movie_id", "1 + id % 9 / 2 weight"
    )
    search_inputs = item_cf._build_search_inputs(vectors, 5)
    expected = nearest.best_matches_for_few_queries(*search_inputs, 5)
    monkeypatch.setattr(block_join, "top_k", spy)
    monkeypatch.setattr(block_join, "BLOCK_ENTRIES", 600)
    assert_rows(
        nearest.best_matches(*search_inputs).select(expected.columns),
        expected.collect(),
    )
    assert reranked_ids == {0}
