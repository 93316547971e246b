"""Per-task memory in sparse searches stays bounded as the input grows."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from matinee.functions.vectors import to_struct_lists
from matinee.operators import block_join, block_scan, pair_scan


def test_large_block_is_ranked_in_bounded_batches():
    n_users = 60_000
    candidates = block_scan.TopKCandidates(np.full(60_000, 10))
    users = np.arange(n_users, dtype=np.int32)
    for term in range(16):
        score = (users + term) % 16 // 2 * 1.0
        match_ids = pa.repeat(f"term {term:02}", n_users)
        candidates.add(
            pa.table(
                {"match_id": match_ids, "query": users, "worst": score, "best": score}
            )
        )
    batches = list(candidates.ranked())
    assert max(map(len, batches)) <= 100_000
    ranked = pa.concat_tables(batches)
    assert ranked["rank"].to_pylist() == list(range(1, 11)) * n_users
    top_k = [
        sorted(range(16), key=lambda term: -((user + term) % 16 // 2))[:10]
        for user in range(16)
    ]
    expected = [f"term {term:02}" for terms in top_k for term in terms] * (
        n_users // 16
    )
    assert ranked["match_id"].to_pylist() == expected and (candidates.floor == 3).all()


def test_candidate_pairs_are_scored_in_evenly_sized_batches(monkeypatch):
    batch_sizes = []
    original_entries = pair_scan.Entries

    def entries_spy(vector, *args):
        batch_sizes.append(len(vector))
        return original_entries(vector, *args)

    def make_batch(n_matches, n_features):
        features = np.tile(np.arange(n_features), n_matches)
        entries = to_struct_lists(
            np.full(n_matches, n_features), feature=features, weight=features + 1.0
        )
        return pa.table({"match_id": np.arange(n_matches), "entries": entries})

    monkeypatch.setattr(pair_scan, "Entries", entries_spy)
    pairs = pa.table({"query_id": [7] * 2000, "match_id": range(2000)})
    vector = pa.table({"query_id": [7, 7], "feature": [0, 2], "weight": [1.0, 2.0]})
    rows = pa.concat_tables([pairs, vector], promote_options="default")
    (sums,) = pair_scan._sum_block(
        rows, iter([make_batch(2000, 500), *[make_batch(1, 1)] * 50])
    )
    assert sums["score"].to_pylist() == [57.0] + [7.0] * 1999
    assert max(batch_sizes) <= 400_000 and len(batch_sizes) < 10


def test_block_count_scales_with_unresolved_pairs_for_shared_posting_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(block_join.JoinSize, "n_blocks", lambda size, cores: 2)
    monkeypatch.setattr(block_join, "UNCERTAIN_PRODUCTS", 2000, raising=False)
    entry_exprs = [
        "0L feature",
        "0.5d weight",
        "array(0d) vector",
        "1d held_norm",
        "1L held_count",
    ]
    queries = spark.range(400).selectExpr("id query_id", "2 k", *entry_exprs)
    matches = spark.range(50).selectExpr("id match_id", *entry_exprs)
    size = block_join.estimate_join_size(queries, matches)
    pairs = block_join.contenders(queries, matches, size, block_scan.MatchRule())
    partition_sizes = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 * 50 and max(partition_sizes) < 4000
