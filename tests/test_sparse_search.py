"""Check sparse searches against brute force on small vectors with many ties and hot features."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.operators import block_join, block_scan, hub_merge, nearest, parcels, votes
from matinee.operators.block_scan import MatchRule, scan_block
from matinee.operators.sparse import dot_products
from matinee.operators.votes import most_voted
from tests.support import assert_rows

QUERY_SCHEMA = pa.schema(
    {
        "query_id": "int64",
        "feature": "int64",
        "weight": "double",
        "k": "int32",
        "exclude": "int64",
    }
)
RESULT_COLUMNS = ["query_id", "match_id", "rank", "shared", "score"]


def make_queries_and_matches(seed, weights, n_matches=60, with_mass=False):
    """Generate sparse query and match vectors skewed toward the first few features."""
    rng = random.Random(seed)
    feature_probs = [0.9, 0.5, 0.3, 0.2] + [0.04] * 20

    def sample_entries():
        return [
            (i, rng.choice(weights))
            for i, prob in enumerate(feature_probs)
            if rng.random() < prob
        ]

    queries, matches = [], []
    for query in range(-5, 25):
        k = rng.choice([1, 2, 5, 1000])
        rows = [*sample_entries(), (None, None)]
        queries += [
            dict(zip(QUERY_SCHEMA.names, (query, *row, k, rng.randrange(n_matches))))
            for row in rows
        ]
    for match in rng.sample(range(n_matches), n_matches):
        for feature, weight in sample_entries():
            mass = {"mass": weight * rng.choice([1, 1, 2])} if with_mass else {}
            matches.append(
                {"match_id": match, "feature": feature, "weight": weight, **mass}
            )
    return pa.Table.from_pylist(queries, QUERY_SCHEMA), pa.Table.from_pylist(matches)


def brute_force(queries, matches, min_score=0.0, min_shared=1):
    sums = defaultdict(lambda: defaultdict(lambda: [0.0, 0, 0.0]))
    excluded = set()
    entries = matches.to_pylist()
    for row in queries.to_pylist():
        excluded.add((row["query_id"], row["exclude"]))
        for entry in entries:
            if entry["feature"] == row["feature"]:
                totals = sums[row["query_id"], row["k"]][entry["match_id"]]
                for i, term in enumerate(
                    [row["weight"] * entry["weight"], 1, entry.get("mass", 0)]
                ):
                    totals[i] += term
    for (query, k), pairs in sums.items():
        scored = [
            (match, shared, weight / (mass or 1))
            for match, (weight, shared, mass) in pairs.items()
        ]
        scored = [row for row in scored if (query, row[0]) not in excluded]
        scored = [row for row in scored if row[1] >= min_shared and row[2] > min_score]
        scored.sort(key=lambda row: (-round(row[2], 9), row[0]))
        yield from (
            (query, match, rank, shared, score)
            for rank, (match, shared, score) in enumerate(scored[:k], 1)
        )


def scan(queries, matches, sum_columns, rule, slices=1):
    entries_by_feature = defaultdict(list)
    for entry in matches.to_pylist():
        entries_by_feature[entry.pop("feature")].append(entry)
    postings = pa.table(
        {
            "listed": list(entries_by_feature),
            "entries": list(entries_by_feature.values()),
        }
    )
    sliced_queries = queries.append_column("slices", pa.repeat(slices, len(queries)))
    return scan_block(sliced_queries, postings, sum_columns, rule).to_pylist()


@settings(max_examples=60, deadline=None, database=None)
@given(st.integers(), st.sampled_from([30, 300]), st.booleans(), st.integers(1, 2))
def test_single_block_ranking_matches_brute_force(
    seed, n_matches, with_mass, min_shared
):
    queries, matches = make_queries_and_matches(
        seed, [0.25, 0.5, 1.0], n_matches, with_mass
    )
    sum_columns = ["weight", "shared", "mass"][: 2 + with_mass]
    result = scan(queries, matches, sum_columns, MatchRule(min_shared=min_shared))
    rows = [
        (
            row["query_id"],
            row["match_id"],
            row["rank"],
            int(row["shared"]),
            row["weight"] / row.get("mass", 1),
        )
        for row in result
    ]
    assert_rows(rows, brute_force(queries, matches, min_shared=min_shared))


def test_sliced_query_emits_all_partial_sums():
    query = pa.table({"query_id": [0], "feature": [0], "weight": [1.0], "k": [1]})
    matches = pa.table(
        {"match_id": range(50), "feature": [0] * 50, "weight": [0.5] * 50}
    )
    assert len(scan(query, matches, ["weight"], MatchRule())) == 1
    assert len(scan(query, matches, ["weight"], MatchRule(), slices=2)) == 50


def test_two_hot_features_do_not_materialize_all_pairs(spark, monkeypatch):
    n_users, n_movies, row_counts = 300, 600, []
    rng = random.Random(4)
    original_materialize = votes.materialize

    def materialize_spy(df):
        row_counts.append((materialized_df := original_materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(block_join, "MAX_POSTING", 50)
    monkeypatch.setattr(votes, "materialize", materialize_spy)
    queries = [
        dict(
            zip(
                QUERY_SCHEMA.names,
                (user, feature, rng.choice([2.0, 4.0, 5.0]), 3, feature),
            )
        )
        for user in range(n_users)
        for feature in (0, 1, rng.randrange(2, n_movies))
    ]
    matches = [
        {
            "match_id": movie,
            "feature": feature,
            "weight": (weight := rng.random()),
            "mass": weight,
        }
        for movie in range(2, n_movies)
        for feature in (0, 1, rng.randrange(2, n_movies))
    ]
    inputs = pa.Table.from_pylist(queries, QUERY_SCHEMA), pa.Table.from_pylist(matches)
    result = most_voted(*map(spark.createDataFrame, inputs))
    assert_rows(result.select(*RESULT_COLUMNS), brute_force(*inputs))
    assert max(row_counts) < n_users * n_movies / 20


def test_decayed_scores_for_two_hot_features_are_exact_with_bounded_row_counts(
    spark, monkeypatch
):
    n_users = 200
    row_counts = Counter()
    original_materialize = hub_merge.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        row_counts[n_movies] += (
            materialized_df.count() if "query_id" in df.columns else 0
        )
        return materialized_df

    monkeypatch.setattr(block_join, "MAX_POSTING", 50)
    monkeypatch.setattr(hub_merge, "materialize", materialize_spy)
    monkeypatch.setattr(votes, "materialize", materialize_spy)
    rng = np.random.default_rng(4)
    # Each user has a different weight ratio, and some decayed weights round to 0 at nine decimals.
    query_weights = 5 * 0.5 ** rng.choice([3, 3, 3, 200], (n_users, 1)) ** rng.random(
        (n_users, 2)
    )
    users, hot_features = np.indices(query_weights.shape).reshape(2, -1)
    queries = pa.table(
        [users, hot_features, query_weights.ravel(), np.full(len(users), 3), users],
        schema=QUERY_SCHEMA,
    )
    for n_movies in (1000, 30_000):
        match_weights = rng.pareto(3, (2, n_movies)) / 100
        entries = [
            *np.indices(match_weights.shape).reshape(2, -1),
            match_weights.ravel(),
        ]
        matches = pa.table(entries, ["feature", "match_id", "weight"])
        scores = query_weights @ match_weights
        np.fill_diagonal(scores, -1)
        top_k = np.argsort(-scores.round(9), kind="stable")[:, :3].tolist()
        assert_rows(
            most_voted(*map(spark.createDataFrame, (queries, matches))).select(
                *RESULT_COLUMNS
            ),
            [
                (user, movie, rank, 2, scores[user, movie].item())
                for user in range(n_users)
                for rank, movie in enumerate(top_k[user], 1)
            ],
        )
    assert row_counts[30_000] < 2 * row_counts[1000] < n_users * 1000 / 4


def test_champion_lists_score_few_pairs_when_all_features_are_common(
    spark, monkeypatch
):
    pair_counts = []

    def dot_products_spy(pairs, *inputs):
        pair_counts.append(pairs.count())
        return dot_products(pairs, *inputs)

    monkeypatch.setattr(nearest, "dot_products", dot_products_spy)
    rng = np.random.default_rng(5)
    vectors = rng.random((1500, 30)) * (rng.random((1500, 30)).argsort(axis=1) < 4)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    entries = [*vectors.nonzero(), vectors[vectors > 0]]
    matches = spark.createDataFrame(
        pa.table(entries, ["match_id", "feature", "weight"])
    )
    queries = matches.selectExpr(
        "match_id query_id", "feature", "weight", "match_id AS exclude"
    )
    result = nearest.approximate_matches(queries, matches, 10, depth=64).toPandas()

    exact_scores = vectors @ vectors.T - np.eye(1500)
    assert np.allclose(result.score, exact_scores[result.query_id, result.match_id])
    assert result.score.sum() >= 0.9 * np.sort(exact_scores)[:, -10:].sum()
    assert sum(pair_counts) <= 1500 * 20 < np.count_nonzero(exact_scores) / 20


def test_identical_vectors_avoid_all_pairs_scoring(spark, monkeypatch):
    pair_counts = []

    def dot_products_spy(pairs, *inputs):
        pair_counts.append(pairs.count())
        return dot_products(pairs, *inputs)

    monkeypatch.setattr(nearest, "dot_products", dot_products_spy)
    ids_df = spark.range(20_000)
    queries = ids_df.selectExpr(
        "id AS query_id", "0 AS feature", "1d AS weight", "3 AS k", "id AS exclude"
    )
    result = nearest.best_matches(
        queries, ids_df.selectExpr("id AS match_id", "0 AS feature", "1d AS weight")
    )
    assert_rows(
        result.groupBy("match_id").count(),
        [(0, 19_999), (1, 19_999), (2, 19_999), (3, 3)],
    )
    assert sum(pair_counts) <= 20_000


def test_sliced_weighted_means_are_correct_when_blocks_exceed_bitmask_width(
    spark, monkeypatch
):
    monkeypatch.setattr(block_join, "BLOCK_ENTRIES", 60)
    monkeypatch.setattr(block_join, "SHARD_ENTRIES", 100)
    monkeypatch.setattr(
        block_join.JoinSize, "n_blocks", lambda *_: parcels.MASK_BITS + 16
    )
    inputs = make_queries_and_matches(7, [0.25, 0.5, 1.0], 120, with_mass=True)
    queries, matches = map(spark.createDataFrame, inputs)
    size = block_join.estimate_join_size(queries, matches)
    result = block_join.ranked(
        block_join.contenders(queries, matches, size, MatchRule()), size, MatchRule()
    )
    assert_rows(result.select(*RESULT_COLUMNS), brute_force(*inputs))


def test_longer_histories_do_not_increase_posting_list_replication():
    def count_blocks(history_length):
        n_cells = 50_000_000
        return block_join.JoinSize(
            n_cells, n_cells, n_cells * history_length, history_length, 0, 20, 0
        ).n_blocks(12)

    assert count_blocks(50) == count_blocks(5) < 25


def test_unresolved_candidate_pairs_are_flushed_in_small_batches(monkeypatch):
    monkeypatch.setattr(block_scan, "SPARE_PAIRS", 20)
    bound_fields = {"vector": [0.0], "held_norm": 1.0, "held_count": 1}
    entry = {"feature": 0, "weight": 0.5}
    query = pa.Table.from_pylist(
        [{"query_id": 0, "k": 2, "slices": 1} | entry | bound_fields]
    )
    matches = [
        {"match_id": match, "entries": [entry]} | bound_fields for match in range(500)
    ]
    shards = (pa.Table.from_pylist(matches[i::50]) for i in range(50))
    batches = list(block_scan.scan_shards(query, shards, ["weight"], MatchRule()))
    assert sorted(pa.concat_tables(batches)["match_id"].to_pylist()) == list(range(500))
    assert max(map(len, batches)) < 50


def test_mass_is_omitted_from_shuffle_when_equal_to_weight(spark, monkeypatch):
    non_null_counts, original_send = [], parcels.send

    def send_spy(records, *args):
        non_null_counts.append(records.where("mass IS NOT NULL").count())
        return original_send(records, *args)

    monkeypatch.setattr(parcels, "send", send_spy)
    monkeypatch.setattr(block_join, "BROADCAST_ENTRIES", 0)
    inputs = make_queries_and_matches(11, [0.25, 0.5, 1.0], with_mass=True)
    assert_rows(
        most_voted(*map(spark.createDataFrame, inputs)).select(*RESULT_COLUMNS),
        brute_force(*inputs),
    )
    assert non_null_counts == [
        sum(row["mass"] != row["weight"] for row in inputs[1].to_pylist())
    ]


def test_second_hot_feature_does_not_expand_queries_with_only_one(spark, monkeypatch):
    n_users, n_movies, row_counts = 200, 100, []
    rng = random.Random(9)
    original_materialize = votes.materialize

    def materialize_spy(df):
        row_counts.append((materialized_df := original_materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(block_join, "MAX_POSTING", 50)
    monkeypatch.setattr(votes, "materialize", materialize_spy)
    queries = [
        dict(
            zip(
                QUERY_SCHEMA.names,
                (user, feature, rng.choice([2.0, 4.0, 5.0]), 3, feature),
            )
        )
        for user in range(n_users)
        for feature in [0, rng.randrange(2, n_movies), 1][: 3 if user < 4 else 2]
    ]
    matches = [
        {
            "match_id": movie,
            "feature": feature,
            "weight": (weight := rng.random()),
            "mass": weight,
        }
        for movie in range(2, n_movies)
        for feature in (0, 1, *rng.sample(range(2, n_movies), 15))
    ]
    inputs = pa.Table.from_pylist(queries, QUERY_SCHEMA), pa.Table.from_pylist(matches)
    assert_rows(
        most_voted(*map(spark.createDataFrame, inputs)).select(*RESULT_COLUMNS),
        brute_force(*inputs),
    )
    assert max(row_counts) <= len(queries)
