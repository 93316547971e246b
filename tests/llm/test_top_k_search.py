"""Test MaxScore top-k search against brute-force scoring."""

import math
import random

import pytest

from matinee.llm import top_k_search
from matinee.llm.top_k_search import quantize, search_top_k
from tests.llm.support import assert_same_rows, table

SPARSE_SCHEMA = "doc_id bigint, terms map<int, int>"
DENSE_SCHEMA = "vec_id bigint, embedding array<float>"


def make_sparse_vectors(spark, rows):
    df = table(spark, rows, SPARSE_SCHEMA, "weights", "score", "rank")
    return df.drop("id").withColumnRenamed("doc_id", "id")


@pytest.mark.parametrize("weights", [range(1, 4), range(-30, 31), range(-3, 1)])
def test_top_k_matches_brute_force(spark, monkeypatch, weights):
    monkeypatch.setattr(top_k_search, "SHARD_POSTINGS", 2000)
    monkeypatch.setattr(top_k_search, "FIRST_WINDOW", 4)
    monkeypatch.setattr(top_k_search, "WINDOW_GROWTH", 2)
    rng = random.Random(6)

    def random_vector(values) -> dict[int, int]:
        terms = rng.choices(
            range(60), [1 / (n + 1) for n in range(60)], k=rng.randint(0, 14)
        )
        return {term: rng.choice(values) for term in terms}

    corpus = [
        (doc_id, random_vector(weights)) for doc_id in rng.sample(range(2000), 900)
    ]
    queries = [
        (doc_id, random_vector(range(1, 9))) for doc_id, _ in corpus[:30]
    ] + corpus[30:60]
    expected = []
    for query_id, query in queries:
        scores = [
            (
                -sum(weight * terms.get(term, 0) for term, weight in query.items()),
                doc_id,
            )
            for doc_id, terms in corpus
            if doc_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:7], start=1)
        expected += [
            (query_id, rank, doc_id, -score) for rank, (score, doc_id) in ranked
        ]
    actual = search_top_k(
        make_sparse_vectors(spark, corpus), make_sparse_vectors(spark, queries), 7
    )
    assert_same_rows(map(tuple, actual.collect()), expected)


def test_handles_duplicate_empty_and_invalid_vectors(spark):
    invalid_embeddings = [None, [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (2, []),
    ]
    rows += [(3, [-1.0]), (None, [9.0, 9.0]), *enumerate(invalid_embeddings, start=4)]
    vectors = quantize(table(spark, rows, DENSE_SCHEMA, "terms"))
    actual = search_top_k(vectors, vectors.filter("id = 0 OR id > 3"), 5)
    assert_same_rows(
        map(tuple, actual.collect()),
        [
            (0, 1, 1, 255 * 128),
            (0, 2, 1, 255 * 128),
            (0, 3, 2, 0),
            (0, 4, 3, -256 * 256),
        ],
    )


def run_top_k_search(spark, rows, k):
    vectors = quantize(table(spark, rows, DENSE_SCHEMA))
    return map(tuple, search_top_k(vectors, vectors.filter("id % 50 = 0"), k).collect())


def test_supports_large_values_and_high_dimensional_vectors(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [0.5, 0.5]),
        (2, [1e7, 0.0]),
        (50, [0.0, 6e6] + [1.0] * 200_000),
    ]
    expected = [(0, 1, 2, 256 * 256 * 10**7), (0, 2, 1, 256 * 128), (0, 3, 50, 0)]
    expected += [(50, 1, 1, 128 * 256 * 6 * 10**6), (50, 2, 0, 0), (50, 3, 2, 0)]
    assert_same_rows(run_top_k_search(spark, rows, 5), expected)


def test_raises_only_when_top_k_score_overflows_int64(spark):
    huge = 2.0**100
    rows = [(0, [1.0, 1.0, 1.0]), (1, [huge, 1.0, -huge]), (2, [0.5]), (3, [-huge])]
    assert_same_rows(
        run_top_k_search(spark, rows, 2), [(0, 1, 1, 256 * 256), (0, 2, 2, 256 * 128)]
    )
    with pytest.raises(Exception, match="does not fit 64 bits"):
        run_top_k_search(spark, rows, 3)


def test_empty_corpus_or_queries_return_no_rows(spark):
    vectors = make_sparse_vectors(spark, [(1, {1: 1})])
    empty = make_sparse_vectors(spark, [])
    assert search_top_k(vectors, empty, 5).isEmpty()
    assert search_top_k(empty, vectors, 5).isEmpty()
    assert search_top_k(vectors, vectors, 5, exclude_self=False).collect() == [
        (1, 1, 1, 1)
    ]
