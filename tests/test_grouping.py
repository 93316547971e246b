"""Test that aggregations scale by adding partitions while keeping partition size bounded."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from matinee.operators import content_lists, matrix, transitions
from matinee.scratch import materialize
from tests.support import assert_rows


@pytest.fixture
def ratings(spark):
    return spark.range(0, 2400, 1, 1).selectExpr(
        "id % 600 user_id", "id % 1200 movie_id", "1 + id % 7 / 2 rating"
    )


def assert_bounded(aggregate, monkeypatch):
    expected = [tuple(row) for row in aggregate().collect()]
    monkeypatch.setattr(matrix, "TASK_ROWS", 200)
    partition_sizes = aggregate().groupBy(spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < len(expected) / 6
    assert_rows(aggregate(), expected)


@pytest.mark.parametrize(
    "group",
    [matrix.collapse, matrix.rated_cells, content_lists.viewing_history],
)
def test_pair_aggregation_bounds_partition_size(ratings, monkeypatch, group):
    assert_bounded(lambda: group(ratings), monkeypatch)


def test_pairs_are_mostly_colocated_by_user(ratings, monkeypatch):
    monkeypatch.setattr(matrix, "TASK_ROWS", 200)
    user_partitions = (
        matrix.collapse(ratings).select("user_id", spark_partition_id()).distinct()
    )
    assert user_partitions.count() < 600 * 1.25


def test_short_histories_skip_skew_handling_with_identical_results(spark, monkeypatch):
    ratings = spark.range(300).selectExpr(
        "floor(sqrt(id)) user_id",
        "pmod(xxhash64(id), 30) movie_id",
        "3d rating",
        "1600000000 + pmod(xxhash64(id, 1), 20) * 50 ts",
    )

    def collect_recommendations():
        order = materialize(transitions.build_viewing_order(ratings, 100))
        model = materialize(transitions.fit_transitions(order))
        seen = matrix.rated_cells(ratings)
        return transitions.recommend(order, model, seen, 3).collect()

    with monkeypatch.context() as patch:
        patch.delattr(transitions, "number_rows")
        patch.delattr(transitions, "first_places")
        expected = collect_recommendations()
    monkeypatch.setattr(matrix, "GROUP_ROWS", 5)
    monkeypatch.setattr(transitions, "HEAD", 8)
    assert len(expected) > 20
    assert_rows(collect_recommendations(), expected)
