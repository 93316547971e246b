"""Test that jobs minimize peak disk usage."""

from datetime import date

from matinee.operators import item_cf
from matinee.plans import maintenance
from matinee.scratch import materialize
from matinee.sources.schemas import TABLES
from matinee.sources.store import Table
from tests.support import assert_rows, write_input_tables, plan_of

RATINGS = [
    (user, movie, 4.0, 0, date(2024, 1, 1)) for user, movie in [(1, 1), (1, 2), (2, 1)]
]


def make_row(table, **values):
    return tuple(values.get(name) for name in TABLES[table])


def test_intermediate_results_and_tables_use_zstd_compression(spark, tmp_path):
    for write in (materialize, Table(spark, tmp_path / "table").replace):
        files = write(spark.range(10)).inputFiles()
        assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_cache_refresh_builds_models_sequentially(spark, tmp_path, monkeypatch):
    events, original_neighbors = [], item_cf.neighbors

    def spy(*args):
        events.append("begin")
        neighbors = original_neighbors(*args)
        events.append("end")
        return neighbors

    monkeypatch.setattr(item_cf, "neighbors", spy)
    request_row = make_row("list_requests", request_id=1, user_id=2, approach="cf")
    data_dir = write_input_tables(
        tmp_path, ratings=RATINGS, list_requests=[request_row]
    )
    cache = maintenance.recommendation_cache_refresh(spark, data_dir, min_requests=1)
    assert_rows(cache, [(2, 1, [2], False)])
    assert events == ["begin", "end"] * 2


def test_neighbors_are_joined_with_boost_factors_once(spark, monkeypatch):
    plans = []
    original_most_voted = item_cf.most_voted

    def spy(voters, votes):
        plans.append(plan_of(votes))
        return original_most_voted(voters, votes)

    monkeypatch.setattr(item_cf, "most_voted", spy)
    ratings = spark.range(1).selectExpr("id user_id", "id movie_id", "4d rating")
    neighbors = spark.range(1, 4).selectExpr(
        "id movie_id", "0L neighbor_id", "0.5d similarity"
    )
    factors = spark.range(1, 3).selectExpr("id movie_id", "(id - 1) * 2d factor")
    recommendations = item_cf.recommend_boosted(ratings, neighbors, factors, 3)
    assert_rows(recommendations, [(0, 1, 2, 4.0, 2.0, 8.0), (0, 2, 3, 4.0, 1.0, 4.0)])
    assert plans and not any("Join" in plan for plan in plans)
