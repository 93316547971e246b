"""Test every job that has an exact result against a brute-force reference SQL query."""

from contextvars import ContextVar
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from matinee import cli
from matinee.plans import (
    corpus,
    corpus_sql,
    ingest,
    ingest_sql,
    maintenance,
    maintenance_sql,
    ratings,
    ratings_sql,
)
from matinee.scratch import run_concurrently
from matinee.streaming import loading, signals, streams_sql, upkeep
from tests.support import UNSCALABLE_OPERATORS, assert_matches_sql, plan_of

SQL_MODULES = {
    corpus: corpus_sql,
    ingest: ingest_sql,
    maintenance: maintenance_sql,
    ratings: ratings_sql,
    loading: streams_sql,
    signals: streams_sql,
    upkeep: streams_sql,
}
JOBS = cli.discover_jobs()
SQL = {
    name: getattr(sql_module, name.upper())
    for module, sql_module in SQL_MODULES.items()
    for name, job in JOBS.items()
    if job.__module__ == module.__name__ and hasattr(sql_module, name.upper())
}
SQL |= {
    "ingest_ratings_csv": ingest_sql.DELIVERED_RATINGS,
    "ingest_movies_csv": ingest_sql.DELIVERED_MOVIES,
    "ingest_tags_csv": ingest_sql.DELIVERED_TAGS,
}
JOBS_WITH_HOT_KEY_PATHS = [
    "corpus_clean",
]


def assert_scalable(df):
    plan = plan_of(df)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


@pytest.fixture
def inspecting(monkeypatch):
    """Return a runner that checks the plan of every DataFrame a step writes or returns."""
    enabled = ContextVar("is_on", default=False)
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer, path):
        if enabled.get():
            assert_scalable(writer._df)
        original_parquet(writer, path)

    def run(step):
        enabled.set(True)
        assert_scalable(result := step())
        return result

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
    return run


def check(spark, name, data_dir, out_dir):
    result = JOBS[name](spark, data_dir, out_dir).drop("reason")
    assert_matches_sql(result, data_dir, SQL[name])
    return result


@pytest.mark.parametrize("name", SQL)
def test_job_matches_reference_sql(
    spark, small_dir, odd_dir, empty_dir, shared_out, inspecting, name
):
    data_dirs = small_dir, odd_dir, empty_dir
    *steps, last_step = [
        partial(check, spark, name, path, shared_out(path)) for path in data_dirs
    ]
    run_concurrently(*steps, partial(inspecting, last_step))
