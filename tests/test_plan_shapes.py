"""Scalability checks on the jobs' physical plans."""

import pytest
from pyspark.sql import DataFrameWriter

from matinee import cli
from tests.support import plan_of


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch):
    """Return a function that runs a job and captures the plans of its Parquet writes and result."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(plan_of(writer._df))
        original_parquet(writer, path)

    def capture_plans(job_name):
        result = cli.discover_jobs()[job_name](spark, small_dir)
        return "\n".join([*plans, plan_of(result)])

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return capture_plans


def test_scan_uses_predicate_pushdown_and_column_pruning(plans_of):
    plans = plans_of("user_item_matrix")
    assert "PushedFilters: [IsNotNull(" in plans
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plans


def test_top_k_limit_is_applied_before_shuffle(plans_of):
    assert "row_number(), 5, Partial" in plans_of("user_top_rated")
