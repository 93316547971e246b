"""Tests for versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from matinee import scratch, session
from matinee.sources import store
from matinee.sources.store import Table
from tests.support import assert_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table")


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(f"VALUES {values} AS rows(key, value)")


def test_readers_keep_their_snapshot_after_replace(table, rows):
    snapshot_df = table.replace(rows("(1, 1)"))
    table.replace(rows("(2, 2)"))
    assert_rows(snapshot_df, [(1, 1)])
    assert_rows(table.read(), [(2, 2)])


def test_failed_write_preserves_previous_version(spark, table, rows):
    table.replace(rows("(1, 1)"))
    failing_df = spark.range(100).selectExpr(
        "id AS key", "if(id < 99, id, raise_error('stop')) AS value"
    )
    with pytest.raises(PySparkException, match="stop"):
        table.replace(failing_df)
    assert_rows(table.read(), [(1, 1)])


def test_append_is_idempotent_per_batch_id(table, rows):
    for batch_id in (0, 0, 1, 1, 0):
        table.append(rows(f"({batch_id}, 1)"), batch_id)
    assert_rows(table.read(), [(0, 1), (1, 1)])


@pytest.mark.parametrize("max_parts", [2, 16])
def test_upsert_replaces_all_rows_for_affected_keys(
    table, rows, monkeypatch, max_parts
):
    monkeypatch.setattr(store, "MAX_PARTS", max_parts)
    table.upsert(rows("(1, 1), (1, 2), (2, 1), (3, 1), (4, 1)"), ["key"])
    table.upsert(rows("(1, 3)"), ["key"], touched=rows("(1, 0), (2, 0), (3, 0)"))
    table.upsert(rows("(2, 5), (2, 6)"), ["key"])
    assert_rows(table.read(), [(1, 3), (2, 5), (2, 6), (4, 1)])


def test_small_batches_do_not_read_or_rewrite_unaffected_buckets(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(store, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(store, "MAX_PARTS", 2)
    table = Table(spark, tmp_path / "table", bucket_by="key")
    initial_files = set(
        table.replace(spark.range(20_000).selectExpr("id key", "id value")).inputFiles()
    )
    table.upsert(rows("(1L, -1L)"), ["key"], touched=rows("(1L, 0), (2L, 0)"))
    table.upsert(rows("(-3L, -3L)"), ["key"])

    result = table.read_for(rows("(1L, 0), (2L, 0), (-3L, 0), (4L, 0)"))
    assert_rows(result, [(1, -1), (-3, -3), (4, 4)])
    assert len(initial_files & set(result.inputFiles())) <= 4 < len(initial_files)
    assert initial_files < set(table.read().inputFiles())
    assert table.read().count() == 20_000
    assert table.read_for(rows("(1L, 0)").limit(0)).isEmpty()


def test_writes_restore_session_config(spark):
    original_conf = {name: spark.conf.get(name) for name in session.WRITE_SETTINGS}
    with session.writing(spark):
        scratch.materialize(spark.range(1))
        assert {
            name: spark.conf.get(name) for name in original_conf
        } == session.WRITE_SETTINGS
    assert (
        {name: spark.conf.get(name) for name in original_conf}
        == original_conf
        != session.WRITE_SETTINGS
    )


def test_only_intermediate_results_are_released(spark, table, rows):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark))
    published_df = table.replace(rows("(1, 1)"))
    initial_paths = set(checkpoint_dir.iterdir())
    result = scratch.materialize_and_clean_up(
        spark, lambda: scratch.materialize(published_df)
    )
    assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    scratch.release(result, published_df)
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert_rows(published_df, [(1, 1)])


def test_scratch_scope_removes_only_its_own_files(spark):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark))
    outer_df = scratch.materialize(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope(spark):
        scratch.run_concurrently(
            lambda: scratch.materialize(outer_df), lambda: scratch.materialize(outer_df)
        )
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 2
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
