"""Test that every query returns the same rows when Spark retries a task that failed midway."""

import pytest
from pyspark import TaskContext

from matinee.llm import queries
from matinee.llm.tables import read_table
from tests.llm.support import assert_same_rows

QUERIES = [
    queries.mixed_sources,
    queries.url_verdicts,
    queries.document_languages,
    queries.embedding_groups,
    queries.best_matches,
    queries.byte_bpe_round_trip,
    queries.warc_round_trip,
    queries.near_duplicate_groups,
    queries.deduplicated_lines,
    queries.document_token_counts,
    queries.benchmark_overlaps,
    queries.benchmark_like_sample,
    queries.source_divergences,
]


@pytest.mark.parametrize("query", QUERIES)
def test_scan_retry_does_not_change_results(
    spark, small_dir, tmp_path, monkeypatch, query
):
    failure_marker = tmp_path / "failed"

    def fail_once(batches):
        context = TaskContext.get()
        for batch in batches:
            if context.partitionId() == 0 and context.attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                failure_marker.touch()
                raise RuntimeError("A failure made up for the test.")
            yield batch

    def read_with_injected_failure(*args):
        df = read_table(*args)
        return df.mapInArrow(fail_once, df.schema)

    expected = query(spark, small_dir).collect()
    monkeypatch.setattr(queries, "read_table", read_with_injected_failure)
    assert_same_rows(query(spark, small_dir).collect(), expected)
    assert expected and failure_marker.exists()
