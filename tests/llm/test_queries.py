"""Test the full-table queries against their brute-force reference SQL in DuckDB."""

import duckdb
import pytest

from matinee.llm import queries, queries_sql
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.embedding_groups, queries_sql.EMBEDDING_GROUPS),
        (queries.best_matches, queries_sql.BEST_MATCHES),
        (queries.warc_round_trip, queries_sql.WARC_ROUND_TRIP),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_overlaps, queries_sql.BENCHMARK_OVERLAPS),
        (queries.benchmark_like_sample, queries_sql.BENCHMARK_LIKE_SAMPLE),
        (queries.source_divergences, queries_sql.SOURCE_DIVERGENCES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    result = query(spark, medium_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())
