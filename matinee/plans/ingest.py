"""Data ingestion and validation jobs."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from matinee.operators import quality
from matinee.plans.workspace import Workspace
from matinee.scratch import materialize, run_concurrently
from matinee.sources import csv_files, deliveries
from matinee.sources.schemas import CSV_KINDS


def load_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load movies.csv, ratings.csv and tags.csv into tables, normalizing genres and timestamps.

    Returns all stored rows, with a ``source`` column identifying each row's table. Other jobs run
    with the same directories read these tables instead of the CSV files.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    # Validate all three headers before overwriting any table.
    headers = run_concurrently(
        *[
            partial(csv_files.check_header, workspace.csv(name), name)
            for name in CSV_KINDS
        ]
    )
    tables = run_concurrently(
        *[partial(workspace.prepared, *args) for args in zip(CSV_KINDS, headers)]
    )
    source_dfs, row_counts = [], []
    for kind, df in zip(CSV_KINDS.values(), tables):
        source_dfs.append(df.withColumn("source", lit(kind)))
        row_counts.append(df.agg(lit(kind).alias("source"), count("*").alias("n_rows")))
    workspace.report("prepared_row_counts", reduce(DataFrame.union, row_counts))
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs
    )
    return combined.select(
        "source",
        "user_id",
        "movie_id",
        "title",
        "genres",
        "rating",
        "tag",
        "event_time",
    )


def ingest_ratings_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse incoming rating lines and quarantine those that violate the schema or rating range."""
    return _ingest(Workspace(spark, data_dir, out_dir), "ratings")


def ingest_movies_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse incoming movie lines into catalog rows and quarantine invalid lines."""
    return _ingest(Workspace(spark, data_dir, out_dir), "movies")


def ingest_tags_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse incoming tag lines, preserving file order, and quarantine invalid lines."""
    return _ingest(Workspace(spark, data_dir, out_dir), "tags")


def data_quality_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count failures per quality check on the three input tables and store the failing rows."""
    workspace = Workspace(spark, data_dir, out_dir)
    movies, ratings, tags = map(workspace.read, ("movies", "ratings", "movie_tags"))
    checks = {
        "ratings": partial(quality.failing_ratings, ratings, movies),
        "movie_tags": partial(quality.failing_tags, tags, movies),
        "movies": partial(quality.failing_movies, movies, ratings),
    }

    def audit_table(name: str) -> DataFrame:
        return quality.summarize_checks(
            name,
            workspace.read(name),
            workspace.publish(f"failing_{name}", checks[name]()),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(*[partial(audit_table, name) for name in checks]),
    )


def _ingest(workspace: Workspace, kind: str) -> DataFrame:
    """Validate and upsert CSV lines of one kind. A redelivered line replaces the stored version."""
    lines = workspace.read("csv_lines").filter(col("file_kind") == kind)
    checked_lines = materialize(deliveries.check_lines(lines))

    def upsert_rows(prefix: str, df: DataFrame) -> None:
        workspace.table(f"{prefix}_{kind}").upsert(
            df, deliveries.ORIGIN, touched=checked_lines
        )

    run_concurrently(
        lambda: upsert_rows("delivered", deliveries.accepted_rows(checked_lines, kind)),
        lambda: upsert_rows("quarantined", deliveries.refused_lines(checked_lines)),
    )
    return checked_lines.select(
        "line_id",
        col("reason").isNull().alias("accepted"),
        *deliveries.VALUES[kind],
        "reason",
    )
