"""Schema definitions for the input tables and CSV files."""

from __future__ import annotations

from collections.abc import Mapping

TABLES = {
    "movies": {"movie_id": "bigint", "title": "string", "genres": "string"},
    "ratings": {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "ts": "bigint",
        "load_day": "date",
    },
    "movie_tags": {
        "line_no": "bigint",
        "user_id": "bigint",
        "movie_id": "bigint",
        "tag": "string",
        "ts": "bigint",
    },
    "stop_words": {"word": "string", "list_name": "string"},
    "csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "file_kind": "string",
        "file_line": "int",
        "raw_line": "string",
    },
    "movie_changes": {
        "change_id": "bigint",
        "movie_id": "bigint",
        "change_kind": "string",
        "title": "string",
        "genres": "string",
        "changed_at": "timestamp_ntz",
    },
    "prediction_requests": {
        "request_id": "bigint",
        "user_id": "bigint",
        "movie_id": "bigint",
        "requested_at": "timestamp_ntz",
    },
    "list_requests": {
        "request_id": "bigint",
        "approach": "string",
        "user_id": "bigint",
        "movie_id": "bigint",
        "top_n": "int",
        "min_rating": "double",
        "requested_at": "timestamp_ntz",
    },
    "title_searches": {"search_id": "bigint", "title_regex": "string"},
    "movie_rules": {
        "rule_id": "bigint",
        "movie_id": "bigint",
        "rule_kind": "string",
        "factor": "double",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    "experiment_users": {
        "user_id": "bigint",
        "experiment": "string",
        "arm": "string",
        "assigned_at": "timestamp_ntz",
    },
    "documents": {"doc_id": "bigint", "text": "string"},
}

# Maps header fields to table columns for each CSV file type.
CSV_FIELDS = {
    "movies": {"movieId": "movie_id", "title": "title", "genres": "genres"},
    "ratings": {
        "userId": "user_id",
        "movieId": "movie_id",
        "rating": "rating",
        "timestamp": "ts",
    },
    "tags": {
        "userId": "user_id",
        "movieId": "movie_id",
        "tag": "tag",
        "timestamp": "ts",
    },
}

# Maps a table to the CSV file type that can serve as its alternative source.
CSV_KINDS = {"movies": "movies", "ratings": "ratings", "movie_tags": "tags"}


class InputError(ValueError):
    """Raised when an input is missing or does not match its declared schema."""


def ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
