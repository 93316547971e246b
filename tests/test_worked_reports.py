"""Check evaluations, streams and side outputs against hand-computed results on synthetic rows."""

from datetime import date, datetime, timedelta

import pytest
from matinee.plans import ingest, maintenance
from matinee.sources.store import Table
from matinee.streaming import loading, signals
from tests.support import assert_rows, write_input_tables

DAY = 86_400
MONDAY = date(2024, 1, 8)
MONDAY_EPOCH_SECONDS = (MONDAY - date(1970, 1, 1)).days * DAY


def from_epoch_seconds(seconds: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(
        spark, write_input_tables(tmp_path, **tables), str(tmp_path / "out")
    )


@pytest.fixture
def stored(spark, tmp_path):
    return (
        lambda name, *columns: Table(spark, tmp_path / "out" / name)
        .read()
        .select(*columns)
    )


def test_weeks_start_on_monday_and_ratings_are_late_after_seven_days(run, stored):
    rows = [
        (1, 1, 5.0, MONDAY_EPOCH_SECONDS - 1, 0),
        (1, 2, 4.0, MONDAY_EPOCH_SECONDS, 7),
        (2, 2, 4.0, MONDAY_EPOCH_SECONDS, 0),
    ] * 2
    rows += [
        (3, 2, 5.0, MONDAY_EPOCH_SECONDS, 8),
        (4, 3, 3.5, MONDAY_EPOCH_SECONDS, 0),
        (5, 3, 5.0, None, 0),
    ]
    trending_df = run(
        signals.stream_trending_movies,
        ratings=[(*row, MONDAY + timedelta(days)) for *row, days in rows],
    )
    assert_rows(trending_df, [(date(2024, 1, 1), 1, 1, 1), (MONDAY, 1, 2, 2)])
    assert_rows(stored("late_ratings", "user_id"), [(3,), (5,)])


def test_gap_of_exactly_30_minutes_does_not_split_session(run):
    rows = [(1, 1, 2.0, 1000), (1, 2, 3.0, 2800), (1, 3, 5.0, 4601)]
    assert_rows(
        run(signals.stream_rating_sessions, ratings=rows),
        [
            (1, from_epoch_seconds(1000), from_epoch_seconds(2800), 2, 2.5),
            (1, from_epoch_seconds(4601), from_epoch_seconds(4601), 1, 5.0),
        ],
    )


def test_feedback_attribution_window_is_seven_days_inclusive(run):
    window_end = 1000 + 7 * DAY
    feedback_df = run(
        signals.stream_prediction_feedback,
        prediction_requests=[
            (1, 1, 1, from_epoch_seconds(1000)),
            (2, 1, 2, from_epoch_seconds(1000)),
        ],
        ratings=[
            (1, 1, 1.0, 999),
            (1, 1, 2.0, window_end),
            (1, 2, 3.0, window_end + 1),
        ],
    )
    assert_rows(
        feedback_df,
        [(1, 1, 1, 2.0, from_epoch_seconds(window_end)), (2, 1, 2, None, None)],
    )


def test_streamed_lines_are_loaded_or_quarantined(run, stored):
    lines = ["userId,movieId,rating,timestamp", "1,2,3.5,60", "1,2,NaN,60"]
    summary_df = run(
        loading.stream_csv_ingest,
        csv_lines=[
            (line_no, "a.csv", "ratings", line_no, line)
            for line_no, line in enumerate(lines, 1)
        ],
    )
    assert_rows(summary_df, [("a.csv", "ratings", 1, 1)])
    assert_rows(
        stored("live_ratings", "*"),
        [(2, "a.csv", 2, 1, 2, 3.5, from_epoch_seconds(60))],
    )
    assert_rows(
        stored("live_quarantine", "raw_line", "reason"),
        [(lines[2], "rating is not from 0 to 5")],
    )


def test_data_quality_audit_stores_failing_ratings(run, stored):
    rows = [(1, 1, 4.0, 60)] * 3 + [(2, 9, 45.0, 60), (None, 1, 3.0, 0)]
    run(
        ingest.data_quality_audit, movies=[(1, "a", "War")], ratings=rows, movie_tags=[]
    )
    assert_rows(
        stored("failing_ratings", "user_id", "copies", "failed_checks"),
        [
            (1, 2, ["repeated_pair"]),
            (2, 1, ["bad_rating", "unlisted_movie"]),
            (None, 1, ["null_id", "bad_time"]),
        ],
    )


def test_catalog_upsert_quarantines_unknown_change_kinds(run, stored):
    changes = [(1, 1, "rename", "b"), (1, 1, "rename", "b"), (2, 2, "upsert", "c")]
    catalog_df = run(
        maintenance.catalog_upsert, movies=[(1, "a")], movie_changes=changes
    )
    assert_rows(catalog_df, [(1, "a", None, None), (2, "c", None, 2)])
    assert_rows(stored("unknown_changes", "change_id", "change_kind"), [(1, "rename")])
