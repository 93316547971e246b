"""Tests for CSV I/O and input table validation. The edge-case strings are synthetic."""

import csv
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matinee.plans import ingest
from matinee.plans.workspace import Workspace
from matinee.sources import csv_records
from matinee.sources.csv_files import read_csv, write_csv
from matinee.sources.files import Location
from matinee.sources.schemas import InputError
from tests.support import assert_rows, write_input_tables

TEXTS = [
    None,
    "",
    "null",
    "NA",
    " ",
    '"',
    '""',
    'a,"b"',
    "\\",
    '\\"',
    "end\\",
    "#x",
    "\n",
    "a\r\nb",
    "\r",
    "﻿é\t",
    "\x00",
    "x" * 70_000,
]


def write_files(directory, **overrides):
    defaults = {
        "movies": 'movieId,title,genres\r\n1,"Night, The",Drama|War\r\n',
        "ratings": "﻿movieId,note,userId,rating,timestamp\n1,x,7,4.5,86400\n1,,7,45,-1\n",
        "tags": "userId,movieId,tag,timestamp\r\n7,1,b,5\r\n7,1,a,\r\n",
    }
    for name, text in (defaults | overrides).items():
        if text is not None:
            (directory / f"{name}.csv").write_bytes(text.encode())
    return str(directory)


def test_csv_round_trip_preserves_strings_and_row_order(spark, tmp_path):
    tags = [
        (line_no, None, -(2**63), text, None)
        for line_no, text in enumerate(TEXTS * 3, 1)
    ]
    tags_df = Workspace(
        spark, write_input_tables(tmp_path, movie_tags=reversed(tags))
    ).read("movie_tags")
    target = Location(spark, tmp_path / "tags.csv")
    write_csv(tags_df, target, "movie_tags")
    assert_rows(read_csv(target, "movie_tags"), tags)


@pytest.fixture
def tiny_chunks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_multiline_csv_is_split_across_tasks(spark, tmp_path, tiny_chunks):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('ab,""\n\n\r\u00e9', k=rng.randint(1, 30)))
        for _ in range(200)
    ]
    # This field spans several chunks, and within each one its content looks like CSV records.
    texts[100] = "1,2,not a record,3\r\n\r\n" * 60
    tags = [
        (line_no, 7, line_no % 3, text, line_no)
        for line_no, text in enumerate(texts, 1)
    ]
    (tmp_path / "tags.csv").mkdir()
    for name, rows, line_end in (
        ("a", tags[:150], "\r\n"),
        ("b", [], "\n"),
        ("c", tags[150:], "\n"),
    ):
        with open(
            tmp_path / "tags.csv" / name, "w", encoding="utf-8-sig", newline=""
        ) as file:
            records = [
                ["userId", "movieId", "tag", "timestamp"],
                [],
                *[row[1:] for row in rows],
            ]
            csv.writer(file, lineterminator=line_end).writerows(records)
    source = Location(spark, tmp_path / "tags.csv")
    assert (
        csv_records._count_records_in_chunks(source / "a")
        .select("chunk")
        .distinct()
        .count()
        > 10
    )
    assert_rows(read_csv(source, "movie_tags"), tags)


@pytest.mark.parametrize(
    ("records", "message"),
    [
        ('1,2,"open,3\n4,5,next,6\n', "never closed"),
        ('1,2,12" disc,3\n4,5,7" disc,6\n', "Malformed record"),
        ("1,2,three fields\n", "Malformed record"),
        ("1,two,tag,3\n", "Malformed record"),
    ],
)
def test_read_csv_raises_on_malformed_record(spark, tmp_path, records, message):
    write_files(tmp_path, tags=f"userId,movieId,tag,timestamp\n{records}")
    with pytest.raises(Exception, match=message):
        read_csv(Location(spark, tmp_path / "tags.csv"), "movie_tags").count()


def test_load_resolves_columns_by_name_and_is_idempotent(spark, tmp_path):
    input_dir = write_files(tmp_path)
    out_dir = str(tmp_path / "out")
    ingest.load_dataset(spark, input_dir, out_dir)
    expected = [
        ("movies", None, 1, "Night, The", "Drama War", None, None, None),
        ("ratings", 7, 1, None, None, 4.5, None, datetime(1970, 1, 2)),
        ("ratings", 7, 1, None, None, 45.0, None, None),
        ("tags", 7, 1, None, None, None, "b", datetime(1970, 1, 1, 0, 0, 5)),
        ("tags", 7, 1, None, None, None, "a", None),
    ]
    assert_rows(ingest.load_dataset(spark, input_dir, out_dir), expected)
    workspace = Workspace(spark, input_dir, out_dir)
    assert_rows(
        workspace.table("prepared_tags").read().select("line_no", "tag"),
        [(1, "b"), (2, "a")],
    )
    assert_rows(
        workspace.table("prepared_row_counts").read(),
        [("movies", 1), ("ratings", 2), ("tags", 2)],
    )


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ({"tags": None}, "tags.csv does not exist"),
        ({"movies": "movieId,title\n1,x\n"}, "lacks the columns genres"),
    ],
)
def test_load_fails_before_writing_on_missing_file_or_column(
    spark, tmp_path, files, message
):
    with pytest.raises(InputError, match=message):
        ingest.load_dataset(
            spark, write_files(tmp_path, **files), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_rejected_lines_are_quarantined_with_location_and_reason(spark, tmp_path):
    lines = ["header", "1,2,ok,5", '1,2,"cut', "", "1,2,3", "1,x,a,5", "1,2,a,-1"]
    input_dir = write_input_tables(
        tmp_path,
        csv_lines=[
            (line_no, "t.csv", "tags", line_no, line)
            for line_no, line in enumerate(lines, 1)
        ],
    )
    workspace = Workspace(spark, input_dir, tmp_path / "out")
    for _ in range(2):
        ingest.ingest_tags_csv(spark, input_dir, workspace.out_dir)
    reasons = [
        "broken quoting",
        "blank line",
        "wrong number of fields",
        "unreadable movie id",
        "bad timestamp",
    ]
    expected = [
        (line_no, "t.csv", line_no, "tags", lines[line_no - 1], reason)
        for line_no, reason in enumerate(reasons, 3)
    ]
    assert_rows(workspace.table("quarantined_tags").read(), expected)
    assert_rows(
        workspace.table("delivered_tags")
        .read()
        .select("file_name", "file_line", "tag"),
        [("t.csv", 2, "ok")],
    )
