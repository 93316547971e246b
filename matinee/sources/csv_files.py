"""Read and write the movies, ratings and tags CSVs, each a single file or a directory of files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from matinee.functions.genres import genres_to_text
from matinee.functions.times import try_epoch_to_timestamp
from matinee.sources.csv_records import read_fields
from matinee.sources.files import Location
from matinee.sources.schemas import CSV_FIELDS, CSV_KINDS, TABLES, InputError, ddl

# RFC 4180: embedded quotes are doubled, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def check_header(source: Location, name: str) -> dict[str, str]:
    """Validate that the header has the fields required by table ``name`` and return its schema."""
    if not source.exists():
        raise InputError(f"The input {name} is missing: {source.path} does not exist.")
    fields = CSV_FIELDS[CSV_KINDS[name]]
    header = source.spark.read.options(**CSV_OPTIONS).csv(source.path).columns
    if missing := [field for field in fields if field not in header]:
        raise InputError(f"{source.path} lacks the columns {', '.join(missing)}.")
    return {field: TABLES[name].get(fields.get(field), "string") for field in header}


def read_csv(
    source: Location, name: str, schema: dict[str, str] | None = None
) -> DataFrame:
    """Read CSV files as the table ``name``. A malformed record fails the job.

    Fields are matched by header name, in any order. An unquoted empty field is null, while a quoted
    one is the empty string. Ratings use their file's modification date as ``load_day``, and tags
    are numbered in file order. Large files are read in parallel, even with multiline fields.
    ``schema`` is the result of `check_header`, if already available.
    """
    schema = schema or check_header(source, name)
    fields = CSV_FIELDS[CSV_KINDS[name]]
    if name == "ratings":
        # Ratings have no free text and thus no multiline fields, so Spark's reader can split a file.
        reader = source.spark.read.options(
            **CSV_OPTIONS, mode="FAILFAST", enforceSchema=False
        )
        records = reader.schema(ddl(schema)).csv(source.path)
        load_day = to_date("_metadata.file_modification_time").alias("load_day")
        return records.select(
            *[col(field).alias(column) for field, column in fields.items()], load_day
        )
    columns = [col("fields")[field].alias(column) for field, column in fields.items()]
    numbered_records = read_fields(source, schema).select(
        col("number").alias("line_no"), *columns
    )
    return numbered_records.select(*TABLES[name])


def normalize_table(df: DataFrame, name: str) -> DataFrame:
    """Space-separate movie genres, or add ``event_time`` to other tables, preserving raw values."""
    if name == "movies":
        return df.withColumns(
            {"delivered_genres": col("genres"), "genres": genres_to_text()}
        )
    return df.withColumn("event_time", try_epoch_to_timestamp(col("ts")))


def restore_raw_table(df: DataFrame, name: str) -> DataFrame:
    """Restore a normalized table to its declared columns and raw values."""
    if name == "movies":
        df = df.withColumn("genres", col("delivered_genres"))
    return df.select(*TABLES[name])


def write_csv(df: DataFrame, target: Location, name: str) -> None:
    """Write the table ``name`` to a new directory of CSV files readable by ``read_csv``."""
    if name == "movie_tags":
        df = df.orderBy("line_no")
    fields = [
        col(column).alias(field)
        for field, column in CSV_FIELDS[CSV_KINDS[name]].items()
    ]
    df.select(*fields).write.options(**CSV_OPTIONS).csv(target.path)
