"""Parquet readers for the input tables, each stored as a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matinee.sources.files import Location
from matinee.sources.schemas import TABLES, InputError, ddl

# Maps each declared type to the stored types that the Parquet reader can losslessly widen to it.
WIDENS_TO = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp"},
}


def read_table(source: Location, name: str) -> DataFrame:
    """Read the table ``name`` after validating it against the declared schema."""
    _require_input(source, name)
    actual_types = dict(source.spark.read.parquet(source.path).dtypes)
    schema_errors = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in TABLES[name].items()
        if actual_types.get(column)
        not in {expected_type, *WIDENS_TO.get(expected_type, ())}
    ]
    if schema_errors:
        raise InputError(f"{source.path}: {'; '.join(schema_errors)}")
    return source.spark.read.schema(ddl(TABLES[name])).parquet(source.path)


def stream_table(
    source: Location, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table ``name`` as a streaming file source."""
    _require_input(source, name)
    reader = source.spark.readStream.schema(ddl(TABLES[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so express a single file's path as a glob.
    glob_pattern = f"{source.path[:-1]}[{source.path[-1]}]"
    return reader.parquet(source.path if source.is_folder() else glob_pattern)


def _require_input(source: Location, name: str) -> None:
    if not source.exists():
        raise InputError(f"The input {name} is missing: {source.path} does not exist.")
