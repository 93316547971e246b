"""Helpers for writing test inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from matinee.sources.schemas import TABLES

UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_input_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Append a Parquet file to each named table in ``data_dir``, padding short rows with nulls."""
    for name, rows in tables.items():
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB over the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLES:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def assert_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual = (
        table_to_rows(actual.toArrow()) if isinstance(actual, DataFrame) else actual
    )
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    diffs = [pair for pair in zip(actual, expected) if not _is_close(*pair, tolerance)]
    assert not diffs, f"{len(diffs)} rows differ, first (actual, expected): {diffs[:3]}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.column_names
    try:
        assert_rows(actual, table_to_rows(expected))
    except AssertionError as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _row_sort_key(row: tuple) -> tuple[str, str]:
    exact_values = [value for value in row if not isinstance(value, (float, list))]
    return repr(exact_values), repr(
        [round(value, 6) for value in row if isinstance(value, float)]
    )


def _is_close(left, right, tolerance: float) -> bool:
    if left == right:
        return True
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return False
