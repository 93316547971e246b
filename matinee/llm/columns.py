"""Helpers for adding result columns to a caller's DataFrame without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, md5, unhex


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into filters."""
    return explode(array(expr))


def with_struct_fields(df: DataFrame, struct_expr: Column, *names: str) -> DataFrame:
    """Add the named struct fields as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "whole")
    fields = {name: col(temp_col)[name] for name in names}
    return (
        df.withColumn(temp_col, evaluate_once(struct_expr))
        .withColumns(fields)
        .drop(temp_col)
    )


def digest(text: Column) -> Column:
    """Return the 128-bit MD5 digest of ``text``, treating null as the empty string."""
    return unhex(md5(coalesce(text, lit(""))))
