"""Column aliasing helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def select_as(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Select ``columns`` in the given order, aliasing each to its keyword name."""
    return rows.select(*columns.values()).toDF(*columns)
