"""Column expressions for comparing and aggregating scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, sqrt, try_divide

# Compare scores at nine decimal places so that floating-point summation order cannot break ties.
SCORE_SCALE = 1e9


def quantize_score(score: Column | str) -> Column:
    """Multiply ``score`` by ``SCORE_SCALE`` and round to the nearest whole number."""
    return rint((col(score) if isinstance(score, str) else score) * SCORE_SCALE)


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Aggregate ``value_col`` to its weighted mean, or null if the total weight is zero or null."""
    return try_divide(F.sum(col(value_col) * col(weight_col)), F.sum(weight_col))


def l2_norm(value_col: str) -> Column:
    """Aggregate ``value_col`` to its L2 (Euclidean) norm."""
    return sqrt(F.sum(col(value_col) * col(value_col)))
