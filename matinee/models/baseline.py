"""Baseline rating model: a global mean plus user and movie biases (Koren 2010)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, lit

from matinee.functions.vectors import RaggedArray
from matinee.models.cell_blocks import CellBlocks
from matinee.scratch import materialize, release

# Up to this many cells, plain joins are faster than block processing.
SMALL_MATRIX_CELLS = 100_000


@dataclass(frozen=True)
class Biases:
    """Fitted baseline model. ``users`` and ``movies`` each have an id, ``n_cells`` and ``bias``."""

    mean: float
    users: DataFrame
    movies: DataFrame

    def table(self) -> DataFrame:
        """Return user and movie biases as ``kind, entity_id, n_cells, bias``."""
        combined = self.users.select(lit("user"), "*").union(
            self.movies.select(lit("movie"), "*")
        )
        return combined.toDF("kind", "entity_id", "n_cells", "bias")

    def residuals(self, cells: DataFrame) -> DataFrame:
        """Subtract the global mean and both biases from each cell's ``rating``."""
        df = cells.withColumn("rating", col("rating") - self.mean)
        for key, biases in (("user_id", self.users), ("movie_id", self.movies)):
            df = (
                df.join(biases, key)
                .withColumn("rating", col("rating") - col("bias"))
                .select(*cells.columns)
            )
        return df


def fit_biases(cells: DataFrame, damping: float, iterations: int) -> Biases:
    """Fit movie and user biases alternately. ``damping`` shrinks those with few ratings towards 0.

    Large inputs are partitioned into blocks by user once. Each block fits its users locally and
    emits one partial sum per movie, so an iteration only shuffles the cells of hot users that span
    multiple blocks.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    mean, n_cells = cells.agg(coalesce(avg("rating"), lit(0.0)), count("*")).first()
    blocks = (
        CellBlocks(cells, "user_id", scale=2) if n_cells > SMALL_MATRIX_CELLS else None
    )
    join_inputs = [] if blocks else [cells]
    if blocks and blocks.n_hot:
        join_inputs = [materialize(cells.join(blocks.hot, "user_id", "semi"))]

    def refit(
        key: str, with_other_bias: list[DataFrame], *partial_sums: DataFrame
    ) -> DataFrame:
        residual = col("rating") - mean - col("bias")
        parts = [
            *[df.select(key, lit(1), residual) for df in with_other_bias],
            *partial_sums,
        ]
        grouped = (
            reduce(DataFrame.union, parts).toDF(key, "n_cells", "total").groupBy(key)
        )
        bias = F.sum("total") / (F.sum("n_cells") + damping)
        return materialize(
            grouped.agg(F.sum("n_cells").alias("n_cells"), bias.alias("bias"))
        )

    def aggregate_blocks(key: str, movies: DataFrame) -> Iterator[DataFrame]:
        if blocks:
            task_fn = partial(_residual_sums, key, mean, damping)
            schema = "id long, n_cells long, total double"
            yield blocks.map(
                movies.withColumn("bias", array("bias")), "bias", task_fn, schema
            )

    movies = refit("movie_id", [cells.withColumn("bias", lit(0.0))])
    for _ in range(iterations - 1):
        user_biases = [
            refit("user_id", [df.join(movies, "movie_id")]) for df in join_inputs
        ]
        with_user_bias = [
            df.join(users, "user_id") for df, users in zip(join_inputs, user_biases)
        ]
        previous, movies = movies, refit(
            "movie_id", with_user_bias, *aggregate_blocks("movie_id", movies)
        )
        release(previous, *user_biases)
    with_movie_bias = [df.join(movies, "movie_id") for df in join_inputs]
    users = refit("user_id", with_movie_bias, *aggregate_blocks("user_id", movies))
    if blocks:
        blocks.close()
        release(*join_inputs)
    return Biases(mean, users, movies)


def _residual_sums(
    key: str,
    mean: float,
    damping: float,
    block: pa.Table,
    ids: np.ndarray,
    biases: np.ndarray,
) -> Iterator[pa.Table]:
    """Yield cell counts and residual sums per ``key``, skipping users split across blocks.

    A residual is the rating minus the global mean and the other side's bias.
    """
    block = block.filter(~block["is_spread"].to_numpy())
    cells = RaggedArray(block["cells"])
    residuals = cells["rating"] - mean
    movie_idx = cells["at"]
    totals = np.bincount(cells.owner, residuals - biases[movie_idx, 0], len(block))
    counts = cells.lengths
    if key == "user_id":
        ids = block["id"]
    else:
        residuals -= (totals / (counts + damping))[cells.owner]
        totals = np.bincount(movie_idx, residuals, len(ids))
        counts = np.bincount(movie_idx, minlength=len(ids))
    if len(block):
        yield pa.table({"id": ids, "n_cells": counts, "total": totals}).filter(
            counts > 0
        )
