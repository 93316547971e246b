"""A least-squares blend of several rating predictions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit

from matinee.functions.ratings import USER_MOVIE_KEY
from matinee.functions.vectors import RaggedArray, batch_slices, distinct, find_indices
from matinee.operators import parcels
from matinee.operators.pair_scan import Entries
from matinee.operators.sparse import as_matches, with_similarity
from matinee.scratch import materialize, materialize_with_count

# Users with more cells than this are aggregated with joins instead of within a single task.
MAX_PAIRED_HISTORY = 256
# Documents with more terms than this are excluded from per-term aggregation.
LONG_DOCUMENT = 1000
# Per-task limits: cells held in memory, vector entries per shard, and entries multiplied per batch.
TASK_CELLS = 2_000_000
SHARD_ENTRIES = 2_000_000
TERMS_AT_ONCE = 100_000


def content_predictions(
    test: DataFrame, train: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Return ``user_id, movie_id, content``: the user's mean rating weighted by content similarity.

    Each user's rated movies are aggregated by term, so the cost scales with the number of cells
    rather than the number of cell pairs.
    """

    def flag_large_keys(
        df: DataFrame, key: str, max_rows: int, flag_col: str
    ) -> DataFrame:
        large_keys = df.groupBy(key).count().filter(col("count") > max_rows)
        return materialize(large_keys.select(key, lit(True).alias(flag_col)))

    # A null rating marks a test cell.
    combined = train.select(*USER_MOVIE_KEY, "rating").unionByName(
        test.select(USER_MOVIE_KEY), allowMissingColumns=True
    )
    cells, n_cells = materialize_with_count(
        combined.join(
            flag_large_keys(combined, "user_id", MAX_PAIRED_HISTORY, "is_heavy"),
            "user_id",
            "left",
        )
        .join(
            flag_large_keys(vectors, "movie_id", LONG_DOCUMENT, "is_long"),
            "movie_id",
            "left",
        )
        .fillna(False)
    )
    test = cells.filter("rating IS NULL")
    train = cells.filter("rating IS NOT NULL")

    def join_user_history(test_cells: DataFrame, train_cells: DataFrame) -> DataFrame:
        history = train_cells.select(*USER_MOVIE_KEY, "rating").toDF(
            "user_id", "match_id", "rating"
        )
        return (
            test_cells.select(*USER_MOVIE_KEY)
            .toDF("user_id", "query_id")
            .join(history, "user_id")
        )

    # Compare long documents pairwise to avoid exploding their terms once per user.
    pairs = join_user_history(test.filter("is_long"), train).union(
        join_user_history(test.filter("NOT is_long"), train.filter("is_long"))
    )
    long_document_sums = with_similarity(
        materialize(pairs), as_matches(vectors, "movie_id", "term")
    ).select("user_id", "query_id", col("similarity") * col("rating"), "similarity")
    profiles = (
        train.filter("is_heavy AND NOT is_long")
        .join(vectors, "movie_id")
        .groupBy("user_id", "term")
        .agg(
            F.sum(col("weight") * col("rating")).alias("total"),
            F.sum("weight").alias("mass"),
        )
    )
    heavy_user_sums = (
        test.filter("is_heavy AND NOT is_long")
        .join(vectors, "movie_id")
        .join(profiles, ["user_id", "term"])
        .select(
            *USER_MOVIE_KEY, col("weight") * col("total"), col("weight") * col("mass")
        )
    )

    n_tasks = parcels.count_tasks(cells, n_cells, TASK_CELLS)
    assigned = cells.filter("NOT is_heavy AND NOT is_long").select(
        *USER_MOVIE_KEY, "rating", parcels.assign_task("user_id", n_tasks)
    )
    shards = "term", parcels.count_tasks(vectors, vectors.count(), SHARD_ENTRIES)
    entries = vectors.select("movie_id", "term", "weight")
    routed = parcels.send(
        entries, parcels.build_routes(assigned, "movie_id"), ["movie_id"], shards
    )
    schema = "user_id bigint, movie_id bigint, total double, mass double"
    partial_sums = parcels.apply_per_task(
        assigned, routed, n_tasks, _sums_by_term, schema
    )
    partial_sums = partial_sums.union(long_document_sums).union(heavy_user_sums)
    return partial_sums.groupBy(*USER_MOVIE_KEY).agg(
        (F.sum("total") / F.sum("mass")).alias("content")
    )


def _sums_by_term(cells: pa.Table, shards: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Yield the weighted rating sum (``total``) and similarity sum (``mass``) per test cell.

    ``cells`` must contain all of its users' cells, and no term may be split across shards.
    """
    cells = cells.combine_chunks().sort_by("user_id")
    _, user_idx, counts = np.unique(
        cells["user_id"], return_inverse=True, return_counts=True
    )
    offsets = np.append(0, counts.cumsum())
    movie_ids = pc.unique(cells["movie_id"])
    movie_idx = find_indices(cells["movie_id"], movie_ids)
    ratings = cells["rating"].to_numpy()
    is_test = np.isnan(ratings)
    factors = (np.nan_to_num(ratings), ~is_test)
    sums = np.zeros((2, len(cells)))
    for shard in shards:
        vectors = RaggedArray(shard["entries"])
        terms = vectors.items.field("term").dictionary_encode().indices.to_numpy()
        entries = Entries(
            find_indices(shard["movie_id"], movie_ids)[vectors.owner],
            terms,
            len(movie_ids),
        )
        n_terms = int(terms.max()) + 1
        for batch in batch_slices(
            np.bincount(user_idx, entries.lengths[movie_idx]), TERMS_AT_ONCE
        ):
            cell_idx, term_idx, entry_idx = entries.spell_out(
                movie_idx[offsets[batch.start] : offsets[batch.stop]]
            )
            cell_idx = cell_idx + offsets[batch.start]
            weights = vectors["weight"][entry_idx]
            group_idx = distinct(
                (user_idx[cell_idx] - batch.start) * n_terms + term_idx
            )[1]
            (test_idx,) = is_test[cell_idx].nonzero()
            for factor, total in zip(factors, sums):
                profiles = np.bincount(group_idx, weights * factor[cell_idx])
                np.add.at(
                    total,
                    cell_idx[test_idx],
                    weights[test_idx] * profiles[group_idx[test_idx]],
                )
    result = pa.table(
        [*cells.select(USER_MOVIE_KEY).columns, *sums],
        [*USER_MOVIE_KEY, "total", "mass"],
    )
    yield result.filter(sums[1] > 0)


def fit_least_squares(
    rows: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Fit a linear regression with an intercept and return ``feature, coefficient, rmse``.

    Means and covariances are computed in a single pass. Collinear features get the minimum-norm
    solution. Empty input produces no rows.
    """
    columns = [*features, target]
    moments = rows.agg(
        count("*"),
        array(*[avg(name) for name in columns]),
        array(*[array(*[covar_pop(a, b) for b in columns]) for a in columns]),
    ).first()
    weights, rmse = np.empty(0), 0.0
    if moments[0]:
        means = np.array(moments[1])
        covariance = np.array(moments[2])
        slopes = np.linalg.lstsq(
            covariance[:-1, :-1], covariance[:-1, -1], rcond=1e-12
        )[0]
        weights = np.append(means[-1] - slopes @ means[:-1], slopes)
        rmse = np.sqrt(max(covariance[-1, -1] - slopes @ covariance[:-1, -1], 0))
    feature_names = pa.array(["intercept", *features])[: len(weights)]
    coefficients = pa.table(
        {
            "feature": feature_names,
            "coefficient": weights,
            "rmse": np.full(len(weights), rmse),
        }
    )
    return rows.sparkSession.createDataFrame(coefficients)
