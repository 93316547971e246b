"""Exact top-k inner product search using MaxScore (Turtle and Flood 1995).

The corpus is partitioned into shards, each with its own inverted index, and the queries into
blocks. Each query term has an upper bound on its score contribution. Terms whose combined bounds
cannot exceed the current k-th best score are non-essential: only the essential posting lists are
traversed, and the non-essential ones are probed while a candidate can still reach the top k. Each
shard returns its local top k, and the results are merged.

Weights are integers, so bounds and ties are exact. Negative weights are supported.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import FractionalType

from matinee.llm.arrays import flatten_lists
from matinee.llm.tiles import replicate_to_tiles, apply_per_tile
from matinee.scratch import materialize_with_metrics

SHARD_POSTINGS = 1 << 19
BLOCK_QUERIES = 4096
# Essential terms are recomputed after each candidate window. Windows grow as the k-th score
# stabilizes.
FIRST_WINDOW = 512
WINDOW_GROWTH = 16
# Sums that may reach this magnitude use Python integers to avoid int64 overflow.
WIDE = 2.0**62


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Convert (vec_id, embedding) rows to ``id, terms``, mapping dimension i to floor(scale * x).

    Weights are whole numbers stored as doubles to avoid integer overflow. ``terms`` is null if the
    vector is null or contains a null or non-finite component.
    """

    def to_map_entry(x: Column, i: Column) -> Column:
        return struct(i.cast("bigint"), when(F.abs(x) < WIDE, floor(x)).otherwise(x))

    scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
    is_finite = forall(scaled, lambda x: F.abs(x) < math.inf)
    terms = when(is_finite, map_from_entries(transform(scaled, to_map_entry)))
    return vectors.select(col("vec_id").alias("id"), terms.alias("terms"))


def search_top_k(
    corpus: DataFrame, queries: DataFrame, k: int, exclude_self: bool = True
) -> DataFrame:
    """Return each query's top ``k`` corpus rows by inner product as ``query_id, rank, id, score``.

    Both inputs need an integer ``id`` and ``terms``, a map of integer terms to integer weights;
    other columns are ignored. Ties go to the smaller id. A row that shares no term with the query
    scores 0, so a query has fewer than ``k`` results only if the corpus has too few candidates.
    With ``exclude_self``, rows with the query's id are excluded.

    Rows with a null id, null terms or a null weight are dropped. There is no limit on weight
    magnitude or vector length, and the job fails only if a top-k score overflows 64 bits. Duplicate
    corpus rows are separate candidates, while queries are deduplicated. The result is empty if
    either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    corpus, corpus_metrics = materialize_with_metrics(
        _to_sparse_vectors(corpus), n=F.sum(size("terms") + 1)
    )
    queries, query_metrics = materialize_with_metrics(
        _to_sparse_vectors(queries).distinct(), n=count("*")
    )
    n_shards = math.ceil((corpus_metrics["n"] or 1) / SHARD_POSTINGS)
    cores_per_shard = corpus.sparkSession.sparkContext.defaultParallelism / n_shards
    n_blocks = math.ceil(max(query_metrics["n"] / BLOCK_QUERIES, cores_per_shard))

    def add_tile_columns(
        rows: DataFrame, group: int, group_blocks: int, other_blocks: int
    ) -> DataFrame:
        tiling = {
            "group": group,
            "n_blocks": group_blocks,
            "other_group": 1 - group,
            "other_blocks": other_blocks,
        }
        return rows.withColumns({name: lit(value) for name, value in tiling.items()})

    combined = add_tile_columns(corpus, 0, n_shards, n_blocks).union(
        add_tile_columns(queries, 1, n_blocks, n_shards)
    )
    hits = apply_per_tile(
        replicate_to_tiles(
            combined.withColumn("key", xxhash64("id", "terms", "weights")), "key"
        ),
        partial(_search_shard, k=k, exclude_self=exclude_self),
        "query_id bigint, key bigint, id bigint, score bigint",
    )
    rank_window = Window.partitionBy("query_id", "key").orderBy(desc("score"), "id")
    return (
        hits.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )


def _to_sparse_vectors(rows: DataFrame) -> DataFrame:
    """Return ``id, terms, weights``, dropping rows with a null id, null terms or a null weight."""
    is_floating = isinstance(
        rows.select("terms").schema[0].dataType.valueType, FractionalType
    )
    terms = col("terms").cast(f"map<bigint, {'double' if is_floating else 'bigint'}>")
    return rows.select(
        col("id").cast("bigint"),
        map_keys(terms).alias("terms"),
        map_values(terms).alias("weights"),
    ).filter(col("id").isNotNull() & forall("weights", isnotnull))


def _to_integer_weights(weights: np.ndarray) -> np.ndarray:
    """Cast the weights to int64, or to Python integers if any is too large."""
    if (np.abs(weights.astype(float)) < WIDE).all():
        return weights.astype(np.int64)
    return np.array([int(weight) for weight in weights], object)


def _search_shard(tile: pa.Table, k: int, exclude_self: bool) -> pa.Table:
    is_query = tile["side"].to_numpy() > 0
    queries = tile.filter(is_query)
    shard = tile.filter(~is_query).sort_by("id")
    index = _InvertedIndex(shard)
    ids = shard["id"].to_numpy()
    terms, offsets = flatten_lists(queries["terms"])
    weights = flatten_lists(queries["weights"])[0]
    hits = [np.empty((3, 0), np.int64)]
    for query_index, query_id in enumerate(queries["id"].to_numpy()):
        query_slice = slice(offsets[query_index], offsets[query_index + 1])
        is_excluded = exclude_self & (ids == query_id)
        rows, scores = index.search(
            terms[query_slice],
            _to_integer_weights(weights[query_slice]),
            k,
            is_excluded,
        )
        if not all(-(2**63) <= score < 2**63 for score in scores):
            raise OverflowError(
                f"A score of the query {query_id} does not fit 64 bits."
            )
        hits.append(
            [np.full(len(rows), query_index), ids[rows], scores.astype(np.int64)]
        )
    query_indices, hit_ids, scores = np.concatenate(hits, axis=1)
    query_keys = queries.select(["id", "key"]).take(query_indices)
    return pa.table(
        {
            "query_id": query_keys["id"],
            "key": query_keys["key"],
            "id": hit_ids,
            "score": scores,
        }
    )


class _InvertedIndex:
    """A shard's posting lists, stored contiguously. Rows are numbered in id order.

    A posting list that covers every row of a window is read by position, skipping the row lookup.
    """

    def __init__(self, shard: pa.Table):
        terms, offsets = flatten_lists(shard["terms"])
        weights = _to_integer_weights(flatten_lists(shard["weights"])[0])
        order = np.argsort(terms, kind="stable")
        self.n_rows = len(shard)
        self.rows = np.repeat(np.arange(self.n_rows), np.diff(offsets))[order]
        self.weights = weights[order]
        self.terms, starts, lengths = np.unique(
            terms[order], return_index=True, return_counts=True
        )
        self.highest = np.maximum.reduceat(self.weights, starts)
        self.lowest = np.minimum.reduceat(self.weights, starts)
        # Sorted (list, row) keys, so one vectorized binary search seeks to a row in many lists.
        self.addresses = (
            np.repeat(np.arange(len(starts)), lengths) * self.n_rows + self.rows
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, is_excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row numbers and their scores."""
        list_ids = self.terms.searchsorted(terms)
        is_indexed = self.terms.searchsorted(terms, "right") > list_ids
        list_ids = list_ids[is_indexed]
        weights = weights[is_indexed]
        max_abs_weights = np.maximum(
            self.highest[list_ids], -self.lowest[list_ids]
        ).astype(float)
        if (
            self.weights.dtype == object
            or np.abs(weights.astype(float)) @ max_abs_weights >= WIDE
        ):
            weights = weights.astype(object)
        upper_bounds = np.maximum(
            weights * self.highest[list_ids], weights * self.lowest[list_ids]
        ).clip(0)
        bound_order = np.argsort(upper_bounds)
        list_ids = list_ids[bound_order]
        weights = weights[bound_order]
        # Prefix sums of the ascending upper bounds, as Python integers to avoid overflow.
        cumulative_bounds = np.cumsum(
            [0, *upper_bounds[bound_order].tolist()], dtype=object
        )

        top_rows, top_scores = np.empty((2, 0), np.int64)
        start, window_size = 0, FIRST_WINDOW
        while start < self.n_rows:
            end = min(start + window_size, self.n_rows)
            # Ties go to earlier rows, so a candidate must strictly exceed the k-th score.
            threshold = int(top_scores[-1]) if len(top_rows) == k else -math.inf
            spans = np.searchsorted(
                self.addresses, list_ids[:, None] * self.n_rows + [start, end]
            )
            n_nonessential = np.count_nonzero(cumulative_bounds[1:] <= threshold)
            window, spans = range(start, end), [slice(*span) for span in spans.tolist()]
            scores = self._traverse(
                spans[n_nonessential:], weights[n_nonessential:], window
            )
            rows = np.flatnonzero(
                (scores > threshold - cumulative_bounds[n_nonessential])
                & ~is_excluded[start:end]
            )
            rows, scores = start + rows, scores[rows]
            for term_index in reversed(range(n_nonessential)):
                if not len(rows):
                    break
                scores += weights[[term_index]] * self._probe(
                    spans[term_index], rows, window
                )
                (competitive,) = (
                    scores > threshold - cumulative_bounds[term_index]
                ).nonzero()
                rows = rows[competitive]
                scores = scores[competitive]

            rows = np.append(top_rows, rows)
            scores = np.append(top_scores, scores)
            top_indices = np.argsort(-scores, kind="stable")[:k]
            top_rows = rows[top_indices]
            top_scores = scores[top_indices]
            start = end
            window_size = window_size * WINDOW_GROWTH
        return top_rows, top_scores

    def _traverse(
        self, spans: list[slice], weights: np.ndarray, window: range
    ) -> np.ndarray:
        """Compute the partial score of each row in the window from the given posting spans."""
        scores = np.zeros(len(window), weights.dtype)
        for span, weight in zip(spans, weights[:, None]):
            products = weight * self.weights[span]
            if len(products) == len(window):
                scores += products
            else:
                scores[self.rows[span] - window.start] += products
        return scores

    def _probe(self, span: slice, rows: np.ndarray, window: range) -> np.ndarray | int:
        """Look up the weights of ``rows`` in one posting span, returning 0 for missing rows."""
        posting_rows = self.rows[span]
        weights = self.weights[span]
        if len(posting_rows) == len(window):
            return weights[rows - window.start]
        if not len(posting_rows):
            return 0
        positions = posting_rows[:-1].searchsorted(rows)
        return weights[positions] * (posting_rows[positions] == rows)
