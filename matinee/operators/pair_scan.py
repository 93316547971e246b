"""Find the shared features of many sparse vector pairs without shuffling one row per entry.

Spark partitions the pairs and their query entries into bounded-size blocks, and sends each block
one copy of the match vectors it references. Within a block, the features of each pair's shorter
vector are looked up in the longer one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    nvl2,
    pmod,
    sequence,
    xxhash64,
)

from matinee.functions.vectors import (
    RaggedArray,
    batch_slices,
    find_sorted,
    find_indices,
    concat_ranges,
)
from matinee.operators import parcels
from matinee.operators.waves import run_in_waves_with_lookup
from matinee.scratch import materialize, materialize_with_metrics

MATCH = ["query_id", "match_id"]
# Plain joins are faster up to this many pairs.
FEW_PAIRS = 100_000
# Pairs plus query entries per task. A single query contributes at most half this many of either.
BLOCK_ROWS = 2_000_000
LOOKUPS_AT_ONCE = 250_000
# Number of match vector entries that a task indexes per batch.
ENTRIES_AT_ONCE = 400_000


class Entries:
    """Sorted index of integer (vector, feature) keys. ``order`` maps ``keys`` to input rows."""

    def __init__(self, vector: np.ndarray, feature: np.ndarray, n_vectors: int):
        (valid_rows,) = (feature >= 0).nonzero()
        keys = vector[valid_rows] << 32 | feature[valid_rows]
        order = np.argsort(keys)
        self.keys = keys[order]
        self.order = valid_rows[order]
        # Append an empty vector so that index -1 (unknown vector) has no entries.
        self.lengths = np.bincount(vector[valid_rows], minlength=n_vectors + 1)
        self.starts = self.lengths.cumsum() - self.lengths

    def spell_out(
        self, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Explode ``vectors``, returning each entry's position in ``vectors``, feature and row."""
        lengths = self.lengths[vectors]
        key_idx = concat_ranges(self.starts[vectors], lengths)
        return (
            np.arange(len(vectors)).repeat(lengths),
            self.keys[key_idx] & 0xFFFFFFFF,
            self.order[key_idx],
        )

    def find(
        self, vectors: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up (vector, feature) keys and return the input position and row of each hit."""
        hit_idx, first_idx = find_sorted(self.keys, vectors << 32 | features)
        counts = np.searchsorted(self.keys, self.keys[first_idx], "right") - first_idx
        return hit_idx.repeat(counts), self.order[concat_ranges(first_idx, counts)]


def has_many_pairs(pairs: DataFrame) -> bool:
    return pairs.count() > FEW_PAIRS


def join_shared_features(
    pairs: DataFrame, queries: DataFrame, matches: DataFrame
) -> DataFrame:
    """Inner join the three inputs on ``query_id``, ``match_id`` and ``feature``."""
    dtypes = dict(pairs.dtypes + queries.dtypes + matches.dtypes)
    columns = (
        pairs.columns,
        queries.drop("query_id").columns,
        matches.drop("match_id").columns,
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
    return _scan_blocks(
        pairs, queries, matches, partial(_join_block, *columns), schema
    )[0]


def sum_products(pairs: DataFrame, queries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute the dot product (``score``) and ``shared`` feature count of distinct ``pairs``.

    Pairs with no shared features are omitted.
    """
    pairs = pairs.select(MATCH)
    id_schema = ", ".join(f"{name} {dtype}" for name, dtype in pairs.dtypes)
    sums, is_sliced = _scan_blocks(
        pairs,
        queries.select("query_id", "feature", "weight"),
        matches.select("match_id", "feature", "weight"),
        _sum_block,
        f"{id_schema}, score double, shared bigint",
    )
    totals = [F.sum(name).alias(name) for name in ("score", "shared")]
    return sums.groupBy(MATCH).agg(*totals) if is_sliced else sums


def _scan_blocks(
    pairs: DataFrame,
    queries: DataFrame,
    matches: DataFrame,
    task_fn: parcels.TaskFn,
    schema: str,
) -> tuple[DataFrame, bool]:
    """Run ``task_fn`` per block; return its output and whether any query's entries were split.

    Large queries are salted to limit skew: entries by feature (``slice``) and pairs by match
    (``lane``). Each combination of the two salts goes to a different block.
    """
    rows = pairs.dropna(subset=MATCH).unionByName(
        queries.dropna(subset=["query_id", "feature"]), allowMissingColumns=True
    )
    n_feature_salts, n_match_salts = (
        ceil(count(name) * 2 / BLOCK_ROWS) for name in ("feature", "match_id")
    )
    n_tiles = col("slices") * col("lanes")
    query_sizes, metrics = materialize_with_metrics(
        rows.groupBy("query_id").agg(
            count("*").alias("n"),
            greatest(n_feature_salts, lit(1)).alias("slices"),
            greatest(n_match_salts, lit(1)).alias("lanes"),
        ),
        n=F.sum("n"),
        slices=F.max("slices"),
        n_tiles=F.max(n_tiles),
    )
    n_tasks = max(
        parcels.count_tasks(rows, metrics["n"] or 0, BLOCK_ROWS),
        metrics["n_tiles"] or 1,
    )
    task = parcels.assign_task("query_id", n_tasks)
    columns = rows.columns
    if (metrics["n_tiles"] or 1) > 1:
        skewed_queries = materialize(
            query_sizes.filter(n_tiles > 1).select("query_id", "slices", "lanes")
        )
        rows = rows.join(skewed_queries, "query_id", "left").fillna(
            1, ["slices", "lanes"]
        )
        for salt_col, key in (("slice", "feature"), ("lane", "match_id")):
            n_salts = col(f"{salt_col}s")
            key_salt = array(pmod(xxhash64(key), n_salts))
            all_salts = sequence(lit(0), n_salts - 1)
            rows = rows.withColumn(
                salt_col, explode(nvl2(col(key), key_salt, all_salts))
            )
        task = parcels.assign_task(
            "query_id", n_tasks, col("slice") * col("lanes") + col("lane")
        )

    def run_wave(
        task_rows: DataFrame,
        n_blocks: int,
        records: DataFrame,
        routes: DataFrame | None,
    ) -> DataFrame:
        payloads = parcels.send(records, routes, ["match_id"])
        return parcels.apply_per_task_packed(
            task_rows, payloads, n_blocks, task_fn, schema
        )

    result = run_in_waves_with_lookup(
        rows.select(*columns, task), n_tasks, matches, "match_id", run_wave
    )
    return result, (metrics["slices"] or 1) > 1


def _join_block(
    of_pairs: list[str],
    of_queries: list[str],
    of_matches: list[str],
    rows: pa.Table,
    received: Iterator[pa.Table],
) -> Iterator[pa.Table]:
    rows = rows.combine_chunks()
    for entries, pair_rows, query_rows, match_rows in _iter_shared_features(
        rows, received
    ):
        yield pa.table(
            {name: rows[name].take(pair_rows) for name in of_pairs}
            | {name: rows[name].take(query_rows) for name in of_queries}
            | {name: entries.items.field(name).take(match_rows) for name in of_matches}
        )


def _sum_block(rows: pa.Table, received: Iterator[pa.Table]) -> Iterator[pa.Table]:
    weights = rows["weight"].to_numpy()
    scores = np.zeros(len(rows))
    n_shared = np.zeros(len(rows), np.int64)
    for entries, pair_rows, query_rows, match_rows in _iter_shared_features(
        rows, received
    ):
        np.add.at(
            scores, pair_rows, weights[query_rows] * entries["weight"][match_rows]
        )
        np.add.at(n_shared, pair_rows, 1)
    sums = {name: rows[name] for name in MATCH} | {"score": scores, "shared": n_shared}
    yield pa.table(sums).filter(n_shared > 0)


def _iter_shared_features(
    rows: pa.Table, received: Iterator[pa.Table]
) -> Iterator[tuple[RaggedArray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of match entries with the pair, query and match row of each shared feature."""
    query_ids, match_ids, features = (
        pc.unique(rows[name]).drop_null() for name in (*MATCH, "feature")
    )
    query_idx = find_indices(rows["query_id"], query_ids)
    match_idx = find_indices(rows["match_id"], match_ids)
    queries = Entries(
        query_idx, find_indices(rows["feature"], features), len(query_ids)
    )
    (pair_rows,) = ((match_idx >= 0) & (queries.lengths[query_idx] > 0)).nonzero()
    pair_rows = pair_rows[np.argsort(match_idx[pair_rows], kind="stable")]
    # Append an empty range so that index -1 (a match that no pair references) selects nothing.
    query_idx = query_idx[pair_rows]
    counts = np.bincount(match_idx[pair_rows], minlength=len(match_ids) + 1)
    starts = counts.cumsum() - counts
    for table in _rebatch_tables(received):
        entries = RaggedArray(table["entries"])
        feature_idx = find_indices(entries.items.field("feature"), features)
        matches = Entries(entries.owner, feature_idx, len(table))
        match_idx = find_indices(table["match_id"], match_ids)
        for batch in batch_slices(counts[match_idx], LOOKUPS_AT_ONCE):
            pair_idx = concat_ranges(starts[match_idx[batch]], counts[match_idx[batch]])
            table_rows = np.arange(batch.start, batch.stop).repeat(
                counts[match_idx[batch]]
            )
            query_is_shorter = (
                queries.lengths[query_idx[pair_idx]] <= matches.lengths[table_rows]
            )
            by_query = pair_idx[query_is_shorter]
            by_match = pair_idx[~query_is_shorter]
            for hit_idx, query_rows, match_rows in _lookup_features(
                queries, query_idx[by_query], matches, table_rows[query_is_shorter]
            ):
                yield entries, pair_rows[by_query[hit_idx]], query_rows, match_rows
            for hit_idx, match_rows, query_rows in _lookup_features(
                matches, table_rows[~query_is_shorter], queries, query_idx[by_match]
            ):
                yield entries, pair_rows[by_match[hit_idx]], query_rows, match_rows


def _rebatch_tables(received: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Split large tables and merge small ones. A match may span several rows of an output table."""
    buffer, n_buffered = [], 0
    for table in received:
        lengths = pc.list_value_length(table["entries"]).to_numpy()
        for rows in batch_slices(lengths, ENTRIES_AT_ONCE):
            n_entries = lengths[rows].sum()
            if buffer and n_buffered + n_entries > ENTRIES_AT_ONCE:
                yield pa.concat_tables(buffer)
                buffer, n_buffered = [], 0
            buffer.append(table[rows])
            n_buffered += n_entries
    if buffer:
        yield pa.concat_tables(buffer)


def _lookup_features(
    probe: Entries,
    probe_vectors: np.ndarray,
    target: Entries,
    target_vectors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batch_slices(probe.lengths[probe_vectors], LOOKUPS_AT_ONCE):
        pair_idx, features, probe_rows = probe.spell_out(probe_vectors[batch])
        hit_idx, target_rows = target.find(target_vectors[batch][pair_idx], features)
        yield batch.start + pair_idx[hit_idx], probe_rows[hit_idx], target_rows
