"""Join two sparse tables on ``feature``, sum per pair, and keep each query's top-k candidates.

A join followed by ``groupBy`` and a window would shuffle and sort every pair only to discard nearly
all of them. Instead, queries are partitioned into blocks of bounded size, and each block receives
one copy of every posting list it needs. The task streams the lists, one shard of matches at a time,
and emits only the pairs that can still reach their query's top k.

Queries have the columns ``query_id, feature, weight, k``, where ``k`` is the query's result limit.
Matches have ``match_id, feature, weight``. A pair's score is the dot product of its weights.
Optional columns:

``mass``     on either side; the score is divided by its sum, giving a weighted mean.
``exclude``  on queries; a ``match_id`` to exclude from the results. ``feature`` may then be null.
``bar``      on queries; the query's minimum score threshold.
``shared``   on matches; 0 for an entry that generates a pair without counting as a shared feature.
``vector``   on both sides, constant per id; a short dense component, null where a feature is
             absent. It adds ``dense`` to the score and ``dense_shared`` to the shared features.
``held_norm``, ``held_count``
             likewise; the norm and entry count of a component that is left out of the join.
``norm``     likewise; the divisor of the id's weights. Unnormalized ratings compress far better.

Prefer adding the per-id columns through a ``metadata_fn(df, key)`` callback. They are then shuffled
once per id and task rather than with every entry.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    least,
    lit,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)

from matinee.operators import parcels
from matinee.operators.block_scan import (
    PER_ROW,
    MatchRule,
    scan_block,
    scan_shards,
    scan_triangle,
)
from matinee.operators.ranking import top_k
from matinee.operators.sparse import MATCH
from matinee.operators.tasks import run_tasks_with_broadcast
from matinee.operators.waves import LookupWaveRunner, run_in_waves_with_lookup
from matinee.scratch import (
    ensure_materialized,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Posting lists with more entries than this count as long. Callers may pass a long list only if it
# fits in one slice of a block.
MAX_POSTING = 8192
# Per-task budget of vector entries and pairs, and the fraction of it available to queries and
# their top-k result slots.
BLOCK_ENTRIES = 8_000_000
QUERY_SHARE = 1 / 3
# Number of match entries a task processes at a time.
SHARD_ENTRIES = 1_500_000
# A single query uses at most 1 / SLICES_PER_BLOCK of a block's query budget.
SLICES_PER_BLOCK = 8
# Broadcast threshold for the total number of posting list entries.
BROADCAST_ENTRIES = 500_000
# Minimum number of products that justifies a separate task, and the target maximum per task.
MIN_BLOCK_PRODUCTS = 100_000
MAX_BLOCK_PRODUCTS = 500_000_000
# Products per block when the lists are broadcast and each product may emit an unresolved pair.
UNCERTAIN_PRODUCTS = 2_000_000

DENSE = ["dense", "dense_shared"]

MetadataFn = Callable[[DataFrame, str], DataFrame] | None


@dataclass(frozen=True)
class JoinSize:
    """Up-front cost estimate for a join. ``products`` excludes long posting lists."""

    query_entries: int
    match_entries: int
    products: float
    longest_posting: int
    long_entries: int
    longest_list: int
    lowest_weight: float
    places: float = 0

    def n_blocks(self, cores: int) -> int:
        pairs = min(self.places, self.products + self.query_entries * self.long_entries)
        for_memory = (self.query_entries + pairs) / (BLOCK_ENTRIES * QUERY_SHARE)
        for_parallelism = min(cores, self.products / MIN_BLOCK_PRODUCTS)
        return math.ceil(
            max(for_memory, for_parallelism, self.products / MAX_BLOCK_PRODUCTS, 1)
        )


def estimate_join_size(queries: DataFrame, matches: DataFrame) -> JoinSize:
    """Estimate the join size from per-feature row counts of both sides, in a single job."""
    per_feature = (
        queries.select(
            "feature", "weight", "k", lit(1).alias("asks"), lit(0).alias("posts")
        )
        .union(matches.select("feature", "weight", lit(0), lit(0), lit(1)))
        .groupBy("feature")
        .agg(F.sum("asks"), F.sum("posts"), F.max("k"), F.min("weight"))
        .toDF("feature", "asks", "posts", "k", "weight")
    )
    n_postings = col("posts")
    totals = per_feature.agg(
        F.sum("asks"),
        F.sum(n_postings),
        F.sum(when(n_postings <= MAX_POSTING, n_postings.cast("double") * col("asks"))),
        F.max(n_postings),
        F.sum(when(n_postings > MAX_POSTING, n_postings)),
        F.max("k"),
        F.min("weight"),
    )
    return JoinSize(*[total or 0 for total in totals.first()])


def contenders(
    queries: DataFrame,
    matches: DataFrame,
    size: JoinSize,
    rule: MatchRule,
    metadata_fn: MetadataFn = None,
) -> DataFrame:
    """Return a superset of each query's top ``k`` pairs with their sums, as input to ``ranked``.

    The result has a ``rank`` column or, if any query was split across blocks, ``known_rank``. The
    latter is null for queries that could not be ranked within a single block.
    """
    if size.query_entries * (size.longest_list + 1) > BLOCK_ENTRIES * QUERY_SHARE:
        result_slots = least(F.max("k"), lit(size.match_entries)).cast("double")
        query_sizes, metrics = materialize_with_metrics(
            queries.groupBy("query_id").agg(
                _slice_count(), result_slots.alias("places")
            ),
            slices=F.max("slices"),
            places=F.sum("places"),
        )
        size = replace(size, places=metrics["places"])
        if metrics["slices"] > 1:
            large = materialize(query_sizes.filter("slices > 1").drop("places"))
            return _scan_large_queries(queries, matches, large, size, rule, metadata_fn)
    return _scan(queries.withColumn("slices", lit(1)), matches, size, rule, metadata_fn)


def upper_triangle(
    queries: DataFrame, matches: DataFrame, metadata_fn: MetadataFn = None
) -> DataFrame:
    """Return ``query_id, match_id, shared, score`` for joined pairs with ``query_id < match_id``.

    Queries do not need a ``k`` column. Pairs are fully aggregated within their block unless the
    query is large enough to be split across blocks; only those pairs are shuffled.
    """
    size = estimate_join_size(queries.withColumn("k", lit(0)), matches)
    n_blocks = size.n_blocks(queries.sparkSession.sparkContext.defaultParallelism)
    types = dict(queries.dtypes + matches.dtypes) | {
        "shared": "bigint",
        "score": "double",
    }
    schema = ", ".join(f"{name} {types[name]}" for name in (*MATCH, "shared", "score"))

    def scan(df: DataFrame) -> DataFrame:
        # Run all blocks in one wave: materialized pairs would be larger than the posting lists.
        run_wave = _make_scan_step(matches, size, metadata_fn, scan_triangle, schema)
        assigned = _assign_blocks(df, n_blocks)
        return run_wave(
            assigned, n_blocks, matches, parcels.build_routes(assigned, "feature")
        )

    query_sizes = queries.groupBy("query_id").agg(_slice_count())
    large, n_large = materialize_with_count(query_sizes.filter("slices > 1"))
    complete_sums = scan(
        queries.join(large, "query_id", "anti").withColumn("slices", lit(1))
    )
    if not n_large:
        return complete_sums
    partial_sums = scan(queries.join(large, "query_id"))
    return complete_sums.union(
        partial_sums.groupBy(*MATCH).agg(F.sum("shared"), F.sum("score"))
    )


def ranked(pairs: DataFrame, size: JoinSize, rule: MatchRule) -> DataFrame:
    """Rank fully aggregated pairs into top-k lists: ``query_id, match_id, k, score, shared, rank``."""
    if "known_rank" in pairs.columns:
        already_ranked = pairs.filter("known_rank IS NOT NULL").withColumnRenamed(
            "known_rank", "rank"
        )
        unranked = pairs.filter("known_rank IS NULL").drop("known_rank")
        return ranked(already_ranked, size, rule).union(ranked(unranked, size, rule))
    scored = add_dense_sums(pairs).withColumn("score", score_column(pairs))
    # Pairs that come directly from blocks of unsplit queries are already ranked.
    if "rank" not in pairs.columns:
        eligible = scored.filter(
            (col("score") > rule.min_score) & (col("shared") >= rule.min_shared)
        )
        scored = top_k(
            eligible, ["query_id"], "score", "match_id", size.longest_list
        ).filter("rank <= k")
    return scored.select(*MATCH, "k", "score", col("shared").cast("bigint"), "rank")


def score_column(sums: DataFrame) -> Column:
    return col("weight") / col("mass") if "mass" in sums.columns else col("weight")


def add_dense_sums(pairs: DataFrame) -> DataFrame:
    if "dense" not in pairs.columns:
        return pairs
    totals = {
        name: col(name) + col(dense_col)
        for name, dense_col in zip(("weight", "shared"), DENSE)
    }
    return pairs.withColumns(totals).drop(*DENSE)


def drop_excluded_pairs(pairs: DataFrame, queries: DataFrame) -> DataFrame:
    if "exclude" not in queries.columns:
        return pairs
    return pairs.join(
        queries.select("query_id", "exclude").toDF(*MATCH).distinct(), MATCH, "anti"
    )


def _scan_large_queries(
    queries: DataFrame,
    matches: DataFrame,
    large: DataFrame,
    size: JoinSize,
    rule: MatchRule,
    metadata_fn: MetadataFn,
) -> DataFrame:
    """Split the ``large`` queries across blocks and merge their partial sums."""
    sliced = queries.join(large, "query_id", "left").fillna({"slices": 1})
    candidates = _scan(sliced, matches, size, rule, metadata_fn)
    candidates = ensure_materialized(candidates).withColumnRenamed("rank", "known_rank")
    partial_sums = candidates.filter("known_rank IS NULL").drop("known_rank")
    # Every slice includes the full dense component, so use max to avoid double counting.
    agg_exprs = [
        (F.max if name in DENSE else F.sum)(name).alias(name)
        for name in partial_sums.drop(*MATCH, "k").columns
    ]
    sums = drop_excluded_pairs(
        partial_sums.groupBy(*MATCH, "k").agg(*agg_exprs), sliced.filter("slices > 1")
    )
    return candidates.filter("known_rank IS NOT NULL").unionByName(
        sums, allowMissingColumns=True
    )


def _scan(
    queries: DataFrame,
    matches: DataFrame,
    size: JoinSize,
    rule: MatchRule,
    metadata_fn: MetadataFn,
) -> DataFrame:
    n_blocks = size.n_blocks(queries.sparkSession.sparkContext.defaultParallelism)
    assigned = _assign_blocks(queries.filter(col("k") > 0), n_blocks)
    enriched_queries = metadata_fn(assigned, "query_id") if metadata_fn else assigned
    enriched_matches = metadata_fn(matches, "match_id") if metadata_fn else matches

    types = dict(enriched_queries.dtypes + enriched_matches.dtypes)
    sum_cols = ["weight", "shared"]
    sum_cols += ["mass"] if "mass" in types else []
    sum_cols += DENSE if "vector" in types else []
    fields = [
        *[f"{name} {types[name]}" for name in (*MATCH, "k")],
        "rank int",
        *[f"{name} double" for name in sum_cols],
    ]
    schema = ", ".join(fields)
    scan_kwargs = {"columns": sum_cols, "rule": rule}

    if (
        size.match_entries <= min(BROADCAST_ENTRIES, size.products / n_blocks)
        and n_blocks > 1
    ):
        # Broadcast the posting lists, since every block would need most of them anyway.
        posting_lists = enriched_matches.groupBy(col("feature").alias("listed")).agg(
            collect_list(struct(*enriched_matches.drop("feature").columns)).alias(
                "entries"
            )
        )
        if "held_norm" in types:
            # Keep blocks small: each emits all its pairs at once, and extra blocks add no copies.
            n_blocks = max(n_blocks, math.ceil(size.products / UNCERTAIN_PRODUCTS))
            enriched_queries = _assign_blocks(enriched_queries.drop("task"), n_blocks)
        return run_tasks_with_broadcast(
            enriched_queries,
            posting_lists,
            n_blocks,
            partial(scan_block, **scan_kwargs),
            schema,
        )
    run_wave = _make_scan_step(
        matches, size, metadata_fn, partial(scan_shards, **scan_kwargs), schema
    )
    if "mass" in matches.columns:
        # Encode mass as null when it equals weight, to reduce shuffle size.
        matches = matches.withColumn("mass", nullif("mass", "weight"))
    return run_in_waves_with_lookup(assigned, n_blocks, matches, "feature", run_wave)


def _slice_count() -> Column:
    """Return an aggregate expression for the number of blocks a query is split across."""
    return ceil(count("*") * SLICES_PER_BLOCK / (BLOCK_ENTRIES * QUERY_SHARE)).alias(
        "slices"
    )


def _assign_blocks(queries: DataFrame, n_blocks: int) -> DataFrame:
    row_hash = xxhash64(
        *[name for name in ("feature", "exclude") if name in queries.columns]
    )
    return queries.select(
        "*", parcels.assign_task("query_id", n_blocks, pmod(row_hash, "slices"))
    )


def _make_scan_step(
    matches: DataFrame,
    size: JoinSize,
    metadata_fn: MetadataFn,
    task_fn: parcels.TaskFn,
    schema: str,
) -> LookupWaveRunner:
    """Build a wave runner that calls ``task_fn`` with each block and its posting list shards."""
    header_cols = ["match_id", *matches.drop("match_id", "feature", *PER_ROW).columns]
    shards = "match_id", parcels.count_tasks(matches, size.match_entries, SHARD_ENTRIES)
    match_metadata = (
        metadata_fn(matches.select("match_id").distinct(), "match_id")
        if metadata_fn
        else None
    )

    def run_wave(
        blocks: DataFrame, n_tasks: int, records: DataFrame, routes: DataFrame | None
    ) -> DataFrame:
        routed = parcels.send(records, routes, header_cols, shards, match_metadata)
        if metadata_fn:
            query_ids = blocks.select("query_id", "task").distinct()
            routed = routed.union(
                parcels.pack_by_task(metadata_fn(query_ids, "query_id"), parcels.NOTES)
            )
        return parcels.apply_per_task_packed(blocks, routed, n_tasks, task_fn, schema)

    return run_wave
