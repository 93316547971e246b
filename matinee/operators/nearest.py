"""Top-k dot product search over sparse vectors, without joining every pair that shares a feature.

Features with short posting lists are joined in full, which costs each query a bounded amount of
work per entry. Frequent features, such as a popular movie among users or a genre among documents,
are excluded from that join and handled in two passes:

1. A pair becomes a candidate if it shares an infrequent feature, or if the match has one of the
   highest weights for a shared frequent feature. Each vector includes a summary of its frequent
   features, and pairs that could reach the top k based on those summaries are scored in full.
2. The first pass gives every query a score threshold. Any remaining pair shares only frequent
   features, so by the Cauchy-Schwarz inequality it can qualify only if both vectors have a large
   enough residual norm at the rarest of them (Bayardo et al. 2007; Anastasiu and Karypis 2014).
   A second join compares only those pairs.

The result is exact. ``approximate_matches`` trades exactness for a fixed cost per entry.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from matinee.functions.scores import SCORE_SCALE
from matinee.operators import block_join
from matinee.operators.block_join import (
    JoinSize,
    contenders,
    estimate_join_size,
    ranked,
    add_dense_sums,
    drop_excluded_pairs,
)
from matinee.operators.block_scan import MatchRule
from matinee.operators.ranking import top_k
from matinee.operators.sparse import (
    MATCH,
    divide_by_norms,
    dot_products,
    fingerprint,
    with_norm,
)
from matinee.scratch import materialize, materialize_with_count, run_concurrently

# A summary stores exact weights for this many of the most frequent features, and a norm for the rest.
CARRIED = 8
# Maximum first-pass candidates per frequent feature; the second pass finds any others.
MAX_SEEDS = 1000
ALL_PLACES = 2**40
# Callers that know they have at most this many queries can use a plain join.
FEW_QUERIES = 256


def best_matches(
    queries: DataFrame,
    matches: DataFrame,
    *,
    min_score: float = 0.0,
    min_shared: int = 1,
    norms: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id, match_id, k, score, shared, rank``.

    The inputs use the ``block_join`` schema and should be cheap to rescan. A match must score
    above ``min_score`` and share at least ``min_shared`` features; ties go to the lower
    ``match_id``. If given, ``norms`` must contain a positive norm for every id on both sides,
    by which that id's weights are divided.
    """
    size = estimate_join_size(queries, matches)
    rule = MatchRule(min_score, min_shared, signed=size.lowest_weight < 0)
    if size.longest_posting <= block_join.MAX_POSTING:
        describe = None if norms is None else partial(with_norm, norms=norms)
        return ranked(contenders(queries, matches, size, rule, describe), size, rule)

    frequent = _split_frequent_features(queries, matches, block_join.MAX_POSTING, norms)
    top_matches = ranked(
        _first_pass(queries, matches, frequent, size, rule), size, rule
    )
    if frequent.n_features < min_shared:
        return top_matches
    top_matches = materialize(top_matches)
    candidates = _find_remaining_candidates(
        top_matches, frequent, _rank_margin(queries, rule), size, rule
    )
    candidates, n_candidates = materialize_with_count(
        drop_excluded_pairs(candidates, queries)
    )
    if not n_candidates:
        return top_matches
    query_limits = materialize(candidates.select("query_id", "k").distinct())
    scored = dot_products(candidates.select(*MATCH), queries, matches).join(
        query_limits, "query_id"
    )
    for key in MATCH:
        scored = divide_by_norms(scored, key, norms, "score")
    resolved, to_rerank = (
        top_matches.join(query_limits, "query_id", how) for how in ("anti", "semi")
    )
    pairs = (
        to_rerank.drop("rank").unionByName(scored).withColumnRenamed("score", "weight")
    )
    return resolved.unionByName(ranked(pairs, size, rule))


def best_matches_for_few_queries(
    queries: DataFrame, matches: DataFrame, longest: int
) -> DataFrame:
    """Compute `best_matches` with a plain join, for at most `FEW_QUERIES` queries.

    Weights must be positive and no ``k`` may exceed ``longest``. The query count bounds the
    fan-out of each entry in ``matches``, so the join needs no preprocessing.
    """
    scores = (
        queries.withColumnRenamed("weight", "own")
        .join(matches, "feature")
        .groupBy(*MATCH, "k")
        .agg(
            F.sum(col("own") * col("weight")).alias("score"), count("*").alias("shared")
        )
    )
    ranked_scores = top_k(
        drop_excluded_pairs(scores, queries), ["query_id"], "score", "match_id", longest
    )
    return ranked_scores.filter(col("rank") <= col("k"))


def approximate_matches(
    queries: DataFrame, matches: DataFrame, k: int, depth: int
) -> DataFrame:
    """Approximate each query's top ``k`` matches using champion lists. Returned scores are exact.

    Each posting list is truncated to its top ``depth`` entries by weight, so a query has at most
    that many candidates per entry. Scores are estimated from those entries and the weights of the
    most frequent features. The top ``2 * k`` candidates are then rescored in full.
    """
    feature_counts = (
        matches.groupBy("feature").count().orderBy(desc("count"), "feature")
    )
    champions, dense_features = run_concurrently(
        lambda: materialize(
            top_k(matches, ["feature"], "weight", "match_id", depth).drop("rank")
        ),
        lambda: [row.feature for row in feature_counts.take(CARRIED)],
    )
    is_dense = col("feature").isin(dense_features)
    weights_agg, empty_vector = _dense_weights_agg(dense_features)

    def summarize(vectors: DataFrame, key: str) -> DataFrame:
        return materialize(vectors.filter(is_dense).groupBy(key).agg(weights_agg))

    def attach_summary(rows: DataFrame, key: str) -> DataFrame:
        joined = rows.join(summaries[MATCH.index(key)], key, "left")
        return joined.withColumn("vector", coalesce("vector", empty_vector))

    shortlist_queries = queries.withColumn("k", lit(2 * k))
    postings = champions.withColumn(
        "weight", when(is_dense, 0.0).otherwise(col("weight"))
    )
    *summaries, size = run_concurrently(
        lambda: summarize(queries, "query_id"),
        lambda: summarize(matches, "match_id"),
        lambda: estimate_join_size(shortlist_queries, postings),
    )
    shortlist = materialize(
        contenders(
            shortlist_queries, postings, size, MatchRule(), attach_summary
        ).select(*MATCH)
    )
    return top_k(
        dot_products(shortlist, queries, matches), ["query_id"], "score", "match_id", k
    )


def _dense_weights_agg(dense_features: list) -> tuple[Column, Column]:
    """Return an aggregate building a ``vector`` of these features' weights, and its default."""
    weights = [
        F.max(when(col("feature") == feature, col("weight")))
        for feature in dense_features
    ]
    return (
        array(*weights).cast("array<double>").alias("vector"),
        array_repeat(lit(None).cast("double"), len(dense_features)),
    )


@dataclass(frozen=True)
class _FrequentFeatureSide:
    """One join side's frequent-feature ``entries`` and their per-vector ``summaries``."""

    key: str
    entries: DataFrame
    summaries: DataFrame
    when_empty: dict[str, Column]

    def describe(self, rows: DataFrame) -> DataFrame:
        filled_cols = {
            name: coalesce(name, default) for name, default in self.when_empty.items()
        }
        return rows.join(self.summaries, self.key, "left").withColumns(filled_cols)


@dataclass(frozen=True)
class _FrequentFeatures:
    """Features with more than ``limit`` postings; ``carried`` lists the most frequent of them."""

    limit: int
    n_features: int
    features: DataFrame
    carried: list
    queries: _FrequentFeatureSide
    matches: _FrequentFeatureSide
    norms: DataFrame | None

    def describe(self, rows: DataFrame, key: str) -> DataFrame:
        side = self.queries if key == self.queries.key else self.matches
        return with_norm(side.describe(rows), key, self.norms)

    def contenders(
        self, queries: DataFrame, matches: DataFrame, rule: MatchRule
    ) -> DataFrame:
        return contenders(
            queries, matches, estimate_join_size(queries, matches), rule, self.describe
        )


def _split_frequent_features(
    queries: DataFrame, matches: DataFrame, limit: int, norms: DataFrame | None
) -> _FrequentFeatures:
    feature_counts = matches.groupBy("feature").count()
    features, n_features = materialize_with_count(
        feature_counts.filter(col("count") > limit)
    )
    dense_features = [
        row.feature for row in features.orderBy(desc("count"), "feature").take(CARRIED)
    ]

    weights_agg, empty_vector = _dense_weights_agg(dense_features)
    summary_aggs, defaults = [weights_agg], {"vector": empty_vector}
    if n_features > CARRIED:
        residual_weight = when(~col("feature").isin(dense_features), col("weight"))
        summary_aggs += [
            sqrt(F.sum(residual_weight * residual_weight)).alias("held_norm"),
            count(residual_weight).alias("held_count"),
        ]
        defaults |= {"held_norm": lit(0.0), "held_count": lit(0)}

    def build_side(vectors: DataFrame, key: str) -> _FrequentFeatureSide:
        """Add each vector's running norm (``reach``) and count (``depth``), most frequent first."""
        by_frequency = Window.partitionBy(key).orderBy(desc("count"), "feature")
        prefix_norm = sqrt(F.sum(col("weight") * col("weight")).over(by_frequency))
        depth = row_number().over(by_frequency)
        frequent_entries = divide_by_norms(
            vectors.join(features, "feature"), key, norms
        )
        entries = materialize(
            frequent_entries.withColumns({"reach": prefix_norm, "depth": depth})
        )
        return _FrequentFeatureSide(
            key, entries, materialize(entries.groupBy(key).agg(*summary_aggs)), defaults
        )

    sides = run_concurrently(
        lambda: build_side(queries, "query_id"), lambda: build_side(matches, "match_id")
    )
    return _FrequentFeatures(limit, n_features, features, dense_features, *sides, norms)


def _first_pass(
    queries: DataFrame,
    matches: DataFrame,
    frequent: _FrequentFeatures,
    size: JoinSize,
    rule: MatchRule,
) -> DataFrame:
    """Find and fully score candidates from infrequent features and top-weighted seed entries."""
    n_seeds = min(size.longest_list + 1, frequent.limit, MAX_SEEDS)
    seeds = top_k(frequent.matches.entries, ["feature"], "weight", "match_id", n_seeds)
    postings = (
        matches.join(frequent.features, "feature", "anti")
        .select("match_id", "feature", "weight", lit(1).alias("shared"))
        .union(materialize(_candidate_only_entries(seeds)))
    )
    pairs = frequent.contenders(queries, postings, rule)
    if frequent.n_features <= CARRIED:
        return pairs

    candidates = materialize(add_dense_sums(pairs)).withColumnRenamed(
        "rank", "known_rank"
    )
    pairs = candidates.filter("known_rank IS NULL")
    is_residual = ~col("feature").isin(frequent.carried)
    sides = frequent.queries.entries.filter(
        is_residual
    ), frequent.matches.entries.filter(is_residual)
    residual_scores = dot_products(pairs.select(*MATCH), *sides).toDF(
        *MATCH, "rest", "more"
    )
    scored = pairs.join(residual_scores, MATCH, "left").select(
        *MATCH,
        "k",
        (col("weight") + coalesce("rest", lit(0.0))).alias("weight"),
        (col("shared") + coalesce("more", lit(0))).alias("shared"),
    )
    return candidates.filter("known_rank IS NOT NULL").unionByName(
        scored, allowMissingColumns=True
    )


def _find_remaining_candidates(
    top_matches: DataFrame,
    frequent: _FrequentFeatures,
    rank_margin: int,
    size: JoinSize,
    rule: MatchRule,
) -> DataFrame:
    """Return new pairs that could enter their query's top k on frequent features alone."""
    has_min_depth = col("depth") >= rule.min_shared
    match_entries = frequent.matches.entries
    if rank_margin != ALL_PLACES:
        match_entries = _limit_duplicate_matches(
            match_entries, size.longest_list + rank_margin
        )
    match_entries = _assign_tiers(match_entries.filter(has_min_depth))
    n_lists = ceil(count("*") / frequent.limit).alias("n_lists")
    tiers = materialize(
        match_entries.groupBy("feature", "tier").agg(
            F.max("reach").alias("longest"), n_lists
        )
    )
    salted_key = {"feature": xxhash64("feature", "tier", "list")}
    postings = (
        match_entries.join(tiers, ["feature", "tier"])
        .withColumn("list", pmod(xxhash64("match_id"), "n_lists"))
        .withColumns(salted_key)
    )

    kth_scores = top_matches.filter(col("rank") == col("k")).select("query_id", "score")
    queries = materialize(
        frequent.queries.entries.filter(has_min_depth)
        .join(kth_scores, "query_id", "left")
        .withColumn("bar", coalesce("score", lit(rule.min_score)) - 1 / SCORE_SCALE)
        .join(tiers, "feature")
        .filter(col("reach") * col("longest") >= col("bar"))
        .withColumn("list", explode(sequence(lit(0), col("n_lists") - 1)))
        .withColumns(salted_key)
        .select(
            "query_id",
            "feature",
            "weight",
            "bar",
            (col("k").cast("bigint") + rank_margin).alias("k"),
        )
    )
    pairs = frequent.contenders(queries, _candidate_only_entries(postings), rule)
    known_pairs = top_matches.join(
        materialize(queries.select("query_id").distinct()), "query_id", "semi"
    )
    return pairs.select(*MATCH, (col("k") - rank_margin).alias("k")).join(
        known_pairs, MATCH, "anti"
    )


def _candidate_only_entries(entries: DataFrame) -> DataFrame:
    """Return zero-weight postings that generate candidate pairs without affecting their scores."""
    return entries.select(
        "match_id", "feature", lit(0.0).alias("weight"), lit(0).alias("shared")
    )


def _assign_tiers(entries: DataFrame) -> DataFrame:
    """Split each posting list, by descending ``reach``, into tiers that roughly double in size.

    A query joins only the tiers whose maximum ``reach`` is high enough, so it scans at most about
    twice as many entries as satisfy its bound.
    """
    bucketed = entries.withColumn("grade", floor(log2(col("reach") + 1e-12) * 1024))
    running_window = Window.partitionBy("feature").orderBy(desc("grade"))
    tiers = (
        bucketed.groupBy("feature", "grade")
        .count()
        .select(
            "feature",
            "grade",
            floor(log2(F.sum("count").over(running_window))).alias("tier"),
        )
    )
    return materialize(
        bucketed.join(materialize(tiers), ["feature", "grade"]).drop("grade")
    )


def _rank_margin(queries: DataFrame, rule: MatchRule) -> int:
    """Return how far past ``k`` a match can rank on frequent features alone and still qualify.

    Other features can only raise the scores of higher-ranked matches, unless weights can be
    negative.
    """
    if rule.signed:
        return ALL_PLACES
    if "exclude" not in queries.columns:
        return 0
    exclusion_counts = queries.groupBy("query_id").agg(
        count_distinct("exclude").alias("n")
    )
    return exclusion_counts.agg(F.max("n")).first()[0] or 0


def _limit_duplicate_matches(entries: DataFrame, limit: int) -> DataFrame:
    """Keep the ``limit`` lowest ids among matches with identical entries, as lower ids win ties."""
    fingerprints = entries.groupBy("match_id").agg(
        fingerprint("feature").alias("twins")
    )
    lowest_ids = top_k(fingerprints, ["twins"], lit(0), "match_id", limit)
    return materialize(entries.join(lowest_ids, "match_id", "semi"))
