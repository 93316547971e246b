"""Sparse vectors in long format: one row per vector and feature, with a ``weight``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    rint,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from matinee.functions.scores import SCORE_SCALE, quantize_score, l2_norm
from matinee.operators import pair_scan
from matinee.operators.pair_scan import MATCH
from matinee.scratch import materialize, run_concurrently

# The similarity join splits each posting list into this many suffix-norm levels, then salts each
# level into buckets of this size.
NUM_LEVELS = 16
ENTRIES_PER_SALT_BUCKET = 1024


def as_queries(
    rows: DataFrame, key: str, feature: str, *more: Column | str
) -> DataFrame:
    """Select and rename columns for the query side of a vector search."""
    return rows.select(
        col(key).alias("query_id"), col(feature).alias("feature"), "weight", *more
    )


def as_matches(
    rows: DataFrame, key: str, feature: str, *more: Column | str
) -> DataFrame:
    """Select and rename columns for the candidate side of a vector search."""
    return rows.select(
        col(key).alias("match_id"), col(feature).alias("feature"), "weight", *more
    )


def fingerprint(feature: str) -> Column:
    """Aggregate a vector into a 128-bit hash that ignores row order and floating-point noise."""
    weight = rint(col("weight") * 1e10).cast("bigint")
    return struct(
        *[
            bit_xor(xxhash64(lit(half), feature, weight)).alias(half)
            for half in ("high", "low")
        ]
    )


def l2_normalize(
    rows: DataFrame, key: str, value_col: str, min_norm: float = 0.0
) -> DataFrame:
    """Add ``weight``: ``value_col`` scaled to unit L2 norm for each ``key``.

    Vectors whose norm is zero or below ``min_norm`` are dropped.
    """
    norms = rows.groupBy(key).agg(l2_norm(value_col).alias("_norm"))
    norms = materialize(norms.filter((col("_norm") > 0) & (col("_norm") >= min_norm)))
    return (
        rows.join(norms, key)
        .withColumn("weight", col(value_col) / col("_norm"))
        .drop("_norm")
    )


def with_norm(rows: DataFrame, key: str, norms: DataFrame | None) -> DataFrame:
    """Add a ``norm`` column by joining ``norms`` (id, norm) on ``key``, if provided."""
    return rows if norms is None else rows.join(norms.toDF(key, "norm"), key)


def divide_by_norms(
    rows: DataFrame, key: str, norms: DataFrame | None, value_col: str = "weight"
) -> DataFrame:
    """Divide ``value_col`` by the norm of each row's ``key``, if ``norms`` is provided."""
    if norms is None:
        return rows
    return (
        with_norm(rows, key, norms)
        .withColumn(value_col, col(value_col) / col("norm"))
        .drop("norm")
    )


def find_shared_features(
    pairs: DataFrame, queries: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return each (``query_id``, ``match_id``) pair's shared features and their weight ``product``.

    The shorter vector of each pair is expanded and joined to the longer one, so a very long vector
    adds no extra cost however many pairs it appears in.
    """

    def count_features(vectors: DataFrame, key: str) -> DataFrame:
        return materialize(vectors.groupBy(key).agg(count("*").alias(f"{key}_length")))

    query_lengths, match_lengths = run_concurrently(
        lambda: count_features(queries, "query_id"),
        lambda: count_features(matches, "match_id"),
    )
    sized_pairs = pairs.join(query_lengths, "query_id").join(match_lengths, "match_id")
    left = queries.select("query_id", "feature", col("weight").alias("left"))
    right = matches.select("match_id", "feature", col("weight").alias("right"))
    query_is_shorter = col("query_id_length") <= col("match_id_length")
    by_query = (
        sized_pairs.filter(query_is_shorter)
        .join(left, "query_id")
        .join(right, ["match_id", "feature"])
    )
    by_match = (
        sized_pairs.filter(~query_is_shorter)
        .join(right, "match_id")
        .join(left, ["query_id", "feature"])
    )
    product = (col("left") * col("right")).alias("product")
    return by_query.unionByName(by_match).select(*MATCH, "feature", product)


def dot_products(pairs: DataFrame, queries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute the dot product (``score``) and ``shared`` feature count of distinct ``pairs``.

    Pairs with no shared features are omitted.
    """
    if pair_scan.has_many_pairs(pairs):
        return pair_scan.sum_products(pairs, queries, matches)
    return (
        find_shared_features(pairs, queries, matches)
        .groupBy(*MATCH)
        .agg(F.sum("product").alias("score"), count("*").alias("shared"))
    )


def with_similarity(rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add ``similarity``, keeping only rows whose ``query_id`` and ``match_id`` share a feature."""
    pairs = materialize(rows.select(*MATCH).distinct())
    scored = dot_products(
        pairs, vectors.withColumnRenamed("match_id", "query_id"), vectors
    )
    return rows.join(
        materialize(scored.select(*MATCH, col("score").alias("similarity"))), MATCH
    )


def find_similar_pairs(vectors: DataFrame, min_score: float) -> DataFrame:
    """Find all pairs of unit ``vectors`` with a ``score`` of at least ``min_score``, lower id first.

    Uses prefix filtering (Bayardo et al. 2007). With features ordered rarest first, an entry's
    suffix norm (``reach``) is the norm of its vector from that entry on. A pair's score is at most
    the product of the suffix norms at its first shared feature, so only entries whose product can
    meet the threshold are joined, and each candidate pair is scored once.
    """
    threshold = min_score - 2 / SCORE_SCALE
    suffix_norm = col("reach")
    suffix_window = Window.partitionBy("match_id").orderBy(desc("count"), "feature")
    prefixes = materialize(
        vectors.join(materialize(vectors.groupBy("feature").count()), "feature")
        .withColumn(
            "reach", sqrt(F.sum(col("weight") * col("weight")).over(suffix_window))
        )
        .filter(suffix_norm >= threshold)
        .select(
            "match_id",
            "feature",
            suffix_norm,
            floor(suffix_norm * NUM_LEVELS).alias("grade"),
        )
    )
    posting_keys = ["feature", "grade"]
    n_salts = ceil(count("*") / ENTRIES_PER_SALT_BUCKET).alias("n")
    salt_counts = materialize(prefixes.groupBy(*posting_keys).agg(n_salts))
    salted_matches = prefixes.join(salt_counts, posting_keys).withColumn(
        "lane", pmod(xxhash64("match_id"), "n")
    )
    replicated_queries = (
        prefixes.filter(suffix_norm * suffix_norm >= threshold)
        .withColumn(
            "grade",
            explode(sequence(floor(threshold / suffix_norm * NUM_LEVELS), "grade")),
        )
        .join(salt_counts, posting_keys)
        .withColumn("lane", explode(sequence(lit(0), col("n") - 1)))
        .select(
            *posting_keys,
            "lane",
            col("match_id").alias("query_id"),
            suffix_norm.alias("own_reach"),
        )
    )
    query_suffix_norm = col("own_reach")
    query_ranks_first = (query_suffix_norm > suffix_norm) | (
        (query_suffix_norm == suffix_norm) & (col("query_id") < col("match_id"))
    )
    candidate_pairs = materialize(
        replicated_queries.join(salted_matches, [*posting_keys, "lane"])
        .filter(query_ranks_first & (query_suffix_norm * suffix_norm >= threshold))
        .select(least(*MATCH), greatest(*MATCH))
        .toDF(*MATCH)
        .distinct()
    )
    scored = dot_products(
        candidate_pairs, vectors.withColumnRenamed("match_id", "query_id"), vectors
    )
    return scored.filter(quantize_score("score") >= quantize_score(lit(min_score)))
