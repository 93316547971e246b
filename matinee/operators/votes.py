"""Top-k ranking by neighbourhood votes, the scoring step of collaborative filtering.

Each query feature (a rated movie or a similar user) votes for the matches in its posting list. A
hub is a feature with a very long posting list, such as a popular movie that is a neighbour of much
of the catalogue. Expanding that list for every query containing the hub would approach a cross join
of users and movies. Hub votes are therefore computed only for matches that received another vote,
and for enough of the hub's top matches to fill the query's top k.

The block join handles this directly for queries with a single hub of moderate size. Otherwise, vote
sums use the threshold merge in `hub_merge`. Weighted means have no such threshold, so queries with
the same hubs and proportional weights are grouped into equivalence classes, and the hub posting
lists are merged once per class. A discrete rating scale keeps the number of classes small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, least, rint, struct, when

from matinee.functions.scores import SCORE_SCALE
from matinee.operators import block_join
from matinee.operators.block_join import (
    contenders,
    estimate_join_size,
    ranked,
    score_column,
    drop_excluded_pairs,
)
from matinee.operators.block_scan import MatchRule
from matinee.operators.hub_merge import merge_hubs, sum_votes
from matinee.operators.ranking import first_places, number_rows
from matinee.operators.sparse import MATCH, fingerprint
from matinee.scratch import materialize


def most_voted(queries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id, match_id, k, score, shared, rank``.

    Takes the same inputs as ``block_join``, with positive weights and an ``exclude`` column.
    """
    join_size = estimate_join_size(queries, matches)
    slice_size = block_join.BLOCK_ENTRIES / block_join.SLICES_PER_BLOCK
    if join_size.long_entries <= min(join_size.longest_posting, slice_size):
        sums = contenders(queries, matches, join_size, MatchRule())
    else:
        active_queries = queries.filter(col("k") > 0)
        hubs_fit = join_size.long_entries <= slice_size
        sums = _sum_votes_with_hubs(
            active_queries, matches, join_size.longest_list, hubs_fit
        )
    return ranked(sums, join_size, MatchRule())


def _sum_votes_with_hubs(
    queries: DataFrame, matches: DataFrame, longest: int, hubs_fit: bool
) -> DataFrame:
    """Sum votes, handling hub features separately.

    If the hubs fit in a block (``hubs_fit``), votes are expanded into rows only for queries with
    multiple hubs.
    """
    posting_counts = matches.groupBy("feature").count()
    hubs = materialize(posting_counts.filter(col("count") > block_join.MAX_POSTING))
    query_weights = queries.drop("exclude").withColumnRenamed("weight", "voice")
    query_hubs = query_weights.filter(col("voice") > 0).join(hubs, "feature", "semi")
    if hubs_fit:
        query_hubs = query_hubs.join(
            query_hubs.groupBy("query_id").count().filter("count > 1"),
            "query_id",
            "semi",
        )
    query_hubs = materialize(query_hubs)
    hub_postings = materialize(matches.join(hubs, "feature", "semi"))
    non_hub_postings = matches.join(hubs, "feature", "anti")
    block_inputs = materialize(queries.join(query_hubs, "query_id", "anti")), (
        matches if hubs_fit else non_hub_postings
    )

    non_hub_votes = materialize(
        query_weights.join(query_hubs, "query_id", "semi").join(
            non_hub_postings, "feature"
        )
    )
    if "mass" in non_hub_votes.columns:
        known_pairs = non_hub_votes.select(*MATCH).union(
            queries.select("query_id", "exclude")
        )
        hub_candidates = _select_hub_candidates(query_hubs, hub_postings, known_pairs)
        candidates = materialize(
            non_hub_votes.select(*MATCH).union(hub_candidates).distinct()
        )
        hub_votes = candidates.join(query_hubs, "query_id").join(
            hub_postings, ["feature", "match_id"]
        )
        sums = sum_votes(non_hub_votes.unionByName(hub_votes), *MATCH, "k")
        sums = drop_excluded_pairs(sums, queries)
    else:
        sums = merge_hubs(query_hubs, hub_postings, non_hub_votes, queries, longest)
    return sums.unionByName(
        contenders(*block_inputs, estimate_join_size(*block_inputs), MatchRule()).drop(
            "rank", "known_rank"
        )
    )


def _select_hub_candidates(
    query_hubs: DataFrame, entries: DataFrame, known_pairs: DataFrame
) -> DataFrame:
    """Return the pairs that could reach the top k on hub votes alone.

    Selects enough candidates to allow for all ``known_pairs`` being rescored or excluded.
    """
    max_weights = query_hubs.groupBy("query_id").agg(F.max("voice").alias("scale"))
    normalized = query_hubs.join(max_weights, "query_id").withColumn(
        "voice", col("voice") / col("scale")
    )
    hub = struct("feature", *{"mass"} & set(query_hubs.columns))
    classes = materialize(
        normalized.withColumns({"hub": hub, "weight": col("voice")})
        .groupBy("query_id", "k", "scale")
        .agg(fingerprint("hub").alias("class"))
    )
    representatives = classes.groupBy("class").agg(F.min("query_id").alias("query_id"))
    votes = normalized.join(representatives, "query_id").join(entries, "feature")
    scores = sum_votes(votes, "class", "match_id")
    strength = (rint(score_column(scores) * 1e12) / 1e12).alias("strength")
    scores = materialize(scores.select("class", "match_id", strength))
    rankings = materialize(
        number_rows(scores, ["class"], [desc("strength"), "match_id"])
    )

    known_counts = known_pairs.groupBy("query_id").count()
    cutoffs = (
        classes.join(known_counts, "query_id")
        .join(rankings.filter(col("place") == 1).select("class", "group_size"), "class")
        .withColumn("place", least(col("k") + col("count"), "group_size"))
        .join(rankings.select("class", "place", "strength"), ["class", "place"])
        .join(_compute_strength_gaps(scores), ["class", "strength"], "left")
    )
    # Scores are rounded and ties are broken by ID, so keep the full ranking if different
    # strengths at the cutoff could round to the same score.
    may_tie = col("scale") * col("gap") <= 2 / SCORE_SCALE
    depth = when(may_tie, col("group_size")).otherwise(col("place"))
    positions = first_places(
        cutoffs.select("query_id", "class", depth.alias("depth")), col("depth")
    )
    return positions.join(rankings, ["class", "place"]).select(*MATCH)


def _compute_strength_gaps(scores: DataFrame) -> DataFrame:
    """Return ``class, strength`` and the ``gap`` to the nearest other strength in that class."""
    strengths = materialize(
        number_rows(scores.drop("match_id").distinct(), ["class"], ["strength"])
    )
    adjacent = strengths.select(
        "class",
        explode(array(col("place") - 1, col("place") + 1)).alias("place"),
        col("strength").alias("other"),
    )
    return materialize(
        strengths.join(adjacent, ["class", "place"])
        .groupBy("class", "strength")
        .agg(F.min(F.abs(col("strength") - col("other"))).alias("gap"))
    )
