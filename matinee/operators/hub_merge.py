"""Top-k weighted vote sums over hub features, using the threshold algorithm (Fagin et al. 2001).

Each hub's posting list is sorted once and shared by all queries with that feature. A query reads
the first page of each of its hubs and looks up those matches in its other hubs. The weighted sum of
the next unread entries is an upper bound on the score of any unseen match. Queries whose top k
exceed that threshold are complete; the rest keep their current top k and read the next page, which
is twice as large.

Ties are broken by the lower id. A query whose k-th score equals its threshold therefore also scans
its hubs in id order, and is complete once every unseen match would lose the tie-break.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, least, lit, sequence

from matinee.functions.scores import quantize_score
from matinee.operators.block_join import drop_excluded_pairs
from matinee.operators.ranking import number_rows, top_k
from matinee.operators.sparse import MATCH
from matinee.scratch import materialize, materialize_with_count, run_concurrently

# Size of the first page, as a multiple of the query's k.
FIRST_PAGE = 2


def sum_votes(votes: DataFrame, *keys: str) -> DataFrame:
    """Sum ``voice * weight`` grouped by ``keys``, with the number of terms as ``shared``."""
    aggs = [
        F.sum(col("voice") * col("weight")).alias("weight"),
        count("*").alias("shared"),
    ]
    aggs += [F.sum("mass").alias("mass")] if "mass" in votes.columns else []
    return votes.groupBy(*keys).agg(*aggs)


def merge_hubs(
    query_hubs: DataFrame,
    entries: DataFrame,
    non_hub_votes: DataFrame,
    queries: DataFrame,
    longest: int,
) -> DataFrame:
    """Return the top ``k`` sums per query with a hub: ``query_id, match_id, k, weight, shared``.

    ``query_hubs`` has each query's weight (``voice``) per hub, ``entries`` the hubs' posting lists,
    and ``non_hub_votes`` the votes from the queries' other features. ``queries`` supplies the
    exclusions, and ``longest`` is an upper bound on ``k``.
    """
    postings = _index_by_weight_and_id(entries)
    hub_sizes = postings.filter(col("place") == 1).select("feature", "group_size")
    cursors = query_hubs.join(hub_sizes, "feature").withColumn("is_tied", lit(False))
    non_hub_votes = drop_excluded_pairs(non_hub_votes, queries)
    start = 0
    end = FIRST_PAGE
    resolved = []
    partial_results = []
    while True:
        candidates = (
            _read_page(cursors, postings, "by_weight", start, end)
            .union(_read_page(cursors.filter("is_tied"), postings, "by_id", 0, end))
            .union(non_hub_votes.select(*MATCH))
        )
        hub_votes = (
            materialize(drop_excluded_pairs(candidates.distinct(), queries))
            .join(cursors.select(query_hubs.columns), "query_id")
            .join(entries, ["feature", "match_id"])
        )
        sums = sum_votes(hub_votes.unionByName(non_hub_votes), *MATCH, "k")
        # A match seen again on a later page lacks its non-hub votes, so keep the earlier sum.
        merged = (
            reduce(DataFrame.unionByName, partial_results, sums)
            .groupBy(*MATCH, "k")
            .agg(F.max("weight").alias("weight"), F.max("shared").alias("shared"))
        )
        best = materialize(
            top_k(merged, ["query_id"], "weight", "match_id", longest).filter(
                "rank <= k"
            )
        )
        unresolved = _unresolved_queries(cursors, postings, best, end)
        cursors, n_open = materialize_with_count(
            cursors.drop("is_tied").join(unresolved, "query_id")
        )
        resolved.append(best.drop("rank").join(cursors, "query_id", "anti"))
        if not n_open:
            return reduce(DataFrame.union, resolved)
        partial_results = [best.drop("rank").join(cursors, "query_id", "semi")]
        start = end
        end = 2 * end + FIRST_PAGE
        non_hub_votes = non_hub_votes.limit(0)


def _index_by_weight_and_id(entries: DataFrame) -> DataFrame:
    """Index each hub by ``place``: the ``by_weight`` match, its weight, and the ``by_id`` match."""
    by_weight, by_id = run_concurrently(
        lambda: number_rows(entries, ["feature"], [desc("weight"), "match_id"]),
        lambda: number_rows(
            entries.select("feature", "match_id"), ["feature"], ["match_id"]
        ),
    )
    return materialize(
        by_weight.withColumnRenamed("match_id", "by_weight").join(
            by_id.select("feature", "place", col("match_id").alias("by_id")),
            ["feature", "place"],
        )
    )


def _scan_depth(multiplier: int) -> Column:
    return col("k").cast("bigint") * multiplier


def _read_page(
    cursors: DataFrame, postings: DataFrame, order: str, start: int, end: int
) -> DataFrame:
    """Return ``query_id, match_id`` for one page of each query's hub posting lists."""
    first = _scan_depth(start) + 1
    last = least(_scan_depth(end), "group_size")
    positions = cursors.filter(first <= last).withColumn(
        "place", explode(sequence(first, last))
    )
    return (
        positions.join(postings, ["feature", "place"])
        .select("query_id", order)
        .toDF(*MATCH)
    )


def _unresolved_queries(
    cursors: DataFrame, postings: DataFrame, best: DataFrame, end: int
) -> DataFrame:
    """Return ``query_id, is_tied`` for queries whose top k an unread entry could still change."""
    # The margin allows for floating-point error from a different summation order.
    threshold = quantize_score(F.sum(col("voice") * col("weight")) * (1 + 1e-14))
    unread_bounds = (
        cursors.withColumn("place", _scan_depth(end) + 1)
        .join(postings, ["feature", "place"])
        .groupBy("query_id", "is_tied")
        .agg(threshold.alias("threshold"), F.min("by_id").alias("lowest_id"))
    )
    kth_matches = best.filter("rank = k").select(
        *MATCH, quantize_score("weight").alias("bar")
    )
    is_tied = col("threshold").eqNullSafe(col("bar"))
    wins_tiebreak = col("is_tied") & (col("match_id") < col("lowest_id"))
    is_resolved = (col("threshold") < col("bar")) | (is_tied & wins_tiebreak)
    return (
        unread_bounds.join(kth_matches, "query_id", "left")
        .filter(~is_resolved.eqNullSafe(True))
        .select("query_id", is_tied.alias("is_tied"))
    )
