"""The neighbour model and the ratings, seen as graphs."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from matinee.functions.ratings import USER_MOVIE_KEY
from matinee.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
    run_concurrently,
)

# The iterations that are planned as one query.
STEPS_PER_PLAN = 5
# After so many passes of peeling, a long chain is suspected.
PASSES_BEFORE_SHORTCUT = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected ``edges`` (two columns) but the roots.

    A component's root is its lowest node. In each pass every node takes its lowest neighbour as
    its parent and then skips to its grandparent, while the other edges move to the parents of
    their ends (Liu and Tarjan 2019). Paths halve in length, and the edges never grow in number.
    """

    def downhill(*ends: Column | str) -> list[Column]:
        return [greatest(*ends).alias("node"), least(*ends).alias("root")]

    is_edge = col("node") != col("root")
    edges = materialize(edges.select(*downhill(*edges.columns)).filter(is_edge))
    while True:
        parents = materialize(
            edges.filter(is_edge).groupBy("node").agg(F.min("root").alias("parent"))
        )
        to_parent = col("root") == col("parent")
        near_end = when(to_parent, col("node")).otherwise(col("parent"))
        moved, counts = materialize_with_metrics(
            edges.filter(is_edge)
            .join(parents, "node")
            .join(parents.toDF("root", "above"), "root", "left")
            .select(
                *downhill(near_end, coalesce("above", "root")),
                (~to_parent | col("above").isNotNull()).alias("moved"),
            ),
            moved=count_if("moved"),
        )
        if not counts["moved"]:
            release(edges, moved)
            return parents.toDF("node", "root")
        release(edges, parents)
        edges = moved


def find_movie_families(links: DataFrame, closest: int) -> DataFrame:
    """``movie_id, family_id, family_size``, linking movies among each other's ``closest``."""
    ends = (
        least("movie_id", "neighbor_id").alias("low"),
        greatest("movie_id", "neighbor_id").alias("high"),
    )
    votes = links.filter(col("rank").between(2, closest + 1)).groupBy(*ends).count()
    roots = connected_components(votes.filter(col("count") == 2).drop("count")).toDF(
        "movie_id", "root"
    )
    members = (
        links.filter(col("rank") == 1)
        .join(roots, "movie_id", "left")
        .select("movie_id", coalesce("root", "movie_id").alias("family_id"))
    )
    sizes = materialize(
        members.groupBy("family_id").agg(F.count("*").alias("family_size"))
    )
    return members.join(sizes, "family_id").select(
        "movie_id", "family_id", "family_size"
    )


def pagerank(links: DataFrame, damping: float, iterations: int) -> DataFrame:
    """``movie_id, score, n_incoming``: PageRank with the links weighted by similarity."""
    is_outgoing = col("movie_id") != col("neighbor_id")
    nodes, totals = materialize_with_metrics(
        links.groupBy("movie_id").agg(
            F.sum(when(is_outgoing, col("similarity"))).alias("outgoing")
        ),
        n=F.count("*"),
        isolated=count_if(col("outgoing").isNull()),
    )
    # A self link passes nothing on, but keeps a movie that nobody lists in the table of scores.
    share = when(is_outgoing, col("similarity") / col("outgoing")).otherwise(0.0)
    edges = materialize(
        links.join(nodes, "movie_id").select(
            "movie_id", "neighbor_id", share.alias("share")
        )
    )

    n = max(totals["n"], 1)
    base = 1 / n
    scores = stored = nodes.select("movie_id", lit(base).alias("score"))
    for step in range(1, iterations + 1):
        # Similarity is symmetric, so a movie that lists nobody is listed by nobody and holds the
        # base score. What these movies spread over all others is therefore known without a job.
        base = (1 - damping + damping * totals["isolated"] * base) / n
        scores = (
            edges.join(scores, "movie_id")
            .groupBy(col("neighbor_id").alias("movie_id"))
            .agg((base + damping * F.sum(col("score") * col("share"))).alias("score"))
        )
        if step % STEPS_PER_PLAN == 0:
            scores = materialize(scores)
            release(stored)
            stored = scores
    incoming = edges.groupBy(col("neighbor_id").alias("movie_id")).agg(
        (F.count("*") - 1).alias("n_incoming")
    )
    return scores.join(incoming, "movie_id")


def k_core(cells: DataFrame, min_cells: int) -> DataFrame:
    """The largest set of cells in which every user and every movie has at least ``min_cells``."""
    columns, superseded = cells.columns, ()
    for passes in count(1):
        sparse = run_concurrently(
            *[
                lambda side=side: _find_low_degree_nodes(cells, side, min_cells)
                for side in USER_MOVIE_KEY
            ]
        )
        if not any(n_found for _, n_found in sparse):
            return cells
        if passes % PASSES_BEFORE_SHORTCUT == 0:
            cells = _prune_chains(cells, min_cells)
        for side, (ids, n_found) in zip(USER_MOVIE_KEY, sparse):
            cells = cells.join(ids, side, "anti") if n_found else cells
        cells = materialize(cells.select(*columns))
        release(*superseded, *[ids for ids, _ in sparse])
        superseded = (cells,)


def _prune_chains(cells: DataFrame, min_cells: int) -> DataFrame:
    """Drop at once the chains that peeling would take apart one link per pass.

    Whoever has no cell to spare falls with any neighbour. So a connected set of such users and
    movies falls as a whole if one of them is already short.
    """
    nodes = {
        side: struct(lit(side).alias("side"), col(side).alias("id"))
        for side in USER_MOVIE_KEY
    }
    users, movies = (
        _find_low_degree_nodes(cells, side, min_cells + 1)[0] for side in USER_MOVIE_KEY
    )
    tight = materialize(
        cells.join(users.withColumnRenamed("count", "other_count"), "user_id")
        .join(movies, "movie_id")
        .select(
            nodes["user_id"].alias("node"),
            nodes["movie_id"].alias("other"),
            (least("count", "other_count") < min_cells).alias("short"),
        )
    )
    # Movie nodes sort before user nodes, so every user in a component has a row here.
    roots = connected_components(tight.drop("short"))
    falling = materialize(
        tight.filter("short").join(roots, "node").select("root").distinct()
    )
    fallen = roots.join(falling, "root", "semi").select("node.*")
    for side in USER_MOVIE_KEY:
        cells = cells.join(
            fallen.filter(col("side") == side).select(col("id").alias(side)),
            side,
            "anti",
        )
    return cells


def _find_low_degree_nodes(
    cells: DataFrame, side: str, limit: int
) -> tuple[DataFrame, int]:
    return materialize_with_count(
        cells.groupBy(side).count().filter(col("count") < limit)
    )
