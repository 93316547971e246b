"""Group near duplicates into connected components, first within each task and then globally."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from matinee.operators.graph import connected_components
from matinee.scratch import materialize

# Per-tile output: each node's lowest reachable node and link count within that tile.
LINK_COUNTS_SCHEMA = "node bigint, root bigint, n_links bigint"


def find_local_roots(
    n_rows: int, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the lowest row index in each row's connected component.

    ``is_linked(row, candidates)`` returns a mask of the row's neighbors. Only unvisited rows are
    passed as candidates, so a cluster of duplicates takes about one comparison per row.
    """
    roots = np.arange(n_rows)
    unvisited = np.arange(n_rows)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbor = is_linked(frontier.pop(), unvisited)
            neighbors = unvisited[is_neighbor]
            unvisited = unvisited[~is_neighbor]
            roots[neighbors] = root
            frontier.extend(neighbors)
    return roots


def summarize_links(
    nodes: np.ndarray, copies: np.ndarray, adjacency: np.ndarray
) -> pa.Table:
    """Build a `LINK_COUNTS_SCHEMA` table from an adjacency matrix that records each link once.

    Each node represents ``copies`` rows.
    """
    adjacency = adjacency | adjacency.T
    roots = find_local_roots(
        len(nodes), lambda row, candidates: adjacency[row, candidates]
    )
    n_links = np.einsum("ij,j->i", adjacency, copies)
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links})


def with_link_counts(nodes: DataFrame, tile_counts: DataFrame) -> DataFrame:
    """Add ``n_links``: a node's link count summed over all tiles, plus its other ``copies``."""
    totals = tile_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    return nodes.join(totals, "node", "left").withColumn("n_links", n_links)


def with_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in the connected component of each ``node``.

    ``is_first`` is true for exactly one node per component, whose ``first_id`` is that id.
    """
    roots = connected_components(links)
    nodes_with_roots = materialize(
        nodes.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    sort_key = struct(col("first_id").isNull().alias("no_id"), "first_id", "node")
    representatives = materialize(
        nodes_with_roots.groupBy("root").agg(F.min(sort_key).alias("first"))
    )
    return nodes_with_roots.join(representatives, "root").select(
        *nodes.columns,
        col("first.first_id").alias("component_id"),
        (col("first.node") == col("node")).alias("is_first"),
    )
