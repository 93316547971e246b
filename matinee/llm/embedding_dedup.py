"""Find near-duplicate embeddings with an exact range join on angular distance.

Each label's vectors are partitioned into Voronoi cells: a vector's home cell is that of its nearest
pivot. By the triangle inequality, a vector with a neighbor in another cell is at most twice the
threshold angle further from that cell's pivot than from its own, so it is replicated only to such
cells. Cells are then joined independently, large ones in tiles, and every link is found exactly
once.

Cell and tile assignments carry ids, and each vector is shuffled once to each of its tiles.

Identical vectors are deduplicated before the join. Vectors within half the threshold angle of their
pivot form the cell's core. They all link with each other, so their links are counted without
pairwise comparisons.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from matinee.llm.arrays import flatten_lists
from matinee.llm.groups import (
    LINK_COUNTS_SCHEMA,
    summarize_links,
    with_components,
    with_link_counts,
)
from matinee.llm.lookups import look_up
from matinee.llm.tiles import (
    hash_to_block,
    explode_blocks,
    replicate_to_tiles,
    apply_per_tile,
)
from matinee.scratch import materialize_and_clean_up, materialize

# Sample about one pivot per CELL_ROWS vectors of a label, capped so the pivots fit in one task.
# Cells that grow larger because of the cap are just split into more tiles.
CELL_ROWS = 8192
MAX_PIVOTS = 1024
BLOCK_ROWS = 4096
ROWS_AT_ONCE = 512
# Smaller cores are merged into the rim: their extra tiles cost more than the comparisons they save.
MIN_CORE_ROWS = 256
# Tolerance in radians, larger than any rounding error in an angle. It can only add comparisons.
SLACK = 1e-6

CORE, RIM, VISITOR = range(3)
# For each role, the roles it is compared with.
MEETS = [[RIM, VISITOR], [CORE, RIM, VISITOR], [CORE, RIM]]


def group_near_embeddings(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """Link same-label rows (vec_id, embedding, label) with cosine similarity >= ``min_cosine``.

    Adds ``n_links``, the number of other rows linked directly; ``component_id``, the smallest id in
    the connected component; and ``kept``, whether that is the row's own id. Existing columns with
    these names are replaced.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null
    or non-finite element. Vectors of different lengths never link. Duplicate rows link with each
    other and get the same result. A null id is the smallest only if there is no other id.
    Empty input gives empty output.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must lie above 0 and at most at 1.")
    vector = col("embedding").cast("array<double>")
    is_valid = (
        col("label").isNotNull()
        & forall(vector, lambda x: F.abs(x) < math.inf)
        & exists(vector, lambda x: x != 0)
    )
    # Shuffle single-precision vectors as they are and upcast them only for comparison.
    is_float32 = ("embedding", "array<float>") in vectors.dtypes
    fingerprint = array(*[xxhash64(lit(seed), "label", vector) for seed in range(2)])
    points = vectors.filter(is_valid).select(
        "vec_id",
        fingerprint.alias("identity"),
        xxhash64("label", size(vector)).alias("space"),
        (col("embedding") if is_float32 else vector).alias("vector"),
    )
    groups = materialize_and_clean_up(
        vectors.sparkSession, lambda: _group_distinct_vectors(points, min_cosine)
    )

    join_key = when(is_valid, fingerprint)
    joined, lookup_col = look_up(
        vectors, join_key, groups, "identity", salt=col("vec_id")
    )
    component_id = coalesce(f"{lookup_col}.component_id", "vec_id")
    return joined.withColumns(
        {
            "n_links": coalesce(f"{lookup_col}.n_links", lit(0)),
            "component_id": component_id,
            "kept": col("vec_id").eqNullSafe(component_id),
        }
    ).drop(lookup_col)


def _group_distinct_vectors(points: DataFrame, min_cosine: float) -> DataFrame:
    """Return ``identity, copies, n_links, component_id`` for each distinct vector."""
    nodes = materialize(
        points.groupBy("identity", "space", "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    assignments = materialize(_assign_cells(nodes, math.acos(min_cosine)))
    group_sizes = materialize(
        assignments.groupBy("group").agg(
            ceil(count("*") / BLOCK_ROWS).alias("n_blocks"),
            F.sum("copies").alias("crowd"),
        )
    )
    assignments = assignments.join(group_sizes, "group")

    roles_to_compare = array(*map(lit, MEETS))[col("group.role")]
    pairings = (
        assignments.withColumn("role", explode(roles_to_compare))
        .withColumn("other_group", _group_key(col("group.pivot"), col("role")))
        .join(
            group_sizes.drop("crowd").toDF("other_group", "other_blocks"), "other_group"
        )
        .drop("role", "crowd")
    )
    tiles = replicate_to_tiles(pairings, "node").join(
        nodes.select("node", "vector").hint("merge"), "node"
    )
    tile_links = apply_per_tile(
        tiles, partial(_join_tile, min_cosine=min_cosine), LINK_COUNTS_SCHEMA
    )
    core_links = assignments.filter(col("group.role") == CORE).select(
        "node", "group.pivot", col("crowd") - col("copies")
    )
    links = materialize(tile_links.union(core_links))
    components = with_components(
        nodes.drop("space", "vector"), links.select("node", "root")
    )
    return with_link_counts(components, links).select(
        "identity", "copies", "n_links", "component_id"
    )


def _group_key(pivot: Column, role: Column) -> Column:
    return struct(pivot.alias("pivot"), role.alias("role"))


def _assign_cells(nodes: DataFrame, radius: float) -> DataFrame:
    """Assign each node a ``group`` (pivot, role) in its home cell and any it is replicated to.

    The role is `CORE` or `RIM` in the home cell, and `VISITOR` for replicas in other cells.
    """
    space_stats = materialize(
        nodes.groupBy("space").agg(
            count("*").alias("size"), F.min("node").alias("lowest")
        )
    )
    nodes = nodes.join(space_stats, "space").withColumn(
        "n_blocks", ceil(col("size") / BLOCK_ROWS)
    )
    target_pivot_count = least(floor(col("size") / CELL_ROWS), lit(MAX_PIVOTS))
    is_pivot = (col("node") == col("lowest")) | (
        hash_to_block("identity", "size") < target_pivot_count
    )
    pivots = nodes.filter(is_pivot).withColumn("block", explode_blocks("n_blocks"))
    members = nodes.withColumn("block", hash_to_block("node", "n_blocks"))
    blocks = (
        pivots.withColumn("is_pivot", lit(True))
        .union(members.withColumn("is_pivot", lit(False)))
        .select(
            array("space", "block").alias("tile"),
            "is_pivot",
            "node",
            "copies",
            "vector",
        )
    )
    schema = "node bigint, copies bigint, pivot bigint, role int"
    assignments = materialize(
        apply_per_tile(blocks, partial(_assign_block_to_cells, radius=radius), schema)
    )
    in_core = col("role") == CORE
    large_cores = (
        assignments.filter(in_core)
        .groupBy("pivot")
        .count()
        .filter(col("count") >= MIN_CORE_ROWS)
    )
    role = when(in_core & col("count").isNull(), RIM).otherwise(col("role"))
    return assignments.join(large_cores, "pivot", "left").select(
        "node", "copies", _group_key(col("pivot"), role).alias("group")
    )


def _assign_block_to_cells(block: pa.Table, radius: float) -> pa.Table:
    block = block.sort_by("node")
    vectors = _to_scaled_matrix(block)
    is_pivot = block["is_pivot"].to_numpy()
    pivots = np.flatnonzero(is_pivot)
    members = np.flatnonzero(~is_pivot)
    # Drop pivots that link with an earlier one, so a dense cluster stays in a single cell.
    pivot_angles = _pairwise_angles(vectors[pivots], vectors[pivots])
    is_distinct = ~np.tril(pivot_angles <= radius + SLACK, -1).any(axis=1)
    pivots = pivots[is_distinct]
    pivot_angles = pivot_angles[np.ix_(is_distinct, is_distinct)]

    angles = _pairwise_angles(vectors[members], vectors[pivots])
    home_cell = angles.argmin(axis=1)
    home_angle = angles.min(axis=1, keepdims=True)
    in_range = angles - home_angle <= 2 * radius + SLACK
    # Tighten the bound: a neighbor in another cell lies beyond the hyperplane bisecting the pivots.
    chords = 2 * np.sin(pivot_angles[home_cell] / 2)
    in_range &= np.cos(home_angle) - np.cos(angles) <= chords * math.sin(radius) + SLACK
    # Replicate in only one direction per pair of cells; each receives from about half of the rest.
    cell_offset = np.arange(len(pivots)) - home_cell[:, None]
    rows, cells = np.nonzero(
        (cell_offset == 0) | in_range & ((cell_offset > 0) == (cell_offset % 2 == 0))
    )

    home_roles = np.where(home_angle[rows, 0] < radius / 2 - SLACK, CORE, RIM)
    roles = np.where(cells == home_cell[rows], home_roles, VISITOR)
    return (
        block.select(["node", "copies"])
        .take(members[rows])
        .append_column("pivot", block["node"].take(pivots[cells]))
        .append_column("role", pa.array(roles, pa.int32()))
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked vector's link count and lowest reachable node within the tile."""
    tile = tile.sort_by("node")
    vectors = _to_scaled_matrix(tile)
    side = tile["side"].to_numpy()
    left, right = side <= 0, side >= 0
    left_chunks = np.array_split(vectors[left], left.sum() // ROWS_AT_ONCE + 1)
    right_vectors = vectors[right]
    is_similar = np.vstack(
        [_pairwise_cosines(chunk, right_vectors) >= min_cosine for chunk in left_chunks]
    )
    if not side.any():
        is_similar = np.triu(is_similar, 1)
    left_matched = is_similar.any(axis=1)
    right_matched = is_similar.any(axis=0)
    left[side <= 0], right[side >= 0] = left_matched, right_matched

    has_link = left | right
    nodes, copies = (tile[name].to_numpy()[has_link] for name in ("node", "copies"))
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[np.ix_(left[has_link], right[has_link])] = is_similar[
        np.ix_(left_matched, right_matched)
    ]
    return summarize_links(nodes, copies, adjacency)


def _pairwise_angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(_pairwise_cosines(a, b).clip(-1, 1))


def _pairwise_cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a @ b.T / np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1)))


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Stack the vectors, scaled by powers of two to avoid overflow and underflow when squared."""
    matrix = flatten_lists(rows["vector"])[0].reshape(len(rows), -1).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
