"""Group near-duplicate texts with an exact Jaccard similarity join on word shingles.

Shingle sets are compared in tiles, banded by set size. Within a tile, each set gets a hashed bitmap
whose popcounts give an upper bound on the overlap of two sets. Sorted arrays are intersected only
for the candidate pairs that pass this filter.

Tiles are built in two passes, and only from sets with overlapping prefixes (see `shingles`). First,
each set is assigned a leader, the lowest node that shares one of its prefix shingles, and each
block of followers is compared with its leader. This resolves a large cluster of near-duplicates in
linear time. Second, all remaining bands that share a prefix shingle are compared. A pair is skipped
only if it cannot be similar or is already connected, so the groups match an all-pairs comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from matinee.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from matinee.llm.columns import digest, unique_column_name
from matinee.llm.groups import (
    LINK_COUNTS_SCHEMA,
    find_local_roots,
    summarize_links,
    with_components,
    with_link_counts,
)
from matinee.llm.lookups import look_up
from matinee.llm.shingles import shingle_sets
from matinee.llm.tiles import (
    hash_to_block,
    explode_blocks,
    replicate_to_tiles,
    apply_per_tile,
)
from matinee.scratch import (
    materialize_and_clean_up,
    materialize,
    materialize_with_metrics,
)

# Set sizes within a band differ by less than this factor.
BAND_RATIO = 2.0
# Approximate upper limits on the number of sets and shingles per block.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 20
MIN_BLOCK_SETS = 32
BITS_PER_SHINGLE = 8


def group_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 75, count_links: bool = False
) -> DataFrame:
    """Link rows (doc_id, text) whose shingle Jaccard similarity is at least ``min_percent``.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A shingle is ``width``
    consecutive words, or the entire text if it is shorter, and is identified by a 64-bit hash. Adds
    ``n_shingles`` and ``component_id`` (the smallest id in the connected component), overwriting
    existing columns with those names. With ``count_links``, also adds ``n_links``, the number of
    other directly linked rows, which requires comparing all pairs in a near-duplicate cluster.

    Texts that are null or have no words are never linked. Texts are not truncated, and the
    threshold is inclusive. Grouping depends only on the text, so duplicate rows get the same
    result. A null id is used as ``component_id`` only if the component has no other id. Empty input
    returns an empty DataFrame.
    """
    groups = _group_distinct_texts(docs, width, min_percent, count_links).drop(
        "first_id", "is_first"
    )
    joined, group_col = look_up(
        docs, digest(col("text")), groups, "digest", salt=col("doc_id")
    )
    group = col(group_col)
    has_words = group["size"] > 0
    output_cols = {
        "n_shingles": group["size"],
        "component_id": when(has_words, group["component_id"]).otherwise(col("doc_id")),
    }
    if count_links:
        output_cols["n_links"] = when(has_words, group["n_links"]).otherwise(0)
    return joined.withColumns(output_cols).drop(group_col)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 75
) -> DataFrame:
    """Keep one unmodified row, with the smallest id, from each `group_near_duplicates` group."""
    canonical = _group_distinct_texts(docs, width, min_percent).filter("is_first")
    *join_keys, is_first_col = (
        unique_column_name(docs, name) for name in ("digest", "id", "is_first")
    )
    canonical = canonical.select("digest", xxhash64("first_id"), "is_first").toDF(
        *join_keys, is_first_col
    )
    has_words = coalesce(col("text").rlike(r"[^\x20\x09-\x0D]"), lit(False))
    # Include the id in the key so that duplicates of one text are not shuffled to a single task.
    return (
        docs.withColumns(
            dict(zip(join_keys, [digest(col("text")), xxhash64("doc_id")]))
        )
        .dropDuplicates(join_keys)
        .join(canonical, join_keys, "left")
        .filter(col(is_first_col) | ~has_words)
        .drop(*join_keys, is_first_col)
    )


def _group_distinct_texts(
    docs: DataFrame, width: int, min_percent: int, count_links: bool = False
) -> DataFrame:
    """Return ``digest, size, first_id, copies, component_id, is_first`` for each distinct text."""
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError("width must be at least 1, and min_percent between 1 and 100.")
    text = col("text").cast("string")
    texts = docs.select("doc_id", digest(text).alias("digest"), text.alias("text"))

    def compute_components() -> DataFrame:
        text_stats, metrics = materialize_with_metrics(
            texts.groupBy("digest").agg(
                F.min("doc_id").alias("first_id"),
                count("*").alias("copies"),
                F.max(octet_length("text")).alias("n_bytes"),
            ),
            n_bytes=F.sum("n_bytes"),
        )
        sets = materialize(
            shingle_sets(texts, metrics["n_bytes"] or 0, width, min_percent)
        )
        candidates = sets.filter(size("prefix") > 0)
        nodes = sets.join(text_stats, "digest").select(
            "digest", "node", "size", "first_id", "copies"
        )
        if count_links:
            links = materialize(_link_counts(candidates, text_stats, min_percent))
            nodes = with_link_counts(nodes, links)
        else:
            links = _connecting_links(candidates, min_percent)
        return with_components(nodes, links.select("node", "root")).drop("node")

    return materialize_and_clean_up(docs.sparkSession, compute_components)


def _connecting_links(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return enough ``node, root`` links to connect all similar sets."""

    def connect_tiles(tiles: DataFrame) -> DataFrame:
        node_shingles = sets.select("node", "shingles")
        return _compare_tiles(
            tiles, node_shingles, min_percent, _Tile.connect, "node bigint, root bigint"
        )

    postings = _prefix_postings(sets, min_percent)
    followers = _assign_leaders(postings)
    leader_links = materialize(connect_tiles(_leader_tiles(followers)))
    is_connected_to_leader = coalesce("root", "node") == col("group.leader")
    members = materialize(
        followers.join(leader_links, "node", "left").select(
            "node",
            "size",
            col("group").withField("settled", is_connected_to_leader).alias("group"),
        )
    )
    return leader_links.union(connect_tiles(_remaining_tiles(members, postings)))


def _link_counts(
    sets: DataFrame, copy_counts: DataFrame, min_percent: int
) -> DataFrame:
    """Return `LINK_COUNTS_SCHEMA` rows for all tiles, with no leader pass so no link is missed."""
    postings = _prefix_postings(sets, min_percent)
    unsettled_group = col("group").withField("settled", lit(False))
    tiles = _remaining_tiles(
        _assign_leaders(postings).withColumn("group", unsettled_group), postings
    )
    node_shingles = sets.join(copy_counts, "digest").select(
        "node", "shingles", "copies"
    )
    return _compare_tiles(
        tiles, node_shingles, min_percent, _Tile.count_links, LINK_COUNTS_SCHEMA
    )


def _prefix_postings(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return a ``node, size, shingle, reach`` posting for each prefix shingle.

    Two sets can overlap only from their first common shingle onward. This gives a positional
    filter: ``reach`` is the maximum size of a similar set if this is their first common shingle.
    """
    n_remaining = col("size") - col("n_unique") - col("place")
    max_match_size = floor(n_remaining * (100 + min_percent) / min_percent) - col(
        "size"
    )
    return sets.select("*", posexplode("prefix").alias("place", "shingle")).select(
        "node", "size", "shingle", max_match_size.alias("reach")
    )


def _assign_leaders(postings: DataFrame) -> DataFrame:
    """Return ``node, size, group`` (leader, band) for sets whose prefix overlaps another set's."""
    leaders = materialize(
        postings.groupBy("shingle")
        .agg(F.min("node").alias("leader"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    band = floor(log(BAND_RATIO, "size")).alias("band")
    return materialize(
        postings.join(leaders, "shingle")
        .groupBy("node", "size")
        .agg(struct(F.min("leader").alias("leader"), band).alias("group"))
    )


def _block_counts(members: DataFrame) -> DataFrame:
    """Return each group's block count. Small inputs get smaller blocks to use all partitions."""
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets_per_block = min(
        max(members.count() / n_partitions, MIN_BLOCK_SETS), BLOCK_SETS
    )
    blocks_needed = greatest(
        count("*") / sets_per_block, F.sum("size") / BLOCK_SHINGLES
    )
    return materialize(
        members.groupBy("group").agg(ceil(blocks_needed).alias("n_blocks"))
    )


def _leader_tiles(followers: DataFrame) -> DataFrame:
    """Build one tile per block of followers, replicating the leader into each."""
    block_counts = _block_counts(followers)
    leader = col("group.leader")
    follower_blocks = (
        followers.filter(col("node") != leader)
        .join(block_counts, "group")
        .select("group", "node", hash_to_block("node", "n_blocks").alias("block"))
    )
    return follower_blocks.union(
        block_counts.select("group", leader, explode_blocks("n_blocks"))
    ).select(
        struct("group", "block").cast("string").alias("tile"),
        lit(0).alias("side"),
        "node",
    )


def _remaining_tiles(members: DataFrame, postings: DataFrame) -> DataFrame:
    """Build tiles pairing each set with groups that may contain a match not yet connected to it."""
    postings = materialize(postings.join(members.drop("size"), "node"))
    shingle_stats = materialize(
        postings.groupBy("shingle", col("group").alias("other_group")).agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            count("*").alias("n_holders"),
        )
    )
    group = col("group")
    other = col("other_group")
    is_connected = (
        group["settled"] & other["settled"] & (group["leader"] == other["leader"])
    )
    is_self_match = (group == other) & (col("n_holders") == 1)
    sizes_compatible = (col("least_size") <= col("reach")) & (
        col("size") <= col("most_reach")
    )
    block_counts = _block_counts(members)
    candidates = (
        postings.join(shingle_stats, "shingle")
        .filter(sizes_compatible & ~is_connected & ~is_self_match)
        .select("node", "group", "other_group")
        .distinct()
        .join(block_counts, "group")
        .join(block_counts.toDF("other_group", "other_blocks"), "other_group")
    )
    return replicate_to_tiles(candidates, "node")


def _compare_tiles(
    tiles: DataFrame,
    node_shingles: DataFrame,
    min_percent: int,
    compare_fn: Callable[[_Tile], pa.Table],
    schema: str,
) -> DataFrame:
    tile_rows = tiles.select("tile", "side", "node").join(node_shingles, "node")
    return apply_per_tile(
        tile_rows, lambda rows: compare_fn(_Tile(rows, min_percent)), schema
    )


class _Tile:
    """The shingle sets of one tile and their bitmaps, sorted by node."""

    def __init__(self, rows: pa.Table, min_percent: int):
        self.rows = rows.sort_by("node")
        self.min_percent = min_percent
        self.nodes, self.sides = (
            self.rows[name].to_numpy() for name in ("node", "side")
        )
        self.shingles, self.offsets = flatten_lists(self.rows["shingles"])
        self.sizes = np.diff(self.offsets)

        n_bits = 64 * math.ceil(BITS_PER_SHINGLE * self.sizes.mean() / 64)
        bits = np.zeros((len(rows), n_bits), bool)
        bits[np.repeat(np.arange(len(rows)), self.sizes), self.shingles % n_bits] = True
        self.bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        self.hidden = self.sizes - _bit_counts(self.bitmaps)

    def connect(self) -> pa.Table:
        """Link each set to the lowest node of its connected component within this tile."""
        roots = self.nodes[find_local_roots(len(self.nodes), self.linked)]
        return pa.table({"node": self.nodes, "root": roots}).filter(self.nodes != roots)

    def count_links(self) -> pa.Table:
        indices = np.arange(len(self.nodes))
        adjacency = np.zeros((len(indices), len(indices)), bool)
        for i in indices:
            adjacency[i, :i] = self.linked(i, indices[:i])
        return summarize_links(self.nodes, self.rows["copies"].to_numpy(), adjacency)

    def linked(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Flag the ``candidates`` similar to ``probe``, by size, bitmap and then exact overlap."""
        sizes, offsets = self.sizes, self.offsets

        def meets_threshold(overlap: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return 100 * overlap >= self.min_percent * (
                sizes[probe] + sizes[rows] - overlap
            )

        rows = candidates[self.sides[candidates] == -self.sides[probe]]
        rows = rows[meets_threshold(np.minimum(sizes[probe], sizes[rows]), rows)]
        # Each common shingle either sets a common bit or collides with another shingle in its set.
        common_bits = _bit_counts(self.bitmaps[rows] & self.bitmaps[probe])
        rows = rows[
            meets_threshold(
                common_bits + np.minimum(self.hidden[probe], self.hidden[rows]), rows
            )
        ]
        is_match = np.zeros(len(sizes), bool)
        if len(rows):
            probe_shingles = self.shingles[offsets[probe] : offsets[probe + 1]]
            other_shingles = self.shingles[concat_ranges(offsets[rows], sizes[rows])]
            is_common = (
                probe_shingles[probe_shingles[:-1].searchsorted(other_shingles)]
                == other_shingles
            )
            is_match[rows] = meets_threshold(
                row_sums(is_common, lengths_to_offsets(sizes[rows])), rows
            )
        return is_match[candidates]


def _bit_counts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
