"""Remove duplicate and near-duplicate lines with a deletion-neighbourhood join in pure Spark SQL.

Two lines are within edit distance k if and only if they produce the same variant after applying k
gaps, each deleting zero or one character (Mor and Fraenkel 1982; Bocek, Hunt and Stiller 2007).
Each variant is hashed with its gap positions to form a join key. All lines that share a key are
near-duplicates of each other, so each is paired only with the earliest, regardless of group size.

A line has about twice as many variants as characters, so candidates are pruned first. Deleting
whole blocks (halves, then smaller blocks) produces a few coarse variants, each representing all
deletions within those blocks. A coarse variant that no other line shares cannot produce a match
and is not expanded. This pruning introduces no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    element_at,
    explode,
    floor,
    least,
    left,
    length,
    levenshtein,
    lit,
    posexplode,
    regexp_count,
    reverse,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from matinee.llm.columns import digest, evaluate_once, unique_column_name
from matinee.llm.lookups import look_up, salted_join
from matinee.scratch import (
    materialize_and_clean_up,
    materialize,
    materialize_with_metrics,
    release,
)

# Separator between deleted blocks. Safe because a line never contains a newline.
SEAM = "\n"
# Maximum number of blocks retained when refining a core (the text that may still contain edits).
MOST_BLOCKS = 32


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 16
) -> DataFrame:
    """Remove lines from ``docs`` (doc_id, text) that duplicate an earlier line in the corpus.

    Two lines are duplicates if they are equal, or if both have at least ``min_near_chars``
    characters and their Levenshtein distance is at most ``max_edits``. Leading and trailing spaces,
    tabs and carriage returns are ignored. Lines are ordered by id, then line number, and the
    earlier line may itself be a duplicate. Cost grows steeply with ``max_edits``.

    Rewrites ``text`` and adds ``n_lines`` (before removal), ``n_removed`` and ``removed_lines``
    (1-based), overwriting existing columns with those names. Every row is returned, even if its
    text becomes empty. Blank lines are kept, null text stays null with 0 lines, and lines are not
    truncated. Null ids sort last, and texts that share an id are ordered by hash. Rows with the
    same id and text count as one document and get the same result. Empty input returns an empty
    DataFrame.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative.")
    text = col("text").cast("string")
    doc_key = struct(
        col("doc_id").isNull().alias("no_id"), "doc_id", xxhash64(text).alias("version")
    )
    lines = (
        docs.select(doc_key.alias("document"), text.alias("text"))
        .select("document", posexplode(split("text", "\n")).alias("line_no", "line"))
        .select(
            struct("document", "line_no").alias("place"),
            btrim("line", lit(" \t\r")).alias("line"),
        )
        .filter(col("line") != "")
    )

    def find_duplicates_by_document() -> DataFrame:
        line_numbers = sort_array(collect_set(col("place.line_no") + 1))
        duplicates = _find_duplicate_lines(lines, max_edits, min_near_chars)
        return duplicates.groupBy("place.document").agg(line_numbers.alias("numbers"))

    duplicates = materialize_and_clean_up(
        docs.sparkSession, find_duplicates_by_document
    )
    joined, match_col = look_up(
        docs, doc_key, _without_broadcast(duplicates), "document"
    )
    lines_col = unique_column_name(joined, "parts")
    removed_lines = coalesce(f"{match_col}.numbers", array().cast("array<int>"))
    retained_lines = array_except(
        sequence(lit(1), array_size(lines_col)), removed_lines
    )
    deduped_text = array_join(
        transform(retained_lines, lambda n: element_at(lines_col, n)), "\n"
    )
    return (
        joined.withColumn(lines_col, evaluate_once(split(text, "\n")))
        .withColumns(
            {
                "text": when(col(match_col).isNull(), text).otherwise(deduped_text),
                "n_lines": coalesce(array_size(lines_col), lit(0)),
                "n_removed": array_size(removed_lines),
                "removed_lines": removed_lines,
            }
        )
        .drop(match_col, lines_col)
    )


def _find_duplicate_lines(
    lines: DataFrame, max_edits: int, min_near_chars: int
) -> DataFrame:
    """Return the position (``place``) of every line that duplicates an earlier one."""
    lines = lines.withColumn("digest", digest(col("line")))
    positions = materialize(lines.select("digest", "place"))
    first_seen = materialize(
        positions.groupBy("digest").agg(
            F.min("place").alias("first"), count("*").alias("n")
        )
    )
    exact_duplicates = _later_occurrences(
        positions.withColumnRenamed("place", "holder"), first_seen, "digest"
    ).select("place")
    if not max_edits:
        return exact_duplicates

    def build_coarse_variants(rows: DataFrame, id_col: str) -> DataFrame:
        full_lines = rows.select(id_col, lit(0), "line").toDF("holder", "key", "core")
        return _delete_blocks(full_lines, max_edits, lambda _: lit(1))

    # Shuffle only hashes until a line is known to share a coarse variant. Exact duplicates count
    # as a single line.
    long_lines = lines.filter(
        length(left("line", lit(min_near_chars))) == min_near_chars
    )
    coarse_keys = materialize(
        build_coarse_variants(long_lines, "digest").drop("core").distinct()
    )
    coarse_matches = first_seen.join(
        _filter_shared_keys(coarse_keys).withColumnRenamed("holder", "digest"),
        "digest",
        "semi",
    )
    candidate_positions = materialize(
        coarse_matches.select(col("first").alias("place"))
    )
    release(coarse_keys)
    candidates = materialize(
        lines.drop("digest")
        .join(_without_broadcast(candidate_positions), "place", "semi")
        .distinct()
    )

    # Each pass hashes a core once per block, so long cores are refined over several passes.
    blocks = _filter_shared_keys(
        materialize(build_coarse_variants(candidates, "place"))
    )
    max_core_length = math.inf
    while max_core_length > MOST_BLOCKS * max_edits:
        refined, metrics = materialize_with_metrics(
            _delete_blocks(
                blocks, max_edits, lambda n: least(sqrt(n), lit(MOST_BLOCKS))
            ),
            longest=F.max(length("core")),
        )
        blocks = _filter_shared_keys(refined)
        max_core_length = metrics["longest"] or 0
    variants = materialize(_delete_characters(blocks, max_edits))
    first_by_key = materialize(
        variants.groupBy("key")
        .agg(F.min("holder").alias("first"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    pairs = materialize(_later_occurrences(variants, first_by_key, "key").distinct())
    earlier_lines = materialize(
        pairs.groupBy("first").count().join(candidates.toDF("first", "other"), "first")
    )
    pairs_with_text = salted_join(
        pairs, earlier_lines, "first", col("count"), salt=col("place")
    )
    return exact_duplicates.union(
        _filter_by_edit_distance(
            pairs_with_text.join(candidates, "place"), max_edits
        ).select("place")
    )


def _later_occurrences(rows: DataFrame, first_by_key: DataFrame, key: str) -> DataFrame:
    """Return ``place, first`` for each occurrence (``holder``) of a key after its first."""
    duplicate_keys = first_by_key.filter(col("n") > 1)
    joined = salted_join(rows, duplicate_keys, key, col("n"), salt=col("holder"))
    duplicates = joined.filter(col("holder") != col("first"))
    return duplicates.select(col("holder").alias("place"), "first")


def _filter_shared_keys(variants: DataFrame) -> DataFrame:
    """Keep variants whose ``key`` occurs in more than one distinct line (``holder``)."""
    id_hash = xxhash64("holder")
    key_stats = variants.groupBy("key").agg(
        (F.min(id_hash) != F.max(id_hash)).alias("is_shared"), count("*").alias("n")
    )
    shared_keys = materialize(key_stats.filter("is_shared").select("key", "n"))
    joined = salted_join(
        variants, _without_broadcast(shared_keys), "key", col("n"), salt=col("holder")
    )
    return joined.filter(col("n").isNotNull()).drop("n")


def _without_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, so one plan fits any scale."""
    return df.hint("merge")


def _delete_blocks(
    variants: DataFrame,
    max_edits: int,
    count_retained_blocks: Callable[[Column], Column],
) -> DataFrame:
    """Generate every variant that deletes ``max_edits`` blocks from each ``core``.

    The deleted blocks become the new core, and the retained text is hashed into ``key``. Blocks
    partition the characters common to two near-duplicate lines, and ``count_retained_blocks`` maps
    that common length to the number of blocks to retain. A line may have 0 to ``max_edits``
    unmatched characters, so every allocation of those to the deleted blocks is tried.
    """
    block = col("block")
    n_unmatched = col("own")
    common_length = col("common")

    def get_block_offset(index: Column) -> Column:
        return floor(index.cast("bigint") * common_length / col("n_blocks")).cast("int")

    rows = (
        variants.withColumn("length", length("core"))
        .withColumn("unplaced", _explode_range(0, least(lit(max_edits), "length")))
        .withColumn("common", col("length") - col("unplaced"))
        .withColumn(
            "n_blocks", count_retained_blocks(common_length).cast("int") + max_edits
        )
        .withColumns(
            {"block": lit(-1), "at": lit(0), "deleted": lit(None).cast("string")}
        )
    )
    for remaining_edits in reversed(range(max_edits)):
        n_allocated = col("length") - common_length - col("unplaced")
        start = get_block_offset(block) + n_allocated
        end = get_block_offset(block + 1) + n_allocated + n_unmatched
        deleted_text = _slice_text("core", start, end)
        # Count separators from earlier passes to distinguish them from the one after this block.
        n_separators = (
            regexp_count(deleted_text, lit(SEAM)) if remaining_edits else lit(0)
        )
        rows = (
            rows.withColumn(
                "block",
                _explode_range(block + 1, col("n_blocks") - 1 - remaining_edits),
            )
            .withColumn(
                "own",
                (
                    _explode_range(0, col("unplaced"))
                    if remaining_edits
                    else col("unplaced")
                ),
            )
            .withColumns(
                {
                    "key": xxhash64(
                        "key", _slice_text("core", col("at"), start), n_separators
                    ),
                    "deleted": concat_ws(SEAM, "deleted", deleted_text),
                    "at": end,
                    "unplaced": col("unplaced") - n_unmatched,
                }
            )
        )
    key = xxhash64("key", _slice_text("core", col("at"), col("length")))
    return rows.select("holder", key.alias("key"), col("deleted").alias("core"))


def _delete_characters(variants: DataFrame, max_edits: int) -> DataFrame:
    """Return ``holder, key`` for every way to apply ``max_edits`` gaps to each ``core``."""
    offset = col("at")
    for _ in range(max_edits):
        is_deletable = ~_slice_text("core", offset, offset + 1).isin("", SEAM)
        variants = (
            variants.withColumn("at", _explode_range(0, length("core")))
            .withColumn("width", _explode_range(0, is_deletable.cast("int")))
            .select(
                "holder",
                xxhash64("key", left("core", offset)).alias("key"),
                substr("core", offset + col("width") + 1).alias("core"),
            )
        )
    return variants.select("holder", xxhash64("key", "core").alias("key"))


def _filter_by_edit_distance(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Keep pairs whose full ``line`` and ``other`` are within edit distance ``max_edits``.

    Spark's Levenshtein distance takes quadratic time, so the common prefix and suffix are first
    found by binary search and stripped.
    """
    steps = lit([1 << power for power in reversed(range(30))])

    def extend_prefix(n: Column, step: Column) -> Column:
        prefixes_match = left("line", n + step) == left("other", n + step)
        return when((n + step <= col("shortest")) & prefixes_match, n + step).otherwise(
            n
        )

    for _ in ("front", "back"):
        pairs = (
            pairs.withColumn("shortest", least(length("line"), length("other")))
            .withColumn("equal", evaluate_once(aggregate(steps, lit(0), extend_prefix)))
            .withColumns(
                {
                    name: reverse(substr(name, col("equal") + 1))
                    for name in ("line", "other")
                }
            )
        )
    return pairs.filter(levenshtein("line", "other", max_edits) >= 0)


def _explode_range(first: Column | int, last: Column) -> Column:
    return explode(sequence(lit(first), last))


def _slice_text(text: str, start: Column, end: Column) -> Column:
    return substr(text, start + 1, end - start)
