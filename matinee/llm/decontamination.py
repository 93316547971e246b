"""Finding benchmark passages in a training corpus with suffix arrays (Lee et al. 2022).

Each task cuts its documents into shards and builds a suffix array over the words of each. Every
suffix of every benchmark item is searched in every shard, which gives its longest verbatim match.
Where that covers a whole window, the suffix array lists all its locations.

A benchmark whose measured size is within `BLOCK_BYTES` is broadcast, and the corpus is not shuffled
at all. A larger one is dealt into blocks of that size, which meet the corpus in tiles. Words are
compared themselves, not by hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.llm.arrays import (
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    slice_arrays,
    slice_batches,
    to_list_array,
)
from matinee.llm.columns import digest, with_struct_fields
from matinee.llm.lookups import look_up
from matinee.llm.suffix_array import SuffixSearch, SuffixArray, text_starts
from matinee.llm.tiles import replicate_to_tiles, apply_per_tile
from matinee.llm.words import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    split_words,
    text_bytes,
)
from matinee.scratch import materialize

# The text under one suffix array, and the most benchmark text that a task holds.
SHARD_BYTES = 1 << 23
BLOCK_BYTES = 1 << 26
# What an item takes in memory beside its id and text.
ITEM_BYTES = 32

SPAN = ["start", "end", "start_byte", "end_byte"]
MARKS = pa.schema(
    {
        "n_words": pa.int64(),
        "longest_match": pa.int64(),
        "spans": pa.list_(pa.struct(dict.fromkeys(SPAN, pa.int64()))),
        "item_ids": pa.list_(pa.string()),
    }
)
MATCHES = pa.schema(
    {
        "item_id": pa.string(),
        **dict.fromkeys(
            ["match_words", "item_start", "doc_id", "doc_start"], pa.int64()
        ),
    }
)


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Mark where the rows (doc_id, text) repeat a window of the ``benchmark`` (item_id, text).

    Words are runs of ASCII letters and digits and of all other scripts, with A to Z in lower case.
    A window is ``window`` consecutive words of an item, or all the words of a shorter item. Adds:

    ``n_words``        the words of the text.
    ``spans``          the stretches that windows cover, from 0 and without their ends, in words
                       (``start``, ``end``) and in UTF-8 bytes. Stretches that touch are one.
    ``n_hit``          the words in them.
    ``longest_match``  the most consecutive words shared with an item around one of its windows.
    ``item_ids``       the distinct ids of the items whose windows occur, as sorted strings.
    ``contaminated``   whether there is any.

    These replace columns of their names. Every row is returned and judged by its text alone, so
    repeated rows are marked alike. A null or empty text has no words, none is too long, and an
    empty table gives an empty one. Items without words match nothing, as does an empty benchmark.
    A null item id is read as the empty string, and items that share an id count as one.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    items, n_blocks = _prepare_benchmark(benchmark)
    if n_blocks == 1:
        shared = docs.sparkSession.sparkContext.broadcast(items.toArrow())

        @arrow_udf(from_arrow_schema(MARKS))
        def marks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tests = _BenchmarkBlock(shared.value)
            for texts in slice_arrays(batches, SHARD_BYTES):
                yield _mark_shard(texts, tests, window).to_struct_array()

        marked = with_struct_fields(docs, marks(text_bytes()), *MARKS.names)
    else:
        by_text = _contamination_by_text(docs, items, n_blocks, window)
        key = digest(col("text").cast("string"))
        rows, found = look_up(docs, key, by_text, "digest", salt=col("doc_id"))
        marked = with_struct_fields(rows, col(found), *MARKS.names).drop(found)

    n_hit = aggregate(
        "spans", lit(0).cast("bigint"), lambda n, span: n + span.end - span.start
    )
    return marked.withColumns(
        {
            "n_hit": n_hit,
            "item_ids": sort_array(array_distinct("item_ids")),
            "contaminated": F.size("spans") > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """The rows that `mark_contamination` finds clean, with all their columns unchanged."""
    rows = docs.select(struct("*").alias("row"), "doc_id", "text")
    return (
        mark_contamination(rows, benchmark, window)
        .where("NOT contaminated")
        .select("row.*")
    )


def longest_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each item's longest verbatim match in the rows (doc_id, text), however short it is.

    Gives ``item_id, match_words, item_start, doc_id, doc_start``, with words counted from 0. Of
    equally long matches, the earliest in the item wins, and of its locations the smallest id, with
    null last. An item of which no word occurs has no row.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    found = _search_shards(
        texts, *_prepare_benchmark(benchmark), _longest_matches_in_shard, MATCHES
    )
    order = (
        -col("match_words"),
        "item_start",
        col("doc_id").isNull(),
        "doc_id",
        "doc_start",
    )
    best = found.groupBy("item_id").agg(
        F.min(struct(*order, "match_words")).alias("best")
    )
    return best.select("item_id", *[f"best.{name}" for name in MATCHES.names[1:]])


def _prepare_benchmark(benchmark: DataFrame) -> tuple[DataFrame, int]:
    """The items, and the number of blocks that they fill."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(item_id.alias("item_id"), text_bytes().alias("text"))
    size = F.sum(octet_length("item_id") + octet_length("text") + ITEM_BYTES)
    return items, math.ceil((items.agg(size).first()[0] or 1) / BLOCK_BYTES)


def _search_shards(
    texts: DataFrame,
    items: DataFrame,
    n_blocks: int,
    search: Callable[[pa.RecordBatch, _BenchmarkBlock], pa.RecordBatch],
    result: pa.Schema,
) -> DataFrame:
    """What ``search`` finds wherever a shard of ``texts`` meets a block of the ``items``."""

    def searched(
        batches: Iterator[pa.RecordBatch], block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        tests = _BenchmarkBlock(block)
        return (
            search(shard, tests)
            for shard in slice_batches(batches, "text", SHARD_BYTES)
        )

    schema = from_arrow_schema(result)
    if n_blocks == 1:
        shared = texts.sparkSession.sparkContext.broadcast(items.toArrow())
        return texts.mapInArrow(lambda rows: searched(rows, shared.value), schema)

    def in_tile(tile: pa.Table) -> pa.Table:
        is_item = tile["side"].to_numpy() > 0
        shards = tile.filter(~is_item).combine_chunks().to_batches()
        return pa.Table.from_batches(searched(shards, tile.filter(is_item)), result)

    def side(rows: DataFrame, group: int, own: int, other: int) -> DataFrame:
        sizes = {
            "group": group,
            "n_blocks": own,
            "other_group": 1 - group,
            "other_blocks": other,
        }
        columns = {name: lit(value) for name, value in sizes.items()}
        return rows.withColumns({**columns, "key": xxhash64(*rows.columns)})

    n_shards = math.ceil(
        (texts.agg(F.sum(octet_length("text"))).first()[0] or 1) / BLOCK_BYTES
    )
    both = side(texts.distinct(), 0, n_shards, n_blocks).unionByName(
        side(items.distinct(), 1, n_blocks, n_shards), allowMissingColumns=True
    )
    return apply_per_tile(replicate_to_tiles(both, "key"), in_tile, schema)


def _contamination_by_text(
    docs: DataFrame, items: DataFrame, n_blocks: int, window: int
) -> DataFrame:
    """``digest, copies`` and the `MARKS` of each distinct text, merged over the blocks."""
    texts = materialize(
        docs.groupBy(digest(col("text").cast("string")).alias("digest")).agg(
            count("*").alias("copies"), F.first(text_bytes()).alias("text")
        )
    )
    result = pa.schema([("digest", pa.binary()), ("copies", pa.int64()), *MARKS])

    def mark(shard: pa.RecordBatch, tests: _BenchmarkBlock) -> pa.RecordBatch:
        marks = _mark_shard(shard["text"], tests, window)
        return pa.record_batch(
            [shard["digest"], shard["copies"], *marks.columns], schema=result
        )

    parts = materialize(_search_shards(texts, items, n_blocks, mark, result))
    in_order = Window.partitionBy("digest").orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    widest = [
        (F.min if name.startswith("start") else F.max)(name).alias(name)
        for name in SPAN
    ]
    spans = (
        parts.select("digest", inline("spans"))
        .withColumn("opens", col("start") > reached)
        .withColumn("stretch", count_if("opens").over(in_order))
        .groupBy("digest", "stretch")
        .agg(struct(*widest).alias("span"))
    )
    return materialize(
        parts.unionByName(spans, allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("copies", "n_words", "longest_match")
            ],
            sort_array(collect_list("span")).alias("spans"),
            flatten(collect_list("item_ids")).alias("item_ids"),
        )
    )


class _BenchmarkBlock:
    """A block of items, in ``parts`` that are searched one after the other."""

    def __init__(self, items: pa.Table):
        self.ids = items["item_id"].combine_chunks().cast(pa.string())
        texts = slice_arrays([items["text"].combine_chunks()], SHARD_BYTES // 4)
        self.parts = [split_words(some, LETTERS_AND_DIGITS) for some in texts]
        self.first_items = lengths_to_offsets(
            [len(part.counts()) for part in self.parts]
        )
        self.depth = max((part.counts().max() for part in self.parts), default=0)


class _SuffixMatches:
    """Every suffix of some items, with the ``length`` and the range of its longest match.

    It starts at word ``start`` of an ``item`` of ``size`` words.
    """

    def __init__(self, index: SuffixArray, items: TokenizedTexts):
        starts = text_starts(items)
        counts = items.counts()
        self.item = np.arange(len(counts)).repeat(counts + 1)
        self.start, self.size = (
            np.arange(starts[-1]) - starts[self.item],
            counts[self.item],
        )
        self.search = SuffixSearch(index, items)
        self.length, self.found = self.search.longest(np.arange(starts[-1]), self.size)

    def longest_at(self, positions: np.ndarray) -> np.ndarray:
        """The longest match of any suffix at each position: one of the two that sort beside it."""
        in_order = np.lexsort((self.length, self.found[0]))
        place = self.found[0, in_order].searchsorted(
            self.search.index.rank[positions], "right"
        )
        beside = in_order.take([place - 1, place], mode="clip")
        return np.maximum(*[self.search.common_length(at, positions) for at in beside])


def _mark_shard(texts: pa.Array, tests: _BenchmarkBlock, window: int) -> pa.RecordBatch:
    """The `MARKS` of one shard."""
    words = split_words(texts, LETTERS_AND_DIGITS)
    index = SuffixArray(words, tests.depth)
    # For each position, the longest match that begins with a window there.
    matched = np.zeros(len(index.order), np.int64)
    holdings = [np.empty(0, np.int64)]
    for part, first_item in zip(tests.parts, tests.first_items):
        suffixes = _SuffixMatches(index, part)
        needed = suffixes.size.clip(1, window)
        (at,) = (suffixes.length >= needed).nonzero()
        if not len(at):
            continue
        # A window that many items have is located once.
        length, (first, end) = suffixes.search.longest(at, needed[at])
        _, one, number = np.unique(
            first << 32 | length, return_index=True, return_inverse=True
        )
        sizes = (end - first)[one]
        positions = index.order[concat_ranges(first[one], sizes)]
        longest = suffixes.longest_at(positions)
        own = length[one].repeat(sizes)
        np.maximum.at(matched, positions, np.where(longest >= window, longest, own))

        places = np.unique(
            index.text_of(positions) << 32 | np.arange(len(one)).repeat(sizes)
        )
        owners = np.unique(number << 32 | suffixes.item[at] + first_item)
        holdings += _join_texts_to_items(places, owners)

    text, item = np.divmod(np.unique(np.concatenate(holdings)), 1 << 32)
    columns = [
        words.counts(),
        np.maximum.reduceat(matched, index.starts[:-1]),
        _merge_spans(words, index, matched),
        to_list_array(
            tests.ids.take(item), text.searchsorted(np.arange(len(texts) + 1))
        ),
    ]
    return pa.record_batch(columns, schema=MARKS)


def _join_texts_to_items(
    places: np.ndarray, owners: np.ndarray
) -> Iterator[np.ndarray]:
    """Join packed pairs (text, window) to sorted pairs (window, item), a bounded part at a time."""
    text, window = np.divmod(places, 1 << 32)
    first = owners.searchsorted(window << 32)
    sizes = owners.searchsorted(window + 1 << 32) - first
    for some in batch_slices(sizes):
        items = owners[concat_ranges(first[some], sizes[some])] & 0xFFFFFFFF
        yield np.unique(text[some].repeat(sizes[some]) << 32 | items)


def _merge_spans(
    words: TokenizedTexts, index: SuffixArray, matched: np.ndarray
) -> pa.ListArray:
    """Each text's matches, merged where they overlap or touch."""
    (positions,) = matched.nonzero()
    reached = np.maximum.accumulate(np.append(-1, positions + matched[positions]))
    opens = np.append(positions > reached[:-1], True)
    text = index.text_of(positions[opens[:-1]])
    # Without the end marks of the texts before them, positions are numbers of words.
    first = positions[opens[:-1]] - text
    last = reached[opens][1:] - 1 - text
    last_lengths = pc.binary_length(
        words.dictionary.take(words.numbers[last])
    ).to_numpy()
    bounds = [
        first - words.offsets[text],
        last + 1 - words.offsets[text],
        words.first_bytes[first].astype(np.int64),
        words.first_bytes[last] + last_lengths,
    ]
    offsets = text.searchsorted(np.arange(len(words.offsets)))
    return to_list_array(pa.StructArray.from_arrays(bounds, SPAN), offsets)


def _longest_matches_in_shard(
    shard: pa.RecordBatch, tests: _BenchmarkBlock
) -> pa.RecordBatch:
    """The `MATCHES` of one shard."""
    index = SuffixArray(split_words(shard["text"], LETTERS_AND_DIGITS), tests.depth)
    text = index.text_of(index.order)
    start = index.order - index.starts[text]
    location = (
        pc.rank(shard["doc_id"], tiebreaker="dense").to_numpy().astype(np.int64)[text]
    )
    location = location << 32 | start

    rows = [np.empty((4, 0), np.int64)]
    for part, first_item in zip(tests.parts, tests.first_items):
        suffixes = _SuffixMatches(index, part)
        best = np.lexsort((-suffixes.length, suffixes.item))[text_starts(part)[:-1]]
        best = best[suffixes.length[best] > 0]
        distinct, which = np.unique(
            suffixes.found[:, best], axis=1, return_inverse=True
        )
        slots = np.array(
            [low + location[low:high].argmin() for low, high in distinct.T], np.int64
        )
        item = suffixes.item[best] + first_item
        rows.append([item, suffixes.length[best], suffixes.start[best], slots[which]])
    item, length, item_start, slot = np.concatenate(rows, axis=1)
    doc_ids = shard["doc_id"].take(text[slot])
    return pa.record_batch(
        [tests.ids.take(item), length, item_start, doc_ids, start[slot]], schema=MATCHES
    )
