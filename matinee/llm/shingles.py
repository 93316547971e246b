"""Word shingling and prefix filtering for near-duplicate detection.

When all sets are sorted in the same global order, two similar sets must share an element in their
prefixes (Bayardo, Ma and Srikant 2007). Shingles are ordered by ascending document frequency over
the whole corpus, which keeps boilerplate out of the prefixes. Most texts have only unique shingles
in their prefix and can be ruled out as near duplicates.

Distinct texts are hash-partitioned into shards, which exchange their counts through `relay`. Key
collisions there inflate shingle frequencies consistently across texts, so they can add false
positive candidates but never cause false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from matinee.llm.arrays import (
    byte_windows,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    slice_arrays,
    to_list_array,
    utf8_bytes,
)
from matinee.llm.relay import CountExchange, global_key_counts
from matinee.llm.tiles import hash_to_block, target_partition_bytes

# Below this shard size, per-message overhead dominates the count exchange.
MIN_SHARD_BYTES = 1 << 23

SHINGLE_SETS_SCHEMA = """digest binary, node bigint, size bigint, n_unique bigint, shingles array<bigint>,
    prefix array<bigint>"""

# SplitMix64 constants, used here for hashing.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def shingle_sets(
    texts_df: DataFrame, n_bytes: int, width: int, min_percent: int
) -> DataFrame:
    """Return one `SHINGLE_SETS_SCHEMA` row per distinct ``digest`` in ``texts_df`` (digest, text).

    ``size`` is the number of distinct ``width``-word shingles, of which ``n_unique`` occur in no
    other text. ``prefix`` holds the non-unique prefix shingles, rarest first, for a Jaccard
    threshold of ``min_percent``. ``shingles`` holds the sorted hashes and is populated only when
    ``prefix`` is non-empty. ``node`` is an ID ordered by the text's fraction of unique shingles, so
    an original sorts before its edited copies. ``n_bytes`` estimates the distinct texts' total size.
    """
    spark = texts_df.sparkSession
    n_shards = math.ceil(n_bytes / max(target_partition_bytes(spark), MIN_SHARD_BYTES))
    exchange = CountExchange.for_at_least(
        max(n_shards, spark.sparkContext.defaultParallelism)
    )
    sharded_df = (
        texts_df.select("digest", "text")
        .mapInArrow(_deduplicate_partition, "digest binary, text string")
        .withColumn(
            "shard", hash_to_block("digest", lit(exchange.n_shards)).cast("int")
        )
        .repartitionById(exchange.n_tasks, "shard")
        .dropDuplicates(["shard", "digest"])
    )

    def count_shingles(shard: pa.Table) -> pa.Table:
        keys = exchange.keys(hash_shingles(shard["text"], width)[0])
        return exchange.send(
            shard["shard"][0].as_py(), *np.unique(keys, return_counts=True)
        )

    def build_shard_prefixes(shard: pa.Table, replies: pa.Table) -> pa.Table:
        return _build_prefixes(shard, replies, exchange, width, min_percent)

    replies_df = exchange.answers(
        sharded_df.groupBy("shard").applyInArrow(count_shingles, exchange.schema())
    )
    return (
        sharded_df.groupBy("shard")
        .cogroup(replies_df.groupBy("sender"))
        .applyInArrow(build_shard_prefixes, SHINGLE_SETS_SCHEMA)
    )


def hash_shingles(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
    distinct_hashes, sizes = [], []
    for batch in slice_arrays(texts.chunks):
        word_hashes, offsets = _hash_words(batch)
        n_words = np.diff(offsets)
        # Zero-pad each text so that short texts yield one shingle and no shingle spans two texts.
        starts = offsets[:-1] + width * np.arange(len(batch))
        padded = np.zeros(len(word_hashes) + width * (len(batch) + 1), np.uint64)
        padded[concat_ranges(starts, n_words)] = word_hashes
        rolling_hashes = np.zeros(len(padded) - width, np.uint64)
        for step in range(width):
            rolling_hashes = rolling_hashes * _GOLDEN + padded[step : step - width]
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        hashes = _mix_hash(rolling_hashes[concat_ranges(starts, n_shingles)]).view(
            np.int64
        )

        offsets = lengths_to_offsets(n_shingles)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = np.diff(hashes, prepend=0) != 0
        is_new[offsets[:-1][n_shingles > 0]] = True
        distinct_hashes.append(hashes[is_new])
        sizes.append(row_sums(is_new, offsets))
    return np.concatenate(distinct_hashes), lengths_to_offsets(np.concatenate(sizes))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word in 8-byte chunks."""
    data, offsets = utf8_bytes(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1

    n_chunks = (ends - starts + 7) >> 3
    chunk_starts = concat_ranges(starts, n_chunks, 8)
    remaining_bytes = np.repeat(ends, n_chunks) - chunk_starts
    chunks = (
        byte_windows(data, 8)[chunk_starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    chunk_hashes = _mix_hash(chunks + remaining_bytes.view(np.uint64) * _GOLDEN)
    return np.add.reduceat(
        chunk_hashes, lengths_to_offsets(n_chunks)[:-1]
    ), np.searchsorted(starts, offsets)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate by digest within a partition so that a frequent text does not skew its shard."""
    seen: set[bytes] = set()
    for batch in batches:
        indices = {
            key: i
            for i, key in enumerate(batch["digest"].to_pylist())
            if key not in seen
        }
        seen.update(indices)
        yield batch.take(pa.array(indices.values(), pa.int64()))


def _build_prefixes(
    shard: pa.Table,
    replies: pa.Table,
    exchange: CountExchange,
    width: int,
    min_percent: int,
) -> pa.Table:
    hashes, offsets = hash_shingles(shard["text"], width)
    counts = global_key_counts(exchange.keys(hashes), replies)

    sizes = np.diff(offsets)
    n_unique = row_sums(counts == 1, offsets)
    prefix_sizes = np.minimum(sizes * (100 - min_percent) // 100 + 1, sizes)
    n_shared = np.maximum(prefix_sizes - n_unique, 0)
    prefixes = [np.empty(0, np.int64)]
    for row in np.flatnonzero(n_shared):
        row_slice = slice(offsets[row], offsets[row + 1])
        rarest_first = np.argsort(counts[row_slice], kind="stable")
        prefixes.append(
            hashes[row_slice][rarest_first[n_unique[row] : prefix_sizes[row]]]
        )

    unique_permille = n_unique * 1000 // np.maximum(sizes, 1)
    output_sizes = np.where(n_shared > 0, sizes, 0)
    return pa.table(
        {
            "digest": shard["digest"],
            "node": unique_permille << 52
            | shard["shard"][0].as_py() << 28
            | np.arange(len(shard)),
            "size": sizes,
            "n_unique": n_unique,
            "shingles": to_list_array(
                hashes[concat_ranges(offsets[:-1], output_sizes)],
                lengths_to_offsets(output_sizes),
            ),
            "prefix": to_list_array(
                np.concatenate(prefixes), lengths_to_offsets(n_shared)
            ),
        }
    )
