"""Select documents that resemble a target corpus by importance resampling (Xie et al. 2023).

The corpus and target are each summarized as counts of hashed unigrams and bigrams. A document's
weight is the mean log ratio of the two distributions over its features, looked up in an array.
Adding Gumbel noise and taking the top scores gives a weighted sample without replacement.

No text or feature is shuffled. The cutoff score is found by `selection`, and only the sampled rows
are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    conv,
    count_if,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    struct,
)

from matinee.llm.arrays import lengths_to_offsets, row_sums, slice_arrays
from matinee.llm.columns import with_struct_fields
from matinee.llm.selection import is_at_most, select_kth_key
from matinee.llm.words import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    split_words,
    text_bytes,
)
from matinee.operators.ranking import number_rows
from matinee.scratch import materialize_with_metrics

DEFAULT_BUCKETS = 10_000
# Caps the size of the log ratio array, which is built on the driver and broadcast.
MAX_BUCKETS = 1 << 22
# Log ratios, weights and scores are natural logarithms stored as integer thousandths.
WEIGHT_SCALE = 1000
BATCH_BYTES = 1 << 22

_SORT_COLUMNS = ["shortfall", "no_id", "id", "n_features", "serial"]


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Return the rows (doc_id, text) selected by `gumbel_sample`, weighted toward ``target``."""
    ranked = gumbel_sample(
        add_importance_weights(docs, fit_log_ratios(docs, target)),
        percent,
        min_words,
        seed,
    )
    return ranked.filter(col("rank").isNotNull())


def fit_log_ratios(
    docs: DataFrame, target: DataFrame, n_buckets: int = DEFAULT_BUCKETS
) -> np.ndarray:
    """Return the scaled log probability ratio of ``target`` to ``docs`` for each feature bucket.

    Features are the unigrams and space-joined bigrams of each full ``text``. Words are runs of
    ASCII letters, digits and characters of any other script, with A-Z lowercased. A feature's
    bucket is its CRC-32 modulo ``n_buckets``. Counts use add-one smoothing, so either input may be
    empty. Null texts have no features, and duplicate rows are all counted.
    """
    if not 1 <= n_buckets <= MAX_BUCKETS:
        raise ValueError(f"n_buckets must be from 1 to {MAX_BUCKETS}.")
    source_counts, target_counts = (
        _bucket_counts(df, n_buckets) + 1 for df in (docs, target)
    )
    ratio = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    return np.floor(WEIGHT_SCALE * np.log(ratio)).astype(np.int64)


def add_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the mean feature log ratio, rounded down.

    Existing columns with these names are replaced. Null or empty texts get weight 0, and there is
    no text length limit. Rows are weighted independently, including duplicates. Empty input gives
    empty output.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)
    field_names = ["n_words", "n_features", "weight"]

    @arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def compute_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bucket_log_ratios = broadcast_ratios.value
        for texts in slice_arrays(batches, BATCH_BYTES):
            words = split_words(texts, LETTERS_AND_DIGITS)
            unigrams, bigrams = _hash_features(words, len(bucket_log_ratios))
            n_words = words.counts()
            n_bigrams = (words.counts() - 1).clip(0)
            total = row_sums(bucket_log_ratios[unigrams], words.offsets)
            total += row_sums(bucket_log_ratios[bigrams], lengths_to_offsets(n_bigrams))
            n_features = n_words + n_bigrams
            mean = total // n_features.clip(1)
            yield pa.StructArray.from_arrays([n_words, n_features, mean], field_names)

    return with_struct_fields(docs, compute_weights(text_bytes()), *field_names)


def gumbel_sample(
    weighted_docs: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7
) -> DataFrame:
    """Add ``score`` and ``rank`` (null if not sampled) to the output of `add_importance_weights`.

    The score is the weight plus Gumbel noise from a hash of ``seed`` and the integer ``doc_id``.
    Among rows with at least ``min_words`` words, exactly the top ``percent`` percent by score are
    sampled, rounded down, and ranked from 1. Ties go to the smaller id. A null id is hashed as the
    empty string and sorts last in ties. Duplicate rows are separate candidates with consecutive
    ranks. Existing ``score`` and ``rank`` columns are replaced. Empty input gives empty output.

    The rows are materialized once with all their columns, so drop unneeded text columns first.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100.")
    scored = weighted_docs.drop("rank").withColumn(
        "score", col("weight") + _gumbel_noise(seed)
    )
    sort_keys = [
        -col("score"),
        col("doc_id").isNull(),
        coalesce("doc_id", lit(0)),
        col("n_features"),
        # Tiebreaker for duplicate rows. It is stable once the rows are materialized.
        monotonically_increasing_id(),
    ]
    keyed = scored.select(
        struct("*").alias("row"),
        (col("n_words") >= min_words).alias("eligible"),
        *[
            column.cast("bigint").alias(name)
            for column, name in zip(sort_keys, _SORT_COLUMNS)
        ],
    )
    materialized, metrics = materialize_with_metrics(keyed, n=count_if("eligible"))

    null_rank = lit(None).cast("bigint").alias("rank")
    if not (sample_size := metrics["n"] * percent // 100):
        return materialized.select("row.*", null_rank)
    cutoff = select_kth_key(
        materialized.filter("eligible").select(_SORT_COLUMNS), sample_size
    )
    is_sampled = col("eligible") & is_at_most(_SORT_COLUMNS, cutoff)
    sampled = number_rows(materialized.filter(is_sampled), [], _SORT_COLUMNS, "rank")
    return sampled.select("row.*", "rank").union(
        materialized.filter(~is_sampled).select("row.*", null_rank)
    )


def _gumbel_noise(seed: int) -> Column:
    hash_input = concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string"))
    uniform = (
        conv(sha2(hash_input, 256).substr(1, 8), 16, 10).cast("double") + 0.5
    ) / 2.0**32
    return floor(-WEIGHT_SCALE * ln(-ln(uniform)))


def _bucket_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for texts in slice_arrays((batch[0] for batch in batches), BATCH_BYTES):
            for buckets in _hash_features(
                split_words(texts, LETTERS_AND_DIGITS), n_buckets
            ):
                counts += np.bincount(buckets, minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partition_counts = docs.select(text_bytes().alias("text")).mapInArrow(
        count_features, "bucket bigint, n bigint"
    )
    buckets, sums = partition_counts.groupBy("bucket").sum("n").toArrow().columns
    totals = np.zeros(n_buckets, np.int64)
    totals[buckets.to_numpy()] = sums.to_numpy()
    return totals


def _hash_features(
    words: TokenizedTexts, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all unigrams and of all bigrams within each text.

    Only distinct words are hashed. CRC-32 is linear, so a bigram's checksum can be derived from
    the checksums of its words and the length of the second word.
    """
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_crcs = np.fromiter(map(zlib.crc32, vocabulary), np.uint32, len(vocabulary))
    prefix_crcs = _shift_checksums(word_crcs, _crc_shift_table(1), 0) ^ zlib.crc32(b" ")
    lengths = pc.binary_length(words.dictionary).dictionary_encode()
    tables = np.array(
        [_crc_shift_table(n) for n in lengths.dictionary.to_pylist()], np.uint32
    )

    continues_text = np.ones(len(words.numbers) + 1, bool)
    continues_text[words.offsets] = False
    first_ids = words.numbers[continues_text[1:]]
    second_ids = words.numbers[continues_text[:-1]]
    bigram_crcs = (
        _shift_checksums(
            prefix_crcs[first_ids], tables, lengths.indices.to_numpy()[second_ids]
        )
        ^ word_crcs[second_ids]
    )
    return (word_crcs % n_buckets)[words.numbers], bigram_crcs % n_buckets


def _shift_checksums(
    checksums: np.ndarray, tables: np.ndarray, table_idx: np.ndarray | int
) -> np.ndarray:
    """Return each checksum's contribution to the combined CRC after more bytes are appended.

    ``table_idx`` selects the `_crc_shift_table` for each checksum's number of appended bytes.
    """
    shifted = np.zeros_like(checksums)
    flat_tables = tables.ravel()
    table_offset = table_idx * 1024
    for byte in range(4):
        shifted ^= flat_tables[
            table_offset + 256 * byte + (checksums >> 8 * byte & 0xFF)
        ]
    return shifted


@lru_cache(maxsize=4096)
def _crc_shift_table(n_bytes: int) -> np.ndarray:
    """Build the table that shifts a CRC-32 by ``n_bytes``, indexed by byte position and value."""
    zeros = bytes(n_bytes)
    bit_contributions = np.array(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)]
    ) ^ zlib.crc32(zeros)
    has_bit = np.arange(256)[:, None] >> np.arange(8) & 1
    return np.bitwise_xor.reduce(
        bit_contributions.reshape(4, 1, 8) * has_bit, axis=2
    ).astype(np.uint32)
