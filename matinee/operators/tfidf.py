"""Build L2-normalized TF-IDF vectors of unigrams and bigrams from a text column.

The vocabulary is stored as a DataFrame, so it needs no size limit or feature hashing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    explode,
    lit,
    log,
    when,
)

from matinee.functions import text
from matinee.functions.vectors import find_indices
from matinee.operators import parcels
from matinee.operators.sparse import l2_normalize
from matinee.operators.stop_words import CLEAN, VECTOR, StopWords

# Minimum and maximum number of words per term.
NGRAM_RANGE = (1, 2)
# Term count rows per task. Plain joins are faster for inputs up to this size.
TASK_COUNTS = 1_000_000


def clean(
    rows: DataFrame, key: Sequence[str], column: str, stop_words: StopWords
) -> DataFrame:
    """Lowercase ``column``, remove accents and stop words, and normalize whitespace."""
    words = rows.withColumn(column, text.normalized_words(col(column)))
    return stop_words.remove(words, key, column, CLEAN).withColumn(
        column, array_join(column, " ")
    )


def tokenize(
    rows: DataFrame, key: Sequence[str], column: str, stop_words: StopWords
) -> DataFrame:
    """Clean and tokenize ``column``, returning the ``key`` columns and ``tokens``."""
    cleaned = clean(rows, key, column, stop_words)
    tokens = cleaned.select(*key, text.tokens(col(column)).alias("tokens"))
    return stop_words.remove(tokens, key, "tokens", VECTOR)


def terms(
    tokenized: DataFrame, key: str, ngram_range: Sequence[int] = NGRAM_RANGE
) -> DataFrame:
    """Explode tokens into n-grams within ``ngram_range``, one row per ``term`` occurrence."""
    ngrams = [
        text.word_ngrams(col("tokens"), n) for n in get_ngram_lengths(ngram_range)
    ]
    return tokenized.select(key, explode(concat(*ngrams)).alias("term"))


def get_ngram_lengths(ngram_range: Sequence[int]) -> range:
    min_n, max_n = ngram_range
    if not 1 <= min_n <= max_n:
        raise ValueError(f"{ngram_range} is no range of term lengths.")
    return range(min_n, max_n + 1)


def count_terms(occurrences: DataFrame, key: str) -> DataFrame:
    return occurrences.groupBy(key, "term").agg(count("*").alias("tf"))


def smoothed_idf(doc_freq_col: str, n_documents: int) -> Column:
    """Compute IDF as if one extra document contained every term. The result is at least 1."""
    return log((1 + n_documents) / (1 + col(doc_freq_col))) + 1


def vocabulary(counts: DataFrame, n_documents: int) -> DataFrame:
    """Return ``term, df, idf`` for each term. ``n_documents`` includes documents with no terms."""
    frequencies = counts.groupBy("term").agg(count("*").alias("df"))
    return frequencies.withColumn("idf", smoothed_idf("df", n_documents))


def update_vocabulary(
    old_vocab: DataFrame, removed: DataFrame, added: DataFrame, n_documents: int
) -> DataFrame:
    """Apply removed and added term counts, returning ``term, old_df, new_df, idf``."""
    zero = lit(0)
    totals = (
        old_vocab.select("term", col("df").alias("old_df"), col("df").alias("new_df"))
        .union(removed.select("term", zero, lit(-1)))
        .union(added.select("term", zero, lit(1)))
        .groupBy("term")
        .agg(F.sum("old_df").alias("old_df"), F.sum("new_df").alias("new_df"))
    )
    return totals.withColumn(
        "idf", when(col("new_df") > 0, smoothed_idf("new_df", n_documents))
    )


def vectors(
    counts: DataFrame, fitted: DataFrame, key: str, n_counts: int = 0
) -> DataFrame:
    """Return TF-IDF vectors as ``key, term, tf, weight`` using the ``fitted`` vocabulary.

    Pass ``n_counts`` only if every document fits in a single task. Large inputs are then shuffled
    by term and back by document in compressed batches.
    """
    if n_counts > TASK_COUNTS:
        return _build_vectors_in_blocks(
            counts.select(key, "term", "tf"), fitted, key, n_counts
        )
    weighted = counts.join(fitted, "term").select(
        key, "term", "tf", (col("tf") * col("idf")).alias("raw")
    )
    return l2_normalize(weighted, key, "raw").drop("raw")


def _build_vectors_in_blocks(
    counts: DataFrame, fitted: DataFrame, key: str, n_counts: int
) -> DataFrame:
    """Stream counts through vocabulary blocks to apply IDF, then normalize in document blocks."""
    n_tasks = parcels.count_tasks(counts, n_counts, TASK_COUNTS)
    n_blocks = parcels.count_tasks(fitted, fitted.count(), TASK_COUNTS)
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*counts.dtypes, ("weight", "double")]
    )
    term_task_id = parcels.assign_task("term", n_blocks)
    packed = parcels.pack_by_task(counts.select("*", term_task_id), None)
    weighted = parcels.apply_per_task_packed(
        fitted.select("term", "idf", term_task_id),
        packed,
        n_blocks,
        _apply_idf_weights,
        schema,
    )
    assigned = weighted.select("*", parcels.assign_task(key, n_tasks))
    return parcels.apply_per_task_packed(
        assigned, packed.limit(0), n_tasks, _normalize_weights, schema
    )


def _apply_idf_weights(
    fitted: pa.Table, received: Iterator[pa.Table]
) -> Iterator[pa.Table]:
    vocab_terms = fitted["term"].combine_chunks()
    idf = fitted["idf"].to_numpy()
    for counts in parcels.coalesce_tables(received):
        term_indices = find_indices(counts["term"], vocab_terms)
        weights = counts["tf"].to_numpy() * idf[term_indices]
        yield counts.append_column("weight", pa.array(weights)).filter(
            term_indices >= 0
        )


def _normalize_weights(rows: pa.Table, _: Iterator[pa.Table]) -> Iterator[pa.Table]:
    doc_indices = find_indices(rows[0], pc.unique(rows[0]))
    weights = rows["weight"].to_numpy()
    normalized = (
        weights / np.sqrt(np.bincount(doc_indices, weights * weights))[doc_indices]
    )
    yield rows.drop_columns("weight").append_column(
        "weight", pa.array(normalized)
    ).drop_null()
