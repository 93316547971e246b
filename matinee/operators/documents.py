"""Build each movie's document: its genres followed by its tags in file order.

Tags are skewed: one movie can have a large share of them. Text is therefore processed in chunks,
each from a bounded line range of the tag file, and concatenated only when the output needs it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    lit,
    lower,
    nullif,
    shiftright,
    size,
    when,
)

from matinee.functions.genres import genres_to_text
from matinee.functions.text import concat_ordered, last_words, word_ngrams
from matinee.operators import tfidf
from matinee.operators.stop_words import StopWords
from matinee.scratch import materialize

# Each chunk (the ``piece`` column) covers 2**PIECE_BITS consecutive lines of the tag file.
PIECE_BITS = 16
PIECE = ["movie_id", "piece"]


class TermConfig(NamedTuple):
    """The separator between genres and tags, and the minimum and maximum n-gram length."""

    separator: str = ""
    ngram_range: Sequence[int] = tfidf.NGRAM_RANGE


def tag_text(tags: DataFrame) -> DataFrame:
    """Return ``movie_id, tags, n_tags``, with each movie's tags as one lowercase string."""
    full_text = coalesce(concat_ordered(col("text"), "piece"), lit(""))
    return (
        _concat_tags(_with_chunk_id(tags).groupBy(*PIECE))
        .groupBy("movie_id")
        .agg(full_text.alias("tags"), F.sum("n_tags").alias("n_tags"))
    )


def documents(
    movies: DataFrame, tags: DataFrame, stop_words: StopWords, separator: str = ""
) -> DataFrame:
    """Return the cleaned document of every catalog movie as ``movie_id, content, n_tags``.

    ``separator`` goes between genres and tags. If it is empty, the last genre merges with the first
    tag; a space keeps them as separate terms.
    """
    cleaned = tfidf.clean(
        _document_chunks(movies, tags, separator), PIECE, "text", stop_words
    )
    content = coalesce(concat_ordered(nullif("text", lit("")), "piece"), lit(""))
    return cleaned.groupBy("movie_id").agg(
        content.alias("content"), F.sum("n_tags").alias("n_tags")
    )


def term_counts(
    movies: DataFrame,
    tags: DataFrame,
    stop_words: StopWords,
    terms: TermConfig = TermConfig(),
) -> DataFrame:
    """Return each document's term frequencies as ``movie_id, term, tf``."""
    ngram_lengths = tfidf.get_ngram_lengths(terms.ngram_range)
    tokenized = materialize(
        tfidf.tokenize(
            _document_chunks(movies, tags, terms.separator), PIECE, "text", stop_words
        )
    )
    # An n-gram can extend this many tokens back, spanning up to as many preceding chunks.
    lookback = max(ngram_lengths[-1] - 1, 1)
    lookback_window = (
        Window.partitionBy("movie_id").orderBy("piece").rowsBetween(-lookback, -1)
    )
    boundaries = (
        tokenized.filter(size("tokens") > 0)
        .select(
            *PIECE,
            F.slice("tokens", 1, lookback).alias("first"),
            last_words(col("tokens"), lookback).alias("last"),
        )
        .withColumn("before", flatten(collect_list("last").over(lookback_window)))
    )
    boundary_ngrams = [
        word_ngrams(
            concat(last_words(col("before"), n - 1), F.slice("first", 1, n - 1)), n
        )
        for n in ngram_lengths
    ]
    cross_chunk_terms = boundaries.select("movie_id", explode(concat(*boundary_ngrams)))
    within_chunk_terms = tfidf.terms(tokenized, "movie_id", terms.ngram_range)
    return tfidf.count_terms(within_chunk_terms.union(cross_chunk_terms), "movie_id")


def _with_chunk_id(tags: DataFrame) -> DataFrame:
    valid_tags = tags.filter(col("movie_id").isNotNull())
    return valid_tags.withColumn("piece", shiftright("line_no", PIECE_BITS))


def _concat_tags(chunks: GroupedData) -> DataFrame:
    text = concat_ordered(lower("tag"), "line_no")
    return chunks.agg(text.alias("text"), count("tag").alias("n_tags"))


def _document_chunks(movies: DataFrame, tags: DataFrame, separator: str) -> DataFrame:
    """Return each catalog movie's raw text chunks, with the genres prepended to the first."""
    tags = _with_chunk_id(tags).filter(col("tag").isNotNull())
    is_first = col("piece") == F.min("piece").over(Window.partitionBy("movie_id"))
    prefix = when(is_first, concat_ws("", genres_to_text(), lit(separator)))
    # Only a movie's chunk ids are shuffled to a single task; the tags are joined per chunk.
    chunk_index = (
        movies.join(tags.select(*PIECE).distinct(), "movie_id", "left")
        .fillna({"piece": 0})
        .select(*PIECE, prefix.alias("opening"))
    )
    chunks = _concat_tags(
        chunk_index.join(tags, PIECE, "left").groupBy(*PIECE, "opening")
    )
    return chunks.select(
        *PIECE, concat_ws("", "opening", "text").alias("text"), "n_tags"
    )
