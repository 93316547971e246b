"""Pipeline that turns raw documents into a shuffled, tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last return the ``documents`` schema. Every stage ignores extra columns regardless
of their names, processes texts without truncation, and returns an empty result for empty input.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from matinee.llm import byte_bpe
from matinee.llm.jaccard_join import drop_near_duplicates
from matinee.llm.language_id import (
    UNDETERMINED,
    fit_languages,
    has_letter,
    identify_languages,
)
from matinee.llm.line_dedup import dedup_lines
from matinee.llm.mixing import mix_sources
from matinee.llm.queries import BYTE_RANKS, MIX_TEMPERATURE
from matinee.llm.tables import read_table, tokenizer_path
from matinee.scratch import materialize_and_clean_up, release

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Low enough to accept text that mixes two or three languages, but well above the score of noise.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents without letters or a recognizable language, and fill in a missing ``lang``.

    The language model is fitted on the labeled documents. If there are none, noise cannot be
    detected and only documents without letters are dropped, including null and empty texts.
    Nulls in other columns pass through, and duplicate rows get the same result.
    """
    docs = docs.select(COLUMNS)
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(has_letter(col("text")))
    return (
        identify_languages(docs, model)
        .filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
        )
        .withColumn("lang", coalesce("lang", "lang_pred"))
        .select(COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left blank.

    Texts that were already null or blank are kept, and null ids sort last. Rows with the same id
    and text get the same result. ``n_chars`` is recomputed only where lines were removed.
    """
    is_unchanged = col("n_removed") == 0
    return (
        dedup_lines(docs.select(COLUMNS))
        .filter(is_unchanged | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .select(COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 75%.

    Each group keeps the document with the smallest id, with nulls last. Texts that are null or
    have no words are never grouped and are kept. Rows with the same id and text are reduced to one.

    Texts are compared after line deduplication. A near duplicate whose shared lines were removed
    may fall below the threshold, in which case it is kept with only its edited lines.
    """
    return drop_near_duplicates(docs.select(COLUMNS), width=5, min_percent=75)


def mix_to_weights(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    weights: Mapping[str | None, float] | None = None,
    total: float | None = None,
) -> DataFrame:
    """Sample a shuffled mix of ``total`` characters, with one row per sampled copy of a document.

    By default the source ``weights`` are temperature-smoothed and the mix is as large as the input.
    Each document is then sampled about once on average, so about 37% are never sampled. Tripling
    ``total`` reduces that to about 5%.

    A null source is treated as a separate source, and a source with no characters yields no rows.
    Null or empty texts and null ids are sampled normally. Duplicate rows get the same copy count.
    """
    mix = mix_sources(
        docs.select(COLUMNS), weights, temperature=MIX_TEMPERATURE, total=total
    )
    return mix.select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, and flag whether they decode to the original bytes.

    Returns one row per input row, including duplicates. A null or empty text has no tokens, and
    nulls in other columns pass through.
    """
    ranks_path = tokenizer_path(BYTE_RANKS)
    original_bytes = coalesce("text", lit("")).cast("binary")
    return byte_bpe.round_trip(docs, ranks_path).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == original_bytes).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("mix_sources", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, **mix: Any) -> DataFrame:
    """Apply `STAGES` to ``documents``, materializing each stage's output as Parquet for the next.

    The optional ``weights`` and ``total`` arguments are forwarded to `mix_to_weights`.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        kwargs = mix if stage is mix_to_weights else {}
        stage_df = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir, **kwargs)
        )
        release(docs)
        docs = stage_df
    return docs
