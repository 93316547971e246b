"""Jobs that apply the content model's text processing to free text, e.g. reviews or descriptions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    count,
    octet_length,
    split,
)

from matinee.functions.text import strip_accents
from matinee.operators import tfidf
from matinee.plans.workspace import Workspace
from matinee.scratch import materialize_with_count

# Target bytes of input text per term-counting task.
TASK_BYTES = 8_000_000


def corpus_fold_accents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Strip accents from every document."""
    return _read_documents(Workspace(spark, data_dir, out_dir)).select(
        "doc_id", strip_accents(col("text")).alias("folded")
    )


def corpus_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Lowercase every document, remove accents and stop words, and normalize whitespace."""
    workspace = Workspace(spark, data_dir, out_dir)
    return tfidf.clean(
        _read_documents(workspace), ["doc_id"], "text", workspace.stop_words
    ).withColumnRenamed("text", "cleaned")


def corpus_tfidf(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ngram_range: Sequence[int] = tfidf.NGRAM_RANGE,
) -> DataFrame:
    """Compute an L2-normalized TF-IDF vector per document, over unigrams and bigrams by default."""
    workspace = Workspace(spark, data_dir, out_dir)
    documents = workspace.read("documents")
    n_documents, n_bytes = documents.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    tokenized = tfidf.tokenize(
        _read_documents(workspace), ["doc_id"], "text", workspace.stop_words
    )
    tokenized = _repartition_by_document(tokenized, n_bytes or 0)
    term_counts, n_term_rows = materialize_with_count(
        tfidf.count_terms(tfidf.terms(tokenized, "doc_id", ngram_range), "doc_id")
    )
    vocabulary = workspace.publish(
        "corpus_vocabulary", tfidf.vocabulary(term_counts, n_documents)
    )
    vectors = tfidf.vectors(term_counts, vocabulary, "doc_id", n_term_rows)
    return vectors.select("doc_id", "term", "tf", "weight")


def _repartition_by_document(tokenized: DataFrame, n_bytes: int) -> DataFrame:
    """Repartition by ``doc_id`` so term counting runs in bounded tasks with no further shuffle.

    Tokens are joined into one string for the shuffle, which is far smaller than an array.
    """
    parallelism = tokenized.sparkSession.sparkContext.defaultParallelism
    return (
        tokenized.withColumn("tokens", array_join("tokens", " "))
        .repartition(max(math.ceil(n_bytes / TASK_BYTES), parallelism), "doc_id")
        .withColumn("tokens", array_remove(split("tokens", " "), ""))
    )


def _read_documents(workspace: Workspace) -> DataFrame:
    """Read the documents, repartitioning if there are too few input files to use all cores."""
    documents = workspace.read("documents")
    parallelism = workspace.spark.sparkContext.defaultParallelism
    return (
        documents.repartition(parallelism, "doc_id")
        if len(documents.inputFiles()) < parallelism
        else documents
    )
