"""Table-level queries that run the operators with production settings: ``job(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from matinee.llm import byte_bpe, importance, warc
from matinee.llm.decontamination import mark_contamination
from matinee.llm.divergence import audit_sources
from matinee.llm.embedding_dedup import group_near_embeddings
from matinee.llm.jaccard_join import group_near_duplicates
from matinee.llm.language_id import fit_languages, identify_languages
from matinee.llm.line_dedup import dedup_lines
from matinee.llm.mixing import mix_sources
from matinee.llm.tables import read_table, tokenizer_path
from matinee.llm.token_counts import count_tokens
from matinee.llm.top_k_search import quantize, search_top_k
from matinee.llm.url_filter import Rule, classify_urls
from matinee.scratch import make_scratch_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
# Weight sources by the square root of their size to upsample small ones and downsample large ones.
MIX_TEMPERATURE = 2.0
CONTEXT_TOKENS = 4096
URL_RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the documents into a shuffled mix of the same size using temperature sampling."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), temperature=MIX_TEMPERATURE
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES` and verdict."""
    classified_df = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages with a model trained without the 25% ``held_out`` fold."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    predictions_df = identify_languages(
        docs, fit_languages(docs.filter(~col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with cosine similarity >= 0.93."""
    grouped_df = group_near_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )
    return grouped_df.select("vec_id", "n_links", "component_id", "kept")


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 matches by quantized inner product for each vector ID divisible by 50."""
    vectors_df = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    matches_df = search_top_k(vectors_df, vectors_df.filter(col("id") % 50 == 0), k=5)
    return matches_df.withColumnRenamed("id", "vec_id")


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its IDs and decoded text."""
    ranks_path = tokenizer_path(BYTE_RANKS, tokenizer_dir)
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return byte_bpe.round_trip(
        read_table(spark, data_dir, "documents"), ranks_path
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to the new directory ``out_dir``, then read and index the records."""
    warc_dir = out_dir or make_scratch_path(spark)
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir, min_revisit_bytes=0)
    return warc.build_page_index(warc.read_warc(spark, warc_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose five-word shingles have Jaccard similarity >= 0.75."""
    grouped_df = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped_df.select("doc_id", "n_shingles", "component_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    deduped_df = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select("doc_id", "text", "n_lines", "n_removed", "removed_lines")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and SentencePiece tokens per document and flag those over the context limit."""
    model_path = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return count_tokens(read_table(spark, data_dir, "documents"), model_path).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by similarity to the benchmark and rank a 25% importance sample."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    weighted_df = importance.add_importance_weights(
        docs.select("doc_id", "text"), importance.fit_log_ratios(docs, benchmark)
    )
    sampled_df = importance.gumbel_sample(
        weighted_df.drop("text"), percent=25, min_words=20, seed=7
    )
    return sampled_df.select("doc_id", "n_features", "weight", "score", "rank")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from same-language sources and top 200 distinctive terms."""
    return audit_sources(
        read_table(spark, data_dir, "documents"), min_documents=3, top_terms=200
    )
